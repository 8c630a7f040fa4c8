"""Job entry points for schedulers, taking paths and scalar values as arguments.

A `topic` is `kafka://host:port/name` or a folder of records. A `label`, such as the scheduler's
run ID, is an idempotency key for retries on the same input: data already committed under it is not
written again. Commands that take a `schedule` start a streaming query, which runs until it is
stopped or, with --once, has processed all available data.
"""

import json
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bedpulse.catalog import QUERIES
from bedpulse.models import hour_ahead, profiles
from bedpulse.plans.dashboard import estimates, refresh, store
from bedpulse.plans.directory import history, upsert
from bedpulse.plans.feeds import audit, beds, notices, replay
from bedpulse.plans.mart import rollup, runs, upkeep
from bedpulse.plans.observations import compaction, export, region_backfill, retention
from bedpulse.plans.observations.table import (
    OBSERVATIONS_SCHEMA,
    with_created_date,
    observation_table,
)
from bedpulse.plans.topic import quarantine
from bedpulse.schemas import (
    BED_TOPIC,
    ER_HOSPITALS,
    ER_HOURLY_STATUS,
    ER_REALTIME,
    HOURLY_RUNS,
    MESSAGE_RESPONSES,
    RESPONSES,
    TABLES,
)
from bedpulse.sinks.catalog import CatalogDatabase
from bedpulse.sinks.commits import CommitFolder
from bedpulse.sinks.parquet import Report, write_parquet
from bedpulse.sinks.tables import Table
from bedpulse.sources.database import Database
from bedpulse.sources.responses import read_response_files
from bedpulse.sources.tables import read_table, stream_table
from bedpulse.sources.topic import resolve_topic
from bedpulse.streaming import alerts, board, dedupe, hourly, sessions
from bedpulse.streaming.collection import start_collection
from bedpulse.streaming.database_load import start_database_load
from bedpulse.streaming.feed_health import start_feed_health
from bedpulse.streaming.ingest import start_ingest
from bedpulse.streaming.runner import Schedule

COMMANDS: dict[str, Callable] = {}

MART_LOAD_MODES = {
    "replace": runs.replace_runs,
    "insert-missing": runs.insert_missing,
    "append": runs.append_runs,
}
LIVE_VIEWS = {
    "board": board.start_live_board,
    "region-load": board.start_region_load,
    "distinct-events": dedupe.start_event_dedupe,
    "alerts": alerts.start_saturation_alerts,
    "sessions": sessions.start_reporting_sessions,
}
MODELS = {"beds": hour_ahead.BedForecast, "saturation": hour_ahead.SaturationWarning}
STORED_TABLES = {
    "er_realtime": observation_table,
    "er_hospitals": upsert.directory_table,
    "er_hourly_status": rollup.mart_table,
}

Feed = Literal[*audit.EXPECTED_TAGS]
LiveView = Literal[*LIVE_VIEWS]
MartLoadMode = Literal[*MART_LOAD_MODES]
Model = Literal[*MODELS]
QueryName = Literal[*QUERIES]
StoredTable = Literal[*STORED_TABLES]


def command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _load_database_config(url: str, options_file: str) -> Database:
    """Load JDBC options from a JSON file, which keeps passwords off the command line."""
    return Database(
        url, json.loads(Path(options_file).read_text()) if options_file else {}
    )


def _read_facts_and_directory(
    spark: SparkSession, observations: str, directory: str
) -> list[DataFrame]:
    facts_df = read_table(spark, observations, ER_REALTIME)
    return [facts_df, read_table(spark, directory, ER_HOSPITALS)]


@command
def land_answers(
    spark: SparkSession, source: str, collector_id: int, target: str, label: str = ""
) -> Report:
    """Append a folder of XML files, each a bed or directory response, to a landing table."""
    responses_df = read_response_files(spark, source, collector_id)
    return Table(spark, target, RESPONSES, staged=True).append(responses_df, label)


@command
def gate_responses(
    spark: SparkSession, feed: Feed, source: str, target: str, label: str = ""
) -> Report:
    """Validate the envelopes of a feed's raw responses and quarantine the failures."""
    responses_df = audit.union_responses({feed: read_table(spark, source, RESPONSES)})
    return audit.validate_responses(responses_df, target, label)


@command
def load_notices(
    spark: SparkSession, messages: str, target: str, label: str = ""
) -> Report:
    """Load raw message responses into notice snapshots that are reused across polls."""
    return notices.load_notices(
        read_table(spark, messages, MESSAGE_RESPONSES), target, label
    )


@command
def publish_beds(
    spark: SparkSession,
    polls: str,
    snapshots: str,
    topic: str,
    poll_log: str,
    label: str = "",
) -> Report:
    """Enrich raw bed polls with their stored notices and publish them as JSON events."""
    responses_df = read_table(spark, polls, RESPONSES)
    snapshots_df = notices.snapshot_table(spark, snapshots).read()
    return beds.publish_bed_feed(
        responses_df, snapshots_df, resolve_topic(topic), poll_log, label
    )


@command
def stream_beds(
    spark: SparkSession,
    polls: str,
    snapshots: str,
    topic: str,
    poll_log: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Stream bed polls from the landing table to the topic."""
    polls_df = stream_table(spark, polls, RESPONSES)
    return start_collection(
        polls_df, snapshots, resolve_topic(topic), poll_log, schedule
    )


@command
def stream_feed_health(
    spark: SparkSession, polls: str, target: str, schedule: Schedule
) -> StreamingQuery:
    """Count failed, empty and non-empty bed polls as they arrive."""
    return start_feed_health(stream_table(spark, polls, RESPONSES), target, schedule)


@command
def upsert_directory(
    spark: SparkSession,
    source: str,
    target: str,
    set_aside: str,
    label: str = "",
    strict: bool = False,
) -> Report:
    """Upsert entries from raw directory responses into the target hospital directory.

    With --strict, a failed fetch fails the job.
    """
    responses_df = read_table(spark, source, RESPONSES)
    directory_df = upsert.directory_table(spark, target).read()
    return upsert.upsert_directory(
        responses_df, directory_df, target, set_aside, label, strict
    )


@command
def directory_history(
    spark: SparkSession, source: str, directory: str, target: str
) -> Report:
    """Write the version history of hospital directory entries, derived from raw responses."""
    directory_df = read_table(spark, directory, ER_HOSPITALS)
    return history.write_history(
        read_table(spark, source, RESPONSES), directory_df, target
    )


@command
def replay_feeds(
    spark: SparkSession,
    polls: str,
    messages: str,
    directory_fetches: str,
    directory: str,
    target: str,
) -> Report:
    """Run the full pipeline from raw responses to the mart; rerun to resume."""
    return replay.replay_feeds(
        read_table(spark, polls, RESPONSES),
        read_table(spark, messages, MESSAGE_RESPONSES),
        read_table(spark, directory_fetches, RESPONSES),
        read_table(spark, directory, ER_HOSPITALS),
        target,
    )


@command
def validate_events(
    spark: SparkSession, source: str, target: str, label: str = ""
) -> Report:
    """Parse archived topic records into typed events and quarantine invalid records."""
    return quarantine.validate_records(
        read_table(spark, source, BED_TOPIC), target, label
    )


@command
def ingest(
    spark: SparkSession, topic: str, target: str, schedule: Schedule
) -> StreamingQuery:
    """Stream the topic into the observation table."""
    return start_ingest(resolve_topic(topic).stream(spark), target, schedule)


@command
def ingest_to_database(
    spark: SparkSession,
    topic: str,
    url: str,
    set_aside: str,
    schedule: Schedule,
    table: str = "er_realtime",
    jdbc_options: str = "",
) -> StreamingQuery:
    """Stream the topic into a JDBC table, quarantining rows that exceed its length limits."""
    df = resolve_topic(topic).stream(spark)
    return start_database_load(
        df, _load_database_config(url, jdbc_options), table, set_aside, schedule
    )


@command
def stream_view(
    spark: SparkSession, view: LiveView, topic: str, target: str, schedule: Schedule
) -> StreamingQuery:
    """Continuously update a live view from the topic."""
    return LIVE_VIEWS[view](resolve_topic(topic).stream(spark), target, schedule)


@command
def stream_mart(
    spark: SparkSession,
    topic: str,
    directory: str,
    target: str,
    schedule: Schedule,
    close_after_minutes: int = 0,
) -> StreamingQuery:
    """Continuously update the hourly mart from the topic.

    With --close-after-minutes, append each hour once instead, that many minutes after it ends.
    """
    job_args = (resolve_topic(topic).stream(spark), directory, target, schedule)
    if close_after_minutes:
        return hourly.start_closed_hours(
            *job_args, timedelta(minutes=close_after_minutes)
        )
    return hourly.start_hourly_status(*job_args)


@command
def load_hours(
    spark: SparkSession,
    start: datetime,
    end: datetime,
    observations: str,
    directory: str,
    target: str,
    mode: MartLoadMode = "replace",
    run_id: int = 0,
    label: str = "",
) -> Report:
    """Aggregate one interval, given in UTC or with an offset, into the hourly mart."""
    run_df = runs.single_run(spark, start, end, run_id)
    tables = _read_facts_and_directory(spark, observations, directory)
    return MART_LOAD_MODES[mode](
        run_df, *tables, rollup.mart_table(spark, target), label
    )


@command
def load_runs(
    spark: SparkSession,
    source: str,
    observations: str,
    directory: str,
    target: str,
    mode: MartLoadMode = "replace",
    label: str = "",
) -> Report:
    """Aggregate all intervals in a runs table into the hourly mart in a single pass."""
    runs_df = read_table(spark, source, HOURLY_RUNS)
    tables = _read_facts_and_directory(spark, observations, directory)
    return MART_LOAD_MODES[mode](
        runs_df, *tables, rollup.mart_table(spark, target), label
    )


@command
def backfill_mart(
    spark: SparkSession, observations: str, directory: str, target: str
) -> Report:
    """Rebuild the hourly mart from the full observation history."""
    return rollup.backfill_mart(
        *_read_facts_and_directory(spark, observations, directory), target
    )


@command
def nationwide_mart(spark: SparkSession, observations: str, target: str) -> Report:
    """Rebuild the hourly mart by phone region, without requiring the hospital directory."""
    return rollup.build_nationwide_mart(
        read_table(spark, observations, ER_REALTIME), target
    )


@command
def repair_mart(spark: SparkSession, source: str, target: str) -> Report:
    """Deduplicate the hourly mart to one row per hour and region."""
    return upkeep.repair_mart(read_table(spark, source, ER_HOURLY_STATUS), target)


@command
def compact(
    spark: SparkSession, target: str, set_aside: str, source: str = ""
) -> Report:
    """Compact newly loaded observations, removing duplicates and rows without a hospital ID.

    With --source, which may equal the target, compact all source rows and overwrite the target.
    """
    table = observation_table(spark, target)
    if not source:
        return compaction.compact_new_observations(table, set_aside)
    df = (
        table.read()
        if source == target
        else read_table(spark, source, OBSERVATIONS_SCHEMA)
    )
    return compaction.compact_observations(df, table, set_aside)


@command
def backfill_regions(spark: SparkSession, target: str, directory: str) -> Report:
    """Backfill missing phone regions in the observation table."""
    table = observation_table(spark, target)
    directory_df = read_table(spark, directory, ER_HOSPITALS)
    return region_backfill.backfill_regions(table.read(), directory_df, table)


@command
def archive_observations(
    spark: SparkSession,
    target: str,
    archive: str,
    summary: str,
    days_to_keep: int = retention.RETENTION_DAYS,
) -> Report:
    """Move observations past the retention period to an archive and summarise them by hour."""
    table = observation_table(spark, target)
    return retention.archive_old_days(table, archive, summary, days_to_keep)


@command
def export_events(
    spark: SparkSession, observations: str, topic: str, label: str = ""
) -> Report:
    """Republish stored observations as JSON events."""
    df = read_table(spark, observations, ER_REALTIME)
    return export.export_events(df, resolve_topic(topic), label)


@command
def refresh_dashboard(
    spark: SparkSession, observations: str, directory: str, target: str
) -> Report:
    """Publish the dashboard datasets as a single release.

    If the observation table has commits, only data added since the last release is read.
    """
    table = observation_table(spark, observations)
    if table.commits.in_use():
        return refresh.refresh_dashboard_incremental(
            table, read_table(spark, directory, ER_HOSPITALS), target
        )
    return refresh.refresh_dashboard(
        *_read_facts_and_directory(spark, observations, directory), target
    )


@command
def sketch_hospitals(
    spark: SparkSession, observations: str, target: str, label: str = ""
) -> Report:
    """Append distinct-count sketches of reporting hospitals per region and date."""
    df = read_table(spark, observations, ER_REALTIME)
    return estimates.store_hospital_sketches(df, target, label)


@command
def train(spark: SparkSession, model: Model, observations: str, target: str) -> Report:
    """Train and save an hour-ahead model, and report its error on the last day."""
    df = read_table(spark, observations, ER_REALTIME)
    _, report = hour_ahead.train_and_evaluate(MODELS[model], df, target)
    return report


@command
def predict(
    spark: SparkSession, model: Model, saved: str, observations: str, target: str
) -> Report:
    """Predict the next hour with a saved model and write the predictions to a new folder."""
    df = read_table(spark, observations, ER_REALTIME)
    predictions_df = hour_ahead.predict_next_hour(MODELS[model].load(spark, saved), df)
    return write_parquet(predictions_df, target)


@command
def cluster(
    spark: SparkSession, observations: str, target: str, clusters: int = 4
) -> Report:
    """Cluster hospitals by their time-of-day profile."""
    df = read_table(spark, observations, ER_REALTIME)
    return profiles.cluster_hospitals(df, target, clusters)


@command
def query(
    spark: SparkSession, name: QueryName, data_dir: str, target: str = ""
) -> Report | None:
    """Run a query on a folder of tables; write the result to a new folder, or show a few rows."""
    result_df = QUERIES[name](spark, data_dir)
    return write_parquet(result_df, target) if target else result_df.show()


@command
def import_table(
    spark: SparkSession,
    name: StoredTable,
    source: str,
    target: str,
    jdbc_options: str = "",
) -> Report:
    """Import a table from plain Parquet files or a jdbc: URL, overwriting the target."""
    if source.startswith("jdbc:"):
        partition_column = None if name == "er_hospitals" else "id"
        df = _load_database_config(source, jdbc_options).read(
            spark, name, partition_column
        )
    else:
        df = read_table(spark, source, TABLES[name])
    table = STORED_TABLES[name](spark, target)
    return table.replace(with_created_date(df) if name == "er_realtime" else df)


@command
def export_table(
    spark: SparkSession,
    name: StoredTable,
    source: str,
    url: str,
    jdbc_options: str = "",
) -> None:
    """Append a table's rows to the JDBC table of the same name."""
    df = read_table(spark, source, TABLES[name]).drop("created_date")
    _load_database_config(url, jdbc_options).append(df, name)


@command
def sync_directory(
    spark: SparkSession, source: str, url: str, set_aside: str, jdbc_options: str = ""
) -> Report:
    """Upsert the hospital directory into the er_hospitals JDBC table."""
    df = read_table(spark, source, ER_HOSPITALS)
    return store.sync_table(
        df, "er_hospitals", _load_database_config(url, jdbc_options), set_aside
    )


@command
def sync_mart(
    spark: SparkSession, source: str, url: str, set_aside: str, jdbc_options: str = ""
) -> Report:
    """Upsert the latest row per hour and region into the er_hourly_status JDBC table."""
    latest_df = upkeep.deduplicate_mart(
        read_table(spark, source, ER_HOURLY_STATUS)
    ).drop("id")
    database = _load_database_config(url, jdbc_options)
    return store.sync_table(
        latest_df, "er_hourly_status", database, set_aside, rollup.MART_KEY
    )


@command
def sync_store(
    spark: SparkSession,
    data_dir: str,
    database: str,
    set_aside: str,
    location: str = "",
    jdbc_options: str = "",
) -> Report:
    """Sync the full hospital directory and mart to a database, each keyed by its first column.

    --database is a jdbc: URL or the name of a Spark catalog database stored at --location.
    """
    if database.startswith("jdbc:"):
        return store.sync_tables(
            spark, data_dir, _load_database_config(database, jdbc_options), set_aside
        )
    return store.sync_tables(
        spark, data_dir, CatalogDatabase(database, location), set_aside
    )


@command
def list_commits(spark: SparkSession, location: str) -> Report:
    """List a table's current commit paths and the superseded ones eligible for expiry."""
    commits = CommitFolder(spark, location)
    return {
        "current": [commit.path for commit in commits.current()],
        "superseded": [commit.path for commit in commits.superseded()],
    }
