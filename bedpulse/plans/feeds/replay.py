"""Replay raw API responses end to end into events, observations, directory and hourly mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.numbers import decimals_as_doubles
from bedpulse.plans.directory.upsert import directory_table, upsert_directory
from bedpulse.plans.feeds.beds import publish_bed_feed
from bedpulse.plans.feeds.notices import build_notice_snapshots, snapshot_table
from bedpulse.plans.mart.rollup import (
    METRIC_COLUMNS,
    MART_KEY,
    backfill_mart,
    mart_table,
)
from bedpulse.plans.observations.table import append_observations, observation_table
from bedpulse.scratch import scratch_folder
from bedpulse.sinks.parquet import Report
from bedpulse.sources.events import decode_events
from bedpulse.sources.tables import load_all
from bedpulse.sources.topic import FolderTopic

_LABEL = "replay"


def replay_feeds(
    bed_responses: DataFrame,
    message_responses: DataFrame,
    directory_responses: DataFrame,
    directory: DataFrame,
    target: str,
) -> dict[str, Report]:
    """Build `directory`, `notices`, `topic`, `observations` and `mart` under `target`.

    Each stage reads the stored output of upstream stages and commits once. A rerun with the same
    target skips completed stages. Observations keep their original poll timestamps.
    """
    spark = directory.sparkSession
    topic = FolderTopic(f"{target}/topic")
    notices = snapshot_table(spark, f"{target}/notices")
    observations = observation_table(spark, f"{target}/observations")
    reports = {}

    reports["directory"] = upsert_directory(
        directory_responses,
        directory,
        f"{target}/directory",
        f"{target}/set-aside",
        _LABEL,
    )
    reports["notices"] = notices.upsert(
        build_notice_snapshots(message_responses), _LABEL
    )
    reports["topic"] = publish_bed_feed(
        bed_responses, notices.read(), topic, f"{target}/polls", _LABEL
    )
    events = decode_events(topic.published(spark)).withColumn(
        "created_at", F.col("event_time")
    )
    reports["observations"] = append_observations(observations, events, _LABEL)
    updated_directory = directory_table(spark, f"{target}/directory").read()
    reports["mart"] = backfill_mart(
        observations.read(), updated_directory, f"{target}/mart", _LABEL
    )
    return reports


def feeds_to_hourly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw API responses and return the resulting hourly mart."""
    target = scratch_folder(spark, "replay")
    input_tables = (
        "bed_responses",
        "message_responses",
        "directory_responses",
        "er_hospitals",
    )
    replay_feeds(*load_all(spark, data_dir, *input_tables), target)
    mart = mart_table(spark, f"{target}/mart").read()
    return decimals_as_doubles(mart.select(*MART_KEY, *METRIC_COLUMNS))
