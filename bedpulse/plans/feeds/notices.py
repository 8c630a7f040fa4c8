"""The notice cache.

Notices cost one API call per hospital, so a collector fetches them about hourly as a *snapshot*
and reuses it for the polls in between.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedpulse.functions.clock import (
    HOUR,
    timestamp_ntz_literal,
    interval,
    seconds,
    utc_to_korea,
)
from bedpulse.operators.graph import traverse_chains
from bedpulse.operators.joins import lookup_join
from bedpulse.operators.latest import get_latest_rows
from bedpulse.operators.ordered import Ordering, with_running_aggregate
from bedpulse.scratch import cached, materialize, scratch_folder
from bedpulse.sinks.parquet import Report
from bedpulse.sinks.tables import KeyedTable
from bedpulse.sources.responses import (
    distinct_hospital_count,
    is_successful,
    classify_responses,
    parse_responses,
)
from bedpulse.sources.tables import load, load_all

NOTICE_TAG = "symBlkMsg"
MESSAGE_TAGS = ("hpid", NOTICE_TAG)

CACHE_TTL = HOUR
DAILY_CALL_QUOTA = 1000

SNAPSHOT_KEY = ("collector_id", "refreshed_at")
_SNAPSHOT_SCHEMA = "collector_id bigint, refreshed_at timestamp_ntz"
NOTICE_KEY = (*SNAPSHOT_KEY, "hpid")
_RESPONSE_ORDER = ("fetched_at", "response_id")

_COLLECTOR_TIMELINE = Ordering(("collector_id",), "at", timedelta(minutes=1))


def build_notice_snapshots(message_responses: DataFrame) -> DataFrame:
    """Return the notice from the latest response per snapshot and hospital, even if it failed."""
    first_notice = f"get(flatten(array_compact(items.{NOTICE_TAG})), 0)"
    notices = parse_responses(message_responses, [NOTICE_TAG]).select(
        *SNAPSHOT_KEY,
        "hpid",
        F.expr(f"coalesce({first_notice}, '')").alias("notice_msg"),
        is_successful().alias("answered"),
        *_RESPONSE_ORDER,
    )
    return get_latest_rows(notices, NOTICE_KEY, _RESPONSE_ORDER)


def snapshot_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of notices written by `load_notices`, each with its source response."""
    schema = f"""
        {_SNAPSHOT_SCHEMA}, hpid string, notice_msg string, answered boolean,
        fetched_at timestamp_ntz, response_id bigint
    """
    return KeyedTable(
        spark, f"{location}/snapshots", schema, NOTICE_KEY, time="refreshed_at"
    )


def refresh_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of hospital and failed-call counts for each snapshot at `location`."""
    schema = f"{_SNAPSHOT_SCHEMA}, snapshot_hospitals bigint, failed_hospitals bigint"
    return KeyedTable(
        spark, f"{location}/refreshes", schema, SNAPSHOT_KEY, time="refreshed_at"
    )


def load_notices(message_responses: DataFrame, target: str, label: str = "") -> Report:
    """Merge raw responses into the snapshots at `target`.

    Responses may arrive out of order, across several loads or more than once. Each affected
    snapshot is rewritten and recounted in full.
    """
    spark = message_responses.sparkSession
    table = snapshot_table(spark, target)
    notices = build_notice_snapshots(message_responses)
    if table.commits.in_use():
        affected_keys = message_responses.select(*SNAPSHOT_KEY).distinct()
        min_refreshed_at = timestamp_ntz_literal(
            affected_keys.agg(F.min("refreshed_at")).first()[0] or datetime.max
        )
        existing = table.read(
            lambda df: df.join(affected_keys, [*SNAPSHOT_KEY], "semi"),
            since=min_refreshed_at,
        )
        notices = get_latest_rows(
            notices.unionByName(existing), NOTICE_KEY, _RESPONSE_ORDER
        )
    with cached(notices) as snapshots:
        snapshot_report = table.upsert(snapshots, label)
        refresh_report = refresh_table(spark, target).upsert(
            snapshot_sizes(snapshots), label
        )
    return {
        "notices": snapshot_report.get("rows", 0),
        "refreshes": refresh_report.get("rows", 0),
    }


def snapshot_sizes(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("snapshot_hospitals"),
        F.count_if(~F.col("answered")).alias("failed_hospitals"),
    )


def poll_timeline(bed_responses: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Union each collector's polls and notice refreshes into one timeline, timestamped by `at`."""
    refreshes = snapshots.selectExpr(*SNAPSHOT_KEY, "refreshed_at AS at")
    polls = bed_responses.selectExpr("response_id", "collector_id", "fetched_at AS at")
    return polls.unionByName(refreshes, allowMissingColumns=True).distinct()


def match_snapshots_as_of(timeline: DataFrame) -> DataFrame:
    """Return each poll with its collector's latest `refreshed_at` as of the poll time, or null.

    The as-of join is a running maximum over polls and refreshes together, which avoids joining
    each poll to every earlier snapshot. It reads the timeline twice.
    """
    return (
        with_running_aggregate(timeline, _COLLECTOR_TIMELINE, "refreshed_at", F.max)
        .where(F.isnotnull("response_id"))
        .withColumnRenamed("at", "fetched_at")
    )


def measure_cache_age(
    bed_responses: DataFrame, message_responses: DataFrame
) -> DataFrame:
    """Return the age and completeness of the snapshot used by each successful poll."""
    successful_polls = (
        classify_responses(bed_responses)
        .where(is_successful())
        .select("response_id")
        .distinct()
    )
    sizes = materialize(
        snapshot_sizes(build_notice_snapshots(message_responses)), "snapshots"
    )
    polls = match_snapshots_as_of(poll_timeline(bed_responses, sizes.rows))
    poll_snapshots = lookup_join(polls, sizes, SNAPSHOT_KEY, "left")
    age = F.col("fetched_at") - F.col("refreshed_at")
    return successful_polls.join(poll_snapshots, "response_id").select(
        "response_id",
        "collector_id",
        "fetched_at",
        "refreshed_at",
        seconds(age).alias("age_seconds"),
        "snapshot_hospitals",
        "failed_hospitals",
        (age.isNull() | (age > interval(CACHE_TTL))).alias("overdue"),
    )


def schedule_refreshes(bed_responses: DataFrame) -> DataFrame:
    """Return the polls at which the cache has expired and the API calls needed to refresh it.

    Each refresh depends on the previous one. To avoid a sequential scan of a collector's polls,
    each poll is linked to the one that would refresh next, and the links are traversed in parallel.
    """
    non_empty_polls = (
        parse_responses(bed_responses)
        .select(
            "collector_id",
            "fetched_at",
            "response_id",
            distinct_hospital_count().alias("api_calls"),
        )
        .where("api_calls > 0")
    )
    # Among polls with the same timestamp, only the first can trigger a refresh.
    first_polls = non_empty_polls.groupBy("collector_id", "fetched_at").agg(
        F.min("response_id").alias("response_id"),
        F.min_by("api_calls", "response_id").cast("bigint").alias("api_calls"),
    )
    polls = materialize(first_polls, "polls").rows
    node = F.struct("collector_id", "fetched_at").alias("node")
    start_nodes = (
        polls.groupBy("collector_id")
        .agg(F.min("fetched_at").alias("fetched_at"))
        .select(node)
    )
    refreshes = traverse_chains(start_nodes, _next_refreshes(polls)).select(
        "node.*", "step"
    )

    korean_date = F.to_date(utc_to_korea(F.col("fetched_at")))
    # A collector refreshes at most 24 times a day, regardless of its polling frequency.
    daily_window = Window.partitionBy("collector_id", korean_date).orderBy("fetched_at")
    calls_today = F.sum("api_calls").over(daily_window)
    return refreshes.join(polls, ["collector_id", "fetched_at"]).select(
        "collector_id",
        (F.col("step") + 1).cast("int").alias("refresh_no"),
        "response_id",
        "fetched_at",
        "api_calls",
        calls_today.alias("calls_today"),
        (calls_today > DAILY_CALL_QUOTA).alias("over_quota"),
    )


def _next_refreshes(polls: DataFrame) -> DataFrame:
    """Link each poll to the same collector's first poll more than `CACHE_TTL` later."""
    expires_at = F.col("fetched_at") + interval(CACHE_TTL + timedelta(microseconds=1))
    expiries = polls.select("collector_id", expires_at.alias("at"), "fetched_at")
    candidates = polls.selectExpr(
        "collector_id", "fetched_at AS at", "fetched_at AS next_at"
    )
    timeline = expiries.unionByName(candidates, allowMissingColumns=True)
    return (
        with_running_aggregate(
            timeline, _COLLECTOR_TIMELINE, "next_at", F.min, backwards=True
        )
        .where("fetched_at IS NOT NULL AND next_at IS NOT NULL")
        .selectExpr(
            "(collector_id, fetched_at) AS node",
            "(collector_id, next_at AS fetched_at) AS successor",
        )
    )


def notice_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the notice refresh and return the stored snapshots that polls reuse."""
    target = scratch_folder(spark, "notices")
    load_notices(load(spark, data_dir, "message_responses"), target)
    return snapshot_table(spark, target).read().drop(*_RESPONSE_ORDER)


def notice_cache_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot in effect at each poll, with its age and failed-call count."""
    return measure_cache_age(
        *load_all(spark, data_dir, "bed_responses", "message_responses")
    )


def notice_refresh_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls that refresh notices under the one-hour TTL, with daily call quota usage."""
    return schedule_refreshes(load(spark, data_dir, "bed_responses"))
