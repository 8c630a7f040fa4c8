"""Streaming health metrics for the collectors' bed polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bedpulse.functions.clock import hour_start
from bedpulse.sinks.tables import KeyedTable
from bedpulse.sources.responses import (
    distinct_hospital_count,
    is_successful,
    parse_responses,
)
from bedpulse.sources.tables import load_stream
from bedpulse.streaming.dedupe import deduplicate_stream
from bedpulse.streaming.runner import Schedule, scratch_run, start_stream
from bedpulse.streaming.totals import upsert_totals

_COUNT_COLUMNS = ("polls", "failed_polls", "empty_polls", "event_count")


def feed_health_table(spark: SparkSession, location: str) -> KeyedTable:
    schema = """
        collector_id bigint, poll_hour timestamp_ntz, polls bigint, failed_polls bigint,
        empty_polls bigint, event_count bigint, last_success timestamp_ntz
    """
    return KeyedTable(
        spark, location, schema, ["collector_id", "poll_hour"], time="poll_hour"
    )


def _count_polls(polls: DataFrame) -> DataFrame:
    return polls.groupBy(
        "collector_id", hour_start("fetched_at").alias("poll_hour")
    ).agg(
        F.count("*").alias("polls"),
        F.expr("count_if(NOT good)").alias("failed_polls"),
        F.expr("count_if(good AND events = 0)").alias("empty_polls"),
        F.sum("events").alias("event_count"),
        F.expr("max(fetched_at) FILTER (WHERE events > 0)").alias("last_success"),
    )


def start_feed_health(
    responses: DataFrame, target: str, schedule: Schedule
) -> StreamingQuery:
    """Deduplicate polls, then count events and total, failed and empty polls.

    Counts are maintained per collector and UTC hour.
    """
    table = feed_health_table(responses.sparkSession, target)
    polls = parse_responses(responses).select(
        "response_id",
        "collector_id",
        "fetched_at",
        is_successful().alias("good"),
        distinct_hospital_count().alias("events"),
    )
    merge_aggs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    merge_aggs.append(F.max("last_success").alias("last_success"))

    def write_batch(batch: DataFrame, label: str) -> None:
        upsert_totals(table, _count_polls(batch), merge_aggs, label)

    return start_stream(deduplicate_stream(polls), write_batch, schedule, "update")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of events and of total, failed and empty bed polls per collector and hour."""
    target, schedule = scratch_run(spark, "feed-health")
    responses = load_stream(spark, data_dir, "bed_responses")
    start_feed_health(responses, target, schedule).awaitTermination()
    return feed_health_table(spark, target).read()
