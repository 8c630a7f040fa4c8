"""Streaming hourly regional mart, aggregated by event (poll) time instead of on a schedule."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bedpulse.functions.beds import BED_STATS_COLUMNS, merge_bed_stats_aggs
from bedpulse.functions.clock import timestamp_ntz_literal, korean_now, utc_to_korea
from bedpulse.functions.numbers import decimals_as_doubles
from bedpulse.plans.mart.rollup import (
    METRIC_COLUMNS,
    MART_KEY,
    mart_metrics,
    mart_table,
    aggregate_region_hours,
)
from bedpulse.schemas import ER_HOSPITALS, HOURLY_METRICS
from bedpulse.scratch import cached
from bedpulse.sinks.tables import KeyedTable, Table
from bedpulse.sources.events import usable_events
from bedpulse.sources.tables import load_stream, read_table, table_location
from bedpulse.streaming.runner import Schedule, scratch_run, start_stream
from bedpulse.streaming.totals import upsert_totals

log = logging.getLogger(__name__)

ALLOWED_LATENESS = timedelta(hours=1)

_TALLY_SCHEMA = ", ".join(f"{name} bigint" for name in BED_STATS_COLUMNS)


def live_mart_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the live mart: one row of metrics and running aggregates per hour and region."""
    schema = f"{HOURLY_METRICS}, {_TALLY_SCHEMA}"
    return KeyedTable(spark, location, schema, MART_KEY, time="stat_hour")


def start_hourly_status(
    records: DataFrame, hospitals_path: str, target: str, schedule: Schedule
) -> StreamingQuery:
    """Start a stream that merges every event into `live_mart_table`, regardless of lateness.

    The small mart table is the stream's only state. `hospitals_path` is reloaded for each batch
    to pick up the daily upsert.
    """
    mart = live_mart_table(records.sparkSession, target)

    def add_metrics(stats: DataFrame) -> DataFrame:
        return stats.select("*", *mart_metrics())

    def write_batch(batch: DataFrame, label: str) -> None:
        hospitals = read_table(batch.sparkSession, hospitals_path, ER_HOSPITALS)
        batch_stats = aggregate_region_hours(batch, hospitals, "event_time")
        upsert_totals(mart, batch_stats, merge_bed_stats_aggs(), label, add_metrics)

    events = usable_events(records).select("hpid", "event_time", "hvec")
    return start_stream(events, write_batch, schedule)


class HourlyWindowFinalizer:
    """Aggregates events into hourly windows and appends each window to the mart when it closes.

    State is one small table with the aggregates of the open windows and a single `progress` row.
    """

    def __init__(self, spark: SparkSession, state: str):
        schema = f"""
            stat_hour timestamp_ntz, region string, {_TALLY_SCHEMA},
            open_from timestamp_ntz, late_events bigint
        """
        self._state = Table(spark, f"{state}/open-hours", schema)

    def progress(self) -> tuple[datetime, int]:
        """Return the earliest open hour and the cumulative count of dropped late events."""
        row = self._state.read().where(F.isnotnull("open_from")).first()
        return (row.open_from, row.late_events) if row else (datetime.min, 0)

    def apply(
        self,
        events: DataFrame,
        hospitals: DataFrame,
        mart: Table,
        lateness: timedelta,
        label: str,
    ) -> None:
        """Merge a batch into the open windows and append the closed ones to the mart.

        The mart is committed before the state, so a retry sees the same starting state.
        """
        if self._state.commits.holds(label):
            return
        prev_open_from, prev_late_count = self.progress()
        is_late = F.col("event_time") < timestamp_ntz_literal(prev_open_from)
        max_time_expr = F.max(F.least("event_time", utc_to_korea(F.col("logged_at"))))
        max_event_time, late_count = events.agg(
            max_time_expr, F.count_if(is_late)
        ).first()
        if max_event_time is None:
            return
        watermark = max(max_event_time, prev_open_from + lateness) - lateness
        open_from = timestamp_ntz_literal(
            watermark.replace(minute=0, second=0, microsecond=0)
        )

        stored_stats = (
            self._state.read()
            .where(F.isnull("open_from"))
            .select(*MART_KEY, *BED_STATS_COLUMNS)
        )
        batch_stats = aggregate_region_hours(
            events.where(~is_late), hospitals, "event_time"
        )
        with cached(
            stored_stats.unionByName(batch_stats)
            .groupBy(*MART_KEY)
            .agg(*merge_bed_stats_aggs())
        ) as stats:
            closed_hours = stats.where(stats.stat_hour < open_from).select(
                *MART_KEY, *mart_metrics()
            )
            if not closed_hours.isEmpty():
                mart.append(closed_hours.withColumn("created_at", korean_now()), label)
            progress = events.sparkSession.range(1, numPartitions=1).select(
                open_from.alias("open_from"),
                F.lit(prev_late_count + late_count).alias("late_events"),
            )
            open_hours = stats.where(stats.stat_hour >= open_from)
            self._state.replace(
                open_hours.unionByName(progress, allowMissingColumns=True), label
            )
        if late_count:
            log.warning(
                "Dropped %d events of closed hours, %d in all",
                late_count,
                prev_late_count + late_count,
            )


def start_closed_hours(
    records: DataFrame,
    hospitals_path: str,
    target: str,
    schedule: Schedule,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append each hour to the mart once, when event time reaches `lateness` past the hour's end.

    Events for a closed hour are dropped and counted, so state is kept for the open hours only. An
    event cannot advance the watermark beyond its arrival time: one that is future-dated by clock
    skew counts toward its own hour but does not close other hours early.
    """
    spark = records.sparkSession
    mart = mart_table(spark, target)
    finalizer = HourlyWindowFinalizer(spark, schedule.checkpoint)

    def write_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            hospitals = read_table(batch.sparkSession, hospitals_path, ER_HOSPITALS)
            finalizer.apply(batch, hospitals, mart, lateness, label)

    events = usable_events(records).select("hpid", "event_time", "hvec", "logged_at")
    return start_stream(events, write_batch, schedule)


def stream_hourly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream and return the hourly regional mart by event time, including late events."""
    target, schedule = scratch_run(spark, "live-mart")
    records = load_stream(spark, data_dir, "bed_topic")
    hospitals_path = table_location(data_dir, "er_hospitals")
    start_hourly_status(records, hospitals_path, target, schedule).awaitTermination()
    return decimals_as_doubles(
        live_mart_table(spark, target).read().select(*MART_KEY, *METRIC_COLUMNS)
    )


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream and return the finalized hours, excluding the latest ones still open."""
    target, schedule = scratch_run(spark, "closed-hours")
    records = load_stream(spark, data_dir, "bed_topic")
    hospitals_path = table_location(data_dir, "er_hospitals")
    start_closed_hours(records, hospitals_path, target, schedule).awaitTermination()
    return decimals_as_doubles(
        mart_table(spark, target).read().select(*MART_KEY, *METRIC_COLUMNS)
    )
