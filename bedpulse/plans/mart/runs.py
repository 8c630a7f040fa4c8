"""The scheduled hourly mart job and its three write modes: append, replace and insert-missing.

All runs in a batch share one scan of the observations and one commit, so each run's write is
atomic.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.clock import (
    timestamp_ntz_literal,
    to_hour_index,
    hour_start,
    timestamp_to_utc_ntz,
    from_hour_index,
    utc_to_korea,
)
from bedpulse.functions.numbers import decimals_as_doubles
from bedpulse.operators.latest import get_latest_rows
from bedpulse.plans.mart.rollup import (
    METRIC_COLUMNS,
    MART_KEY,
    hourly_status,
    mart_table,
)
from bedpulse.plans.observations.table import loaded_between
from bedpulse.scratch import cached, scratch_folder
from bedpulse.sinks.parquet import Report
from bedpulse.sinks.tables import SlicedTable, Table
from bedpulse.sources.tables import load, load_all

log = logging.getLogger(__name__)

_HOURS_PER_CHUNK = 24 * 366


def single_run(
    spark: SparkSession, start: datetime, end: datetime, run_id: int
) -> DataFrame:
    """Return a single-row runs DataFrame for the UTC interval `start` to `end`, started now."""
    return spark.range(run_id, run_id + 1, numPartitions=1).select(
        F.col("id").alias("run_id"),
        timestamp_ntz_literal(start).alias("data_interval_start"),
        timestamp_ntz_literal(end).alias("data_interval_end"),
        timestamp_to_utc_ntz(F.current_timestamp()).alias("started_at"),
    )


def aligned_ranges(runs: DataFrame) -> DataFrame:
    """Return each run's [start, end) interval in Korean time, both bounds floored to the hour."""
    start, end = (
        from_hour_index(to_hour_index(utc_to_korea(F.col(name))))
        for name in ("data_interval_start", "data_interval_end")
    )
    return runs.select(
        "run_id",
        start.alias("range_start"),
        end.alias("range_end"),
        utc_to_korea(F.col("started_at")).alias("created_at"),
    )


def run_log_table(spark: SparkSession, mart_location: str) -> Table:
    """Return the table that logs the `aligned_ranges` of every run started on the mart."""
    schema = """
        run_id bigint, range_start timestamp_ntz, range_end timestamp_ntz, created_at timestamp_ntz
    """
    return Table(spark, f"{mart_location}/_runs", schema)


def _explode_hours(
    ranges: DataFrame, first_hour: Column, last_hour: Column
) -> DataFrame:
    """Explode to one row per `stat_hour` from index `first_hour` to `last_hour`, inclusive.

    Ranges are split into one-year chunks, so an outlier date cannot build a huge array in one task.
    """
    chunk_starts = F.sequence(first_hour, last_hour, F.lit(_HOURS_PER_CHUNK))
    hours = F.sequence(
        "stretch", F.least(F.col("stretch") + _HOURS_PER_CHUNK - 1, last_hour)
    )
    return (
        ranges.withColumn("stretch", F.explode(chunk_starts))
        .repartition("stretch")
        .withColumn("hour", F.explode(hours))
        .select(*ranges.columns, from_hour_index(F.col("hour")).alias("stat_hour"))
    )


def covered_hours(runs: DataFrame) -> DataFrame:
    """Return one row per run and `stat_hour` in its range, turning range joins into equi-joins."""
    start, end = (to_hour_index(F.col(name)) for name in ("range_start", "range_end"))
    ranges = aligned_ranges(runs).where("range_start < range_end")
    return _explode_hours(ranges, start, end - 1).select(
        "run_id", "created_at", "stat_hour"
    )


def _log_and_aggregate_runs(
    runs: DataFrame,
    observations: DataFrame,
    directory: DataFrame,
    mart: Table,
    label: str,
) -> DataFrame:
    """Log each run's range and aggregate observations from the earliest start to the latest end."""
    ranges = aligned_ranges(runs)
    run_log_table(runs.sparkSession, mart.commits.location).append(ranges, label)
    bounds = ranges.where("range_start < range_end").agg(
        F.min("range_start"), F.max("range_end")
    )
    start, end = bounds.first()
    log.info("The load covers %s to %s", start, end)
    observations_in_range = loaded_between(
        observations, start or datetime.max, end or datetime.min
    )
    return hourly_status(observations_in_range, directory)


def append_runs(
    runs: DataFrame,
    observations: DataFrame,
    directory: DataFrame,
    mart: Table,
    label: str = "",
) -> Report:
    """Append every run's rows. Overlapping runs each append rows for the same hour."""
    hourly_metrics = _log_and_aggregate_runs(runs, observations, directory, mart, label)
    return mart.append(hourly_metrics.join(covered_hours(runs), "stat_hour"), label)


def replace_runs(
    runs: DataFrame,
    observations: DataFrame,
    directory: DataFrame,
    mart: SlicedTable,
    label: str = "",
) -> Report:
    """Overwrite the hours that the runs cover, clearing any that have no new rows.

    Only the rows for those hours are written; the rest of the mart is not read.
    """
    latest_runs = get_latest_rows(
        covered_hours(runs), ["stat_hour"], ["created_at", "run_id"]
    )
    hourly_metrics = _log_and_aggregate_runs(runs, observations, directory, mart, label)
    return mart.replace_slices(
        latest_runs, hourly_metrics.join(latest_runs, "stat_hour"), label
    )


def insert_missing(
    runs: DataFrame,
    observations: DataFrame,
    directory: DataFrame,
    mart: Table,
    label: str = "",
) -> Report:
    """Insert missing (hour, region) keys, attributing each to the first run that covers it."""
    first_runs = (
        covered_hours(runs)
        .groupBy("stat_hour")
        .agg(F.min(F.struct("created_at", "run_id")).alias("run"))
        .select("stat_hour", "run.*")
    )
    existing_keys = mart.read().selectExpr(
        "stat_hour AS stored_hour", "region AS stored_region"
    )
    join_condition = F.expr("stat_hour = stored_hour AND region <=> stored_region")
    hourly_metrics = _log_and_aggregate_runs(runs, observations, directory, mart, label)
    with cached(hourly_metrics.join(first_runs, "stat_hour")) as candidates:
        missing_rows = candidates.join(existing_keys, join_condition, "left_anti")
        inserted_count = mart.append(missing_rows, label).get("rows", 0)
        report = {
            "inserted": inserted_count,
            "skipped": candidates.count() - inserted_count,
        }
    log.info("Loaded the missing hours: %s", report)
    return report


def audit_run_coverage(runs: DataFrame, observations: DataFrame) -> DataFrame:
    """Report run coverage for every hour from the first observation to the last."""
    hourly_counts = observations.groupBy(
        hour_start("created_at").alias("stat_hour")
    ).count()
    bounds = hourly_counts.agg(
        F.min("stat_hour").alias("first"), F.max("stat_hour").alias("last")
    )
    hour_spine = _explode_hours(
        bounds, to_hour_index(F.col("first")), to_hour_index(F.col("last"))
    )
    runs_per_hour = (
        covered_hours(runs)
        .groupBy("stat_hour")
        .agg(
            F.count("*").alias("runs"),
            F.max_by("run_id", F.struct("created_at", "run_id")).alias("last_run_id"),
        )
    )
    run_count = F.zeroifnull("runs")
    status = (
        F.when(run_count == 0, "missed")
        .when(run_count == 1, "once")
        .otherwise("repeated")
    )
    return (
        hour_spine.join(hourly_counts, "stat_hour", "left")
        .join(runs_per_hour, "stat_hour", "left")
        .select(
            "stat_hour",
            run_count.alias("run_count"),
            "last_run_id",
            F.zeroifnull("count").alias("observations"),
            status.alias("status"),
        )
    )


def _load_run_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_all(spark, data_dir, "hourly_runs", "er_realtime", "er_hospitals")


def _copy_stored_mart(spark: SparkSession, data_dir: str) -> Table:
    mart = mart_table(spark, scratch_folder(spark, "mart"))
    mart.replace(load(spark, data_dir, "er_hourly_status"))
    return mart


def hourly_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the scheduled runs append to an empty mart."""
    mart = mart_table(spark, scratch_folder(spark, "mart"))
    append_runs(*_load_run_inputs(spark, data_dir), mart)
    return decimals_as_doubles(
        mart.read().select("run_id", *MART_KEY, *METRIC_COLUMNS, "created_at")
    )


def hourly_status_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored mart after each run overwrites its hours, which makes runs idempotent."""
    mart = _copy_stored_mart(spark, data_dir)
    replace_runs(*_load_run_inputs(spark, data_dir), mart)
    return decimals_as_doubles(
        mart.read().selectExpr(*MART_KEY, "id AS stored_id", *METRIC_COLUMNS)
    )


def hourly_status_insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the (hour, region) keys missing from the mart and return the inserted rows."""
    mart = _copy_stored_mart(spark, data_dir)
    insert_missing(*_load_run_inputs(spark, data_dir), mart)
    inserted = mart.read_commits(mart.commits.current()[-1:])
    return decimals_as_doubles(inserted.select(*MART_KEY, "run_id", *METRIC_COLUMNS))


def hourly_run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which hours the scheduler skips or repeats, with their observation counts."""
    return audit_run_coverage(*load_all(spark, data_dir, "hourly_runs", "er_realtime"))
