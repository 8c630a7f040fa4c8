"""Aggregate observations by hour and region."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.beds import merge_bed_stats_aggs, bed_stats_aggs
from bedpulse.functions.clock import hour_start, korean_now
from bedpulse.functions.numbers import decimals_as_doubles, rounded_ratio
from bedpulse.functions.text import is_non_empty
from bedpulse.operators.joins import fits_broadcast
from bedpulse.schemas import ER_HOURLY_STATUS, HOURLY_METRICS
from bedpulse.scratch import measure_size, scratch_folder
from bedpulse.sinks.parquet import Report
from bedpulse.sinks.tables import SlicedTable, Table
from bedpulse.sources.tables import load, load_all

MART_KEY = ("stat_hour", "region")
METRIC_COLUMNS = ("avg_beds", "zero_count", "total_hospitals", "saturation_pct")

NATIONWIDE_MART_SCHEMA = (
    f"{HOURLY_METRICS}, distinct_hospitals bigint, saturated_hospitals bigint"
)


def mart_table(spark: SparkSession, location: str) -> SlicedTable:
    """Return the mart. Only rows imported from a database have an `id`; `run_id` tracks the run."""
    return SlicedTable(
        spark, location, f"{ER_HOURLY_STATUS}, run_id bigint", "stat_hour"
    )


def mart_metrics() -> list[Column]:
    """Derive metrics from bed stats. Despite its name, `total_hospitals` counts observations."""
    return [
        rounded_ratio(F.col("beds_sum"), F.col("beds_count"), 2).alias("avg_beds"),
        F.col("saturated").alias("zero_count"),
        F.col("observations").alias("total_hospitals"),
        rounded_ratio(F.col("saturated") * 100, F.col("observations"), 1).alias(
            "saturation_pct"
        ),
    ]


def aggregate_by_region(hospital_hours: DataFrame, directory: DataFrame) -> DataFrame:
    """Roll up bed stats per `hpid` and `stat_hour` to the directory region."""
    joined = hospital_hours.join(directory.select("hpid", "region"), "hpid")
    return joined.groupBy(*MART_KEY).agg(*merge_bed_stats_aggs())


def aggregate_region_hours(
    observations: DataFrame, directory: DataFrame, time_col: str
) -> DataFrame:
    """Aggregate bed stats by hour of `time_col` and directory region, dropping unmatched hospitals.

    A small directory is broadcast, so only aggregated rows are shuffled. A large one is joined
    after pre-aggregating by hospital and hour, which avoids skew from high-volume hospitals.
    """
    bed_counts = observations.select(
        "hpid", "hvec", hour_start(time_col).alias("stat_hour")
    )
    regions = measure_size(directory.select("hpid", "region"))
    if fits_broadcast(regions):
        return (
            bed_counts.join(F.broadcast(regions.rows), "hpid")
            .groupBy(*MART_KEY)
            .agg(*bed_stats_aggs())
        )
    return aggregate_by_region(
        bed_counts.groupBy("hpid", "stat_hour").agg(*bed_stats_aggs()), directory
    )


def hourly_status(
    observations: DataFrame, directory: DataFrame, time_col: str = "created_at"
) -> DataFrame:
    """Compute mart rows for all `observations`, bucketed by `time_col` (load time by default)."""
    return aggregate_region_hours(observations, directory, time_col).select(
        *MART_KEY, *mart_metrics()
    )


def backfill_mart(
    observations: DataFrame, directory: DataFrame, target_path: str, label: str = ""
) -> Report:
    """Rebuild the mart at `target_path` from the full history."""
    mart_rows = hourly_status(observations, directory).withColumn(
        "created_at", korean_now()
    )
    return mart_table(observations.sparkSession, target_path).replace(mart_rows, label)


def nationwide_status(observations: DataFrame) -> DataFrame:
    """Compute mart metrics and distinct hospital counts by phone region, without the directory."""
    has_hpid = is_non_empty("hpid")
    return (
        observations.groupBy(
            hour_start("created_at").alias("stat_hour"), "region", "hpid"
        )
        .agg(*bed_stats_aggs())
        .groupBy(*MART_KEY)
        .agg(
            *merge_bed_stats_aggs(),
            F.count_if(has_hpid).alias("distinct_hospitals"),
            F.count_if(has_hpid & (F.col("saturated") > 0)).alias(
                "saturated_hospitals"
            ),
        )
        .select(*MART_KEY, *mart_metrics(), "distinct_hospitals", "saturated_hospitals")
    )


def build_nationwide_mart(
    observations: DataFrame, target_path: str, label: str = ""
) -> Report:
    """Overwrite the nationwide mart at `target_path`."""
    table = Table(observations.sparkSession, target_path, NATIONWIDE_MART_SCHEMA)
    return table.replace(nationwide_status(observations), label)


def hourly_status_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly regional mart for the whole stored history in one run."""
    target_path = scratch_folder(spark, "mart")
    backfill_mart(
        *load_all(spark, data_dir, "er_realtime", "er_hospitals"), target_path
    )
    return decimals_as_doubles(
        mart_table(spark, target_path).read().select(*MART_KEY, *METRIC_COLUMNS)
    )


def hourly_status_nationwide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nationwide hourly mart, including hospitals missing from the directory."""
    target_path = scratch_folder(spark, "nationwide")
    build_nationwide_mart(load(spark, data_dir, "er_realtime"), target_path)
    return decimals_as_doubles(Table(spark, target_path, NATIONWIDE_MART_SCHEMA).read())
