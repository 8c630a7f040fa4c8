"""Maintenance of the stored mart, where reruns have left duplicate (hour, region) keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.clock import to_hour_index, from_hour_index
from bedpulse.functions.numbers import decimals_as_doubles, percentage
from bedpulse.plans.mart.rollup import METRIC_COLUMNS, MART_KEY, hourly_status
from bedpulse.schemas import ER_HOURLY_STATUS
from bedpulse.scratch import scratch_folder
from bedpulse.sinks.parquet import Report
from bedpulse.sinks.tables import Table
from bedpulse.sources.tables import load, load_all

REPAIRED_MART_SCHEMA = f"{ER_HOURLY_STATUS}, copies bigint, conflicting boolean"


def deduplicate_mart(mart: DataFrame) -> DataFrame:
    """Keep the latest row per hour and region, adding a `copies` count and `conflicting` flag."""
    metrics = F.struct(*METRIC_COLUMNS)
    return (
        mart.groupBy(*MART_KEY)
        .agg(
            F.max(F.struct("created_at", "id", *METRIC_COLUMNS)).alias("last"),
            F.count("*").alias("copies"),
            (F.min(metrics) != F.max(metrics)).alias("conflicting"),
        )
        .select(*MART_KEY, "last.*", "copies", "conflicting")
    )


def repair_mart(mart: DataFrame, target_path: str, label: str = "") -> Report:
    """Commit the deduplicated `mart` to `target_path`, which may also be its source."""
    table = Table(mart.sparkSession, target_path, REPAIRED_MART_SCHEMA)
    return table.replace(
        deduplicate_mart(mart), label, removed=F.sum(F.col("copies") - 1)
    )


def reconcile(
    mart: DataFrame, observations: DataFrame, directory: DataFrame
) -> DataFrame:
    """Compare the mart with recomputed metrics, starting at the hour of the first observation."""
    first_hour = observations.agg(
        from_hour_index(to_hour_index(F.min("created_at")))
    ).scalar()
    stored = deduplicate_mart(mart.where(F.col("stat_hour") >= first_hour))
    recomputed = hourly_status(observations, directory)
    combined = stored.select(
        *MART_KEY, F.struct(*METRIC_COLUMNS).alias("stored")
    ).unionByName(
        recomputed.select(*MART_KEY, F.struct(*METRIC_COLUMNS).alias("fresh")),
        allowMissingColumns=True,
    )
    status = (
        F.when(F.isnull("stored"), "missing")
        .when(F.isnull("fresh"), "unsupported")
        .when(
            F.expr(
                " AND ".join(
                    f"stored.{name} <=> fresh.{name}" for name in METRIC_COLUMNS
                )
            ),
            "equal",
        )
        .otherwise("different")
    )
    output_metrics = {
        "total": "total_hospitals",
        "zero": "zero_count",
        "avg": "avg_beds",
    }
    return (
        combined.groupBy(*MART_KEY)
        .agg(F.max("stored").alias("stored"), F.max("fresh").alias("fresh"))
        .select(
            *MART_KEY,
            status.alias("status"),
            *[
                F.col(f"{side}.{metric}").alias(f"{side}_{suffix}")
                for suffix, metric in output_metrics.items()
                for side in ("stored", "fresh")
            ],
        )
        .transform(decimals_as_doubles)
    )


def daily_status(mart: DataFrame) -> DataFrame:
    """Aggregate the mart by day and region, weighting hourly means by observation count."""
    total_weight = F.sum(F.when(F.isnotnull("avg_beds"), F.col("total_hospitals")))
    weighted_beds = F.sum(F.col("avg_beds") * F.col("total_hospitals")).cast("double")
    return (
        deduplicate_mart(mart)
        .groupBy(F.to_date("stat_hour").alias("stat_date"), "region")
        .agg(
            F.count("*").alias("hours_present"),
            F.sum("zero_count").alias("zero_count"),
            F.sum("total_hospitals").alias("total_hospitals"),
            percentage(F.sum("zero_count"), F.sum("total_hospitals")).alias(
                "saturation_pct"
            ),
            F.try_divide(weighted_beds, total_weight).alias("avg_beds"),
            F.expr("min_by(stat_hour, struct(-saturation_pct, stat_hour))").alias(
                "peak_hour"
            ),
        )
    )


def hourly_status_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored mart deduplicated to one row per hour and region."""
    target_path = scratch_folder(spark, "mart")
    repair_mart(load(spark, data_dir, "er_hourly_status"), target_path)
    repaired = decimals_as_doubles(
        Table(spark, target_path, REPAIRED_MART_SCHEMA).read()
    )
    return repaired.select(
        *MART_KEY, "id", *METRIC_COLUMNS, "created_at", "copies", "conflicting"
    )


def hourly_status_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rows of the stored mart that are missing, outdated or without observations."""
    return reconcile(
        *load_all(spark, data_dir, "er_hourly_status", "er_realtime", "er_hospitals")
    )


def daily_status_from_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the hourly mart up to days for long-range charts, without double-counting reruns."""
    return daily_status(load(spark, data_dir, "er_hourly_status"))
