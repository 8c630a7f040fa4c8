"""Time-weighted capacity metrics that are not biased by how often a hospital reports.

A reading is valid until the hospital's next reading or until it goes stale, whichever comes first.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.beds import sum_free_beds, is_full
from bedpulse.functions.clock import POLL_INTERVAL, STALE_AFTER, interval, time_window
from bedpulse.operators.ordered import with_next_within
from bedpulse.plans.observations.table import HOSPITAL_TIMELINE, readings
from bedpulse.sources.tables import load

_MICROS_PER_SECOND = 1_000_000


def with_validity_intervals(observations: DataFrame, *extra_columns: str) -> DataFrame:
    """Return readings with their half-open validity interval [`created_at`, `held_until`)."""
    stale_at = F.col("created_at") + interval(STALE_AFTER)
    return (
        with_next_within(
            readings(observations, *extra_columns), HOSPITAL_TIMELINE, [], STALE_AFTER
        )
        .withColumn("held_until", F.coalesce("next.created_at", stale_at))
        .drop("next")
    )


def _split_intervals_by_date(intervals: DataFrame) -> DataFrame:
    """Split validity intervals at midnight, giving their duration in `micros` per `stat_date`."""
    before = "(to_date(day.start) AS stat_date, least(held_until, day.end) - created_at AS held)"
    after = "(to_date(day.end) AS stat_date, held_until - day.end AS held)"
    segments = f"if(held_until > day.end, array({before}, {after}), array({before}))"
    return (
        intervals.withColumn("day", time_window("created_at", timedelta(days=1)))
        .selectExpr("hpid", "hvec", f"inline({segments})")
        .withColumn("micros", (F.col("held") * _MICROS_PER_SECOND).cast("bigint"))
    )


def compute_daily_capacity(observations: DataFrame) -> DataFrame:
    """Compute covered time, saturated time and time-weighted free beds per hospital and date."""
    covered_micros = F.sum("micros")
    saturated_micros = F.sum(F.when(is_full(), F.col("micros")).otherwise(0))
    # Sum in two parts so that each stays exact and avoids 64-bit overflow for any bed count.
    bed_micros = F.expr(
        "sum(hvec * (micros div 1000)) * 1000D + sum(hvec * (micros % 1000))"
    )
    return (
        _split_intervals_by_date(with_validity_intervals(observations))
        .groupBy("hpid", "stat_date")
        .agg(
            (covered_micros / _MICROS_PER_SECOND).alias("covered_seconds"),
            (saturated_micros / _MICROS_PER_SECOND).alias("saturated_seconds"),
            (bed_micros / covered_micros).alias("avg_beds"),
            F.min("hvec").alias("min_hvec"),
            F.max("hvec").alias("max_hvec"),
        )
    )


def free_beds_timeline(observations: DataFrame) -> DataFrame:
    """Aggregate the readings valid at each five-minute tick by phone region."""
    just_before = F.col("created_at") - interval(timedelta(microseconds=1))
    max_ticks = STALE_AFTER // POLL_INTERVAL
    ticks = [
        F.col("first_tick") + interval(n * POLL_INTERVAL) for n in range(max_ticks)
    ]
    return (
        with_validity_intervals(observations, "region")
        .withColumn("first_tick", time_window(just_before, POLL_INTERVAL).end)
        .withColumn("tick_at", F.explode(F.array(*ticks)))
        .where("tick_at < held_until")
        .groupBy("tick_at", "region")
        .agg(
            F.count("*").alias("hospitals"),
            F.count_if(is_full()).alias("saturated_hospitals"),
            sum_free_beds(),
            F.expr("-sum(least(hvec, 0))").alias("overflow"),
        )
    )


def hospital_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report saturated time and time-weighted free beds per hospital and day."""
    return compute_daily_capacity(load(spark, data_dir, "er_realtime"))


def region_free_beds_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report free beds per phone region every five minutes, counting each hospital once."""
    return free_beds_timeline(load(spark, data_dir, "er_realtime"))
