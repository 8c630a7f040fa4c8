"""Data quality checks for reporting gaps, frozen readings and outliers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedpulse.functions.clock import STALE_AFTER, interval, seconds, time_window
from bedpulse.functions.text import is_non_empty
from bedpulse.operators.joins import lookup_join
from bedpulse.operators.ordered import Ordering, compare_with_next, with_row_number
from bedpulse.operators.runs import collapse_runs
from bedpulse.plans.observations.table import HOSPITAL_TIMELINE, LOAD_TIMELINE, readings
from bedpulse.schemas import BED_COUNTS
from bedpulse.scratch import materialize
from bedpulse.sources.tables import load

FROZEN_AFTER = timedelta(hours=3)

# Outlier threshold, in median absolute deviations from the hospital's median.
OUTLIER_SCORE = 10

# A week has at most 672 15-minute windows, regardless of how often a hospital reports.
_INTERVAL_ORDERING = Ordering(("hpid",), "first_at", timedelta(days=7))


def _gap_intervals(observations: DataFrame) -> DataFrame:
    """Return `gap_start` and `gap_end` for each hospital's gaps of over three poll intervals."""
    # Windows are as long as the threshold, so a gap cannot fit inside one and only each window's
    # first and last timestamps are needed.
    window_bounds = (
        observations.where(is_non_empty("hpid"))
        .groupBy("hpid", time_window("created_at", STALE_AFTER).start)
        .agg(
            F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
        )
        .select("hpid", "first_at", "last_at")
    )
    is_gap = F.col("next.first_at") - F.col("last_at") > interval(STALE_AFTER)
    gaps = compare_with_next(window_bounds, _INTERVAL_ORDERING, ["first_at"], is_gap)
    return gaps.selectExpr("hpid", "last_at AS gap_start", "next.first_at AS gap_end")


def find_gaps(observations: DataFrame) -> DataFrame:
    """Find each hospital's gaps of over three poll intervals and count the loads missed in each."""
    load_times = observations.select("created_at").distinct()
    loads = materialize(with_row_number(load_times, LOAD_TIMELINE, "load_no"), "loads")
    return (
        _gap_intervals(observations)
        .transform(
            lookup_join, loads.renamed("gap_start", "load_before"), ["gap_start"]
        )
        .transform(lookup_join, loads.renamed("gap_end", "load_after"), ["gap_end"])
        .select(
            "hpid",
            "gap_start",
            "gap_end",
            seconds(F.expr("gap_end - gap_start")).alias("gap_seconds"),
            F.expr("load_after - load_before - 1").alias("loads_missed"),
        )
    )


def find_frozen_readings(observations: DataFrame) -> DataFrame:
    """Find gap-free runs of readings whose bed counts are unchanged for at least three hours."""
    runs = collapse_runs(
        readings(observations, "hvoc", "hvgc").withColumn("readings", F.lit(1)),
        HOSPITAL_TIMELINE,
        same=BED_COUNTS,
        measures={"readings": F.sum},
        max_gap=STALE_AFTER,
        min_length=FROZEN_AFTER,
    )
    period_cols = ("first_at AS started_at", "last_at AS ended_at")
    return runs.selectExpr("hpid", *period_cols, "readings", *BED_COUNTS)


def find_outliers(observations: DataFrame) -> DataFrame:
    """Find bed count outliers using each hospital's exact median and median absolute deviation.

    Both medians are computed from a per-hospital histogram, which has one row per distinct bed
    count regardless of how often the hospital reports.
    """

    def weighted_median(value_expr: str) -> Column:
        return F.expr(f"percentile({value_expr}, 0.5, count)").over(
            Window.partitionBy("hpid")
        )

    valid_observations = observations.where(is_non_empty("hpid") & F.isnotnull("hvec"))
    outliers = (
        valid_observations.groupBy("hpid", "hvec")
        .count()
        .withColumn("median_hvec", weighted_median("hvec"))
        .withColumn("deviation", weighted_median("abs(hvec - median_hvec)"))
        .selectExpr("hpid", "hvec", "median_hvec", "greatest(deviation, 1) AS spread")
        .withColumn("score", F.expr("(hvec - median_hvec) / spread"))
        .where(F.abs("score") > OUTLIER_SCORE)
    )
    rows = valid_observations.select("id", "hpid", "created_at", "hvec")
    flagged = lookup_join(
        rows, materialize(outliers, "outliers"), ["hpid", "hvec"], rescan=True
    )
    return flagged.select(*rows.columns, "median_hvec", "spread", "score")


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each hospital's data, distinguishing them from pipeline-wide outages."""
    return find_gaps(load(spark, data_dir, "er_realtime"))


def frozen_bed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hospitals that send the same bed counts for hours, which suggests stale data."""
    return find_frozen_readings(load(spark, data_dir, "er_realtime"))


def bed_count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-hospital bed count outliers, which distort averages and rankings."""
    return find_outliers(load(spark, data_dir, "er_realtime"))
