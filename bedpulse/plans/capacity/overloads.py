"""Regional overloads: periods when so many hospitals are full that ambulances have few options."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.clock import POLL_INTERVAL, interval
from bedpulse.functions.numbers import percentage
from bedpulse.operators.ordered import Ordering
from bedpulse.operators.runs import collapse_runs
from bedpulse.plans.capacity.holding import free_beds_timeline
from bedpulse.sources.tables import load

OVERLOAD_PCT = 50

_REGION_TIMELINE = Ordering(("region",), "tick_at", timedelta(days=7))


def find_overloads(
    timeline: DataFrame, threshold_pct: float = OVERLOAD_PCT
) -> DataFrame:
    """Find runs of `free_beds_timeline` ticks with at least `threshold_pct` of hospitals full.

    `fewest_hospitals` is the minimum number reporting, which shows how reliable the percentage is.
    """
    saturated_pct = percentage("saturated_hospitals", "hospitals")
    overloads = collapse_runs(
        timeline.withColumns(
            {"peak_pct": saturated_pct, "overloaded": saturated_pct >= threshold_pct}
        ),
        _REGION_TIMELINE,
        same=["overloaded"],
        measures={"peak_pct": F.max, "free_beds": F.min, "hospitals": F.min},
        wanted=F.col("overloaded"),
        max_gap=POLL_INTERVAL,
    )
    return overloads.select(
        "region",
        F.col("first_at").alias("started_at"),
        (F.col("last_at") + interval(POLL_INTERVAL)).alias("ended_at"),
        "peak_pct",
        F.col("free_beds").alias("fewest_beds"),
        F.col("hospitals").alias("fewest_hospitals"),
    )


def region_overloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when at least half of a phone region's reporting hospitals were full at once."""
    return find_overloads(free_beds_timeline(load(spark, data_dir, "er_realtime")))
