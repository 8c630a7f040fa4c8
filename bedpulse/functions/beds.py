"""Bed count classification and shared metrics.

*Bed stats* are four additive columns (`observations`, `saturated`, `beds_sum`, `beds_count`). They
roll up to any coarser grain, so data can be pre-aggregated before a join or merged across batches
without taking an average of averages.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bedpulse.functions.numbers import percentage

AVAILABLE = "available"
NEAR_SATURATION = "near_saturation"
SATURATED = "saturated"
NO_BAND = "none"

NEAR_SATURATION_THRESHOLD = 10

BED_STATS_COLUMNS = ("observations", "saturated", "beds_sum", "beds_count")


def is_full(beds: str = "hvec") -> Column:
    """Return whether no bed is free. Unlike the 'saturated' band, this includes a count of 0."""
    return F.col(beds) <= 0


def band(beds: str = "hvec") -> Column:
    """Return the dashboard status band. Per its legend, exactly 10 and null have no band."""
    count = F.col(beds)
    return (
        F.when(count < 0, SATURATED)
        .when(count < NEAR_SATURATION_THRESHOLD, NEAR_SATURATION)
        .when(count > NEAR_SATURATION_THRESHOLD, AVAILABLE)
        .otherwise(NO_BAND)
    )


def sum_free_beds() -> Column:
    """Sum the positive bed counts in a group, returning 0 if there are none."""
    return F.expr("coalesce(sum(greatest(hvec, 0)), 0)").alias("free_beds")


def bed_stats_aggs() -> list[Column]:
    """Return aggregate expressions that compute bed stats from observations."""
    return [
        F.count("*").alias("observations"),
        F.count_if(is_full()).alias("saturated"),
        F.sum("hvec").alias("beds_sum"),
        F.count("hvec").alias("beds_count"),
    ]


def merge_bed_stats_aggs() -> list[Column]:
    """Return aggregate expressions that merge partial bed stats."""
    return [F.sum(name).alias(name) for name in BED_STATS_COLUMNS]


def saturation_pct() -> Column:
    """Compute the unrounded percentage of observations with no free bed from bed stats."""
    return percentage("saturated", "observations").alias("saturation_pct")


def avg_beds() -> Column:
    """Compute the unrounded mean bed count from bed stats, or null if no count was reported."""
    return F.try_divide("beds_sum", "beds_count").alias("avg_beds")
