"""Training examples and features for hour-ahead hospital predictions.

A hospital's seasonal profile consists of its median bed count, its `spread` (half the interdecile
range) and the first harmonics of its daily cycle. Features are scaled by `spread`, so one model
works for hospitals of every size.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedpulse.functions.clock import HOUR, hour_start, interval
from bedpulse.functions.text import is_non_empty

TEST_PERIOD = timedelta(hours=24)

_HARMONICS = (1, 2)

# Counts more than this many spreads from the median are treated as data entry errors.
_OUTLIER_SPREADS = 6

# Fallback spread for hospitals not seen during training.
_DEFAULT_SPREAD = 5.0

# Hours of flat pseudo-observations, which shrink the seasonality of hospitals with little history.
_PRIOR_HOURS = 6

# A count that stays constant over at least this many readings in an hour is probably stale.
_STUCK_READING_THRESHOLD = 6


def get_hourly_values(observations: DataFrame) -> DataFrame:
    """Return the latest count (`hvec`) per hospital and hour, flagging stale hours as `frozen`."""
    is_frozen = (F.min("hvec") == F.max("hvec")) & (
        F.count("*") >= _STUCK_READING_THRESHOLD
    )
    latest_count = F.max_by("hvec", F.struct("created_at", "id"))
    return (
        observations.where(is_non_empty("hpid") & F.isnotnull("hvec"))
        .groupBy("hpid", hour_start("created_at").alias("stat_hour"))
        .agg(latest_count.alias("hvec"), is_frozen.alias("frozen"))
    )


def build_examples(hourly_values: DataFrame) -> DataFrame:
    """Build one example per hourly value, with the following hour as its `target_hour`.

    `actual_hvec` is the target hour's value, or null if it is missing or not yet observed.
    """
    # With one row per hour, each hospital's window partition grows by under 9,000 rows a year.
    hospital_window = Window.partitionBy("hpid").orderBy("stat_hour")
    next_row = F.lead(F.struct("stat_hour", "hvec")).over(hospital_window)
    target_hour = F.col("stat_hour") + interval(HOUR)
    return hourly_values.select(
        "hpid",
        target_hour.alias("target_hour"),
        F.col("hvec").alias("previous_hvec"),
        F.when(next_row.stat_hour == target_hour, next_row.hvec).alias("actual_hvec"),
        "frozen",
    )


def _fourier_terms(hour_of_day: Column) -> dict[str, Column]:
    angle = hour_of_day * (2 * math.pi / 24)
    return {
        f"{func.__name__}_{n}": func(angle * n)
        for n in _HARMONICS
        for func in (F.cos, F.sin)
    }


def fit_seasonality(training_examples: DataFrame) -> DataFrame:
    """Fit daily seasonal profiles, returning one row per hospital."""
    deciles = F.percentile("previous_hvec", [0.1, 0.5, 0.9]).over(
        Window.partitionBy("hpid")
    )
    scaled_count = F.expr("greatest(-3, least(3, (previous_hvec - typical) / spread))")
    effective_hours = F.count("*") + _PRIOR_HOURS
    terms = _fourier_terms(F.hour("target_hour") - 1)
    return (
        training_examples.withColumn("deciles", deciles)
        .withColumn("typical", F.expr("deciles[1]"))
        .withColumn("spread", F.expr("greatest((deciles[2] - deciles[0]) / 2, 1)"))
        .groupBy("hpid", "typical", "spread")
        .agg(
            (F.sum(scaled_count) / effective_hours).alias("offset"),
            *[
                (2 * F.sum(scaled_count * term) / effective_hours).alias(name)
                for name, term in terms.items()
            ],
        )
    )


def with_features(examples: DataFrame, seasonality: DataFrame) -> DataFrame:
    """Add the hospital's `spread`, the feature columns and the regression target `change`.

    - `headroom`: the current free bed count, or the seasonal baseline if the count is an outlier.
    - `drift`: the change in the seasonal baseline from this hour to the next.
    - `pull`: how far the count is below the seasonal baseline (mean reversion).
    - `stuck`: 1 if frozen while full, -1 if frozen with free beds, otherwise 0.

    `change` is null if the actual count is missing or an outlier.
    """

    def estimate_baseline(hour_of_day: Column) -> Column:
        components = [
            F.col(name) * term for name, term in _fourier_terms(hour_of_day).items()
        ]
        scaled_count = sum(components, F.col("offset"))
        return F.coalesce(
            F.col("typical") + scaled_count * F.col("spread"), "previous_hvec"
        )

    def is_outlier(col_name: str) -> str:
        return f"abs({col_name} - typical) > {_OUTLIER_SPREADS} * spread"

    return (
        examples.join(seasonality, "hpid", "left")
        .select(
            *examples.columns,
            "typical",
            F.coalesce("spread", F.lit(_DEFAULT_SPREAD)).alias("spread"),
            estimate_baseline(F.hour("target_hour") - 1).alias("usual_now"),
            estimate_baseline(F.hour("target_hour")).alias("usual_next"),
        )
        .withColumn(
            "outset",
            F.expr(f"if({is_outlier('previous_hvec')}, usual_now, previous_hvec)"),
        )
        .selectExpr(
            *examples.columns,
            "spread",
            "outset / spread AS headroom",
            "if(frozen, 0, (usual_next - usual_now) / spread) AS drift",
            "if(frozen, 0, (usual_now - outset) / spread) AS pull",
            "if(frozen, if(outset <= 0, 1D, -1D), 0D) AS stuck",
            f"if({is_outlier('actual_hvec')}, NULL, (actual_hvec - outset) / spread) AS change",
        )
    )
