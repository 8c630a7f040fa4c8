"""Collapse consecutive observations into periods of unchanged state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.beds import is_full
from bedpulse.functions.clock import STALE_AFTER, interval
from bedpulse.functions.text import is_non_empty
from bedpulse.operators.runs import collapse_runs
from bedpulse.plans.observations.table import (
    HOSPITAL_TIMELINE,
    deduplicate_per_load,
    readings,
)
from bedpulse.sources.tables import load


def find_saturation_episodes(observations: DataFrame) -> DataFrame:
    """Return runs of consecutive readings with no free beds.

    `recovered_at` is null if no reading follows the episode within `STALE_AFTER`.
    """
    episodes = collapse_runs(
        readings(observations).withColumns({"full": is_full(), "readings": F.lit(1)}),
        HOSPITAL_TIMELINE,
        same=["full"],
        measures={"readings": F.sum, "hvec": F.min},
        wanted=F.col("full"),
        max_gap=STALE_AFTER,
    )
    has_recovered = F.col("next_at") - F.col("last_at") <= interval(STALE_AFTER)
    return episodes.select(
        "hpid",
        F.col("first_at").alias("started_at"),
        F.col("last_at").alias("last_full_at"),
        F.when(has_recovered, F.col("next_at")).alias("recovered_at"),
        "readings",
        F.col("hvec").alias("min_hvec"),
    )


def find_notice_periods(observations: DataFrame) -> DataFrame:
    """Return runs of consecutive rows with an identical notice. Reporting gaps do not end a run."""
    counters = {
        "observations": F.lit(1),
        "saturated": F.when(is_full(), 1).otherwise(0),
    }
    periods = collapse_runs(
        deduplicate_per_load(observations, ["notice_msg", "hvec"]).withColumns(
            counters
        ),
        HOSPITAL_TIMELINE,
        same=["notice_msg"],
        measures=dict.fromkeys(counters, F.sum),
        wanted=is_non_empty("notice_msg"),
    )
    period_columns = ("first_at AS first_seen", "last_at AS last_seen")
    return periods.selectExpr("hpid", *period_columns, "notice_msg", *counters)


def saturation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's saturation episodes, with minimum bed count and recovery time."""
    return find_saturation_episodes(load(spark, data_dir, "er_realtime"))


def notice_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse notices repeated across observations into the periods in which each was shown."""
    return find_notice_periods(load(spark, data_dir, "er_realtime"))
