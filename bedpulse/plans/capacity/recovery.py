"""Recovery time: how long a saturated hospital takes to report a free bed again."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedpulse.functions.clock import POLL_INTERVAL, seconds
from bedpulse.plans.capacity.episodes import find_saturation_episodes
from bedpulse.sources.tables import load

_POLL_MINUTES = POLL_INTERVAL.seconds // 60


def recovery_curves(episodes: DataFrame) -> DataFrame:
    """Estimate the probability of recovery within `minutes`, by episode start hour.

    Durations are rounded to whole poll intervals. Episodes with no observed recovery are
    right-censored (Kaplan-Meier estimator); dropping them would overstate the recovery rate.
    """
    duration = seconds(F.coalesce("recovered_at", "last_full_at") - F.col("started_at"))
    minutes = F.round(duration / POLL_INTERVAL.seconds).cast("bigint") * _POLL_MINUTES
    hour_window = Window.partitionBy("start_hour")
    survival = F.product(1 - F.col("recovered") / F.col("watched")).over(
        hour_window.orderBy("minutes")
    )
    return (
        episodes.groupBy(
            F.hour("started_at").alias("start_hour"), minutes.alias("minutes")
        )
        .agg(F.count("*").alias("ended"), F.count("recovered_at").alias("recovered"))
        .withColumn(
            "watched", F.sum("ended").over(hour_window.orderBy(F.desc("minutes")))
        )
        .withColumn("probability", 1 - survival)
        .select("start_hour", "minutes", "watched", "recovered", "probability")
    )


def saturation_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of recovering from saturation within a given time, by start hour."""
    return recovery_curves(
        find_saturation_episodes(load(spark, data_dir, "er_realtime"))
    )
