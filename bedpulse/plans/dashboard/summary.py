"""Pre-aggregated summary shared by the main panels, so that the history is scanned only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedpulse.functions.beds import merge_bed_stats_aggs, bed_stats_aggs

SUMMARY_KEYS = ("hpid", "region", "hour_of_day")


def summarize(observations: DataFrame, *keys: str) -> DataFrame:
    """Aggregate bed stats, minimum `hvec` and latest `created_at` by a subset of `SUMMARY_KEYS`.

    A panel accepts any summary that includes the grouping keys it needs.
    """
    with_hour = observations.withColumn("hour_of_day", F.hour("created_at"))
    return with_hour.groupBy(*keys).agg(*bed_stats_aggs(), *_min_max_aggregates())


def merge_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two summaries that are both grouped by all `SUMMARY_KEYS`."""
    return (
        left.unionByName(right)
        .groupBy(*SUMMARY_KEYS)
        .agg(*merge_bed_stats_aggs(), *_min_max_aggregates())
    )


def _min_max_aggregates() -> list[Column]:
    return [F.min("hvec").alias("hvec"), F.max("created_at").alias("created_at")]
