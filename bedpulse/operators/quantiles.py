"""Exact quantiles of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedpulse.operators.joins import lookup_join
from bedpulse.scratch import materialize


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    bucket: Column,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute the named `percentiles` of `column` per key, using the nearest-rank method.

    A histogram over `bucket`, which must be non-decreasing in `column`, locates the bucket of each
    target rank. Only the distinct values of those buckets are sorted. Values are pre-aggregated to
    counts, so frequent ones cannot skew the join. Null values are ignored; keys must not be null.
    """
    counts = df.where(F.isnotnull(column)).groupBy(*keys, column).count()
    bucketed = materialize(counts.withColumn("bucket", bucket), "quantile-values")
    key_window = Window.partitionBy(*keys)
    histogram = (
        bucketed.rows.groupBy(*keys, "bucket")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "below": F.sum("count").over(key_window.orderBy("bucket"))
                - F.col("count"),
                "total": F.sum("count").over(key_window),
            }
        )
    )
    ranks = {
        name: f"(total * {percent} + 99) div 100"
        for name, percent in percentiles.items()
    }
    contains_rank = " OR ".join(
        f"{rank} - below BETWEEN 1 AND count" for rank in ranks.values()
    )
    target_buckets = materialize(
        histogram.where(contains_rank).drop("count"), "quantile-buckets"
    )

    bucket_window = Window.partitionBy(*keys, "bucket").orderBy(column)
    return (
        lookup_join(bucketed, target_buckets, [*keys, "bucket"])
        .withColumn("reached", F.col("below") + F.sum("count").over(bucket_window))
        .groupBy(*keys)
        .agg(
            *[
                F.expr(f"min({column}) FILTER (WHERE reached >= {rank})").alias(name)
                for name, rank in ranks.items()
            ]
        )
    )
