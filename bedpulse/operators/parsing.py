"""Helpers to run expensive parsing once per row and in parallel across all cores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluated_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so Spark does not inline it into every filter that uses it."""
    return F.explode(F.array(expr))


def repartition_small_scan(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores; leave larger ones unshuffled.

    A stream's partition count is not known in advance, so it is taken from a batch `scan` of the
    same files, if provided.
    """
    scan = df if scan is None else scan
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if scan.isStreaming or scan.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)
