"""Incremental hourly aggregates that use the output table as their only state."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedpulse.functions.clock import timestamp_ntz_literal
from bedpulse.scratch import cached
from bedpulse.sinks.tables import KeyedTable


def upsert_totals(
    table: KeyedTable,
    batch_totals: DataFrame,
    merge_aggs: Sequence[Column],
    label: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Merge a batch's totals, one row per key, into the stored totals using `merge_aggs`.

    `table.time` must be a key column with hourly granularity. Only stored rows for the batch's
    hours are merged, and only keys present in the batch are upserted, after applying `transform`.
    """
    hour_column = table.time
    with cached(batch_totals):
        (min_hour,) = batch_totals.agg(F.min(hour_column)).first()
        if min_hour is None:
            return
        batch_hours = batch_totals.select(hour_column).distinct()
        existing = table.read(
            lambda df: df.join(batch_hours, hour_column, "semi"),
            timestamp_ntz_literal(min_hour),
        )
        updates = (
            batch_totals.withColumn("touched", F.lit(True))
            .unionByName(existing, allowMissingColumns=True)
            .groupBy(*table.key)
            .agg(*merge_aggs, F.bool_or("touched").alias("touched"))
            .where("touched")
        )
        table.upsert(transform(updates), label)
