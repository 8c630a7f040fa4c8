"""Gaps and islands: find runs of equal values per segment, then merge them across boundaries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bedpulse.functions.clock import interval
from bedpulse.operators.ordered import AT_BOUNDARY, SEGMENT, Aggregate, Ordering


def collapse_runs(
    df: DataFrame,
    ordering: Ordering,
    same: Sequence[str],
    measures: Mapping[str, Aggregate],
    wanted: Column | None = None,
    max_gap: timedelta | None = None,
    min_length: timedelta = timedelta(0),
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with equal values in the `same` columns.

    A gap longer than `max_gap` also ends a run. Only runs whose `same` values satisfy `wanted` and
    that last at least `min_length` are returned. Timestamps must be unique within a key.

    The output has the keys, `same`, `first_at`, `last_at`, `next_at` (the time of the key's next
    row) and the aggregate of each `measures` column, which must be `F.sum`, `F.min` or `F.max`.
    """
    wanted = F.lit(True) if wanted is None else wanted
    output_filter = wanted & (
        F.col("last_at") - F.col("first_at") >= interval(min_length)
    )
    candidate_filter = wanted & ~F.col("_single") if min_length else wanted
    collapser = _RunCollapser(ordering, same, measures, max_gap)

    # Filter early, but keep boundary rows because they are needed to merge runs across segments.
    marked = collapser.mark_rows(df).where(F.col(AT_BOUNDARY) | candidate_filter)
    partial_runs = collapser.merge(marked, SEGMENT).where(
        F.col(AT_BOUNDARY) | output_filter
    )
    complete_runs = collapser.merge(collapser.mark_pieces(partial_runs), "_alone")
    return complete_runs.where(output_filter).drop("_alone", AT_BOUNDARY)


@dataclass(frozen=True)
class _RunCollapser:
    """The steps of `collapse_runs`, operating on partial runs spanning `first_at` to `last_at`."""

    ordering: Ordering
    same: Sequence[str]
    measures: Mapping[str, Aggregate]
    max_gap: timedelta | None

    def mark_rows(self, df: DataFrame) -> DataFrame:
        """Convert rows to partial runs and flag if each `_continues` a run within its segment."""
        window = self._order(SEGMENT)
        previous_at = F.lag("first_at").over(window)
        next_at = F.lead("first_at").over(window)
        run_columns = {
            "last_at": F.col("first_at"),
            "next_at": next_at,
            "_continues": self._continues(window, previous_at),
            "_single": ~self._agrees(window, 1) & ~self._agrees(window, -1),
            AT_BOUNDARY: previous_at.isNull() | next_at.isNull(),
        }
        partial_runs = self.ordering.segmented(df).withColumnRenamed(
            self.ordering.position, "first_at"
        )
        return partial_runs.withColumns(run_columns)

    def mark_pieces(self, partial_runs: DataFrame) -> DataFrame:
        """Flag runs that continue across a boundary; interior runs get a unique `_alone` key."""
        window = self._order("_alone")
        # A segment's first and last partial runs are adjacent in this window but must not merge.
        crosses_boundary = F.lag(SEGMENT).over(window) != F.col(SEGMENT)
        run_columns = {
            "next_at": F.coalesce("next_at", F.lead("first_at").over(window)),
            "_continues": self._continues(window, F.lag("last_at").over(window))
            & crosses_boundary,
        }
        interior_key = F.when(~F.col(AT_BOUNDARY), F.col("first_at"))
        return partial_runs.withColumn("_alone", interior_key).withColumns(run_columns)

    def merge(self, partial_runs: DataFrame, group: str) -> DataFrame:
        """Per key and `group`, merge each partial run flagged `_continues` into its predecessor."""
        running_window = self._order(group).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            partial_runs.withColumn(
                "_run", F.count_if(~F.col("_continues")).over(running_window)
            )
            .groupBy(*self.ordering.keys, group, "_run", *self.same)
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.max_by("next_at", "last_at").alias("next_at"),
                F.bool_or(AT_BOUNDARY).alias(AT_BOUNDARY),
                *[
                    aggregate(name).alias(name)
                    for name, aggregate in self.measures.items()
                ],
            )
            .drop("_run")
        )

    def _order(self, group: str) -> WindowSpec:
        return Window.partitionBy(*self.ordering.keys, group).orderBy("first_at")

    def _agrees(self, window: WindowSpec, offset: int) -> Column:
        """Return whether the partial run at lag `offset` exists and has the same values."""
        values = F.struct(*self.same)
        return values.eqNullSafe(F.lag(values, offset).over(window))

    def _continues(self, window: WindowSpec, previous_at: Column) -> Column:
        if self.max_gap is None:
            return self._agrees(window, 1)
        return self._agrees(window, 1) & (
            F.col("first_at") - previous_at <= interval(self.max_gap)
        )
