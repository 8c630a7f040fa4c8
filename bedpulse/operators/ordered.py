"""Skew-resistant lag, lead and running aggregates over the ordered rows of each key.

A window partitioned by the key alone would sort a hot key's whole history in one task. These
operators split every sequence into *segments*, process them in parallel, and then combine at most
two rows per segment to handle the boundaries. Results never depend on the segment length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bedpulse.functions.clock import interval, time_window

Aggregate = Callable[[Column | str], Column]

# Temporary columns: a row's segment, and whether it is the first or last row of that segment.
SEGMENT = "_segment"
AT_BOUNDARY = "_at_cut"


@dataclass(frozen=True)
class Ordering:
    """Partitioning by `keys` and ordering by `position`, a non-null timestamp or integer column.

    `segment_length` is in the units of `position`.
    """

    keys: tuple[str, ...]
    position: str
    segment_length: timedelta | int

    def segmented(self, rows: DataFrame) -> DataFrame:
        if isinstance(self.segment_length, timedelta):
            return rows.withColumn(
                SEGMENT, time_window(self.position, self.segment_length).start
            )
        return rows.withColumn(
            SEGMENT, F.expr(f"{self.position} div {self.segment_length}")
        )

    def within_segment(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SEGMENT).orderBy(self.position)

    def across_cuts(self) -> WindowSpec:
        """Return an ordered window over a key's boundary rows; other rows get a partition each."""
        interior_key = F.when(~F.col(AT_BOUNDARY), F.col(self.position))
        return Window.partitionBy(*self.keys, interior_key).orderBy(self.position)


def compare_with_previous(
    rows: DataFrame, ordering: Ordering, columns: Sequence[str], keep: Column
) -> DataFrame:
    """Add `columns` of the preceding row as the struct `previous`, and filter by `keep`.

    `previous` is null for the first row of a key. Positions must be unique within a key.
    Non-boundary rows are filtered early, so the second shuffle is about as small as the result.
    """
    return _with_adjacent_row(rows, ordering, columns, keep, "previous", 1)


def compare_with_next(
    rows: DataFrame, ordering: Ordering, columns: Sequence[str], keep: Column
) -> DataFrame:
    """Like `compare_with_previous`, with the following row as the struct `next`."""
    return _with_adjacent_row(rows, ordering, columns, keep, "next", -1)


def _with_adjacent_row(
    rows: DataFrame,
    ordering: Ordering,
    columns: Sequence[str],
    keep: Column,
    name: str,
    offset: int,
) -> DataFrame:
    adjacent_row = F.lag(F.struct(*columns), offset)
    segment_window = ordering.within_segment()
    at_opposite_boundary = (
        F.lead(ordering.position, offset).over(segment_window).isNull()
    )
    candidates = (
        ordering.segmented(rows)
        .withColumns(
            {name: adjacent_row.over(segment_window), AT_BOUNDARY: at_opposite_boundary}
        )
        .withColumn(AT_BOUNDARY, F.col(AT_BOUNDARY) | F.isnull(name))
        .where(F.col(AT_BOUNDARY) | keep)
    )
    resolved_row = F.coalesce(name, adjacent_row.over(ordering.across_cuts()))
    return (
        candidates.withColumn(name, resolved_row).where(keep).drop(SEGMENT, AT_BOUNDARY)
    )


def with_next_within(
    rows: DataFrame, ordering: Ordering, columns: Sequence[str], horizon: timedelta
) -> DataFrame:
    """Add the time and `columns` of the following row as `next`; null unless within `horizon`.

    Rows near the start of a segment are replicated to the previous one, so one shuffle is enough.
    Timestamps must be unique within a key.
    """
    if horizon > ordering.segment_length:
        raise ValueError("The horizon must not be longer than a segment")
    time = F.col(ordering.position)
    segment = F.col(SEGMENT)
    both_segments = F.array(segment, segment - interval(ordering.segment_length))
    segments = F.when(time - segment < interval(horizon), both_segments).otherwise(
        F.array(segment)
    )
    next_row = F.lead(F.struct(ordering.position, *columns)).over(
        ordering.within_segment()
    )
    within_horizon = F.col("next")[ordering.position] - time <= interval(horizon)
    return (
        ordering.segmented(rows)
        .select(*rows.columns, F.posexplode(segments).alias("_lent", SEGMENT))
        .withColumn("next", next_row)
        .where("_lent = 0")
        .select(*rows.columns, F.when(within_horizon, F.col("next")).alias("next"))
    )


def with_running_aggregate(
    rows: DataFrame,
    ordering: Ordering,
    column: str,
    aggregate: Aggregate,
    backwards: bool = False,
) -> DataFrame:
    """Replace `column` with its running `F.sum`, `F.min` or `F.max` per key.

    If `backwards`, accumulate in descending order. Rows tied on position are all included. Each
    segment starts with a carry-in row that has a null position and holds the aggregate of all
    preceding segments. `rows` is scanned twice.
    """
    direction = F.desc_nulls_first if backwards else F.asc_nulls_first
    segment_window = Window.partitionBy(*ordering.keys, SEGMENT).orderBy(
        direction(ordering.position)
    )
    preceding_segments = (
        Window.partitionBy(*ordering.keys)
        .orderBy(direction(SEGMENT))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segmented = ordering.segmented(rows)
    carry_in_rows = (
        segmented.groupBy(*ordering.keys, SEGMENT)
        .agg(aggregate(column).alias(column))
        .withColumn(column, aggregate(column).over(preceding_segments))
    )
    return (
        segmented.unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumn(column, aggregate(column).over(segment_window))
        .where(F.isnotnull(ordering.position))
        .drop(SEGMENT)
    )


def with_row_number(rows: DataFrame, ordering: Ordering, column: str) -> DataFrame:
    """Add a 1-based row number per key as `column`. Positions must be unique within a key."""
    return with_running_aggregate(
        rows.withColumn(column, F.lit(1)), ordering, column, F.sum
    )
