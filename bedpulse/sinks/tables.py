"""Parquet tables with an explicit schema and atomic append, replace and upsert operations.

A write may carry a label as an idempotency key, such as a micro-batch id or scheduler run id. A
second write with the same label is a no-op and returns an empty report, which makes retries safe.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bedpulse.functions.clock import to_hour_index
from bedpulse.operators.latest import get_latest_rows
from bedpulse.session import disable_union_output_partitioning
from bedpulse.sinks.commits import COMMIT_COLUMN, Commit, CommitFolder
from bedpulse.sinks.parquet import Report, conform_to_schema, write_parquet

log = logging.getLogger(__name__)

TOMBSTONE_COLUMN = "withdrawn"

_CLEARS_SLICE_COLUMN = "clears_slice"
_HOUR_COLUMN = "hour_no"


class Table:
    """A table made up of the rows in its current commits, as of when it was opened.

    A table used as a streaming source must be `staged`, on a file system with atomic folder renames.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        partition_by: Sequence[str] = (),
        staged: bool = False,
    ):
        # Every job and query opens a table first, so this also covers externally created sessions.
        disable_union_output_partitioning(spark)
        self._spark = spark
        self._partition_by = partition_by
        self.schema = StructType.fromDDL(schema)
        self.commits = CommitFolder(spark, location, staged)

    def read(self) -> DataFrame:
        return self.read_commits(self.commits.current()).drop(COMMIT_COLUMN)

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits, adding a `commit` column that sorts in write order."""
        schema = StructType(list(self.schema)).add(COMMIT_COLUMN, "string")
        if not commits:
            return conform_to_schema(self._spark.range(0), schema).limit(0)
        reader = self._spark.read.schema(schema).option(
            "basePath", self.commits.location
        )
        return reader.parquet(*[commit.path for commit in commits])

    def append(self, rows: DataFrame, label: str = "", **figures: Column) -> Report:
        """Append `rows` and return the row count and the metrics in `figures`."""
        return self._write(rows, self.commits.appending, label, figures)

    def replace(
        self, rows: DataFrame, label: str = "", since: int = 0, **figures: Column
    ) -> Report:
        """Replace the whole table, or the appends from number `since` onward, with `rows`.

        It is safe to derive `rows` from the data being replaced.
        """
        return self._write(
            rows, partial(self.commits.rewriting, since=since), label, figures
        )

    def _write(
        self, rows: DataFrame, begin_commit: Callable, label: str, figures: dict
    ) -> Report:
        if self.commits.holds(label):
            log.info("%s already holds %s", self.commits.location, label)
            return {}
        with begin_commit(label) as path:
            report = write_parquet(rows, path, self.schema, self._partition_by, figures)
        log.info("Committed %s: %s", path, report)
        return report


class SlicedTable(Table):
    """A table whose *slices* (logical partitions by `slice_by`) can be overwritten individually.

    An overwrite appends the new rows and a tombstone that hides the slice's older rows. Appends
    are compacted into one commit once their number exceeds `compact_after`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        slice_by: str,
        compact_after: int = 200,
    ):
        super().__init__(spark, location, f"{schema}, {_CLEARS_SLICE_COLUMN} boolean")
        self._slice_by = slice_by
        self._fold_after = compact_after

    def read(self) -> DataFrame:
        rows = self._unhidden(self.commits.current())
        return rows.where(F.isnull(_CLEARS_SLICE_COLUMN)).drop(
            _CLEARS_SLICE_COLUMN, COMMIT_COLUMN
        )

    def replace_slices(
        self, slices: DataFrame, rows: DataFrame, label: str = ""
    ) -> Report:
        """Overwrite `slices` (must be distinct) with `rows`, clearing any that get no new rows."""
        tombstones = slices.select(
            self._slice_by, F.lit(True).alias(_CLEARS_SLICE_COLUMN)
        )
        changes = rows.unionByName(tombstones, allowMissingColumns=True)
        report = self.append(changes, label, replaced=F.count(_CLEARS_SLICE_COLUMN))
        if len(appends := self.commits.appended()) > self._fold_after:
            self.replace(self._unhidden(appends), since=appends[0].number)
        return report and {**report, "rows": report["rows"] - report["replaced"]}

    def _unhidden(self, commits: Sequence[Commit]) -> DataFrame:
        rows = self.read_commits(commits)
        if len(commits) < 2:
            return rows
        tombstones = (
            self.read_commits(commits[1:])
            .where(_CLEARS_SLICE_COLUMN)
            .select(self._slice_by, COMMIT_COLUMN)
        )
        is_superseded = F.expr(
            f"{self._slice_by} = cleared AND {COMMIT_COLUMN} < cleared_by"
        )
        return rows.join(
            tombstones.toDF("cleared", "cleared_by"), is_superseded, "left_anti"
        )


class KeyedTable:
    """A merge-on-read table with one row per key, for streaming upserts.

    An upsert writes only the changed rows, so its cost scales with the batch size rather than the
    table size. Commits are compacted once their number exceeds `compact_after`.

    Spark cannot skip Parquet row groups using a `timestamp_ntz` predicate. A table with a `time`
    column therefore also stores a numeric hour index, which lets reads skip older data.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        compact_after: int = 60,
        time: str | None = None,
    ):
        self.key, self.time = key, time
        self._versions = Table(
            spark,
            location,
            f"{schema}, {TOMBSTONE_COLUMN} boolean, {_HOUR_COLUMN} bigint",
        )
        self._fold_after = compact_after
        self.commits = self._versions.commits

    def read(
        self,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
        since: Column | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally only those whose `time` is at or after `since`.

        `prefilter` is applied to the stored versions before they are merged, so excluded rows are
        not shuffled. If either filter keeps a version of a key, it must keep all later versions.
        """

        def apply_filters(rows: DataFrame) -> DataFrame:
            if since is not None:
                rows = rows.where(
                    (rows[_HOUR_COLUMN] >= to_hour_index(since))
                    & (rows[self.time] >= since)
                )
            return prefilter(rows) if prefilter else rows

        return self._standing(
            self._last_versions(self.commits.current(), apply_filters)
        )

    def upserted(self, label: str) -> DataFrame:
        """Return the rows inserted or updated by the committed upsert with this label."""
        return self._standing(
            self._versions.read_commits([self.commits.labelled(label)])
        )

    def upsert(self, changes: DataFrame, label: str = "") -> Report:
        """Upsert `changes`, one row per key. A row with `withdrawn` set to true deletes its key."""
        if TOMBSTONE_COLUMN not in changes.columns:
            changes = changes.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        if self.time:
            changes = changes.withColumn(_HOUR_COLUMN, to_hour_index(F.col(self.time)))
        report = self._versions.append(changes, label)
        if len(self.commits.current()) > self._fold_after:
            self._fold()
        return report

    @staticmethod
    def _standing(versions: DataFrame) -> DataFrame:
        return versions.where(~F.col(TOMBSTONE_COLUMN)).drop(
            TOMBSTONE_COLUMN, _HOUR_COLUMN, COMMIT_COLUMN
        )

    def _last_versions(
        self, commits: Sequence[Commit], prefilter: Callable | None = None
    ) -> DataFrame:
        rows = self._versions.read_commits(commits)
        if prefilter:
            rows = prefilter(rows).select(rows.columns)
        return (
            get_latest_rows(rows, self.key, [COMMIT_COLUMN])
            if len(commits) > 1
            else rows
        )

    def _fold(self) -> None:
        """Compact the new upserts, or the whole table once partial compactions accumulate."""
        current_commits = self.commits.current()
        appends = self.commits.appended()
        if 2 * len(appends) > len(current_commits):
            self._versions.replace(
                self._last_versions(appends), since=appends[0].number
            )
        else:
            self._versions.replace(
                self._last_versions(current_commits).where(~F.col(TOMBSTONE_COLUMN))
            )
