"""Helpers for running NumPy code in Spark tasks and materializing intermediate tables."""

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from bedpulse.llm.arrays import prefix_sums
from bedpulse.scratch import ScratchTable, materialize

MEGABYTE = 1 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch can exceed this limit by one row, so leave headroom within Arrow's 8 MB buffers.
_BATCH_BYTES = 6 * MEGABYTE

Columns = dict[str, np.ndarray | pa.Array | list]


@cache
def _ship_package(context: SparkContext) -> None:
    """Zip this package and distribute it to the executors, as `--py-files` would.

    Spark serves the archive from its own staging directory, which executors need no access to.
    """
    if not _PACKAGE_DIR.is_dir():
        return
    archive_path = Path(
        tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()), "bedpulse-tasks.zip"
    )
    with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    context.addPyFile(str(archive_path))


def _prepare_tasks(spark: SparkSession) -> None:
    """Ship the package and cap the Arrow batch size, unless the session already sets a limit.

    By default Spark sends batches of up to 64 MB, and an executor holds several off-heap copies of
    each task's batch. The setting is not restored, because it is only read when a job runs.
    """
    _ship_package(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _release_arrow_memory() -> None:
    """Release unused Arrow pool memory so that reused workers do not retain it across jobs."""
    pa.default_memory_pool().release_unused()


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices of at most `max_bytes`. An oversized text gets its own slice."""
    offsets = prefix_sums(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_end = np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        end = max(int(max_end), start + 1)
        yield slice(start, end)
        start = end


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = MEGABYTE,
) -> Column:
    """Apply `func` to `text` as an Arrow UDF. All other columns stay in the JVM."""
    _prepare_tasks(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = (
            func(texts[row_slice]) for row_slice in slice_by_bytes(texts, max_bytes)
        )
        result = pa.chunked_array(
            [chunk.cast(arrow_type) for chunk in chunks], arrow_type
        ).combine_chunks()
        _release_arrow_memory()
        return result

    return F.arrow_udf(process_texts, return_type)(text)


def _arrow_schema(rows: DataFrame, schema: str) -> pa.Schema:
    _prepare_tasks(rows.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches."""
    arrow_schema = _arrow_schema(rows, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
            _release_arrow_memory()

    return rows.mapInArrow(process_partition, schema)


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply `func` to `rows` in slices that each hold about `max_bytes` of the `text` column."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from (
                func(batch[row_slice])
                for row_slice in slice_by_bytes(batch["text"], max_bytes)
            )

    return map_partitions(rows, process_slices, schema)


def map_groups(
    rows: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by `key` and apply `func` to each group. The caller must bound the group size."""
    arrow_schema = _arrow_schema(rows, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return rows.groupBy(key).applyInArrow(process_group, schema)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each job ends instead of waiting for garbage collection."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def store(rows: DataFrame, purpose: str, **figures: Column) -> ScratchTable:
    """Materialize `rows` in the shared scratch directory so that they survive executor loss."""
    with shuffles_freed(rows.sparkSession):
        return materialize(rows, purpose, figures)


class Workspace:
    """Context manager that tracks an operator's scratch tables and releases them on exit."""

    def __init__(self) -> None:
        self._tables: list[ScratchTable] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        for table in self._tables:
            table.release()

    def adopt(self, table: ScratchTable) -> ScratchTable:
        self._tables.append(table)
        return table

    def store(self, rows: DataFrame, purpose: str, **figures: Column) -> ScratchTable:
        return self.adopt(store(rows, purpose, **figures))
