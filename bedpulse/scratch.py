"""Materialize intermediate results to storage that survives executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from bedpulse.folders import TemporaryFolder
from bedpulse.session import is_single_machine
from bedpulse.sinks.parquet import Report, write_parquet


def _create_temp_folder(spark: SparkSession, name: str) -> TemporaryFolder:
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir and not is_single_machine(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return TemporaryFolder(
        spark, shared_dir or tempfile.gettempdir(), f"bedpulse-{name}"
    )


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the shared `spark.checkpoint.dir`, kept until the application ends.

    Only a session on a single machine may leave that setting out; it gets a temporary folder.
    """
    return _create_temp_folder(spark, name).location


@dataclass(frozen=True)
class Counted:
    """A DataFrame with measured upper bounds on its row count and byte size, for join planning."""

    rows: DataFrame
    size: int
    bytes: int

    def reshaped(self, rows: DataFrame) -> "Counted":
        """Reuse these bounds for `rows`, which must not have more rows or be much wider."""
        return Counted(rows, self.size, self.bytes)

    def renamed(self, *columns: str) -> "Counted":
        return self.reshaped(self.rows.toDF(*columns))


@dataclass(frozen=True)
class ScratchTable(Counted):
    """A materialized DataFrame, with the metrics collected during the write in `figures`."""

    figures: Report
    folder: TemporaryFolder

    def release(self) -> None:
        """Delete the table's files. Its rows must not be read afterwards."""
        self.folder.remove()


def _value_size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's size as 8 bytes plus any variable-length content."""
    match data_type:
        case StructType():
            content_size = " + ".join(
                _value_size_sql(f"{expr}.{f.name}", f.dataType) for f in data_type
            )
        case ArrayType(elementType=NumericType()):
            content_size = f"8L * array_size({expr})"
        case ArrayType():
            element_size = _value_size_sql("element", data_type.elementType)
            content_size = (
                f"reduce({expr}, 0L, (total, element) -> total + {element_size})"
            )
        case StringType() | BinaryType():
            content_size = f"octet_length({expr})"
        case _:
            return "8L"
    return f"8L + coalesce({content_size}, 0)"


def total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of `rows` in bytes."""
    row_bytes = " + ".join(
        _value_size_sql(field.name, field.dataType) for field in rows.schema
    )
    return F.expr(f"coalesce(sum({row_bytes}), 0)")


def measure_size(rows: DataFrame) -> Counted:
    """Measure row count and byte size. `rows` should be stored or cached so rescans are cheap."""
    observation = Observation()
    size_metrics = (F.count("*").alias("size"), total_bytes(rows).alias("bytes"))
    rows.observe(observation, *size_metrics).write.format("noop").mode("append").save()
    return Counted(rows, **observation.get)


def materialize(
    rows: DataFrame, name: str, metrics: Mapping[str, Column] | None = None
) -> ScratchTable:
    """Write `rows` to a scratch table, collecting its size and `metrics` in the same pass.

    This truncates the lineage and lets downstream joins be planned from the measured size rather
    than the optimizer's estimate.
    """
    spark = rows.sparkSession
    folder = _create_temp_folder(spark, name)
    path = folder.path("rows")
    report = write_parquet(
        rows, path, figures={"bytes": total_bytes(rows), **(metrics or {})}
    )
    materialized = spark.read.schema(rows.schema).parquet(path)
    return ScratchTable(materialized, report["rows"], report["bytes"], report, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the `with` block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
