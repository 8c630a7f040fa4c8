"""Batch and streaming readers that load stored tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from bedpulse.operators.parsing import repartition_small_scan
from bedpulse.schemas import ER_HOURLY_STATUS, TABLES
from bedpulse.sinks.tables import SlicedTable, Table

# Backpressure: process a backlog in micro-batches of about this many input bytes.
MAX_BYTES_PER_BATCH = 64 * 1024**3


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read the table at `location` through its commit log, or as plain Parquet if it has none."""
    if schema == ER_HOURLY_STATUS:
        table = SlicedTable(spark, location, schema, "stat_hour")
    else:
        table = Table(spark, location, schema)
    if table.commits.in_use():
        return table.read()
    return spark.read.schema(schema).parquet(location)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from `<data_dir>/<name>.parquet`."""
    return read_table(spark, table_location(data_dir, name), TABLES[name])


def load_all(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read existing and newly arriving files at `location` as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    # The file source requires a directory or a glob; using a glob also supports a single file.
    parent, separator, basename = location.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from `<data_dir>/<name>.parquet` as a stream."""
    stream = stream_table(spark, table_location(data_dir, name), TABLES[name])
    return repartition_small_scan(stream, load(spark, data_dir, name))
