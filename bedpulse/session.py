"""Spark session setup for CLI jobs.

The library produces the same results in any session, regardless of its time zone; these settings
only reduce runtime and memory usage.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

TUNING_DEFAULTS = {
    # Raw XML and JSON compress about 30x, so even small files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "64k",
    # A full XML page is about 250 KB, so the default batch size would exhaust the heap.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Streaming state has one row per hospital or event, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session for a non-interactive job.

    `settings` override the defaults here, and the cluster config overrides `TUNING_DEFAULTS`.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        # Recording a Python call site for every column expression makes plans slow to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for name, value in TUNING_DEFAULTS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    disable_union_output_partitioning(spark)
    return spark


def disable_union_output_partitioning(spark: SparkSession) -> None:
    """Disable union output partitioning, which is known to produce incorrect results here.

    Spark 4.1 skips the shuffle after a union of co-partitioned inputs, but may then execute the
    union without preserving that partitioning. Downstream aggregations then return duplicate keys.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let each task keep one file open per output partition, unless already configured.

    Otherwise Spark first sorts the task's rows by partition, spilling several times their Parquet
    size. It still falls back to sorting the remaining rows once a task reaches the writer limit.
    """
    if spark.conf.get(_MAX_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_MAX_OPEN_FILES_SETTING, _MAX_OPEN_FILES)


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all tasks share the same local disk."""
    return spark.sparkContext.master.startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in one process, which is not the case for `local-cluster`."""
    return spark.sparkContext.master.partition("[")[0] == "local"
