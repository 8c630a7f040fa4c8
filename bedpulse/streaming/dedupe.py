"""Remove the duplicates that retries introduce into a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bedpulse.sinks.tables import Table
from bedpulse.sources.events import usable_events
from bedpulse.sources.tables import load_stream
from bedpulse.streaming.runner import Schedule, scratch_run, start_stateful_stream


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Use update output mode.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row does not cause task skew. `current_timestamp` is the batch timestamp, which
    Spark stores in the checkpoint: a row is new if it has been seen at only one batch timestamp.
    Duplicates are detected however far apart they are, at the cost of one state row for each
    distinct row.
    """
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


def distinct_event_table(spark: SparkSession, location: str) -> Table:
    schema = "payload_sha256 string, hpid string, event_time timestamp_ntz, hvec int, region string"
    return Table(spark, location, schema)


def start_event_dedupe(
    records: DataFrame, target: str, schedule: Schedule
) -> StreamingQuery:
    """Append each event once, deduplicating by the SHA-256 hash of its raw payload."""
    table = distinct_event_table(records.sparkSession, target)
    events = usable_events(records, "duty_tel").withColumn(
        "payload_sha256", F.sha2("payload", 256)
    )
    new_events = deduplicate_stream(events.select(table.schema.names))
    return start_stateful_stream(new_events, table.append, schedule)


def stream_event_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's events, deduplicated so that publisher retries do not inflate counts."""
    target, schedule = scratch_run(spark, "dedupe")
    records = load_stream(spark, data_dir, "bed_topic")
    start_event_dedupe(records, target, schedule).awaitTermination()
    return distinct_event_table(spark, target).read()
