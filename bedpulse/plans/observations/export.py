"""Republish stored observations as events, so that a consumer can replay history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.clock import format_iso_time, korea_to_utc
from bedpulse.operators.parsing import repartition_small_scan
from bedpulse.scratch import scratch_folder
from bedpulse.sinks.parquet import Report
from bedpulse.sources.events import decode_events, encode_event
from bedpulse.sources.tables import load
from bedpulse.sources.topic import FolderTopic, Topic


def export_events(observations: DataFrame, topic: Topic, label: str = "") -> Report:
    """Publish every row as a JSON event whose poll time is the row's `created_at`."""
    polled_at = format_iso_time(korea_to_utc(F.col("created_at")))
    events = repartition_small_scan(observations).withColumn("created_at", polled_at)
    records = events.select(
        F.col("id").alias("source_id"), encode_event().alias("payload")
    )
    return topic.publish(records, label)


def realtime_event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the observations as JSON events and decode them in a lossless round trip."""
    topic = FolderTopic(scratch_folder(spark, "export"))
    export_events(load(spark, data_dir, "er_realtime"), topic)
    fields = ("hpid", "hvec", "notice_msg")
    events = decode_events(topic.published(spark), fields)
    return events.selectExpr(
        "source_id AS id", "string(payload) AS payload", *fields, "event_time"
    )
