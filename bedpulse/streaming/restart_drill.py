"""A drill that proves, on the storage at hand, that the streaming load survives a crash."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.clock import timestamp_ntz_literal, hour_start
from bedpulse.plans.observations.table import observation_table
from bedpulse.schemas import BED_TOPIC
from bedpulse.scratch import scratch_folder
from bedpulse.sources.tables import load, stream_table
from bedpulse.streaming.ingest import observation_writer, start_ingest, to_observations
from bedpulse.streaming.runner import Schedule, start_stream


class PlannedCrash(Exception):
    """Ends the stream after a batch is stored but before the checkpoint notes it."""


def _split_into_three_batches(records: DataFrame) -> list[DataFrame]:
    """All records, cut at the thirds of the period in which the broker took them."""
    logged_at = F.col("logged_at")
    first, last = records.agg(F.min(logged_at), F.max(logged_at)).first()
    if first is None:
        return [records] * 3
    early = logged_at <= timestamp_ntz_literal(first + (last - first) / 3)
    late = logged_at > timestamp_ntz_literal(last - (last - first) / 3)
    return [records.where(wave) for wave in (early, ~early & ~late, late)]


def run_restart_drill(records: DataFrame, folder: str) -> DataFrame:
    """Load `records` in three waves below a new `folder`, and return the stored table.

    1. The first wave is stored. The second lands, and the stream crashes with it unread.
    2. The stream resumes: it is handed the first wave once more, and then the second.
    3. A stream with a fresh checkpoint, whose batch numbers start anew, adds the third.
    """
    spark = records.sparkSession
    target = f"{folder}/observations"
    first, second, third = _split_into_three_batches(records)

    def land(wave: DataFrame, topic: str) -> DataFrame:
        wave.write.mode("append").parquet(f"{folder}/{topic}")
        return stream_table(spark, f"{folder}/{topic}", BED_TOPIC)

    def store_then_crash(batch: DataFrame, label: str) -> None:
        observation_writer(spark, target)(batch, label)
        land(second, "topic")
        raise PlannedCrash

    stream = land(first, "topic")
    schedule = Schedule(f"{folder}/checkpoint", interval=None)
    try:
        start_stream(
            to_observations(stream), store_then_crash, schedule
        ).awaitTermination()
    except StreamingQueryException as failure:
        if PlannedCrash.__name__ not in str(failure):
            raise
    start_ingest(stream, target, schedule).awaitTermination()

    fresh = Schedule(f"{folder}/fresh-checkpoint", interval=None)
    start_ingest(land(third, "later-topic"), target, fresh).awaitTermination()
    return observation_table(spark, target).read()


def count_rows_and_offsets(stored: DataFrame) -> DataFrame:
    """Stored rows and distinct offsets per topic partition and hour; doubled rows part the two."""
    return stored.groupBy(
        "topic_partition", hour_start("logged_at").alias("logged_hour")
    ).agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("topic_offset").alias("distinct_offsets"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
        F.count_if(F.isnull("hpid")).alias("null_hpid_rows"),
        F.zeroifnull(F.sum("hvec")).alias("hvec_sum"),
    )


def bed_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and restart the streaming load, and show that no record is lost or stored twice."""
    records = load(spark, data_dir, "bed_topic")
    return count_rows_and_offsets(
        run_restart_drill(records, scratch_folder(spark, "restart-drill"))
    )
