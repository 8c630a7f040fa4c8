"""Live views of the topic: the latest event per hospital and sliding-window load per region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bedpulse.functions.beds import avg_beds, band, saturation_pct, bed_stats_aggs
from bedpulse.functions.clock import HOUR, POLL_INTERVAL, time_window
from bedpulse.operators.latest import get_latest_rows
from bedpulse.sinks.tables import KeyedTable
from bedpulse.sources.events import usable_events
from bedpulse.sources.tables import load_stream
from bedpulse.streaming.runner import Schedule, scratch_run, start_stateful_stream


def board_table(spark: SparkSession, location: str) -> KeyedTable:
    schema = """
        hpid string, hpname string, hvec int, band string, hvctayn string, hvventiayn string,
        notice_msg string, region string, event_time timestamp_ntz
    """
    return KeyedTable(spark, location, schema, ["hpid"])


def region_load_table(spark: SparkSession, location: str) -> KeyedTable:
    schema = """
        window_start timestamp_ntz, window_end timestamp_ntz, region string,
        observations bigint, saturated bigint, saturation_pct double, avg_beds double, min_hvec int
    """
    return KeyedTable(spark, location, schema, ["window_start", "region"])


def start_live_board(
    records: DataFrame, target: str, schedule: Schedule
) -> StreamingQuery:
    """Upsert each hospital's latest event by poll time; late events never overwrite newer ones."""
    order_columns = ["event_time", "logged_at", "topic_partition", "topic_offset"]
    detail_columns = ["hpname", "hvctayn", "hvventiayn", "notice_msg"]
    events = usable_events(records, *detail_columns, "duty_tel")
    board_events = events.select(
        "hpid", "hvec", *detail_columns, "region", *order_columns
    )
    latest_events = get_latest_rows(board_events, ["hpid"], order_columns).withColumn(
        "band", band()
    )
    table = board_table(records.sparkSession, target)
    return start_stateful_stream(latest_events, table.upsert, schedule)


def start_region_load(
    records: DataFrame, target: str, schedule: Schedule
) -> StreamingQuery:
    """Aggregate load per phone region over one-hour windows that slide by the poll interval.

    There is no watermark, so late events are always counted. State grows by 288 small rows per
    region per day, regardless of event volume.
    """
    window_stats = (
        usable_events(records, "duty_tel")
        .groupBy(time_window("event_time", HOUR, POLL_INTERVAL), "region")
        .agg(*bed_stats_aggs(), F.min("hvec").alias("min_hvec"))
        .selectExpr("*", "window.start AS window_start", "window.end AS window_end")
        .select("*", saturation_pct(), avg_beds())
    )
    table = region_load_table(records.sparkSession, target)
    return start_stateful_stream(window_stats, table.upsert, schedule)


def stream_live_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per hospital from a stream of out-of-order events."""
    target, schedule = scratch_run(spark, "board")
    records = load_stream(spark, data_dir, "bed_topic")
    start_live_board(records, target, schedule).awaitTermination()
    return board_table(spark, target).read()


def stream_sliding_region_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phone region's load over one-hour windows that slide every five minutes."""
    target, schedule = scratch_run(spark, "region-load")
    records = load_stream(spark, data_dir, "bed_topic")
    start_region_load(records, target, schedule).awaitTermination()
    return region_load_table(spark, target).read()
