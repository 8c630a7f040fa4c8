"""Incremental sessionization of the event stream into continuous reporting periods per hospital.

Spark's session windows either drop late events or rewrite all sessions with every batch, so the
output table serves as the state instead. A second, small table holds each hospital's latest
session, the only one that in-order events can affect. Session history is read only for hospitals
with events that precede their latest session.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bedpulse.functions.clock import (
    STALE_AFTER,
    timestamp_ntz_literal,
    interval,
    time_window,
)
from bedpulse.operators.latest import get_latest_rows
from bedpulse.scratch import cached
from bedpulse.sinks.tables import TOMBSTONE_COLUMN, KeyedTable
from bedpulse.sources.events import usable_events
from bedpulse.sources.tables import load_stream
from bedpulse.streaming.runner import Schedule, scratch_run, start_stream

_SESSION_SCHEMA = """
    hpid string, first_event timestamp_ntz, last_event timestamp_ntz,
    event_count bigint, without_count bigint
"""


def session_table(spark: SparkSession, location: str) -> KeyedTable:
    key = ["hpid", "first_event"]
    return KeyedTable(
        spark, f"{location}/sessions", _SESSION_SCHEMA, key, time="last_event"
    )


def _build_partial_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into 15-minute windows, which are too short to contain a session gap.

    This yields at most 96 rows per hospital and day, regardless of reporting frequency.
    """
    return (
        events.groupBy(
            "hpid", time_window("event_time", STALE_AFTER).start.alias("quarter")
        )
        .agg(
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.count("*").alias("event_count"),
            F.count_if(F.isnull("hvec")).alias("without_count"),
        )
        .drop("quarter")
    )


def merge_sessions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge partial sessions into existing ones and return the inserts, updates and tombstones."""
    lookback_start = F.min("first_event") - interval(STALE_AFTER)
    candidates = (
        existing.join(
            incoming.groupBy("hpid").agg(lookback_start.alias("reach")), "hpid"
        )
        .where("last_event >= reach")
        .select(*existing.columns, F.lit(True).alias("stored"))
        .unionByName(incoming.withColumn("stored", F.lit(False)))
    )

    def running_max(column: Column | str, frame_end: int) -> Column:
        window = Window.partitionBy("hpid").orderBy("first_event", "stored")
        return F.max(column).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    continues_session = F.col("first_event") - running_max(
        "last_event", -1
    ) <= interval(STALE_AFTER)
    is_key = F.expr("stored OR first_event = start")
    sessions = (
        candidates.withColumn(
            "opens_at", F.when(continues_session, None).otherwise(F.col("first_event"))
        )
        .withColumn("start", running_max("opens_at", 0))
        .groupBy("hpid", "start")
        .agg(
            F.max("last_event").alias("last_event"),
            F.sum("event_count").alias("event_count"),
            F.sum("without_count").alias("without_count"),
            F.collect_set(F.when(is_key, F.col("first_event"))).alias("keys"),
            F.bool_and("stored").alias("unchanged"),
        )
    )
    # An existing session whose start changed was merged into another, so tombstone its old key.
    return (
        sessions.where("NOT unchanged")
        .withColumn("first_event", F.explode("keys"))
        .withColumn(TOMBSTONE_COLUMN, F.col("first_event") != F.col("start"))
        .select(*existing.columns, TOMBSTONE_COLUMN)
    )


class SessionWriter:
    """Merges event batches into the session history and latest-session tables under a location."""

    def __init__(self, spark: SparkSession, location: str):
        self.sessions = session_table(spark, location)
        self.newest = KeyedTable(spark, f"{location}/newest", _SESSION_SCHEMA, ["hpid"])

    def __call__(self, events: DataFrame, label: str) -> None:
        """Upsert a batch. `newest` derives from committed sessions, so retries are idempotent."""
        with cached(_build_partial_sessions(events)) as incoming:
            latest = self.newest.read(lambda df: df.join(incoming, "hpid", "left_semi"))
            self.sessions.upsert(
                merge_sessions(self._in_reach(incoming, latest), incoming), label
            )
            candidates = latest.unionByName(self.sessions.upserted(label))
            self.newest.upsert(
                get_latest_rows(candidates, ["hpid"], ["last_event", "event_count"]),
                label,
            )

    def _in_reach(self, incoming: DataFrame, latest: DataFrame) -> DataFrame:
        """Return the latest sessions, plus history for hospitals with events that precede them."""
        late_hospitals = (
            incoming.groupBy("hpid")
            .agg(F.min("first_event").alias("since"))
            .join(latest, "hpid")
            .where("since < first_event")
        )
        (min_event_time,) = late_hospitals.agg(F.min("since")).first()
        if min_event_time is None:
            return latest
        # A session's end never decreases, so if one version passes this filter, all later ones do.
        lookback_start = timestamp_ntz_literal(min_event_time) - interval(STALE_AFTER)
        history = self.sessions.read(
            lambda df: df.join(late_hospitals, "hpid", "semi"), since=lookback_start
        )
        return latest.join(late_hospitals, "hpid", "left_anti").unionByName(history)


def start_reporting_sessions(
    records: DataFrame, target: str, schedule: Schedule
) -> StreamingQuery:
    """Start the sessionization stream.

    A gap of more than three poll intervals ends a session; late events may merge two sessions.
    """
    events = usable_events(records).select("hpid", "event_time", "hvec")
    return start_stream(events, SessionWriter(records.sparkSession, target), schedule)


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream and return the sessions, which show when each hospital stopped reporting."""
    target, schedule = scratch_run(spark, "sessions")
    records = load_stream(spark, data_dir, "bed_topic")
    start_reporting_sessions(records, target, schedule).awaitTermination()
    return session_table(spark, target).read()
