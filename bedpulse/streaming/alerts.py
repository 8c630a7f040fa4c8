"""Raise an alert when a hospital becomes full and clear it when a bed is available again.

Events can arrive arbitrarily late and add, update or retract alerts, so the full history is kept
as state. It is stored in three tables rather than in one state row per hospital:

- `readings`: the minimum bed count per hospital and poll time, with the previous count;
- `newest`: each hospital's latest reading;
- `alerts`: the readings at which a hospital transitioned between full and not full.

Hospitals whose events arrive in order only need `newest`. A batch reads the history only for
hospitals with late events, starting from each one's earliest incoming reading.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bedpulse.functions.beds import is_full
from bedpulse.functions.clock import timestamp_ntz_literal
from bedpulse.operators.latest import get_latest_rows
from bedpulse.operators.ordered import Ordering, compare_with_previous
from bedpulse.scratch import cached
from bedpulse.sinks.tables import TOMBSTONE_COLUMN, KeyedTable
from bedpulse.sources.events import usable_events
from bedpulse.sources.tables import load_stream
from bedpulse.streaming.runner import Schedule, scratch_run, start_stream

_KEY = ["hpid", "event_time"]
_READING_SCHEMA = "hpid string, event_time timestamp_ntz, hvec int"

_EVENT_TIMELINE = Ordering(("hpid",), "event_time", timedelta(seconds=10))


def alert_table(spark: SparkSession, location: str) -> KeyedTable:
    schema = "hpid string, event_time timestamp_ntz, alert string, hvec int, previous_hvec int"
    return KeyedTable(spark, f"{location}/alerts", schema, _KEY)


def _alert_transition(count_column: str, previous_count_column: str) -> Column:
    """Return 'raised', 'cleared' or null if unchanged. A hospital's initial state is not full."""
    is_now_full = is_full(count_column)
    was_full = F.coalesce(is_full(previous_count_column), F.lit(False))
    return F.when(is_now_full & ~was_full, "raised").when(
        ~is_now_full & was_full, "cleared"
    )


def revise_readings(
    new_readings: DataFrame, affected_readings: DataFrame, latest_readings: DataFrame
) -> DataFrame:
    """Return the readings that are new or whose `hvec` or `previous_hvec` has changed.

    `affected_readings` holds the stored readings at or after each hospital's earliest new reading,
    and `latest_readings` holds the latest stored reading of each hospital in the batch. The
    result's `stored` struct contains the previously stored values.
    """
    stored_values = F.struct("hvec", "previous_hvec").alias("stored")
    merged_readings = (
        new_readings.unionByName(
            affected_readings.select(*_KEY, "hvec", stored_values),
            allowMissingColumns=True,
        )
        .groupBy(*_KEY)
        .agg(F.min("hvec").alias("hvec"), F.max("stored").alias("stored"))
    )
    # Seed each hospital's timeline with the count that precedes the merged readings: the first
    # affected reading's `previous_hvec`, or the latest stored count if no readings are affected.
    seed_candidates = affected_readings.selectExpr(
        *_KEY, "previous_hvec AS hvec"
    ).union(
        latest_readings.withColumn("event_time", timestamp_ntz_literal(datetime.max))
    )
    seed_time = timestamp_ntz_literal(datetime.min)
    seed_rows = seed_candidates.groupBy("hpid").agg(
        seed_time.alias("event_time"), F.min_by("hvec", "event_time").alias("hvec")
    )
    is_unchanged = F.expr(
        "hvec <=> stored.hvec AND previous.hvec <=> stored.previous_hvec"
    )
    is_revised = ~is_unchanged & (F.col("event_time") > seed_time)
    timeline = merged_readings.unionByName(seed_rows, allowMissingColumns=True)
    revisions = compare_with_previous(timeline, _EVENT_TIMELINE, ["hvec"], is_revised)
    return revisions.selectExpr(
        *_KEY, "hvec", "previous.hvec AS previous_hvec", "stored"
    )


def _alert_changes(revisions: DataFrame) -> DataFrame:
    was_alert = _alert_transition("stored.hvec", "stored.previous_hvec").isNotNull()
    return (
        revisions.withColumn("alert", _alert_transition("hvec", "previous_hvec"))
        .where(F.isnotnull("alert") | was_alert)
        .withColumn(TOMBSTONE_COLUMN, F.isnull("alert"))
    )


def _latest_readings(readings: DataFrame) -> DataFrame:
    """Return each hospital's latest reading by poll time, breaking ties by the lowest count."""
    ranked = readings.withColumn("lowness", -F.col("hvec").cast("bigint"))
    return get_latest_rows(ranked, ["hpid"], ["event_time", "lowness"])


class AlertWriter:
    """Upserts event batches into the `alerts`, `readings` and `newest` tables under `location`."""

    def __init__(self, spark: SparkSession, location: str):
        history_schema = f"{_READING_SCHEMA}, previous_hvec int"
        self.alerts = alert_table(spark, location)
        self.readings = KeyedTable(
            spark, f"{location}/readings", history_schema, _KEY, time="event_time"
        )
        self.newest = KeyedTable(spark, f"{location}/newest", _READING_SCHEMA, ["hpid"])

    def __call__(self, events: DataFrame, label: str) -> None:
        """Apply one micro-batch of events.

        Each table is committed after the tables derived from it, so a retry sees the same inputs.
        """
        with cached(
            events.groupBy(*_KEY).agg(F.min("hvec").alias("hvec"))
        ) as new_readings:
            if new_readings.isEmpty():
                return
            hospital_ids = new_readings.select("hpid").distinct()
            latest_readings = self.newest.read(
                lambda df: df.join(hospital_ids, "hpid", "left_semi")
            )
            revisions = revise_readings(
                new_readings,
                self._overtaken(new_readings, latest_readings),
                latest_readings,
            )
            with cached(revisions):
                self.alerts.upsert(_alert_changes(revisions), label)
                self.readings.upsert(revisions, label)
            self.newest.upsert(
                _latest_readings(latest_readings.union(new_readings)), label
            )

    def _overtaken(
        self, new_readings: DataFrame, latest_readings: DataFrame
    ) -> DataFrame:
        """Return the stored readings at or after each hospital's earliest new reading."""
        late_hospitals = (
            new_readings.groupBy("hpid")
            .agg(F.min("event_time").alias("since"))
            .join(latest_readings, "hpid")
            .where("since <= event_time")
            .select("hpid", "since")
        )
        (min_event_time,) = late_hospitals.agg(F.min("since")).first()
        if min_event_time is None:
            return new_readings.withColumn("previous_hvec", F.col("hvec")).limit(0)
        return self.readings.read(
            lambda df: df.join(late_hospitals, "hpid").where("event_time >= since"),
            since=timestamp_ntz_literal(min_event_time),
        )


def start_saturation_alerts(
    records: DataFrame, target: str, schedule: Schedule
) -> StreamingQuery:
    """Write alerts for each micro-batch, correcting earlier alerts affected by late events."""
    readings = usable_events(records).where(F.isnotnull("hvec")).select(*_KEY, "hvec")
    return start_stream(readings, AlertWriter(records.sparkSession, target), schedule)


def stream_saturation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts raised when a hospital becomes full and cleared when a bed is available."""
    target, schedule = scratch_run(spark, "alerts")
    records = load_stream(spark, data_dir, "bed_topic")
    start_saturation_alerts(records, target, schedule).awaitTermination()
    return alert_table(spark, target).read()
