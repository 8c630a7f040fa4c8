"""Collection job that turns raw bed polls into typed events enriched with hospital notices."""

from datetime import datetime
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedpulse.functions.clock import timestamp_ntz_literal, format_iso_time
from bedpulse.functions.numbers import lenient_int
from bedpulse.functions.text import null_to_empty, yes_no_flag
from bedpulse.plans.feeds.notices import (
    NOTICE_KEY,
    build_notice_snapshots,
    poll_timeline,
    match_snapshots_as_of,
)
from bedpulse.schemas import BED_COUNTS, EQUIPMENT_FLAGS
from bedpulse.scratch import cached, materialize, scratch_folder
from bedpulse.sinks.commits import Commit
from bedpulse.sinks.parquet import Report
from bedpulse.sinks.tables import KeyedTable
from bedpulse.sources.events import EVENT_FIELDS, encode_event, parse_events
from bedpulse.sources.responses import item_text, explode_items, parse_responses
from bedpulse.sources.tables import load, load_all
from bedpulse.sources.topic import FolderTopic, Topic

# Maps each text column to its source XML tag. Counts and flags are named after their tags.
TEXT_TAGS = {"hpid": "hpid", "hpname": "dutyName", "duty_tel": "dutyTel3"}
BED_TAGS = (*TEXT_TAGS.values(), *BED_COUNTS, *EQUIPMENT_FLAGS.values())

EVENT_TYPE = "er_realtime"

POLL_LOG_SCHEMA = (
    "response_id bigint, collector_id bigint, fetched_at timestamp_ntz, events bigint"
)

# Columns that identify a record's source poll.
_POLL_KEY = ("source_id", "collector_id", "fetched_at")


def stage_bed_items(responses: DataFrame) -> DataFrame:
    """Return the items of successful polls as typed rows with a `disposition` status.

    The status is 'no_id' if the hpid is empty, 'superseded' if a later item in the same poll has
    the same hpid, and 'kept' otherwise.
    """
    items = explode_items(parse_responses(responses, BED_TAGS)).select(
        "response_id",
        "item_no",
        "collector_id",
        "fetched_at",
        item_text(TEXT_TAGS["hpid"]).alias("hpid"),
        item_text(TEXT_TAGS["hpname"]).alias("hpname"),
        *[lenient_int(item_text(tag)).alias(tag) for tag in BED_COUNTS],
        *[yes_no_flag(item_text(tag)).alias(tag) for tag in EQUIPMENT_FLAGS.values()],
        item_text(TEXT_TAGS["duty_tel"]).alias("duty_tel"),
    )
    # A poll is one page of items, already in a single partition, so this window adds no shuffle.
    last_item_no = F.max("item_no").over(Window.partitionBy("response_id", "hpid"))
    disposition = (
        F.when(F.col("hpid") == "", "no_id")
        .when(F.col("item_no") < last_item_no, "superseded")
        .otherwise("kept")
    )
    return items.withColumn("disposition", disposition)


def build_bed_events(
    items: DataFrame, timeline: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Build one event per staged item using the `poll_timeline` and stored notice snapshots.

    The notice comes from the collector's snapshot as of the poll time. A hospital missing from
    that snapshot gets '', never an older notice.
    """
    poll_snapshots = match_snapshots_as_of(timeline).select(
        "response_id", "refreshed_at"
    )
    notices = snapshots.where("notice_msg != ''").select(*NOTICE_KEY, "notice_msg")
    derived_columns = {
        "source_id": F.col("response_id"),
        "notice_msg": null_to_empty("notice_msg"),
        "data_type": F.lit(EVENT_TYPE),
        "created_at": format_iso_time(F.col("fetched_at")),
    }
    return (
        items.join(poll_snapshots, "response_id")
        .join(notices, list(NOTICE_KEY), "left")
        .withColumns(derived_columns)
        .select(*_POLL_KEY, *EVENT_FIELDS)
    )


class BedPublisher:
    """Publishes polls as JSON events and records each poll's event count in a poll log.

    Polls already in the log are skipped, so a redelivered response or a rerun over the same
    folder publishes no duplicates. For a folder topic, the log is derived from the topic itself,
    so this guarantee survives any crash. A broker cannot be queried for what it has received, so
    delivery is at-least-once: events are resent after a crash between sending and logging.
    """

    def __init__(self, spark: SparkSession, topic: Topic, poll_log: str):
        self._spark = spark
        self._topic = topic.opened(spark) if isinstance(topic, FolderTopic) else topic
        self._log = KeyedTable(
            spark, poll_log, POLL_LOG_SCHEMA, ["response_id"], time="fetched_at"
        )

    def publish(
        self, responses: DataFrame, snapshots: DataFrame, label: str = ""
    ) -> Report:
        is_folder_topic = isinstance(self._topic, FolderTopic)
        if is_folder_topic:
            self._complete_log()
        items = stage_bed_items(responses).where("disposition = 'kept'")
        with cached(poll_timeline(responses, snapshots)) as timeline:
            events = build_bed_events(
                self._unpublished(items, responses), timeline, snapshots
            )
            records = events.select(*_POLL_KEY, encode_event().alias("payload"))
            if is_folder_topic:
                publish_report, log_report = (
                    self._topic.publish(records, label),
                    self._complete_log(),
                )
            else:
                with cached(records):
                    publish_report = self._topic.publish(records, label)
                    log_report = self._log.upsert(_events_per_poll(records), label)
        return {
            "polls": log_report.get("rows", 0),
            "events": publish_report.get("rows", 0),
        }

    def _unpublished(self, items: DataFrame, responses: DataFrame) -> DataFrame:
        """Drop items from polls already logged, scanning the log only from the oldest input poll."""
        if not self._log.commits.in_use():
            return items
        min_fetched_at = timestamp_ntz_literal(
            responses.agg(F.min("fetched_at")).first()[0] or datetime.max
        )
        return items.join(
            self._log.read(since=min_fetched_at), "response_id", "left_anti"
        )

    def _complete_log(self) -> Report:
        """Update the poll log from the folder topic's commits since the last logged one."""

        def make_label(commit: Commit) -> str:
            return f"publication-{commit.number}-{commit.attempt}"

        topic_table = self._topic.table(self._spark)
        commits = topic_table.commits.newest_first()
        new_commits = list(
            takewhile(
                lambda commit: not self._log.commits.holds(make_label(commit)), commits
            )
        )
        if not new_commits:
            return {}
        return self._log.upsert(
            _events_per_poll(topic_table.read_commits(new_commits)),
            make_label(new_commits[0]),
        )


def _events_per_poll(records: DataFrame) -> DataFrame:
    counts = records.where(F.isnotnull("fetched_at")).groupBy(*_POLL_KEY).count()
    return counts.withColumnsRenamed({"source_id": "response_id", "count": "events"})


def publish_bed_feed(
    bed_responses: DataFrame,
    snapshots: DataFrame,
    topic: Topic,
    poll_log: str,
    label: str = "",
) -> Report:
    """Publish the polls not yet recorded in `poll_log`; see `BedPublisher`."""
    publisher = BedPublisher(bed_responses.sparkSession, topic, poll_log)
    return publisher.publish(bed_responses, snapshots, label)


def read_published_events(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    """Read a folder topic's JSON events, each with the `response_id` of its source poll."""
    events = parse_events(topic.published(spark))
    return events.selectExpr("source_id AS response_id", *EVENT_FIELDS)


def bed_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bed item as a typed row, marked as kept, missing an id or superseded."""
    return stage_bed_items(load(spark, data_dir, "bed_responses"))


def bed_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collection job and return the published events, parsed back from JSON."""
    folder = scratch_folder(spark, "bed-feed")
    topic = FolderTopic(f"{folder}/topic")
    polls, messages = load_all(spark, data_dir, "bed_responses", "message_responses")
    snapshots = materialize(build_notice_snapshots(messages), "notices").rows
    publish_bed_feed(polls, snapshots, topic, f"{folder}/polls")
    return read_published_events(spark, topic)
