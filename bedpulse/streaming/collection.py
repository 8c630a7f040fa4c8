"""Streaming collection job that publishes polls as they arrive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bedpulse.functions.clock import timestamp_ntz_literal, interval
from bedpulse.plans.feeds.beds import BedPublisher, read_published_events
from bedpulse.plans.feeds.notices import (
    CACHE_TTL,
    load_notices,
    poll_timeline,
    refresh_table,
    snapshot_table,
    match_snapshots_as_of,
)
from bedpulse.scratch import cached
from bedpulse.sources.tables import load, load_stream
from bedpulse.sources.topic import FolderTopic, Topic
from bedpulse.streaming.runner import Schedule, scratch_run, start_stream

# Nearly every poll has a snapshot within this window; a batch looks further back only on a miss.
_DEFAULT_LOOKBACK = 3 * CACHE_TTL


def _read_required_snapshots(responses: DataFrame, notices_location: str) -> DataFrame:
    """Read the stored snapshots that these polls need, skipping older ones."""
    spark = responses.sparkSession
    refreshes = refresh_table(spark, notices_location)
    first_poll_time = timestamp_ntz_literal(
        responses.agg(F.min("fetched_at")).first()[0] or datetime.max
    )
    for since in (first_poll_time - interval(_DEFAULT_LOOKBACK), None):
        snapshot_matches = match_snapshots_as_of(
            poll_timeline(responses, refreshes.read(since=since))
        )
        agg_exprs = ("min(refreshed_at)", "count_if(refreshed_at IS NULL)")
        min_refreshed_at, unmatched_count = snapshot_matches.selectExpr(
            *agg_exprs
        ).first()
        if not unmatched_count:
            break
    return snapshot_table(spark, notices_location).read(
        since=timestamp_ntz_literal(min_refreshed_at or datetime.max)
    )


def start_collection(
    responses: DataFrame,
    notices_location: str,
    topic: Topic,
    poll_log_location: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Publish each incoming poll once, even if it is redelivered in a later batch.

    `notices_location` is where `load_notices` stores the snapshots. It is reread for each batch to
    pick up the hourly refresh.
    """
    publisher = BedPublisher(responses.sparkSession, topic, poll_log_location)

    def publish_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            publisher.publish(
                batch, _read_required_snapshots(batch, notices_location), label
            )

    return start_stream(responses, publish_batch, schedule)


def stream_bed_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish incoming bed polls enriched with stored notices, and return the published events."""
    output_dir, schedule = scratch_run(spark, "collection")
    notices_location = f"{output_dir}/notices"
    topic = FolderTopic(f"{output_dir}/topic")
    load_notices(load(spark, data_dir, "message_responses"), notices_location)
    polls = load_stream(spark, data_dir, "bed_responses")
    start_collection(
        polls, notices_location, topic, f"{output_dir}/polls", schedule
    ).awaitTermination()
    return read_published_events(spark, topic)
