"""Test that streaming output is independent of micro-batch boundaries and failure points."""

import logging
from datetime import timedelta
from itertools import count

import pytest
from bedpulse.plans.feeds.notices import load_notices
from bedpulse.plans.mart.rollup import mart_table
from bedpulse.sources.tables import load, read_table
from bedpulse.streaming import alerts, hourly, sessions
from tests.support import (
    assert_same_rows,
    run_reference_query,
)

KST_OFFSET_MINUTES = 9 * 60


def make_payloads(spark, num_rows: int):
    return spark.range(num_rows).selectExpr("id AS source_id", "X'7B7D' AS payload")


def test_closed_hours_match_live_mart_up_to_watermark(spark, sample_dir):
    events = run_reference_query("usable_events", sample_dir)
    max_event_time = max(
        min(event["event_time"], event["logged_at"] + timedelta(hours=9))
        for event in events
    )
    live_rows = run_reference_query("stream_hourly_status", sample_dir)
    expected = [
        row
        for row in live_rows
        if row["stat_hour"] <= max_event_time - timedelta(hours=2)
    ]
    assert 0 < len(expected) < len(live_rows)
    assert_same_rows(hourly.stream_closed_hours(spark, sample_dir), expected)
