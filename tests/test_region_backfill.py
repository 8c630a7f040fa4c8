"""Test that the backfill looks up later phone numbers only near gaps. All rows are synthetic."""

import random
from functools import partial

import pytest

from bedpulse.plans.observations import region_backfill
from bedpulse.scratch import materialize
from tests.odd_rows import at_minute
from tests.support import assert_same_rows, run_reference_query, write_tables


def assert_backfill_matches_sql(spark, folder, rows: list[dict]) -> None:
    rows_with_ids = [{"id": row_id, **row} for row_id, row in enumerate(rows)]
    data_dir = write_tables(folder, er_realtime=rows_with_ids)
    backfilled_df = region_backfill.realtime_region_backfill(spark, data_dir)
    assert_same_rows(
        backfilled_df, run_reference_query("realtime_region_backfill", data_dir)
    )


def test_backfill_lookup_excludes_long_history_without_gaps(
    spark, monkeypatch, tmp_path
):
    row_counts = []

    def materialize_spy(*args):
        materialized = materialize(*args)
        row_counts.append(materialized.size)
        return materialized

    monkeypatch.setattr(region_backfill, "materialize", materialize_spy)
    rows = [{"hpid": "A", "created_at": at_minute(0)}]
    rows += [
        {
            "hpid": hpid,
            "created_at": at_minute(5000 + 30 * n),
            "duty_tel": "02" if n else "051",
        }
        for hpid in "AB"
        for n in range(500)
    ]
    assert_backfill_matches_sql(spark, tmp_path, rows)
    assert max(row_counts) == 2


@pytest.mark.parametrize("slots", [7, 1 << 18])
def test_backfill_fills_random_gaps_despite_hash_collisions(
    spark, monkeypatch, tmp_path, slots
):
    prefilter = partial(region_backfill.near_gaps, slots=slots)
    monkeypatch.setattr(region_backfill, "near_gaps", prefilter)
    rng = random.Random(1)
    rows = [
        {
            "hpid": f"H{rng.randrange(80)}",
            "created_at": at_minute(360 * rng.randrange(24)),
            "duty_tel": rng.choice(
                [None, None, None, None, "", "02", "031", "051", "064"]
            ),
            "region": rng.choice([None, None, "세종"]),
        }
        for _ in range(1500)
    ]
    assert_backfill_matches_sql(spark, tmp_path, rows)
