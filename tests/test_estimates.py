"""Sketches and samples stay within their error bounds of the exact brute-force result."""

import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bedpulse.plans.dashboard import estimates
from bedpulse.sources.tables import read_table
from tests.brute_force import group_by, select_columns
from tests.support import collect_as_dicts, assert_same_rows, read_rows


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_hospital_counts(spark, data_dir):
    rows_with_hpid = [row for row in read_rows(data_dir, "er_realtime") if row["hpid"]]
    groups = group_by(
        rows_with_hpid, lambda row: (row["region"], row["created_at"].date())
    )
    groups |= group_by(rows_with_hpid, lambda row: (row["region"], None))
    for estimate in estimates.approx_hospital_counts(spark, data_dir).collect():
        rows = groups.pop((estimate.region, estimate.stat_date))
        assert estimate.observations == len(rows)
        assert_close(estimate.hospitals, len({row["hpid"] for row in rows}))
        saturated = {
            row["hpid"] for row in rows if row["hvec"] is not None and row["hvec"] <= 0
        }
        assert_close(estimate.saturated_hospitals, len(saturated))
    assert not groups


def test_high_cardinality_counts_ignore_duplicates_and_row_order(spark, tmp_path):
    def estimate_counts(df, name):
        estimates.store_hospital_sketches(df, str(tmp_path / name))
        sketches = read_table(
            spark, str(tmp_path / name), estimates.HOSPITAL_SKETCHES_SCHEMA
        )
        per_date = estimates.estimate_hospitals(sketches).collect()
        return {row.stat_date: row.hospitals for row in per_date}

    df = spark.range(0, 300_000, numPartitions=1).selectExpr(
        "concat('H', id) AS hpid",
        "'서울' AS region",
        "1 AS hvec",
        "TIMESTAMP_NTZ '2026-01-01' AS created_at",
    )
    baseline = estimate_counts(df, "once")
    assert_close(baseline[None], 300_000)
    shuffled_df = df.union(df).repartition(5).sortWithinPartitions(F.desc("hpid"))
    assert estimate_counts(shuffled_df, "twice") == baseline


def test_bed_quantiles(spark, data_dir):
    non_null_rows = [
        row for row in read_rows(data_dir, "er_realtime") if row["hvec"] is not None
    ]
    groups = group_by(
        non_null_rows, lambda row: (row["region"], row["created_at"].hour)
    )
    for estimate in estimates.approx_bed_quantiles(spark, data_dir).collect():
        counts = [
            row["hvec"] for row in groups.pop((estimate.region, estimate.hour_of_day))
        ]
        assert estimate.observations == len(counts)
        for quantile, value in (
            (0.1, estimate.p10),
            (0.5, estimate.p50),
            (0.9, estimate.p90),
        ):
            assert value in counts
            assert (
                sum(count < value for count in counts) / len(counts) <= quantile + 0.01
            )
            assert (
                sum(count <= value for count in counts) / len(counts) >= quantile - 0.01
            )
    assert not groups


def test_stratified_sample(spark, data_dir):
    sample = collect_as_dicts(estimates.region_stratified_sample(spark, data_dir))
    regions = group_by(read_rows(data_dir, "er_realtime"), lambda row: row["region"])
    expected_sizes = {region: min(250, len(rows)) for region, rows in regions.items()}
    assert Counter(row["region"] for row in sample) == expected_sizes
    for region, sampled in group_by(sample, lambda row: row["region"]).items():
        columns = ("id", "hpid", "hvec", "created_at")
        population = {
            row["id"]: select_columns(row, *columns) for row in regions[region]
        }
        assert sorted(row["draw_no"] for row in sampled) == list(
            range(1, len(sampled) + 1)
        )
        assert {row["weight"] for row in sampled} == {len(population) / len(sampled)}
        if len(population) >= 1000:
            median_id = statistics.median(population)
            assert (
                0.35
                <= statistics.mean(row["id"] <= median_id for row in sampled)
                <= 0.65
            )
        assert all(
            select_columns(row, *columns) == population.pop(row["id"])
            for row in sampled
        )


def test_sample_is_deterministic_across_query_plans(spark, request, odd_dir):
    first = collect_as_dicts(estimates.region_stratified_sample(spark, odd_dir))
    request.getfixturevalue("nothing_is_small")
    assert_same_rows(estimates.region_stratified_sample(spark, odd_dir), first)
