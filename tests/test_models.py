"""The models outperform their baselines on held-out hours, without leaking future data."""

import math
import statistics
from datetime import timedelta
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bedpulse.functions.clock import timestamp_ntz_literal
from bedpulse.models.hour_ahead import (
    BedForecast,
    SaturationWarning,
    predict_next_hour,
    train_and_evaluate,
)
from bedpulse.models.profiles import cluster_hospitals, refine_clusters
from bedpulse.sinks.releases import current_release
from bedpulse.sources.tables import load
from tests.brute_force import floor_hour, group_by
from tests.odd_rows import at_minute
from tests.support import collect_as_dicts, assert_same_rows, read_rows, write_tables

HOUR = timedelta(hours=1)


def split_train_test(data_dir: str) -> tuple[dict, dict]:
    """Return the training and test sets, each as {(hpid, target hour): (previous, actual)}."""
    rows = sorted(
        read_rows(data_dir, "er_realtime"), key=itemgetter("created_at", "id")
    )
    hourly_beds = {
        (r["hpid"], floor_hour(r["created_at"])): r["hvec"]
        for r in rows
        if r["hpid"] and r["hvec"] is not None
    }
    training, test = {}, {}
    for (hpid, hour), actual in hourly_beds.items():
        if (hpid, hour - HOUR) in hourly_beds:
            held_out = hour > floor_hour(rows[-1]["created_at"]) - 24 * HOUR
            (test if held_out else training)[hpid, hour] = (
                hourly_beds[hpid, hour - HOUR],
                actual,
            )
    return training, test


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_bed_forecast(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    observations = load(spark, data_dir, "er_realtime")
    predictions, report = train_and_evaluate(BedForecast, observations, str(tmp_path))
    rows, (_, test) = predictions.collect(), split_train_test(data_dir)
    assert {
        (r.hpid, r.target_hour): (r.previous_hvec, r.actual_hvec) for r in rows
    } == test
    assert all(math.isfinite(row.forecast) for row in rows)

    mae = statistics.mean(abs(row.forecast - row.actual_hvec) for row in rows)
    baseline_mae = statistics.mean(
        abs(previous - actual) for previous, actual in test.values()
    )
    assert report.pop("trained")
    assert list(report.values()) == pytest.approx([len(test), mae, baseline_mae])
    if tables == "sample_dir":
        assert mae < 0.95 * baseline_mae


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_saturation_warning(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    observations = load(spark, data_dir, "er_realtime")
    predictions, report = train_and_evaluate(
        SaturationWarning, observations, str(tmp_path)
    )
    rows, (training, test) = predictions.collect(), split_train_test(data_dir)
    expected = {
        key: (previous, actual <= 0) for key, (previous, actual) in test.items()
    }
    assert {
        (r.hpid, r.target_hour): (r.previous_hvec, r.saturated) for r in rows
    } == expected
    assert all(0 <= row.probability <= 1 for row in rows)

    base_rate = statistics.mean(actual <= 0 for _, actual in training.values())
    brier = statistics.mean((row.probability - row.saturated) ** 2 for row in rows)
    base_rate_brier = statistics.mean((base_rate - row.saturated) ** 2 for row in rows)
    persistence_brier = statistics.mean(
        (row.previous_hvec <= 0) != row.saturated for row in rows
    )
    assert report.pop("trained")
    assert list(report.values()) == pytest.approx(
        [len(test), brier, base_rate_brier, persistence_brier]
    )
    if tables == "sample_dir":
        assert brier < 0.65 * base_rate_brier and brier < 0.9 * persistence_brier


@pytest.mark.parametrize(
    "kind, truth", [(BedForecast, "actual_hvec"), (SaturationWarning, "saturated")]
)
def test_saved_model_reproduces_predictions_without_future_data(
    spark, tmp_path, sample_dir, kind, truth
):
    observations = load(spark, sample_dir, "er_realtime")
    first_test_hour = timestamp_ntz_literal(
        min(hour for _, hour in split_train_test(sample_dir)[1])
    )
    before_cutoff = F.col("created_at") < first_test_hour
    train_and_evaluate(kind, observations, str(tmp_path / "real"))
    saved_model = kind.load(spark, str(tmp_path / "real"))
    actual = predict_next_hour(saved_model, observations.where(before_cutoff)).drop(
        truth
    )

    perturbed_df = observations.withColumn(
        "hvec", F.when(before_cutoff, F.col("hvec")).otherwise(-7)
    )
    predictions, _ = train_and_evaluate(kind, perturbed_df, str(tmp_path / "other"))
    expected = predictions.where(F.col("target_hour") == first_test_hour).drop(truth)
    assert expected.count() > 10
    assert_same_rows(
        actual.join(expected, "hpid", "left_semi"), collect_as_dicts(expected)
    )


@pytest.mark.parametrize("kind", [BedForecast, SaturationWarning])
def test_predicts_for_cold_start_hospital(spark, tmp_path, kind):
    rows = [
        {"id": n, "hpid": "new", "hvec": 4, "created_at": at_minute(60 * n)}
        for n in range(2)
    ]
    observations = load(spark, write_tables(tmp_path, er_realtime=rows), "er_realtime")
    (prediction,) = train_and_evaluate(kind, observations, str(tmp_path / "model"))[
        0
    ].collect()
    assert prediction[-1] == 4 if kind is BedForecast else 0 < prediction[-1] < 0.5


def brute_force_profiles(data_dir: str) -> dict[str, np.ndarray]:
    observations = read_rows(data_dir, "er_realtime")
    valid_rows = [
        row for row in observations if row["hpid"] and row["hvec"] is not None
    ]
    profiles = {}
    for hpid, rows in group_by(valid_rows, lambda row: row["hpid"]).items():
        rows_by_hour = group_by(rows, lambda row: row["created_at"].hour)
        counts = [
            [row["hvec"] for row in rows_by_hour[hour]] for hour in sorted(rows_by_hour)
        ]
        medians = np.array([statistics.median(hour_counts) for hour_counts in counts])
        if len(medians) == 24 and medians.min() < medians.max():
            profiles[hpid] = (medians - medians.mean()) / np.linalg.norm(
                medians - medians.mean()
            )
    return profiles


@pytest.fixture
def twins_dir(tmp_path):
    """Write two hospitals with proportional daily profiles and one with a constant bed count."""
    counts = [
        (hpid, hour, factor * (hour % 5))
        for factor, hpid in enumerate("ABC")
        for hour in range(24)
    ]
    rows = [
        {"id": n, "hpid": hpid, "created_at": at_minute(60 * hour), "hvec": count}
        for n, (hpid, hour, count) in enumerate(counts)
    ]
    return write_tables(tmp_path / "twins", er_realtime=rows)


@pytest.mark.parametrize("tables", ["odd_dir", "twins_dir", "sample_dir"])
def test_profile_clusters(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    target = str(tmp_path / "clusters")
    cluster_hospitals(load(spark, data_dir, "er_realtime"), target)
    release = current_release(spark, target)
    hospitals = spark.read.parquet(f"{release}/hospitals").collect()
    clusters = spark.read.parquet(f"{release}/clusters").collect()
    profiles = brute_force_profiles(data_dir)
    assert sorted(row.hpid for row in hospitals) == sorted(profiles)
    assert 0 < len(clusters) <= 4 and {c.cluster_no for c in clusters} == set(
        range(len(clusters))
    )

    centroids = {
        cluster.cluster_no: np.array(cluster.mean_profile) for cluster in clusters
    }
    for cluster in clusters:
        members = [
            profiles[row.hpid]
            for row in hospitals
            if row.cluster_no == cluster.cluster_no
        ]
        assert cluster.size == len(members)
        assert centroids[cluster.cluster_no] == pytest.approx(np.mean(members, axis=0))
    for row in hospitals:
        distances = {
            cluster_no: np.linalg.norm(profiles[row.hpid] - centroid)
            for cluster_no, centroid in centroids.items()
        }
        assert row.tightest_hour == profiles[row.hpid].argmin()
        assert row.distance == pytest.approx(distances[row.cluster_no], abs=1e-9)
        assert row.distance <= min(distances.values()) + 0.05
    if tables == "sample_dir":
        all_profiles = np.array(list(profiles.values()))
        total_sum_of_squares = ((all_profiles - all_profiles.mean(axis=0)) ** 2).sum()
        assert sum(row.distance**2 for row in hospitals) < 0.6 * total_sum_of_squares


def test_model_is_marked_untrained_on_empty_input(spark, empty_dir, tmp_path):
    _, report = train_and_evaluate(
        BedForecast, load(spark, empty_dir, "er_realtime"), str(tmp_path)
    )
    assert report["trained"] is False
    assert BedForecast.load(spark, str(tmp_path)).parameters["trained"] is False


def test_refine_clusters_reassigns_profile_to_nearest_centroid(spark):
    assignments = [(0.0, 0), (0.1, 0), (0.9, 0), (1.0, 3), (1.1, 3)]
    rows = [(level, [level] * 24, cluster_id) for level, cluster_id in assignments]
    members = spark.createDataFrame(
        rows, "level double, profile array<double>, centre int"
    )
    assert [
        row.centre for row in refine_clusters(members).orderBy("level").collect()
    ] == [0, 0, 3, 3, 3]
