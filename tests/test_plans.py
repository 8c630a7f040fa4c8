"""Test the physical plan properties and scratch storage needed to scale on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from bedpulse import scratch
from bedpulse.operators.graph import connected_components
from bedpulse.operators.joins import fits_broadcast
from bedpulse.plans.dashboard.estimates import sample_regions
from bedpulse.plans.dashboard.hospitals import get_latest_saturated
from bedpulse.plans.feeds.audit import feed_tag_profile
from bedpulse.plans.feeds.beds import stage_bed_items
from bedpulse.plans.mart.rollup import hourly_status
from bedpulse.plans.observations.table import loaded_between
from bedpulse.sources.events import usable_events
from bedpulse.sources.tables import load, load_all
from tests.odd_rows import at_minute


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_hourly_status_prunes_columns_and_pushes_down_time_range(
    spark, odd_dir, plan_of
):
    observations_df, directory_df = load_all(
        spark, odd_dir, "er_realtime", "er_hospitals"
    )
    plan = plan_of(
        hourly_status(
            loaded_between(observations_df, at_minute(0), at_minute(60)), directory_df
        )
    )
    assert "ReadSchema: struct<hpid:string,hvec:int,created_at:timestamp_ntz>" in plan
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan


def test_latest_saturated_pushes_down_time_filter(spark, odd_dir, plan_of):
    plan = plan_of(get_latest_saturated(load(spark, odd_dir, "er_realtime"), 5))
    assert re.search(r"PushedFilters:.*GreaterThan\(created_at", plan)


def test_xml_is_parsed_once_in_jvm_and_shuffled_only_by_response_id(
    spark, odd_dir, plan_of
):
    plan = plan_of(stage_bed_items(load(spark, odd_dir, "bed_responses")))
    assert plan.count("from_xml(") == 1 and "Python" not in plan
    assert re.findall(r"hashpartitioning\((\w+)#\w+, \d+\)", plan) == ["response_id"]
    assert plan.count("hashpartitioning") == 1


def test_tag_profile_parses_each_body_once(spark, odd_dir, plan_of):
    plan = plan_of(feed_tag_profile(spark, odd_dir))
    assert "from_xml" not in plan and len(re.findall(r"\) ArrowEvalPython", plan)) in (
        1,
        3,
    )


def test_sample_regions_does_not_force_broadcast(
    spark, nothing_is_small, odd_dir, plan_of
):
    assert "Broadcast" not in plan_of(
        sample_regions(load(spark, odd_dir, "er_realtime"))
    )


@pytest.mark.parametrize("largest", ["'서울'", "NULL"])
def test_sample_regions_limits_shuffle_size_for_skewed_region(
    spark, nothing_is_small, plan_of, largest
):
    region_expr = f"if(id % 100 = 0, '세종', {largest}) AS region"
    df = spark.range(50_000).selectExpr(
        "id", "id hpid", "id hvec", "id created_at", region_expr
    )
    sample_df = sample_regions(df)
    assert len(sample_df.collect()) == 500
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan_of(sample_df)
    )
    assert max(map(float, shuffle_row_counts)) < 2000


def test_json_is_decoded_once_in_jvm_without_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(usable_events(load(spark, odd_dir, "bed_topic")))
    assert plan.count("from_json(StructField(hpid") == 1
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "limit, fits",
    [("50k", True), ("1MB", True), ("40000", False), ("39kb", False), ("-1", False)],
)
def test_fits_broadcast_compares_in_memory_size_to_threshold(
    spark, monkeypatch, limit, fits
):
    texts = F.array(F.struct(F.lit("x" * 1000).alias("text")))
    lookup = scratch.measure_size(spark.range(40).withColumn("texts", texts))
    monkeypatch.setattr(
        spark.conf, "get", {"spark.sql.autoBroadcastJoinThreshold": limit}.get
    )
    assert lookup.size == 40 and fits_broadcast(lookup) == fits


def test_mart_broadcasts_directory_only_when_small(spark, request, odd_dir, plan_of):
    tables = load_all(spark, odd_dir, "er_realtime", "er_hospitals")
    assert plan_of(hourly_status(*tables)).count("hashpartitioning") == 1
    request.getfixturevalue("nothing_is_small")
    assert "Broadcast" not in plan_of(hourly_status(*tables))


def test_scratch_folder_is_under_checkpoint_dir(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    assert scratch.scratch_folder(spark, "test").startswith(str(tmp_path))


def test_local_scratch_folder_does_not_set_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", pytest.fail)
    assert scratch.materialize(spark.range(2), "test").rows.count() == 2


def test_connected_components_cleans_up_intermediate_tables(
    spark, monkeypatch, tmp_path
):
    settings = {
        "spark.checkpoint.dir": str(tmp_path),
        "spark.sql.autoBroadcastJoinThreshold": "1m",
    }
    monkeypatch.setattr(spark.conf, "get", settings.get)
    chain_df = spark.range(20).selectExpr("id AS a", "id + 1 AS b")
    components = connected_components(scratch.measure_size(chain_df))
    assert components.rows.select("component").distinct().count() == 1
    assert len(list(tmp_path.iterdir())) == 1


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(spark, "test")
