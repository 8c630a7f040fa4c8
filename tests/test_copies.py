"""Test that deduplication is exact and keeps task sizes bounded. All rows are synthetic."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bedpulse.operators.copies import BYTES_PER_TASK_SETTING, merge_duplicates
from bedpulse.plans.observations.compaction import deduplicate_observations
from bedpulse.plans.observations.loads import audit_loads
from bedpulse.schemas import ER_REALTIME
from bedpulse.sinks.parquet import conform_to_schema
from tests.support import collect_as_dicts, assert_same_rows, with_read_counter


@pytest.fixture
def small_tasks(spark):
    spark.conf.set(BYTES_PER_TASK_SETTING, "100000")
    yield
    spark.conf.unset(BYTES_PER_TASK_SETTING)


def observations(
    spark: SparkSession, num_rows: int, hpid_expr: str = "id % 500"
) -> DataFrame:
    created_at_expr = "TIMESTAMP_NTZ '2026-03-01 12:00:00' + make_dt_interval(0, 0, int(id) % 7) AS created_at"
    df = spark.range(num_rows).selectExpr(
        "id", f"{hpid_expr} AS hpid", "id AS hvec", created_at_expr
    )
    return conform_to_schema(df, StructType.fromDDL(ER_REALTIME))


@pytest.mark.parametrize("owner", ["id % 500", "nullif(id % 2, 0)"])
def test_merge_duplicates_matches_group_by_for_large_and_small_groups(
    spark, small_tasks, owner
):
    # (value, NULL) and (NULL, value) have the same hash.
    value = "if(id % 3 = 0, 0, id % 4000)"
    columns = [
        f"if(id < 9000, {value}, NULL) AS a",
        f"if(id < 9000, NULL, {value}) AS b",
    ]
    df = spark.range(18_000).selectExpr("id div 2 AS id", f"{owner} AS owner", *columns)
    keys = ["a", "b", "owner"]
    aggregations = {"copies": F.count("*"), "first_id": F.min("id")}
    expected_df = df.groupBy(keys).agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    assert_same_rows(
        merge_duplicates(df, keys, aggregations, "owner"), collect_as_dicts(expected_df)
    )


def test_audit_scales_partitions_with_input_and_avoids_hash_aggregating_rows(
    spark, small_tasks, capsys
):
    partition_counts = []
    for num_rows in (4000, 16_000):
        audit_loads(observations(spark, num_rows)).explain()
        plan = capsys.readouterr().out
        assert not re.search(r"HashAggregate\(keys=\[[^\]]*hvec", plan)
        partition_counts.append(int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1]))
    assert partition_counts[1] > 3 * partition_counts[0]


@pytest.mark.parametrize("hpid", ["id % 500", "'A'"])
def test_compaction_partitions_are_bounded_and_sorted_by_time(spark, small_tasks, hpid):
    deduplicated_df = deduplicate_observations(observations(spark, 16_000, hpid))
    times_by_partition = {}
    for partition_id, created_at in deduplicated_df.select(
        F.spark_partition_id(), "created_at"
    ).collect():
        times_by_partition.setdefault(partition_id, []).append(created_at)
    assert sum(map(len, times_by_partition.values())) == 16_000
    assert all(
        len(times) < 2000 and times == sorted(times)
        for times in times_by_partition.values()
    )


@pytest.mark.parametrize(
    "owner, value, passes",
    [
        ("id % 500", "id div 2", 2),
        ("if(id % 3 = 0, NULL, id % 500)", "id div 6", 2),
        ("if(id % 3 = 0, NULL, id % 500)", "if(id % 6 = 0, NULL, id)", 3),
    ],
    ids=["even", "busy owner", "large set"],
)
def test_only_large_duplicate_group_requires_third_scan(
    spark, small_tasks, owner, value, passes
):
    df = spark.range(12_000).selectExpr("id", f"{owner} AS owner", f"{value} AS value")
    instrumented_df, rows_read = with_read_counter(df)
    merged_df = merge_duplicates(
        instrumented_df, ["value", "owner"], {"count": F.count("*")}, "owner"
    )
    assert_same_rows(merged_df, collect_as_dicts(df.groupBy("value", "owner").count()))
    assert rows_read.value == passes * 12_000


def test_large_duplicate_group_is_aggregated_before_shuffle(spark, small_tasks, capsys):
    df = spark.range(12_000).selectExpr(
        "'A' AS owner", "if(id % 2 = 0, 0, id) AS value"
    )
    merged_df = merge_duplicates(
        df, ["value", "owner"], {"count": F.count("*")}, "owner"
    )
    assert len(merged_df.collect()) == 6001
    merged_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    aggregated_count, sort_input_count = sorted(map(float, shuffle_row_counts))
    assert aggregated_count < 50 and sort_input_count <= 6000


@pytest.mark.parametrize("repeats", [0, 1, 500])
def test_deduplication_handles_nulls_empty_strings_and_duplicate_ids(spark, repeats):
    edge_case_rows = [
        (1, "A", None),
        (1, "A", None),
        (2, "A", ""),
        (3, None, "A"),
        (4, None, None),
    ]
    df = spark.createDataFrame(
        edge_case_rows * repeats, "id bigint, hpid string, notice_msg string"
    )
    deduplicated_df = deduplicate_observations(
        conform_to_schema(df, StructType.fromDDL(ER_REALTIME))
    )
    expected = (
        [(1, 2 * repeats), (2, repeats), (3, repeats), (4, repeats)] if repeats else []
    )
    assert sorted(deduplicated_df.select("id", "copies").collect()) == expected
