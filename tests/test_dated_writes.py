"""Test that date-partitioned observation writes need no sort or shuffle. All rows are synthetic."""

from pyspark.sql import DataFrame, SparkSession

from bedpulse.plans.observations.table import (
    append_missing,
    with_created_date,
    observation_table,
)
from tests.support import collect_as_dicts, assert_same_rows, with_read_counter


def observations(spark: SparkSession, day_offset: int, num_days: int) -> DataFrame:
    created_at_expr = f"TIMESTAMP_NTZ '2026-03-01 12:00:00' + make_dt_interval({day_offset} + int(id) % {num_days})"
    return with_created_date(
        spark.range(0, 200, 1, 1).selectExpr("id", f"{created_at_expr} AS created_at")
    )


def test_mixed_dates_are_written_without_sort_in_plan(spark, tmp_path):
    session = spark.newSession()
    table = observation_table(session, str(tmp_path))
    df = observations(session, 0, 40)
    assert table.append(df) == {"rows": 200}
    assert_same_rows(table.read().select(df.columns), collect_as_dicts(df))

    session.sql(
        "CREATE TABLE by_day (id bigint, day bigint) USING parquet PARTITIONED BY (day)"
    )
    (plan,) = session.sql(
        "EXPLAIN INSERT INTO by_day SELECT id, id % 3 FROM range(9)"
    ).first()
    assert "WriteFiles" in plan and "Sort" not in plan


def test_append_preserves_session_concurrent_writer_limit(spark, tmp_path):
    session = spark.newSession()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    session.conf.set(config_key, "0")
    observation_table(session, str(tmp_path)).append(observations(session, 0, 2))
    assert session.conf.get(config_key) == "0"


def test_new_dates_are_appended_to_archive_without_join(
    spark, monkeypatch, capsys, tmp_path
):
    archive = observation_table(spark, str(tmp_path))
    append_missing(archive, observations(spark, 0, 2))
    monkeypatch.setattr(archive, "append", lambda df: df.explain())
    assert append_missing(archive, observations(spark, 2, 2)) == 200
    plan = capsys.readouterr().out
    assert "Range" in plan and "Join" not in plan


def test_initial_load_does_not_count_rows_before_writing(spark, tmp_path):
    created_at_expr = "TIMESTAMP_NTZ '2026-03-01 12:00:00' AS created_at"
    df, rows_read = with_read_counter(
        with_created_date(spark.range(0, 400, 1, 4).selectExpr("id", created_at_expr))
    )
    assert append_missing(observation_table(spark, str(tmp_path)), df) == 400
    # The emptiness check only reads the start of each input split.
    assert 400 <= rows_read.value <= 500


def test_empty_input_creates_no_commit(spark, tmp_path):
    table = observation_table(spark, str(tmp_path))
    assert append_missing(table, observations(spark, 0, 2).where("id < 0")) == 0
    assert not table.commits.in_use()


def test_initial_load_keeps_duplicate_ids_and_null_timestamps(spark, tmp_path):
    df = observations(spark, 0, 2)
    df = with_created_date(
        df.selectExpr("id % 5 AS id", "if(id < 50, NULL, created_at) AS created_at")
    )
    table = observation_table(spark, str(tmp_path))
    assert append_missing(table, df) == 200
    assert_same_rows(table.read().select(df.columns), collect_as_dicts(df))
