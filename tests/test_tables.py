"""Test that table writes are atomic and idempotent."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from bedpulse.folders import Folder
from bedpulse.operators.numbering import assign_unique_ids
from bedpulse.sinks.commits import CommitFolder
from bedpulse.sinks.releases import current_release, publish_release
from bedpulse.sinks.tables import KeyedTable, SlicedTable, Table
from bedpulse.sources.tables import read_table


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def make_failing_df(spark):
    """Return a DataFrame that fails on its last row to simulate a partial write."""
    return spark.range(0, 100, numPartitions=4).where(
        "assert_true(id < 99, 'broken') IS NULL"
    )


def test_appends_accumulate_and_replace_supersedes_them(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    assert ids(table.read()) == []
    table.append(spark.range(2))
    assert table.append(spark.range(5, 7), highest=F.max("id")) == {
        "rows": 2,
        "highest": 6,
    }
    snapshot_df = table.read()

    table.replace(snapshot_df.where("id > 0"))
    table.append(spark.range(9, 10))

    assert ids(read_table(spark, str(tmp_path), "id bigint")) == [1, 5, 6, 9]
    assert ids(snapshot_df) == [0, 1, 5, 6]
    assert [commit.number for commit in table.commits.superseded()] == [1, 2]


def test_rewrite_preserves_concurrent_appends(spark, tmp_path):
    stream_writer = Table(spark, str(tmp_path), "id bigint")
    stream_writer.append(spark.range(3))
    compaction_writer = Table(spark, str(tmp_path), "id bigint")
    stream_writer.append(spark.range(7, 8))
    compaction_writer.replace(compaction_writer.read().where("id > 0"))
    stream_writer.append(spark.range(9, 10))
    assert ids(read_table(spark, str(tmp_path), "id bigint")) == [1, 2, 7, 9]


def test_append_conforms_rows_to_declared_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id decimal(5,2), note string")
    table.append(spark.range(1).withColumn("extra", F.lit(1)))
    (commit,) = table.commits.current()
    assert spark.read.parquet(commit.path).dtypes == [
        ("id", "decimal(5,2)"),
        ("note", "string"),
    ]


def test_append_with_same_label_is_idempotent_across_jobs(spark, tmp_path):
    assert Table(spark, str(tmp_path), "id bigint").append(spark.range(2), "run-1")
    reopened_table = Table(spark, str(tmp_path), "id bigint")
    assert reopened_table.append(spark.range(2), "run-1") == {}
    assert ids(reopened_table.read()) == [0, 1]
    with pytest.raises(ValueError, match="label"):
        reopened_table.append(spark.range(2), "../elsewhere")


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="broken"):
        table.replace(make_failing_df(spark), "second")
    assert ids(read_table(spark, str(tmp_path), "id bigint")) == [0, 1]
    table.replace(spark.range(3), "second")
    assert ids(read_table(spark, str(tmp_path), "id bigint")) == [0, 1, 2]


def test_task_retries_do_not_duplicate_rows_or_ids(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    df = (
        spark.range(0, 30_000, numPartitions=2)
        .toDF("n")
        .mapInArrow(fail_first_attempt, "n bigint")
    )
    table = Table(spark, str(tmp_path), "id bigint, n bigint")
    assert table.append(assign_unique_ids(df, 5)) == {"rows": 30_000}
    counts_df = table.read().selectExpr(
        "count(*)", "count(DISTINCT n)", "count(DISTINCT id)"
    )
    assert tuple(counts_df.first()) == (30_000,) * 3


def test_readers_ignore_uncommitted_files(spark, tmp_path):
    commits = CommitFolder(spark, str(tmp_path))
    with pytest.raises(KeyboardInterrupt), commits.rewriting() as path:
        spark.range(2).write.parquet(path)
        raise KeyboardInterrupt
    assert ids(read_table(spark, str(tmp_path), "id bigint")) == []


def test_append_rejects_existing_plain_parquet_directory(spark, tmp_path):
    location = str(tmp_path / "plain")
    spark.range(2).write.parquet(location)
    with pytest.raises(FileExistsError):
        Table(spark, location, "id bigint").append(spark.range(5))
    assert ids(read_table(spark, location, "id bigint")) == [0, 1]


@pytest.mark.parametrize("fold_after", [1, 2, 60])
def test_upsert_result_is_independent_of_compaction_threshold(
    spark, tmp_path, fold_after
):
    table = KeyedTable(spark, str(tmp_path), "id int, note string", ["id"], fold_after)
    steps = [
        (
            "(1, 'a', false), (2, 'b', false), (NULL, 'c', false)",
            {1: "a", 2: "b", None: "c"},
        ),
        ("(1, NULL, false), (2, 'b', true)", {1: None, None: "c"}),
        ("(NULL, 'd', false), (7, 'e', true)", {1: None, None: "d"}),
        ("(2, 'f', false)", {1: None, 2: "f", None: "d"}),
        ("(1, 'g', true)", {2: "f", None: "d"}),
        ("(3, 'h', false)", {2: "f", 3: "h", None: "d"}),
    ]
    for changes, expected in steps:
        table.upsert(spark.sql(f"VALUES {changes} AS t(id, note, withdrawn)"))
        rows = table.read().collect()
        assert dict(rows) == expected and len(rows) == len(expected)


@pytest.mark.parametrize("fold_after", [1, 200])
def test_replace_slices_overwrites_or_clears_only_target_slices(
    spark, tmp_path, fold_after
):
    table = SlicedTable(spark, str(tmp_path), "id int, hour int", "hour", fold_after)
    table.replace(spark.sql("VALUES (1, 1), (2, 1), (3, 2), (4, 3) AS t(id, hour)"))
    steps = [
        ("(1), (2)", "(5, 1)", [4, 5]),
        ("(2)", "(6, 2)", [4, 5, 6]),
        ("(1), (3)", "(7, 3)", [6, 7]),
    ]
    for hours, row, expected in steps:
        changes = map(
            spark.sql, [f"VALUES {hours} AS t(hour)", f"VALUES {row} AS t(id, hour)"]
        )
        assert table.replace_slices(*changes) == {
            "rows": 1,
            "replaced": hours.count("("),
        }
        assert ids(table.read()) == expected


def test_append_does_not_check_every_commit_marker(spark, tmp_path, monkeypatch):
    for number in range(1, 20_001):
        commit_dir = (
            tmp_path / f"commit={number:09d}.{0:09d}.{number:09d}.batch-{number}.a"
        )
        commit_dir.mkdir()
        (commit_dir / "_COMMITTED").touch()
    original_has, lookups = Folder.has, []
    monkeypatch.setattr(
        Folder,
        "has",
        lambda self, name: lookups.append(name) or original_has(self, name),
    )

    table = Table(spark, str(tmp_path), "id bigint")
    assert table.append(spark.range(1), "batch-7") == {}
    assert table.append(spark.range(1), "batch-20001") == {"rows": 1}
    assert table.commits.last().number == 20_001 and len(lookups) == 3


def test_publish_release_is_atomic(spark, tmp_path):
    location = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        current_release(spark, location)
    row_counts = publish_release(
        spark, location, {"a": spark.range(1), "b": spark.range(2)}
    )
    assert row_counts == {"a": 1, "b": 2}
    with pytest.raises(Exception, match="broken"):
        publish_release(
            spark, location, {"a": spark.range(5), "b": make_failing_df(spark)}
        )
    assert ids(spark.read.parquet(f"{current_release(spark, location)}/a")) == [0]
