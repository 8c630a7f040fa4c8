"""Test helpers for writing small tables, comparing results and simulating job crashes."""

import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Row

from bedpulse.schemas import TABLES
from bedpulse.sinks.commits import CommitFolder
from bedpulse.statements import load_statement

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,7)": pa.decimal128(10, 7),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}


def write_rows(path: Path, table: str, rows: list[dict]) -> str:
    """Write one Parquet file with the table's schema; missing columns are null."""
    columns = re.findall(r"(\w+) (\w+(?:\(.*?\))?)", TABLES[table])
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path, row_group_size=500)
    return str(path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to `data_dir` and return its path; omitted tables are written empty."""
    for name in TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_reference_query(name: str, data_dir: str) -> list[dict]:
    """Run the named query's reference SQL in DuckDB and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(load_statement(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_as_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator incremented on every row read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_row(row: Row) -> Row:
        rows_read.add(1)
        return row

    return df.sparkSession.createDataFrame(df.rdd.map(count_row), df.schema), rows_read


def _sort_key(row: dict) -> str:
    exact_values = [
        row[name] for name in sorted(row) if not isinstance(row[name], float)
    ]
    rounded_floats = [
        f"{row[name] + 0.0:.5g}" for name in sorted(row) if isinstance(row[name], float)
    ]
    return repr((exact_values, rounded_floats))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that values and types match, ignoring row order and allowing a small float tolerance."""
    actual = sorted(
        collect_as_dicts(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def crash_after_commits(allowed: int) -> Iterator[None]:
    """Crash the enclosed job after `allowed` commits, or just before its first commit if 0."""
    original_finish = CommitFolder.finish
    commit_counter = count(1)

    def finish_then_crash(commits: CommitFolder, *names: str) -> None:
        if allowed:
            original_finish(commits, *names)
        if next(commit_counter) >= allowed:
            raise OSError("crashed")

    expect_crash = pytest.raises((OSError, StreamingQueryException), match="crashed")
    with pytest.MonkeyPatch.context() as patch, expect_crash:
        patch.setattr(CommitFolder, "finish", finish_then_crash)
        yield
