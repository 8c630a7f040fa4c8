"""Schema, partitioning and read/write helpers for the observation table."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.clock import timestamp_ntz_literal
from bedpulse.functions.text import is_non_empty
from bedpulse.operators.latest import get_latest_rows
from bedpulse.operators.numbering import assign_unique_ids
from bedpulse.operators.ordered import Ordering
from bedpulse.schemas import ER_REALTIME
from bedpulse.sinks.parquet import Report
from bedpulse.sinks.tables import Table

# Extends the reported columns with the poll time, the source topic record's metadata and,
# after compaction, the number of source rows merged into each row.
OBSERVATIONS_SCHEMA = f"""
    {ER_REALTIME}, event_time timestamp_ntz, copies bigint,
    topic_partition bigint, topic_offset bigint, logged_at timestamp_ntz, created_date date
"""

# After `deduplicate_per_load`, a hospital's two-hour bucket has at most one row per load.
HOSPITAL_TIMELINE = Ordering(("hpid",), "created_at", timedelta(hours=2))

# Global ordering of the table's distinct load times.
LOAD_TIMELINE = Ordering((), "created_at", timedelta(hours=1))


def observation_table(spark: SparkSession, location: str) -> Table:
    return Table(spark, location, OBSERVATIONS_SCHEMA, partition_by=["created_date"])


def with_created_date(observations: DataFrame) -> DataFrame:
    """Add the `created_date` partition column."""
    return observations.withColumn("created_date", F.to_date("created_at"))


def append_observations(table: Table, events: DataFrame, label: str = "") -> Report:
    """Append decoded events, which must have `created_at`, with ids above the current maximum."""
    return table.append(
        assign_unique_ids(with_created_date(events), _get_max_id(table)), label
    )


def append_missing(table: Table, df: DataFrame) -> int:
    """Append the rows of `df` that are not yet in the table and return the total input row count.

    `df` needs the column added by `with_created_date`. Retrying a failed job adds no duplicates.
    """
    if not table.commits.current():
        # There are no existing partitions to check, and the write reports its own row count.
        return 0 if df.isEmpty() else table.append(df)["rows"]
    row_count, min_date, max_date = df.selectExpr(
        "count(*)", "min(created_date)", "max(created_date)"
    ).first()
    if row_count:
        existing_rows = table.read().where(
            F.col("created_date").between(min_date, max_date)
        )
        # The anti-join shuffles full rows, so skip it when there is nothing to match.
        if not existing_rows.isEmpty():
            df = df.join(existing_rows, ["id", "created_at"], "left_anti")
        table.append(df)
    return row_count


def _get_max_id(table: Table) -> int:
    """Return the max id. Ids increase across commits, so the latest non-empty commit has it."""
    for commit in table.commits.newest_first():
        (max_id,) = table.read_commits([commit]).agg(F.max("id")).first()
        if max_id is not None:
            return max_id
    return 0


def loaded_between(
    observations: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Filter to rows created in [`start`, `end`), pruning date partitions where possible."""
    created_at = F.col("created_at")
    start = timestamp_ntz_literal(start)
    end = timestamp_ntz_literal(end)
    filtered = observations.where((created_at >= start) & (created_at < end))
    if "created_date" in observations.columns:
        filtered = filtered.where(
            F.col("created_date").between(F.to_date(start), F.to_date(end))
        )
    return filtered


def latest_observations(observations: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `created_at` and `columns` of each hospital's latest row, even with no bed count."""
    valid_rows = observations.where(is_non_empty("hpid")).select(
        "hpid", *columns, "created_at", "id"
    )
    return get_latest_rows(valid_rows, ["hpid"], ["created_at", "id"]).drop("id")


def deduplicate_per_load(observations: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `columns` of the row with the highest id per hospital and `created_at`.

    A backlog, a retried batch or a hospital listed by every collector produces many rows with the
    same load time. Aggregating them leaves at most one row per hospital and load.
    """
    latest_values = [F.max_by(name, "id").alias(name) for name in columns]
    return (
        observations.where(is_non_empty("hpid"))
        .groupBy("hpid", "created_at")
        .agg(*latest_values)
    )


def readings(observations: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each hospital's time series of non-null bed counts, deduplicated per load."""
    return deduplicate_per_load(
        observations.where(F.isnotnull("hvec")), ["hvec", *extra_columns]
    )
