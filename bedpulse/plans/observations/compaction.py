"""Compact the observation table: remove duplicates and quarantine rows without a hospital id."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.text import is_non_empty, null_to_empty
from bedpulse.operators.copies import merge_duplicates
from bedpulse.plans.observations.table import (
    append_missing,
    with_created_date,
    observation_table,
)
from bedpulse.scratch import scratch_folder
from bedpulse.sinks.commits import COMMIT_COLUMN
from bedpulse.sinks.parquet import Report
from bedpulse.sinks.tables import Table
from bedpulse.sources.tables import load

log = logging.getLogger(__name__)

# Ingestion metadata can differ between duplicates, so it is excluded from the deduplication key.
_LINEAGE_COLUMNS = ("id", "topic_partition", "topic_offset", "logged_at")


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Deduplicate observations, keeping the row with the lowest id in each group.

    `merged` is the group's row count, and `copies` also counts rows dropped by earlier compactions.
    Each task returns its rows in time order, so the hourly job can skip row groups and pages.
    """
    lineage_cols = [name for name in _LINEAGE_COLUMNS if name in observations.columns]
    copies_expr = "coalesce(copies, 1)" if "copies" in observations.columns else "1"
    dedup_keys = [
        "created_at",
        *observations.drop(*lineage_cols, "copies", "created_at").columns,
    ]
    aggs = {name: F.min_by(name, "id") for name in lineage_cols}
    aggs |= {"merged": F.count("*"), "copies": F.sum(F.expr(copies_expr))}
    # A hospital's rows repeat the same strings, so they compress much better when colocated.
    return merge_duplicates(observations, dedup_keys, aggs, owner="hpid")


def compact_observations(
    observations: DataFrame, target: Table, quarantine_path: str, since: int = 0
) -> Report:
    """Overwrite `target`, from append commit `since` onward, with the compacted `observations`.

    A stream can append to the table concurrently. Rows without a hospital id are first appended to
    the table at `quarantine_path`, unless an interrupted run has already written them.
    """
    df = with_created_date(observations)
    quarantine_table = observation_table(observations.sparkSession, quarantine_path)
    quarantined_count = append_missing(
        quarantine_table, df.where(null_to_empty("hpid") == "")
    )
    deduplicated = deduplicate_observations(df.where(is_non_empty("hpid")))
    write_report = target.replace(
        deduplicated, since=since, named=F.zeroifnull(F.sum("merged"))
    )
    report = {
        "read": write_report["named"] + quarantined_count,
        "set_aside": quarantined_count,
        "copies_dropped": write_report["named"] - write_report["rows"],
        "kept": write_report["rows"],
    }
    log.info("Compacted %s: %s", target.commits.location, report)
    return report


def compact_new_observations(table: Table, quarantine_path: str) -> Report:
    """Compact only rows appended since the last compaction, so a daily run reads one day of data.

    Duplicates share a load time and therefore an append commit, so none are missed.
    """
    append_commits = table.commits.appended()
    if not append_commits:
        return {}
    new_rows = table.read_commits(append_commits).drop(COMMIT_COLUMN)
    return compact_observations(
        new_rows, table, quarantine_path, since=append_commits[0].number
    )


def realtime_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the observations and return the deduplicated rows with their source row counts."""
    scratch_dir = scratch_folder(spark, "compaction")
    compacted_table = observation_table(spark, f"{scratch_dir}/kept")
    compact_observations(
        load(spark, data_dir, "er_realtime"), compacted_table, f"{scratch_dir}/unnamed"
    )
    return compacted_table.read().select(
        "id", "hpid", "created_at", "created_date", "hvec", "copies"
    )
