"""Limit the size of the observation table by archiving and summarizing expired days."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.beds import is_full
from bedpulse.functions.clock import hour_start
from bedpulse.plans.observations.table import (
    append_missing,
    with_created_date,
    observation_table,
)
from bedpulse.scratch import scratch_folder
from bedpulse.sinks.parquet import Report
from bedpulse.sinks.tables import SlicedTable, Table
from bedpulse.sources.tables import load

log = logging.getLogger(__name__)

RETENTION_DAYS = 3

_SUMMARY_SCHEMA = """
    hpid string, stat_hour timestamp_ntz, observations bigint, counted_rows bigint,
    zero_count bigint, hvec_sum bigint, min_hvec int, max_hvec int
"""


def summary_table(spark: SparkSession, location: str) -> SlicedTable:
    """Return the archive's summary by hospital and hour, from which the mart can be rebuilt."""
    return SlicedTable(spark, location, _SUMMARY_SCHEMA, "stat_hour")


def summarize_hours(observations: DataFrame) -> DataFrame:
    return observations.groupBy(
        "hpid", hour_start("created_at").alias("stat_hour")
    ).agg(
        F.count("*").alias("observations"),
        F.count("hvec").alias("counted_rows"),
        F.count_if(is_full()).alias("zero_count"),
        F.zeroifnull(F.sum("hvec")).alias("hvec_sum"),
        F.min("hvec").alias("min_hvec"),
        F.max("hvec").alias("max_hvec"),
    )


def archive_old_days(
    live_table: Table,
    archive_path: str,
    summary_path: str,
    retention_days: int = RETENTION_DAYS,
    source: DataFrame | None = None,
) -> Report:
    """Keep in `live_table` only the last `retention_days` calendar days of its data or of `source`.

    The archive is written first, then the summary of the archived dates, and the live table last.
    Each step is idempotent, so an interrupted job can be rerun without losing or duplicating rows.
    """
    if retention_days < 1:
        raise ValueError("The live table must keep at least one day")
    df = live_table.read() if source is None else with_created_date(source)
    spark = df.sparkSession
    min_date, max_date = df.agg(F.min("created_date"), F.max("created_date")).first()
    cutoff_date = (max_date or date.max) - timedelta(days=retention_days)
    is_expired = F.col("created_date").between(min_date or date.max, cutoff_date)

    archive_table = observation_table(spark, archive_path)
    archived_count = append_missing(archive_table, df.where(is_expired))
    if archived_count:
        archived_rows = archive_table.read().where(is_expired)
        hours = archived_rows.select(
            hour_start("created_at").alias("stat_hour")
        ).distinct()
        summary_table(spark, summary_path).replace_slices(
            hours, summarize_hours(archived_rows)
        )
    is_unchanged = source is None and not archived_count
    retained_count = (
        df.count()
        if is_unchanged
        else live_table.replace(df.where(~is_expired))["rows"]
    )
    report = {
        "read": archived_count + retained_count,
        "archived": archived_count,
        "kept": retained_count,
    }
    log.info("Archived the old days of %s: %s", live_table.commits.location, report)
    return report


def realtime_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all but the last three days of observations; return the stored hourly summary."""
    scratch_dir = scratch_folder(spark, "retention")
    live_table = observation_table(spark, f"{scratch_dir}/live")
    summary_path = f"{scratch_dir}/summary"
    observations = load(spark, data_dir, "er_realtime")
    archive_old_days(
        live_table, f"{scratch_dir}/archive", summary_path, source=observations
    )
    return summary_table(spark, summary_path).read()
