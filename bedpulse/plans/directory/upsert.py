"""Daily job that upserts fetched institutions into the stored directory."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.limits import fits_limits, overlong_columns
from bedpulse.functions.numbers import decimals_as_doubles
from bedpulse.operators.latest import get_latest_rows
from bedpulse.plans.directory.items import (
    DIRECTORY_COLUMNS,
    ITEM_ORDER,
    parse_directory_responses,
    stage_directory_items,
)
from bedpulse.schemas import DIRECTORY_LIMITS, ER_HOSPITALS
from bedpulse.scratch import cached, scratch_folder
from bedpulse.sinks.parquet import Report
from bedpulse.sinks.releases import publish_release
from bedpulse.sinks.tables import Table
from bedpulse.sources.tables import load

log = logging.getLogger(__name__)


def directory_table(spark: SparkSession, location: str) -> Table:
    return Table(spark, location, ER_HOSPITALS)


def merge_directory(stored: DataFrame, items: DataFrame) -> DataFrame:
    """Upsert the latest item per hpid, replacing the whole stored row even if that row is newer."""
    fetched = items.select(
        *DIRECTORY_COLUMNS, *ITEM_ORDER, F.col("fetched_at").alias("updated_at")
    )
    # Stored rows have nulls in the ordering columns, so they sort before every item.
    return get_latest_rows(
        stored.unionByName(fetched, allowMissingColumns=True), ["hpid"], ITEM_ORDER
    )


def _build_rejects(staged: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """Return failed fetches with their `outcome` and rejected items with their `reason`."""
    reason = F.concat(F.lit("too_long: "), overlong_columns(DIRECTORY_LIMITS))
    return {
        "failed_fetches": staged.where(F.isnotnull("failure")).select("failure.*"),
        "rejected_items": items.where(~fits_limits(DIRECTORY_LIMITS)).withColumn(
            "reason", reason
        ),
    }


def upsert_directory(
    responses: DataFrame,
    stored: DataFrame,
    target: str,
    quarantine_path: str,
    label: str = "",
    strict: bool = False,
) -> Report:
    """Upsert the fetched institutions into `stored` and commit the result to `target`.

    `stored` may be read from `target` itself. Failed responses and items that exceed the length
    limits are not applied. They are published to `quarantine_path` as `failed_fetches` (with
    their message and body) and `rejected_items`. If `strict`, a failed fetch aborts the job
    before anything is committed.
    """
    spark = stored.sparkSession
    table = directory_table(spark, target)
    if table.commits.holds(label):
        return {}

    parsed = parse_directory_responses(responses, strict)
    fetch_metrics = Observation()
    with cached(stage_directory_items(parsed, with_failures=True)) as staged:
        items = staged.where(F.isnotnull("item_no")).drop("failure")
        reject_counts = publish_release(
            spark, quarantine_path, _build_rejects(staged, items), label, in_turn=True
        )
        observed_items = items.observe(fetch_metrics, F.count("*").alias("fetched"))
        merged = merge_directory(
            stored, observed_items.where(fits_limits(DIRECTORY_LIMITS))
        )
        report = table.replace(merged, label, loaded=F.count("response_id"))

    if reject_counts.get("failed_fetches"):
        log.warning(
            "%d directory fetches failed; see %s",
            reject_counts["failed_fetches"],
            quarantine_path,
        )
    return {
        **fetch_metrics.get,
        "loaded": report["loaded"],
        "entries": report["rows"],
        **reject_counts,
    }


def directory_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily upsert and return the updated directory."""
    folder = scratch_folder(spark, "directory")
    upsert_directory(
        load(spark, data_dir, "directory_responses"),
        load(spark, data_dir, "er_hospitals"),
        f"{folder}/directory",
        f"{folder}/set-aside",
    )
    return decimals_as_doubles(directory_table(spark, f"{folder}/directory").read())
