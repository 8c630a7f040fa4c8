"""Version history (SCD Type 2) of the directory entries that the daily upsert overwrites."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.clock import timestamp_ntz_literal
from bedpulse.functions.limits import fits_limits
from bedpulse.operators.latest import get_latest_rows
from bedpulse.operators.ordered import (
    Ordering,
    compare_with_next,
    compare_with_previous,
    with_row_number,
)
from bedpulse.plans.directory.items import (
    DIRECTORY_COLUMNS,
    ITEM_ORDER,
    parse_directory_responses,
    stage_directory_items,
)
from bedpulse.schemas import DIRECTORY_LIMITS, ER_HOSPITALS
from bedpulse.scratch import materialize, scratch_folder
from bedpulse.sinks.parquet import Report
from bedpulse.sinks.tables import Table
from bedpulse.sources.tables import load_all

HISTORY_SCHEMA = f"""
    {ER_HOSPITALS},
    version_no int, valid_from timestamp_ntz, valid_to timestamp_ntz, changed_columns string
"""

_TRACKED_COLUMNS = sorted(set(DIRECTORY_COLUMNS) - {"hpid"})

# All collectors fetch within seconds of each other, so segments must be short to split a hot key.
_ENTRY_TIMELINE = Ordering(("hpid",), "sequenced_at", timedelta(milliseconds=100))


def _entry_states(stored: DataFrame, items: DataFrame) -> DataFrame:
    """Union stored rows with the last item per entry and fetch time, adding `sequenced_at`."""
    fetched = get_latest_rows(items, ["hpid", "fetched_at"], ITEM_ORDER).selectExpr(
        *DIRECTORY_COLUMNS, "fetched_at AS updated_at", "fetched_at AS sequenced_at"
    )
    # The stored row sorts first, even if its timestamp is later than a fetched item's.
    return stored.withColumn(
        "sequenced_at", timestamp_ntz_literal(datetime.min)
    ).unionByName(fetched)


def _changed_states(states: DataFrame) -> DataFrame:
    """Keep each entry's first state and every later change, adding `changed_columns`."""
    is_first = F.isnull("previous")
    changed_names = [
        F.when(~F.col(name).eqNullSafe(F.col("previous")[name]), name)
        for name in _TRACKED_COLUMNS
    ]
    changes = F.when(is_first, "").otherwise(F.concat_ws(",", *changed_names))
    changed_rows = compare_with_previous(
        states, _ENTRY_TIMELINE, _TRACKED_COLUMNS, is_first | (changes != "")
    )
    return changed_rows.withColumn("changed_columns", changes).drop("previous")


def directory_versions(stored: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per entry version with its validity period, skipping unchanged states."""
    versions = materialize(
        _changed_states(_entry_states(stored, items)), "versions"
    ).rows
    return (
        with_row_number(versions, _ENTRY_TIMELINE, "version_no")
        .transform(compare_with_next, _ENTRY_TIMELINE, ["updated_at"], F.lit(True))
        .withColumns(
            {"valid_from": F.col("updated_at"), "valid_to": F.col("next.updated_at")}
        )
        .drop("next", "sequenced_at")
    )


def write_history(
    responses: DataFrame, stored: DataFrame, target: str, label: str = ""
) -> Report:
    """Rebuild the history at `target` from `stored` and the items that the upsert accepts."""
    items = stage_directory_items(parse_directory_responses(responses))
    versions = directory_versions(stored, items.where(fits_limits(DIRECTORY_LIMITS)))
    return Table(stored.sparkSession, target, HISTORY_SCHEMA).replace(versions, label)


def directory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each directory entry's versions with their validity periods and changed columns."""
    target = scratch_folder(spark, "history")
    write_history(
        *load_all(spark, data_dir, "directory_responses", "er_hospitals"), target
    )
    version_columns = (
        "hpid",
        "version_no",
        "valid_from",
        "valid_to",
        "changed_columns",
    )
    history = Table(spark, target, HISTORY_SCHEMA).read()
    return history.select(
        *version_columns, "hpname", "duty_addr", "duty_tel", "duty_eryn"
    )
