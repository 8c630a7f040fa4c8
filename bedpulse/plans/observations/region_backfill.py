"""Backfill the phone region for observations stored before ingestion started deriving it."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedpulse.functions.clock import interval
from bedpulse.functions.regions import phone_region
from bedpulse.functions.text import is_non_empty
from bedpulse.operators.joins import lookup_join
from bedpulse.operators.ordered import Ordering, with_running_aggregate
from bedpulse.plans.observations.table import with_created_date, observation_table
from bedpulse.scratch import Counted, materialize, scratch_folder
from bedpulse.sinks.parquet import Report
from bedpulse.sinks.tables import Table
from bedpulse.sources.tables import load_all

# Region sources in priority order, each mapped to the column that must be non-null to use it.
_SOURCES = {
    "stored": "region",
    "own_phone": "duty_tel",
    "later_row": "later_tel",
    "directory": "listed_tel",
}
_NO_SOURCE = "none"

_LOAD_KEY = ["hpid", "created_at"]
_BY_LOAD = Ordering(("hpid",), "at", timedelta(days=1))
_WITHIN_LOAD = Ordering(tuple(_LOAD_KEY), "id", 100_000)

# Number of hash buckets for (hospital, day) keys, which bounds the broadcast size.
_SLOTS = 1 << 18


def with_regions(observations: DataFrame, directory: DataFrame) -> DataFrame:
    """Fill each null `region` from the first available phone number and add `region_source`.

    The priority is the row's own phone, the hospital's next non-null phone, then the directory's.
    Only rows missing both region and phone are joined; all others bypass the joins.
    """
    needs_phone = F.expr("region IS NULL AND duty_tel IS NULL") & is_non_empty(
        "hpid"
    ).eqNullSafe(True)
    phone = F.when(F.isnotnull("duty_tel"), F.struct("created_at", "id", "duty_tel"))
    valid_rows = observations.where(is_non_empty("hpid"))
    pruned = near_gaps(
        valid_rows.select(
            *_LOAD_KEY, "id", phone.alias("phone"), needs_phone.alias("lacks")
        )
    )
    candidates = materialize(pruned, "gap-rows").rows
    per_load = candidates.groupBy(_LOAD_KEY).agg(
        F.min("phone").alias("phone"), F.bool_or("lacks").alias("lacks")
    )
    loads = materialize(per_load, "load-phones").rows
    enriched = (
        lookup_join(
            observations.where(needs_phone),
            _fallback_phones_by_load(loads, directory),
            _LOAD_KEY,
            rescan=True,
        )
        .join(_next_phone_within_load(candidates, loads), "id", "left")
        .withColumn("later_tel", F.coalesce("same_load_tel", "later_tel"))
    )
    rows = observations.where(~needs_phone).unionByName(
        enriched, allowMissingColumns=True
    )
    source_labels = [
        F.when(F.isnotnull(column), source) for source, column in _SOURCES.items()
    ]
    resolved_phone = F.coalesce("duty_tel", "later_tel", "listed_tel")
    region_cols = {
        "region": F.coalesce("region", phone_region(resolved_phone)),
        "region_source": F.coalesce(*source_labels, F.lit(_NO_SOURCE)),
    }
    return rows.withColumns(region_cols).select(*observations.columns, "region_source")


def near_gaps(rows: DataFrame, slots: int = _SLOTS) -> DataFrame:
    """Prune `rows`, keeping each gap (a `lacks` row) and its hospital's next row with a `phone`.

    That row is later on the same day, or is the first with a phone after a day that ends in a gap.
    Time ranges are computed per hospital and day, then broadcast to filter rows during the scan.
    Ranges are hashed into `slots` buckets; collisions only cause extra rows to be kept.
    """
    day = F.to_date("created_at")
    gap_time, phone_time = (
        F.when(condition, F.col("created_at"))
        for condition in (rows.lacks, F.isnotnull("phone"))
    )
    daily_bounds = (
        rows.where("lacks OR phone IS NOT NULL")
        .groupBy("hpid", day.alias("day"))
        .agg(
            F.min(gap_time).alias("first_gap"),
            F.max(gap_time).alias("last_gap"),
            F.min(phone_time).alias("first_phone"),
            F.max("created_at").alias("last_row"),
        )
    )
    prev_day_ends_in_gap = F.lag(daily_bounds.last_gap == daily_bounds.last_row)
    gap_end_time = F.when(
        prev_day_ends_in_gap.over(Window.partitionBy("hpid").orderBy("day")),
        daily_bounds.first_phone,
    )
    ranges = (
        daily_bounds.withColumn("awaited", gap_end_time)
        .where("first_gap IS NOT NULL OR awaited IS NOT NULL")
        .groupBy(F.pmod(F.xxhash64("hpid", "day"), F.lit(slots)).alias("slot"))
        .agg(
            F.min(F.least("first_gap", "awaited")).alias("since"),
            F.max(F.nvl2("first_gap", "last_row", "awaited")).alias("until"),
        )
    )
    bucketed = rows.withColumn("slot", F.pmod(F.xxhash64("hpid", day), F.lit(slots)))
    joined = bucketed.join(F.broadcast(materialize(ranges, "phone-gaps").rows), "slot")
    return joined.where("created_at BETWEEN since AND until").select(rows.columns)


def _fallback_phones_by_load(loads: DataFrame, directory: DataFrame) -> Counted:
    """For each hospital load missing a phone, look up the next known and the directory phone."""
    lookup_time = F.col("created_at") + interval(timedelta(microseconds=1))
    missing_phones = loads.where("lacks").select(*_LOAD_KEY, lookup_time.alias("at"))
    known_phones = loads.where("phone IS NOT NULL").selectExpr(
        "hpid", "created_at AS at", "phone"
    )
    timeline = missing_phones.unionByName(known_phones, allowMissingColumns=True)
    fallback_phones = (
        with_running_aggregate(timeline, _BY_LOAD, "phone", F.min, backwards=True)
        .where(F.isnotnull("created_at"))
        .selectExpr(*_LOAD_KEY, "phone.duty_tel AS later_tel")
        .join(directory.selectExpr("hpid", "duty_tel AS listed_tel"), "hpid", "left")
    )
    return materialize(fallback_phones, "later-phones")


def _next_phone_within_load(candidates: DataFrame, loads: DataFrame) -> DataFrame:
    """Find the next phone by `id` in the few hospital loads with rows both with and without one."""
    mixed_loads = loads.where("lacks AND phone IS NOT NULL")
    backfilled = with_running_aggregate(
        candidates.join(mixed_loads, _LOAD_KEY, "semi"),
        _WITHIN_LOAD,
        "phone",
        F.min,
        True,
    )
    return backfilled.where("lacks").selectExpr("id", "phone.duty_tel AS same_load_tel")


def _write(backfilled: DataFrame, target: Table) -> Report:
    source_counts = {
        name: F.count_if(F.col("region_source") == name)
        for name in (*_SOURCES, _NO_SOURCE)
    }
    return target.replace(with_created_date(backfilled), **source_counts)


def backfill_regions(
    observations: DataFrame, directory: DataFrame, target: Table
) -> Report:
    """Overwrite `target` with the backfilled observations; report row counts per region source."""
    return _write(with_regions(observations, directory), target)


def realtime_region_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the backfilled observations and return each row's region and region source."""
    backfilled = with_regions(*load_all(spark, data_dir, "er_realtime", "er_hospitals"))
    _write(backfilled, observation_table(spark, scratch_folder(spark, "regions")))
    return backfilled.select(
        "id", "hpid", "created_at", "duty_tel", "region", "region_source"
    )
