"""Hospital-level dashboard panels: the live map, the lowest bed counts and the detail table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedpulse.functions.beds import band, is_full
from bedpulse.functions.clock import timestamp_ntz_literal, hour_start
from bedpulse.functions.numbers import decimals_as_doubles
from bedpulse.functions.text import is_non_empty
from bedpulse.operators.latest import get_latest_rows, filter_latest_candidates
from bedpulse.operators.ranking import top_n_rows
from bedpulse.plans.dashboard.summary import summarize
from bedpulse.sources.tables import load, load_all

# Maximum number of rows that the dashboard shows in one chart or table.
ROW_LIMIT = 5000

# Ids are unique, so a block of ids that differ only in these low bits has at most 4096 rows.
_ID_BLOCK_BITS = 12

_DETAIL_COLUMNS = ("hvctayn", "hvventiayn", "notice_msg", "duty_tel", "region")


def get_latest_status(observations: DataFrame, summary: DataFrame) -> DataFrame:
    """Return the map columns of each hospital's latest observation, even if `hvec` is null."""
    projected = observations.select(
        "hpid", "hpname", "hvec", *_DETAIL_COLUMNS, "created_at", "id"
    )
    candidates = filter_latest_candidates(
        projected.where(is_non_empty("hpid")), summary, "hpid", "created_at"
    )
    return get_latest_rows(candidates, ["hpid"], ["created_at", "id"])


def build_status_map(latest_status: DataFrame, directory: DataFrame) -> DataFrame:
    """Add the band and any directory coordinates to the output of `get_latest_status`."""
    status = latest_status.select(
        "hpid", "hpname", "hvec", band().alias("band"), *_DETAIL_COLUMNS, "created_at"
    )
    locations = decimals_as_doubles(
        directory.select("hpid", "duty_addr", "wgs84_lat", "wgs84_lon")
    )
    return status.join(locations, "hpid", "left")


def get_min_bed_observations(
    observations: DataFrame, summary: DataFrame, n: int = 10
) -> DataFrame:
    """Return the first observation of the minimum for the `n` hospitals with the lowest bed counts.

    The hospitals and their minimums come from the summary, so the scan can skip files that have no
    count that low.
    """
    valid_summary = summary.where(is_non_empty("hpid") & F.isnotnull("hvec"))
    min_counts = valid_summary.groupBy("hpid").agg(F.min("hvec").alias("hvec"))
    min_by_hpid = dict(min_counts.orderBy("hvec", "hpid").take(n))
    is_candidate = F.col("hpid").isin(list(min_by_hpid)) & F.col("hvec").isin(
        list(min_by_hpid.values())
    )
    first_min = F.min(F.struct("hvec", "created_at", "id", "hpname", "region")).alias(
        "low"
    )
    return (
        observations.where(is_candidate)
        .groupBy("hpid")
        .agg(first_min)
        .select("hpid", "low.*")
    )


def rank_min_bed_counts(min_bed_observations: DataFrame, n: int = 10) -> DataFrame:
    """Rank the output of `get_min_bed_observations` by ascending bed count."""
    min_counts = min_bed_observations.selectExpr(
        "hpid", "hpname", "region", "hvec AS min_hvec", "created_at AS worst_at"
    )
    return top_n_rows(min_counts, n, "min_hvec", "hpid")


def _filter_latest_blocks(
    df: DataFrame, n: int, *block_keys: Column | str
) -> DataFrame:
    """Keep just enough of the latest blocks to cover `n` rows, using a pushdown filter."""
    latest_first = (F.desc("created_at"), F.desc("id"))
    block_stats = F.expr(
        "(min(created_at) AS created_at, min(id) AS id, count(*) AS size)"
    )
    blocks = df.groupBy(*block_keys).agg(block_stats.alias("extent")).select("extent.*")
    (cutoff,) = (
        top_n_rows(blocks, n, *latest_first)
        .withColumn(
            "newer", F.sum("size").over(Window.orderBy(*latest_first)) - F.col("size")
        )
        .where(F.col("newer") < n)
        .agg(F.min(F.struct("created_at", "id")))
        .first()
    )
    if cutoff is None:
        return df
    created_at = F.col("created_at")
    cutoff_at = timestamp_ntz_literal(cutoff.created_at)
    return df.where(
        (created_at > cutoff_at)
        | ((created_at == cutoff_at) & (F.col("id") >= cutoff.id))
    )


def get_latest_saturated(observations: DataFrame, n: int = ROW_LIMIT) -> DataFrame:
    """Return the `n` latest observations with no free bed.

    A plain top-n would read every text value and send `n` rows per input split to a single task.
    Instead, counts over three narrow columns find a cutoff, first by hour and then by id block, so
    that the scan can skip older rows.
    """
    saturated = _filter_latest_blocks(
        observations.where(is_full()), n, hour_start("created_at")
    )
    saturated = _filter_latest_blocks(
        saturated, n, "created_at", F.shiftright("id", _ID_BLOCK_BITS)
    )
    projected = saturated.select(
        "id", "hpid", "hpname", "region", "hvec", "notice_msg", "created_at"
    )
    return top_n_rows(projected, n, F.desc("created_at"), F.desc("id"))


def latest_status_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live map: each hospital's latest bed count, band, equipment, notice and location."""
    observations, directory = load_all(spark, data_dir, "er_realtime", "er_hospitals")
    return build_status_map(
        get_latest_status(observations, summarize(observations, "hpid")), directory
    )


def worst_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hospitals that reported the lowest number of free emergency beds."""
    observations = load(spark, data_dir, "er_realtime")
    return rank_min_bed_counts(
        get_min_bed_observations(observations, summarize(observations, "hpid"))
    )


def recent_saturated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the detail table: the latest saturated observations, up to the row limit."""
    return get_latest_saturated(load(spark, data_dir, "er_realtime"))
