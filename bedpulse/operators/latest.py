"""Deduplicate to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys are hashed into this many buckets, so the broadcast below stays within a few megabytes.
_NUM_BUCKETS = 1 << 18


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key according to `order_by`, which must be unique within a key.

    Uses an aggregation instead of a window: partial aggregation emits one row per key from each
    task, so a hot key's rows are never all shuffled to one partition.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(df.columns)


def filter_latest_candidates(
    df: DataFrame,
    summary: DataFrame,
    key: str,
    time_column: str,
    slots: int = _NUM_BUCKETS,
) -> DataFrame:
    """Prefilter `df` for `get_latest_rows`, keeping all rows at each key's maximum `time_column`.

    Spark uses sort-based aggregation for strings, which is expensive for a long history of wide
    rows. Keys are hashed into `slots` buckets, and a narrow `summary` containing each key's latest
    time gives a cutoff per bucket. Older rows are dropped as they are read. The more keys share a
    bucket, the less selective the filter is.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(slots)).alias("_slot")
    cutoffs = (
        summary.groupBy(key)
        .agg(F.max(time_column).alias("_reach"))
        .groupBy(bucket)
        .agg(F.min("_reach").alias("_reach"))
    )
    with_cutoff = df.select("*", bucket).join(F.broadcast(cutoffs), "_slot")
    return with_cutoff.where(F.col(time_column) >= F.col("_reach")).select(df.columns)
