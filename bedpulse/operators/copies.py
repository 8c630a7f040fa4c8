"""Skew-aware deduplication of wide rows, most of which are unique."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedpulse.scratch import materialize, total_bytes

BYTES_PER_TASK_SETTING = "spark.bedpulse.copies.bytesPerTask"

_BYTES_PER_TASK = 128 * 1024**2

# Above this partition count, Spark sorts and spills during the shuffle write. Partitions may grow
# to `_STRETCH` times their target size to avoid that.
_UNSORTED_PARTITIONS, _STRETCH = 200, 5

# A duplicate group is skewed if it exceeds this fraction of all bytes, or a quarter of a partition.
_SKEW_FRACTION = 0.001

# Number of row hash buckets. Distinct rows spread evenly, so an oversized bucket indicates skew.
_NUM_BUCKETS = 4096


def merge_duplicates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column], owner: str
) -> DataFrame:
    """Deduplicate a materialized `df` on `keys`, computing `aggregates` for each group.

    A plain aggregation would hold nearly all of an input split in a hash table, and compressed
    files expand to many times their size. Instead, the partition count is derived from the measured
    data size, and each partition is sorted, starting with the first key.

    Rows are partitioned by the `owner` column, one of `keys`, except for hot values too large for
    one task. Skewed duplicate groups use partial aggregation, so none is shuffled whole to one
    task. Hashes are only used for partitioning; duplicates are compared by value.

    `df` is scanned once to profile it and once to deduplicate; skewed groups need a third scan.
    """
    row_hash, owner_hash = (
        f"xxhash64(`{'`, `'.join(names)}`)" for names in (keys, [owner])
    )
    bucket = f"pmod({row_hash}, {_NUM_BUCKETS})"
    num_partitions, hot_owners, skewed_buckets = _profile_skew(df, owner_hash, bucket)
    is_hot_owner = _in_hashes(owner_hash, hot_owners)
    partition_key = F.when(is_hot_owner, F.expr(row_hash)).otherwise(F.expr(owner_hash))
    if not (hot_owners and skewed_buckets):
        return _merge_sorted(df, partition_key, num_partitions, keys, aggregates)

    is_skewed = is_hot_owner & _in_hashes(bucket, skewed_buckets)
    regular_groups = _merge_sorted(
        df.where(~is_skewed), partition_key, num_partitions, keys, aggregates
    )
    agg_exprs = [agg.alias(name) for name, agg in aggregates.items()]
    skewed_groups = df.where(is_skewed).groupBy(*keys).agg(*agg_exprs)
    return regular_groups.union(skewed_groups.sortWithinPartitions(keys[0]))


def _profile_skew(
    df: DataFrame, owner_hash: str, bucket: str
) -> tuple[int, list[int], list[int]]:
    """Return the partition count, hot owner hashes and skewed buckets from one scan of `df`."""
    grouped_sizes = (
        df.selectExpr("*", f"{owner_hash} AS _owner", f"{bucket} AS _slot")
        .groupingSets([["_owner"], ["_slot"]], "_owner", "_slot")
        .agg(total_bytes(df).alias("room"))
    )
    is_owner = F.isnotnull("_owner")
    size_bytes = F.col("room")
    total_size_expr = F.zeroifnull(F.sum(F.when(is_owner, size_bytes)))
    sizes = materialize(grouped_sizes, "sizes", {"total": total_size_expr})
    total_size = sizes.figures["total"]
    num_partitions = _estimate_num_partitions(df.sparkSession, total_size)
    # Fewer than 4 * num_partitions owners can exceed this limit, which bounds the number collected.
    owner_limit = total_size / num_partitions / 4
    bucket_limit = total_size / _NUM_BUCKETS + min(
        total_size * _SKEW_FRACTION, owner_limit
    )
    skewed = sizes.rows.where(
        size_bytes > F.when(is_owner, owner_limit).otherwise(bucket_limit)
    ).collect()
    sizes.release()
    hot_owners = [row["_owner"] for row in skewed if row["_owner"] is not None]
    skewed_buckets = [row["_slot"] for row in skewed if row["_slot"] is not None]
    return num_partitions, hot_owners, skewed_buckets


def _estimate_num_partitions(spark: SparkSession, size_bytes: int) -> int:
    ideal_count = size_bytes / int(
        spark.conf.get(BYTES_PER_TASK_SETTING, str(_BYTES_PER_TASK))
    )
    adjusted_count = max(min(ideal_count, _UNSORTED_PARTITIONS), ideal_count / _STRETCH)
    return max(ceil(adjusted_count), spark.sparkContext.defaultParallelism)


def _in_hashes(hash_expr: str, hashes: Sequence[int]) -> Column:
    return F.expr(
        f"{hash_expr} IN ({', '.join(map(str, hashes))})" if hashes else "false"
    )


def _merge_sorted(
    df: DataFrame,
    partition_key: Column,
    num_partitions: int,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    # Including the partition key in the window spec avoids a second shuffle.
    group_window = Window.partitionBy(keys[0], partition_key, *keys[1:]).orderBy(
        F.lit(0)
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_exprs = [agg.over(full_window).alias(name) for name, agg in aggregates.items()]
    return (
        df.repartition(num_partitions, partition_key)
        .select(*keys, *agg_exprs, F.row_number().over(group_window).alias("_copy"))
        .where("_copy = 1")
        .drop("_copy")
        .sortWithinPartitions(keys[0])
    )
