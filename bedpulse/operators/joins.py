"""Broadcast and salted joins against a lookup table whose size is not known in advance."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedpulse.scratch import Counted, materialize

ROWS_PER_SALT_SETTING = "spark.bedpulse.join.rowsPerSalt"

_ROWS_PER_SALT = 50_000

# Only the hottest keys are salted, which bounds the broadcast size. Any other key holds less than
# 1 / _MAX_SALTED_KEYS of the rows and is joined unsalted.
_MAX_SALTED_KEYS = 20_000


def fits_broadcast(lookup: Counted) -> bool:
    """Whether the measured bytes are within the session's `autoBroadcastJoinThreshold`."""
    threshold = lookup.rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    )
    amount, unit = re.match(r"(-?\d+)(\w?)", threshold.strip().lower()).groups()
    return lookup.bytes <= int(amount) * 1024 ** "bkmgtp".index(unit or "b")


def lookup_join(
    rows: DataFrame | Counted,
    lookup: Counted,
    on: Sequence[str],
    how: str = "inner",
    rescan: bool = False,
) -> DataFrame:
    """Inner or left join `rows` to a lookup table that has few rows per join key.

    The lookup is broadcast if its measured size allows, and otherwise joined with `salted_join`.
    Salting scans `rows` twice, so they are materialized first unless they are already `Counted` or
    `rescan` indicates that they are read directly from storage.
    """
    is_counted = isinstance(rows, Counted)
    left = rows.rows if is_counted else rows
    if fits_broadcast(lookup):
        return left.join(F.broadcast(lookup.rows), list(on), how)
    if not is_counted and not rescan:
        return lookup_join(materialize(left, "join-input"), lookup, on, how)
    if is_counted and rows.size <= _rows_per_salt(left):
        return left.join(lookup.rows, list(on), how)
    return salted_join(left, lookup.rows, on, how)


def _rows_per_salt(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(_ROWS_PER_SALT)))


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run an inner or left shuffle join, salting the hot keys of the materialized `rows`.

    A first pass finds the hot keys. Only their lookup rows are replicated, once per salt value.
    """
    on = list(on)
    hot_keys = (
        rows.groupBy(*on)
        .agg(F.ceil(F.count("*") / _rows_per_salt(rows)).alias("salts"))
        .where("salts > 1")
    )
    hottest_keys = hot_keys.orderBy(F.desc("salts")).take(_MAX_SALTED_KEYS)
    if not hottest_keys:
        return rows.join(lookup, on, how)
    salt_counts = F.broadcast(
        rows.sparkSession.createDataFrame(hottest_keys, hot_keys.schema)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(salt_counts, on, "left").withColumn("salt", salt).drop("salts")

    num_salts = F.coalesce("salts", F.lit(1))
    # Hashing the input partition id spreads even exact duplicates, and is stable on task retry.
    salted = with_salt(
        rows, F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), num_salts)
    )
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*on, "salt"], how).drop("salt")
