"""Row numbering and id generation without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id() % (1 << _ROW_BITS)


def assign_unique_ids(df: DataFrame, max_existing_id: int) -> DataFrame:
    """Assign every row a unique `id` greater than `max_existing_id`.

    Ids are interleaved across partitions, which leaves gaps but needs no shuffle or count.
    """
    offset = (
        row_index_in_partition() * df.rdd.getNumPartitions() + F.spark_partition_id()
    )
    return df.withColumn("id", offset + max_existing_id + 1)
