"""Daily column profiling for the observation table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.schemas import BED_COUNTS, EQUIPMENT_FLAGS
from bedpulse.sources.tables import load

# Columns with low combined cardinality are aggregated together, then unpivoted.
_COLUMN_GROUPS = (
    ("hpid", "hpname", "duty_tel", "region", "notice_msg"),
    (*EQUIPMENT_FLAGS.values(), "data_type"),
    ("hvec",),
    ("hvoc", "hvgc"),
)


def _count_values(observations: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return partial counts per date, `column_name` and `value` from a column-pruned scan."""
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("value"),
            (F.col(name) if name in BED_COUNTS else F.length(name)).alias("measure"),
        )
        for name in columns
    ]
    return (
        observations.groupBy(F.to_date("created_at").alias("created_date"), *columns)
        .agg(F.count("*").alias("n"))
        .select("created_date", "n", F.inline(F.array(*column_structs)))
    )


def profile_columns(observations: DataFrame) -> DataFrame:
    """Compute null, empty and exact distinct counts and min/max per date and reported column.

    Min/max apply to the value for bed counts and to the length for string columns.
    """
    return (
        reduce(
            DataFrame.union,
            [_count_values(observations, group) for group in _COLUMN_GROUPS],
        )
        .groupBy("created_date", "column_name", "value", "measure")
        .agg(F.sum("n").alias("n"))
        .groupBy("created_date", "column_name")
        .agg(
            F.sum("n").alias("row_count"),
            F.expr("sum(if(value IS NULL, n, 0))").alias("null_count"),
            F.expr("sum(if(value = '', n, 0))").alias("empty_count"),
            F.count("value").alias("distinct_count"),
            F.min("measure").alias("min_value"),
            F.max("measure").alias("max_value"),
        )
    )


def realtime_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every reported column by day to detect missing fields and data drift."""
    return profile_columns(load(spark, data_dir, "er_realtime"))
