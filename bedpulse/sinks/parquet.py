"""Write Parquet and collect write metrics in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bedpulse.session import enable_concurrent_writers

Report = dict[str, object]


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`, filling missing columns with nulls."""
    input_cols = set(rows.columns)
    return rows.selectExpr(
        *[
            f"CAST({field.name if field.name in input_cols else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        ]
    )


def write_parquet(
    rows: DataFrame,
    path: str,
    schema: StructType | None = None,
    partition_by: Sequence[str] = (),
    figures: Mapping[str, Column] | None = None,
) -> Report:
    """Write `rows` to a new folder and return the row count and the metrics in `figures`."""
    observation = Observation()
    metrics = [metric.alias(name) for name, metric in (figures or {}).items()]
    observed = rows.observe(observation, F.count("*").alias("rows"), *metrics)
    if schema is not None:
        observed = conform_to_schema(observed, schema)
    if partition_by:
        enable_concurrent_writers(rows.sparkSession)
    observed.write.partitionBy(*partition_by).parquet(path)
    return observation.get
