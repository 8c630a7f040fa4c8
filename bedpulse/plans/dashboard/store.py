"""Sync the directory and the mart to the relational tables that the dashboard reads."""

import re
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from bedpulse.functions.limits import fits_limits, overlong_columns
from bedpulse.schemas import RELATIONAL_TABLES
from bedpulse.scratch import materialize, scratch_folder
from bedpulse.sinks.catalog import CatalogDatabase
from bedpulse.sinks.parquet import Report, conform_to_schema
from bedpulse.sinks.releases import publish_release
from bedpulse.sources.database import Database
from bedpulse.sources.tables import load

Store = Database | CatalogDatabase

# Metadata key under which Spark keeps the declared CHAR/VARCHAR type of a string column.
_CHAR_VARCHAR_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"


def sync_table(
    df: DataFrame, name: str, store: Store, quarantine_dir: str, key: Sequence[str] = ()
) -> Report:
    """Upsert `df` into the relational table `name` by `key`, which defaults to its first column.

    A missing table is created with the declared types of the columns in `df`. Invalid rows are
    never truncated: they are published to `quarantine_dir/name` as `rejected`, with a `reason`.
    """
    ddl, limits = RELATIONAL_TABLES[name]
    schema = StructType(
        [field for field in StructType.fromDDL(ddl) if field.name in df.columns]
    )
    limits = {
        column: limit for column, limit in limits.items() if column in schema.names
    }
    key = key or schema.names[:1]
    overflow_columns = F.concat_ws(",", *map(_name_if_overflow, schema))
    reason = (
        F.when(F.isnull(key[0]), "no_key")
        .when(
            ~fits_limits(limits),
            F.concat(F.lit("too_long: "), overlong_columns(limits)),
        )
        .when(
            overflow_columns != "", F.concat(F.lit("out_of_range: "), overflow_columns)
        )
    )
    rejected = df.withColumn("reason", reason).where(F.isnotnull("reason"))
    report = publish_release(
        df.sparkSession, f"{quarantine_dir}/{name}", {"rejected": rejected}
    )
    store.upsert(
        conform_to_schema(df.where(reason.isNull()), schema), name, key, limits
    )
    return {"rows": df.count() - report["rejected"], **report}


def sync_tables(
    spark: SparkSession, data_dir: str, store: Store, quarantine_dir: str
) -> Report:
    """Sync the directory and the mart from `data_dir` and return a report for each table."""
    return {
        name: sync_table(load(spark, data_dir, name), name, store, quarantine_dir)
        for name in RELATIONAL_TABLES
    }


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile each column: declared size and scale, row count, null count and maximum length."""
    profiles = []
    for field in df.schema:
        size, scale = _declared_limits(field)
        is_string = isinstance(field.dataType, StringType)
        stats = {
            "column_name": F.lit(field.name),
            "declared_size": F.lit(size).cast("int"),
            "declared_scale": F.lit(scale).cast("int"),
            "stored_rows": F.count("*"),
            "null_count": F.count("*") - F.count(field.name),
            "max_length": (
                F.max(F.length(field.name)) if is_string else F.lit(None).cast("int")
            ),
        }
        profiles.append(F.struct(*[stat.alias(name) for name, stat in stats.items()]))
    return df.agg(F.array(profiles).alias("columns")).select(F.inline("columns"))


def _name_if_overflow(field: StructField) -> Column:
    value = F.col(field.name)
    return F.when(
        value.isNotNull() & value.try_cast(field.dataType).isNull(), field.name
    )


def _declared_limits(field: StructField) -> tuple[int | None, int | None]:
    if isinstance(field.dataType, DecimalType):
        return field.dataType.precision, field.dataType.scale
    varchar_match = re.fullmatch(
        r"varchar\((\d+)\)", field.metadata.get(_CHAR_VARCHAR_METADATA_KEY, "")
    )
    return (int(varchar_match[1]) if varchar_match else None), None


def relational_store_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the directory and the mart to new relational tables and profile their columns.

    The tables are created in a temporary Spark catalog database that is dropped after the run.
    """
    scratch_dir = scratch_folder(spark, "store")
    store = CatalogDatabase(f"bedpulse_{uuid.uuid4().hex}", f"{scratch_dir}/database")
    try:
        profiles = [
            describe_columns(store.read(spark, name)).select(
                F.lit(name).alias("table_name"),
                *["column_name", "declared_size", "declared_scale", "stored_rows"],
                F.lit(report["rejected"]).cast("bigint").alias("rejected_rows"),
                *["null_count", "max_length"],
            )
            for name, report in sync_tables(
                spark, data_dir, store, f"{scratch_dir}/set-aside"
            ).items()
        ]
        return materialize(reduce(DataFrame.union, profiles), "store-columns").rows
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {store.name} CASCADE")
