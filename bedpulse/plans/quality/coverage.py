"""Coverage checks that find mismatches between observations and the hospital directory.

Observations are pre-aggregated to one or a few rows per hospital before the directory join.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedpulse.functions.clock import STALE_AFTER, interval
from bedpulse.functions.numbers import percentage
from bedpulse.functions.text import loose_id, is_non_empty
from bedpulse.plans.directory.districts import operates_er
from bedpulse.sources.tables import load_all


def find_unlisted(observations: DataFrame, directory: DataFrame) -> DataFrame:
    """Find reporting ids missing from the directory, with a likely match by normalized id."""
    normalized_id = loose_id("hpid").alias("loose_id")
    reporting_hospitals = (
        observations.where(is_non_empty("hpid"))
        .groupBy("hpid")
        .agg(
            F.max(F.struct("created_at", "id", "hpname", "region")).alias("last"),
            F.count("*").alias("observations"),
            F.min("created_at").alias("first_seen"),
        )
    )
    id_lookup = directory.groupBy(normalized_id).agg(F.min("hpid").alias("likely_hpid"))
    return (
        reporting_hospitals.join(directory, "hpid", "left_anti")
        .select("*", normalized_id)
        .join(id_lookup, "loose_id", "left")
        .selectExpr(
            "hpid",
            "last.hpname",
            "last.region",
            "observations",
            "first_seen",
            "last.created_at AS last_seen",
            "likely_hpid",
        )
    )


def find_stale_operators(observations: DataFrame, directory: DataFrame) -> DataFrame:
    """Classify ER operators whose bed count is missing or stale as of the latest observation."""
    stale_before = observations.agg(
        F.max("created_at") - interval(STALE_AFTER)
    ).scalar()
    last_activity = observations.groupBy("hpid").agg(
        F.max("created_at").alias("last_seen"),
        F.expr("max(created_at) FILTER (WHERE hvec IS NOT NULL)").alias(
            "last_count_at"
        ),
    )
    status = (
        F.when(F.isnull("last_seen"), "never_reported")
        .when(F.col("last_seen") < F.col("stale_before"), "stopped")
        .otherwise("no_count")
    )
    return (
        directory.where(operates_er())
        .join(last_activity, "hpid", "left")
        .withColumn("stale_before", stale_before)
        .where("last_count_at IS NULL OR last_count_at < stale_before")
        .select(
            "hpid",
            "hpname",
            "region",
            status.alias("status"),
            "last_seen",
            "last_count_at",
        )
    )


def crosstab_regions(observations: DataFrame, directory: DataFrame) -> DataFrame:
    """Count observations and hospitals by phone region and directory region."""
    directory_regions = directory.selectExpr(
        "hpid", "region AS directory_region", "true AS entry"
    )
    crosstab = (
        observations.groupBy(F.col("region").alias("phone_region"), "hpid")
        .count()
        .join(directory_regions, "hpid", "left")
        .groupBy(
            "phone_region", F.isnotnull("entry").alias("listed"), "directory_region"
        )
        .agg(
            F.sum("count").alias("observations"),
            F.count_if(is_non_empty("hpid")).alias("hospitals"),
        )
    )
    phone_region_total = F.sum("observations").over(Window.partitionBy("phone_region"))
    return crosstab.withColumn(
        "share_pct", percentage("observations", phone_region_total)
    )


def directory_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reporting hospitals missing from the directory, which the mart silently drops."""
    return find_unlisted(*load_all(spark, data_dir, "er_realtime", "er_hospitals"))


def silent_er_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emergency-room operators for which the dashboard has no current bed count."""
    return find_stale_operators(
        *load_all(spark, data_dir, "er_realtime", "er_hospitals")
    )


def region_coding_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosstab phone and directory regions to assess phone region accuracy and mart coverage."""
    return crosstab_regions(*load_all(spark, data_dir, "er_realtime", "er_hospitals"))
