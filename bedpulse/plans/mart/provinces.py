"""Hourly mart by province, resolved from the hospital's address or its phone region.

The regional mart drops hospitals missing from the directory. The nationwide mart keeps them, but
cannot resolve the region of a hospital with a nationwide or VoIP phone number.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.beds import merge_bed_stats_aggs, bed_stats_aggs
from bedpulse.functions.clock import hour_start
from bedpulse.functions.numbers import decimals_as_doubles
from bedpulse.functions.regions import OTHER_REGION
from bedpulse.functions.text import loose_id, is_non_empty
from bedpulse.plans.directory.locations import address_province
from bedpulse.plans.mart.rollup import mart_metrics
from bedpulse.sources.tables import load_all


def province_status(observations: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute hourly metrics by directory address province, falling back to the phone region.

    Ids are matched ignoring padding and case. `placed_by_address` counts the observations whose
    province came from the address.
    """
    normalized_id = loose_id("hpid").alias("loose_id")
    province_lookup = (
        directory.withColumn("listed_in", address_province("duty_addr"))
        .where(F.isnotnull("listed_in"))
        .groupBy(normalized_id)
        .agg(F.min_by("listed_in", "hpid").alias("listed_in"))
    )
    province = F.coalesce("listed_in", "region", F.lit(OTHER_REGION)).alias("province")
    address_match_count = F.expr("sum(if(listed_in IS NULL, 0, observations))").alias(
        "placed_by_address"
    )
    return (
        observations.where(is_non_empty("hpid"))
        .groupBy("hpid", "region", hour_start("created_at").alias("stat_hour"))
        .agg(*bed_stats_aggs())
        .select("*", normalized_id)
        .join(province_lookup, "loose_id", "left")
        .groupBy("stat_hour", province)
        .agg(*merge_bed_stats_aggs(), address_match_count)
        .select("stat_hour", "province", *mart_metrics(), "placed_by_address")
    )


def hourly_status_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly mart for all hospitals, by address province or else by phone region."""
    tables = load_all(spark, data_dir, "er_realtime", "er_hospitals")
    return decimals_as_doubles(province_status(*tables))
