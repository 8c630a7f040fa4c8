"""Dashboard panels that compare regions and districts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedpulse.functions.beds import (
    avg_beds,
    band,
    merge_bed_stats_aggs,
    saturation_pct,
    bed_stats_aggs,
)
from bedpulse.functions.numbers import percentage, rounded_ratio
from bedpulse.functions.regions import address_district
from bedpulse.functions.text import is_non_empty
from bedpulse.plans.dashboard.summary import summarize
from bedpulse.plans.directory.districts import operates_er
from bedpulse.sources.tables import load, load_all


def count_bands(observations: DataFrame) -> DataFrame:
    """Count observations per phone region and band, with their share of the region's total."""
    region_total = F.sum("observations").over(Window.partitionBy("region"))
    return (
        observations.groupBy("region", band().alias("band"))
        .agg(F.count("*").alias("observations"))
        .withColumn("share_pct", percentage("observations", region_total))
    )


def rank_regions(summary: DataFrame) -> DataFrame:
    """Rank phone regions by the rounded percentage of observations with no free bed."""
    rounded_pct = rounded_ratio(
        F.col("saturated") * 100, F.col("observations"), 2
    ).cast("double")
    regions = (
        summary.groupBy("region", "hpid")
        .agg(*merge_bed_stats_aggs())
        .groupBy("region")
        .agg(
            *merge_bed_stats_aggs(), F.count_if(is_non_empty("hpid")).alias("hospitals")
        )
        .select(
            "region",
            "observations",
            "saturated",
            "hospitals",
            rounded_pct.alias("saturation_pct"),
        )
    )
    # There is only one row per area code, so a single-partition window is safe.
    rank_window = Window.orderBy(F.desc("saturation_pct"))
    return regions.withColumn("saturation_rank", F.rank().over(rank_window))


def rollup_saturation(observations: DataFrame, directory: DataFrame) -> DataFrame:
    """Roll up emergency-room operators' saturation by hospital, district, region and total."""
    er_operators = directory.where(operates_er()).select(
        "hpid", "region", address_district("duty_addr").alias("district")
    )
    grain = (
        F.when(F.grouping("region") == 1, "total")
        .when(F.grouping("district") == 1, "region")
        .when(F.grouping("hpid") == 1, "district")
        .otherwise("hospital")
    )
    rollup_keys = ("region", "district", "hpid")
    count_columns = ("observations", "saturated", "hospitals")
    return (
        observations.groupBy("hpid")
        .agg(*bed_stats_aggs())
        .join(er_operators, "hpid")
        .rollup(*rollup_keys)
        .agg(
            grain.alias("grain"),
            *merge_bed_stats_aggs(),
            F.count("*").alias("hospitals")
        )
        .select("grain", *rollup_keys, *count_columns, saturation_pct(), avg_beds())
    )


def band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of observations in each traffic-light band, per phone region."""
    return count_bands(load(spark, data_dir, "er_realtime"))


def region_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the phone regions by how often their emergency rooms are full."""
    return rank_regions(
        summarize(load(spark, data_dir, "er_realtime"), "region", "hpid")
    )


def saturation_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report saturation per hospital, with district and region subtotals and a grand total."""
    return rollup_saturation(*load_all(spark, data_dir, "er_realtime", "er_hospitals"))
