"""The cleaned directory and district counts used by the dashboard.

Most entries are clinics without an emergency room, and entries from the surrounding province are
mixed in with the capital's. Both would inflate the counts per district.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedpulse.functions.numbers import decimals_as_doubles
from bedpulse.functions.regions import address_district
from bedpulse.sources.tables import load

NEIGHBOURING_PROVINCE = "경기도"


def operates_er() -> Column:
    return F.col("duty_eryn") == "1"


def with_districts(
    directory: DataFrame, excluded_province: str = NEIGHBOURING_PROVINCE
) -> DataFrame:
    """Keep entries with an address outside `excluded_province` and add their `district`."""
    filtered = directory.where(~F.col("duty_addr").startswith(excluded_province))
    return filtered.withColumn("district", address_district("duty_addr"))


def rank_districts(directory: DataFrame) -> DataFrame:
    """Rank districts within each region by emergency-room count, omitting those with none."""
    districts = (
        with_districts(directory)
        .groupBy("region", "district")
        .agg(
            F.count("*").alias("institutions"),
            F.count_if(operates_er()).alias("er_operators"),
        )
        .where("er_operators > 0")
    )
    rank_window = Window.partitionBy("region").orderBy(F.desc("er_operators"))
    return districts.withColumn("district_rank", F.rank().over(rank_window))


def clean_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the emergency-room operators, excluding the neighbouring province's entries."""
    er_operators = with_districts(load(spark, data_dir, "er_hospitals")).where(
        operates_er()
    )
    return decimals_as_doubles(er_operators).select(
        "hpid",
        "hpname",
        "duty_addr",
        "duty_tel",
        "region",
        "district",
        "wgs84_lat",
        "wgs84_lon",
    )


def district_er_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts by emergency-room operators, including a count of all listed institutions."""
    return rank_districts(load(spark, data_dir, "er_hospitals"))
