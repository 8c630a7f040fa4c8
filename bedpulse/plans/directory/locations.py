"""Recover institution locations from malformed addresses and coordinates.

The stored region is just the first two characters of the address. It merges the north and south of
three provinces, and is invalid if the address starts with a postal code or uses decomposed Hangul.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.geo import in_korea
from bedpulse.functions.regions import AREA_CODES
from bedpulse.functions.text import WHITE_SPACE, compose_hangul
from bedpulse.sources.tables import load

_POSTAL_CODE = rf"\A[0-9()\-{WHITE_SPACE}]+"

# Provinces split into north (북) and south (남) are abbreviated to their first and third syllables.
_SPLIT_PROVINCE = r"\A([충전경])[청라상]([북남])"


def _tokenize_address(address: str) -> Column:
    """Split an address into tokens, dropping any postal code before the province."""
    normalized = F.regexp_replace(compose_hangul(F.col(address)), _POSTAL_CODE, "")
    return F.regexp_extract_all(normalized, F.lit(f"[^{WHITE_SPACE}]+"), 0)


def address_province(address: str) -> Column:
    """Return an address's province as named in `AREA_CODES`, or null if it is not recognized."""
    name = F.get(_tokenize_address(address), 0)
    short_name = F.substring(F.regexp_replace(name, _SPLIT_PROVINCE, "$1$2"), 1, 2)
    return F.when(short_name.isin(*AREA_CODES.values()), short_name)


def repair_locations(directory: DataFrame) -> DataFrame:
    """Return each entry's `province`, `district`, repaired coordinates and `position` status."""
    is_valid = in_korea("wgs84_lat", "wgs84_lon")
    is_swapped = in_korea("wgs84_lon", "wgs84_lat")
    lat = F.col("wgs84_lat").cast("double")
    lon = F.col("wgs84_lon").cast("double")
    position_status = (
        F.when(is_valid, "sound")
        .when(is_swapped, "swapped")
        .when(F.zeroifnull(lat * lon) == 0, "missing")
        .otherwise("abroad")
    )
    return directory.select(
        "hpid",
        address_province("duty_addr").alias("province"),
        F.get(_tokenize_address("duty_addr"), 1).alias("district"),
        position_status.alias("position"),
        F.when(is_valid, lat).when(is_swapped, lon).alias("wgs84_lat"),
        F.when(is_valid, lon).when(is_swapped, lat).alias("wgs84_lon"),
    ).withColumn("district", F.when(F.isnotnull("province"), F.col("district")))


def directory_location_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover province, district and position from malformed addresses and swapped coordinates."""
    return repair_locations(load(spark, data_dir, "er_hospitals"))
