"""Map grid aggregates, nearest available emergency rooms and saturation hotspots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.beds import sum_free_beds, is_full
from bedpulse.functions.geo import KOREA_LAT_RANGE, in_korea
from bedpulse.operators.joins import lookup_join
from bedpulse.operators.proximity import cluster_by_distance, find_k_nearest
from bedpulse.plans.directory.districts import operates_er
from bedpulse.plans.observations.table import latest_observations
from bedpulse.scratch import Counted, materialize
from bedpulse.sources.tables import load_all

CELLS_PER_DEGREE = 10
NEIGHBOUR_METRES = 5000


def located_operators(observations: DataFrame, directory: DataFrame) -> DataFrame:
    """Return emergency room operators with coordinates in Korea and their latest `hvec`, if any."""
    return (
        directory.where(operates_er() & in_korea("wgs84_lat", "wgs84_lon"))
        .join(latest_observations(observations, ["hvec"]), "hpid", "left")
        .select("hpid", "wgs84_lat", "wgs84_lon", "hvec")
    )


def _materialize_points(operators: DataFrame) -> Counted:
    point_expr = (
        "(CAST(wgs84_lat AS double) AS lat, CAST(wgs84_lon AS double) AS lon) AS point"
    )
    return materialize(operators.selectExpr("hpid AS id", point_expr, "hvec"), "points")


def grid_status(operators: DataFrame) -> DataFrame:
    """Aggregate `located_operators` into 0.1-degree grid cells."""
    axes = ("lat", "lon")
    cell_columns = [
        F.floor(F.col(f"wgs84_{axis}") * CELLS_PER_DEGREE)
        .cast("int")
        .alias(f"cell_{axis}")
        for axis in axes
    ]
    centroid_columns = [
        (F.sum(f"wgs84_{axis}").cast("double") / F.count("*")).alias(f"centre_{axis}")
        for axis in axes
    ]
    return operators.groupBy(*cell_columns).agg(
        F.count("*").alias("er_operators"),
        F.count("hvec").alias("reporting"),
        F.count_if(is_full()).alias("saturated"),
        sum_free_beds(),
        *centroid_columns,
    )


def find_alternatives(operators: DataFrame, n: int = 3) -> DataFrame:
    """For each full emergency room in `located_operators`, find the `n` nearest with a free bed."""
    points = _materialize_points(operators.where(F.isnotnull("hvec"))).rows
    return find_k_nearest(
        points.where(is_full()), points.where(~is_full()), n
    ).selectExpr(
        "id AS hpid",
        "place",
        "target.id AS alternative_hpid",
        "metres AS distance_m",
        "target.hvec AS alternative_hvec",
    )


def find_hotspots(
    operators: DataFrame, radius_metres: int = NEIGHBOUR_METRES
) -> DataFrame:
    """Cluster full emergency rooms in `located_operators` by transitively linking neighbours."""
    points = _materialize_points(operators.where(is_full()))
    clustered = cluster_by_distance(points, radius_metres, max(KOREA_LAT_RANGE))
    members = materialize(clustered.drop("point"), "members")
    hotspots = members.rows.groupBy("group").agg(
        F.min("id").alias("hotspot_hpid"),
        F.count("*").alias("hotspot_size"),
        (-F.sum("hvec")).alias("hotspot_overflow"),
    )
    enriched = lookup_join(members, materialize(hotspots, "hotspots"), ["group"])
    return enriched.drop("group").withColumnRenamed("id", "hpid")


def _load_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    return located_operators(*load_all(spark, data_dir, "er_realtime", "er_hospitals"))


def map_grid_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live status per grid cell, so a national map fits the dashboard's row limit."""
    return grid_status(_load_operators(spark, data_dir))


def nearest_available_er(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each full emergency room, return the three nearest that have a free bed."""
    return find_alternatives(_load_operators(spark, data_dir))


def saturation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of neighbouring full emergency rooms, regardless of administrative borders."""
    return find_hotspots(_load_operators(spark, data_dir))
