"""Cluster hospitals by their daily bed availability pattern, independent of hospital size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedpulse.functions.text import is_non_empty
from bedpulse.operators.joins import lookup_join
from bedpulse.scratch import Counted, materialize, scratch_folder
from bedpulse.sinks.parquet import Report
from bedpulse.sinks.releases import current_release, publish_release
from bedpulse.sources.tables import load

_HOURS_PER_DAY = 24

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2)

# Maximum difference between a profile's distances to its assigned and its nearest centroid.
TOLERANCE = 0.05


def build_daily_profiles(observations: DataFrame) -> DataFrame:
    """Return each hospital's 24 hourly medians, centred and L2-normalized, and `tightest_hour`.

    Hospitals with a missing hour or constant medians are excluded.
    """
    medians = (
        observations.where(is_non_empty("hpid") & F.isnotnull("hvec"))
        .groupBy("hpid", F.hour("created_at").alias("hour"), "hvec")
        .count()
        # A hospital's histogram stays small however often it reports; one shuffle of it serves
        # both aggregations.
        .repartition("hpid")
        .groupBy("hpid", "hour")
        .agg(F.expr("percentile(hvec, 0.5, count)").alias("median"))
        .groupBy("hpid")
        .agg(
            F.expr("sort_array(collect_list(struct(hour, median))).median").alias(
                "medians"
            )
        )
        .where(
            f"size(medians) = {_HOURS_PER_DAY} AND array_min(medians) < array_max(medians)"
        )
    )
    return (
        medians.selectExpr(
            "*", f"reduce(medians, 0D, (sum, x) -> sum + x) / {_HOURS_PER_DAY} AS mean"
        )
        .selectExpr(
            "*", "sqrt(reduce(medians, 0D, (sum, x) -> sum + pow(x - mean, 2))) AS norm"
        )
        .selectExpr(
            "hpid",
            "CAST(array_position(medians, array_min(medians)) - 1 AS int) AS tightest_hour",
            "transform(medians, x -> (x - mean) / norm) AS profile",
        )
    )


def _assign_clusters(profiles: Counted, k: int) -> DataFrame:
    """Add each profile's k-means cluster index as `centre`. Some clusters may be empty."""
    if min(k, profiles.size) < 2:
        return profiles.rows.withColumn("centre", F.lit(0))
    vectors = profiles.rows.withColumn("features", array_to_vector("profile"))
    # The block solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(k=k, maxIter=100, tol=1e-3, solver="row", predictionCol="centre")
    models = [k_means.setSeed(seed).fit(vectors) for seed in _SEEDS]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return refine_clusters(best_model.transform(vectors).drop("features"))


def _mean_profile() -> Column:
    return F.array([F.expr(f"avg(profile[{hour}])") for hour in range(_HOURS_PER_DAY)])


def _distance_to(centroid: Column | str) -> Column:
    squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
    return F.sqrt(F.reduce(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def refine_clusters(assignments: DataFrame) -> DataFrame:
    """Run further k-means iterations until every `centre` assignment is within `TOLERANCE`."""
    while True:
        cluster_ids, centroids = zip(
            *assignments.groupBy("centre").agg(_mean_profile()).collect()
        )
        ids = F.lit([*cluster_ids])
        distances = F.array([_distance_to(F.lit(c)) for c in centroids])
        nearest = F.array_min(
            F.arrays_zip(distances.alias("distance"), ids.alias("centre"))
        )
        assigned_distance = F.map_from_arrays(ids, distances)[F.col("centre")]
        if assignments.where(
            assigned_distance - nearest["distance"] > TOLERANCE
        ).isEmpty():
            return assignments
        assignments = assignments.withColumn("centre", nearest["centre"])


def cluster_hospitals(observations: DataFrame, output_dir: str, k: int = 4) -> Report:
    """Publish at most `k` `clusters`, with mean profile and size, and the `hospitals` in each."""
    assignments = _assign_clusters(
        materialize(build_daily_profiles(observations), "profiles"), k
    )
    cluster_stats = (
        assignments.groupBy("centre")
        .agg(F.count("*").alias("size"), _mean_profile().alias("mean_profile"))
        .withColumn(
            "cluster_no",
            F.row_number().over(Window.orderBy(F.desc("size"), "centre")) - 1,
        )
    )
    clusters = materialize(cluster_stats, "clusters")
    hospitals = lookup_join(assignments, clusters, ["centre"]).select(
        "hpid",
        "tightest_hour",
        "cluster_no",
        _distance_to("mean_profile").alias("distance"),
    )
    datasets = {"clusters": clusters.rows.drop("centre"), "hospitals": hospitals}
    return publish_release(observations.sparkSession, output_dir, datasets)


def hospital_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hospitals by daily pattern, such as evening, midday or night peaks."""
    output_dir = scratch_folder(spark, "clusters")
    cluster_hospitals(load(spark, data_dir, "er_realtime"), output_dir)
    return spark.read.parquet(f"{current_release(spark, output_dir)}/hospitals")
