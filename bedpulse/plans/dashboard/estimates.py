"""Compact summaries of the observation table: sketches, histograms and a weighted sample."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedpulse.functions.beds import is_full
from bedpulse.functions.text import is_non_empty
from bedpulse.scratch import materialize, scratch_folder
from bedpulse.sinks.parquet import Report
from bedpulse.sinks.tables import Table
from bedpulse.sources.tables import load

HOSPITAL_SKETCHES_SCHEMA = """
    region string, stat_date date, observations bigint, hospitals binary, saturated_hospitals binary
"""

# 2**14 HyperLogLog registers: 16 KiB per sketch and a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14

# With up to twenty regions, the sample fits the dashboard's row limit.
SAMPLES_PER_REGION = 250

# Only the N largest regions are prefiltered during the scan. Every other region has less than
# 1/N of the rows and is joined unfiltered.
_MAX_PREFILTERED_REGIONS = 200


def store_hospital_sketches(
    observations: DataFrame, target: str, label: str = ""
) -> Report:
    """Append HLL sketches of reporting and ever-saturated hospitals per region and date."""
    saturated_hpid = F.when(F.col("was_full"), F.col("hpid"))
    sketches = (
        observations.where(is_non_empty("hpid"))
        .groupBy("region", F.to_date("created_at").alias("stat_date"), "hpid")
        .agg(F.count("*").alias("observations"), F.bool_or(is_full()).alias("was_full"))
        .groupBy("region", "stat_date")
        .agg(
            F.sum("observations").alias("observations"),
            F.hll_sketch_agg("hpid", _HLL_LG_CONFIG_K).alias("hospitals"),
            F.hll_sketch_agg(saturated_hpid, _HLL_LG_CONFIG_K).alias(
                "saturated_hospitals"
            ),
        )
    )
    return Table(observations.sparkSession, target, HOSPITAL_SKETCHES_SCHEMA).append(
        sketches, label
    )


def estimate_hospitals(sketches: DataFrame) -> DataFrame:
    """Estimate distinct hospitals per region and date; a null date marks the region's total."""

    def estimate_distinct(name: str) -> Column:
        merged = F.hll_union_agg(name)
        # Union the sketch with itself to make the estimate independent of insertion order.
        return F.hll_sketch_estimate(F.hll_union(merged, merged)).alias(name)

    return sketches.groupingSets(
        [["region", "stat_date"], ["region"]], "region", "stat_date"
    ).agg(
        F.sum("observations").alias("observations"),
        estimate_distinct("hospitals"),
        estimate_distinct("saturated_hospitals"),
    )


def estimate_bed_quantiles(observations: DataFrame) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of free beds per phone region and hour of day.

    Bed counts have low cardinality, so a per-group histogram is as small as a quantile sketch,
    faster to build, and exact.
    """
    window = Window.partitionBy("region", "hour_of_day")
    cumulative_share = F.sum("count").over(window.orderBy("hvec")) / F.sum(
        "count"
    ).over(window)
    percentiles = [
        F.expr(f"min(hvec) FILTER (WHERE reached >= {percent} / 100)").alias(
            f"p{percent}"
        )
        for percent in (10, 50, 90)
    ]
    return (
        observations.where(F.isnotnull("hvec"))
        .groupBy("region", F.hour("created_at").alias("hour_of_day"), "hvec")
        .count()
        .withColumn("reached", cumulative_share)
        .groupBy("region", "hour_of_day")
        .agg(F.sum("count").alias("observations"), *percentiles)
    )


def sample_regions(
    observations: DataFrame, sample_size: int = SAMPLES_PER_REGION
) -> DataFrame:
    """Uniformly sample up to `sample_size` rows per phone region, each with a sampling `weight`.

    The rows with the lowest id hashes are selected. Filtering on the hash first limits the shuffle
    to a few times `sample_size` rows per region, regardless of the region's size.
    """
    columns = ("id", "hpid", "hvec", "created_at")
    # A struct join key makes the join null-safe for the region.
    df = observations.select(F.struct("region").alias("stratum"), *columns)
    stratum_sizes = materialize(
        df.groupBy("stratum").agg(F.count("*").alias("size")), "strata"
    ).rows
    top_strata = stratum_sizes.orderBy(F.desc("size")).take(_MAX_PREFILTERED_REGIONS)
    size_cases = [
        F.when(df.stratum.region.eqNullSafe(stratum.region), size)
        for stratum, size in top_strata
    ]
    size_lower_bound = F.coalesce(*size_cases, F.lit(1))
    normalized_hash = F.xxhash64("id") / 2.0**64 + 0.5
    # Oversample so that the probability of fewer than `sample_size` candidates is far below 1e-40.
    expected_candidates = 3 * sample_size + 200
    hash_window = Window.partitionBy("stratum").orderBy(normalized_hash, "id")
    return (
        df.where(normalized_hash * size_lower_bound <= expected_candidates)
        .join(stratum_sizes, "stratum")
        .where(normalized_hash * F.col("size") <= expected_candidates)
        .withColumn("draw_no", F.row_number().over(hash_window))
        .where(f"draw_no <= {sample_size}")
        .selectExpr(
            "stratum.region",
            "draw_no",
            *columns,
            f"size / least(size, {sample_size}) AS weight",
        )
    )


def approx_hospital_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting and ever-saturated hospitals per region and day from stored sketches."""
    target = scratch_folder(spark, "sketches")
    store_hospital_sketches(load(spark, data_dir, "er_realtime"), target)
    return estimate_hospitals(Table(spark, target, HOSPITAL_SKETCHES_SCHEMA).read())


def approx_bed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p10, median and p90 of free beds, which are robust to outliers."""
    return estimate_bed_quantiles(load(spark, data_dir, "er_realtime"))


def region_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample that fits the dashboard's row limit and covers small regions."""
    return sample_regions(load(spark, data_dir, "er_realtime"))
