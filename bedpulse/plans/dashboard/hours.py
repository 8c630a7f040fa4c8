"""Dashboard panels for hourly and weekly patterns in emergency-room saturation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedpulse.functions.beds import (
    BED_STATS_COLUMNS,
    avg_beds,
    merge_bed_stats_aggs,
    saturation_pct,
    bed_stats_aggs,
)
from bedpulse.functions.clock import to_hour_index, hour_start
from bedpulse.functions.numbers import percentage
from bedpulse.plans.dashboard.summary import summarize
from bedpulse.sources.tables import load

_HOURS_PER_WEEK = 7 * 24


def _aggregate_metrics(summary: DataFrame, *keys: str) -> DataFrame:
    bed_stats = summary.groupBy(*keys).agg(*merge_bed_stats_aggs())
    return bed_stats.select(
        *keys, "observations", "saturated", saturation_pct(), avg_beds()
    )


def _peak_hour() -> Column:
    return F.expr("min_by(hour_of_day, struct(-saturation_pct, hour_of_day))")


def _fewest_beds_hour() -> Column:
    return F.expr(
        "min_by(hour_of_day, if(avg_beds IS NULL, NULL, struct(avg_beds, hour_of_day)))"
    )


def profile_hours(summary: DataFrame) -> DataFrame:
    """Compute saturation and mean free beds per hour of day, flagging the worst hour for each.

    Ties are broken by the earliest hour.
    """
    hour = F.col("hour_of_day")
    global_window = Window.partitionBy()
    return _aggregate_metrics(summary, "hour_of_day").withColumns(
        {
            "is_peak": hour.eqNullSafe(_peak_hour().over(global_window)),
            "is_fewest_beds": hour.eqNullSafe(_fewest_beds_hour().over(global_window)),
        }
    )


def find_peak_hours(summary: DataFrame) -> DataFrame:
    """Find each phone region's worst hour of day by saturation and by mean free beds.

    Ties are broken by the earliest hour.
    """
    return (
        _aggregate_metrics(summary, "region", "hour_of_day")
        .groupBy("region")
        .agg(
            _peak_hour().alias("peak_hour"),
            F.max("saturation_pct").alias("peak_pct"),
            _fewest_beds_hour().alias("fewest_beds_hour"),
            F.min("avg_beds").alias("fewest_beds_avg"),
        )
    )


def weekly_heatmap(observations: DataFrame) -> DataFrame:
    """Compute metrics per phone region for all 168 hours of the week, including empty hours."""
    hour_of_week = (F.weekday("created_at") * 24 + F.hour("created_at")).alias("slot")
    return (
        observations.groupBy("region", hour_of_week)
        .agg(*bed_stats_aggs())
        .groupBy("region")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("slot", F.struct(*BED_STATS_COLUMNS)))
            ).alias("week")
        )
        .selectExpr(
            "region", "week", f"explode(sequence(0, {_HOURS_PER_WEEK - 1})) AS slot"
        )
        .selectExpr("region", "slot", "inline(array(try_element_at(week, slot)))")
        .select(
            "region",
            F.expr("CAST(slot div 24 + 1 AS int)").alias("day_of_week"),
            (F.col("slot") % 24).alias("hour_of_day"),
            F.zeroifnull("observations").alias("observations"),
            F.zeroifnull("saturated").alias("saturated"),
            saturation_pct(),
            avg_beds(),
        )
    )


def rolling_trend(observations: DataFrame) -> DataFrame:
    """Compute hourly and rolling 24-hour saturation per phone region, using time-based frames."""
    hour_window = Window.partitionBy("region").orderBy(
        to_hour_index(F.col("stat_hour"))
    )

    def saturation_between(start_offset: int, end_offset: int) -> Column:
        frame = hour_window.rangeBetween(start_offset, end_offset)
        return percentage(
            F.sum("saturated").over(frame), F.sum("observations").over(frame)
        )

    return (
        observations.groupBy("region", hour_start("created_at").alias("stat_hour"))
        .agg(*bed_stats_aggs())
        .select(
            "region",
            "stat_hour",
            "observations",
            saturation_pct(),
            saturation_between(-23, 0).alias("rolling_pct"),
            F.count("*")
            .over(hour_window.rangeBetween(-23, 0))
            .cast("int")
            .alias("rolling_hours"),
            saturation_between(-1, -1).alias("previous_hour_pct"),
            saturation_between(-24, -24).alias("previous_day_pct"),
        )
    )


def hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report saturation and mean free beds by hour of day, flagging the peak hour."""
    return profile_hours(summarize(load(spark, data_dir, "er_realtime"), "hour_of_day"))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours with the highest saturation and the fewest free beds per phone region."""
    return find_peak_hours(
        summarize(load(spark, data_dir, "er_realtime"), "region", "hour_of_day")
    )


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a complete weekday-by-hour grid of saturation for each phone region."""
    return weekly_heatmap(load(spark, data_dir, "er_realtime"))


def region_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly saturation per phone region with rolling 24-hour and previous-day rates."""
    return rolling_trend(load(spark, data_dir, "er_realtime"))
