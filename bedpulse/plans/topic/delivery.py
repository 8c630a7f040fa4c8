"""Topic delivery checks for late events and missing offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.clock import (
    HOUR,
    POLL_INTERVAL,
    seconds,
    time_window,
    utc_to_korea,
)
from bedpulse.operators.ordered import Ordering, compare_with_next
from bedpulse.operators.parsing import repartition_small_scan
from bedpulse.operators.quantiles import exact_quantiles
from bedpulse.scratch import materialize
from bedpulse.sources.events import decode_events
from bedpulse.sources.tables import load

_OFFSET_ORDERING = Ordering(("topic_partition",), "topic_offset", 4096)


def measure_lag(records: DataFrame) -> DataFrame:
    """Summarize poll-to-broker lag in seconds by arrival hour and phone region (exact quantiles)."""
    group_cols = ["arrival_hour", "region"]
    arrivals = (
        decode_events(repartition_small_scan(records), ["duty_tel"])
        .select(
            "region", "event_time", utc_to_korea(F.col("logged_at")).alias("arrival")
        )
        .withColumn("hour", time_window("arrival", HOUR))
        .select(
            F.col("hour.start").alias("arrival_hour"),
            "region",
            seconds(F.col("arrival") - F.col("event_time")).alias("lag"),
            F.expr("event_time < hour.start OR event_time >= hour.end").alias(
                "in_other_hour"
            ),
        )
    )
    lags = materialize(arrivals, "lags").rows
    counts = lags.groupBy(*group_cols).agg(
        F.count("*").alias("record_count"),
        F.count_if(F.isnull("lag")).alias("untimed"),
        F.count_if(F.col("lag") > POLL_INTERVAL.total_seconds()).alias("late"),
        F.count_if("in_other_hour").alias("other_hour"),
        F.max("lag").alias("max_lag"),
    )
    # Log-scale buckets are 1 ms wide near zero and keep the bucket count low even for extreme lags.
    bucket = F.floor(F.signum("lag") * F.log1p(F.abs("lag")) * 1000)
    quantiles = exact_quantiles(
        lags, group_cols, "lag", bucket, {"median_lag": 50, "p95_lag": 95}
    )
    return counts.join(quantiles, group_cols, "left").select(
        *group_cols,
        "record_count",
        "untimed",
        "late",
        "other_hour",
        "median_lag",
        "p95_lag",
        "max_lag"
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive records in each topic partition."""
    offsets = records.select("topic_partition", "topic_offset", "logged_at")
    is_gap = F.expr("next.topic_offset - 1 > topic_offset")
    gaps = compare_with_next(
        offsets, _OFFSET_ORDERING, ["topic_offset", "logged_at"], is_gap
    )
    return gaps.selectExpr(
        "topic_partition",
        "topic_offset + 1 AS first_missing",
        "next.topic_offset - 1 AS last_missing",
        "next.topic_offset - 1 - topic_offset AS missing_records",
        "logged_at AS before_at",
        "next.logged_at AS after_at",
    )


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery lag and the number of events that arrive outside their event-time hour."""
    return measure_lag(load(spark, data_dir, "bed_topic"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset ranges missing from the topic records, such as those skipped on a restart."""
    return find_offset_gaps(load(spark, data_dir, "bed_topic"))
