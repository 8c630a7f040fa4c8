"""Detect outages: periods in which a collector received no successful API response."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.operators.ordered import Ordering
from bedpulse.operators.runs import collapse_runs
from bedpulse.sources.responses import is_successful, classify_responses
from bedpulse.sources.tables import load

_POLL_ORDERING = Ordering(("collector_id",), "fetched_at", timedelta(minutes=15))


def find_collector_outages(responses: DataFrame) -> DataFrame:
    """Return each collector's runs of consecutive failed polls, with their recovery times.

    Polls with the same timestamp count as successful if at least one of them succeeded.
    """
    poll_statuses = (
        classify_responses(responses)
        .select("response_id", "collector_id", "fetched_at", "outcome")
        .distinct()
        .groupBy("collector_id", "fetched_at")
        .agg(
            F.bool_and(~is_successful()).alias("failed"),
            F.count("*").alias("failed_polls"),
            F.count_if(F.col("outcome") == "no_response").alias("timeouts"),
        )
    )
    aggregations = dict.fromkeys(["failed_polls", "timeouts"], F.sum)
    outages = collapse_runs(
        poll_statuses, _POLL_ORDERING, ["failed"], aggregations, wanted=F.col("failed")
    )
    time_columns = (
        "first_at AS started_at",
        "last_at AS last_failed_at",
        "next_at AS recovered_at",
    )
    return outages.selectExpr("collector_id", *time_columns, *aggregations)


def collector_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods when a collector's bed polls failed, leaving its hospitals unreported."""
    return find_collector_outages(load(spark, data_dir, "bed_responses"))
