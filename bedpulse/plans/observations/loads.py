"""Reconstruct the batch history of the streaming load from the stored rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.clock import STALE_AFTER, interval, seconds
from bedpulse.functions.text import null_to_empty
from bedpulse.operators.copies import merge_duplicates
from bedpulse.operators.ordered import compare_with_next
from bedpulse.plans.observations.table import LOAD_TIMELINE
from bedpulse.sources.events import REPORTED_FIELDS
from bedpulse.sources.tables import load

_OBSERVED_COLUMNS = ("created_at", *REPORTED_FIELDS, "region")


def audit_loads(observations: DataFrame) -> DataFrame:
    """Return one row per load time, with batch statistics and the gap to the next batch.

    `stalled` means the next batch came more than three polls later. `repeated_rows` counts
    duplicates within the batch, ignoring id. Resent events also cause duplicates, so a batch is
    `retried` only if every row is duplicated or a duplicate's id exceeds the next batch's first id.
    """
    distinct_rows = merge_duplicates(
        observations.select("id", *_OBSERVED_COLUMNS),
        _OBSERVED_COLUMNS,
        {"copies": F.count("*"), "first_id": F.min("id"), "last_id": F.max("id")},
        owner="hpid",
    )
    batches = distinct_rows.groupBy("created_at").agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.when(null_to_empty("hpid") == "", F.col("copies")).otherwise(0)).alias(
            "unnamed_rows"
        ),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
        F.min("copies").alias("fewest_copies"),
        F.expr("max(last_id) FILTER (WHERE copies > 1)").alias("last_repeat"),
    )
    batch_gap = F.col("next.created_at") - F.col("created_at")
    audit_cols = {
        "pause_seconds": seconds(batch_gap),
        "stalled": F.isnotnull("next") & (batch_gap > interval(STALE_AFTER)),
        "retried": F.expr("fewest_copies > 1 OR (last_repeat > next.first_id) IS TRUE"),
    }
    batches_with_next = compare_with_next(
        batches, LOAD_TIMELINE, ["created_at", "first_id"], F.lit(True)
    )
    return batches_with_next.withColumns(audit_cols).drop(
        "next", "fewest_copies", "last_repeat"
    )


def load_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each streaming batch and whether it stalled or was retried."""
    return audit_loads(load(spark, data_dir, "er_realtime"))
