"""Validate topic records and split them into accepted events and quarantined records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.limits import fits_limits
from bedpulse.functions.text import null_to_empty
from bedpulse.operators.parsing import repartition_small_scan
from bedpulse.schemas import BED_TOPIC, OBSERVATION_LIMITS
from bedpulse.scratch import scratch_folder
from bedpulse.sinks.parquet import Report
from bedpulse.sinks.tables import Table
from bedpulse.sources.events import REPORTED_FIELDS, decode_events, event_schema
from bedpulse.sources.tables import load

_VALIDATED_SCHEMA = f"""
    {BED_TOPIC}, {event_schema(REPORTED_FIELDS)}, event_time timestamp_ntz, region string,
    reason string, quarantined boolean
"""


def rejection_rules() -> dict[str, Column]:
    """Map each rejection reason to its predicate on a decoded record, most severe first."""
    return {
        "not_json": ~F.col("readable"),
        "no_id": null_to_empty("hpid") == "",
        "bad_count": ~F.col("counts_fit"),
        "bad_time": F.isnull("event_time"),
        "too_long": ~fits_limits(OBSERVATION_LIMITS),
    }


def rejection_reason() -> Column:
    """Return the most severe rejection reason for a decoded record, or null if it is valid."""
    return F.coalesce(
        *[F.when(predicate, reason) for reason, predicate in rejection_rules().items()]
    )


def _validated_table(spark: SparkSession, location: str) -> Table:
    return Table(spark, location, _VALIDATED_SCHEMA, partition_by=["quarantined"])


def validate_records(records: DataFrame, location: str, label: str = "") -> Report:
    """Write accepted events and rejected records, and report the count per rejection reason.

    Both are written in one commit, to separate partitions, so each payload is decoded only once.
    """
    is_rejected = F.isnotnull("reason")
    validated = (
        decode_events(repartition_small_scan(records))
        .withColumn("reason", rejection_reason())
        .withColumns(
            {
                "quarantined": is_rejected,
                "payload": F.when(is_rejected, F.col("payload")),
            }
        )
    )
    reason_counts = {
        reason: F.count_if(F.col("reason") == reason) for reason in rejection_rules()
    }
    return _validated_table(records.sparkSession, location).append(
        validated, label, **reason_counts
    )


def read_accepted_events(spark: SparkSession, location: str) -> DataFrame:
    """Read the typed events accepted by `validate_records`."""
    validated = _validated_table(spark, location).read()
    return validated.where("NOT quarantined").drop("payload", "reason", "quarantined")


def read_quarantined_records(spark: SparkSession, location: str) -> DataFrame:
    """Read the records rejected by `validate_records`, with their raw payload and reason."""
    rejected = _validated_table(spark, location).read().where("quarantined")
    return rejected.select(
        "topic_partition", "topic_offset", "logged_at", "payload", "reason"
    )


def bed_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report topic records that violate the event schema or column limits, with the reason."""
    location = scratch_folder(spark, "quarantine")
    validate_records(load(spark, data_dir, "bed_topic"), location)
    return read_quarantined_records(spark, location).drop("payload")
