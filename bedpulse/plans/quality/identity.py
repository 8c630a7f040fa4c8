"""Detect inconsistent hospital ids and changes to hospital names or phone numbers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedpulse.functions.text import loose_id, is_non_empty
from bedpulse.operators.joins import lookup_join
from bedpulse.scratch import materialize
from bedpulse.sources.tables import load

_IDENTITY_FIELDS = ["hpname", "duty_tel", "region"]


def _summarize_id_usage(observations: DataFrame, *group_cols: str) -> DataFrame:
    """Return the observation count and first/last seen times per id and `group_cols`."""
    return (
        observations.where(is_non_empty("hpid"))
        .groupBy("hpid", *group_cols)
        .agg(
            F.count("*").alias("observations"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )


def find_id_variants(observations: DataFrame) -> DataFrame:
    """Find ids that differ only in padding or case, with the most frequent as `usual_hpid`."""
    hospital_window = Window.partitionBy(loose_id("hpid"))
    most_frequent_id = F.min_by("hpid", F.struct(-F.col("observations"), "hpid"))
    variant_cols = {
        "usual_hpid": most_frequent_id.over(hospital_window),
        "spellings": F.count("*").over(hospital_window),
    }
    return (
        _summarize_id_usage(observations)
        .withColumns(variant_cols)
        .where("spellings > 1")
    )


def find_identity_changes(observations: DataFrame) -> DataFrame:
    """Return every value of each hospital name, phone or phone region that has changed.

    Nulls are ignored. `is_current` is true if no other value of the field was reported later.
    """
    field_values = (
        _summarize_id_usage(observations, *_IDENTITY_FIELDS)
        .unpivot(
            ["hpid", "observations", "first_seen", "last_seen"],
            _IDENTITY_FIELDS,
            "field",
            "value",
        )
        .where(F.isnotnull("value"))
        .groupBy("hpid", "field", "value")
        .agg(
            F.sum("observations").alias("observations"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    identities = materialize(field_values, "identities")
    changed_fields = (
        identities.rows.groupBy("hpid", "field")
        .agg(F.count("*").alias("variants"), F.max("last_seen").alias("newest"))
        .where("variants > 1")
    )
    history = lookup_join(
        identities, materialize(changed_fields, "changes"), ["hpid", "field"]
    )
    return history.withColumn("is_current", F.expr("last_seen = newest")).drop("newest")


def hospital_id_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hospitals whose history is split across multiple variants of their id."""
    return find_id_variants(load(spark, data_dir, "er_realtime"))


def hospital_identity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hospital name and phone changes. A new phone number can also change the region."""
    return find_identity_changes(load(spark, data_dir, "er_realtime"))
