"""Availability of equipment and specialities alongside free beds."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.beds import sum_free_beds
from bedpulse.functions.clock import hour_start, seconds
from bedpulse.functions.numbers import percentage
from bedpulse.functions.text import is_non_empty
from bedpulse.operators.ordered import compare_with_next, compare_with_previous
from bedpulse.plans.directory.districts import operates_er
from bedpulse.plans.observations.table import HOSPITAL_TIMELINE
from bedpulse.schemas import CAPABILITY_FLAGS, EQUIPMENT_FLAGS
from bedpulse.sources.tables import load, load_all

_EQUIPMENT_TIMELINE = replace(HOSPITAL_TIMELINE, keys=("hpid", "equipment"))


def daily_equipment_availability(observations: DataFrame) -> DataFrame:
    """Compute the reported availability rate per date, phone region and equipment type."""
    group_keys = ["stat_date", "region"]
    # Pre-aggregate by flag combination so that the unpivot quadruples only a few rows.
    flag_counts = (
        observations.where(is_non_empty("hpid"))
        .groupBy(
            F.to_date("created_at").alias("stat_date"),
            "region",
            (F.col("hvec") > 0).alias("has_bed"),
            *[F.col(flag).alias(name) for name, flag in EQUIPMENT_FLAGS.items()],
        )
        .count()
    )
    id_columns = [*group_keys, "has_bed", "count"]
    return (
        flag_counts.unpivot(id_columns, list(EQUIPMENT_FLAGS), "equipment", "flag")
        .groupBy(*group_keys, "equipment")
        .agg(
            F.expr("sum(if(flag = 'Y', count, 0))").alias("yes_count"),
            F.expr("sum(if(flag = 'N', count, 0))").alias("no_count"),
            F.expr("sum(if(flag IN ('Y', 'N'), 0, count))").alias("unknown_count"),
            F.expr("sum(if(flag = 'Y' AND has_bed, count, 0))").alias("yes_with_bed"),
        )
        .withColumn(
            "available_pct", percentage("yes_count", F.expr("yes_count + no_count"))
        )
    )


def _equipment_status_changes(observations: DataFrame) -> DataFrame:
    """Return the first known `down` status and each later change, per hospital and `equipment`.

    The four flags are compared as one struct and unpivoted only for loads where one changes.
    """
    equipment_types = list(EQUIPMENT_FLAGS)
    status_aggs = [
        F.expr(
            f"max_by({flag} = 'N', id) FILTER (WHERE {flag} IN ('Y', 'N')) AS {name}"
        )
        for name, flag in EQUIPMENT_FLAGS.items()
    ]
    loads = (
        observations.where(is_non_empty("hpid"))
        .groupBy("hpid", "created_at")
        .agg(*status_aggs)
    )
    has_changed = ~F.struct(*equipment_types).eqNullSafe(F.col("previous"))
    statuses = (
        compare_with_previous(loads, HOSPITAL_TIMELINE, equipment_types, has_changed)
        .unpivot(["hpid", "created_at"], equipment_types, "equipment", "down")
        .where(F.isnotnull("down"))
    )
    return compare_with_previous(
        statuses, _EQUIPMENT_TIMELINE, ["down"], F.expr("NOT down <=> previous.down")
    )


def find_equipment_outages(observations: DataFrame) -> DataFrame:
    """Find outages per hospital and equipment type, from an 'N' report to the next 'Y' report.

    Other flag values are ignored. `ended_at` is null for an ongoing outage. If `was_usable` is
    false, the hospital may not have the equipment at all.
    """
    changes = _equipment_status_changes(observations)
    return compare_with_next(
        changes, _EQUIPMENT_TIMELINE, ["created_at"], F.col("down")
    ).select(
        "hpid",
        "equipment",
        F.col("created_at").alias("started_at"),
        F.col("next.created_at").alias("ended_at"),
        seconds(F.expr("next.created_at - created_at")).alias("down_seconds"),
        F.isnotnull("previous").alias("was_usable"),
    )


def hourly_capabilities(observations: DataFrame, directory: DataFrame) -> DataFrame:
    """Count hospitals that last reported a free bed, per hour, directory region and speciality."""
    flags = [F.col(flag).alias(name) for name, flag in CAPABILITY_FLAGS.items()]
    capabilities = (
        directory.where(operates_er())
        .unpivot(["hpid", "region"], flags, "capability", "flag")
        .where("flag = 'Y'")
        # A struct join key makes the join null-safe for the region.
        .select("hpid", F.struct("region", "capability").alias("offer"))
    )
    listed_counts = capabilities.groupBy("offer").agg(F.count("*").alias("listed"))
    latest_bed_counts = (
        observations.where(F.isnotnull("hvec"))
        .groupBy("hpid", hour_start("created_at").alias("stat_hour"))
        .agg(F.max_by("hvec", F.struct("created_at", "id")).alias("hvec"))
    )
    return (
        latest_bed_counts.join(capabilities, "hpid")
        .groupBy("stat_hour", "offer")
        .agg(
            F.count("*").alias("reporting"),
            F.expr("count_if(hvec > 0)").alias("with_beds"),
            sum_free_beds(),
        )
        .join(listed_counts, "offer")
        .select("stat_hour", "offer.*", "listed", "reporting", "with_beds", "free_beds")
    )


def equipment_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily CT, MRI, angiography and ventilator availability, overall and with free beds."""
    return daily_equipment_availability(load(spark, data_dir, "er_realtime"))


def equipment_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each hospital's CT, MRI, angiography and ventilator outages with their durations."""
    return find_equipment_outages(load(spark, data_dir, "er_realtime"))


def capability_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stroke, cardiac, trauma and paediatric hospitals with free beds by hour and region."""
    return hourly_capabilities(
        *load_all(spark, data_dir, "er_realtime", "er_hospitals")
    )
