"""Detect duplicate directory entries: one institution listed under several ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.text import extract_ascii_digits, ascii_lower, remove_whitespace
from bedpulse.operators.graph import connected_components
from bedpulse.operators.joins import lookup_join
from bedpulse.plans.directory.districts import operates_er
from bedpulse.scratch import materialize
from bedpulse.sources.tables import load


def _with_link_keys(directory: DataFrame) -> DataFrame:
    """Derive match keys `a` and `b`: equal if an entry has only one key, null if it has none."""
    phone_key = F.nullif(extract_ascii_digits("duty_tel"), F.lit(""))
    name = F.nullif(ascii_lower(remove_whitespace("hpname")), F.lit(""))
    address = F.nullif(ascii_lower(remove_whitespace("duty_addr")), F.lit(""))
    # The space delimits name and address, and prevents collisions with phone keys.
    site_key = F.concat(name, F.lit(" "), address)
    return directory.select(
        "hpid",
        operates_er().alias("operates_er"),
        F.coalesce(phone_key, site_key).alias("a"),
        F.coalesce(site_key, phone_key).alias("b"),
    )


def group_duplicates(directory: DataFrame) -> DataFrame:
    """Group entries transitively linked by a shared phone number or a shared name and address.

    The match keys are the graph's nodes and the entries are its edges, so there is one edge per
    entry even when many entries share a key.
    """
    entries = _with_link_keys(directory)
    edges = materialize(entries.where(F.isnotnull("a")), "entries")
    labelled = lookup_join(
        edges, connected_components(edges).renamed("a", "component"), ["a"]
    )
    members = materialize(labelled.drop("a", "b"), "members")
    group_stats = members.rows.groupBy("component").agg(
        F.min("hpid").alias("group_hpid"),
        F.count("*").alias("group_size"),
        F.count_if("operates_er").alias("group_operators"),
    )
    grouped = lookup_join(members, materialize(group_stats, "groups"), ["component"])
    singletons = entries.where(F.isnull("a")).selectExpr(
        "hpid",
        "hpid AS group_hpid",
        "1L AS group_size",
        "if(operates_er, 1L, 0L) AS group_operators",
    )
    return grouped.select(singletons.columns).union(singletons)


def directory_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate entries for the same institution, which inflate district counts."""
    return group_duplicates(load(spark, data_dir, "er_hospitals"))
