"""Detect entries that the API no longer lists, which remain because the upsert never deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.text import is_non_empty, strip
from bedpulse.operators.joins import lookup_join
from bedpulse.operators.latest import get_latest_rows
from bedpulse.plans.directory.districts import operates_er
from bedpulse.scratch import materialize
from bedpulse.sources.responses import (
    is_successful,
    item_text,
    deduplicate_responses,
    parse_responses,
)
from bedpulse.sources.tables import load_all

_FETCH_KEY = ("response_id", "collector_id", "fetched_at")


def find_delisted(responses: DataFrame, directory: DataFrame) -> DataFrame:
    """Find institutions missing from the feed, flagging those stored as an `er_operator`.

    An id is 'dropped_out' if it is missing from a later complete fetch by the collector that last
    listed it. A fetch is complete if it is non-empty and has at least `total_count` items. A stored
    entry that appears in no successful response is 'never_listed'.
    """
    expected_count = F.greatest("total_count", F.lit(1))
    successful = parse_responses(responses).where(is_successful())
    fetches = successful.select(
        *_FETCH_KEY, "items", (F.size("items") >= expected_count).alias("complete")
    )
    fetches = materialize(deduplicate_responses(fetches), "fetches").rows

    listings = (
        fetches.withColumn("item", F.explode("items"))
        .select(strip(item_text("hpid")).alias("hpid"), *_FETCH_KEY)
        .where(is_non_empty("hpid"))
    )
    latest_listings = materialize(
        get_latest_rows(listings, ["hpid"], ["fetched_at", "response_id"]), "listings"
    )
    absent_at = F.max("fetched_at").alias("absent_at")
    latest_complete_fetches = materialize(
        fetches.where("complete").groupBy("collector_id").agg(absent_at), "proofs"
    )
    return (
        lookup_join(latest_listings, latest_complete_fetches, ["collector_id"], "left")
        .join(
            directory.select("hpid", operates_er().alias("er_operator")), "hpid", "full"
        )
        .where("fetched_at IS NULL OR fetched_at < absent_at")
        .selectExpr(
            "hpid",
            "if(fetched_at IS NULL, 'never_listed', 'dropped_out') AS status",
            "er_operator IS TRUE AS er_operator",
            "collector_id",
            "fetched_at AS last_listed_at",
            "absent_at",
        )
    )


def directory_delistings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List institutions that the directory feed dropped or never listed, which may have closed."""
    return find_delisted(
        *load_all(spark, data_dir, "directory_responses", "er_hospitals")
    )
