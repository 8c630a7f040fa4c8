"""Audit API responses for failures, truncated pages and unexpected tags."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedpulse.functions.clock import utc_to_korea
from bedpulse.functions.numbers import percentage
from bedpulse.functions.text import null_to_empty
from bedpulse.functions.xml import count_child_tags
from bedpulse.operators.parsing import evaluated_once, repartition_small_scan
from bedpulse.plans.directory.items import DIRECTORY_TAGS
from bedpulse.plans.feeds.beds import BED_TAGS
from bedpulse.plans.feeds.notices import MESSAGE_TAGS
from bedpulse.scratch import scratch_folder
from bedpulse.sinks.parquet import Report
from bedpulse.sinks.tables import Table
from bedpulse.sources.responses import (
    CODE_PATH,
    ITEM_PATH,
    SUCCESS_CODES,
    is_successful,
    is_api_error,
    classify_responses,
    parse_responses,
)
from bedpulse.sources.tables import load

EXPECTED_TAGS = {
    "bed": BED_TAGS,
    "message": MESSAGE_TAGS,
    "directory": tuple(DIRECTORY_TAGS.values()),
}

VERDICTS_SCHEMA = """
    feed string, response_id bigint, collector_id bigint, fetched_at timestamp_ntz, outcome string,
    result_code string, result_msg string, http_status int, body string, quarantined boolean
"""

_RESPONSE_KEY = ["feed", "response_id"]


def union_responses(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the raw responses of several feeds, tagging each row with its `feed` name."""
    columns = ("response_id", "collector_id", "fetched_at", "http_status", "body")
    tagged_dfs = [
        df.select(F.lit(feed).alias("feed"), *columns) for feed, df in feeds.items()
    ]
    return reduce(DataFrame.union, tagged_dfs)


def verdict_table(spark: SparkSession, location: str) -> Table:
    """Return the validation results table. Failures and their bodies are in `quarantined=true`."""
    return Table(spark, location, VERDICTS_SCHEMA, partition_by=["quarantined"])


def validate_responses(responses: DataFrame, target: str, label: str = "") -> Report:
    """Store the outcome of each distinct response and quarantine the failures."""
    verdicts = (
        classify_responses(responses)
        .withColumns(
            {
                "quarantined": ~is_successful(),
                "body": F.when(~is_successful(), F.col("body")),
            }
        )
        .dropDuplicates(_RESPONSE_KEY)
    )
    table = verdict_table(responses.sparkSession, target)
    return table.append(verdicts, label, quarantined=F.count_if("quarantined"))


def count_api_errors(verdicts: DataFrame) -> DataFrame:
    """Count API errors by feed, Korean local date, result code and message."""
    call_date = F.to_date(utc_to_korea(F.col("fetched_at"))).alias("call_date")
    return (
        verdicts.where(F.col("quarantined") & is_api_error())
        .groupBy(
            "feed",
            call_date,
            null_to_empty("result_code").alias("result_code"),
            "result_msg",
        )
        .agg(
            F.count("*").alias("refusals"),
            F.count_distinct("collector_id").alias("collectors"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def audit_completeness(responses: DataFrame) -> DataFrame:
    """Compare each successful response's item count with its reported total."""
    counts = parse_responses(responses).where(is_successful())
    counts = counts.select(
        *_RESPONSE_KEY, "total_count", F.size("items").alias("item_count")
    ).distinct()
    is_truncated = F.col("total_count") > F.col("item_count")
    missing_items = F.when(
        is_truncated, F.col("total_count") - F.col("item_count")
    ).when(~is_truncated, 0)
    return counts.withColumns(
        {"missing_items": missing_items, "truncated": is_truncated}
    )


def profile_tags(responses: DataFrame) -> DataFrame:
    """Profile item tags per feed: occurrence count, blank count and first/last seen times."""
    tag_counts = evaluated_once(count_child_tags(F.col("body"), ITEM_PATH, CODE_PATH))
    tag_stats = (
        repartition_small_scan(responses)
        .where("http_status < 400")
        .select(*_RESPONSE_KEY, "fetched_at", tag_counts.alias("stock"))
        .where(F.col("stock.text").isin(*SUCCESS_CODES))
        .dropDuplicates(_RESPONSE_KEY)
        # Keep responses whose items have no children (null tag) so those items are still counted.
        .selectExpr("*", "posexplode_outer(stock.tags) AS (tag_no, counts)")
        .groupBy("feed", "counts.tag")
        .agg(
            F.sum("counts.present").alias("items_with_tag"),
            F.sum("counts.blank").alias("blank_items"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.expr("sum(if(tag_no > 0, 0, stock.elements))").alias(
                "items_counted_here"
            ),
        )
    )
    feed_item_count = F.sum("items_counted_here").over(Window.partitionBy("feed"))
    expected_tags = [
        f"{feed}/{tag}" for feed, tags in EXPECTED_TAGS.items() for tag in tags
    ]
    return tag_stats.select(
        "feed",
        "tag",
        "items_with_tag",
        "blank_items",
        percentage("items_with_tag", feed_item_count).alias("present_pct"),
        "first_seen",
        "last_seen",
        F.concat_ws("/", "feed", "tag").isin(expected_tags).alias("expected"),
    ).where(F.isnotnull("tag"))


def _load_responses(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    return union_responses(
        {feed: load(spark, data_dir, f"{feed}_responses") for feed in feeds}
    )


def _build_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    target = scratch_folder(spark, "gate")
    validate_responses(_load_responses(spark, data_dir, *EXPECTED_TAGS), target)
    return verdict_table(spark, target).read()


def response_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the envelope of each raw response and report the reason for any failure."""
    return _build_verdicts(spark, data_dir).drop(
        "result_msg", "http_status", "body", "quarantined"
    )


def api_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine API errors with their original messages and count them by cause."""
    return count_api_errors(_build_verdicts(spark, data_dir))


def feed_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag responses with fewer items than the reported total, since only one page is fetched."""
    return audit_completeness(_load_responses(spark, data_dir, "bed", "directory"))


def feed_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the tags the API sends to detect schema drift: renamed, new and emptied fields."""
    return profile_tags(_load_responses(spark, data_dir, *EXPECTED_TAGS))
