"""Classify raw API responses by outcome and extract the items from their XML bodies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.clock import timestamp_to_utc_ntz
from bedpulse.functions.numbers import lenient_int
from bedpulse.functions.text import null_to_empty
from bedpulse.functions.xml import (
    ends_with_root,
    has_malformed_declaration,
    mask_miscased_tags,
)
from bedpulse.operators.parsing import evaluated_once, repartition_small_scan

GOOD = "good"

# API result codes that indicate success.
SUCCESS_CODES = ("00", "0000")

# Default message for API errors that have none (Korean for "unknown").
NO_MESSAGE = "알 수 없음"

ROOT_TAG = "response"
CODE_PATH = "header/resultCode"
ITEM_PATH = "body/items/item"

# Declare every element as an array, or Spark would keep only the last occurrence of a repeated tag.
_HEADER_SCHEMA = (
    "header array<struct<resultCode: array<string>, resultMsg: array<string>>>"
)
_BODY_SCHEMA_TEMPLATE = """
    body array<struct<items: array<struct<item: array<struct<{item}>>>>, totalCount: array<string>>>
"""

_HEADER_TAGS = ("header", "resultCode", "resultMsg")
_BODY_TAGS = ("body", "items", "item", "totalCount")

_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "broken",
}


def read_response_files(
    spark: SparkSession, location: str, collector_id: int
) -> DataFrame:
    """Read a collector's raw responses from files that each contain one response body.

    `response_id` is a hash of the file path, and `fetched_at` is the file's modification time.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    return files.select(
        F.xxhash64("path").alias("response_id"),
        F.lit(collector_id).cast("bigint").alias("collector_id"),
        timestamp_to_utc_ntz(F.col("modificationTime")).alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("content").cast("string").alias("body"),
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add `outcome` and `result_code` to raw responses. Malformed bodies never raise an error.

    API errors (well-formed responses without a success code) also get the API's `result_msg`.
    """
    return _parse_xml_documents(responses, _HEADER_SCHEMA, _HEADER_TAGS).drop(
        "document"
    )


def parse_responses(responses: DataFrame, tags: Sequence[str] = ("hpid",)) -> DataFrame:
    """Add the `classify_responses` columns, `total_count` and `items` to a batch or a stream.

    Each item has one array per tag in `tags`, holding the text of every child with that tag; see
    `item_text`. Unsuccessful responses have no items.
    """
    body_schema = _BODY_SCHEMA_TEMPLATE.format(
        item=", ".join(f"{tag}: array<string>" for tag in tags)
    )
    classified_responses = _parse_xml_documents(
        responses,
        f"{_HEADER_SCHEMA}, {body_schema}",
        [*tags, *_BODY_TAGS, *_HEADER_TAGS],
    )
    body_columns = {
        "total_count": lenient_int(F.get(_elements_at_path("body/totalCount"), 0)),
        "items": F.coalesce(
            F.when(is_successful(), _elements_at_path(ITEM_PATH)), F.array()
        ),
    }
    return classified_responses.withColumns(body_columns).drop("document")


def _parse_xml_documents(
    responses: DataFrame, schema: str, tags: Sequence[str]
) -> DataFrame:
    """Parse each body into a `document` column and classify the response.

    `tags` must list exactly the tags used in `schema`.
    """
    body = F.col("body")
    document = F.from_xml(
        mask_miscased_tags(body, tags), f"{schema}, broken string", _XML_OPTIONS
    )
    code = F.get(_elements_at_path(CODE_PATH), 0)
    messages = _elements_at_path("header/resultMsg")
    message = F.when(F.array_size(messages) > 0, null_to_empty(messages[0])).otherwise(
        NO_MESSAGE
    )
    outcome = (
        F.when(F.isnull("http_status"), "no_response")
        .when(F.col("http_status") >= 400, "http_error")
        .when(body.isNull() | F.isnotnull("document.broken"), "malformed")
        .when(
            has_malformed_declaration(body) | ~ends_with_root(body, ROOT_TAG),
            "malformed",
        )
        .when(code.isNull() | (code == ""), "no_code")
        .when(code.isin(*SUCCESS_CODES), GOOD)
        .otherwise("api_error")
    )
    return (
        repartition_small_scan(responses)
        .withColumn("document", evaluated_once(document))
        .withColumn("outcome", evaluated_once(outcome))
        .withColumn(
            "result_code", F.when(F.col("outcome").isin(GOOD, "api_error"), code)
        )
        .withColumn("result_msg", F.when(is_api_error(), message))
    )


def _elements_at_path(path: str) -> Column:
    """Return all elements at `path` in the `document` column, in document order."""
    first_tag, *nested_tags = path.split("/")
    elements = F.col("document")[first_tag]
    for tag in nested_tags:
        elements = F.flatten(F.array_compact(elements[tag]))
    return elements


def is_successful() -> Column:
    """Check whether a parsed response was received, is well-formed and has a success code."""
    return F.col("outcome") == GOOD


def is_api_error() -> Column:
    return F.col("outcome").isin("no_code", "api_error")


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by `response_id`. Prune columns first to keep this cheap."""
    return responses.dropDuplicates(["response_id"])


def explode_items(
    parsed_responses: DataFrame, with_failures: bool = False
) -> DataFrame:
    """Explode deduplicated successful responses into one row per `item`, with a 1-based `item_no`.

    `with_failures` adds a row with a null `item_no` for each distinct response that has no items.
    If that response was unsuccessful, the `failure` struct holds the response and its outcome.
    """
    columns = ("response_id", "collector_id", "fetched_at", "items")
    if with_failures:
        failure = F.when(
            ~is_successful(),
            F.struct(*parsed_responses.drop("items", "total_count").columns),
        )
        responses = parsed_responses.select(*columns, failure.alias("failure"))
        explode = F.posexplode_outer
    else:
        responses = parsed_responses.where(is_successful()).select(*columns)
        explode = F.posexplode
    items = deduplicate_responses(responses).select(
        "*", explode("items").alias("item_no", "item")
    )
    return items.drop("items").withColumn("item_no", F.col("item_no") + 1)


def item_text(tag: str) -> Column:
    """Return the untrimmed text of the `item`'s first child with this tag, or '' if missing."""
    return null_to_empty(F.get(f"item.{tag}", 0))


def distinct_hospital_count() -> Column:
    """Count the distinct non-empty `hpid` values in a response's items."""
    hospital_ids = F.transform("items", lambda item: F.get(item.hpid, 0))
    return F.size(F.array_except(hospital_ids, F.lit(["", None])))
