"""Parse directory items into typed rows and validate them against the table's limits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    decimals_as_doubles,
    lenient_degrees,
    lenient_int,
)
from bedpulse.functions.regions import address_region
from bedpulse.functions.text import strip
from bedpulse.schemas import DIRECTORY_LIMITS
from bedpulse.sources.responses import (
    is_successful,
    item_text,
    explode_items,
    parse_responses,
)
from bedpulse.sources.tables import load

# Maps each directory column to its source XML tag.
DIRECTORY_TAGS = {
    "hpid": "hpid",
    "hpname": "dutyName",
    "duty_addr": "dutyAddr",
    "duty_tel": "dutyTel3",
    "duty_eryn": "dutyEryn",
    "wgs84_lat": "wgs84Lat",
    "wgs84_lon": "wgs84Lon",
    "hpbdn": "hpbdn",
    "mk_stroke": "MKioskTy1",
    "mk_cardiac": "MKioskTy3",
    "mk_trauma": "MKioskTy25",
    "mk_pediatric": "MKioskTy10",
}
DIRECTORY_COLUMNS = (*DIRECTORY_TAGS, "region")

# Sort key that orders items from oldest to newest.
ITEM_ORDER = ("fetched_at", "response_id", "item_no")

# Maps each numeric column to its format regex and parser.
_NUMERIC_PARSERS = {
    "wgs84_lat": (DECIMAL_PATTERN, lenient_degrees),
    "wgs84_lon": (DECIMAL_PATTERN, lenient_degrees),
    "hpbdn": (INTEGER_PATTERN, lenient_int),
}


def parse_directory_responses(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Parse directory responses. If `strict`, a failed response raises an error when evaluated."""
    parsed = parse_responses(responses, list(DIRECTORY_TAGS.values()))
    if not strict:
        return parsed
    reason = F.concat_ws(" ", "outcome", "result_code", "result_msg")
    error_message = F.format_string(
        "Directory response %d failed: %s", "response_id", reason
    )
    checked_outcome = F.when(is_successful(), F.col("outcome")).otherwise(
        F.raise_error(error_message)
    )
    return parsed.withColumn("outcome", checked_outcome)


def _extract_item_fields(parsed: DataFrame, with_failures: bool = False) -> DataFrame:
    text_columns = [
        strip(item_text(tag)).alias(name) for name, tag in DIRECTORY_TAGS.items()
    ]
    failure_columns = ["failure"] if with_failures else []
    items = explode_items(parsed, with_failures)
    return items.select(
        "response_id", "item_no", "fetched_at", *text_columns, *failure_columns
    )


def stage_directory_items(parsed: DataFrame, with_failures: bool = False) -> DataFrame:
    """Return the items of successful responses, stripped and typed, with their address region.

    For `with_failures`, see `explode_items`.
    """
    numeric_columns = {
        name: parse(name) for name, (_, parse) in _NUMERIC_PARSERS.items()
    }
    items = _extract_item_fields(parsed, with_failures)
    return items.withColumns({**numeric_columns, "region": address_region("duty_addr")})


def _validation_error(name: str) -> Column:
    """Return the validation error for a column's stripped text, or null if it is valid."""
    text = F.col(name)
    if name not in _NUMERIC_PARSERS:
        return F.when(F.length(text) > DIRECTORY_LIMITS[name], "too_long")
    pattern, parse = _NUMERIC_PARSERS[name]
    parse_error = F.when(text.rlike(pattern), "out_of_range").otherwise("not_number")
    return F.when((text != "") & parse(text).isNull(), parse_error)


def find_invalid_values(parsed: DataFrame) -> DataFrame:
    """Return one row per item and column whose value is too long, non-numeric or out of range."""
    checks = [
        F.struct(
            _validation_error(name).alias("problem"), F.col(name).alias("bad_value")
        ).alias(name)
        for name in DIRECTORY_TAGS
    ]
    return (
        _extract_item_fields(parsed)
        .unpivot(["response_id", "item_no"], checks, "column_name", "finding")
        .select("response_id", "item_no", "column_name", "finding.*")
        .where(F.isnotnull("problem"))
    )


def directory_feed_items(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each directory item as a renamed, stripped and typed row with its address region."""
    parsed = parse_directory_responses(
        load(spark, data_dir, "directory_responses"), strict
    )
    return decimals_as_doubles(stage_directory_items(parsed))


def directory_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directory values that exceed the table's limits or would silently become null."""
    responses = load(spark, data_dir, "directory_responses")
    return find_invalid_values(parse_directory_responses(responses))
