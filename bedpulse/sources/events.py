"""Serialize and deserialize the JSON bed events published to the topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedpulse.functions.clock import parse_iso_time, utc_to_korea
from bedpulse.functions.regions import phone_region
from bedpulse.functions.text import count_bytes_from_marker, is_non_empty
from bedpulse.operators.parsing import evaluated_once
from bedpulse.schemas import BED_COUNTS, EQUIPMENT_FLAGS

# Fields reported by a hospital. Events also include `created_at`, the UTC poll time as a string.
REPORTED_FIELDS = (
    "hpid",
    "hpname",
    *BED_COUNTS,
    *EQUIPMENT_FLAGS.values(),
    "duty_tel",
    "notice_msg",
    "data_type",
)
EVENT_FIELDS = (*REPORTED_FIELDS, "created_at")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unfit",
}


def event_schema(fields: Sequence[str]) -> str:
    return ", ".join(
        f"{name} {'int' if name in BED_COUNTS else 'string'}" for name in fields
    )


def encode_event() -> Column:
    """Serialize the event columns as one-line UTF-8 JSON, keeping nulls and unescaped Hangul."""
    return F.to_json(F.struct(*EVENT_FIELDS), {"ignoreNullFields": "false"}).cast(
        "binary"
    )


def _is_single_json_object(json_text: Column, matches_schema: Column) -> Column:
    """Check that `json_text` is exactly one UTF-8 JSON object, with no trailing content.

    The parser stops after the first value and does not distinguish type mismatches from syntax
    errors. Nearly all payloads take the fast path: they match the schema and end at their only
    closing brace. The rest are reparsed in an array with a trailing null sentinel, which the
    parser must reach.
    """
    passes_fast_check = matches_schema & (count_bytes_from_marker(json_text, "}") == 1)
    json_array = F.concat(F.lit("["), json_text, F.lit(",null]"))
    values = F.from_json(
        json_array, "array<struct<unread: string>>", _STRICT_JSON_OPTIONS
    )
    passes_sentinel_check = F.transform(
        values, lambda value: value.isNotNull()
    ) == F.lit([True, False])
    return F.coalesce(
        F.is_valid_utf8(json_text) & (passes_fast_check | passes_sentinel_check),
        F.lit(False),
    )


def parse_events(records: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Parse each record's `payload` and add the raw values of `fields` as columns.

    If the payload is not a single UTF-8 JSON object, `readable` is false and every field is null.
    If a count is not a 32-bit JSON integer, only that field is null and `counts_fit` is false.
    """
    json_text = F.col("payload").cast("string")
    parsed = F.from_json(
        json_text, f"{event_schema(fields)}, _unfit string", _STRICT_JSON_OPTIONS
    )
    matches_schema = F.isnotnull("parsed") & F.isnull("parsed._unfit")
    return (
        records.withColumn("parsed", evaluated_once(parsed))
        .withColumn(
            "readable",
            evaluated_once(_is_single_json_object(json_text, matches_schema)),
        )
        .selectExpr(
            *records.columns,
            "readable",
            "parsed._unfit IS NULL AS counts_fit",
            *[f"if(readable, parsed.{name}, NULL) AS {name}" for name in fields],
        )
    )


def decode_events(
    records: DataFrame, fields: Sequence[str] = REPORTED_FIELDS
) -> DataFrame:
    """Parse events and add `event_time`, the poll time in Korean local time.

    Also add `region` if `fields` includes `duty_tel`.
    """
    derived_columns = {"event_time": utc_to_korea(parse_iso_time(F.col("created_at")))}
    if "duty_tel" in fields:
        derived_columns["region"] = phone_region("duty_tel")
    return (
        parse_events(records, [*fields, "created_at"])
        .withColumns(derived_columns)
        .drop("created_at")
    )


def usable_events(records: DataFrame, *extra_fields: str) -> DataFrame:
    """Decode `hvec` and `extra_fields`, keeping only events with an `hpid` and an `event_time`."""
    events = decode_events(records, ["hpid", "hvec", *extra_fields])
    return events.where(is_non_empty("hpid") & F.isnotnull("event_time"))
