"""Date and time arithmetic on `timestamp_ntz` columns.

Spark's `date_trunc`, `timestampdiff` and plain casts use the session time zone and give incorrect
results around DST transitions. These functions are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

KOREA_OFFSET = timedelta(hours=9)
HOUR = timedelta(hours=1)

# Collectors poll every five minutes; an observation is stale after three polls without an update.
POLL_INTERVAL = timedelta(minutes=5)
STALE_AFTER = 3 * POLL_INTERVAL

_UNIX_EPOCH = datetime(1970, 1, 1)
_ISO_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def _format_duration(duration: timedelta) -> str:
    return f"{duration // timedelta(microseconds=1)} microseconds"


def interval(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL {_format_duration(duration)}")


def timestamp_ntz_literal(value: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def utc_to_korea(time: Column) -> Column:
    return time + interval(KOREA_OFFSET)


def korea_to_utc(time: Column) -> Column:
    return time - interval(KOREA_OFFSET)


def timestamp_to_utc_ntz(time: Column) -> Column:
    """Convert a `timestamp` to a `timestamp_ntz` in UTC."""
    return timestamp_ntz_literal(_UNIX_EPOCH) + interval(
        timedelta(microseconds=1)
    ) * F.unix_micros(time)


def korean_now() -> Column:
    """Return the current time in KST, which is constant within a query or micro-batch."""
    return utc_to_korea(timestamp_to_utc_ntz(F.current_timestamp()))


def time_window(
    time: Column | str, duration: timedelta, slide: timedelta | None = None
) -> Column:
    """Return the epoch-aligned window containing `time`, as a struct of `start` and `end`.

    As with any Spark time window, rows with a null time are dropped, and only one window is
    allowed per `select` or `groupBy`.
    """
    return F.window(
        time, _format_duration(duration), _format_duration(slide or duration)
    )


def hour_start(time: Column | str) -> Column:
    """Truncate `time` to the hour. See `time_window` for caveats."""
    return time_window(time, HOUR).start


def to_hour_index(time: Column) -> Column:
    """Return the whole hours since 0001-01-01, for use in range frames and hourly sequences."""
    elapsed_seconds = (time - timestamp_ntz_literal(datetime.min)).cast("bigint")
    return F.call_function("div", elapsed_seconds, F.lit(3600))


def from_hour_index(hour_index: Column) -> Column:
    """Return the start of the hour for an index produced by `to_hour_index`."""
    return timestamp_ntz_literal(datetime.min) + interval(HOUR) * hour_index


def seconds(duration: Column) -> Column:
    """Convert an interval to seconds, including the fractional part."""
    return duration.cast("decimal(18,6)").cast("double")


def parse_iso_time(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss` with up to six fractional digits; return null for other input."""
    return F.when(text.rlike(_ISO_PATTERN), text.try_cast("timestamp_ntz"))


def format_iso_time(time: Column) -> Column:
    """Format `time` as `yyyy-MM-ddTHH:mm:ss.SSSSSS`, omitting fractional seconds when zero."""
    text = F.replace(time.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)
