"""Lenient numeric parsing of feed text, and exact rounding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedpulse.functions.text import strip

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def lenient_int(text: Column | str) -> Column:
    """Trim and parse optionally signed ASCII digits as a 32-bit integer, or null if invalid."""
    digits = strip(text)
    return F.when(digits.rlike(INTEGER_PATTERN), digits.try_cast("int"))


def lenient_degrees(text: Column | str) -> Column:
    """Parse a decimal rounded to seven places, or null if invalid or its magnitude is >= 1000.

    The string is cast directly to decimal, so rounding never goes through a double. The double
    cast only guards the decimal conversion against extreme exponents.
    """
    value = strip(text)
    magnitude = F.abs(value.try_cast("double"))
    degrees = (
        F.when(magnitude < 1e-8, F.lit("0"))
        .when(magnitude < 1000, value)
        .try_cast("decimal(10,7)")
    )
    return F.when(value.rlike(DECIMAL_PATTERN), degrees)


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is 0."""
    return F.try_divide(F.try_multiply(part, F.lit(100.0)), total)


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the quotient of two integers as a decimal, rounding half away from zero.

    Truncating the quotient after one extra digit keeps the rounding exact, whereas floating-point
    or decimal division would cause double rounding. Returns null if `denominator` is 0.
    """
    scale = 10 ** (places + 1)
    scaled = numerator.cast("decimal(25,0)") * scale
    truncated = F.call_function("div", scaled, F.nullif(denominator, F.lit(0)))
    return F.round(truncated.cast("decimal(19,0)") / scale, places)


def decimals_as_doubles(rows: DataFrame) -> DataFrame:
    """Cast decimal columns to double, which charts and notebooks expect."""
    decimal_columns = [
        name for name, dtype in rows.dtypes if dtype.startswith("decimal")
    ]
    return rows.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
