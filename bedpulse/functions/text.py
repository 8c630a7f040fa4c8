"""Text normalisation for feeds. Stored text is compared exactly unless a job states otherwise."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property; by default Spark's trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Hangul jamo: an initial consonant, a vowel and an optional final consonant, one code point each.
_DECOMPOSED_SYLLABLE_PATTERN = "[\u1100-\u1112][\u1161-\u1175][\u11a8-\u11c2]?"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def is_non_empty(column_name: str) -> Column:
    """Return whether a column is neither null nor ''. Whitespace-only values are non-empty."""
    return F.col(column_name) != ""


def strip(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def remove_whitespace(text: Column | str) -> Column:
    return F.translate(text, WHITE_SPACE, "")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_ascii_digits(text: Column | str) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def loose_id(text: Column | str) -> Column:
    """Normalise an ID by trimming whitespace and lowercasing ASCII letters."""
    return ascii_lower(strip(text))


def compose_hangul(text: Column) -> Column:
    """Compose Hangul jamo in `text` into syllables, following Unicode canonical composition."""

    def compose_syllable(token: Column) -> Column:
        initial, vowel, final = (
            F.ascii(F.substring(token, pos, 1)) for pos in (1, 2, 3)
        )
        lv_syllable = 0xAC00 + ((initial - 0x1100) * 21 + vowel - 0x1161) * 28
        code_point = lv_syllable + F.greatest(final - 0x11A7, F.lit(0))
        syllable = F.decode(F.unhex(F.hex(code_point)), "UTF-16BE")
        return F.when(F.length(token) > 1, syllable).otherwise(token)

    tokens = F.regexp_extract_all(
        text, F.lit(f"(?s){_DECOMPOSED_SYLLABLE_PATTERN}|."), 0
    )
    composed = F.array_join(F.transform(tokens, compose_syllable), "")
    return F.when(text.rlike(_DECOMPOSED_SYLLABLE_PATTERN), composed).otherwise(text)


def count_bytes_from_marker(text: Column, marker: str) -> Column:
    """Count the bytes from the first `marker` (inclusive) to the end of `text`, or 0 if absent."""
    return F.octet_length(text) - F.octet_length(F.substring_index(text, marker, 1))


def yes_no_flag(text: Column | str) -> Column:
    """Return the trimmed text if it is exactly 'Y' or 'N', otherwise ''."""
    flag = strip(text)
    return F.when(flag == "Y", "Y").when(flag == "N", "N").otherwise("")
