"""Helpers for strict XML parsing with Spark's `from_xml`.

`from_xml` ignores malformed declarations, content after the root element, tag case, and tags that
are not in its schema. Each function here works around one of these limitations, and only the last
requires a Python UDF.
"""

from collections import Counter
from collections.abc import Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from bedpulse.functions.text import count_bytes_from_marker

# XML constructs in which a `<` doesn't start a tag.
_CDATA = r"<!\[CDATA\[.*?\]\]>"
_COMMENT = r"<!--.*?-->"
_PROCESSING_INSTRUCTION = r"<\?.*?\?>"
_DOCTYPE = r"<!DOCTYPE[^\[>]*(?:\[.*?\]\s*)?>"

# Content allowed before and after the root element.
_XML_MISC = rf"(?>\s+|{_COMMENT}|{_PROCESSING_INSTRUCTION})*+"
_PROLOG = rf"(?s)\A\uFEFF?{_XML_MISC}(?>{_DOCTYPE}{_XML_MISC})?"

# The root's start tag up to its closing bracket, with the name captured as group 1.
_ROOT_START = r"""<([^\s/>]++)(?>[^"'/>]+|"[^"]*"|'[^']*')*+"""
_UNTIL_ROOT_NAME = (
    rf"(?>[^<]+|<(?![!?]|/?\1[\s>])|{_CDATA}|{_COMMENT}|{_PROCESSING_INSTRUCTION})*+"
)
# The root ends at the first matching closing tag, or the last if an element of that name is nested.
_ROOT = rf"{_ROOT_START}(?:/>|>{_UNTIL_ROOT_NAME}(?:<\1.*)?</\1\s*>)"

_NAME_BOUNDARY = r"(?=[\s/>])"

# An unterminated CDATA section consumes the rest of the input to avoid rescanning at each later one.
_CDATA_OR_UNTERMINATED = r"<!\[CDATA\[.*?(?:\]\]>|\z)"


def _build_attribute_pattern(name: str, value: str) -> str:
    return rf"""(?:\s+{name}\s*=\s*(?:"(?:{value})"|'(?:{value})'))"""


_DECLARATION = r"<\?xml{}{}?{}?\s*\?>".format(
    _build_attribute_pattern("version", r"1\.[0-9]+"),
    _build_attribute_pattern("encoding", r"[A-Za-z][A-Za-z0-9._-]*"),
    _build_attribute_pattern("standalone", "yes|no"),
)


def has_malformed_declaration(document: Column) -> Column:
    """Return whether a document starts with a malformed XML declaration."""
    return document.rlike(rf"\A\uFEFF?(?!{_DECLARATION})<\?xml[\s?]")


def ends_with_root(document: Column, expected_root: str) -> Column:
    """Return whether only whitespace, comments or processing instructions follow the root element.

    Assumes `from_xml` accepts the document. A plain `expected_root` wrapper skips the full match.
    """
    end_tag_prefix = f"</{expected_root}"
    starts_with_tag = document.rlike(f"{_PROLOG}<{expected_root}>")
    ends_with_tag = count_bytes_from_marker(document, end_tag_prefix) == len(
        f"{end_tag_prefix}>"
    )
    return (starts_with_tag & ends_with_tag) | document.rlike(
        rf"{_PROLOG}{_ROOT}{_XML_MISC}\z"
    )


def mask_miscased_tags(document: Column, tags: Sequence[str]) -> Column:
    """Double tag names that differ from one of `tags` only in case, so the parser ignores them."""
    names = "|".join(tags)
    miscased = f"(?!(?:{names}){_NAME_BOUNDARY})((?i:{names})){_NAME_BOUNDARY}"
    masked = F.regexp_replace(
        document, f"(?s)({_CDATA_OR_UNTERMINATED})|(</?+){miscased}", "$1$2$3$3"
    )
    return F.when(document.rlike(f"<(?!/){miscased}"), masked).otherwise(document)


def count_child_tags(document: Column, path: str, text_path: str) -> Column:
    """Profile all child tags of the elements at `path`, returning null for invalid XML.

    The struct holds the number of `elements` and a `tags` array that gives, per child `tag`, how
    many elements contain it (`present`) and in how many its first occurrence is `blank`. It also
    holds the first `text` at `text_path`, which avoids parsing the document twice.
    """
    schema = StructType.fromDDL(
        "text string, elements int, tags array<struct<tag: string, present: int, blank: int>>"
    )
    arrow_type = to_arrow_type(schema)

    # Nested functions are pickled by value, so executors don't need this package installed.
    def profile_document(text: str) -> dict | None:
        try:
            root = ElementTree.fromstring(text)
        except ElementTree.ParseError:
            return None
        elements = root.findall(path)
        present = Counter()
        blank = Counter()
        for element in elements:
            first_text_by_tag = {
                child.tag: child.text or "" for child in reversed(element)
            }
            present.update(first_text_by_tag.keys())
            blank.update(
                [tag for tag, value in first_text_by_tag.items() if not value.strip()]
            )
        tags = [
            {"tag": tag, "present": n, "blank": blank[tag]}
            for tag, n in present.items()
        ]
        return {
            "text": root.findtext(text_path),
            "elements": len(elements),
            "tags": tags,
        }

    @F.arrow_udf(schema)
    def profile_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [profile_document(text.as_py() or "") for text in texts], arrow_type
        )

    return profile_batch(F.make_valid_utf8(document))
