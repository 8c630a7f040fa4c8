"""Linear-time parsing of HTML, including malformed markup, into leaf text blocks."""

import re
import zlib
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple

PATH_BITS = 96

# HTML tags grouped by layout behaviour.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp"
    " rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set("audio canvas datalist object select svg template video".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
# Keywords in an element's tag or naming attributes that indicate its purpose.
_ARTICLE_WORDS = set("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
_COMMENT_WORDS = set(
    "comment commentlist comments discussion disqus replies reply respond".split()
)
_ADVERT_WORDS = set(
    "ad ads adsbygoogle advert advertisement adverts sponsor sponsored".split()
)
_HEADER_WORDS = set("banner header masthead topbar".split())
_BOILERPLATE_WORDS = set(
    "alert aside breadcrumb breadcrumbs button complementary consent contentinfo cookie cookies"
    " copyright dialog disclaimer foot footer form gdpr label menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo recommended related search share side sidebar"
    " skip social subscribe toolbar trending widget".split()
).union(_COMMENT_WORDS, _ADVERT_WORDS, _HEADER_WORDS)
# Keywords that also match as the suffix of a compound name, such as `mainmenu`.
_COMPOUND_SUFFIX = re.compile(r"(?:comments|footer|menu|nav|sidebar)\b")
# Tags commonly used to wrap an entire page.
_WRAPPER_TAGS = set("article div form section table td".split())
# Class name prefixes that describe a state or topic rather than the element's purpose.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

# Every branch also matches at end of input, so unclosed constructs are never rescanned.
_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^>]*/>).*?(?:</\1[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


class Landmark(IntEnum):
    """A block's role, inferred from its enclosing markup. `FURNITURE` means boilerplate."""

    NONE = 0
    CONTENT = 1
    FURNITURE = 2


class Element(NamedTuple):
    """An HTML element. `path` is a bitmask of hashed tags and names from the root to this element.

    `in_article` is also true inside an article's header. `may_frame` marks an element that has a
    boilerplate name but may wrap the whole page, as `<div class="sidebar-left">` or `<form>` often
    do. `claims_content` marks an element whose own name contains a content keyword.
    """

    tag: str
    path: int
    landmark: Landmark = Landmark.NONE
    unseen: bool = False
    in_article: bool = False
    may_frame: bool = False
    claims_content: bool = False


class Block(NamedTuple):
    text: str
    element: Element
    link_share: float

    @property
    def prose(self) -> float:
        """The number of characters outside of links."""
        return len(self.text) * (1 - self.link_share)

    def as_furniture(self) -> "Block":
        return self._replace(element=self.element._replace(landmark=Landmark.FURNITURE))


def path_bits(*names: str) -> int:
    return sum({1 << zlib.crc32(name.encode()) % PATH_BITS for name in names})


def leaf_blocks(html: str) -> list[Block]:
    """Return the visible text blocks, with HTML entities decoded and whitespace collapsed."""
    parts = _MARKUP.split(html)
    page = _parse_page(parts, frames=set())
    frames = page.find_frames()
    return (_parse_page(parts, frames) if frames else page).with_teasers_as_furniture()


def _parse_page(split_html: list[str | None], frames: set[int]) -> "_Page":
    page = _Page(frames)
    leading_text, *parts = split_html
    page.add_text(leading_text.removeprefix("\N{BYTE ORDER MARK}"))
    for closing, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if closing:
            page.close(tag.lower())
        elif tag:
            page.open(tag.lower(), attributes)
        if text:
            page.add_text(text)
    page.end()
    return page


class _Page:
    """Parser state for one page. Block elements get sequential IDs as they are opened.

    `frames` holds the IDs of page wrappers that must not be treated as boilerplate.
    """

    def __init__(self, frames: set[int]) -> None:
        self.blocks: list[Block] = []
        self._frames, self._opened = frames, 0
        # Candidate page wrappers: element ID and start block, plus the end block once closed.
        self._open_wrappers: list[tuple[int, int]] = []
        self._wrappers: list[tuple[int, int, int]] = []
        # Elements named as content: start block, plus the end block once closed.
        self._open_claims: list[int] = []
        self._claims: list[tuple[int, int]] = []
        self._open = [Element("", path_bits("html", "body"))]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_depth = self._linked = 0

    def add_text(self, text: str) -> None:
        if not self._open[-1].unseen:
            if "&" in text:
                text = unescape(
                    _OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._texts.append(text)
            self._linked += len(text) if self._link_depth else 0

    def end_block(self) -> None:
        if self._texts and not self._open[-1].unseen:
            raw = "".join(self._texts)
            if text := " ".join(raw.split()):
                self.blocks.append(Block(text, self._open[-1], self._linked / len(raw)))
            self._texts, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self.end_block()
        elif tag in _VOID_TAGS or tag in _NON_TEXT_TAGS and attributes.endswith("/"):
            return
        elif tag in _NON_TEXT_TAGS or tag in _INLINE_TAGS and _is_hidden(attributes):
            self._push(Element(tag, self._open[-1].path, unseen=True))
        elif tag == "a":
            self._link_depth = len(self._open)
        elif tag not in _INLINE_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._pop()
            self._open_block(tag, attributes)
        elif attributes and _extract_name_words(tag, attributes) & _ADVERT_WORDS:
            self._open_block(tag, attributes)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._pop() != tag:
                continue
        elif tag == "p":
            self.end_block()

    def end(self) -> None:
        while len(self._open) > 1:
            self._pop()
        self.end_block()

    def find_frames(self) -> set[int]:
        """Return the IDs of wrappers that contain an `h1` and most of the non-link text.

        The result is empty unless every `h1` is classified as boilerplate.
        """
        h1_landmarks = {
            block.element.landmark for block in self.blocks if block.element.tag == "h1"
        }
        if h1_landmarks != {Landmark.FURNITURE}:
            return set()
        cum_h1 = [0, *accumulate(block.element.tag == "h1" for block in self.blocks)]
        cum_prose = [0, *accumulate(block.prose for block in self.blocks)]
        return {
            element_id
            for element_id, start, end in self._wrappers
            if cum_h1[end] > cum_h1[start]
            and 2 * (cum_prose[end] - cum_prose[start]) > cum_prose[-1]
        }

    def with_teasers_as_furniture(self) -> list[Block]:
        """Return the blocks with teasers reclassified as boilerplate.

        A teaser is named as content, but is mostly links and has little of the page's non-link text.
        """
        if len(self._claims) < 2:
            return self.blocks
        cum_chars = [0, *accumulate(len(block.text) for block in self.blocks)]
        content_chars = (
            block.prose * (block.element.landmark == Landmark.CONTENT)
            for block in self.blocks
        )
        cum_prose = [0, *accumulate(content_chars)]
        depth_deltas = [0] * len(cum_chars)
        for start, end in self._claims:
            if 2 * (cum_prose[end] - cum_prose[start]) < min(
                cum_chars[end] - cum_chars[start], cum_prose[-1]
            ):
                depth_deltas[start] += 1
                depth_deltas[end] -= 1
        return [
            block.as_furniture() if teaser_depth else block
            for block, teaser_depth in zip(self.blocks, accumulate(depth_deltas))
        ]

    def _open_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        self._opened += 1
        self._push(
            _build_child_element(
                self._open[-1], tag, attributes, self._opened in self._frames
            )
        )

    def _push(self, element: Element) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1
        if element.may_frame:
            self._open_wrappers.append((self._opened, len(self.blocks)))
        if element.claims_content:
            self._open_claims.append(len(self.blocks))

    def _pop(self) -> str:
        self.end_block()
        if self._open[-1].may_frame:
            self._wrappers.append((*self._open_wrappers.pop(), len(self.blocks)))
        if self._open[-1].claims_content:
            self._claims.append((self._open_claims.pop(), len(self.blocks)))
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }


def _is_hidden(attributes: str) -> bool:
    if "hidden" not in attributes and "none" not in attributes:
        return False
    values = _parse_attributes(attributes)
    return "hidden" in values or bool(_INVISIBLE_STYLE.search(values.get("style", "")))


@lru_cache(maxsize=1024)
def _extract_name_words(tag: str, attributes: str) -> frozenset[str]:
    values = _parse_attributes(attributes)
    if tag in _HEADING_TAGS:
        # Ignore heading IDs: they are slugs of the heading text, such as `related-work`.
        values.pop("id", None)
    names = " ".join(
        values.get(attribute, "") for attribute in _NAMING_ATTRIBUTES
    ).split()
    semantic_names = " ".join(
        name for name in (tag, *names) if not name.startswith(_MODIFIER_PREFIXES)
    )
    words = " ".join(_NAME_WORD.findall(semantic_names)).lower()
    return frozenset(words.split() + _COMPOUND_SUFFIX.findall(words))


@lru_cache(maxsize=1024)
def _build_child_element(
    parent: Element, tag: str, attributes: str, is_frame: bool
) -> Element:
    naming_attrs = "" if tag in ("html", "body") else attributes
    words = _extract_name_words(tag, naming_attrs) - (
        _BOILERPLATE_WORDS if is_frame else set()
    )
    boilerplate_words = words & (
        _COMMENT_WORDS if tag == "article" else _BOILERPLATE_WORDS
    )
    opens_article = (
        bool(words & _ARTICLE_WORDS) and parent.landmark != Landmark.FURNITURE
    )
    opens_section = tag == "section" and parent.landmark == Landmark.CONTENT
    in_article = (
        parent.in_article or opens_article or opens_section
    ) and boilerplate_words <= {"header"}

    landmark, may_frame = parent.landmark, False
    if (
        "main" in (tag, _parse_attributes(naming_attrs).get("role"))
        or tag in _HEADING_TAGS
        and in_article
    ):
        landmark = Landmark.CONTENT
    elif boilerplate_words:
        landmark = Landmark.FURNITURE
        is_definite_boilerplate = (
            boilerplate_words & (_COMMENT_WORDS | _HEADER_WORDS) and tag != "article"
        )
        may_frame = tag in _WRAPPER_TAGS and not is_definite_boilerplate
    elif words & _CONTENT_WORDS and landmark == Landmark.NONE:
        landmark = Landmark.CONTENT
    path = parent.path | path_bits(tag, *words)
    is_hidden = parent.unseen or _is_hidden(attributes)
    has_content_name = (
        bool(words & _CONTENT_WORDS)
        and tag not in _HEADING_TAGS
        and not boilerplate_words
    )
    return Element(
        tag, path, landmark, is_hidden, in_article, may_frame, has_content_name
    )
