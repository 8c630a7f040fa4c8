"""Substring deduplication using sliding windows (spans) of sentences.

Every span of a few consecutive sentences is hashed, and a single corpus-wide aggregation finds the
first occurrence of each hash. Sentences covered by any later occurrence are then removed. Only
first occurrences are joined back to the documents, so even a passage that appears in a third of
the corpus is reduced by map-side aggregation and never causes skew.
"""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedpulse.llm.arrays import (
    Ragged,
    list_array,
    concat_ranges,
    prefix_sums,
    struct_array,
)
from bedpulse.llm.documents import document_key, dedup_sort_key, sanitize_text
from bedpulse.llm.tasks import Columns, map_slices, store
from bedpulse.llm.text import (
    Words,
    binary_array,
    byte_class,
    in_byte_class,
    hash_word_ranges,
    text_bytes,
)

_SENTENCE_TERMINATORS = byte_class(rb"[.!?]")
_CLOSING_PUNCTUATION = byte_class(rb"""["')\]]""")
# Chinese and Japanese do not separate words with spaces. Match the lead byte of their three-byte
# UTF-8 characters, and their full-width sentence terminators.
_CJK_LEAD_BYTES = byte_class(rb"[\xE3-\xE9]")
_FULLWIDTH_TERMINATOR = re.compile("。|！|？".encode())

_SPAN_SCHEMA = "doc_id bigint, text_key bigint, span int, hash bigint, more_hash int"
_RESULT_SCHEMA = """
    doc_id bigint, text string, n_sentences bigint, removed_sentences bigint, removed_bytes bigint,
    removed array<struct<start: bigint, end: bigint>>
"""


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds for treating repeated sentences as duplicates.

    A span is `sentences` consecutive sentences. It is extended until it has `min_words` words,
    since very short sentences repeat by chance, and it ends early once it has `ample_words`.

    Any repeated passage longer than `passage_words` is detected, regardless of alignment. If the
    sentences are too long for such a passage to contain a span, as in an unpunctuated transcript,
    a fallback span of `ample_words` words is used. Its position depends only on the passage's
    content, so the same span is selected in every document.
    """

    sentences: int = 3
    min_words: int = 20
    ample_words: int = 30
    passage_words: int = 50


@dataclass(frozen=True)
class _Sentences:
    """Sentence `s` starts at word `breaks[s]`. `opens_line` flags the words that start a line."""

    words: Words
    breaks: np.ndarray
    opens_line: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "_Sentences":
        cjk_starts = np.flatnonzero(in_byte_class(texts.values, _CJK_LEAD_BYTES))
        terminator_ends = np.fromiter(
            (match.end() for match in _FULLWIDTH_TERMINATOR.finditer(texts.values)),
            np.int64,
        )
        words = Words.of(
            texts, cuts=np.concatenate([cjk_starts, cjk_starts + 3, terminator_ends])
        )
        last_byte_idx = words.ends - 1
        last_byte_idx -= in_byte_class(
            words.data[last_byte_idx], _CLOSING_PUNCTUATION
        ) & (last_byte_idx > words.starts)
        is_line_start = np.zeros(len(last_byte_idx) + 1, bool)
        is_line_start[
            np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
        ] = True
        is_line_start[words.offsets] = True
        is_sentence_start = is_line_start.copy()
        is_sentence_start[1:] |= in_byte_class(
            words.data[last_byte_idx], _SENTENCE_TERMINATORS
        )
        is_sentence_start[np.searchsorted(words.starts, terminator_ends)] = True
        return cls(words, np.flatnonzero(is_sentence_start), is_line_start)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.offsets, word_idx, "right") - 1

    def next_break(self, word_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.breaks, word_idx)

    def last_break(self, word_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.breaks, word_idx, "right") - 1

    def spans(self, rule: SpanRule) -> tuple[Ragged, np.ndarray]:
        """Return each span's start word index, grouped by text, and its exclusive end index."""
        sentence_spans = self._sentence_spans(rule)
        starts, ends = np.concatenate(
            [sentence_spans, _find_fallback_spans(self.words, *sentence_spans, rule)],
            axis=1,
        )
        packed = np.sort(starts << 32 | ends)
        starts, ends = np.divmod(packed[np.diff(packed, prepend=-1) > 0], 1 << 32)
        return Ragged(starts, np.searchsorted(starts, self.words.offsets)), ends

    def _sentence_spans(self, rule: SpanRule) -> np.ndarray:
        """Return the bounds of the shortest spans that start or end at each sentence.

        Together they fully cover every repeated run that is at least one span long.
        """
        starts = self.breaks[:-1]
        ends = self.breaks[1:]
        idx = np.arange(len(self.breaks) - 1)
        end_idx = np.maximum(
            idx + rule.sentences, self.next_break(starts + rule.min_words)
        )
        end_idx = np.minimum(end_idx, self.next_break(starts + rule.ample_words))
        start_idx = np.minimum(
            idx + 1 - rule.sentences, self.last_break(ends - rule.min_words)
        )
        start_idx = np.maximum(start_idx, self.last_break(ends - rule.ample_words))

        text_idx = self.text_of(starts)
        text_bounds = self.next_break(self.words.offsets)
        forward = np.array([idx, end_idx])[:, end_idx <= text_bounds[text_idx + 1]]
        backward = np.array([start_idx, idx + 1])[:, start_idx >= text_bounds[text_idx]]
        return self.breaks[np.concatenate([forward, backward], axis=1)]


def remove_repeated_spans(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove sentences from `text` that duplicate an earlier span in any document.

    A sentence ends at a line break, a word ending in `.`, `!` or `?`, or a full-width form of
    these. Each Chinese or Japanese character counts as a word. Spans are compared by a 96-bit hash
    of their words, and the first occurrence is the earliest one in the smallest `doc_id`. For a
    duplicate fallback span (see `SpanRule`), only its complete sentences are removed if they make
    up most of it; otherwise all of its words are removed.

    Also returns `n_sentences`, `removed_sentences`, `removed_bytes` and the `removed` byte ranges
    of the original text. Null text becomes an empty string, text shorter than a span is unchanged,
    and duplicate input rows all get the same result.
    """
    texts = documents.select(*document_key(), sanitize_text().alias("text"))
    first_occurrences = (
        map_slices(texts, partial(_hash_spans, rule), _SPAN_SCHEMA)
        .groupBy("hash", "more_hash")
        .agg(F.min(dedup_sort_key("span")).alias("first"))
        .select("first.*")
        .groupBy("doc_id", "text_key", F.shiftright("span", 6).alias("block"))
        .agg(F.expr("bit_or(shiftleft(1L, span & 63)) AS bits"))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("block", "bits")).alias("firsts"))
    )
    bitmaps = store(first_occurrences, "first-spans").rows
    join_condition = texts.doc_id.eqNullSafe(bitmaps.doc_id) & (
        texts.text_key == bitmaps.text_key
    )
    joined = texts.join(bitmaps, join_condition, "left").select(
        texts.doc_id, "text", "firsts"
    )
    return map_slices(
        joined, partial(_remove_duplicate_sentences, rule), _RESULT_SCHEMA
    )


def _find_fallback_spans(
    words: Words, span_starts: np.ndarray, span_ends: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Return fallback span bounds for each passage that strictly contains none of the given spans.

    A fallback span starts at the longest word that lets it fit in the passage, leftmost on ties.
    Overlapping passages usually select the same word (Schleimer, Wilkerson and Aiken: Winnowing,
    2003), which keeps the number of fallback spans small.
    """
    lengths = words.ends - words.starts
    passage_size = rule.passage_words + 1
    min_end_by_start = np.full(len(lengths) + 1, len(lengths))
    np.minimum.at(min_end_by_start, span_starts, span_ends)
    next_span_end = np.minimum.accumulate(min_end_by_start[:0:-1])[::-1]
    text_end = np.repeat(words.offsets[1:], np.diff(words.offsets))
    available_words = np.minimum(next_span_end, text_end) - np.arange(len(lengths))

    span_size = min(rule.ample_words, passage_size)
    anchors = starts = np.flatnonzero(available_words >= passage_size)
    for step in range(1, passage_size - span_size + 1):
        anchors = np.where(
            lengths[starts + step] > lengths[anchors], starts + step, anchors
        )
    return np.array([anchors, anchors + span_size])


def _hash_spans(rule: SpanRule, batch: pa.RecordBatch) -> Columns:
    sentences = _Sentences.of(text_bytes(batch["text"]))
    span_starts, span_ends = sentences.spans(rule)
    word_hashes = sentences.words.hashes().values
    text_idx = span_starts.owners()
    return {
        "doc_id": batch["doc_id"].take(text_idx),
        "text_key": batch["text_key"].take(text_idx),
        "span": concat_ranges(0, span_starts.sizes),
        "hash": hash_word_ranges(
            word_hashes, span_starts.values, span_ends, seed=1
        ).view(np.int64),
        "more_hash": hash_word_ranges(
            word_hashes, span_starts.values, span_ends, seed=2
        ).astype(np.int32),
    }


def _remove_duplicate_sentences(rule: SpanRule, batch: pa.RecordBatch) -> Columns:
    texts = text_bytes(batch["text"])
    sentences = _Sentences.of(texts)
    run_starts, run_ends = _find_duplicate_runs(sentences, rule, batch["firsts"])
    byte_starts, byte_ends = _runs_to_byte_ranges(
        sentences, run_starts, run_ends, texts
    )

    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(texts.values)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    sentence_counts = np.maximum(
        sentences.last_break(run_ends) - sentences.next_break(run_starts), 0
    )
    runs = Ragged(sentence_counts, np.searchsorted(run_starts, sentences.words.offsets))
    removed_bytes = runs.holding(byte_ends - byte_starts).sums()
    deduplicated = Ragged(
        texts.values[keep_mask], prefix_sums(texts.sizes - removed_bytes)
    )
    text_starts = texts.offsets[runs.owners()]
    return {
        "doc_id": batch["doc_id"],
        "text": binary_array(deduplicated).view(pa.string()),
        "n_sentences": np.diff(sentences.next_break(sentences.words.offsets)),
        "removed_sentences": runs.sums(),
        "removed_bytes": removed_bytes,
        "removed": list_array(
            runs.sizes,
            struct_array(start=byte_starts - text_starts, end=byte_ends - text_starts),
        ),
    }


def _find_duplicate_runs(
    sentences: _Sentences, rule: SpanRule, bitmaps: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged word ranges to remove, given `bitmaps` that mark first occurrences."""
    span_starts, span_ends = sentences.spans(rule)
    blocks = bitmaps.flatten()
    text_idx = np.repeat(
        np.arange(len(bitmaps)), bitmaps.value_lengths().fill_null(0).to_numpy()
    )
    bits = np.unpackbits(
        blocks.field("bits").to_numpy().view(np.uint8), bitorder="little"
    )
    block_idx, bit_idx = np.divmod(np.flatnonzero(bits), 64)
    is_duplicate = np.ones(len(span_ends), bool)
    is_duplicate[
        (span_starts.offsets[text_idx] + 64 * blocks.field("block").to_numpy())[
            block_idx
        ]
        + bit_idx
    ] = False

    bounds = np.array([span_starts.values[is_duplicate], span_ends[is_duplicate]])
    aligned = sentences.breaks[
        [sentences.next_break(bounds[0]), sentences.last_break(bounds[1])]
    ]
    starts, ends = np.where(
        2 * np.diff(aligned, axis=0) > np.diff(bounds, axis=0), aligned, bounds
    )
    n_positions = len(sentences.opens_line)
    depth = np.cumsum(
        np.bincount(starts, minlength=n_positions)
        - np.bincount(ends, minlength=n_positions)
    )
    covered = depth[:-1] > 0
    continues_run = np.zeros(n_positions, bool)
    continues_run[1:-1] = covered[:-1] & covered[1:]
    continues_run[sentences.words.offsets] = False
    return (
        np.flatnonzero(covered > continues_run[:-1]),
        np.flatnonzero(covered > continues_run[1:]) + 1,
    )


def _runs_to_byte_ranges(
    sentences: _Sentences, run_starts: np.ndarray, run_ends: np.ndarray, texts: Ragged
) -> tuple[np.ndarray, np.ndarray]:
    """Convert word ranges to byte ranges, including trailing whitespace.

    A run that ends a line or text without also starting it includes its leading whitespace instead.
    """
    words = sentences.words
    text_idx = sentences.text_of(run_starts)
    word_starts = np.append(words.starts, len(texts.values))
    ends_text = run_ends == words.offsets[text_idx + 1]
    ends_line = sentences.opens_line[run_ends] & ~sentences.opens_line[run_starts]
    trim_leading = (run_starts > words.offsets[text_idx]) & (ends_text | ends_line)
    whitespace_ends = np.minimum(word_starts[run_ends], texts.offsets[text_idx + 1])
    return (
        np.where(trim_leading, words.ends[run_starts - 1], word_starts[run_starts]),
        np.where(trim_leading, words.ends[run_ends - 1], whitespace_ends),
    )
