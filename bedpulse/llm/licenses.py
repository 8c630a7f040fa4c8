"""License scanning with a positional index of rare words.

A first pass computes the document frequency of every template word. Each template is then indexed
by the few words with the highest inverse document frequency (IDF), along with their positions. The
rarest word of a template's first key phrase is its anchor: each occurrence in a text gives a
candidate start position. The postings of the other rare words are matched against that candidate by
relative position, and the required key phrases are verified word by word. Documents are never
shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedpulse.llm.arrays import Ragged, list_array, find_matching_indices, struct_array
from bedpulse.llm.documents import sanitize_text
from bedpulse.llm.license_templates import TEMPLATES, LicenseTemplate
from bedpulse.llm.tasks import (
    MEGABYTE,
    Columns,
    map_partitions,
    map_texts,
    slice_by_bytes,
)
from bedpulse.llm.text import LETTERS_AND_DIGITS, Words, lower_ascii, text_bytes

_POSTING_DTYPE = np.dtype(
    [(name, np.int64) for name in ("template", "word", "position")]
    + [("weight", np.float64)]
)
_SCAN_SCHEMA = """struct<
    n_words: bigint,
    licenses: array<struct<label: string, is_name: boolean, first_word: bigint, score: double>>
>"""


@dataclass(frozen=True)
class ScanRule:
    """A match requires every key phrase, and at least `min_score` of a template's `rare_words` by
    weight, to occur within `slack` words of their expected positions."""

    rare_words: int = 12
    slack: int = 3
    min_score: float = 0.6


class _EncodedTemplates:
    """Templates encoded as word ids. Out-of-vocabulary words map to the id `len(words)`."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        tokenized = [
            _hash_words(pa.array(re.split("[{}]", template.text)))
            for template in templates
        ]
        if not all(
            len(segments) > 1 and segments.sizes[1::2].all() for segments in tokenized
        ):
            raise ValueError(
                "Every template needs a key phrase, and every key phrase a word"
            )
        self.words = pd.Index(
            np.unique(np.concatenate([segments.values for segments in tokenized]))
        )
        self.labels = pa.array([template.label for template in templates])
        self.is_name = np.array([template.is_name for template in templates])
        self.texts = [self.words.get_indexer(segments.values) for segments in tokenized]
        self.key_phrases = [
            [*map(range, segments.offsets[1:-1:2], segments.offsets[2::2])]
            for segments in tokenized
        ]

    def numbers(self, texts: pa.Array) -> Ragged:
        hashes = _hash_words(texts)
        word_ids = self.words.get_indexer(hashes.values)
        return hashes.holding(np.where(word_ids < 0, len(self.words), word_ids))


class _RareWordIndex:
    def __init__(self, templates: _EncodedTemplates, idf: np.ndarray, rule: ScanRule):
        self._templates, self._rule = templates, rule
        postings, anchors = [], []
        for template_id, (words, phrases) in enumerate(
            zip(templates.texts, templates.key_phrases)
        ):
            positions_by_idf = np.argsort(-idf[words], kind="stable")
            anchor = next(
                position for position in positions_by_idf if position in phrases[0]
            )
            rare_positions = np.union1d(positions_by_idf[: rule.rare_words], [anchor])
            weights = idf[words[rare_positions]] / idf[words[rare_positions]].sum()
            postings += [
                (template_id, *posting)
                for posting in zip(words[rare_positions], rare_positions, weights)
            ]
            anchors.append((template_id, words[anchor], anchor, 0))
        self._postings = np.array(postings, _POSTING_DTYPE)
        self._anchors = np.sort(np.array(anchors, _POSTING_DTYPE), order="word")
        self._is_rare = np.isin(np.arange(len(idf) + 1), self._postings["word"])

    def scan(self, texts: pa.Array) -> pa.Array:
        words = self._templates.numbers(texts)
        rare_positions = np.flatnonzero(self._is_rare[words.values])
        hit_indices, anchor_indices = find_matching_indices(
            self._anchors["word"], words.values[rare_positions]
        )
        template_ids = self._anchors["template"][anchor_indices]
        starts = rare_positions[hit_indices] - self._anchors["position"][anchor_indices]
        text_indices = (
            np.searchsorted(words.offsets, rare_positions[hit_indices], "right") - 1
        )

        scores = self._weight_in_place(
            words, rare_positions, template_ids, starts, text_indices
        )
        is_match = scores >= self._rule.min_score
        first_word = starts - words.offsets[text_indices]
        for template_id in np.unique(template_ids[is_match]):
            candidates = np.flatnonzero(is_match & (template_ids == template_id))
            is_match[candidates] = self._has_key_phrases(
                words, template_id, starts[candidates], text_indices[candidates]
            )
            first_word[candidates] += self._templates.key_phrases[template_id][0].start

        licenses = struct_array(
            label=self._templates.labels.take(template_ids[is_match]),
            is_name=self._templates.is_name[template_ids[is_match]],
            first_word=first_word[is_match],
            score=scores[is_match].round(6),
        )
        licenses_by_text = list_array(
            np.bincount(text_indices[is_match], minlength=len(texts)), licenses
        )
        return struct_array(n_words=words.sizes, licenses=licenses_by_text)

    def _weight_in_place(
        self,
        words: Ragged,
        rare_positions: np.ndarray,
        template_ids: np.ndarray,
        starts: np.ndarray,
        text_indices: np.ndarray,
    ) -> np.ndarray:
        """Score each candidate by the total weight of rare words near their expected positions."""
        occurrences = np.sort(words.values[rare_positions] << 32 | rare_positions)
        candidates, posting_indices = find_matching_indices(
            self._postings["template"], template_ids
        )
        postings = self._postings[posting_indices]
        text_indices = text_indices[candidates]
        expected = starts[candidates] + postings["position"]
        bounds = words.offsets[[text_indices, text_indices + 1]]
        lower, upper = (
            np.searchsorted(
                occurrences, postings["word"] << 32 | np.clip(expected + shift, *bounds)
            )
            for shift in (-self._rule.slack, self._rule.slack + 1)
        )
        return np.bincount(
            candidates, postings["weight"] * (upper > lower), len(template_ids)
        )

    def _has_key_phrases(
        self,
        words: Ragged,
        template_id: int,
        starts: np.ndarray,
        text_indices: np.ndarray,
    ) -> np.ndarray:
        """Check that the first key phrase is at its exact position and the rest within `slack`."""
        template_words = self._templates.texts[template_id]

        def matches_at(phrase: range, shift: int) -> np.ndarray:
            positions = starts[:, None] + shift + phrase
            in_bounds = (positions[:, 0] >= words.offsets[text_indices]) & (
                positions[:, -1] < words.offsets[text_indices + 1]
            )
            return in_bounds & (
                words.values.take(positions, mode="clip") == template_words[phrase]
            ).all(axis=1)

        first_phrase, *other_phrases = self._templates.key_phrases[template_id]
        shifts = range(-self._rule.slack, self._rule.slack + 1)
        within_slack = [
            np.any([matches_at(phrase, shift) for shift in shifts], axis=0)
            for phrase in other_phrases
        ]
        return np.all([matches_at(first_phrase, 0), *within_slack], axis=0)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    rule: ScanRule = ScanRule(),
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of all template matches anywhere in the text.

    Each match has a `label`, an `is_name` flag for name-only templates, the zero-based word offset
    of its first key phrase (`first_word`), and a `score`: the weighted fraction of rare words found
    near their expected positions. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A to Z lowercased. Rows are scanned independently; a null or empty text has no words and no
    matches.
    """
    encoded_templates = _EncodedTemplates(templates)
    index = _RareWordIndex(
        encoded_templates, _compute_idf(documents, encoded_templates), rule
    )
    scan = map_texts(sanitize_text(), index.scan, _SCAN_SCHEMA)
    return documents.withColumns({name: scan[name] for name in ("n_words", "licenses")})


def _compute_idf(documents: DataFrame, templates: _EncodedTemplates) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each template word over all documents."""
    texts = documents.select(sanitize_text().alias("text"))
    frequencies = (
        map_partitions(
            texts,
            partial(_count_document_frequencies, templates),
            "word int, documents bigint",
        )
        .groupBy("word")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    counts = np.zeros(len(templates.words) + 1)
    counts[frequencies["word"].to_numpy()] = frequencies["documents"]
    return 1 + np.log((counts[-1] + 1) / (counts[:-1] + 1))


def _count_document_frequencies(
    templates: _EncodedTemplates, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the document frequency of each template word, followed by the total document count."""
    counts = np.zeros(len(templates.words) + 1, np.int64)
    for batch in batches:
        counts[-1] += len(batch)
        for row_slice in slice_by_bytes(batch["text"], MEGABYTE):
            words = templates.numbers(batch["text"][row_slice])
            distinct_words, _ = words.where(
                words.values < len(templates.words)
            ).distinct()
            counts += np.bincount(distinct_words.values, minlength=len(counts))
    yield {"word": np.flatnonzero(counts), "documents": counts[counts > 0]}


def _hash_words(texts: pa.Array) -> Ragged:
    return Words.of(lower_ascii(text_bytes(texts)), LETTERS_AND_DIGITS).hashes()
