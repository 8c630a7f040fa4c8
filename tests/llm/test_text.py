"""Test the vectorized text helpers against plain Python loops."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bedpulse.llm.counting import filter_most_frequent
from bedpulse.llm.documents import bounded_sample
from bedpulse.llm.tasks import slice_by_bytes
from bedpulse.llm.text import Words, binary_array, lower_ascii, shingles, text_bytes
from bedpulse.scratch import measure_size
from tests.llm.corpus import ascii_words

PIECES = [
    "a",
    "A",
    "b",
    " ",
    "\n",
    "\t",
    "\0",
    "é",
    "\N{NO-BREAK SPACE}",
    "aaaaaaa",
    "bbbbbbbb",
]
BATCHES = st.lists(
    st.none() | st.lists(st.sampled_from(PIECES), max_size=25).map("".join)
)


def is_one_to_one(values: list, hashes: np.ndarray) -> bool:
    pairs = set(zip(values, hashes.tolist(), strict=True))
    return len(pairs) == len(set(values)) == len(set(hashes.tolist()))


@settings(deadline=None, database=None)
@given(BATCHES, st.integers(1, 5))
def test_word_and_shingle_hashes_are_one_to_one(texts, width):
    batch = pa.array(["skipped", *texts], pa.string())[1:]
    word_hashes = Words.of(lower_ascii(text_bytes(batch))).hashes()
    expected_words = [ascii_words(text) for text in texts]
    assert word_hashes.sizes.tolist() == [
        len(doc_words) for doc_words in expected_words
    ]
    assert is_one_to_one(sum(expected_words, []), word_hashes.values)

    expected_shingles = [
        [
            tuple(doc_words[n : n + width])
            for n in range(max(len(doc_words) - width + 1, bool(doc_words)))
        ]
        for doc_words in expected_words
    ]
    shingle_hashes = shingles(word_hashes, width)
    assert is_one_to_one(sum(expected_shingles, []), shingle_hashes.values)
    distinct, counts = shingle_hashes.distinct()
    assert distinct.sizes.tolist() == [
        len(set(doc_shingles)) for doc_shingles in expected_shingles
    ]
    assert distinct.holding(counts).sums().tolist() == [
        len(doc_shingles) for doc_shingles in expected_shingles
    ]


@settings(deadline=None, database=None)
@given(BATCHES, st.integers(1, 40))
def test_slices_preserve_all_texts_and_respect_byte_limit(texts, max_bytes):
    batch = pa.array(texts, pa.string())
    parts = [
        binary_array(text_bytes(batch[part])).to_pylist()
        for part in slice_by_bytes(batch, max_bytes)
    ]
    assert sum(parts, []) == [(text or "").encode() for text in texts]
    assert all(len(part) == 1 or len(b"".join(part)) <= max_bytes for part in parts)


def test_filter_most_frequent_returns_top_rows_within_limit(spark):
    counts = measure_size(spark.range(1, 1001))
    top_ids = sorted(
        row.id for row in filter_most_frequent(counts, "id", 400).collect()
    )
    assert 250 < len(top_ids) <= 400 and top_ids == list(
        range(1001 - len(top_ids), 1001)
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 5000, 1, n), "id", 50).collect() for n in (1, 7)
    )
    assert first == second and len(first) == 50
