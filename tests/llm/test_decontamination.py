import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from bedpulse.llm.decontamination import (
    HammingIndex,
    MatchRule,
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated,
)
from bedpulse.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    DUPLICATE_TEXT,
    collect_by_id,
    documents_from_texts,
    normalize_rows,
    words,
)
from tests.support import read_rows


def make_benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id bigint, text string")


def count_shingles(tokens: list[str]) -> Counter:
    return Counter(tuple(tokens[n : n + 5]) for n in range(len(tokens) - 4))


def brute_force_similarities(
    texts: list[list[str]], items: list[list[str]]
) -> dict[tuple[int, int], float]:
    """Return the best similarity over all windows for each text-item pair that shares a shingle."""
    item_freq = Counter(shingle for item in items for shingle in count_shingles(item))

    def idf_weight(counts: Counter) -> int:
        return sum(
            n * round(16 * math.log1p(len(items) / item_freq[s]))
            for s, n in counts.items()
        )

    similarities = {}
    for item_id, item in enumerate(items):
        item_shingles = count_shingles(item)
        for doc_id, text in enumerate(texts):
            if count_shingles(text) & item_shingles:
                windows = (
                    count_shingles(text[n : n + len(item)]) for n in range(len(text))
                )
                max_overlap = max(
                    idf_weight(window & item_shingles) for window in windows
                )
                similarities[doc_id, item_id] = max_overlap / idf_weight(item_shingles)
    return similarities


@pytest.fixture(scope="module")
def planted():
    """Return contaminated texts, benchmark items and the expected matches.

    Half of the items share a template. Each text contains a verbatim, truncated or edited item.
    """
    rng = random.Random(1)
    items = [
        words(9, "template") * (n % 2) + words(rng.randint(10, 70), n)
        for n in range(24)
    ]
    texts = []
    for n in range(150):
        passage = rng.choice(items)[: rng.choice([None, None, -3, 12])]
        for _ in range(rng.randrange(3)):
            passage[rng.randrange(len(passage))] = "edited"
        prefix, suffix = (words(rng.randrange(20), seed) for seed in (-n - 1, n + 0.5))
        texts.append(prefix + passage + suffix)
    return (
        texts,
        items,
        {
            pair: s
            for pair, s in brute_force_similarities(texts, items).items()
            if s >= 0.8
        },
    )


def collect_matches(spark, texts, items, **kwargs) -> dict:
    corpus_df = documents_from_texts(spark, [*map(" ".join, texts)])
    benchmark_df = make_benchmark(spark, enumerate(map(" ".join, items)))
    matches = find_benchmark_items(corpus_df, benchmark_df, **kwargs).collect()
    return {(row.doc_id, row.item_id): row.similarity for row in matches}


@pytest.mark.parametrize("radius, blocks", [(0, 2), (3, 4), (14, 5), (15, 8), (27, 16)])
def test_hamming_index_finds_all_fingerprints_within_radius(radius, blocks):
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(2**64, size=400, dtype=np.uint64)
    groups = np.arange(400) % 2
    noise = np.packbits(rng.random((400, 64)) < np.linspace(0, 0.4, 400)[:, None]).view(
        np.uint64
    )
    distances = np.bitwise_count((fingerprints ^ noise)[:, None] ^ fingerprints)
    expected = np.nonzero((distances <= radius) & (groups[:, None] == groups))
    actual = HammingIndex(groups, fingerprints, radius, blocks).search(
        groups, fingerprints ^ noise
    )
    assert actual.size and np.array_equal(actual, [*expected, distances[expected]])


def test_sharded_search_matches_brute_force_at_max_radius(spark, planted):
    texts, items, expected = planted
    settings = {"rule": MatchRule(radius=64, blocks=16), "shingles_per_shard": 300}
    assert collect_matches(spark, texts, items, **settings) == expected


def test_recall_with_default_radius(spark, planted):
    texts, items, expected = planted
    actual = collect_matches(spark, texts, items)
    fuzzy_pairs = {pair for pair, similarity in expected.items() if similarity < 1}
    assert (
        actual.items() <= expected.items()
        and expected.keys() - actual.keys() <= fuzzy_pairs
    )
    assert len(fuzzy_pairs) > 30 and len(fuzzy_pairs & actual.keys()) >= 0.95 * len(
        fuzzy_pairs
    )


def test_ignores_case_and_punctuation_and_requires_full_match_for_short_items(spark):
    items = [(1, "Wie groß ist die Fläche, wenn x = 3 gilt?"), (2, "red green blue")]
    reformatted = "So: „WIE GROSS IST DIE\N{NO-BREAK SPACE}FLÄCHE—WENN X=3\nGILT“"
    texts = [
        reformatted,
        "a Red, green & blue b",
        "red green",
        "blue wie groß ist die Fläche",
    ]
    matches_df = find_benchmark_items(
        documents_from_texts(spark, texts), make_benchmark(spark, items)
    ).drop("text_key")
    assert normalize_rows(matches_df) == [(0, 1, 1, 9, 0, 1.0), (1, 2, 1, 3, 0, 1.0)]


def test_flags_exactly_the_contaminated_sample_documents(spark, sample_dir):
    def read_normalized_texts(table: str) -> dict:
        rows = (list(row.values()) for row in read_rows(sample_dir, table))
        return {row[0]: " ".join(re.findall(r"\w+", row[1].casefold())) for row in rows}

    items = read_normalized_texts("benchmark").values()
    expected = {
        n: any(item in text for item in items)
        for n, text in read_normalized_texts("documents").items()
    }
    flags = collect_by_id(benchmark_contamination(spark, sample_dir))
    assert (
        any(expected.values())
        and {n: row.contaminated for n, row in flags.items()} == expected
    )


def test_edge_case_rows_in_corpus_and_benchmark(spark, odd):
    tail = " ".join(LONG_TEXT.split()[-20:])
    rows = [
        (None, tail),
        (1, DUPLICATE_TEXT),
        (1, DUPLICATE_TEXT),
        (2, DUPLICATE_TEXT),
        (3, None),
        (4, "?"),
    ]
    benchmark_df = make_benchmark(spark, rows)
    flags = flag_contaminated(odd, benchmark_df).collect()
    assert len(flags) == len(set(EDGE_CASE_ROWS))
    actual = [
        (row.doc_id, row.n_items, row.first_word) for row in flags if row.contaminated
    ]
    assert normalize_rows(actual) == normalize_rows(
        [(4, 0, 169_980), (5, 2, 0), (7, 2, 0), (None, 2, 0)]
    )
    clean_rows = [
        row for row in odd.collect() if row.text not in (DUPLICATE_TEXT, LONG_TEXT)
    ]
    assert normalize_rows(drop_contaminated(odd, benchmark_df)) == normalize_rows(
        clean_rows
    )


def test_empty_tables(spark, odd, empty):
    assert normalize_rows(
        drop_contaminated(odd, make_benchmark(spark, []))
    ) == normalize_rows(odd)
    assert (
        flag_contaminated(empty, make_benchmark(spark, [(1, DUPLICATE_TEXT)])).collect()
        == []
    )
