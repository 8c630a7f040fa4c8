import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bedpulse.llm.lattice import Lattice, Vocabulary
from bedpulse.llm.lm_scoring import score_texts
from bedpulse.llm.queries import PIECES_FILE, text_likelihoods
from bedpulse.llm.text import text_bytes
from bedpulse.llm.tokens import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_words,
    collect_by_id,
    documents_from_texts,
)
from tests.support import read_rows

SCORES = {
    b" ": -2,
    b"a": -1,
    b"b": -3,
    b" a": -2.5,
    b"ab": -1.5,
    b"aba": -4,
    b" abab": -3.5,
}
PIECES = [bytes([byte]) for byte in range(256)] + [
    piece for piece in SCORES if len(piece) > 1
]
SMALL_VOCABULARY = Vocabulary.of(SCORES)


def enumerate_segmentations(data: bytes) -> list[list[int]]:
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if data.startswith(piece)
    ]
    segmentations = [
        [head, *rest]
        for head in prefix_ids
        for rest in enumerate_segmentations(data[len(PIECES[head]) :])
    ]
    return segmentations or [[]]


def probability(pieces: list[int]) -> float:
    return math.exp(SMALL_VOCABULARY.scores[pieces].sum())


def expected_baseline(rows: list[tuple], held_out_ids: set) -> list[tuple]:
    """Compute the smoothed unigram baseline for each row.

    Each tuple holds `doc_id`, `held_out`, `n_tokens`, `n_known`, `train_tokens` and `base_score`.
    """
    tokenized = [(n, [*ascii_words(text), None]) for n, text in rows]
    counts = Counter(
        token for n, tokens in tokenized if n not in held_out_ids for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            n,
            n in held_out_ids,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        )
        for n, tokens in tokenized
    ]


def assert_matches_baseline(actual: list, input_rows: list[tuple]) -> None:
    expected = expected_baseline(
        input_rows, {row.doc_id for row in actual if row.held_out}
    )
    sorted_results = (
        sorted(result, key=lambda row: (repr(row[:5]), row[5]))
        for result in (actual, expected)
    )
    for row, expected_row in zip(*sorted_results, strict=True):
        assert row[:5] == expected_row[:5] and row.base_score == pytest.approx(
            expected_row[5], 1e-9, 1e-6
        )
        assert -math.inf < row.score < 0


def test_lattice_sums_over_all_segmentations():
    words = [" abab", " a", "", " ababa", " bé", "aaaaaaa"]
    lattice = Lattice(SMALL_VOCABULARY, text_bytes(pa.array(words)))
    weights = np.arange(1, 7)
    marginals = []
    expected_counts = np.zeros(len(SMALL_VOCABULARY.scores))
    for word, weight in zip(words, weights):
        segmentations = enumerate_segmentations(word.encode())
        marginals.append(sum(map(probability, segmentations)))
        for pieces in segmentations:
            np.add.at(
                expected_counts, pieces, weight * probability(pieces) / marginals[-1]
            )
    assert np.exp(SMALL_VOCABULARY.scores).sum() == pytest.approx(1)
    assert lattice.log_probabilities() == pytest.approx(np.log(marginals))
    assert lattice.expected_counts(weights) == pytest.approx(expected_counts)


@pytest.mark.parametrize("broadcast_words", [0, 2, 100])
def test_score_equals_log_marginal_probability_of_text(spark, broadcast_words):
    rng = random.Random(1)
    vocabulary = ["a", "AB", "abab", "ba", "É", "b" * 60]
    weights = [20, 9, 5, 3, 1, 1]
    samples = [rng.choices(vocabulary, weights, k=n % 4) for n in range(40)]
    texts = ["\t ".join(words) + " " * (len(words) % 2) for words in samples]
    scored_df = score_texts(
        documents_from_texts(spark, texts),
        F.col("doc_id") < 25,
        SMALL_VOCABULARY,
        0,
        broadcast_words,
    )
    rows_by_id = collect_by_id(scored_df)
    assert_matches_baseline(list(rows_by_id.values()), list(enumerate(texts)))
    for n, text in enumerate(texts):
        segmentations = enumerate_segmentations(
            b"".join(b" " + word for word in ascii_words(text))
        )
        log_marginal = np.logaddexp.reduce(
            [SMALL_VOCABULARY.scores[[*pieces, -1]].sum() for pieces in segmentations]
        )
        assert rows_by_id[n].score == pytest.approx(log_marginal / math.log(10))


def test_corpus_adaptation_improves_held_out_likelihood(spark, sample_dir):
    input_rows = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
    ]
    rows_by_id = collect_by_id(text_likelihoods(spark, sample_dir))
    assert_matches_baseline(list(rows_by_id.values()), input_rows)
    held_out_words = [
        b" " + word
        for n, text in input_rows
        if rows_by_id[n].held_out
        for word in ascii_words(text)
    ]
    pretrained_vocabulary = Vocabulary.from_sentencepiece(vocabulary_path(PIECES_FILE))
    lattice = Lattice(pretrained_vocabulary, text_bytes(pa.array(held_out_words)))
    pretrained_score = lattice.log_probabilities().sum() / math.log(10)
    assert (
        sum(row.score for row in rows_by_id.values() if row.held_out)
        > 0.8 * pretrained_score
    )


def test_held_out_texts_do_not_affect_other_scores(spark):
    first, second = (
        collect_by_id(
            score_texts(
                documents_from_texts(spark, ["ab a", held_out_text]),
                F.col("doc_id") == 1,
                SMALL_VOCABULARY,
            )
        )[0]
        for held_out_text in ("b", "abab " * 50)
    )
    assert tuple(first) == pytest.approx(tuple(second))


@pytest.mark.parametrize("held_out", ["doc_id IS NULL OR doc_id = 6", "true"])
def test_edge_case_rows(odd, held_out):
    assert_matches_baseline(
        score_texts(odd, F.expr(held_out), SMALL_VOCABULARY, 1).collect(),
        EDGE_CASE_ROWS,
    )


def test_empty_table(empty):
    assert score_texts(empty, F.lit(False), SMALL_VOCABULARY).collect() == []
