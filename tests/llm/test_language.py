import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bedpulse.llm.language import fit_language_model, identify_language
from bedpulse.llm.queries import document_languages
from bedpulse.llm.text import text_bytes
from tests.llm.corpus import EDGE_CASE_ROWS, prose

EXAMPLES = [
    ("en", "the cat sat on the mat, and the rat ran"),
    ("en", "abracadabra"),
    ("de", "die Größe der Straße ändert sich nicht"),
    ("de", None),
    (None, "zzz zzz zzz"),
]


def context_byte_pairs(text: str, order: int) -> list[tuple[bytes, int]]:
    padded = b"\xff" * order + text.encode()
    return [(padded[n - order : n], padded[n]) for n in range(order, len(padded))]


def ppm_code_length(train_texts: list[str], text: str, order: int) -> float:
    """Compute the code length in bits, byte by byte, using PPM method C with exclusion."""
    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair for example in train_texts for pair in context_byte_pairs(example, order)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in context_byte_pairs(text, order):
        excluded = set()
        for start in range(order + 1):
            counts = {
                b: n
                for b, n in counts_by_context[context[start:]].items()
                if b not in excluded
            }
            if counts:
                escape_count = len(counts)
                bits -= math.log2(
                    counts.get(byte, escape_count)
                    / (sum(counts.values()) + escape_count)
                )
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def fit(spark, examples, **kwargs):
    train_df = spark.createDataFrame(examples, "lang string, text string")
    return fit_language_model(train_df, **kwargs)


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm(spark, order):
    texts = [
        "the rat sat",
        "",
        "a",
        "cadabra Größe",
        "zzz",
        "병원 \0",
        "abracadabra" * 3,
    ]
    model = fit(spark, EXAMPLES, order=order)
    assert list(model.trees) == ["de", "en"]
    for lang, bits in zip(model.trees, model.code_lengths(text_bytes(pa.array(texts)))):
        train_texts = [text for label, text in EXAMPLES if label == lang and text]
        assert bits.tolist() == pytest.approx(
            [ppm_code_length(train_texts, text, order) for text in texts]
        )


def test_pruned_tree_respects_max_grams_and_probabilities_sum_to_one(spark):
    (tree,) = fit(spark, [("xx", prose(3000, 1))], max_grams=600).trees.values()
    assert 100 < len(tree.grams) <= 600
    for context in (b"bad", b"o. ", b"qqq", b"\xff\xff\xff"):
        ngrams = int.from_bytes(b"\1" + context + b"\0") + np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_held_out_accuracy(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out = (
        document_languages(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        len(held_out) > 150
        and np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.98
    )
    assert all(0.25 <= row.score <= 1 for row in held_out)


def test_edge_case_rows_and_ties(spark, odd):
    tied_labels_df = odd.withColumn("lang", F.explode(F.lit(["b", "a"])))
    digits_df = odd.limit(1).withColumns(
        {"doc_id": F.lit(10), "text": F.lit("12 \N{EM DASH} 3!")}
    )
    predictions = identify_language(
        odd.union(digits_df), fit_language_model(tied_labels_df)
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    for row in predictions:
        expected = ("und", 0) if row.doc_id in (1, 2, 3, 10) else ("a", 0.5)
        assert (row.lang_pred, row.score) == expected


def test_predicts_undetermined_without_training_data(odd, empty):
    model = fit_language_model(empty)
    predictions = identify_language(odd, model).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("und", 0)}
    assert identify_language(empty, model).collect() == []
