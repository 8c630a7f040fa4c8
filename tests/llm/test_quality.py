import math
import os

import numpy as np
import pyarrow as pa
import pytest

from bedpulse.llm.documents import load
from bedpulse.llm.quality import (
    FtrlParams,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from bedpulse.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents_from_texts,
    prose,
    normalize_rows,
    words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_low_quality_text(seed: int) -> str:
    """Generate low-quality text: all caps, a pipe-delimited table, or repeated words."""
    tokens = words(40, seed)
    return [
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        " ".join(sorted(tokens[:3] * 12)),
    ][seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    texts = [prose(48, n) if n % 2 else make_low_quality_text(n) for n in range(120)]
    labels = [(n, n % 2) for n in range(120)] + [(1, 1), (2, None), (None, 0), (999, 0)]
    examples = (
        documents_from_texts(spark, texts),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    return fit_quality_model(*examples, max_examples=100, examples_per_shard=40)


def test_ftrl_matches_published_update_rule():
    params = FtrlParams(alpha=0.5, beta=1, l1=0.1, l2=0.2, epochs=5)
    values = [1.0, -0.5, 0.01]
    z = [0.0] * 3
    n = [0.0] * 3

    def weight(i: int) -> float:
        rate = 1 / ((params.beta + math.sqrt(n[i])) / params.alpha + params.l2)
        return (
            0
            if abs(z[i]) <= params.l1
            else -rate * (z[i] - math.copysign(params.l1, z[i]))
        )

    for _ in range(params.epochs):
        error = (
            1 / (1 + math.exp(-sum(weight(i) * x for i, x in enumerate(values)))) - 1
        )
        for i, x in enumerate(values):
            sigma = (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / params.alpha
            z[i], n[i] = z[i] + error * x - sigma * weight(i), n[i] + (error * x) ** 2

    fitted = params.fit([(np.arange(3), np.array(values), 1.0)], 3)
    assert (
        fitted.tolist() == pytest.approx([weight(i) for i in range(3)])
        and fitted[2] == 0
    )


def test_drops_low_quality_text_with_unseen_vocabulary(spark, model):
    texts = [
        prose(48, n) if n % 2 else make_low_quality_text(n) for n in range(1000, 1030)
    ]
    filtered_df = drop_low_quality(documents_from_texts(spark, texts), model)
    assert sorted(collect_by_id(filtered_df)) == list(range(1, 30, 2))


def test_long_text_is_scored_without_truncation(model):
    prefix = prose(2000, 1)
    prefix_score, full_score = model.scores(
        pa.array([prefix, prefix + f" {make_low_quality_text(0)}" * 3000])
    ).to_pylist()
    assert prefix_score > 0.5 and full_score < 0.3


def test_held_out_accuracy(spark, sample_dir):
    scored_df = quality_scores(spark, sample_dir).join(
        load(spark, sample_dir, "labels"), "doc_id"
    )
    held_out = scored_df.where("held_out").collect()
    assert (
        len(held_out) > 50
        and np.mean([row.predicted == row.quality for row in held_out]) >= 0.97
    )


def test_held_out_labels_are_excluded_from_training(spark, sample_dir, tmp_path):
    os.symlink(f"{sample_dir}/documents.parquet", tmp_path / "documents.parquet")
    held_out_df = load(spark, sample_dir, "labels").where(
        "crc32(string(doc_id)) % 5 = 0"
    )
    held_out_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert {row.score for row in quality_scores(spark, str(tmp_path)).collect()} == {
        0.5
    }


def test_edge_case_scores_depend_only_on_text(spark, odd, model):
    scored_rows = score_quality(odd, model).collect()
    assert normalize_rows(
        (row.doc_id, row.text) for row in scored_rows
    ) == normalize_rows(EDGE_CASE_ROWS)
    for row in scored_rows:
        assert row.score == pytest.approx(
            model.scores(pa.array([row.text or ""]))[0].as_py()
        )
        assert row.predicted == (row.score >= 0.3) and row.label == "label"
    assert normalize_rows(drop_low_quality(odd, model, threshold=0)) == normalize_rows(
        odd
    )


def test_training_handles_edge_cases_and_empty_input(spark, odd, empty):
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(9)] + [(5, 0)], LABELS_SCHEMA
    )
    assert np.isfinite(fit_quality_model(odd, labels_df).weights).all()
    untrained = fit_quality_model(empty, labels_df)
    assert (
        not untrained.weights.any() and score_quality(empty, untrained).collect() == []
    )
