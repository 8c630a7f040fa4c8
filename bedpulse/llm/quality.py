"""A quality classifier: logistic regression over hashed word n-grams.

Each text is a sparse vector of unigrams and bigrams of both words and word shapes. Shape features
capture all-caps text, symbol noise and repeated words regardless of vocabulary. Weights are trained
with FTRL-Proximal (McMahan et al.: Ad click prediction, 2013) on shards of the examples in
parallel, then averaged. Scoring is one sparse dot product per text and needs no shuffle.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedpulse.llm.arrays import GOLDEN_GAMMA, Ragged, mix64
from bedpulse.llm.documents import bounded_sample, sanitize_text
from bedpulse.llm.tasks import Columns, Workspace, map_groups, map_texts
from bedpulse.llm.text import Words, lower_ascii, shingles, text_bytes

DEFAULT_THRESHOLD = 0.3

_FEATURE_BITS = 20
_BIAS_INDEX = 1 << _FEATURE_BITS

# Word shapes use one symbol per character class: digit, uppercase, lowercase or non-ASCII byte.
_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
for _first, _last in (b"09", b"AZ", b"az", b"\x80\xff"):
    _BYTE_SHAPES[_first : _last + 1] = _first

SparseRows = tuple[Ragged, np.ndarray]


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-Proximal hyperparameters: per-coordinate learning rates and elastic-net penalties."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 4

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute regularised weights from accumulated gradients `z` and squared gradients `n`."""
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, float]], n_features: int
    ) -> np.ndarray:
        """Fit `n_features` weights to (distinct feature indices, values, label) examples."""
        z, n = np.zeros(n_features), np.zeros(n_features)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                features, values, label = examples[index]
                old_n = n[features]
                weights = self.weights(z[features], old_n)
                gradient = (_sigmoid(weights @ values) - label) * values
                new_n = old_n + gradient**2
                z[features] += (
                    gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
                )
                n[features] = new_n
        return self.weights(z, n)


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hash bucket and a bias; 4 MB for any training set size."""

    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        margins = np.full(len(texts), self.weights[_BIAS_INDEX], np.float64)
        for features, values in _extract_feature_groups(texts):
            margins += features.holding(self.weights[features.values] * values).sums()
        return pa.array(_sigmoid(margins))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    examples_per_shard: int = 2_000,
    ftrl: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Train a model to predict `labels.quality` on at most `max_examples` labelled documents.

    Null labels and labels without a matching document are ignored. Multiple labels for a document
    are averaged. With no training examples, the model scores every text 0.5.
    """
    with Workspace() as workspace:
        valid_labels = (
            labels.where(F.col("quality").isNotNull())
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
            .join(documents.select("doc_id").distinct(), "doc_id")
        )
        labelled = workspace.store(valid_labels, "labels")
        sampled = workspace.store(
            bounded_sample(labelled.rows, "doc_id", max_examples), "examples"
        )
        n_shards = max(1, math.ceil(sampled.size / examples_per_shard))
        examples = (
            documents.select("doc_id", sanitize_text().alias("text"))
            .join(F.broadcast(sampled.rows), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
            .withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(n_shards)))
        )
        shard_weights = map_groups(
            examples, "shard", partial(_fit_shard, ftrl), "feature int, weight double"
        )
        weight_sums = (
            shard_weights.groupBy("feature")
            .agg(F.sum("weight").alias("weight"))
            .toArrow()
        )
    weights = np.zeros(_BIAS_INDEX + 1, np.float32)
    weights[weight_sums["feature"].to_numpy()] = weight_sums["weight"].to_numpy() / max(
        sampled.size, 1
    )
    return QualityModel(weights)


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add `score` (probability of label 1) and `predicted` (1 if `score >= threshold`, else 0).

    Each row is scored independently on its full text. A null or empty text uses only the bias.
    """
    scored = documents.withColumn("score", _score(documents, model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows with a quality score of at least `threshold`."""
    return documents.where(_score(documents, model) >= threshold)


def _score(documents: DataFrame, model: QualityModel) -> Column:
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        sanitize_text(), lambda texts: model_bc.value.scores(texts), "double"
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _extract_feature_groups(texts: pa.Array) -> list[SparseRows]:
    """Extract word and shape unigrams and bigrams; each group uses a quarter of the hash buckets.

    Feature values are square roots of relative frequencies, so each group has unit L2 norm per text.
    """
    raw = text_bytes(texts)
    words = Words.of(raw)
    word_hashes = replace(words, data=lower_ascii(raw).values).hashes()
    groups = []
    for tokens in (word_hashes, _hash_word_shapes(words, word_hashes)):
        for ngrams in (tokens, shingles(tokens, 2)):
            buckets = (ngrams.values >> np.uint64(66 - _FEATURE_BITS)).astype(np.int32)
            features, counts = ngrams.holding(4 * buckets + len(groups)).distinct()
            groups.append(
                (features, np.sqrt(counts / np.repeat(ngrams.sizes, features.sizes)))
            )
    return groups


def _hash_word_shapes(words: Words, word_hashes: Ragged) -> Ragged:
    """Hash each word's first, middle and last character class and a consecutive-repeat flag."""
    is_repeat = np.zeros(len(word_hashes.values) + 1, np.uint64)
    is_repeat[1:-1] = word_hashes.values[1:] == word_hashes.values[:-1]
    is_repeat[word_hashes.offsets] = 0
    shapes = is_repeat[:-1]
    for positions in (
        words.starts,
        (words.starts + words.ends - 1) >> 1,
        words.ends - 1,
    ):
        shapes = shapes << np.uint64(8) | _BYTE_SHAPES[words.data[positions]]
    return word_hashes.holding(mix64(shapes + GOLDEN_GAMMA))


def _fit_shard(ftrl: FtrlParams, shard: pa.Table) -> Columns:
    """Train on one shard and return its nonzero weights, scaled by its example count."""
    examples = []
    for batch in shard.sort_by("doc_id").to_batches(max_chunksize=256):
        groups = _extract_feature_groups(batch["text"])
        features = zip(*(rows.rows() for rows, _ in groups))
        values = zip(*(rows.holding(values).rows() for rows, values in groups))
        for doc_features, doc_values, label in zip(
            features, values, batch["label"].to_pylist()
        ):
            with_bias = np.concatenate([*doc_features, [_BIAS_INDEX]]), np.concatenate(
                [*doc_values, [1]]
            )
            examples.append((*with_bias, label))
    weights = ftrl.fit(examples, _BIAS_INDEX + 1)
    nonzero_indices = np.flatnonzero(weights)
    return {
        "feature": nonzero_indices,
        "weight": weights[nonzero_indices] * len(examples),
    }
