"""Language model scoring of texts over a subword lattice.

A text is modelled as a sequence of independent subwords from an existing vocabulary. Its
probability is the marginal over all segmentations, computed with the forward algorithm in log space
(Kudo: Subword regularization, 2018). The vocabulary is fixed; its scores are adapted to the corpus
by a few steps of expectation maximisation (EM). Subwords never cross word boundaries, so each
distinct word needs only one lattice. A smoothed word unigram model serves as a baseline.

The most frequent words are broadcast and scored map-side. Only rare words go through a shuffle
join with the word table, which can be arbitrarily large.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedpulse.llm.arrays import Ragged, list_array, struct_array
from bedpulse.llm.counting import filter_most_frequent
from bedpulse.llm.documents import sanitize_text
from bedpulse.llm.lattice import Lattice, Vocabulary
from bedpulse.llm.tasks import (
    MEGABYTE,
    Columns,
    Workspace,
    map_partitions,
    map_slices,
    map_texts,
    slice_by_bytes,
    store,
)
from bedpulse.llm.text import text_bytes
from bedpulse.scratch import ScratchTable

# Additive smoothing constant for the baseline model.
_SMOOTHING = 0.1
# Total pseudo-count, in subwords, given to the vocabulary's original scores as a prior.
_PRIOR_PIECES = 1_000
_MAX_BROADCAST_WORD_LENGTH = 48
_TEXT_BYTES = 8 * MEGABYTE
_WORD_BYTES = MEGABYTE // 8

_METRIC_COLUMNS = ("known", "log_count", "log_probability")
_SUMS_SCHEMA = """struct<
    n_words: bigint, known: bigint, log_count: double, log_probability: double, rare: array<string>
>"""


def score_texts(
    documents: DataFrame,
    held_out: Column,
    vocabulary: Vocabulary,
    adaptation_steps: int = 2,
    broadcast_words: int = 500_000,
) -> DataFrame:
    """Score every row with models trained on the rows where `held_out` is false.

    Texts are ASCII-lowercased, split on ASCII whitespace and given an end-of-text token. Returns
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, the
    baseline `base_score` and lattice `score` (both log10 probabilities of the text), and the
    lattice's per-token `log10_perplexity`. A null or empty text has only the end-of-text token.
    Rows are not deduplicated. Without training rows, the vocabulary's original scores apply.
    """
    sc = documents.sparkSession.sparkContext
    is_held_out = F.coalesce(held_out, F.lit(True)).alias("held_out")
    texts = documents.select("doc_id", is_held_out, sanitize_text().alias("text"))
    with Workspace() as workspace:
        counts = _count_tokens(workspace, texts)
        n_ends, train_tokens, n_types = (
            counts.figures[name] or 0 for name in ("ends", "tokens", "types")
        )
        for _ in range(adaptation_steps):
            vocabulary = _run_em_step(vocabulary, counts.rows, n_ends)

        model = sc.broadcast(vocabulary)
        prefixed_word = F.concat(F.lit(" "), "word")
        log_prob = map_texts(
            prefixed_word, partial(_log10_probabilities, model), "double", _WORD_BYTES
        )
        scored_words = counts.rows.where("word != ''").select(
            "word",
            "seen",
            (F.col("count") > 0).cast("bigint").alias("known"),
            F.log10(F.col("count") + _SMOOTHING).alias("log_count"),
            log_prob.alias("log_probability"),
        )
        sums = _sum_metrics_by_text(
            workspace, texts, workspace.store(scored_words, "words"), broadcast_words
        )

        n_tokens = F.col("n_words") + 1
        log_counts = F.col("log_count") + math.log10(n_ends + _SMOOTHING)
        log_total = math.log10(train_tokens + _SMOOTHING * (n_types + 1))
        score = F.col("log_probability") + float(vocabulary.scores[-1]) / math.log(10)
        result = sums.select(
            "doc_id",
            "held_out",
            n_tokens.alias("n_tokens"),
            (F.col("known") + min(n_ends, 1)).alias("n_known"),
            F.lit(train_tokens).cast("bigint").alias("train_tokens"),
            (log_counts - n_tokens * log_total).alias("base_score"),
            score.alias("score"),
            (-score / n_tokens).alias("log10_perplexity"),
        )
        return store(result, "text-scores").rows


def _count_tokens(workspace: Workspace, texts: DataFrame) -> ScratchTable:
    """Count each `word` in training rows (`count`) and all rows (`seen`); `''` is end-of-text."""
    counts = (
        map_slices(
            texts,
            _count_batch_tokens,
            "word string, count bigint, seen bigint",
            _TEXT_BYTES,
        )
        .groupBy("word")
        .agg(F.sum("count").alias("count"), F.sum("seen").alias("seen"))
    )
    return workspace.store(
        counts,
        "word-counts",
        ends=F.expr("sum(if(word = '', count, 0))"),
        tokens=F.sum("count"),
        types=F.expr("count_if(count > 0)"),
    )


def _run_em_step(vocabulary: Vocabulary, counts: DataFrame, n_ends: int) -> Vocabulary:
    """Run one EM step. Only one aggregate per subword is collected to the driver."""
    model = counts.sparkSession.sparkContext.broadcast(vocabulary)
    words = counts.where("count > 0 AND word != ''").selectExpr(
        "' ' || word AS text", "count"
    )
    expected_counts = (
        map_partitions(
            words, partial(_compute_expected_counts, model), "piece int, uses double"
        )
        .groupBy("piece")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    piece_counts = _PRIOR_PIECES * np.exp(vocabulary.given_scores)
    piece_counts[expected_counts["piece"].to_numpy()] += expected_counts[
        "uses"
    ].to_numpy()
    piece_counts[-1] += n_ends
    return replace(vocabulary, scores=np.log(piece_counts / piece_counts.sum()))


def _sum_metrics_by_text(
    workspace: Workspace, texts: DataFrame, words: ScratchTable, broadcast_words: int
) -> DataFrame:
    """Return each row's `n_words` and the word table's metrics summed over its words."""
    short_words = words.reshaped(
        words.rows.where(F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    )
    frequent = (
        filter_most_frequent(short_words, "seen", broadcast_words)
        .drop("seen")
        .toArrow()
        .combine_chunks()
    )
    frequent_bc = texts.sparkSession.sparkContext.broadcast(frequent)
    sums = map_texts(
        F.col("text"),
        partial(_sum_frequent_word_metrics, frequent_bc),
        _SUMS_SCHEMA,
        _TEXT_BYTES,
    )
    with_row_id = texts.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "held_out",
        sums.alias("sums"),
    )
    frequent_sums = workspace.store(with_row_id, "frequent-sums").rows
    rare_sums = (
        frequent_sums.select("row", F.explode("sums.rare").alias("word"))
        .join(words.rows, "word")
        .groupBy("row")
        .agg(*[F.sum(name).alias(name) for name in _METRIC_COLUMNS])
    )
    totals = [
        f"sums.{name} + coalesce({name}, 0) AS {name}" for name in _METRIC_COLUMNS
    ]
    return frequent_sums.join(rare_sums, "row", "left").selectExpr(
        "doc_id", "held_out", "sums.n_words", *totals
    )


def _dictionary_encode_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Return each text's word indices and the dictionary of distinct words in the batch."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    encoded = words.filter(non_empty).dictionary_encode()
    offsets = np.searchsorted(np.flatnonzero(non_empty), word_lists.offsets)
    return Ragged(encoded.indices.to_numpy(), offsets), encoded.dictionary


def _count_batch_tokens(batch: pa.RecordBatch) -> Columns:
    word_ids, words = _dictionary_encode_words(batch["text"])
    is_training = ~batch["held_out"].to_numpy(zero_copy_only=False)
    train_counts = np.bincount(
        word_ids.values[np.repeat(is_training, word_ids.sizes)], minlength=len(words)
    )
    return {
        "word": pa.concat_arrays([words, pa.array([""], words.type)]),
        "count": np.append(train_counts, is_training.sum()),
        "seen": np.append(np.bincount(word_ids.values), len(batch)),
    }


def _compute_expected_counts(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    piece_counts = np.zeros(len(model.value.scores))
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _WORD_BYTES):
            lattice = Lattice(model.value, text_bytes(batch["text"][row_slice]))
            piece_counts += lattice.expected_counts(
                batch["count"][row_slice].to_numpy()
            )
    yield {
        "piece": np.flatnonzero(piece_counts),
        "uses": piece_counts[piece_counts > 0],
    }


def _log10_probabilities(model: Broadcast, words: pa.Array) -> pa.Array:
    return pa.array(
        Lattice(model.value, text_bytes(words)).log_probabilities() / math.log(10)
    )


def _sum_frequent_word_metrics(frequent: Broadcast, batch: pa.Array) -> pa.Array:
    word_ids, words = _dictionary_encode_words(batch)
    lookup_indices = pc.index_in(words, frequent.value["word"].cast(words.type))
    metrics = {
        name: word_ids.holding(
            frequent.value[name]
            .take(lookup_indices)
            .fill_null(0)
            .to_numpy()[word_ids.values]
        )
        for name in _METRIC_COLUMNS
    }
    rare_ids = word_ids.where(
        lookup_indices.is_null().to_numpy(zero_copy_only=False)[word_ids.values]
    )
    return struct_array(
        n_words=word_ids.sizes,
        **{name: values.sums() for name, values in metrics.items()},
        rare=list_array(rare_ids.sizes, words.take(rare_ids.values)),
    )
