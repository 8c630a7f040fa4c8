"""Language identification using prediction by partial matching (PPM).

Each language has a static tree of byte contexts, built from counts over all of its training texts.
A text is assigned the language whose tree encodes it in the fewest bits. Code lengths follow PPM
with escape method C and full exclusion (Moffat: Implementing the PPM data compression scheme,
1990), so the probabilities of the 256 possible bytes sum to exactly 1 in any context.

An *n-gram* is a byte and its preceding context, packed into one integer with a leading 1 bit.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedpulse.llm.arrays import Ragged, struct_array
from bedpulse.llm.counting import filter_most_frequent
from bedpulse.llm.documents import sanitize_text
from bedpulse.llm.tasks import MEGABYTE, Columns, Workspace, map_slices, map_texts
from bedpulse.llm.text import sliding_uint64, text_bytes
from bedpulse.operators.joins import lookup_join

UNDETERMINED = "und"

# Pads the start of every text. This byte never occurs in valid UTF-8.
_START_BYTE = 0xFF
_MAX_ORDER = 6


class ContextTree:
    """Next-byte counts for each context of one language, for all orders up to `order`."""

    def __init__(self, order: int, ngrams: np.ndarray, counts: np.ndarray):
        self.order = order
        self.grams, self.counts = pd.Index(ngrams), counts
        context_ids, contexts = pd.factorize(ngrams >> 8)
        self.contexts = pd.Index(contexts)
        self.totals = np.bincount(context_ids, counts)
        self.kinds = np.bincount(context_ids)

        # Counts of each context's bytes at the next lower order, where they are excluded on escape.
        lower_order_counts = np.zeros(len(ngrams))
        for length in range(1, order + 1):
            mask = ngrams >> 8 * (length + 1) == 1
            lower_order_counts[mask] = counts[
                self.grams.get_indexer(_truncate_contexts(ngrams[mask], length - 1))
            ]
        self.excludes = np.bincount(context_ids, lower_order_counts)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes."""
        bits, excluded_total, excluded_distinct = np.zeros((3, len(ngrams)))
        is_pending = np.ones(len(ngrams), bool)
        for length in range(self.order, -1, -1):
            indices = np.flatnonzero(is_pending)
            truncated = _truncate_contexts(ngrams[indices], length)
            context_ids = self.contexts.get_indexer(truncated >> 8)
            indices, truncated, context_ids = (
                values[context_ids >= 0] for values in (indices, truncated, context_ids)
            )

            escape_counts = self.kinds[context_ids] - excluded_distinct[indices]
            totals = self.totals[context_ids] - excluded_total[indices] + escape_counts
            ngram_ids = self.grams.get_indexer(truncated)
            symbol_counts = np.where(
                ngram_ids >= 0, self.counts[ngram_ids], escape_counts
            )
            # Escaping from a context whose bytes are all excluded costs zero bits.
            bits[indices] += np.log2(
                np.maximum(totals, 1) / np.maximum(symbol_counts, 1)
            )
            excluded_total[indices], excluded_distinct[indices] = (
                self.excludes[context_ids],
                self.kinds[context_ids],
            )
            is_pending[indices[ngram_ids >= 0]] = False
        bits[is_pending] += np.log2(256 - excluded_distinct[is_pending])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: Ragged) -> np.ndarray:
        """Return code lengths in bits by language and text, scoring each distinct n-gram once."""
        ngrams = _extract_ngrams(texts, self.order)
        inverse_indices, distinct_ngrams = pd.factorize(ngrams.values)
        lengths = (
            tree.code_lengths(distinct_ngrams)[inverse_indices]
            for tree in self.trees.values()
        )
        return np.array([ngrams.holding(bits).sums() for bits in lengths])

    def predict(self, texts: pa.Array) -> pa.Array:
        raw_bytes = text_bytes(texts)
        bits = self.code_lengths(raw_bytes)
        min_bits = bits.min(axis=0)
        return struct_array(
            lang=pa.array(list(self.trees)).take(bits.argmin(axis=0)),
            score=1 / np.exp2(min_bits - bits).sum(axis=0),
            bits_per_byte=min_bits / np.maximum(raw_bytes.sizes, 1),
        )


def fit_language_model(
    documents: DataFrame, order: int = 3, max_grams: int = 2_000_000
) -> LanguageModel:
    """Fit a model on contexts of up to `order` bytes from every `text` with a non-null `lang`.

    The trees hold at most `max_grams` n-gram counts in total. Above that limit, the contexts with
    the lowest relative frequency in their language are pruned, and their bytes back off to the
    remaining shorter contexts. Duplicate rows are counted each time they occur.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {_MAX_ORDER}")
    examples = documents.where("lang IS NOT NULL").select(
        "lang", sanitize_text().alias("text")
    )
    max_order_counts = (
        map_slices(
            examples,
            partial(_count_ngrams, order),
            "lang string, gram bigint, count bigint",
            8 * MEGABYTE,
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    sentinel_bits = [256 ** (length + 1) for length in range(order + 1)]
    ngram_suffixes = F.array(
        *[F.col("gram") % sentinel_bit + sentinel_bit for sentinel_bit in sentinel_bits]
    )
    context_window = Window.partitionBy("lang", F.shiftright("gram", 8))
    counts = (
        max_order_counts.withColumn("gram", F.explode(ngram_suffixes))
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("context_count", F.sum("count").over(context_window))
    )
    with Workspace() as workspace:
        ngrams = workspace.store(counts, "grams")
        totals = ngrams.rows.groupBy("lang").agg(F.max("context_count").alias("total"))
        with_totals = lookup_join(
            ngrams, workspace.store(totals, "languages"), ["lang"]
        )
        frequencies = with_totals.selectExpr(
            "lang", "gram", "count", "context_count / total AS share"
        )
        top_ngrams = filter_most_frequent(
            ngrams.reshaped(frequencies), "share", max_grams
        ).toArrow()
    trees = {}
    for lang in sorted(pc.unique(top_ngrams["lang"]).to_pylist()):
        lang_ngrams = top_ngrams.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree(
            order, lang_ngrams["gram"].to_numpy(), lang_ngrams["count"].to_numpy()
        )
    return LanguageModel(order, trees)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its posterior probability `score`, and its code length in `bits_per_byte`.

    Each row is classified on its full text; ties go to the language that sorts first. Texts that
    are null or contain no letters get `und` with score 0, as do all texts if the model is empty.
    """
    schema = "struct<lang: string, score: double, bits_per_byte: double>"
    prediction = F.lit(None).cast(schema)
    if model.trees:
        broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
        best_match = map_texts(
            sanitize_text(),
            lambda texts: broadcast_model.value.predict(texts),
            schema,
            4 * MEGABYTE,
        )
        prediction = F.when(F.col("text").rlike(r"\p{L}"), best_match)
    return documents.withColumns(
        {
            "lang_pred": F.coalesce(prediction["lang"], F.lit(UNDETERMINED)),
            "score": F.coalesce(prediction["score"], F.lit(0.0)),
            "bits_per_byte": prediction["bits_per_byte"],
        }
    )


def _extract_ngrams(texts: Ragged, order: int) -> Ragged:
    """Pack every byte of each text and its `order` preceding bytes into an n-gram."""
    padded = np.insert(texts.values, np.repeat(texts.offsets[:-1], order), _START_BYTE)
    is_text = padded[order:] != _START_BYTE
    ngrams = sliding_uint64(padded, ">")[: len(is_text)].astype(np.uint64)[is_text]
    ngrams >>= np.uint64(8 * (7 - order))
    ngrams |= np.uint64(256 ** (order + 1))
    return texts.holding(ngrams.view(np.int64))


def _truncate_contexts(ngrams: np.ndarray, length: int) -> np.ndarray:
    """Truncate each n-gram to its last byte and `length` bytes of context."""
    sentinel_bit = 256 ** (length + 1)
    return ngrams & (sentinel_bit - 1) | sentinel_bit


def _count_ngrams(order: int, batch: pa.RecordBatch) -> Columns:
    langs = pc.unique(batch["lang"])
    ngrams = []
    counts = []
    for lang in langs:
        texts = text_bytes(batch["text"].filter(pc.equal(batch["lang"], lang)))
        frequencies = np.unique_counts(_extract_ngrams(texts, order).values)
        ngrams.append(frequencies.values)
        counts.append(frequencies.counts)
    return {
        "lang": langs.take(
            np.repeat(
                np.arange(len(langs)), [len(lang_ngrams) for lang_ngrams in ngrams]
            )
        ),
        "gram": np.concatenate(ngrams),
        "count": np.concatenate(counts),
    }
