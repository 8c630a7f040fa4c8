"""Benchmark decontamination using SimHash over item-sized sliding windows.

Shingles are weighted by inverse frequency across benchmark items, so shared templates contribute
little and shingles absent from the benchmark have zero weight. A 64-bit SimHash of the weighted
shingles is computed for each item and for each document window with the length of some item.
Multi-index hashing (Norouzi, Punjani and Fleet: Fast search in Hamming space, 2012) retrieves all
items of the same length within a Hamming radius of the window, and these candidates are verified
by exact weighted similarity. Windows with too little weight to reach the similarity threshold are
pruned before fingerprinting.

The benchmark is broadcast in shards of bounded size, so documents are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedpulse.llm.arrays import (
    Ragged,
    list_array,
    find_matching_indices,
    concat_ranges,
    prefix_sums,
    struct_array,
)
from bedpulse.llm.documents import document_key, join_on_document_key, sanitize_text
from bedpulse.llm.tasks import Workspace, map_texts, store
from bedpulse.llm.text import LETTERS_AND_DIGITS, Words, shingles, text_bytes
from bedpulse.scratch import ScratchTable

# Weights are quantised to integers to keep sums exact, at this many levels per log-frequency unit.
_WEIGHT_LEVELS = 16
# These limit the memory used by an index and by a single search batch.
_ITEMS_PER_SHARD = 40_000
_WINDOW_BATCH_SIZE = 1 << 11

_MATCH_DTYPE = np.dtype(
    [(name, np.int64) for name in ("text", "item", "first_word", "distance")]
    + [("similarity", np.float64)]
)
_MATCHES_SCHEMA = """array<struct<
    item_id: bigint, first_word: bigint, n_words: bigint, distance: bigint, similarity: double
>>"""


@dataclass(frozen=True)
class MatchRule:
    """A window matches an item if it contains at least `threshold` of the item's shingle weight.

    Fingerprints may differ by up to `radius` bits and are split into `blocks` parts for indexing.
    The defaults find every verbatim item and give 98% recall for windows right at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 15
    blocks: int = 8


class HammingIndex:
    """An index for finding all fingerprints in a query's group within `radius` bits of it.

    Two such fingerprints differ by at most `radius // blocks` bits in at least one block, so each
    fingerprint is indexed under every value within that distance of each of its blocks.
    """

    def __init__(
        self, groups: np.ndarray, fingerprints: np.ndarray, radius: int, blocks: int
    ):
        if not 2 <= blocks <= 64:
            raise ValueError("A fingerprint has from 2 to 64 blocks")
        self._fingerprints = fingerprints
        self._radius = radius
        self._blocks = list(
            pairwise(64 * block // blocks for block in range(blocks + 1))
        )
        self._tables = []
        for low, high in self._blocks:
            flip_masks = [
                sum(1 << bit for bit in bits)
                for num_flips in range(radius // blocks + 1)
                for bits in combinations(range(high - low), num_flips)
            ]
            keys = (
                _block_keys(groups, fingerprints, low, high)[:, None] ^ flip_masks
            ).ravel()
            order = np.argsort(keys)
            self._tables.append(
                (keys[order], (order // len(flip_masks)).astype(np.int32))
            )

    def search(self, groups: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return a 3 x N array of query indices, stored fingerprint indices and distances."""
        matches = []
        for (low, high), (keys, ids) in zip(self._blocks, self._tables):
            query, key_idx = find_matching_indices(
                keys, _block_keys(groups, fingerprints, low, high)
            )
            distance = np.bitwise_count(
                fingerprints[query] ^ self._fingerprints[ids[key_idx]]
            )
            matches.append(
                np.array([query, ids[key_idx], distance])[:, distance <= self._radius]
            )
        return np.unique(np.concatenate(matches, axis=1), axis=1)


class _ItemIndex:
    """An index of items with one shingle width, built from a row per item and distinct shingle."""

    def __init__(self, rows: pd.DataFrame, width: int, rule: MatchRule):
        self._width = width
        self._threshold = rule.threshold
        item_idx, items = pd.factorize(rows["item"])
        shingle_idx, self._shingles = pd.factorize(rows["shingle"])
        self._items = items.to_numpy()
        self._weights = np.zeros(len(self._shingles), np.int64)
        self._weights[shingle_idx] = rows["weight"]
        self._pairs = pd.Index(item_idx << 32 | shingle_idx)
        self._copies = rows["copies"].to_numpy()

        pair_weights = self._copies * self._weights[shingle_idx]
        self._item_weights = np.bincount(item_idx, pair_weights)
        lengths = np.bincount(item_idx, self._copies).astype(np.int64)
        self._lengths, group = np.unique(lengths, return_inverse=True)
        self._lightest = np.full(len(self._lengths), np.inf)
        np.minimum.at(self._lightest, group, self._item_weights)
        signs = _bits_to_signs(rows["shingle"].to_numpy())
        bit_sums = np.column_stack(
            [np.bincount(item_idx, pair_weights * col) for col in signs.T]
        )
        self._index = HammingIndex(
            group, _fingerprints(bit_sums), rule.radius, rule.blocks
        )

    def find(self, words: Ragged) -> Iterator[np.ndarray]:
        """Yield the matching windows in a batch of texts.

        Only hits (shingles that occur in the index) contribute to a fingerprint, so it is enough
        to check windows that start at a hit.
        """
        ngrams = shingles(words, self._width)
        shingle_idx = self._shingles.get_indexer(ngrams.values.view(np.int64))
        hit_pos = np.flatnonzero(shingle_idx >= 0)
        hits = shingle_idx[hit_pos]
        text_idx = np.searchsorted(ngrams.offsets, hit_pos, "right") - 1
        prefix_weights = prefix_sums(self._weights[hits])

        batch_size = max(1, _WINDOW_BATCH_SIZE // len(self._lengths))
        for batch_start in range(0, len(hits), batch_size):
            starts = np.arange(batch_start, min(batch_start + batch_size, len(hits)))[
                :, None
            ]
            end_pos = np.minimum(
                hit_pos[starts] + self._lengths, ngrams.offsets[text_idx[starts] + 1]
            )
            ends = np.searchsorted(hit_pos, end_pos)
            weights = prefix_weights[ends] - prefix_weights[starts]
            row, group = np.nonzero(weights / self._lightest >= self._threshold)
            if not len(row):
                continue
            start, end = starts[row, 0], ends[row, group]
            fingerprints = self._window_fingerprints(hits, start, end)
            window_idx, item_idx, distance = self._index.search(group, fingerprints)
            start, end = start[window_idx], end[window_idx]
            similarity = self._similarities(hits, start, end, item_idx)
            first_word = hit_pos[start] - ngrams.offsets[text_idx[start]]
            candidates = (
                text_idx[start],
                self._items[item_idx],
                first_word,
                distance,
                similarity,
            )
            yield np.rec.fromarrays(candidates, dtype=_MATCH_DTYPE)[
                similarity >= self._threshold
            ]

    def _window_fingerprints(
        self, hits: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        offset = starts.min()
        covered_hits = hits[offset : ends.max()]
        bit_sums = np.zeros((len(covered_hits) + 1, 64), np.int64)
        signs = _bits_to_signs(self._shingles.to_numpy()[covered_hits])
        np.cumsum(signs * self._weights[covered_hits, None], axis=0, out=bit_sums[1:])
        return _fingerprints(bit_sums[ends - offset] - bit_sums[starts - offset])

    def _similarities(
        self,
        hits: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        item_idx: np.ndarray,
    ) -> np.ndarray:
        """Return the fraction of each item's weight contained in its window.

        Each shingle's count is capped at its count in the item.
        """
        candidates = np.repeat(np.arange(len(item_idx)), ends - starts)
        unique_hits = np.unique_counts(
            candidates << 32 | hits[concat_ranges(starts, ends - starts)]
        )
        candidate_idx, shingle_idx = np.divmod(unique_hits.values, 1 << 32)
        pair_idx = self._pairs.get_indexer(item_idx[candidate_idx] << 32 | shingle_idx)
        overlap = np.minimum(
            unique_hits.counts, np.where(pair_idx >= 0, self._copies[pair_idx], 0)
        )
        weights = np.bincount(
            candidate_idx, overlap * self._weights[shingle_idx], len(item_idx)
        )
        return weights / self._item_weights[item_idx]


class _BenchmarkShard:
    """A shard of the benchmark that is small enough to broadcast to every executor."""

    def __init__(self, rows: pa.Table, rule: MatchRule):
        _, first_rows, item_idx = np.unique(
            rows["item"], return_index=True, return_inverse=True
        )
        self._item_ids = rows["item_id"].take(first_rows).combine_chunks()
        self._n_words = rows["n_words"].to_numpy()[first_rows]
        pdf = (
            rows.select(["shingle", "copies", "weight"])
            .to_pandas()
            .assign(item=item_idx)
        )
        widths = np.minimum(self._n_words[item_idx], rule.shingle_words)
        self._indexes = [
            _ItemIndex(group, width, rule) for width, group in pdf.groupby(widths)
        ]

    def best_matches(self, texts: pa.Array) -> pa.Array:
        """Return the most similar window per text and item, breaking ties by earliest position."""
        words = _hash_words(texts)
        batches = (batch for index in self._indexes for batch in index.find(words))
        matches = np.concatenate([np.empty(0, _MATCH_DTYPE), *batches])
        matches = matches[np.lexsort([matches["first_word"], -matches["similarity"]])]
        best = matches[
            np.unique(matches["text"] << 32 | matches["item"], return_index=True)[1]
        ]
        windows = struct_array(
            item_id=self._item_ids.take(best["item"]),
            first_word=best["first_word"],
            n_words=self._n_words[best["item"]],
            distance=best["distance"],
            similarity=best["similarity"],
        )
        return list_array(np.bincount(best["text"], minlength=len(texts)), windows)


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    shingles_per_shard: int = 1_000_000,
    with_clean: bool = False,
) -> DataFrame:
    """Return the best window for each document row and each benchmark item it contains.

    The columns are `doc_id`, `text_key`, `item_id`, the window's `first_word` and `n_words`, the
    Hamming `distance` and the `similarity`. `with_clean` adds a row with only the first two set
    for each document and shard without a match. Words are case-insensitive runs of letters and
    digits. An item shorter than a shingle matches only where it appears in full. Documents and
    items whose text is null or has no words never match.
    """
    texts = documents.select(*document_key(), sanitize_text().alias("text"))
    unnest = F.inline_outer if with_clean else F.inline
    with Workspace() as workspace:
        items = workspace.store(_shingle_items(benchmark, rule), "items")
        weighted = workspace.store(_compute_shingle_weights(items), "item-shingles")
        num_shards = 1 + max(
            weighted.size // shingles_per_shard, items.size // _ITEMS_PER_SHARD
        )
        shard_id = F.pmod(F.xxhash64("item_id", "item_key"), F.lit(num_shards))
        match_cols = [
            _match_shard(weighted.rows.where(shard_id == i), rule)
            for i in range(num_shards)
        ]
    return reduce(
        DataFrame.union,
        (texts.select("doc_id", "text_key", unnest(c)) for c in match_cols),
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per distinct document with a `contaminated` flag and its best match.

    `n_items` counts the distinct matching item ids. `item_id`, `first_word`, `n_words` and
    `similarity` describe the best match; `similarity` is 0 if there is none.
    """
    matches_df = find_benchmark_items(documents, benchmark, rule, with_clean=True)
    match_col = F.struct("similarity", "item_id", "first_word", "n_words")
    return (
        matches_df.groupBy("doc_id", "text_key")
        .agg(
            F.size(F.collect_set("item_id")).alias("n_items"),
            F.max(match_col).alias("best"),
        )
        .selectExpr(
            "doc_id",
            "best.similarity IS NOT NULL AS contaminated",
            "CAST(n_items AS bigint)",
            "coalesce(best.similarity, 0D) AS similarity",
            "best.item_id",
            "best.first_word",
            "best.n_words",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows that contain any benchmark item."""
    matches_df = find_benchmark_items(documents, benchmark, rule)
    contaminated = store(
        matches_df.select("doc_id", "text_key").distinct(), "contaminated"
    )
    return join_on_document_key(documents, contaminated, "anti")


def _shingle_items(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    shingles_col = map_texts(
        sanitize_text(),
        partial(_compute_item_shingles, rule.shingle_words),
        "struct<n_words: bigint, shingles: array<struct<shingle: bigint, copies: bigint>>>",
    )
    return benchmark.select(
        F.monotonically_increasing_id().alias("item"),
        F.col("item_id").cast("bigint"),
        F.xxhash64("text").alias("item_key"),
        shingles_col.alias("words"),
    )


def _compute_shingle_weights(items: ScratchTable) -> DataFrame:
    """Return one row per item and distinct shingle, with its count (`copies`) and IDF `weight`."""
    shingles_df = items.rows.select(
        "item", "item_id", "item_key", "words.n_words", F.inline("words.shingles")
    )
    weight = F.round(_WEIGHT_LEVELS * F.log1p(items.size / F.count("*"))).cast("bigint")
    weights_df = shingles_df.groupBy("shingle").agg(weight.alias("weight"))
    return shingles_df.join(weights_df, "shingle")


def _match_shard(shard_df: DataFrame, rule: MatchRule) -> Column:
    shard = shard_df.sparkSession.sparkContext.broadcast(
        _BenchmarkShard(shard_df.toArrow(), rule)
    )
    return map_texts(
        F.col("text"), lambda texts: shard.value.best_matches(texts), _MATCHES_SCHEMA
    )


def _hash_words(texts: pa.Array) -> Ragged:
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    normalized = pc.replace_substring_regex(casefolded, r"[^\x00-\x7F\pL\pM\pN]+", " ")
    return Words.of(text_bytes(normalized), LETTERS_AND_DIGITS).hashes()


def _compute_item_shingles(width: int, texts: pa.Array) -> pa.Array:
    words = _hash_words(texts)
    ngrams = [
        shingles(
            Ragged(row, np.array([0, len(row)])), min(width, max(len(row), 1))
        ).values
        for row in words.rows()
    ]
    distinct, counts = Ragged(
        np.concatenate(ngrams), prefix_sums([*map(len, ngrams)])
    ).distinct()
    shingle_counts = struct_array(shingle=distinct.values.view(np.int64), copies=counts)
    return struct_array(
        n_words=words.sizes, shingles=list_array(distinct.sizes, shingle_counts)
    )


def _bits_to_signs(hashes: np.ndarray) -> np.ndarray:
    """Unpack each hash into 64 signs: 1 for a set bit and -1 otherwise."""
    bits = np.unpackbits(np.ascontiguousarray(hashes).view(np.uint8)).reshape(-1, 64)
    return 2 * bits.view(np.int8) - 1


def _fingerprints(bit_sums: np.ndarray) -> np.ndarray:
    return np.packbits(bit_sums > 0).view(np.uint64)


def _block_keys(
    groups: np.ndarray, fingerprints: np.ndarray, low: int, high: int
) -> np.ndarray:
    block = fingerprints >> np.uint64(low) & np.uint64((1 << high - low) - 1)
    return groups << 32 | block.view(np.int64)
