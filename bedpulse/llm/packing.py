"""Best-two-fit bin packing of documents into training sequences.

Only documents longer than a sequence are split. Each sequence is filled greedily with the longest
pieces that fit. Its smallest piece is then replaced by the best-fitting pair of unpacked pieces if
that leaves less unused space (Friesen and Langston: Analysis of a compound bin packing algorithm,
1991). Pieces are hash-partitioned into shards of a fixed target size, so each shard is a
representative sample of the lengths. Shards receive only the lengths, not the tokens, and are
packed independently.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedpulse.llm.arrays import Ragged, concat_ranges, prefix_sums
from bedpulse.llm.documents import sanitize_text
from bedpulse.llm.tasks import MEGABYTE, Columns, map_groups, map_slices, store
from bedpulse.llm.text import binary_array
from bedpulse.llm.tokens import TOKEN_ID_DTYPE, Encoder

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)
_PLACEMENT_SCHEMA = "row bigint, sequence_id bigint, offset bigint"


def tokenize_and_split(
    documents: DataFrame,
    encoder: Encoder,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize every row, append `end_id`, and split into pieces of at most `capacity` tokens.

    Only a document's first piece can be shorter than `capacity`. Returns `doc_id`, the `piece`
    index, its `start` and `length` in tokens, and its `token_ids` as little-endian 32-bit integers.
    A null or empty text yields one piece containing only `end_id`. Rows are not deduplicated.
    """
    encoder_bc = documents.sparkSession.sparkContext.broadcast(encoder)
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return map_slices(
        texts,
        partial(_pieces, encoder_bc, capacity, end_id),
        _PIECE_SCHEMA,
        8 * MEGABYTE,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pieces_per_shard: int = 25_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`; pieces in a sequence are contiguous.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`. All columns are kept.
    Pieces of equal length are assigned in ID order. Each shard wastes about one sequence.
    """
    passthrough_cols = [
        name for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    with_row_id = pieces.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(*passthrough_cols).alias("own"),
    )
    stored = store(with_row_id, "pieces")
    n_shards = max(1, math.ceil(stored.size / pieces_per_shard))
    shard = F.pmod(F.xxhash64("row"), F.lit(n_shards)).alias("shard")
    lengths = stored.rows.select(shard, "row", "own.doc_id", "own.piece", "own.length")
    placements = map_groups(
        lengths, "shard", partial(_pack_shard, capacity), _PLACEMENT_SCHEMA
    )
    return stored.rows.join(placements, "row").select("own.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, `token_ids` and constituent `pieces`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "piece", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("members"))
        .selectExpr(
            "sequence_id",
            "length",
            "reduce(members.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "transform(members, own -> struct(own.offset, own.doc_id, own.piece)) AS pieces",
        )
    )


class _RemainingLengths:
    """A multiset of the piece lengths that have not been packed yet."""

    def __init__(self, lengths: Sequence[int], capacity: int):
        self._counts = np.bincount(lengths, minlength=capacity + 1)
        self.distinct: list[int] = np.flatnonzero(self._counts).tolist()

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self.distinct[bisect_left(self.distinct, length)]
        return length

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self.distinct, length)
        self._counts[length] += 1

    def longest(self, free_space: int) -> int | None:
        n_fitting = bisect_right(self.distinct, free_space)
        return self.distinct[n_fitting - 1] if n_fitting else None

    def best_two(self, free_space: int) -> tuple[int, ...]:
        """Return the pair with the largest sum that fits, or `()`. Ties go to the most balanced."""
        lengths = np.flatnonzero(self._counts[:free_space])
        shorter = lengths[2 * lengths <= free_space]
        longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
        sums = np.where(
            (longer > shorter) | (self._counts[shorter] > 1), shorter + longer, 0
        )
        if not sums.any():
            return ()
        best = np.flatnonzero(sums == sums.max())[-1]
        return int(longer[best]), int(shorter[best])


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Pack `lengths` into bins of size `capacity`, yielding the lengths in each bin."""
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"Every length must be from 1 to {capacity}")
    remaining = _RemainingLengths(lengths, capacity)
    while remaining.distinct:
        bin_lengths, free_space = [], capacity
        while length := remaining.longest(free_space):
            bin_lengths.append(remaining.take(length))
            free_space -= length
        if free_space and len(bin_lengths) > 1:
            pair = remaining.best_two(free_space + bin_lengths[-1])
            if sum(pair) > bin_lengths[-1]:
                remaining.put_back(bin_lengths.pop())
                bin_lengths.extend(map(remaining.take, pair))
        yield bin_lengths


def _pieces(
    encoder: Broadcast, capacity: int, end_id: int, batch: pa.RecordBatch
) -> Columns:
    encoded = encoder.value.encode(batch["text"])
    token_ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
    doc_lengths = encoded.sizes + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = concat_ranges(0, piece_counts)
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    length = np.minimum(end, capacity)
    piece_bytes = Ragged(
        token_ids.view(np.uint8), prefix_sums(length) * TOKEN_ID_DTYPE.itemsize
    )
    return {
        "doc_id": batch["doc_id"].take(doc_index),
        "piece": piece_index,
        "start": end - length,
        "length": length,
        "token_ids": binary_array(piece_bytes),
    }


def _pack_shard(capacity: int, shard: pa.Table) -> Columns:
    ordered = shard.sort_by(
        [(name, "descending") for name in ("doc_id", "piece", "row")]
    )
    lengths = ordered["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for length, row in zip(lengths, ordered["row"].to_pylist()):
        rows_by_length[length].append(row)

    placements: Columns = {"row": [], "sequence_id": [], "offset": []}
    first_id = shard["shard"][0].as_py() << 32
    for sequence_id, bin_lengths in enumerate(
        best_two_fit(lengths, capacity), first_id
    ):
        offset = 0
        for length in bin_lengths:
            placements["row"].append(rows_by_length[length].pop())
            placements["sequence_id"].append(sequence_id)
            placements["offset"].append(offset)
            offset += length
    return placements
