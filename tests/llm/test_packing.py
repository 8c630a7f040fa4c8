import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bedpulse.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_pieces,
)
from bedpulse.llm.queries import TOKENIZER_FILE, packed_pieces
from bedpulse.llm.tokens import Encoder, vocabulary_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents_from_texts, normalize_rows
from tests.support import read_rows


def token_ids(
    texts: list[str | None], tokenizer_file: str = TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(vocabulary_path(tokenizer_file)))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    """Return `doc_id`, `piece`, `start`, `length` and the token IDs as bytes for each piece."""
    pieces = []
    for (doc_id, _), ids in zip(rows, token_ids([text for _, text in rows])):
        end_offsets = sorted(range(len(ids) + 1, 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            piece_tokens = np.array(ids[start:end] + [0] * (end > len(ids)), "<u4")
            pieces.append(
                (doc_id, piece_index, start, end - start, piece_tokens.tobytes())
            )
    return pieces


def validate_and_count_sequences(packed_rows: list, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(vocabulary_path(TOKENIZER_FILE))


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_tokenization_matches_full_text_tokenization(name):
    rng = random.Random(1)
    whitespace = [*"   \n\t", *map(chr, [0x1F, 0x85, 0xA0, 0x1680, 0x2003, 0x3000])]
    fragments = [
        *whitespace,
        "a",
        "the",
        "'s",
        "'",
        "42",
        "!",
        "é",
        "€",
        "병",
        "\0",
        "<|endoftext|>",
    ]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)),
    ]
    encoder = Encoder(vocabulary_path(name))
    expected = token_ids(texts, name)
    for batch_slice in (slice(1), slice(1000), slice(None)):
        encoded = encoder.encode(pa.array(texts[batch_slice], pa.string()))
        assert [ids.tolist() for ids in encoded.rows()] == expected[batch_slice]


def test_best_two_fit_swaps_smallest_piece_for_better_fitting_pair():
    # Greedy packing would need three bins: 5 + 4, 4 + 3 + 2, and 2.
    assert list(best_two_fit([2, 2, 3, 4, 4, 5], 10)) == [[5, 3, 2], [4, 4, 2]]
    assert list(best_two_fit([6, 3, 2], 10)) == [[6, 3], [2]]
    with pytest.raises(ValueError, match="from 1 to 10"):
        list(best_two_fit([11], 10))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=60))
def test_every_length_is_packed_once(lengths):
    bins = list(best_two_fit(lengths, 30))
    assert sorted(sum(bins, [])) == sorted(lengths) and max(map(sum, bins)) <= 30
    assert sum(2 * sum(bin_items) <= 30 for bin_items in bins) <= 1


def test_sample_corpus_packing_is_near_optimal(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 2048)
    ]
    packed_rows = packed_pieces(spark, sample_dir).collect()
    assert normalize_rows(row[:5] for row in packed_rows) == normalize_rows(expected)
    assert (
        validate_and_count_sequences(packed_rows, 2048)
        <= sum(row.length for row in packed_rows) / 2048 + 2
    )


def test_splits_only_documents_exceeding_capacity(spark, encoder):
    pieces_df = tokenize_and_split(
        documents_from_texts(spark, [" a" * n for n in (7, 8, 15)]), encoder, capacity=8
    )
    expected = [(0, 0, 0, 8), (1, 0, 0, 1), (1, 1, 1, 8), (2, 0, 0, 8), (2, 1, 8, 8)]
    assert normalize_rows(pieces_df.drop("token_ids")) == expected


def test_edge_case_rows_round_trip_across_shards(odd, encoder):
    pieces_df = tokenize_and_split(odd, encoder, capacity=500)
    extra_columns = {name: F.lit(name) for name in ("row", "own", "shard", "offset")}
    packed_df = pack_pieces(
        pieces_df.withColumns(extra_columns), capacity=500, pieces_per_shard=300
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert (
        validate_and_count_sequences(rows, 500) == len(sequences)
        and rows[0].shard == "shard"
    )
    unpacked = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in rows
    ]
    assert normalize_rows(unpacked) == normalize_rows(
        expected_pieces(EDGE_CASE_ROWS, 500)
    )


def test_empty_table(empty, encoder):
    assert pack_pieces(tokenize_and_split(empty, encoder)).collect() == []
