"""Vectorized word splitting, hashing and shingling on the raw UTF-8 bytes of a batch of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from bedpulse.llm.arrays import GOLDEN_GAMMA, Ragged, mix64, concat_ranges, prefix_sums


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_WHITE_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LETTERS_AND_DIGITS = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def in_byte_class(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def text_bytes(texts: pa.Array) -> Ragged:
    """Return the bytes of each text as a ragged array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def binary_array(rows: Ragged) -> pa.Array:
    """Convert a ragged byte array to an Arrow binary array (the inverse of `text_bytes`)."""
    buffers = [None, pa.py_buffer(rows.offsets), pa.py_buffer(rows.values)]
    return pa.Array.from_buffers(pa.large_binary(), len(rows), buffers).cast(
        pa.binary()
    )


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return texts.holding(np.frombuffer(texts.values.tobytes().lower(), np.uint8))


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes at each offset as a uint64, zero-padding past the end of `data`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """Word `w` is `data[starts[w]:ends[w]]`, and text `i` starts at word `offsets[i]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: Ragged,
        word_bytes: bytes = NOT_WHITE_SPACE,
        cuts: np.ndarray | None = None,
    ) -> "Words":
        """Split each text into maximal runs of `word_bytes`, also splitting at offsets `cuts`."""
        in_word = in_byte_class(texts.values, word_bytes)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[texts.offsets] = False
        if cuts is not None:
            continues_word[cuts] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return cls(texts.values, starts, ends, np.searchsorted(starts, texts.offsets))

    def hashes(self) -> Ragged:
        """Return a 64-bit hash over all bytes of each word, grouped by text."""
        chunks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        head_chunks = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(head_chunks - lengths.view(np.uint64) * GOLDEN_GAMMA)

        long_word_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, n_tail_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_chunks = chunks[self.starts[word_idx] + chunk_offsets]
        tail_chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
        np.add.at(
            hashes,
            word_idx,
            mix64(tail_chunks + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return Ragged(hashes, self.offsets)


def shingles(word_hashes: Ragged, width: int) -> Ragged:
    """Hash every window of `width` words, in order. A shorter non-empty text yields one shingle."""
    sizes = word_hashes.sizes
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], width - 1), 0
    )
    window_hashes = padded.copy()
    for shift in range(1, width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes[:-shift] += padded[shift:]
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    starts = word_hashes.offsets[:-1] + np.arange(len(word_hashes)) * (width - 1)
    return Ragged(
        mix64(window_hashes[concat_ranges(starts, counts)]), prefix_sums(counts)
    )


def hash_word_ranges(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Hash each `[start, end)` word range, using prefix sums to avoid recomputing overlaps.

    This is a polynomial hash modulo 2**64. It resists accidental collisions, not adversarial input.
    """
    base = pow(int(GOLDEN_GAMMA), seed, 1 << 64)

    def compute_powers(exponent: int) -> np.ndarray:
        return np.cumprod(
            np.full(len(word_hashes), pow(base, exponent, 1 << 64), np.uint64)
        )

    sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(mix64(word_hashes + np.uint64(seed)) * compute_powers(1), out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * compute_powers(-1)[starts])
