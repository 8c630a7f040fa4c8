"""Encode texts with a pretrained tokenizer file, caching the token IDs of distinct words."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from bedpulse.llm.arrays import Ragged, prefix_sums
from bedpulse.llm.text import binary_array, byte_class, in_byte_class, text_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

# Bytes that never start a Unicode whitespace character in UTF-8.
_KNOWN_VISIBLE_BYTES = byte_class(rb"[^\x00-\x20\xC2\xE1-\xE3]")
_LETTERS = byte_class(rb"[A-Za-z]")
_PUNCTUATION = byte_class(rb"[!-/:-@]")

_MAX_CACHE_BYTES = 12 << 20
_WORDS_PER_CALL = 256


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of file `name` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encoder that matches `tokenizers` output exactly, treating special tokens as plain text.

    The tokenizer file's contents are held in memory, so only the driver needs the file. Tokens of
    a plain byte-level BPE tokenizer never cross word boundaries, so for such tokenizers the IDs of
    the first few megabytes of distinct words are cached.
    """

    def __init__(self, path: Path | str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._token_lengths = _token_lengths(json.loads(self._definition))
        self._known_words = self._known_ids = pa.array([], pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return tokenizer

    def encode(self, texts: pa.Array) -> Ragged:
        raw = text_bytes(texts)
        if self._token_lengths is None:
            return self._tokenize(raw)
        boundaries = _find_word_boundaries(raw)
        words = binary_array(Ragged(raw.values, boundaries)).dictionary_encode()
        ids = text_bytes(self._look_up(words.dictionary).take(words.indices))
        offsets = (
            ids.offsets[np.searchsorted(boundaries, raw.offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return Ragged(ids.values.view(TOKEN_ID_DTYPE), offsets)

    def _tokenize(self, texts: Ragged) -> Ragged:
        encode = self._tokenizer.encode_batch_fast
        strings = binary_array(texts).view(pa.string()).to_pylist()
        encodings = (encode([text], add_special_tokens=False)[0] for text in strings)
        ids = [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
        offsets = prefix_sums([*map(len, ids)])
        return Ragged(np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *ids]), offsets)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of each of the distinct `words` as bytes, tokenizing cache misses."""
        # Arrow builds a hash table from the second argument, so pass the large cache first.
        word_idx = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known_words) + np.arange(len(new_words))
        ids = pa.concat_arrays(
            [self._known_ids, self._tokenize_words(text_bytes(new_words))]
        )
        if self._known_words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = ids
        return ids.take(cache_idx)

    def _tokenize_words(self, words: Ragged) -> pa.Array:
        """Tokenize space-prefixed words in batches, then split the IDs per word by token length."""
        is_batch_start = ~_spaces_before_words(words)[words.offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids = self._tokenize(Ragged(words.values, words.offsets[is_batch_start])).values
        offsets = np.searchsorted(prefix_sums(self._token_lengths[ids]), words.offsets)
        return binary_array(
            Ragged(ids.view(np.uint8), offsets * TOKEN_ID_DTYPE.itemsize)
        )


def _token_lengths(config: dict) -> np.ndarray | None:
    """Return each token's byte length, or None unless the tokenizer is plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_plain_bpe = (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(token["special"] for token in config["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    return np.bincount([*model["vocab"].values()], [*map(len, model["vocab"])]).astype(
        np.int32
    )


def _spaces_before_words(texts: Ragged) -> np.ndarray:
    """Flag each byte offset (including the end) that has a space followed by a visible character."""
    mask = np.zeros(len(texts.values) + 1, bool)
    mask[:-2] = (texts.values[:-1] == ord(" ")) & in_byte_class(
        texts.values[1:], _KNOWN_VISIBLE_BYTES
    )
    mask[texts.offsets - 1] = False
    return mask


def _find_word_boundaries(texts: Ragged) -> np.ndarray:
    """Return the offsets of text boundaries, spaces before words and punctuation after letters."""
    is_boundary = _spaces_before_words(texts)
    is_boundary[1:-1] |= in_byte_class(texts.values[:-1], _LETTERS) & in_byte_class(
        texts.values[1:], _PUNCTUATION
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
