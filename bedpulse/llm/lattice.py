"""Subword segmentation lattice and the forward-backward algorithm over its paths."""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from bedpulse.llm.arrays import Ragged, concat_ranges


class PieceTrie:
    """Byte trie that finds all piece occurrences in a batch of words, one level at a time."""

    def __init__(self, pieces: list[bytes]):
        prefixes = dict.fromkeys(
            piece[:end] for piece in pieces for end in range(len(piece) + 1)
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] if prefix else -1 for prefix in nodes]
        )
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def occurrences(self, words: Ragged) -> np.ndarray:
        """Return all matches as an array with three rows: start byte offset, length and piece id."""
        word_end = np.repeat(words.offsets[1:], words.sizes)
        start = np.arange(len(words.values))
        node = np.zeros_like(start)
        length = 0
        matches = [np.empty((3, 0), np.int32)]
        while len(start):
            node = self._steps.get_indexer(node << 8 | words.values[start + length])
            start = start[node > 0]
            node = node[node > 0]
            length = length + 1
            candidates = np.array(
                [start, np.full_like(start, length), self._piece_at[node]], np.int32
            )
            matches.append(candidates[:, candidates[2] >= 0])
            has_next_byte = start + length < word_end[start]
            start = start[has_next_byte]
            node = node[has_next_byte]
        return np.concatenate(matches, axis=1)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with initial and current natural-log probabilities; the last entry is end-of-text."""

    trie: PieceTrie
    given_scores: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(
        cls, scores: dict[bytes, float], end_probability: float = 0.001
    ) -> "Vocabulary":
        """Normalize scores, adding missing bytes at the lowest score so any text can be segmented."""
        min_score = min(scores.values())
        piece_scores = {bytes([byte]): min_score for byte in range(256)} | scores
        log_probs = np.array(list(piece_scores.values()))
        log_probs += np.log1p(-end_probability) - np.logaddexp.reduce(log_probs)
        log_probs = np.append(log_probs, np.log(end_probability))
        return cls(PieceTrie(list(piece_scores)), log_probs, log_probs)

    @classmethod
    def from_sentencepiece(cls, path: Path | str) -> "Vocabulary":
        """Load a SentencePiece model's pieces and scores, replacing its word marker with a space.

        Unigram scores are log probabilities. BPE scores are negative ranks, which are converted to
        probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
        if (scores == scores.round()).all():
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = [
            model.id_to_piece(piece_id).replace("▁", " ").encode()
            for piece_id in piece_ids
        ]
        return cls.of(dict(zip(pieces, scores.tolist())))


class Lattice:
    """Graph with a node before each byte and after each word, and an edge per piece occurrence."""

    def __init__(self, vocabulary: Vocabulary, words: Ragged):
        starts, lengths, piece_ids = vocabulary.trie.occurrences(words)
        depths = concat_ranges(0, words.sizes)[starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        self._word = words.owners()[starts[order]]
        self._from = starts[order] + self._word
        self._to = self._from + lengths[order]
        self._piece = piece_ids[order]
        self._scores = vocabulary.scores[self._piece]
        self._pieces = len(vocabulary.scores)

        # Group edges into layers by their start offset within the word.
        ends = np.cumsum(np.bincount(depths)).tolist()
        self._layers = [slice(*bounds) for bounds in zip([0, *ends], ends)]
        self._firsts = words.offsets[:-1] + np.arange(len(words))
        self._lasts = words.offsets[1:] + np.arange(len(words))
        self._nodes = len(words.values) + len(words)

    def log_probabilities(self) -> np.ndarray:
        """Return each word's log probability, marginalized over all its segmentations."""
        return self._forward()[self._lasts]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count, weighting every segmentation by its posterior."""
        forward = self._forward()
        backward = self._path_sums(
            self._lasts, self._to, self._from, self._layers[::-1]
        )
        edge_log_probs = forward[self._from] + self._scores + backward[self._to]
        posterior = np.exp(edge_log_probs - forward[self._lasts][self._word])
        return np.bincount(
            self._piece, posterior * word_counts[self._word], self._pieces
        )

    def _forward(self) -> np.ndarray:
        return self._path_sums(self._firsts, self._from, self._to, self._layers)

    def _path_sums(
        self,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        layers: list[slice],
    ) -> np.ndarray:
        log_sums = np.full(self._nodes, -np.inf)
        log_sums[start_nodes] = 0
        for layer in layers:
            np.logaddexp.at(
                log_sums, targets[layer], log_sums[sources[layer]] + self._scores[layer]
            )
        return log_sums
