"""Subword segmentation lattices and the forward-backward algorithm over them.

A word of n characters has n + 1 nodes, and each matching vocabulary piece is an edge between two of
them. Traversal is vectorized across the words in a batch, one character per step.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

_CHARACTER_BITS = 21
_NO_PIECE = -1


class PieceTrie:
    """A vocabulary trie with vectorized state transitions.

    The ``unknown`` piece id is the fallback for any single character not in the vocabulary.
    """

    def __init__(self, pieces: Sequence[str]):
        transitions: dict[int, int] = {}
        piece_by_state = {}
        for piece_id, piece in enumerate(pieces):
            state = 0
            for char in piece:
                state = transitions.setdefault(
                    state << _CHARACTER_BITS | ord(char), len(transitions) + 1
                )
            piece_by_state[state] = piece_id
        self.unknown = len(pieces)
        self._moves = pd.Index(list(transitions), dtype=np.int64)
        self.piece_at = np.full(len(transitions) + 1, _NO_PIECE, np.int32)
        self.piece_at[list(piece_by_state)] = list(piece_by_state.values())

    def advance(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return the next states. State 0, the root, also indicates a missing transition."""
        return self._moves.get_indexer(states << _CHARACTER_BITS | code_points) + 1


class LatticeStep(NamedTuple):
    """Edges ending at the same character position. ``ends[word]`` is each edge's end node."""

    ends: np.ndarray
    word: np.ndarray
    start: np.ndarray
    piece: np.ndarray


class Lattice:
    """Segmentation lattice for words given as code points and offsets, sorted longest first."""

    def __init__(self, trie: PieceTrie, code_points: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        self.first = offsets[:-1] + np.arange(len(lengths))
        self.last = self.first + lengths
        self.nodes = len(code_points) + len(lengths)
        self.steps: list[LatticeStep] = []
        word = start = state = np.zeros(0, np.int64)
        for position in range(lengths.max(initial=0)):
            num_active = np.count_nonzero(lengths > position)
            prefix_matches = np.flatnonzero((state > 0) & (word < num_active))
            word = np.concatenate([np.arange(num_active), word[prefix_matches]])
            start = np.concatenate(
                [self.first[:num_active] + position, start[prefix_matches]]
            )
            state = np.concatenate(
                [np.zeros(num_active, np.int64), state[prefix_matches]]
            )
            state = trie.advance(
                state, code_points[offsets[:num_active] + position][word]
            )
            piece = trie.piece_at[state]
            piece[:num_active][piece[:num_active] == _NO_PIECE] = trie.unknown
            edges = np.flatnonzero(piece != _NO_PIECE)
            ends = self.first[:num_active] + position + 1
            self.steps.append(
                LatticeStep(ends, word[edges], start[edges], piece[edges])
            )

    def _forward(self, edge_weight: Callable[[LatticeStep], np.ndarray]) -> np.ndarray:
        """Return each node's forward log probability, marginalized over all paths to it."""
        log_alpha = np.zeros(self.nodes)
        for step in self.steps:
            log_scale = log_alpha[step.ends - 1]
            scaled_probs = np.exp(
                log_alpha[step.start] + edge_weight(step) - log_scale[step.word]
            )
            log_alpha[step.ends] = log_scale + np.log(
                np.bincount(step.word, scaled_probs)
            )
        return log_alpha

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood under one unigram model, over all segmentations."""
        return self._forward(lambda step: log_probabilities[step.piece])[self.last]

    def expected_counts(
        self,
        log_probabilities: np.ndarray,
        model_ids: np.ndarray,
        occurrences: np.ndarray,
    ) -> np.ndarray:
        """Compute expected piece counts over all segmentations, weighted by word ``occurrences``.

        ``log_probabilities`` and the result have one row per model; ``model_ids`` holds the model
        index for each word.
        """

        def get_flat_indices(step: LatticeStep) -> np.ndarray:
            return model_ids[step.word] * log_probabilities.shape[1] + step.piece

        weights = log_probabilities.ravel()
        log_alpha = self._forward(lambda step: weights[get_flat_indices(step)])
        node_counts = np.zeros(self.nodes)
        node_counts[self.last] = occurrences
        piece_counts = np.zeros(len(weights))
        for step in reversed(self.steps):
            end = step.ends[step.word]
            indices = get_flat_indices(step)
            edge_counts = node_counts[end] * np.exp(
                log_alpha[step.start] + weights[indices] - log_alpha[end]
            )
            node_counts[step.start] += edge_counts
            np.add.at(piece_counts, indices, edge_counts)
        return piece_counts.reshape(log_probabilities.shape)
