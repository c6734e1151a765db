"""Word shingling (hashed n-grams) and exact Jaccard similarity between shingle sets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.batches import lengths_to_offsets, ranges
from tillstream.llm.words import NOT_SPACE, mix64, split_words

_ROLLING_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MAX_ENUMERATED_PAIRS = 64
_SHINGLES_PER_PRODUCT = 2048


def shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams.

    Text is lowercased and split on whitespace. A text with fewer than ``ngram_size`` words produces
    one shingle, and a text with no words produces none.
    """
    words = split_words(pc.utf8_lower(texts), NOT_SPACE)
    pad_positions = np.repeat(words.bounds[1:], ngram_size - 1)
    padded = np.insert(words.hashes()[words.occurrences], pad_positions, 0)
    hashes = np.zeros(max(len(padded) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        hashes = hashes * _ROLLING_FACTOR + padded[offset : offset + len(hashes)]
    hashes = mix64(hashes)
    starts = words.bounds[:-1] + (ngram_size - 1) * np.arange(len(texts))
    counts = np.maximum(words.counts() - ngram_size + 1, words.counts() > 0)
    return [
        _distinct(hashes[start : start + count]) for start, count in zip(starts, counts)
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


class _Postings:
    """An inverted index from shingle ID to the sets containing it, for one side of a comparison."""

    def __init__(
        self, shingle_ids: np.ndarray, set_sizes: np.ndarray, num_shingles: int
    ):
        self.sets = len(set_sizes)
        self.counts = np.bincount(shingle_ids, minlength=num_shingles)
        self._starts = lengths_to_offsets(self.counts)
        self._holders = np.repeat(np.arange(self.sets, dtype=np.int32), set_sizes)[
            np.argsort(shingle_ids)
        ]

    def holders(self, shingle_ids: np.ndarray) -> np.ndarray:
        return self._holders[
            ranges(self._starts[shingle_ids], self.counts[shingle_ids])
        ]

    def matrix(self, shingle_ids: np.ndarray) -> np.ndarray:
        incidence = np.zeros((len(shingle_ids), self.sets), np.float32)
        incidence[
            np.repeat(np.arange(len(shingle_ids)), self.counts[shingle_ids]),
            self.holders(shingle_ids),
        ] = 1
        return incidence


def _split_into_chunks(values: np.ndarray, size: int) -> list[np.ndarray]:
    return [values[start : start + size] for start in range(0, len(values), size)]


def jaccard_matrix(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return exact pairwise Jaccard similarities of the non-empty sets in ``left`` and ``right``.

    Rare shingles are counted by enumerating the few pairs that share them. Frequent shingles, of
    which near-duplicates have hundreds, are counted for all pairs at once by matrix multiplication.
    """
    left_sizes, right_sizes = (
        side.value_lengths().to_numpy() for side in (left, right)
    )
    distinct, shingle_ids = np.unique(
        np.concatenate([side.flatten().to_numpy() for side in (left, right)]),
        return_inverse=True,
    )
    left_postings = _Postings(
        shingle_ids[: left_sizes.sum()], left_sizes, len(distinct)
    )
    right_postings = _Postings(
        shingle_ids[left_sizes.sum() :], right_sizes, len(distinct)
    )
    pair_counts = left_postings.counts * right_postings.counts
    intersections = np.zeros((len(left), len(right)))
    for rare_ids in _split_into_chunks(
        np.flatnonzero((pair_counts > 0) & (pair_counts <= _MAX_ENUMERATED_PAIRS)),
        2**14,
    ):
        repeated_ids = np.repeat(rare_ids, left_postings.counts[rare_ids])
        rows = np.repeat(
            left_postings.holders(rare_ids), right_postings.counts[repeated_ids]
        )
        np.add.at(
            intersections.ravel(),
            rows * len(right) + right_postings.holders(repeated_ids),
            1.0,
        )
    for frequent_ids in _split_into_chunks(
        np.flatnonzero(pair_counts > _MAX_ENUMERATED_PAIRS), _SHINGLES_PER_PRODUCT
    ):
        intersections += left_postings.matrix(frequent_ids).T @ right_postings.matrix(
            frequent_ids
        )
    return intersections / (left_sizes[:, None] + right_sizes - intersections)
