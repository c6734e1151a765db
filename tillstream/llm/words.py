"""Dictionary-encoded tokenization, so that each distinct word is processed once per batch."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from tillstream.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    ranges,
    sum_segments,
)

LETTERS = r"[\p{L}\p{M}]"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"
NOT_SPACE = r"\S"


@cache
def class_table(character_class: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by code point, for a regex character class."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table = np.zeros(len(code_points), bool)
    for match in regex.finditer(f"{character_class}+", decode_code_points(code_points)):
        table[match.start() : match.end()] = True
    return table


def decode_code_points(code_points: np.ndarray) -> str:
    return str(code_points.data, "utf-32-le", "surrogatepass")


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text offsets. Texts must not be null."""
    content, _ = from_binary_array(texts)
    code_points = np.frombuffer(
        str(content.data, "utf-8").encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


@dataclass(frozen=True)
class Words:
    """Text ``i`` consists of the words ``distinct[occurrences[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.LargeBinaryArray
    occurrences: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Count the words in each text."""
        return np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text containing each word occurrence."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum over each text's word occurrences, given one value per distinct word."""
        return sum_segments(word_values[self.occurrences], self.bounds)

    def spellings(self) -> list[str]:
        code_points, offsets = from_binary_array(self.distinct, np.uint32)
        joined = decode_code_points(code_points)
        offset_list = offsets.tolist()
        return [joined[start:end] for start, end in zip(offset_list, offset_list[1:])]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word that is stable across batches."""
        encoded = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )


def split_words(
    texts: pa.Array,
    word_class: str,
    standalone_class: str | None = None,
    longest: int | None = None,
) -> Words:
    """Tokenize texts into runs of ``word_class`` characters, stored as UTF-32.

    Characters that also match ``standalone_class`` become single-character words. Runs of more than
    ``longest`` characters are split into multiple words.
    """
    code_points, text_offsets = to_code_points(texts)
    in_word = class_table(word_class)[code_points]
    joinable = (
        in_word
        if standalone_class is None
        else in_word & ~class_table(standalone_class)[code_points]
    )
    continues = np.zeros(len(code_points) + 1, bool)
    continues[1:-1] = joinable[1:] & joinable[:-1]
    continues[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues[:-1])
    ends = np.flatnonzero(in_word & ~continues[1:]) + 1
    if longest:
        num_chunks = -(-(ends - starts) // longest)
        starts = np.repeat(starts, num_chunks) + longest * ranges(
            np.zeros_like(num_chunks), num_chunks
        )
        ends = np.minimum(np.repeat(ends, num_chunks), starts + longest)
    encoded = to_binary_array(
        code_points[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers using the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
