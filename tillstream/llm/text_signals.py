"""Language-agnostic signals that distinguish prose from menus, spam and degenerate repetition."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.batches import lengths_to_offsets, from_binary_array, sum_segments
from tillstream.llm.words import NOT_SPACE, class_table, mix64, split_words

_CHARACTER_SHARES = {
    "letters": r"\p{L}",
    "capitals": r"\p{Lu}",
    "digits": r"\p{N}",
    "punctuation": r"\p{P}",
    "symbols": r"\p{S}",
}
_SENTENCE_END_PATTERN = "[.!?。！？]"
_RECENT_WORD_WINDOW = 64
SIGNALS = [
    *_CHARACTER_SHARES,
    "word_length",
    "letterless_words",
    "sentence_ends",
    "stuttered_words",
    "recent_words",
    "repeated_triples",
    "repeated_lines",
]


def _repeat_distances(items: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return each item's distance to its previous occurrence in the same text, or 0 if none."""
    order = np.sort(items.astype(np.int64) << 32 | np.arange(len(items))) & 0xFFFFFFFF
    current, previous = order[1:], order[:-1]
    is_repeat = (items[current] == items[previous]) & (
        text_indices[current] == text_indices[previous]
    )
    distances = np.zeros(len(items), np.int64)
    distances[current] = (current - previous) * is_repeat
    return distances


def _repeated_line_ratio(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    line_ids = lines.flatten().dictionary_encode().indices.to_numpy()
    is_repeat = _repeat_distances(line_ids, lines.value_parent_indices().to_numpy()) > 0
    repeated_lengths = pc.utf8_length(lines.flatten()).to_numpy() * is_repeat
    repeated_chars = sum_segments(
        repeated_lengths, lengths_to_offsets(lines.value_lengths().to_numpy())
    )
    return repeated_chars / np.maximum(pc.utf8_length(texts).to_numpy(), 1)


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Return one row of ``SIGNALS`` per full text. All are ratios except log mean word length."""
    words = split_words(texts, NOT_SPACE)
    code_points, offsets = from_binary_array(words.distinct, np.uint32)
    char_counts = np.maximum(words.totals(np.diff(offsets)), 1)
    word_counts = np.maximum(words.counts(), 1)
    class_counts = {
        name: sum_segments(class_table(pattern)[code_points], offsets)
        for name, pattern in _CHARACTER_SHARES.items()
    }
    text_indices = words.text_numbers()
    distances = _repeat_distances(words.occurrences, text_indices)
    word_ids = words.occurrences.astype(np.uint64)
    trigram_hashes = np.zeros(len(word_ids), np.uint64)
    trigram_hashes[2:] = mix64(
        mix64(mix64(word_ids[2:] + 1) + word_ids[1:-1]) + word_ids[:-2]
    )
    trigram_ends = np.flatnonzero(
        np.arange(len(word_ids)) >= words.bounds[text_indices] + 2
    )
    sorted_keys = np.sort(
        text_indices[trigram_ends].astype(np.uint64) << 40
        | trigram_hashes[trigram_ends] >> 24
    )
    repeat_text_indices = (
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 40
    ).astype(np.int64)
    signals = {
        name: words.totals(counts) / char_counts
        for name, counts in class_counts.items()
    } | {
        "word_length": np.log(char_counts / word_counts),
        "letterless_words": words.totals(class_counts["letters"] == 0) / word_counts,
        "sentence_ends": words.totals(
            class_table(_SENTENCE_END_PATTERN)[code_points[offsets[1:] - 1]]
        )
        / word_counts,
        "stuttered_words": sum_segments(distances == 1, words.bounds) / word_counts,
        "recent_words": sum_segments(
            (distances > 0) & (distances <= _RECENT_WORD_WINDOW), words.bounds
        )
        / word_counts,
        "repeated_triples": np.bincount(repeat_text_indices, minlength=len(texts))
        / word_counts,
        "repeated_lines": _repeated_line_ratio(texts),
    }
    return np.column_stack([signals[name] for name in SIGNALS])
