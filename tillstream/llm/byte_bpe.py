"""Byte-level BPE: encode text to token ids with character offsets, and decode to bytes and text.

The ``tokenizers`` library handles pre-tokenization and merging. It operates on characters, so each
of the 256 byte values is mapped to a printable character; decoding inverts that mapping. A token
may end in the middle of a UTF-8 character, so tokens are concatenated before decoding to text.
"""

from __future__ import annotations

from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, sha2
from tokenizers import Tokenizer, models, pre_tokenizers

from tillstream.llm.batches import (
    annotate,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    from_list_array,
)
from tillstream.llm.corpus import read_corpus, vocabulary_path, sanitize_text
from tillstream.llm.vocabularies import read_ranks

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
_CHUNK_CACHE_SIZE = 2**18
_CHUNKS_PER_CALL = 2**12
_TOKENS_SCHEMA = "token_ids array<int>, token_starts array<int>, token_ends array<int>"
_BYTES_SCHEMA = "decoded_bytes binary"

# Printable Latin-1 bytes map to themselves; the rest map to code points starting at 256.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_TO_CHARACTER = {byte: 256 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}


def _to_printable(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_TO_CHARACTER)


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Merge a token's bytes in rank order until two parts remain or no merge applies.

    A token is always produced by merging the same two parts, regardless of context.
    """
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = enumerate(map(bytes.__add__, parts, parts[1:]))
        candidates = [(ranks[pair], i) for i, pair in pairs if pair in ranks]
        if not candidates:
            break
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _split_into_chunks(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at positions that are pre-tokenizer boundaries regardless of context.

    These are before a space with visible ASCII on either side, before a newline that follows
    visible ASCII, and between an ASCII letter and a following ASCII non-letter.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    next_bytes = data[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_visible[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_split[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (next_bytes < 0x80)
    is_split[:-2] |= (data[:-1] == ord(" ")) & is_visible[1:]
    is_split[text_offsets] = True
    splits = np.flatnonzero(is_split)
    return to_binary_array(data, splits).view(pa.large_string()), np.searchsorted(
        splits, text_offsets
    )


def _decode_token_ids(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids, offsets = from_list_array(id_lists)
    unknown_id = len(token_bytes) - 1
    valid_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
        np.int32
    )
    data, token_offsets = from_binary_array(token_bytes.take(valid_ids))
    return to_binary_array(data, token_offsets[offsets]).cast(pa.binary())


class ByteBpe:
    """A byte-level BPE tokenizer with the GPT-2 split pattern and no special tokens."""

    def __init__(self, model: models.BPE):
        self.tokenizer = Tokenizer(model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._known_chunks = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    @classmethod
    def from_ranks(cls, path: str) -> ByteBpe:
        """Load a ``.tiktoken`` file. Token ids match those of the tiktoken library."""
        ranks = read_ranks(path)
        splits = (
            _find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
        )
        merges = [
            tuple(map(_to_printable, parts)) for parts in splits if len(parts) == 2
        ]
        vocabulary = {_to_printable(token): rank for token, rank in ranks.items()}
        return cls(models.BPE(vocabulary, merges, ignore_merges=True))

    @classmethod
    def from_json(cls, path: str) -> ByteBpe:
        """Load the vocabulary and merges from a byte-level ``tokenizers`` JSON file."""
        return cls(Tokenizer.from_file(path).model)

    @cached_property
    def token_bytes(self) -> pa.Array:
        """Token bytes indexed by id. Unused ids and one extra trailing entry map to U+FFFD."""
        bytes_by_id = {
            token_id: token.translate(CHARACTER_TO_BYTE).encode("latin-1")
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        ids = range(max(bytes_by_id) + 2)
        return pa.array(
            (bytes_by_id.get(i, "�".encode()) for i in ids), pa.large_binary()
        )

    def _encode_new(self, chunks: pa.Array) -> pa.ListArray:
        strings = chunks.to_numpy(zero_copy_only=False).tolist()
        ids = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(strings)]
        lengths = np.fromiter(map(len, ids), np.int64)
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(lengths)
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode each distinct chunk once and cache the most frequent ones for later batches."""
        num_cached = len(self._known_chunks)
        dict_array = pa.concat_arrays([self._known_chunks, chunks]).dictionary_encode()
        distinct = dict_array.dictionary
        indices = dict_array.indices.to_numpy()[num_cached:]
        starts = range(num_cached, len(distinct), _CHUNKS_PER_CALL)
        new_ids = [
            self._encode_new(distinct.slice(start, _CHUNKS_PER_CALL))
            for start in starts
        ]
        ids = pa.concat_arrays([self._known_ids, *new_ids])
        counts = np.bincount(indices, minlength=len(distinct))
        counts[:num_cached] += self._uses
        cacheable = np.flatnonzero(pc.binary_length(distinct).to_numpy() <= 64)
        top_indices = cacheable[
            np.argsort(counts[cacheable], kind="stable")[-_CHUNK_CACHE_SIZE:]
        ]
        self._known_chunks, self._known_ids = distinct.take(top_indices), ids.take(
            top_indices
        )
        self._uses = counts[top_indices]
        return ids.take(indices)

    def _encode_batch(self, texts: pa.Array) -> list[pa.ListArray]:
        data, text_offsets = from_binary_array(texts)
        chunks, chunk_offsets = _split_into_chunks(data, text_offsets)
        ids, id_offsets = from_list_array(self._encode_chunks(chunks))
        row_offsets = id_offsets[chunk_offsets]
        byte_offsets = lengths_to_offsets(
            np.diff(from_binary_array(self.token_bytes)[1])[ids]
        )
        cumulative_chars = np.zeros(len(data) + 1, np.int32)
        np.cumsum(data & 0xC0 != 0x80, out=cumulative_chars[1:])
        text_char_starts = np.repeat(
            cumulative_chars[text_offsets[:-1]], np.diff(row_offsets)
        )
        starts = cumulative_chars[1:][byte_offsets[:-1]] - 1 - text_char_starts
        ends = cumulative_chars[byte_offsets[1:]] - text_char_starts
        return [to_list_array(values, row_offsets) for values in (ids, starts, ends)]

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize ``text``, adding ``token_ids``, ``token_starts`` and ``token_ends``.

        Offsets are 0-based code point positions with exclusive ends. Tokens that share a character
        each span the whole character. Null or empty text yields no tokens, long text is never
        truncated, and duplicate rows are encoded identically.
        """
        tokenizer_bc = docs.sparkSession.sparkContext.broadcast(self)
        return annotate(
            docs,
            lambda text: tokenizer_bc.value._encode_batch(text),
            _TOKENS_SCHEMA,
            sanitize_text(),
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids``, adding the exact ``decoded_bytes`` and their ``decoded_text``.

        In the text, a partial character left by truncating an id list becomes U+FFFD. Null or
        unknown ids decode to U+FFFD, and a null list is treated as empty.
        """
        lookup_bc = df.sparkSession.sparkContext.broadcast(self.token_bytes)
        decoded = annotate(
            df,
            lambda ids: [_decode_token_ids(ids, lookup_bc.value)],
            _BYTES_SCHEMA,
            "token_ids",
        )
        return decoded.withColumn("decoded_text", sanitize_text("decoded_bytes"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Add the ``encode`` columns and ``decoded_bytes`` using one worker instead of two."""
        tokenizer_bc = docs.sparkSession.sparkContext.broadcast(self)

        def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
            ids, *offsets = tokenizer_bc.value._encode_batch(texts)
            return [
                ids,
                *offsets,
                _decode_token_ids(ids, tokenizer_bc.value.token_bytes),
            ]

        return annotate(
            docs,
            encode_and_decode,
            f"{_TOKENS_SCHEMA}, {_BYTES_SCHEMA}",
            sanitize_text(),
        )


def document_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its ids and decoded bytes."""
    tokenizer = ByteBpe.from_ranks(vocabulary_path(MULTILINGUAL_RANKS, tokenizer_dir))
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return tokenizer.round_trip(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        array_size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )
