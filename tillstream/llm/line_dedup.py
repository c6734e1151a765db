"""Cross-document line deduplication using a sharded minimal perfect hash index.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys are hashed to 128
bits, so individual lines are never shuffled. Each index shard maps its distinct hashes to slots in
three arrays: a 64-bit fingerprint, the number of documents containing the line, and the largest of
their ids. This takes about 20 bytes per line, regardless of line length. Lines that occur in only
one document are not indexed, since a fingerprint mismatch already identifies them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    pmod,
    sha2,
)

from tillstream.llm.batches import (
    annotate,
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    prepare_workers,
    sum_segments,
)
from tillstream.llm.corpus import read_corpus, sanitize_text
from tillstream.llm.groups import with_salted_slices
from tillstream.llm.perfect_hash import PerfectHash
from tillstream.operators.lookups import fits_broadcast
from tillstream.session import materialize

LINES_PER_SHARD = 2**19
PROBES_PER_TASK = 2**21
_ASCII_SPACE = " \t\n\x0b\x0c\r"
_PROBE_SCHEMA = "doc_id bigint, line_no bigint, hash bigint, fingerprint bigint"
_SHARD_SCHEMA = (
    "shard bigint, level_words array<bigint>, bits binary, "
    "fingerprints binary, counts binary, owners binary"
)
_RESULT_SCHEMA = "text string, n_lines bigint, n_dropped bigint"


class _LineBatch:
    """The flattened lines of a batch of texts, with per-document offsets."""

    def __init__(self, texts: pa.Array):
        split = pc.split_pattern(texts, "\n")
        self.lines = split.flatten()
        self.bounds = lengths_to_offsets(split.value_lengths().to_numpy())

    def probes(self, doc_ids: pa.Array, min_length: int) -> dict[str, np.ndarray]:
        """Hash the lines whose key has at least ``min_length`` code points.

        Returns the ``_PROBE_SCHEMA`` columns plus ``line``, the line's index within the batch.
        """
        keys = pc.ascii_lower(pc.ascii_trim(self.lines, _ASCII_SPACE))
        line_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        encoded = (
            keys.take(line_idx).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        digest_halves = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, encoded)), np.int64
        )
        doc_idx = np.searchsorted(self.bounds, line_idx, side="right") - 1
        return {
            "doc_id": doc_ids.to_numpy()[doc_idx],
            "line_no": line_idx - self.bounds[doc_idx],
            "hash": digest_halves[0::2],
            "fingerprint": digest_halves[1::2],
            "line": line_idx,
        }

    def without(self, drop_idx: np.ndarray) -> list[pa.Array | np.ndarray]:
        """Return the ``_RESULT_SCHEMA`` columns after removing the lines at ``drop_idx``."""
        keep_mask = np.ones(len(self.lines), bool)
        keep_mask[drop_idx] = False
        kept_lines = to_list_array(
            self.lines.filter(keep_mask), lengths_to_offsets(keep_mask)[self.bounds]
        )
        texts = pc.binary_join(kept_lines, pa.scalar("\n", self.lines.type))
        return [texts, np.diff(self.bounds), sum_segments(~keep_mask, self.bounds)]


def _keys(hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    return np.column_stack([hashes, fingerprints]).view(np.uint64)


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _keys(lines["hash"].to_numpy(), lines["fingerprint"].to_numpy())
    perfect_hash = PerfectHash.build(keys)
    by_slot = lines.take(np.argsort(perfect_hash.slots(keys)))
    shard = {
        "shard": lines["shard"][0].as_py(),
        "level_words": perfect_hash.level_words,
        "bits": perfect_hash.bits.tobytes(),
        "fingerprints": by_slot["fingerprint"].to_numpy().tobytes(),
        "counts": by_slot["documents"]
        .to_numpy()
        .clip(max=2**32 - 1)
        .astype(np.uint32)
        .tobytes(),
        "owners": by_slot["owner"].to_numpy().tobytes(),
    }
    return pa.Table.from_pylist([shard])


class _Shard:
    """One index shard, deserialized from its row for lookups."""

    def __init__(self, row: Mapping):
        self._function = PerfectHash(
            row["level_words"], np.frombuffer(row["bits"], "<u8")
        )
        self._fingerprints = np.frombuffer(row["fingerprints"], np.int64)
        self._counts = np.frombuffer(row["counts"], np.uint32)
        self._owners = np.frombuffer(row["owners"], np.int64)

    def drops(self, probes: Mapping[str, np.ndarray], min_documents: int) -> np.ndarray:
        """Return a mask of lines found in ``min_documents`` or more and owned by another document."""
        slots = self._function.slots(_keys(probes["hash"], probes["fingerprint"]))
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == probes["fingerprint"])
        is_common = self._counts[slots] >= min_documents
        return is_indexed & is_common & (self._owners[slots] != probes["doc_id"])


def _non_null_doc_id() -> Column:
    return coalesce(col("doc_id").cast("bigint"), lit(-(2**63)))


def _id_and_text() -> list[Column]:
    return [_non_null_doc_id().alias("doc_id"), sanitize_text().alias("text")]


def _build_probes(docs: DataFrame, min_length: int) -> DataFrame:
    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes = _LineBatch(batch["text"]).probes(batch["doc_id"], min_length)
            yield pa.record_batch(probes).drop_columns("line")

    prepare_workers(docs.sparkSession)
    return docs.select(*_id_and_text()).mapInArrow(hash_lines, _PROBE_SCHEMA)


@dataclass(frozen=True)
class LineIndex:
    """Index of line keys with at least ``min_length`` code points found in multiple documents."""

    shards: DataFrame
    shard_count: int
    min_length: int

    @classmethod
    def build(cls, docs: DataFrame, min_length: int = 20) -> LineIndex:
        """Index each key's document frequency. Rows sharing a ``doc_id`` count as one document."""
        shared_lines = materialize(
            _build_probes(docs, min_length)
            .groupBy("hash", "fingerprint")
            .agg(
                count_distinct("doc_id").alias("documents"),
                F.max("doc_id").alias("owner"),
            )
            .filter("documents > 1")
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        shard_count = max(parallelism, -(-shared_lines.count() // LINES_PER_SHARD))
        by_shard = shared_lines.withColumn(
            "shard", pmod("hash", lit(shard_count))
        ).groupBy("shard")
        return cls(
            materialize(by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA)),
            shard_count,
            min_length,
        )

    def drop_common_lines(self, docs: DataFrame, min_documents: int = 3) -> DataFrame:
        """Remove common lines from ``text``; add ``n_lines`` (original count) and ``n_dropped``.

        Lines whose key occurs in at least ``min_documents`` documents are removed from all of them
        except the one with the largest ``doc_id``. Texts are split on line feeds and never
        truncated. A null or empty text counts as one empty line and is returned empty, and
        duplicate rows produce identical output. Rows with a null id are treated as a single
        document with the lowest possible id.

        If the index fits the broadcast limit, it is broadcast to avoid a shuffle. Otherwise the
        probes are shuffled by shard. Both strategies produce the same result.
        """
        if min_documents < 2:
            raise ValueError("a line is common only if at least 2 documents hold it")
        if fits_broadcast(self.shards):
            return self._probe_in_place(docs, min_documents)
        return self._probe_at_shards(docs, min_documents)

    def _probe_in_place(self, docs: DataFrame, min_documents: int) -> DataFrame:
        shards_by_id = {row.shard: _Shard(row) for row in self.shards.collect()}
        broadcast_shards = docs.sparkSession.sparkContext.broadcast(shards_by_id)
        shard_count = self.shard_count
        min_length = self.min_length

        def remove_lines(
            doc_ids: pa.Array, texts: pa.Array
        ) -> list[pa.Array | np.ndarray]:
            lines = _LineBatch(texts)
            probes = lines.probes(doc_ids, min_length)
            shard_ids = probes["hash"] % shard_count
            drop_mask = np.zeros(len(shard_ids), bool)
            for shard_id in broadcast_shards.value.keys() & set(shard_ids.tolist()):
                probe_idx = np.flatnonzero(shard_ids == shard_id)
                shard_probes = {
                    name: column[probe_idx] for name, column in probes.items()
                }
                drop_mask[probe_idx] = broadcast_shards.value[shard_id].drops(
                    shard_probes, min_documents
                )
            return lines.without(probes["line"][drop_mask])

        return annotate(docs, remove_lines, _RESULT_SCHEMA, *_id_and_text())

    def _probe_at_shards(self, docs: DataFrame, min_documents: int) -> DataFrame:
        def find_lines_to_drop(probes: pa.Table, shard: pa.Table) -> pa.Table:
            line_refs = probes.select(["doc_id", "line_no"])
            if not shard.num_rows:
                return line_refs.slice(0, 0)
            columns = {name: probes[name].to_numpy() for name in probes.column_names}
            return line_refs.filter(
                _Shard(shard.to_pylist()[0]).drops(columns, min_documents)
            )

        def remove_lines(
            texts: pa.Array, lines_to_drop: pa.Array
        ) -> list[pa.Array | np.ndarray]:
            lines = _LineBatch(texts)
            line_nos, offsets = from_list_array(lines_to_drop)
            return lines.without(
                np.repeat(lines.bounds[:-1], np.diff(offsets)) + line_nos
            )

        shard_id = pmod("hash", lit(self.shard_count))
        probes = materialize(
            _build_probes(docs, self.min_length).withColumn("shard", shard_id)
        )
        # Salt to handle skew from very common lines; each slice gets its own copy of the shard.
        salted_probes = with_salted_slices(probes, ["shard"], "doc_id", PROBES_PER_TASK)
        tasks = materialize(
            salted_probes.select("shard", "slice").distinct().toDF("home", "part")
        )
        replicated_shards = tasks.join(
            self.shards.withColumnRenamed("shard", "home"), "home"
        )
        drops_by_doc = (
            salted_probes.groupBy("shard", "slice")
            .cogroup(replicated_shards.groupBy("home", "part"))
            .applyInArrow(find_lines_to_drop, "doc_id bigint, line_no bigint")
            .groupBy(col("doc_id").alias("n_lines"))
            .agg(collect_set("line_no").alias("n_dropped"))
        )
        # The join key and line numbers are aliased to the output columns that will overwrite them.
        joined = docs.drop(*drops_by_doc.columns).join(
            drops_by_doc, _non_null_doc_id() == col("n_lines"), "left"
        )
        return annotate(
            joined, remove_lines, _RESULT_SCHEMA, sanitize_text(), "n_dropped"
        )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, boilerplate line count and SHA-256 of the cleaned text."""
    docs = read_corpus(spark, data_dir, "documents")
    cleaned = LineIndex.build(docs).drop_common_lines(docs)
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)
