"""A MinHash LSH forest (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Each tree labels a set with several MinHash values, and two sets with Jaccard similarity s share the
first d values with probability s ** d. A tree is a prefix trie stored as sorted labels, so the sets
under any node are contiguous. The band width is not fixed in advance: the required prefix starts
as the full label and is shortened until recall reaches the target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, explode, lit, substring

from tillstream.llm.batches import annotate
from tillstream.llm.corpus import sanitize_text
from tillstream.llm.groups import with_group_aggregates
from tillstream.llm.shingles import shingle_sets
from tillstream.llm.words import mix64
from tillstream.session import materialize

_BYTES_PER_LEVEL = 2
_HASHES_PER_STEP = 2**16
_SKETCH_SCHEMA = pa.schema(
    {"digest": pa.binary(), "labels": pa.binary(), "reach": pa.int32()}
)


@dataclass(frozen=True)
class LshForest:
    """An LSH forest configured by shingle size, Jaccard similarity threshold and target recall."""

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.99995
    trees: int = 32
    depth: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.predicted_recall(1) < self.target_recall:
            raise ValueError(
                f"{self.trees} trees can't give that recall at {self.threshold}"
            )

    def predicted_recall(self, prefix_len: int) -> float:
        """Return the probability that a pair at the threshold shares a prefix in at least one tree."""
        return 1 - (1 - self.threshold**prefix_len) ** self.trees

    @cached_property
    def _seeds(self) -> np.ndarray:
        return mix64(np.arange(1, self.trees * self.depth + 1, dtype=np.uint64))

    def _sketch(self, shingles: np.ndarray) -> dict:
        if not len(shingles):
            return {}
        # Shingles are already hashed, so multiplying by an odd number is a good permutation.
        multipliers = self._seeds.astype(np.uint32)[:, None] | 1
        hashes = shingles.astype(np.uint32)
        chunk_size = max(1, _HASHES_PER_STEP // len(hashes))
        chunks = (
            multipliers[start : start + chunk_size]
            for start in range(0, len(multipliers), chunk_size)
        )
        min_idx = np.concatenate([(chunk * hashes).argmin(axis=1) for chunk in chunks])
        # A subset of this size just meets the threshold. Its MinHash matches whenever it contains
        # the minimum shingle.
        matches = (min_idx < math.ceil(self.threshold * len(hashes))).reshape(
            self.trees, self.depth
        )
        return {
            "digest": xxhash.xxh3_128_digest(shingles),
            "labels": mix64(shingles[min_idx] + self._seeds)
            .astype(np.uint16)
            .tobytes(),
            "reach": int(matches.cumprod(axis=1).any(axis=0).sum()),
        }

    def sketch(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its shingle set ``digest``, MinHash ``labels`` and ``reach``.

        ``reach`` is the length of the longest prefix, in any tree, that the text shares with a
        subset of its shingles at the similarity threshold. All three are null for texts without
        words.
        """

        def sketch_batch(texts: pa.Array) -> list[pa.Array]:
            sketches = [
                self._sketch(shingles)
                for shingles in shingle_sets(texts, self.shingle_words)
            ]
            return pa.RecordBatch.from_pylist(sketches, _SKETCH_SCHEMA).columns

        schema = "digest binary, labels binary, reach int"
        return annotate(docs, sketch_batch, schema, sanitize_text()).select(
            "doc_id", *_SKETCH_SCHEMA.names
        )

    def prefix_length(self, sketches: DataFrame) -> int:
        """Return the longest prefix length whose predicted and empirical recall meet the target.

        Falls back to 1 if no longer prefix qualifies.
        """
        counts_by_reach = dict(
            sketches.dropna(subset="reach").groupBy("reach").count().collect()
        )
        required_count = self.target_recall * sum(counts_by_reach.values())
        recalled_count = 0
        for prefix_len in range(self.depth, 1, -1):
            recalled_count += counts_by_reach.get(prefix_len, 0)
            if (
                recalled_count >= required_count
                and self.predicted_recall(prefix_len) >= self.target_recall
            ):
                return prefix_len
        return 1

    def _sorted_tries(self, sketches: DataFrame) -> DataFrame:
        """Globally sort the leaves of all trees. Range partitioning splits large nodes across tasks."""
        label_size = self.depth * _BYTES_PER_LEVEL
        labels = [
            concat(
                lit(tree.to_bytes(2)),
                substring("labels", tree * label_size + 1, label_size),
            )
            for tree in range(self.trees)
        ]
        leaves = sketches.select(explode(array(*labels)).alias("label"), "doc_id")
        sort_keys = ["label", "doc_id"]
        return (
            leaves.dropna()
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )

    def neighbours(self, sketches: DataFrame, prefix_len: int) -> DataFrame:
        """Return edges ``a``-``b`` connecting the documents under each node at depth ``prefix_len``.

        Only adjacent leaves are linked, so a node with n documents yields O(n) edges, not O(n^2).
        """

        def link_adjacent_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                node = pc.binary_slice(
                    batch["label"], 0, 2 + prefix_len * _BYTES_PER_LEVEL
                )
                ids = batch["doc_id"]
                is_same_node = pc.equal(node[:-1], node[1:])
                a = ids[:-1].filter(is_same_node)
                b = ids[1:].filter(is_same_node)
                yield pa.record_batch(
                    {"a": a, "b": b, "open_node": pa.nulls(len(a), node.type)}
                )
                leaves = pa.record_batch({"a": ids, "b": ids, "open_node": node})
                yield leaves.take([0, len(ids) - 1])

        schema = "a bigint, b bigint, open_node binary"
        batch_edges = materialize(
            self._sorted_tries(sketches).mapInArrow(link_adjacent_leaves, schema)
        )
        # The first and last nodes of a batch may span batch boundaries.
        boundary_leaves = batch_edges.filter("open_node IS NOT NULL").drop("b")
        cross_batch_edges = with_group_aggregates(
            boundary_leaves, ["open_node"], b=F.min("a")
        )
        return (
            batch_edges.unionByName(cross_batch_edges).select("a", "b").filter("a != b")
        )
