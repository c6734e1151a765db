"""Approximate nearest neighbour search by inner product, using sharded robust-pruned graphs.

Vectors are partitioned by id into shards of bounded size, so dense regions of the space don't cause
task skew. Vectors in a shard have the same dimension and norms within a factor of two. An extra
coordinate equalises their norms, which reduces maximum inner product search to minimum distance.

Queries are sent to every shard in blocks. Each shard returns its top candidates with exact scores,
and these are merged into the global top k.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    desc,
    isnotnull,
    lit,
    log2,
    sqrt,
)

from tillstream.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    prepare_workers,
    ranges,
)
from tillstream.llm.corpus import read_corpus, stored
from tillstream.llm.groups import with_salted_slices
from tillstream.llm.proximity_graph import NO_NODE, GraphSettings, ProximityGraph
from tillstream.operators.ranking import top_k
from tillstream.session import materialize

QUERIES_PER_TASK = 2**14
_QUERIES_PER_BATCH = 128
_SHARD_KEYS = ["dimensions", "norm_band", "slice"]
_NODE_SCHEMA = (
    "dimensions int, norm_band int, slice bigint, node bigint, vec_ids array<bigint>, "
    "vector array<double>, edges array<int>, is_entry boolean"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep vectors with an id and a positive, finite norm; this excludes null or NaN components."""
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    return (
        vectors.select(
            col("vec_id").cast("bigint"),
            col("embedding").cast("array<double>").alias("vector"),
        )
        .filter(isnotnull("vec_id") & (norm > 0) & (norm < float("inf")))
        .withColumn("dimensions", array_size("vector"))
        .withColumn("norm_band", F.round(log2(norm)).try_cast("int"))
    )


def _spread(df: DataFrame, keys: list[str], num_groups: int) -> GroupedData:
    """Group with roughly one task per group; Spark would otherwise coalesce the small partitions."""
    return df.repartition(4 * num_groups + 1, *keys).groupBy(*keys)


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return from_list_array(lists)[0].reshape(len(lists), -1)


def _rows(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _embed_on_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    sq_norms = np.square(vectors).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)]) / np.sqrt(
        sq_norms.max()
    )


def _build_shard(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    """Build a graph with one node per distinct vector, listing all its ids in ascending order."""
    vectors, inverse_idx = np.unique(
        _to_matrix(shard["vector"]), axis=0, return_inverse=True
    )
    order = np.random.default_rng(0).permutation(len(vectors))
    node_id_pairs = np.unique(
        [np.argsort(order)[inverse_idx], shard["vec_id"].to_numpy()], axis=1
    )
    graph = ProximityGraph.build(_embed_on_unit_sphere(vectors[order]), settings)
    nodes = np.arange(len(order))
    return pa.table(
        {
            **{key: pa.repeat(shard[key][0], len(nodes)) for key in _SHARD_KEYS},
            "node": nodes,
            "vec_ids": to_list_array(
                node_id_pairs[1], lengths_to_offsets(np.bincount(node_id_pairs[0]))
            ),
            "vector": _rows(vectors[order]),
            "edges": _rows(graph.edges),
            "is_entry": np.isin(nodes, graph.entry_points()),
        }
    )


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, beam_width: int
) -> pa.Table:
    """Return the top ``k`` nodes from each query's beam search, with up to ``k`` ids per node."""
    shard = shard.sort_by("node")
    vectors = _to_matrix(shard["vector"])
    graph = ProximityGraph(_embed_on_unit_sphere(vectors), _to_matrix(shard["edges"]))
    entry_nodes = np.flatnonzero(shard["is_entry"])
    vec_ids, id_offsets = from_list_array(shard["vec_ids"])
    query_ids, unique_idx = np.unique(queries["query_id"].to_numpy(), return_index=True)
    query_vectors = _to_matrix(queries["query"])[unique_idx]
    results = []
    for start in range(0, len(query_vectors), _QUERIES_PER_BATCH):
        batch = query_vectors[start : start + _QUERIES_PER_BATCH]
        unit_queries = np.pad(
            batch / np.linalg.norm(batch, axis=1)[:, None], [(0, 0), (0, 1)]
        )
        nodes = graph.search(unit_queries, entry_nodes, beam_width)
        scores = np.stack(
            [
                (vectors[candidates] * query).sum(axis=1)
                for candidates, query in zip(nodes, batch)
            ]
        )
        top_idx = np.lexsort(
            [vec_ids[id_offsets[:-1]][nodes], -scores, nodes == NO_NODE]
        )[:, :k]
        nodes, scores = (
            np.take_along_axis(values, top_idx, 1).ravel() for values in (nodes, scores)
        )
        id_counts = np.where(
            nodes == NO_NODE, 0, np.diff(id_offsets)[nodes].clip(max=k)
        )
        result_query_ids = (
            query_ids[start : start + len(batch)].repeat(k).repeat(id_counts)
        )
        columns = [
            result_query_ids,
            vec_ids[ranges(id_offsets[nodes], id_counts)],
            scores.repeat(id_counts),
        ]
        results.append(pa.record_batch(columns, schema=_RESULT_SCHEMA))
    return pa.Table.from_batches(results, _RESULT_SCHEMA)


@dataclass(frozen=True)
class VectorIndex:
    """A vector index stored as a table of graph nodes. Write ``nodes`` to Parquet to reuse it."""

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_size: int = 2**14,
        settings: GraphSettings = GraphSettings(),
    ) -> VectorIndex:
        """Index each row's ``embedding`` by its ``vec_id``.

        Skips rows with a null id and vectors that are null, empty or zero, or contain a null or
        non-finite component. Duplicate rows are indexed once.
        """
        prepare_workers(vectors.sparkSession)
        salted = with_salted_slices(
            _filter_valid_vectors(vectors), _SHARD_KEYS[:-1], "vec_id", shard_size
        )
        shards = _spread(
            salted, _SHARD_KEYS, salted.select(*_SHARD_KEYS).distinct().count()
        )
        nodes = shards.applyInArrow(
            lambda shard: _build_shard(shard, settings), _NODE_SCHEMA
        )
        return cls(stored(nodes, "vector-index"))

    def search(
        self, queries: DataFrame, k: int = 20, beam_width: int = 128
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

        Queries use the same schema and validation rules as the indexed rows. Results exclude the
        query's own id and vectors of a different dimension. The score is the exact inner product in
        double precision, with ties broken by the smaller id. A larger ``beam_width`` improves
        recall but is slower.
        """
        prepare_workers(queries.sparkSession)
        blocks = with_salted_slices(
            _filter_valid_vectors(queries), ["dimensions"], "vec_id", QUERIES_PER_TASK
        )
        renames = {"slice": "block", "vec_id": "query_id", "vector": "query"}
        blocks = blocks.select("dimensions", *renames).withColumnsRenamed(renames)
        shards = self.nodes.select(*_SHARD_KEYS).distinct()
        block_keys = blocks.select("dimensions", "block").distinct()
        tasks = materialize(block_keys.join(shards, "dimensions"))
        keys = [*_SHARD_KEYS, "block"]
        num_tasks = tasks.count()
        candidates = (
            _spread(self.nodes.join(tasks, _SHARD_KEYS), keys, num_tasks)
            .cogroup(
                _spread(blocks.join(tasks, ["dimensions", "block"]), keys, num_tasks)
            )
            .applyInArrow(
                lambda shard, query_block: _search_shard(
                    shard, query_block, k + 1, max(beam_width, k + 1)
                ),
                "query_id bigint, vec_id bigint, score double",
            )
            .filter("query_id != vec_id")
        )
        nearest = top_k(candidates, [desc("score"), "vec_id"], k, within=["query_id"])
        return nearest.select(
            "query_id", col("position").alias("rank"), "vec_id", "score"
        )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose id is a multiple of 20."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)
