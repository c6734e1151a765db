"""Tests for graph-based nearest neighbour search against brute-force scoring."""

import numpy as np
import pytest

from tests.llm.texts import sample, table, with_conflicting_columns
from tests.rows import values
from tillstream.llm.neighbours import VectorIndex, nearest_embeddings
from tillstream.llm.proximity_graph import NO_NODE, GraphSettings, ProximityGraph


def recall(results: list[tuple], vectors: np.ndarray, query_ids: range) -> float:
    """Validate result ranks and scores and return recall@20. Ids must be indices of ``vectors``."""
    assert [row[:2] for row in results] == [
        (n, rank) for n in query_ids for rank in range(1, 21)
    ]
    hits = 0
    for query_idx, query_id in enumerate(query_ids):
        _, _, vec_ids, scores = zip(*results[20 * query_idx : 20 * query_idx + 20])
        exact_scores = vectors.astype(float) @ vectors[query_id].astype(float)
        exact_scores[query_id] = -np.inf
        assert scores == pytest.approx(exact_scores[list(vec_ids)], rel=1e-12)
        assert list(scores) == sorted(scores, reverse=True)
        hits += len(set(vec_ids) & set(np.argsort(-exact_scores, kind="stable")[:20]))
    return hits / len(results)


def test_recall_on_sample(spark, large_dir):
    vectors = np.array(
        [row[1] for row in sample(large_dir, "embeddings", "vec_id", "embedding")]
    )
    results = values(nearest_embeddings(spark, large_dir))
    assert recall(results, vectors, range(0, len(vectors), 20)) >= 0.98


def test_recall_with_skewed_norms_dense_cluster_and_multiple_shards_and_blocks(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4500, 32)) * rng.lognormal(sigma=0.5, size=(4500, 1))
    vectors[::3] = 2 * vectors[0] + 0.05 * rng.normal(size=(1500, 32))
    vectors[1] *= 1e6
    vectors = vectors.astype(np.float32)
    embeddings_df = table(spark, "embeddings", enumerate(vectors))
    monkeypatch.setattr("tillstream.llm.neighbours.QUERIES_PER_TASK", 50)
    index = VectorIndex.build(embeddings_df, shard_size=1200)
    assert index.nodes.count() == len(vectors)
    results = values(index.search(embeddings_df.filter("vec_id % 50 = 0")))
    assert recall(results, vectors, range(0, len(vectors), 50)) >= 0.95


def test_strict_pruning_keeps_few_edges_and_relaxed_pruning_keeps_long_edges():
    angles = np.random.default_rng(4).permutation(200) / 200 * 2 * np.pi
    circle = np.column_stack([np.cos(angles), np.sin(angles)])
    strict, relaxed = (
        ProximityGraph.build(circle, GraphSettings(alpha=a)) for a in (1, 2)
    )
    assert (
        (strict.edges[-1] != NO_NODE).sum() == 2 < (relaxed.edges[-1] != NO_NODE).sum()
    )
    assert list(relaxed.search(circle, np.array([0]), 4)[:, 0]) == list(range(200))


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (9, [2, 1]),
        (3, [2, 1]),
        (5, [2, -1]),
        (4, [-1, 0]),
        (6, [1, 1, 1]),
    ]
    invalid_rows = enumerate(
        [None, [], [0, 0], [1, None], [1, np.nan], [np.inf, 1]], start=10
    )
    embeddings_df = table(
        spark, "embeddings", [*valid_rows, *valid_rows, *invalid_rows, (None, [9, 9])]
    )
    embeddings_df = with_conflicting_columns(
        embeddings_df, "vector slice score rank query_id"
    )
    index = VectorIndex.build(embeddings_df)
    results = values(
        index.search(embeddings_df.filter("vec_id = 0 OR vec_id = 6 OR vec_id >= 10"))
    )
    assert results == [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, 9, 2.0), (0, 4, 4, -1.0)]
    assert values(index.search(embeddings_df.limit(0))) == []


def test_duplicate_vectors_share_one_node_and_return_smallest_ids(spark):
    embeddings_df = table(spark, "embeddings", [(n, [0.5, 0.5]) for n in range(1000)])
    index = VectorIndex.build(embeddings_df)
    assert index.nodes.count() == 1
    assert values(index.search(embeddings_df.filter("vec_id = 1"), k=3), "vec_id") == [
        (0,),
        (2,),
        (3,),
    ]


def test_empty_index_returns_no_results(spark):
    index = VectorIndex.build(table(spark, "embeddings", []))
    assert values(index.search(table(spark, "embeddings", [(0, [1])]))) == []
