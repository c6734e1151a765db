"""Aggregation, salting and connected components for heavily skewed groups."""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from tillstream.llm.batches import prepare_workers
from tillstream.llm.corpus import stored
from tillstream.llm.words import mix64
from tillstream.session import materialize

BATCHES_PER_BLOCK = 32


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. ``df`` is scanned twice.

    A window function would sort an entire group in one task. Instead, aggregates are partially
    computed before the shuffle and materialized, leaving a plain join whose skewed partitions
    adaptive query execution can split.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return df.join(materialize(df.groupBy(*keys).agg(*agg_exprs)), list(keys))


def with_salted_slices(
    df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    target_size: int,
    weight: Column | int = 1,
) -> DataFrame:
    """Salt each group into slices with a total weight of up to roughly ``target_size``.

    Adds ``slices`` (the group's slice count) and ``slice`` (the row's slice index).
    """
    with_counts = with_group_aggregates(
        df, keys, slices=ceil(F.sum(lit(weight)) / target_size)
    )
    return with_counts.withColumn("slice", pmod(xxhash64(salt_col), "slices"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, drop self-loops and write the result to Parquet.

    A checkpoint would retain the plan's size estimate, which each join multiplies.
    """
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return stored(normalized.filter("a < b").distinct(), "edges")


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node in its component, given edges ``src``-``dst``."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src, dst = src[roots_differ], dst[roots_differ]
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _choose_parents(edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each node a parent from the nodes reachable within any single block of edges.

    The first two iterations pick the smallest id, which contracts star graphs immediately. Later
    iterations order nodes by hash to shorten long chains.
    """
    batches_per_block = BATCHES_PER_BLOCK

    def find_local_parents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while block := list(islice(batches, batches_per_block)):
            endpoints = np.concatenate(
                [batch[col].to_numpy() for col in "ab" for batch in block]
            )
            keys = (
                endpoints
                if iteration < 2
                else mix64(endpoints.view(np.uint64) + iteration).view(np.int64)
            )
            sort_keys, first_idx, inverse = np.unique(
                keys, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_idx]
            roots = local_connected_components(*np.split(inverse, 2), len(sort_keys))
            yield pa.record_batch(
                {"node": nodes, "parent": nodes[roots], "order": sort_keys[roots]}
            )

    candidates = edges.mapInArrow(
        find_local_parents, "node bigint, parent bigint, order bigint"
    )
    return materialize(
        candidates.groupBy("node").agg(min_by("parent", "order").alias("parent"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``a``-``b`` with ``component``, its smallest reachable id.

    The graph is contracted until no edges remain (Bögeholz et al., "In-database connected
    component analysis", 2020), which takes a logarithmic number of iterations on a shrinking graph.
    Duplicate edges are allowed; self-loops are ignored.
    """
    prepare_workers(edges.sparkSession)
    edges = _deduplicate_edges(edges)
    parent_maps: list[DataFrame] = []
    while not edges.isEmpty():
        parent_maps.append(_choose_parents(edges, len(parent_maps)))
        for col in "ab":
            joined = edges.withColumnRenamed(col, "node").join(parent_maps[-1], "node")
            edges = joined.drop("node").withColumnRenamed("parent", col)
        edges = _deduplicate_edges(edges)
    if not parent_maps:
        return edges.toDF("node", "component")
    roots = parent_maps.pop()
    for parents in reversed(parent_maps):
        resolved = parents.join(roots.toDF("parent", "root"), "parent", "left")
        roots = resolved.select("node", coalesce("root", "parent").alias("parent"))
    components = with_group_aggregates(
        materialize(roots), ["parent"], component=F.min("node")
    )
    return components.drop("parent")
