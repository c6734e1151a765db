"""Self-join a corpus on the Jaccard similarity of word n-grams.

1. Documents with identical shingle sets are exact duplicates, represented by the smallest id.
2. The LSH forest clusters those representatives into candidate groups.
3. Large groups are split into subgroups connected by rare shingles (prefix filtering).
4. Exact pairwise similarities are computed within each group, in tiles of bounded size.
5. Each tile emits a link count and one class edge per document rather than every pair, so the
   output stays small even when a third of the corpus is nearly identical.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tillstream.llm.batches import annotate, to_list_array, lengths_to_offsets
from tillstream.llm.corpus import read_corpus, stored, sanitize_text
from tillstream.llm.groups import (
    connected_components,
    local_connected_components,
    with_group_aggregates,
    with_salted_slices,
)
from tillstream.llm.lsh_forest import LshForest
from tillstream.llm.shingles import jaccard_matrix, shingle_sets
from tillstream.operators.lookups import broadcast_if_small, materialize_lookup
from tillstream.session import materialize

SHINGLES_PER_SLICE = 2**20
TEXTS_PER_SLICE = 2**10


def _group_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each non-blank document to its ``representative`` and group size, ``copies``."""
    digests = sketches.select("doc_id", "digest").dropna()
    aggregates = {"representative": F.min("doc_id"), "copies": count_distinct("doc_id")}
    return (
        with_group_aggregates(digests, ["digest"], **aggregates)
        .drop("digest")
        .distinct()
    )


def _with_shingles(
    candidates: DataFrame, docs: DataFrame, shingle_size: int
) -> DataFrame:
    def shingle_batch(texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(texts, shingle_size)
        return [
            to_list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets(list(map(len, sets))),
            )
        ]

    candidate_docs = docs.join(broadcast_if_small(candidates), "doc_id")
    return annotate(
        candidate_docs, shingle_batch, "shingles array<bigint>", "text"
    ).drop("text")


def _slice_weight() -> Column:
    """Return a document's weight for slice sizing, measured in shingles."""
    return greatest(array_size("shingles"), lit(SHINGLES_PER_SLICE // TEXTS_PER_SLICE))


def _rare_shingle_edges(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return edges ``a``-``b`` connecting a group's similar documents, with few false positives.

    Uses prefix filtering. With a group's shingles sorted rarest first, the first shingle shared by
    two similar documents precedes all their other shared shingles. In both, it therefore starts a
    suffix covering at least a ``threshold`` fraction of the document. For every such shingle, the
    document is linked to the smallest ``doc_id`` containing it.
    """
    size = array_size("shingles").alias("size")
    shingle = explode("shingles").alias("shingle")
    doc_shingles = candidates.select("group", "doc_id", size, shingle).select(
        "doc_id", "size", xxhash64("group", "shingle").alias("key")
    )
    shared_shingles = materialize(
        doc_shingles.groupBy("key")
        .agg(
            count("*").alias("holders"),
            F.min("doc_id").alias("b"),
            F.max("doc_id").alias("z"),
        )
        .filter("b != z")
        .drop("z")
    )
    frequency_window = Window.partitionBy("a", "size").orderBy(desc("holders"), "b")
    return (
        doc_shingles.join(broadcast_if_small(shared_shingles), "key")
        .groupBy(F.col("doc_id").alias("a"), "size", "holders", "b")
        .count()
        .withColumn("tail", F.sum("count").over(frequency_window))
        .filter(F.col("tail") / F.col("size") >= threshold)
        .select("a", "b")
    )


def split_large_groups(candidates: DataFrame, threshold: float) -> DataFrame:
    """Split each ``group`` larger than one slice without separating similar documents.

    A passage quoted by many unrelated documents puts them all in one group, which would require an
    all-pairs comparison. The split is exact and runs in time linear in the number of ``shingles``.
    """
    weights = candidates.groupBy("group").agg(F.sum(_slice_weight()).alias("weight"))
    large_groups = materialize_lookup(
        weights.filter(F.col("weight") > SHINGLES_PER_SLICE).select("group")
    )
    large_group_docs = candidates.join(large_groups, "group", "left_semi")
    subgroups = connected_components(
        _rare_shingle_edges(large_group_docs, threshold)
    ).toDF("doc_id", "group")
    regrouped = large_group_docs.drop("group").join(
        materialize_lookup(subgroups), "doc_id"
    )
    return candidates.join(large_groups, "group", "left_anti").unionByName(regrouped)


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare all document pairs between two slices of a group, or within a single slice."""
    ids, first_idx = np.unique(tile["doc_id"].to_numpy(), return_index=True)
    tile = tile.take(first_idx)
    left, right = (
        np.flatnonzero(pc.equal(tile["slice"], tile[col])) for col in ("low", "high")
    )
    shingles = tile["shingles"].combine_chunks()
    copies = tile["copies"].to_numpy()
    similarity = jaccard_matrix(shingles.take(left), shingles.take(right))
    if tile["low"][0] == tile["high"][0]:
        similarity = np.triu(similarity, 1)
    rows, columns = np.nonzero(similarity >= threshold)
    num_links = np.zeros(len(ids), np.int64)
    max_jaccard = np.zeros(len(ids))
    for src, dst in ((left[rows], right[columns]), (right[columns], left[rows])):
        np.add.at(num_links, src, copies[dst])
        np.maximum.at(max_jaccard, src, similarity[rows, columns])
    roots = ids[local_connected_components(left[rows], right[columns], len(ids))]
    return pa.table(
        {"a": ids, "b": roots, "links": num_links, "best": max_jaccard}
    ).filter(num_links > 0)


def _verify_candidates(candidates: DataFrame, threshold: float) -> DataFrame:
    """Per tile, return each linked document ``a`` with ``links``, ``best`` and local root ``b``."""
    schema = "a bigint, b bigint, links bigint, best double"
    return (
        with_salted_slices(
            candidates, ["group"], "doc_id", SHINGLES_PER_SLICE, _slice_weight()
        )
        .withColumn("other", explode(sequence(lit(0), F.col("slices") - 1)))
        .withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
        .groupBy("group", "low", "high")
        .applyInArrow(lambda tile: _verify_tile(tile, threshold), schema)
    )


def similarity_classes(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id``, ``n_links`` and ``best_jaccard``.

    Two documents are linked if the Jaccard similarity of their full shingle sets is at least the
    forest's threshold. A class is a connected component, identified by its smallest id. ``n_links``
    counts the other directly linked documents, including exact duplicates, and ``best_jaccard`` is
    their highest similarity, or null. Every link is verified exactly. Pairs at the threshold are
    found with the target recall, and more similar pairs with higher recall.

    A null, empty or blank text forms a singleton class. Duplicate rows count as one document. All
    rows with a null id also count as one document, which has no links and a null class.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    sketches = stored(forest.sketch(docs), "sketches")
    members = materialize(_group_exact_duplicates(sketches))
    duplicate_ids = members.filter("doc_id != representative").select("doc_id")
    distinct_sketches = sketches.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )

    neighbours = forest.neighbours(
        distinct_sketches, forest.prefix_length(distinct_sketches)
    )
    groups = connected_components(neighbours).toDF("doc_id", "group")
    candidates = materialize(groups.join(members.drop("representative"), "doc_id"))
    shingled = materialize(_with_shingles(candidates, docs, forest.shingle_words))
    regrouped = split_large_groups(shingled, forest.threshold)
    verified = materialize(_verify_candidates(regrouped, forest.threshold))

    link_stats = materialize(
        verified.groupBy(F.col("a").alias("representative"))
        .agg(F.sum("links").alias("links"), F.max("best").alias("best"))
        .join(
            connected_components(verified).toDF("representative", "smallest"),
            "representative",
        )
    )
    return (
        sketches.select("doc_id")
        .distinct()
        .join(members.join(link_stats, "representative", "left"), "doc_id", "left")
        .select(
            "doc_id",
            coalesce("smallest", "representative", "doc_id").alias("class_id"),
            (zeroifnull(F.col("copies") - 1) + zeroifnull("links")).alias("n_links"),
            when(F.col("copies") > 1, 1.0)
            .otherwise(F.col("best"))
            .alias("best_jaccard"),
        )
    )


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Keep rows with the smallest ``doc_id`` in each similarity class, preserving all columns."""
    duplicate_ids = (
        similarity_classes(docs, forest).filter("doc_id != class_id").select("doc_id")
    )
    return docs.join(
        broadcast_if_small(materialize(duplicate_ids)), "doc_id", "left_anti"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and links, using 5-word shingles and a 0.8 Jaccard threshold."""
    return similarity_classes(read_corpus(spark, data_dir, "documents"))
