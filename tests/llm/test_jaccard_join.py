"""Tests for the similarity join against a brute-force pairwise comparison."""

import itertools
import random

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sample,
    table,
    with_conflicting_columns,
    words,
)
from tests.rows import make_df, values
from tillstream.llm.groups import connected_components
from tillstream.llm.jaccard_join import (
    near_duplicate_classes,
    similarity_classes,
    split_large_groups,
)
from tillstream.llm.lsh_forest import LshForest
from tillstream.session import session_settings


def brute_force_similarity_classes(
    docs: list[tuple], threshold: float = 0.8, shingle_size: int = 5
) -> list[tuple]:
    shingles = {}
    for doc_id, text in docs:
        tokens = (text or "").lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingles[doc_id] = {
            tuple(tokens[start : start + shingle_size]) for start in starts
        }
    classes, similarities = {doc_id: doc_id for doc_id in shingles}, {
        doc_id: [] for doc_id in shingles
    }
    for a, b in itertools.combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and (similarity := overlap / len(shingles[a] | shingles[b])) >= threshold
        ):
            similarities[a].append(similarity)
            similarities[b].append(similarity)
            low, high = sorted((classes[a], classes[b]))
            classes = {
                doc_id: low if class_id == high else class_id
                for doc_id, class_id in classes.items()
            }
    return sorted(
        (n, classes[n], len(similarities[n]), max(similarities[n], default=None))
        for n in shingles
    )


def test_sample_classes_and_links_match_brute_force(spark, medium_dir):
    expected = brute_force_similarity_classes(
        sample(medium_dir, "documents", "doc_id", "text")
    )
    assert values(near_duplicate_classes(spark, medium_dir)) == expected


def test_tiled_join_is_exact_for_large_groups_chains_and_edge_cases(spark, monkeypatch):
    base_words = words(1, 100)
    chain_words = words(2, 400)
    edited = [
        " ".join([*base_words[:n], "edit", *base_words[n + 1 :]])
        for n in range(0, 100, 2)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    with_passage = [f"{prose(3, 60)} {prose(100 + n, 12)}" for n in range(60)]
    at_and_below_threshold = [prose(4, 44), prose(4, 54), prose(5, 43), prose(5, 54)]
    texts = [
        *edited,
        *edited[:3],
        *chain,
        *with_passage,
        *at_and_below_threshold,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += ["Two  words", "two\nWORDS", "two words more", f"{with_passage[0]} end"]
    rows = list(zip(random.Random(3).sample(range(-500, 500), len(texts)), texts))
    docs = table(spark, "documents", [*rows, *rows[:5], (None, edited[0])])
    monkeypatch.setattr("tillstream.llm.jaccard_join.TEXTS_PER_SLICE", 8)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = values(
            similarity_classes(
                with_conflicting_columns(docs, "group labels digest class_id a")
            )
        )
    assert actual == [(None, None, 0, None), *brute_force_similarity_classes(rows)]


def split_single_group(spark, shingle_sets: list[list[int]]) -> dict[int, int]:
    """Split one group of shingle sets and map each remaining ``doc_id`` to its new group."""
    rows = [(0, doc_id, shingles) for doc_id, shingles in enumerate(shingle_sets)]
    group_df = spark.createDataFrame(
        rows, "group bigint, doc_id bigint, shingles array<bigint>"
    )
    return dict(values(split_large_groups(group_df, 0.8).select("doc_id", "group")))


def test_group_split_separates_near_duplicate_pairs_sharing_only_a_passage(spark):
    passage = [*range(70)]
    shingle_sets = [
        [*passage, *range(n // 2 * 30 + 100, n // 2 * 30 + 130), -1 - n]
        for n in range(3000)
    ]
    assert split_single_group(spark, shingle_sets) == {
        n: n - n % 2 for n in range(3000)
    }


def test_group_split_keeps_similar_sets_together(spark):
    rng = random.Random(5)
    shingle_sets = []
    for _ in range(400):
        base = [
            *range(rng.randint(0, 12)),
            *rng.sample(range(20, 9000), rng.randint(5, 13)),
        ]
        shingle_sets += [
            rng.sample(base, len(base) - n_removed)
            for n_removed in (0, 1, len(base) // 5, 4)
        ]
    groups = split_single_group(spark, shingle_sets)
    pairs = itertools.combinations(enumerate(map(set, shingle_sets)), 2)
    similar_pairs = [
        (a, b) for (a, x), (b, y) in pairs if len(x & y) / len(x | y) >= 0.8
    ]
    assert len(similar_pairs) > 1000 and len(set(groups.values())) > 300
    assert all(groups[a] == groups[b] for a, b in similar_pairs)


def test_lower_threshold_uses_shorter_prefix_and_finds_boundary_pairs(spark):
    texts = [prose(seed, count) for seed in range(200) for count in (22, 42)]
    docs = documents(spark, texts)
    loose_forest = LshForest(0.5, 3)
    strict_forest = LshForest(0.9, 3)
    prefix_lengths = [
        forest.prefix_length(forest.sketch(docs))
        for forest in (loose_forest, strict_forest)
    ]
    assert prefix_lengths == [1, 8]
    assert values(
        similarity_classes(docs, loose_forest)
    ) == brute_force_similarity_classes([*enumerate(texts)], 0.5, 3)


def test_prefix_is_shortened_when_empirical_recall_is_below_theoretical(spark):
    def get_prefix_length(*reaches: int) -> int:
        return LshForest().prefix_length(make_df(spark, zip(reaches), "reach bigint"))

    assert (get_prefix_length(8, 8), get_prefix_length(8, 3)) == (5, 3)
    with pytest.raises(ValueError, match="recall"):
        LshForest(threshold=0.1)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_table_or_empty_texts_produce_no_links(spark, texts):
    classes_df = similarity_classes(documents(spark, texts))
    assert values(classes_df) == brute_force_similarity_classes([*enumerate(texts)])


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(60)]
    star = [(999, n) for n in range(100, 400)]
    edges_df = make_df(
        spark, [*chain, *star, *star, (7000, 7000)], "a bigint, b bigint"
    )
    expected = [(n, 0) for n in range(61)] + [(n, 100) for n in (*range(100, 400), 999)]
    assert values(connected_components(edges_df)) == expected


def test_connected_components_span_multiple_edge_blocks(spark, monkeypatch):
    nodes = random.Random(6).sample(range(-900, 900), 120)
    chains = [nodes[:80], nodes[80:]]
    edges = [edge for chain in chains for edge in itertools.pairwise(chain)]
    edges_df = make_df(spark, edges, "a bigint, b bigint")
    monkeypatch.setattr("tillstream.llm.groups.BATCHES_PER_BLOCK", 2)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = values(connected_components(edges_df))
    assert actual == sorted((node, min(chain)) for chain in chains for node in chain)
