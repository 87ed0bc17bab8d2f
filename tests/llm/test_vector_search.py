import math

import numpy as np
import pytest

from fundloom.llm import queries, vectors
from fundloom.llm.kmeans_tree import fit_kmeans_tree
from fundloom.llm.neighbours import (
    build_index,
    calibrate_leaf_visits,
    find_nearest_neighbours,
)
from fundloom.llm.top_k import exact_top_k
from tests.llm.support import brute_force_top_k
from tests.support import create_df, collect_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, shard string"
INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan]),
    (903, [-math.inf, 1.0]),
    (None, [9.0, 9.0]),
]


def table(spark, rows):
    return create_df(spark, EMBEDDING_SCHEMA, [(*row, "clash") for row in rows])


def make_edge_case_vectors() -> dict[int, list[float]]:
    """Build vectors with few distinct values to force ties. A third are identical, and some differ in dimension."""
    matrix = np.random.default_rng(3).integers(-3, 4, (240, 6)).astype(float)
    matrix[::3] = 3.0
    return dict(enumerate(matrix.tolist())) | {
        240: [2.0],
        241: [1.0] * 8,
        250: [-1.0] * 6,
    }


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize(("parts", "shard_rows"), [(1, 1000), (2, 40), (9, 4)])
def test_exact_top_k_matches_brute_force(spark, monkeypatch, parts, shard_rows):
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", 10)
    embeddings = make_edge_case_vectors() | {260: [0.0, 0.0], 270: []}
    corpus_df = table(
        spark,
        [*embeddings.items(), *INVALID_VECTORS, (1, embeddings[1]), (280, [1e300])],
    )
    neighbours_df = exact_top_k(
        corpus_df,
        corpus_df.filter("vec_id % 10 = 0"),
        5,
        parts=parts,
        shard_rows=shard_rows,
    )
    assert collect_rows(neighbours_df) == brute_force_top_k(
        embeddings, list(range(0, 280, 10)), 5
    )


def test_quantization_rounds_down_and_large_scores_stay_exact(spark):
    corpus_df = table(
        spark, [(0, [2.0**24, -0.001]), (1, [2.0**24, 0.02]), (2, [2.0**24, -0.02])]
    )
    neighbours_df = exact_top_k(corpus_df, corpus_df.filter("vec_id = 0"), 20, scale=64)
    assert collect_rows(neighbours_df) == [(0, 1, 2, 2**60 + 2), (0, 2, 1, 2**60 - 1)]


def test_best_bins_first_visits_each_leaf_once_starting_with_query_cluster():
    rng = np.random.default_rng(1)
    sample = np.repeat(np.eye(8), 30, axis=0) + rng.normal(0, 0.02, (240, 8))
    tree = fit_kmeans_tree(sample, branching=3, leaf_size=10, seed=0)
    visit_order = list(tree.best_bins_first(np.eye(8)[2]))
    assert sorted(visit_order) == list(range(tree.leaf_count))
    assert visit_order[0] in tree.leaves_of(sample[60:90])


def test_visiting_all_leaves_is_exact_and_skewed_leaf_is_split_across_shards(spark):
    embeddings = make_edge_case_vectors()
    corpus_df = table(
        spark,
        [
            *embeddings.items(),
            *INVALID_VECTORS,
            (1, embeddings[1]),
            (260, [0.0, 0.0]),
            (270, []),
        ],
    )
    index = build_index(corpus_df, leaf_size=8, shard_rows=16)
    queries_df = corpus_df.filter("vec_id % 10 = 0")
    assert (
        max(count for _, count in index.entries.groupBy("shard").count().collect())
        <= 32
    )
    neighbours_df = find_nearest_neighbours(
        index, queries_df, 5, index.layout.tree.leaf_count
    )
    assert collect_rows(neighbours_df) == brute_force_top_k(
        embeddings, list(range(0, 260, 10)), 5
    )
    # However low `visits` is, each query returns k neighbours, or all candidates if there are fewer than k.
    assert find_nearest_neighbours(index, queries_df, 500, visits=1).count() == 26 * (
        len(embeddings) - 1
    )


def test_clustered_vectors_with_varying_norms_reach_target_recall_in_few_leaf_visits(
    spark,
):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(40, 16))[rng.integers(40, size=3000)] + rng.normal(
        0, 0.2, (3000, 16)
    )
    embeddings = dict(enumerate((matrix * rng.uniform(0.5, 2, (3000, 1))).tolist()))
    corpus_df = table(spark, embeddings.items())
    index = build_index(corpus_df, sample_size=2000, branching=8)
    visits, measured_recall = calibrate_leaf_visits(
        index, corpus_df.filter("vec_id % 30 = 1"), 10
    )
    neighbours = collect_rows(
        find_nearest_neighbours(index, corpus_df.filter("vec_id % 30 = 0"), 10, visits)
    )
    assert (
        index.entries.count() == 3000
        and measured_recall >= 0.95
        and visits < index.layout.tree.leaf_count / 5
    )
    assert (
        recall(neighbours, brute_force_top_k(embeddings, list(range(0, 3000, 30)), 10))
        >= 0.9
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = table(spark, [])
    single_vector_df = table(spark, [(1, [1.0])])
    index = build_index(empty_df)
    assert find_nearest_neighbours(
        index, single_vector_df, 3, calibrate_leaf_visits(index, empty_df, 3).visits
    ).isEmpty()
    assert (
        exact_top_k(empty_df, single_vector_df, 3).isEmpty()
        and exact_top_k(single_vector_df, empty_df, 3).isEmpty()
    )


def test_exact_and_approximate_queries_against_brute_force(spark, sample_books):
    embeddings = dict(
        queries.read_corpus_table(spark, sample_books, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    query_ids = [vec_id for vec_id in embeddings if vec_id % 20 == 0]
    quantized = {
        vec_id: [math.floor(64 * value) for value in vector]
        for vec_id, vector in embeddings.items()
    }
    assert collect_rows(
        queries.exact_neighbours(spark, sample_books)
    ) == brute_force_top_k(quantized, query_ids, 20)

    neighbours = collect_rows(
        queries.approximate_neighbours(spark, sample_books),
        "query_id",
        "rank",
        "vec_id",
        "score",
    )
    full_ranking = brute_force_top_k(embeddings, query_ids, len(embeddings))
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in full_ranking}
    assert len(neighbours) == 20 * len(query_ids) and all(
        score == scores[query_id, vec_id] for query_id, _, vec_id, score in neighbours
    )
    assert recall(neighbours, [row for row in full_ranking if row[1] <= 20]) >= 0.9
