import math
from collections import Counter

import pytest

from fundloom.llm import queries
from fundloom.llm.mixing import (
    arrange_in_training_order,
    plan_mix,
    build_round_robin_schedule,
)
from fundloom.session import settings
from tests.llm.support import words_of
from tests.support import CLUSTER_LIKE_CONF, create_df, collect_rows

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
SCHEDULE_SCHEMA = "source string, progress double, weight double"


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    """Allocate the total word count by weight, capping each source at 3x its size and redistributing the excess."""
    capped: dict = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in sizes.keys() - capped.keys()
        )
        newly_capped = {
            name: 3 * size
            for name, size in sizes.items()
            if name not in capped and words_per_weight * weights[name] > 3 * size
        }
        if not newly_capped:
            return {
                name: capped.get(name, words_per_weight * weights[name])
                for name in sizes
            }
        capped |= newly_capped


def test_positions_follow_inverse_cdf_of_schedule_weights(spark):
    documents_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, "ABC"[doc_id % 3], "a b") for doc_id in range(30)],
    )
    schedule_points = [
        ("A", 0.0, 0.0),
        ("A", 1.0, 2.0),
        ("B", 0.3, 1.0),
        ("C", 0.0, 4.0),
        ("C", 0.5, 0.0),
    ]
    ignored_points = [
        ("B", 0.3, 0.5),
        ("B", 2.0, 9.0),
        ("B", 0.1, -1.0),
        ("B", None, 1.0),
        ("B", 0.2, math.nan),
    ]
    plan_df = plan_mix(
        documents_df,
        create_df(spark, SCHEDULE_SCHEMA, schedule_points + ignored_points),
    )
    ordered_rows = arrange_in_training_order(documents_df, plan_df).collect()
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    quantiles = [(i + 0.5) / 10 for i in range(10)]
    expected = {
        "A": map(math.sqrt, quantiles),
        "B": quantiles,
        "C": [(1 - math.sqrt(1 - q)) / 2 for q in quantiles],
    }
    for source, positions in expected.items():
        assert [
            row.position for row in ordered_rows if row.source == source
        ] == pytest.approx(list(positions))


def test_redistributes_excess_from_capped_sources_and_handles_nulls_and_duplicates(
    spark,
):
    sizes = {"B": 10, "a": 70, "b": 0, "é": 1000, None: 400}
    rows = [
        (source, "word " * 10)
        for source, size in sizes.items()
        for _ in range(size // 10)
    ]
    rows = [
        (doc_id, *row, -1)
        for doc_id, row in enumerate([*rows, ("b", None), ("b", " ")])
    ]
    documents_df = create_df(
        spark,
        f"{DOCUMENT_SCHEMA}, size int",
        [*rows, rows[0], (None, "a", "no id", -1)],
    )
    plan_df = plan_mix(
        documents_df, build_round_robin_schedule(documents_df, queries.CURRICULUM)
    )
    targets = compute_expected_targets(sizes, {"B": 5, "a": 2, "b": 1, "é": 5, None: 2})
    assert dict(collect_rows(plan_df, "source", "target")) == pytest.approx(targets)
    assert plan_df.count() == len(rows)
    mix_rows = arrange_in_training_order(documents_df, plan_df).collect()
    assert Counter(row.source for row in mix_rows) == {
        "B": 3,
        "a": 21,
        "é": 89,
        None: 35,
    }
    assert {row.size for row in mix_rows} == {-1}


def test_counts_long_text_in_full_and_skips_unscheduled_source(spark):
    documents_df = create_df(
        spark, DOCUMENT_SCHEMA, [(1, "A", "word " * 300_000), (2, "B", "one")]
    )
    plan_df = plan_mix(
        documents_df,
        create_df(spark, SCHEDULE_SCHEMA, [("A", 0.0, 1.0)]),
        share=5,
        max_epochs=2,
    )
    assert collect_rows(plan_df, "size", "target", "positions") == [
        (1, 0.0, []),
        (300_000, 600_000.0, [0.25, 0.75]),
    ]


def test_empty_input_returns_empty_mix(spark):
    documents_df = create_df(spark, DOCUMENT_SCHEMA)
    assert arrange_in_training_order(
        documents_df,
        plan_mix(
            documents_df, build_round_robin_schedule(documents_df, queries.CURRICULUM)
        ),
    ).isEmpty()


def test_curriculum_mix_query_meets_targets_regardless_of_partitioning(
    spark, sample_books
):
    sizes = Counter()
    for document in queries.read_corpus_table(
        spark, sample_books, "documents"
    ).collect():
        sizes[document.source] += len(words_of(document.text))
    targets = compute_expected_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    )
    mix_rows = queries.curriculum_mix(spark, sample_books).collect()
    for source, target in targets.items():
        source_rows = [row for row in mix_rows if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert all(row.taken <= 3 * row.size for row in mix_rows)
    with settings(spark, CLUSTER_LIKE_CONF):
        assert queries.curriculum_mix(spark, sample_books).collect() == mix_rows
