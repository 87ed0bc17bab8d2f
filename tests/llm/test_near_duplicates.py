import pytest

from fundloom.llm import near_duplicates, queries
from fundloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    apply_random_edits,
    brute_force_duplicate_groups,
    generate_words,
    create_texts_df,
)
from tests.support import create_df, collect_rows


def make_near_duplicate_corpus() -> dict[int, str]:
    """Build edited copies with and without their original, a chain of overlapping texts, and texts sharing a passage."""
    texts = [generate_words("original", 120)]
    texts += [
        apply_random_edits(generate_words("original", 120), seed, seed % 7)
        for seed in range(60)
    ]
    texts += [
        apply_random_edits(generate_words("lost original", 90), seed, 1 + seed % 4)
        for seed in range(100, 150)
    ]
    texts += [
        generate_words("drift", 400)[start : start + 100] for start in range(0, 120, 6)
    ]
    texts += [
        generate_words("passage", 80) + generate_words(seed, seed % 25)
        for seed in range(50)
    ]
    texts += [generate_words(("alone", seed), 60) for seed in range(20)]
    return {i * 7919 % 1009: " ".join(words) for i, words in enumerate(texts)}


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(85),
        SimilarityConfig(80, short_list=2),
        SimilarityConfig(85, short_list=999),
    ],
)
def test_groups_match_brute_force(spark, similarity):
    texts = make_near_duplicate_corpus()
    groups_df = near_duplicate_groups(create_texts_df(spark, texts), similarity)
    assert collect_rows(groups_df) == brute_force_duplicate_groups(
        texts, similarity.percent
    )


def test_applies_exact_threshold_and_handles_edge_case_texts(spark):
    words = generate_words("threshold", 104)
    long_text_words = generate_words("long", 60_000)
    texts = {
        **{1: " ".join(words), 2: " ".join(words[:89]), 3: " ".join(words[16:])},
        **{
            4: None,
            5: None,
            6: "",
            7: " \n",
            8: "Two WORDS",
            9: "two\twords ",
            10: "two words more",
        },
        **{11: "É", 12: "é", 13: "la " * 500, 14: "la la la la la"},
        **{
            15: " ".join(long_text_words),
            16: " ".join(long_text_words[3000:]),
            17: " ".join(
                long_text_words[:40_000] + generate_words("other end", 20_000)
            ),
        },
    }
    groups = collect_rows(
        near_duplicate_groups(create_texts_df(spark, texts), SimilarityConfig(85))
    )
    assert groups == brute_force_duplicate_groups(texts, 85)
    assert groups[:3] == [(1, 100, 1, True), (2, 85, 1, False), (3, 84, 3, True)]
    assert [doc_id for doc_id, *_, is_kept in groups if not is_kept] == [2, 9, 14, 16]


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    texts = [
        apply_random_edits(generate_words("crowd", 150), seed, seed % 6)
        for seed in range(900)
    ]
    texts += [
        generate_words("common passage", 100) + generate_words(seed, 30)
        for seed in range(900)
    ]
    pair_counts = []
    original_links = near_duplicates._links

    def links_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    groups_df = near_duplicate_groups(
        create_texts_df(spark, dict(enumerate(map(" ".join, texts))))
    )
    assert sum(pair_counts) < 10 * len(texts)
    assert groups_df.filter("doc_id >= 900 AND kept").count() == 900
    assert groups_df.filter("component_id = 0").count() > 800


def test_drop_near_duplicates_keeps_full_rows_once_despite_column_name_collisions(
    spark,
):
    rows = [
        ("x", 1, "a b", 7),
        ("x", 1, "a b", 7),
        ("y", 2, "A b", 8),
        ("z", None, "a b", 9),
        (None, 3, None, None),
    ]
    documents_df = create_df(
        spark, "kept string, doc_id long, text string, node int", rows
    )
    assert collect_rows(drop_near_duplicates(documents_df)) == [
        rows[4],
        rows[0],
        rows[3],
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_texts_df(spark, {})).isEmpty()


def test_minimum_sketch_overlap_respects_false_negative_rate():
    assert SimilarityConfig(50, sketch_size=4, miss_chance=1 / 16).least_overlap() == 1
    assert SimilarityConfig(50, sketch_size=4, miss_chance=0.05).least_overlap() == 0
    assert SimilarityConfig(100).least_overlap() == 64


def test_near_duplicates_query_matches_brute_force(spark, data_folder):
    corpus_dir = str(data_folder / "sf0.001")
    texts = dict(
        queries.read_corpus_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_rows(
        queries.near_duplicates(spark, corpus_dir)
    ) == brute_force_duplicate_groups(texts, 85)
