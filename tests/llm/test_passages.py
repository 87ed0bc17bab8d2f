import random

import pytest

from fundloom.llm import queries
from fundloom.llm.passages import RepeatConfig, remove_passages, repeated_passages
from fundloom.session import settings
from tests.llm.support import (
    brute_force_duplicate_passages,
    generate_words,
    create_texts_df,
    words_of,
)
from tests.support import CLUSTER_LIKE_CONF, create_df, collect_rows


@pytest.mark.parametrize(
    ("repeats", "block"),
    [(RepeatConfig(10, 3), 10_000), (RepeatConfig(10, 3), 7), (RepeatConfig(9, 8), 50)],
)
def test_repeated_passages_match_brute_force_regardless_of_suffix_array_partitioning(
    spark, repeats, block
):
    # With a two-word vocabulary, the best match to the left is rarely the neighbour to the right.
    rng = random.Random(1)
    texts = {
        doc_id: " ".join(rng.choices("ab", k=rng.randrange(40)))
        for doc_id in rng.sample(range(999), 60)
    }
    with settings(
        spark,
        CLUSTER_LIKE_CONF
        | {"spark.sql.execution.arrow.maxRecordsPerBatch": str(block)},
    ):
        actual = collect_rows(repeated_passages(create_texts_df(spark, texts), repeats))
    assert actual == brute_force_duplicate_passages(texts, repeats.min_words)


def test_detects_passages_of_at_least_fifty_words_at_any_offset(spark):
    at_threshold = generate_words("fifty", 50)
    below_threshold = generate_words("shorter", 49)
    long_prefix = generate_words("long", 80_000)
    texts = {
        1: generate_words(1, 10)
        + at_threshold
        + generate_words(2, 10)
        + below_threshold,
        2: below_threshold + generate_words(3, 10),
        3: long_prefix + at_threshold,
        4: at_threshold + ["and"] + at_threshold,
        5: ["la"] * 30_000,
        6: [word.upper() for word in at_threshold],
    }
    documents_df = create_texts_df(
        spark,
        {doc_id: " ".join(words) for doc_id, words in texts.items()} | {7: None, 8: ""},
    )
    assert collect_rows(repeated_passages(documents_df)) == [
        (3, 80_000, 80_050),
        (4, 0, 50),
        (4, 51, 101),
        (5, 1, 30_000),
    ]


def test_remove_passages_preserves_remaining_text_and_other_columns(spark):
    rows = [
        (1, "é b c", 1, "x"),
        (2, " Kept\té\n b  c  also kept\né b c", 2, "y"),
        (3, "é b c\n", None, None),
        (3, "é b c\n", None, None),
        (4, None, 4, "z"),
        (None, "é b c", 5, "z"),
    ]
    documents_df = create_df(
        spark, "doc_id long, text string, start int, removed string", rows
    )
    assert collect_rows(
        remove_passages(
            documents_df, repeated_passages(documents_df, RepeatConfig(3, 1))
        )
    ) == [
        (None, "é b c", 5, []),
        (1, "é b c", 1, []),
        (2, " Kept\talso kept\n", 2, [(1, 4), (6, 9)]),
        (3, "", None, [(0, 3)]),
        (4, None, 4, []),
    ]


def test_empty_input_returns_empty_result(spark):
    documents_df = create_texts_df(spark, {})
    assert remove_passages(documents_df, repeated_passages(documents_df)).isEmpty()


def test_passage_removal_query_matches_brute_force(spark, sample_books):
    texts = dict(
        queries.read_corpus_table(spark, sample_books, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.passage_removal(spark, sample_books).collect()
    assert sorted(
        (row.doc_id, *span) for row in rows for span in row.removed
    ) == brute_force_duplicate_passages(texts, 50)
    assert len(rows) == len(texts)
    for row in rows:
        assert len(words_of(row.text)) + row.removed_words == len(
            words_of(texts[row.doc_id])
        )
        assert row.has_repeats == (row.text != texts[row.doc_id])
