"""Check the corpus queries against their reference SQL, run in DuckDB."""

import math

import duckdb
import pyarrow.parquet as pq
import pytest

from fundloom.llm import queries, sql
from fundloom.sources.tables import table_path
from tests.llm.support import generate_words
from tests.support import assert_same_rows, create_df

SQL_REFERENCE_CASES = [
    (queries.near_duplicates, "documents", sql.NEAR_DUPLICATES),
    (queries.archived_pages, "pages", sql.ARCHIVED_PAGES),
    (queries.exact_neighbours, "embeddings", sql.EXACT_NEIGHBOURS),
]


@pytest.fixture(scope="module")
def awkward_corpus(spark, tmp_path_factory) -> str:
    """Write a corpus of edge cases for each rule and return its directory. All texts and URLs are synthetic."""
    words = [f"w{i}" for i in range(104)]
    # The second text has exactly 85% of the first's shingles; the third is linked only transitively, via the second.
    texts = [" ".join(words[:count]) for count in (104, 89, 80, 60)]
    texts += [" ".join(generate_words("apart", count)) for count in (104, 88)]
    texts += ["Two\vWORDS", " two  words\n", "É", "é", "two words", "", " ", None]
    htmls = ["é" * 500] * 3 + ["x" * 999] * 2 + ["", None]
    urls = ["https://example.org/a b?é=[1]", None, "", *["https://example.org/"] * 4]
    vectors = [
        [0.5, -0.01],
        [0.5, -0.01],
        [0.0, 0.0],
        [1.0, math.nan],
        [None, 1.0],
        [math.inf, 1.0],
        None,
    ] * 9
    tables = {
        "documents": ("doc_id long, text string", list(enumerate(texts))),
        "pages": (
            "page_id long, url string, html string",
            list(zip(range(len(urls)), urls, htmls, strict=True)),
        ),
        "embeddings": ("vec_id long, embedding array<float>", list(enumerate(vectors))),
    }
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    for name, (schema, rows) in tables.items():
        duplicate_row = rows[0]
        null_id_row = (None, *rows[0][1:])
        pq.write_table(
            create_df(spark, schema, [*rows, duplicate_row, null_id_row]).toArrow(),
            table_path(corpus_dir, name),
        )
    return corpus_dir


@pytest.mark.parametrize("corpus", ["sample_books", "awkward_corpus"])
@pytest.mark.parametrize(
    ("query", "table", "statement"),
    SQL_REFERENCE_CASES,
    ids=[query.__name__ for query, *_ in SQL_REFERENCE_CASES],
)
def test_query_matches_reference_sql(spark, request, corpus, query, table, statement):
    corpus_dir = request.getfixturevalue(corpus)
    actual_df = query(spark, corpus_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(corpus_dir, table)).create_view(table)
        expected = connection.sql(statement)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df.collect(), expected.fetchall())
