from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from fundloom.llm.pieces import read_model
from fundloom.session import materialize
from tests.llm.support import DOCUMENT_SCHEMA, apply_random_edits, generate_words
from tests.support import create_df, collect_values

CONFLICTING_COLUMNS = ["position", "removed", "score", "size", "count", "file"]
SCHEMA = ", ".join(
    [DOCUMENT_SCHEMA, *(f"{name} string" for name in CONFLICTING_COLUMNS)]
)
PASSAGE = generate_words("passage", 60)


def corpus() -> list[tuple]:
    texts = {
        doc_id: (generate_words(doc_id, 200, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb", "cc"] * 4)
    }
    texts |= {
        20: (texts[0][0], "aa"),
        21: (apply_random_edits(texts[1][0], 1, 2), "bb"),
        22: (generate_words(22, 100) + PASSAGE, "aa"),
        23: (PASSAGE + generate_words(23, 100), None),
        24: (generate_words(24, 50_000), "aa"),
        25: (["12", "%%"], "aa"),
        26: ([], "aa"),
        27: ("совсем другой язык без единого примера".split(), None),
    }
    rows = [
        (doc_id, " ".join(words), lang, [None, "x", "y"][doc_id % 3])
        for doc_id, (words, lang) in texts.items()
    ]
    rows += [rows[2], (28, None, "aa", "x")]
    return [
        (*row, row[1] and len(row[1]) or None, *CONFLICTING_COLUMNS) for row in rows
    ]


@pytest.fixture(scope="module")
def results(spark) -> dict[str, list]:
    """Run the pipeline and return each stage's rows in output order, keyed by stage name."""
    documents_df = create_df(spark, SCHEMA, corpus())
    rows_by_stage = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        output_df = stage(spark, documents_df, "unused")
        rows_by_stage[name], documents_df = output_df.collect(), materialize(output_df)
    return rows_by_stage


def test_language_filter_drops_unknown_languages(results):
    assert sorted(row.doc_id for row in results["language_id"]) == [
        0,
        1,
        2,
        *range(2, 12),
        *range(20, 25),
    ]


def test_near_dedup_keeps_one_document_per_group(results):
    assert sorted(row.doc_id for row in results["near_dedup"]) == [
        *range(12),
        22,
        23,
        24,
    ]


def test_suffix_array_dedup_keeps_only_first_occurrence_of_passage(results):
    (changed_row,) = set(results["suffix_array_dedup"]) - set(results["near_dedup"])
    assert (changed_row.doc_id, changed_row.text, changed_row.n_chars) == (
        23,
        " ".join(generate_words(23, 100)),
        len(changed_row.text),
    )
    assert len(results["suffix_array_dedup"]) == len(results["near_dedup"])


def test_source_mixing_upsamples_small_sources_and_preserves_columns(results):
    row_counts = Counter(results["source_mixing"])
    assert row_counts.keys() <= set(results["suffix_array_dedup"])
    assert {count for row, count in row_counts.items() if row.source is not None} == {3}
    assert {row[5:] for row in row_counts} == {tuple(CONFLICTING_COLUMNS)}


def test_encoding_preserves_mix_order(results):
    processor = SentencePieceProcessor(model_proto=read_model())
    encoded_rows = sorted(results["sentencepiece_encoding"])
    expected = [
        (sequence_no, row.doc_id, row.text)
        for sequence_no, row in enumerate(results["source_mixing"])
    ]
    assert [
        (row.sequence_no, row.doc_id, processor.decode(row.token_ids))
        for row in encoded_rows
    ] == expected


def test_language_filter_without_labels_keeps_texts_containing_letters(spark):
    documents_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [{"doc_id": 1, "text": "é"}, {"doc_id": 2, "text": "42"}, {"doc_id": 3}],
    )
    assert collect_values(
        corpus_pipeline.keep_known_languages(spark, documents_df, "unused"), "doc_id"
    ) == [1]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_df(spark, DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
