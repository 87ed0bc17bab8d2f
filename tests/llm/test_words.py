import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fundloom.llm.batches import slices
from fundloom.llm.frames import deduplicate_by_key, with_file_order_index
from fundloom.llm.words import split_words, word_count
from fundloom.session import settings as session_settings
from tests.llm.support import words_of
from tests.support import create_df, collect_rows

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab\0é \t\n\x0b\xa0", max_size=40), min_size=2
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(texts, pa.string())[1:])
    expected = [word for text in texts[1:] for word in words_of(text)]
    assert words.counts().tolist() == [len(words_of(text)) for text in texts[1:]]
    hashes = words.hashes().tolist()
    assert (
        len(set(expected))
        == len(set(hashes))
        == len(set(zip(expected, hashes, strict=True)))
    )


def test_long_word_hashes_depend_on_every_byte_and_on_chunk_order():
    words = [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        "x" * 5000,
        "x" * 5001,
        "x" * 2500 + "y" + "x" * 2499,
    ]
    assert len(set(split_words(pa.array(words)).hashes().tolist())) == len(words)


def test_slices_do_not_split_texts():
    texts = pa.array(["aaaa", None, "bbbbbbbbbbbbbbbb", "c", "d"])
    assert slices(texts, 10) == [slice(0, 3), slice(3, 5)]


def test_word_count_splits_only_on_ascii_whitespace(spark):
    texts_df = create_df(
        spark, "id int, text string", [(1, " a\x0bb\r\nc\xa0d "), (2, ""), (3, None)]
    )
    assert collect_rows(texts_df.select("id", word_count("text"))) == [
        (1, 3),
        (2, 0),
        (3, 0),
    ]


def test_deduplicate_by_key_keeps_row_with_max_text(spark):
    rows = [
        ("a", 1, 1),
        ("b", 1, 2),
        ("b", 1, 2),
        (None, 1, 3),
        ("c", 2, 4),
        ("d", None, 5),
        ("e", None, 6),
    ]
    deduplicated_df = deduplicate_by_key(
        create_df(spark, "text string, id long, count int", rows), "id", "text"
    )
    assert collect_rows(deduplicated_df) == [
        ("b", 1, 2),
        ("c", 2, 4),
        ("d", None, 5),
        ("e", None, 6),
    ]


def test_file_order_index_is_preserved_when_scan_reads_large_files_first(
    spark, tmp_path
):
    spark.range(0, 10, 1, 1).union(spark.range(10, 3000, 1, 2)).write.parquet(
        str(tmp_path / "sorted")
    )
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        indexed_df = with_file_order_index(
            spark.read.parquet(str(tmp_path / "sorted")).select("id"), "place"
        )
        assert collect_rows(indexed_df) == [(i, i) for i in range(3000)]
