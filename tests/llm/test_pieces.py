import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from fundloom.llm import queries
from fundloom.llm.pieces import (
    Decoder,
    Encoder,
    Lattice,
    decode,
    encode,
    encode_with_round_trip_check,
    read_model,
)
from tests.llm.support import generate_words, create_texts_df
from tests.support import create_df, collect_rows

TEXTS_STRATEGY = st.lists(
    st.text() | st.text("thea n.\r\n-=é▁😀1"), min_size=1, max_size=5
)


@pytest.fixture(scope="module")
def model():
    return read_model()


@pytest.fixture(scope="module")
def coders(model):
    return Encoder(model), Decoder(model), SentencePieceProcessor(model_proto=model)


@given(TEXTS_STRATEGY)
@settings(deadline=None, max_examples=300)
def test_token_ids_match_sentencepiece_and_round_trip(coders, texts):
    encoder, decoder, processor = coders
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == processor.encode(texts, num_threads=1)
    assert decoder.decode(ids).to_pylist() == [
        text.replace("▁", " ").encode() for text in texts
    ]


@given(st.sets(st.text("abc", min_size=1, max_size=8)))
@settings(deadline=None)
def test_unigram_lattice_finds_highest_scoring_segmentation(words):
    scores = {
        "a": -3.0,
        "b": -3.5,
        "c": -4.0,
        "ab": -4.5,
        "bc": -4.25,
        "abc": -9.0,
        "cab": -5.0,
        "aa": -7.0,
    }

    def compute_best_score(word):
        prefixes = [
            word[:end] for end in range(1, len(word) + 1) if word[:end] in scores
        ]
        return max(
            (
                scores[prefix] + compute_best_score(word[len(prefix) :])
                for prefix in prefixes
            ),
            default=0.0,
        )

    for word, path in Lattice(scores, merging=False).best_paths(words):
        assert "".join(path) == word
        assert sum(map(scores.get, path)) == compute_best_score(word)


def test_each_trie_node_is_scored_once(monkeypatch):
    lattice = Lattice({"a": -1.0, "b": -1.0, "ab": -1.0}, merging=False)
    scored_nodes = []
    original_step = lattice._step
    monkeypatch.setattr(
        lattice,
        "_step",
        lambda states, char: scored_nodes.append((len(states), char))
        or original_step(states, char),
    )
    assert dict(lattice.best_paths(["abb", "b", "aba", "ab"]))["aba"] == ["ab", "a"]
    assert scored_nodes == [(1, "a"), (2, "b"), (3, "a"), (3, "b"), (1, "b")]


def test_unigram_model_without_byte_fallback_matches_sentencepiece():
    # Hand-written vocabulary for this test.
    model_proto = ModelProto(
        trainer_spec={"model_type": "UNIGRAM"}, normalizer_spec={"name": "identity"}
    )
    model_proto.pieces.add(piece="<unk>", type="UNKNOWN")
    for piece, score in {
        "▁": -2,
        "a": -3,
        "b": -3.5,
        "▁a": -4.25,
        "ab": -3.25,
        "bab": -5.125,
    }.items():
        model_proto.pieces.add(piece=piece, score=score)
    model = model_proto.SerializeToString()
    texts = ["abab  a bab", "a??b ?", "??", "", "aab"]
    assert Encoder(model).encode(pa.array(texts)).to_pylist() == SentencePieceProcessor(
        model_proto=model
    ).encode(texts)


def test_edge_case_and_long_texts_round_trip(spark, model):
    texts = {
        1: None,
        2: "",
        3: " ",
        4: "  <s> \0\n",
        5: " ".join(generate_words(5, 600_000)),
        6: "ab" * 50_000,
        7: "x",
        8: "x",
    }
    encoded_df = create_texts_df(spark, texts).select(
        "doc_id", encode("text", model).alias("ids")
    )
    assert dict(encoded_df.select("doc_id", decode("ids", model)).collect()) == texts
    assert collect_rows(encoded_df.filter("doc_id <= 2")) == [(1, None), (2, [])]
    checked_df = create_texts_df(spark, {1: None, 2: "", 3: "a▁b"}).select(
        "doc_id", encode_with_round_trip_check("text", model).alias("c")
    )
    assert collect_rows(checked_df, "doc_id", "c.round_trip") == [
        (1, True),
        (2, True),
        (3, False),
    ]
    assert create_texts_df(spark, {}).select(encode("text", model)).isEmpty()


def test_decode_handles_control_tokens_invalid_ids_and_incomplete_utf8(
    spark, model, coders
):
    word_id, lead_byte_id = coders[2].piece_to_id(["▁a", "<0xC3>"])
    ids_df = create_df(
        spark,
        "id int, ids array<int>",
        enumerate([[1, word_id, 2], [word_id, None, -1, 99_999], [lead_byte_id]]),
    )
    assert collect_rows(ids_df.select("id", decode("ids", model))) == [
        (0, "a"),
        (1, "a ⁇  ⁇  ⁇ "),
        (2, "�"),
    ]


def test_piece_encoding_query_matches_sentencepiece(spark, sample_books, coders):
    texts = dict(
        queries.read_corpus_table(spark, sample_books, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, ids := coders[2].encode(text), len(ids), True)
        for doc_id, text in sorted(texts.items())
    ]
    assert collect_rows(queries.piece_encoding(spark, sample_books)) == expected
