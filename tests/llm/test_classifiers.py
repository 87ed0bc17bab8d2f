import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from fundloom.llm import queries
from fundloom.llm.languages import (
    LanguagePrototypes,
    NgramVectorSpace,
    identify_language,
    fit_language_prototypes,
)
from fundloom.llm.toxicity import (
    TrainingConfig,
    fit_weights,
    score_toxicity,
    train_classifier,
)
from tests.llm.support import SYLLABLES, generate_words, create_texts_df
from tests.support import create_df, collect_rows

# Nonsense words that stand in for insults.
TOXIC_WORDS = ["zorbl", "quaxx", "vrrmp"]


def classify_texts(spark, texts, column):
    return dict(create_texts_df(spark, texts).select("doc_id", column).collect())


def test_profile_equals_normalized_weighted_sum_of_trigram_vectors():
    space = NgramVectorSpace(dimensions=256)
    weighted_sum = np.zeros(256)
    text = f" {' '.join(generate_words('bundle', 400, 'bb'))} "
    for ngram, count in Counter(
        text[start : start + 3] for start in range(len(text) - 2)
    ).items():
        bits = np.unpackbits(
            space.letter_vectors(np.array([ord(letter) for letter in ngram])).view(
                np.uint8
            ),
            axis=1,
        )
        rotated = [
            np.roll(1.0 - 2 * vector, 64 * position)
            for position, vector in enumerate(bits)
        ]
        weighted_sum += round(math.sqrt(count)) * np.prod(rotated, axis=0)
    assert space.profile(text.upper().replace(" ", "1, ")) == pytest.approx(
        weighted_sum / np.linalg.norm(weighted_sum)
    )


def test_language_id_uses_full_text_and_returns_und_without_letters(spark):
    rows = [
        (" ".join(generate_words(i, 80, lang)), lang, 0)
        for lang in SYLLABLES
        for i in range(10)
    ]
    edge_case_rows = [
        (None, "aa", 0),
        ("123", "dd", 0),
        ("words without a label", None, 0),
    ] + [("es " * 9, "bb", 0)] * 500
    prototypes = fit_language_prototypes(
        create_df(spark, "text string, lang string, count int", rows + edge_case_rows)
    )
    assert prototypes.languages == ["aa", "bb", "cc"]
    long_text = " ".join(
        generate_words("opening", 2000, "aa") + generate_words("rest", 100_000, "cc")
    )
    texts = {
        1: " ".join(generate_words("new", 8, "bb")),
        2: long_text,
        3: None,
        4: "",
        5: "12 ½ … ́",
        6: "я",
    }
    predictions = classify_texts(spark, texts, identify_language("text", prototypes))
    assert [predictions[doc_id].lang for doc_id in (1, 2)] == ["bb", "cc"]
    assert predictions[3] == predictions[4] == predictions[5] == ("und", 0.0)
    assert predictions[6].lang in SYLLABLES and 0 <= predictions[6].score < 0.1


def test_language_id_picks_first_language_on_tie_and_und_without_training_data(spark):
    tied_prototypes = LanguagePrototypes(
        NgramVectorSpace(),
        ["aa", "bb"],
        np.array([NgramVectorSpace().profile("same")] * 2),
    )
    assert classify_texts(
        spark, {1: "same"}, identify_language("text", tied_prototypes)["lang"]
    ) == {1: "aa"}
    empty_prototypes = fit_language_prototypes(
        create_df(spark, "text string, lang string")
    )
    assert classify_texts(
        spark, {1: "words"}, identify_language("text", empty_prototypes)
    ) == {1: ("und", 0.0)}
    assert classify_texts(spark, {}, identify_language("text", tied_prototypes)) == {}


def test_language_id_accuracy_on_held_out_documents(spark, sample_books):
    documents_df = queries.read_corpus_table(spark, sample_books, "documents")
    rows = (
        queries.language_predictions(spark, sample_books)
        .join(documents_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_toxicity_classifier_learns_from_positive_and_unlabelled_data(spark):
    def make_comment(seed, is_toxic):
        return " ".join(generate_words(seed, 40) + [TOXIC_WORDS[seed % 3]] * is_toxic)

    positives_df = create_df(
        spark,
        "text string, toxic string",
        [(make_comment(seed, True), "x") for seed in range(60)] * 2,
    )
    unlabelled_texts = {
        doc_id: make_comment(doc_id, doc_id % 10 < 3) for doc_id in range(100, 500)
    } | {500: None, 501: ""}
    score_col = score_toxicity(
        "text",
        train_classifier(
            positives_df, create_texts_df(spark, unlabelled_texts), prior=0.3
        ),
    )
    unseen_texts = {
        doc_id: make_comment(doc_id, doc_id % 2) for doc_id in range(1000, 1100)
    }
    long_text = " ".join(["anon"] * 200_000)
    scores = classify_texts(
        spark,
        unseen_texts
        | {
            1: None,
            2: "",
            3: "“ZORBL!”",
            4: long_text,
            5: f"{long_text} {' '.join(TOXIC_WORDS)}",
        },
        score_col,
    )
    assert all((scores[doc_id] >= 0.7) == doc_id % 2 for doc_id in unseen_texts)
    assert scores[1] == scores[2] == min(scores.values())
    assert scores[3] >= 0.7 and scores[4] < 0.7 <= scores[5]


def test_negative_class_risk_does_not_fall_far_below_zero():
    # Each toxic example has a unique feature, which an unconstrained risk estimator would overfit.
    features = pa.array([[i] for i in range(20)] + [[]] * 80)
    is_toxic = np.arange(100) < 20
    weights = fit_weights(features, is_toxic, np.ones(20), 0.3, TrainingConfig())
    toxic_probs, unlabelled_prob = (
        1 / (1 + np.exp(-logit)) for logit in (weights[:-1] + weights[-1], weights[-1])
    )
    assert unlabelled_prob - 0.3 * toxic_probs.mean() > -0.05


def test_toxicity_score_equals_prior_without_positive_examples(spark):
    classifier = train_classifier(
        create_texts_df(spark, {}), create_texts_df(spark, {1: "a"}), prior=0.25
    )
    assert classify_texts(
        spark, {1: "a", 2: None}, score_toxicity("text", classifier)
    ) == pytest.approx({1: 0.25, 2: 0.25})
    assert classify_texts(spark, {}, score_toxicity("text", classifier)) == {}


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_books
):
    labels_df = queries.read_corpus_table(spark, large_books, "labels")
    rows = (
        queries.toxicity_scores(spark, large_books)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    confusion_matrix = Counter((row.toxic, row.predicted) for row in rows)
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_predictions(spark, data_folder, tmp_path):
    corpus_dir = str(data_folder / "sf0.001")
    split_hash = crc32(col("doc_id").cast("string"))
    label_overrides = {
        "documents": ("lang", split_hash % 4 == 2, "zz"),
        "labels": ("toxic", split_hash % 3 == 1, 1 - col("toxic")),
    }
    for table, (label_col, is_held_out, value) in label_overrides.items():
        df = queries.read_corpus_table(spark, corpus_dir, table)
        relabelled_df = df.withColumn(
            label_col, when(is_held_out, value).otherwise(col(label_col))
        )
        relabelled_df.write.parquet(f"{tmp_path}/{table}.parquet")
    for query in (queries.language_predictions, queries.toxicity_scores):
        assert collect_rows(query(spark, str(tmp_path))) == collect_rows(
            query(spark, corpus_dir)
        )
