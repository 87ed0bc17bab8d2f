"""A toxicity classifier that needs no labelled negative examples (Kiryo et al., "Positive-unlabeled learning with
non-negative risk estimator", NeurIPS 2017).

Unlabelled text is a mixture of toxic and clean text with a known class prior. The risk on clean text is therefore
estimated as the risk on unlabelled text minus the prior-weighted risk on labelled toxic text. A negative estimate
indicates overfitting, in which case training takes a gradient ascent step on that estimate.

Each binary feature indicates that a word or stem is present in a text, is frequent in it, or is frequent and repeated.
Spark samples the examples, selects the features that are more common in toxic text, and scores the corpus. Only the
examples' sparse feature vectors are collected to the driver, where a linear model is fitted with NumPy.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count_if,
    desc,
    explode_outer,
    lit,
    log,
    xxhash64,
)

from fundloom.llm.batches import to_python_strings, apply_text_udf, ragged_indices
from fundloom.llm.frames import is_in_hash_sample
from fundloom.llm.words import hash_bytes, mix64, split_words
from fundloom.session import intermediate_scope, materialize

# Prefix lengths in bytes. Each word is also counted under these prefixes, which approximate its stem.
STEM_BYTES = (4, 6)
# A word or stem is frequent in a text if it occurs at least once per this many words.
FREQUENT_FEATURE_MIN_COUNT = 250
# The lowest two bits of a feature encode which of the three kinds it is; the rest hold the word or stem hash.
FEATURE_KIND_BITS = 2
# Words are delimited by non-alphanumeric ASCII characters, and by spaces and punctuation from other Unicode blocks.
SEPARATORS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
UNICODE_SEPARATOR_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a classifier.

    Up to roughly `max_examples` texts are hash-sampled from each of the toxic and unlabelled sets. A feature must be
    `min_lift` times more common in toxic text and have a G statistic of at least `min_evidence`. The top `max_features`
    are kept, and `penalty` sets the L2 regularization of their weights. Some features qualify by chance, so each also
    gets a confidence, which is 0.5 at a G statistic of `doubtful_evidence`.
    """

    max_examples: int = 10_000
    max_features: int = 2000
    min_lift: float = 2.0
    min_evidence: float = 7.0
    doubtful_evidence: float = 11.0
    penalty: float = 1e-5
    steps: int = 400
    learning_rate: float = 0.1


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear model in which a text's log-odds are `bias` plus the weights of the `features` present in it."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_classifier(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityClassifier:
    """Train a classifier on the `text` column of labelled toxic rows and unlabelled rows.

    `prior` is the fraction of unlabelled rows that are toxic. Null texts are treated as empty, texts are deduplicated,
    and other columns are ignored. If either input is empty, the classifier scores every text as `prior`.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    with intermediate_scope(toxic_df.sparkSession):
        sampled_df = _sample_examples(toxic_df, True, config).union(
            _sample_examples(unlabelled_df, False, config)
        )
        examples = materialize(sampled_df.distinct(), bulk=True)
        label_counts = dict(examples.groupBy("toxic").count().collect())
        if len(label_counts) < 2:
            return ToxicityClassifier(
                np.zeros(0, np.int64), np.zeros(0), math.log(prior / (1 - prior))
            )
        features, confidence = _select_features(
            examples, label_counts[True], label_counts[False], prior, config
        )
        feature_indices = apply_text_udf(
            "text", partial(_find_feature_indices, features), "array<int>"
        ).alias("hits")
        table = examples.select(
            "toxic", xxhash64("text").alias("key"), feature_indices
        ).toArrow()
    table = table.sort_by([("toxic", "ascending"), ("key", "ascending")])
    weights = fit_weights(
        table["hits"].combine_chunks(),
        table["toxic"].to_numpy(),
        confidence,
        prior,
        config,
    )
    return ToxicityClassifier(features, weights[:-1], float(weights[-1]))


def score_toxicity(text: Column | str, classifier: ToxicityClassifier) -> Column:
    """Return the probability, from 0 to 1, that each text as a whole is toxic.

    Null and empty texts get the lowest score. The score depends only on the text, not on other columns or on how often
    the row occurs, so identical texts get the same score.
    """
    return apply_text_udf(text, partial(_score_texts, classifier), "double")


def fit_weights(
    feature_indices: pa.ListArray,
    is_toxic: np.ndarray,
    confidence: np.ndarray,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimise the non-negative risk under sigmoid loss with Adam, returning the feature weights followed by the bias.

    Features with a lower `confidence` (between 0 and 1) get a lower learning rate and stronger regularization.
    """
    example_idx = pc.list_parent_indices(feature_indices).to_numpy()
    feature_idx = feature_indices.flatten().to_numpy()
    num_features = len(confidence)
    # Sample weights that turn sums over the examples into estimates for the toxic and clean portions of the corpus.
    toxic_weights = prior * is_toxic / is_toxic.sum()
    clean_weights = ~is_toxic / (~is_toxic).sum() - toxic_weights

    weights = np.append(np.zeros(num_features), math.log(prior / (1 - prior)))
    first_moment = np.zeros(num_features + 1)
    second_moment = np.zeros(num_features + 1)
    for step in range(1, config.steps + 1):
        probs = _sigmoid(
            weights[-1]
            + np.bincount(example_idx, weights[feature_idx], len(feature_indices))
        )
        # For a predicted probability p, the loss is p on clean text and 1 - p on toxic text.
        logit_grads = (
            (
                clean_weights - toxic_weights
                if clean_weights @ probs >= 0
                else -clean_weights
            )
            * probs
            * (1 - probs)
        )
        gradient = (
            np.bincount(feature_idx, logit_grads[example_idx], num_features)
            + config.penalty / confidence * weights[:-1]
        )
        gradient = np.append(gradient, logit_grads.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights -= config.learning_rate * np.append(confidence, 1) * direction
        # Keep feature weights non-negative so that no amount of clean text can offset a toxic passage.
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _sample_examples(
    df: DataFrame, is_toxic: bool, config: TrainingConfig
) -> DataFrame:
    texts = df.select(
        lit(is_toxic).alias("toxic"), coalesce("text", lit("")).alias("text")
    )
    distinct_count = texts.agg(approx_count_distinct("text")).first()[0]
    return texts.filter(is_in_hash_sample("text", config.max_examples, distinct_count))


def _select_features(
    examples: DataFrame,
    num_toxic: int,
    num_unlabelled: int,
    prior: float,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features overrepresented in toxic examples, and the confidence that each is not due to chance."""
    features_df = examples.select(
        "toxic",
        explode_outer(apply_text_udf("text", _extract_features, "array<long>")).alias(
            "feature"
        ),
    )
    counts = features_df.groupBy("feature").agg(
        count_if("toxic").alias("in_toxic"), F.count("*").alias("in_all")
    )
    in_toxic = col("in_toxic")
    in_all = col("in_all")
    num_examples = num_toxic + num_unlabelled
    g_statistic = 2 * (
        _log_likelihood(in_toxic, num_toxic)
        + _log_likelihood(in_all - in_toxic, num_unlabelled)
        - _log_likelihood(in_all, num_examples)
    )
    # Even a feature exclusive to toxic text has a lift of only 1 / prior, so a high prior needs a lower threshold.
    min_lift = min(config.min_lift, prior**-0.5)
    candidates_df = counts.dropna().filter(
        (in_toxic > 1)
        & (in_toxic / num_toxic > min_lift * (in_all - in_toxic) / num_unlabelled)
    )
    significant_df = candidates_df.withColumn("evidence", g_statistic).filter(
        col("evidence") >= config.min_evidence
    )
    top_features = (
        significant_df.orderBy(desc("evidence"), "feature")
        .limit(config.max_features)
        .toArrow()
    )
    return top_features["feature"].to_numpy(), _sigmoid(
        (top_features["evidence"].to_numpy() - config.doubtful_evidence) / 2
    )


def _log_likelihood(doc_frequency: Column, texts: int) -> Column:
    """Return the maximum Bernoulli log-likelihood of a feature occurring in `doc_frequency` out of `texts` texts."""
    return sum(
        coalesce(count * log(count / texts), lit(0.0))
        for count in (doc_frequency, texts - doc_frequency)
    )


def _extract_features(texts: pa.Array, known: np.ndarray | None = None) -> pa.ListArray:
    """Extract each text's features. If `known` is given, only consider the words and stems of those features."""
    lowercased = pc.utf8_lower(pa.array(to_python_strings(texts), pa.large_string()))
    words = split_words(
        pc.replace_substring_regex(lowercased, UNICODE_SEPARATOR_PATTERN, " "),
        SEPARATORS,
    )
    lengths = words.ends - words.starts
    stems = [
        mix64(hash_bytes(words.data, words.starts, np.minimum(lengths, size)) + size)
        for size in STEM_BYTES
    ]
    terms = np.concatenate([words.hashes(), *stems]).view(np.int64) >> FEATURE_KIND_BITS
    text_idx = np.tile(ragged_indices(words.counts())[0], 1 + len(stems))

    vocabulary = pc.unique(terms if known is None else known >> FEATURE_KIND_BITS)
    term_idx = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    pairs, counts = np.unique(
        (text_idx * len(vocabulary) + term_idx)[term_idx >= 0], return_counts=True
    )
    text_idx, term_idx = np.divmod(pairs, max(len(vocabulary), 1))
    is_frequent = counts * FREQUENT_FEATURE_MIN_COUNT >= words.counts()[text_idx]
    pair_idx, kind = np.nonzero(
        np.column_stack([counts > 0, is_frequent, is_frequent & (counts > 1)])
    )
    return _group_values_by_text(
        vocabulary.to_numpy()[term_idx[pair_idx]] << FEATURE_KIND_BITS | kind,
        text_idx[pair_idx],
        len(texts),
    )


def _find_feature_indices(known: np.ndarray, texts: pa.Array) -> pa.ListArray:
    """Return the indices into `known` of the features present in each text."""
    features = _extract_features(texts, known)
    indices = pc.index_in(features.flatten(), pa.array(known)).fill_null(-1).to_numpy()
    return _group_values_by_text(
        indices[indices >= 0],
        pc.list_parent_indices(features).to_numpy()[indices >= 0],
        len(texts),
    )


def _group_values_by_text(
    values: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(num_texts + 1)).astype(np.int32), values
    )


def _score_texts(classifier: ToxicityClassifier, texts: pa.Array) -> pa.Array:
    feature_indices = _find_feature_indices(classifier.features, texts)
    weight_sums = np.bincount(
        pc.list_parent_indices(feature_indices),
        classifier.weights[feature_indices.flatten().to_numpy()],
        len(texts),
    )
    return pa.array(_sigmoid(classifier.bias + weight_sums))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
