"""Synthetic corpus generators and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "th an er on re he in ed nd ha at en es".split(),
    "bb": "sch ung ein ver ge ich ä ö ü keit pf tz en".split(),
    "cc": "ción ado que ñ os as ez rr ll ue í ó es".split(),
}


def generate_words(seed: object, length: int, lang: str = "aa") -> list[str]:
    """Generate a deterministic sequence of random words that differs from seed to seed."""
    rng = random.Random(repr(seed))
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(length)
    ]


def apply_random_edits(words: list[str], seed: object, num_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    rng = random.Random(repr(seed))
    words = list(words)
    for edit_index in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{seed}x{edit_index}"
        ] * rng.randint(0, 1)
    return words


def create_texts_df(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", texts.items())


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_duplicate_groups(
    texts: Mapping[int, str | None], threshold_percent: int
) -> list[tuple]:
    """Cluster near-duplicate documents by the Jaccard similarity of their five-word shingles.

    Return each document's id, shingle count, the smallest id in its connected component, and whether the two ids match.
    """
    shingles, components = {}, {doc_id: doc_id for doc_id in texts}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in words_of(text)]
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    for left_id, right_id in combinations(texts, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            min_label, max_label = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in components.items()
    )


def brute_force_duplicate_passages(
    texts: Mapping[int, str | None], window_size: int
) -> list[tuple[int, int, int]]:
    """Return the merged (doc_id, start, end) word spans covered by windows that occurred earlier in the corpus."""
    seen, spans = set(), []
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        for start in range(len(words) - window_size + 1):
            window = " ".join(words[start : start + window_size])
            if (
                window in seen
                and spans
                and spans[-1][0] == doc_id
                and spans[-1][2] >= start
            ):
                spans[-1] = (*spans[-1][:2], start + window_size)
            elif window in seen:
                spans.append((doc_id, start, start + window_size))
            seen.add(window)
    return spans


def brute_force_top_k(
    vectors: Mapping[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    """Return each query's top `k` neighbors by inner product, excluding itself, with their rank and score."""
    rows = []
    for query_id in query_ids:
        scores = {vec_id: 0 for vec_id in vectors if vec_id != query_id}
        for vec_id in scores:
            for query_value, candidate_value in zip(
                vectors[query_id], vectors[vec_id], strict=False
            ):
                scores[vec_id] += query_value * candidate_value
        top_k = sorted((-score, vec_id) for vec_id, score in scores.items())[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return sorted(rows)
