"""Language identification with hyperdimensional n-gram profiles (Joshi, Halseth and Kanerva, "Language geometry using
random indexing", 2016).

Each letter maps to a fixed random bipolar (+1/-1) vector. An n-gram is encoded by rotating each letter vector by its
position and multiplying the results element-wise, which makes distinct n-grams nearly orthogonal. A text profile is
the sum of its n-gram vectors, and a language prototype is the sum of the profiles of its training texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from fundloom.llm.batches import (
    to_python_strings,
    to_list_array,
    map_text_batches,
    apply_text_udf,
)
from fundloom.llm.frames import is_in_hash_sample
from fundloom.llm.words import mix64
from fundloom.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
CODE_POINT_BITS = 21
# Maximum number of bit vectors that can be summed without overflowing uint8.
ROWS_PER_CHUNK = 255
# Profiles are scaled to this norm and rounded to integers so that their sum is independent of row order.
PROFILE_LENGTH = 1 << 16


@dataclass(frozen=True)
class NgramVectorSpace:
    """Encodes n-grams of `ngram` letters as vectors of size `dimensions`; `seed` determines the letter vectors."""

    dimensions: int = 2048
    ngram: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 192 or self.dimensions % 64 or not 1 <= self.ngram <= 3:
            raise ValueError(
                "dimensions must be a multiple of 64 from 192 on, and ngram from 1 to 3"
            )

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return one bit-packed vector per code point, where bit 0 encodes +1 and bit 1 encodes -1."""
        return mix64(
            mix64(code_points + (self.seed << CODE_POINT_BITS))[:, None]
            + mix64(np.arange(self.dimensions // 64))
        )

    def profile(self, text: str) -> np.ndarray:
        """Encode a text as a unit vector, or as the zero vector if it contains no letters.

        N-grams are weighted by the square root of their frequency so that a heavily repeated word does not dominate.
        """
        code_points = _to_normalized_code_points(text)
        if len(code_points) < 3:
            return np.zeros(self.dimensions)
        num_ngrams = len(code_points) - self.ngram + 1
        shifts = CODE_POINT_BITS * np.arange(self.ngram)
        ngrams = sum(
            code_points[offset : offset + num_ngrams] << shift
            for offset, shift in enumerate(shifts)
        )
        ngrams, frequencies = np.unique(ngrams, return_counts=True)
        alphabet, letter_indices = np.unique(
            ngrams >> shifts[:, None] & (1 << CODE_POINT_BITS) - 1, return_inverse=True
        )

        # Element-wise multiplication of bipolar vectors is XOR in the bit-packed representation.
        letter_vectors = self.letter_vectors(alphabet)
        ngram_vectors = 0
        for offset in range(self.ngram):
            ngram_vectors ^= np.roll(letter_vectors, offset, axis=1).take(
                letter_indices[offset], axis=0
            )
        row_indices = np.repeat(
            np.arange(len(ngrams)), np.rint(np.sqrt(frequencies)).astype(np.int64)
        )
        vector_sum = np.full(self.dimensions, len(row_indices) / 2)
        for start in range(0, len(row_indices), ROWS_PER_CHUNK):
            bits = np.unpackbits(
                ngram_vectors.take(
                    row_indices[start : start + ROWS_PER_CHUNK], axis=0
                ).view(np.uint8)
            )
            vector_sum -= bits.reshape(-1, self.dimensions).sum(axis=0, dtype=np.uint8)
        return vector_sum / np.linalg.norm(vector_sum)

    def profiles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        return map(self.profile, to_python_strings(texts))


@dataclass(frozen=True)
class LanguagePrototypes:
    """One unit vector in `space` per language, with `languages` sorted alphabetically."""

    space: NgramVectorSpace
    languages: list[str]
    vectors: np.ndarray


def fit_language_prototypes(
    examples: DataFrame,
    space: NgramVectorSpace = NgramVectorSpace(),
    *,
    per_language: int = 5000,
) -> LanguagePrototypes:
    """Fit prototypes on the `text` and `lang` columns, hash-sampling up to about `per_language` texts per language.

    Rows with no language or no letters are skipped, and duplicate rows count once. Other columns are ignored.
    Without usable training data the result has no prototypes, and every text is classified as undetermined.
    """
    examples = (
        examples.select("lang", "text")
        .dropna(subset="lang")
        .filter(col("lang") != UNDETERMINED)
    )
    language_counts = materialize(
        examples.groupBy("lang").agg(approx_count_distinct("text").alias("count"))
    )
    if language_counts.count() > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it cannot be a language"
        )
    sample = examples.join(broadcast(language_counts), "lang").filter(
        is_in_hash_sample("text", per_language, col("count"))
    )
    partial_sums = map_text_batches(
        sample.drop("count").distinct(),
        partial(_sum_vectors_by_language, space),
        "lang string, part array<long>",
    )
    language_sums = (
        partial_sums.select("lang", posexplode("part"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"])
    )
    nonzero_sums = sorted(
        (language, vector)
        for language, vector in language_sums.collect()
        if any(vector)
    )
    vectors = np.array([vector for _, vector in nonzero_sums], np.float64).reshape(
        -1, space.dimensions
    )
    return LanguagePrototypes(
        space,
        [language for language, _ in nonzero_sums],
        vectors / np.linalg.norm(vectors, axis=1)[:, None],
    )


def identify_language(text: Column | str, prototypes: LanguagePrototypes) -> Column:
    """Return a struct of the nearest language (`lang`) and its cosine similarity to the full text (`score`, 0 to 1).

    Null texts and texts without letters get `und` with score 0. Ties are broken alphabetically. The prediction
    depends only on the row's text, not on other columns or duplicate rows.
    """
    return apply_text_udf(
        text, partial(_predict_languages, prototypes), "lang string, score double"
    )


def _to_normalized_code_points(text: str) -> np.ndarray:
    """Return the code points of the lowercased words, with one space around each word. Combining marks are kept."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_word_char = np.strings.isalpha(code_points.view("<U1"))
    if is_word_char.any() and code_points.max() >= 0x300:
        is_word_char |= np.isin(
            code_points, [ord(mark) for mark in set(regex.findall(r"\p{M}", text))]
        )
    return np.where(is_word_char, code_points, ord(" "))[
        is_word_char | np.append(True, is_word_char[:-1])
    ].astype(np.int64)


def _sum_vectors_by_language(
    space: NgramVectorSpace, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for language, profile in zip(
        batch["lang"].to_pylist(), space.profiles(batch["text"]), strict=True
    ):
        sums[language] = sums.get(language, 0) + np.rint(
            profile * PROFILE_LENGTH
        ).astype(np.int64)
    yield pa.record_batch(
        {"lang": list(sums), "part": to_list_array(list(sums.values()))}
    )


def _predict_languages(prototypes: LanguagePrototypes, texts: pa.Array) -> pa.Array:
    predictions = []
    for profile in prototypes.space.profiles(texts):
        similarities = prototypes.vectors @ profile
        if prototypes.languages and profile.any():
            predictions.append(
                (
                    prototypes.languages[similarities.argmax()],
                    min(max(similarities.max(), 0.0), 1.0),
                )
            )
        else:
            predictions.append((UNDETERMINED, 0.0))
    return pa.array(
        predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
    )
