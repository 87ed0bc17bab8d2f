"""Tokenization and 64-bit hashing of words and n-grams, vectorized over Arrow buffers with no per-word Python loop."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from fundloom.llm.batches import (
    to_bytes_and_offsets,
    lengths_to_offsets,
    ragged_indices,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Lookup table of word separators, indexed by byte value. Uses the same whitespace characters as WORD_PATTERN.
WHITESPACE_MASK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# SplitMix64 constants (Steele, Lea and Flood, OOPSLA 2014).
_GOLDEN, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts. Word `w` is `data[starts[w]:ends[w]]`, and text `t` starts at word `offsets[t]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.ends - self.starts)


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def split_words(
    texts: pa.Array, separators: np.ndarray = WHITESPACE_MASK
) -> TokenizedTexts:
    """Tokenize `texts` into words, treating null texts as empty."""
    data, offsets = to_bytes_and_offsets(texts.fill_null(""))
    # Insert a space before each text, and pad the end with eight so that words can be read eight bytes at a time.
    data = np.insert(data, np.append(offsets, [len(data)] * 7), ord(" "))
    is_separator = separators.take(data)
    boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    return TokenizedTexts(
        data, starts, ends, np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN
    values ^= values >> 30
    values *= _FIRST_FACTOR
    values ^= values >> 27
    values *= _SECOND_FACTOR
    values ^= values >> 31
    return values


def hash_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the given non-empty slices of `data`, which needs at least seven bytes of padding after the last slice."""
    chunk_counts = (lengths + 7) // 8
    slice_idx, chunk_idx = ragged_indices(chunk_counts)
    uint64_view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    remaining_bytes = (lengths[slice_idx] - 8 * chunk_idx).astype(np.uint64)
    chunks = uint64_view[starts[slice_idx] + 8 * chunk_idx] << (
        8 * (8 - np.minimum(remaining_bytes, 8))
    )
    return np.add.reduceat(
        mix64(chunks ^ mix64(remaining_bytes)), lengths_to_offsets(chunk_counts)[:-1]
    )


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every sliding window of `ngram_size` consecutive hashes along the last axis."""
    num_ngrams = max(hashes.shape[-1] - ngram_size + 1, 0)
    combined = np.zeros((*hashes.shape[:-1], num_ngrams), np.uint64)
    for offset, factor in enumerate(mix64(np.arange(ngram_size)) | 1):
        combined += hashes[..., offset : offset + num_ngrams] * factor
    return mix64(combined)
