"""Detect repeated passages in a corpus using a word-level sparse suffix array.

For each window of `min_words` words, only the suffix at the window's minimiser is retained (Roberts et al., 2004): the
n-gram of `seed_words` words with the smallest hash. Identical windows select the same position, so no repeat is missed.
The suffixes are sorted globally, adjacent suffixes are compared, and their matches are extended in both directions.

Each suffix is shuffled with only the context that a window can cover, rather than its whole document. The sort may
split a run of equal seeds anywhere, so a passage shared by millions of documents is spread over many tasks. The first
occurrences from each block are then compared in a second, much smaller step.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    sort_array,
    struct,
    when,
)

from fundloom.functions.names import quoted
from fundloom.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    limit_arrow_batch_size,
    map_text_batches,
    ragged_indices,
)
from fundloom.llm.frames import get_texts_by_id, deduplicate_by_key, self_contained
from fundloom.llm.words import hash_ngrams, split_words
from fundloom.operators.joins import join_null_safe
from fundloom.session import materialize, materialize_keys

SUFFIXES_PER_CHUNK = 20_000
# Words are encoded as 32 bits of their hash. This code is reserved for padding beyond either end of a text.
PADDING_WORD = 0


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for repeated passage detection.

    `min_words` is the minimum passage length. `seed_words` only trades off the number of retained suffixes against
    spurious seed matches.
    """

    min_words: int = 50
    seed_words: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.seed_words < self.min_words:
            raise ValueError("seed_words must be at least 1 and less than min_words")

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede the seed in a window."""
        return self.min_words - self.seed_words


@self_contained
def repeated_passages(
    documents: DataFrame, repeats: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Return the word spans (`doc_id`, `start`, `end`) that repeat an earlier passage in the corpus.

    A word is in a span if a window of `min_words` words containing it also occurs in a document with a smaller id, or
    earlier in the same document. Word offsets are zero-based, `end` is exclusive, and overlapping or adjacent spans are
    merged. Words are split on ASCII whitespace and are case-sensitive. Texts are never truncated; null and short texts
    produce no spans. Rows with a null id are dropped, and duplicate ids keep the maximum text. Other columns are
    ignored, and empty input returns an empty result.
    """
    texts = get_texts_by_id(documents)
    minimisers = materialize(
        map_text_batches(
            texts,
            partial(_compute_minimisers, repeats),
            "doc_id long, position int, seed long",
        )
    )
    shared_seeds = minimisers.groupBy("seed").count().filter(col("count") > 1)
    candidates = join_null_safe(minimisers, shared_seeds, ["seed"], "left_semi")
    candidates = candidates.groupBy("doc_id").agg(
        sort_array(collect_list("position")).alias("positions")
    )
    schema = (
        "doc_id long, position int, start int, end int, suffix binary, before binary"
    )
    suffixes = map_text_batches(
        texts.join(materialize_keys(candidates), "doc_id"),
        partial(_extract_suffixes, repeats),
        schema,
    )
    suffixes = materialize(suffixes, bulk=True)

    suffix_array = (
        suffixes.dropna(subset="suffix")
        .drop("start", "end")
        .orderBy("suffix", "doc_id", "position")
    )
    schema = "doc_id long, start int, end int, window long"
    matches = materialize(
        suffix_array.mapInArrow(partial(_compare_adjacent_suffixes, repeats), schema)
    )
    span_dfs = [
        suffixes.filter(col("suffix").isNull()),
        matches.filter(col("window").isNull()),
        _find_cross_block_repeats(matches.dropna(subset="window")),
    ]
    batch_spans, block_spans, cross_block_spans = (
        df.select("doc_id", "start", "end") for df in span_dfs
    )
    return _merged(batch_spans.union(block_spans).union(cross_block_spans))


def remove_passages(
    documents: DataFrame, passages: DataFrame, removed_col: str = "removed"
) -> DataFrame:
    """Remove `passages` and their trailing whitespace from `text`, and list the removed spans in `removed_col`.

    The rest of each text is unchanged. A fully removed text becomes empty, and a null text stays null. Rows with a null
    id pass through unchanged, and duplicate ids keep the row with the maximum text. Other columns are preserved,
    except that an existing `removed_col` column is replaced.
    """
    documents = deduplicate_by_key(documents.drop(removed_col), "doc_id", "text")
    spans_by_doc = passages.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias(removed_col)
    )
    limit_arrow_batch_size(documents.sparkSession)
    # Only send texts that have spans to remove to the Python UDF.
    cleaned_text = arrow_udf(_remove_spans, "string")(
        when(col(removed_col).isNotNull(), col("text")), removed_col
    )
    return (
        documents.join(materialize_keys(spans_by_doc), "doc_id", "left")
        .withColumns(
            {
                "text": coalesce(cleaned_text, "text"),
                removed_col: coalesce(removed_col, array()),
            }
        )
        .select(*map(quoted, documents.columns), removed_col)
    )


def _compute_minimisers(
    repeats: RepeatConfig, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    words = split_words(batch["text"])
    seeds = hash_ngrams(words.hashes(), repeats.seed_words)
    # Pack the position into the low 32 bits so that ties resolve to the leftmost seed.
    rolling_min = seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64)
    width = 1
    while width <= repeats.lead:
        step = min(width, repeats.lead + 1 - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    doc_idx, window_start = ragged_indices(
        np.maximum(words.counts() - repeats.min_words + 1, 0)
    )
    seed_idx = (rolling_min[words.offsets[doc_idx] + window_start] & 0xFFFFFFFF).astype(
        np.int64
    )
    is_new = np.diff(seed_idx, prepend=-1) != 0
    doc_idx = doc_idx[is_new]
    seed_idx = seed_idx[is_new]
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "position": (seed_idx - words.offsets[doc_idx]).astype(np.int32),
            "seed": seeds[seed_idx].view(np.int64),
        }
    )


def _extract_suffixes(
    repeats: RepeatConfig, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate suffixes, with their preceding words in reverse order in `before`.

    If the whole context from `start` to `end` occurred earlier in the batch, it is a known repeat and skips the sort.
    This prevents a text that repeats one word a million times from shuffling a million suffixes.
    """
    batch = batch.sort_by("doc_id")
    words = split_words(batch["text"])
    lead = repeats.lead
    length = repeats.min_words
    codes = np.maximum(words.hashes().astype(np.uint32), PADDING_WORD + 1)
    all_contexts = sliding_window_view(
        np.insert(codes, np.repeat(words.offsets, length), PADDING_WORD), lead + length
    )
    all_doc_idx = pc.list_parent_indices(batch["positions"]).to_numpy()
    all_positions = batch["positions"].flatten().to_numpy()
    for offset in range(0, len(all_positions), SUFFIXES_PER_CHUNK):
        doc_idx, position = (
            values[offset : offset + SUFFIXES_PER_CHUNK]
            for values in (all_doc_idx, all_positions)
        )
        contexts = all_contexts[
            words.offsets[doc_idx] + length * (doc_idx + 1) + position - lead
        ]
        is_first = np.zeros(len(contexts), bool)
        is_first[np.unique(_to_sort_keys(contexts), return_index=True)[1]] = True
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "position": position,
                "start": np.maximum(position - lead, 0),
                "end": np.minimum(position + length, words.counts()[doc_idx]).astype(
                    np.int32
                ),
                "suffix": pc.if_else(
                    is_first, _rows_to_binary_array(contexts[:, lead:]), None
                ),
                "before": pc.if_else(
                    is_first, _rows_to_binary_array(contexts[:, lead - 1 :: -1]), None
                ),
            }
        )


def _compare_adjacent_suffixes(
    repeats: RepeatConfig, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each suffix array block's repeated spans, and the boundary windows that may also occur in another block."""
    lead, length = repeats.lead, repeats.min_words
    for block in blocks:
        doc_id = block["doc_id"].to_numpy()
        position = block["position"].to_numpy()
        suffixes, left_contexts = (
            to_bytes_and_offsets(block[name])[0].view(np.uint32)
            for name in ("suffix", "before")
        )
        suffixes = suffixes.reshape(-1, length)
        left_contexts = left_contexts.reshape(-1, lead)
        is_repeat = _flag_repeated_windows(
            suffixes, left_contexts, np.lexsort((position, doc_id))
        )

        # Every window of a suffix contains its seed, so the repeated windows form one contiguous span.
        rows = np.flatnonzero(is_repeat.any(axis=1))
        start = position[rows] - lead + is_repeat[rows, ::-1].argmax(axis=1)
        yield _build_span_batch(
            doc_id[rows],
            start,
            position[rows] - is_repeat[rows].argmax(axis=1) + length,
        )

        seeds = _to_sort_keys(suffixes[:, : repeats.seed_words])
        boundary_rows = np.flatnonzero((seeds == seeds[0]) | (seeds == seeds[-1]))
        contexts = np.hstack(
            [left_contexts[boundary_rows, ::-1], suffixes[boundary_rows]]
        )
        in_bounds = (contexts[:, : lead + 1] != PADDING_WORD) & (
            contexts[:, length - 1 :] != PADDING_WORD
        )
        rows, offsets = np.nonzero(in_bounds & ~is_repeat[boundary_rows, ::-1])
        start = position[boundary_rows[rows]] - lead + offsets
        yield _build_span_batch(
            doc_id[boundary_rows[rows]],
            start,
            start + length,
            hash_ngrams(contexts, length)[rows, offsets].view(np.int64),
        )


def _flag_repeated_windows(
    suffixes: np.ndarray, left_contexts: np.ndarray, corpus_order: np.ndarray
) -> np.ndarray:
    """Return a mask whose entry `[i, shift]` is true if the window starting `shift` words before suffix `i` is a repeat.

    The suffixes are sorted, so those with a long enough match to the right are already adjacent. Those with a long
    enough match to the left are adjacent once sorted by left context. Two windows are equal if both sides match.
    """
    (count, length), lead = suffixes.shape, left_contexts.shape[1]
    left_order = np.argsort(_to_sort_keys(left_contexts))
    right_lcp = _common_prefix_lengths(suffixes)
    left_lcp = _common_prefix_lengths(left_contexts[left_order])
    is_repeat = np.ones((count, lead + 1), bool)
    for shift in range(lead + 1):
        window_ids = np.cumsum(right_lcp < length - shift) * (count + 1)
        window_ids[left_order] += np.cumsum(left_lcp < shift)
        is_repeat[
            corpus_order[np.unique(window_ids[corpus_order], return_index=True)[1]],
            shift,
        ] = False
    return is_repeat


def _common_prefix_lengths(words: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in words, of each row and the previous row."""
    is_match = (words[1:] == words[:-1]) & (words[1:] != PADDING_WORD)
    return np.concatenate(
        [[0], np.where(is_match.all(axis=1), words.shape[1], is_match.argmin(axis=1))]
    )


def _build_span_batch(
    doc_id: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    window_hash: np.ndarray | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_id,
            "start": start.astype(np.int32),
            "end": end.astype(np.int32),
            "window": (
                pa.nulls(len(doc_id), pa.int64())
                if window_hash is None
                else window_hash
            ),
        }
    )


def _to_sort_keys(words: np.ndarray) -> np.ndarray:
    """View each row as a fixed-width byte string that can be used as a sort key."""
    return (
        np.ascontiguousarray(words).view(f"S{words.shape[1] * words.itemsize}").ravel()
    )


def _rows_to_binary_array(words: np.ndarray) -> pa.Array:
    return to_binary_array(
        words, np.arange(len(words) + 1) * words.shape[1] * words.itemsize
    ).cast(pa.binary())


def _find_cross_block_repeats(windows: DataFrame) -> DataFrame:
    location = struct("doc_id", "start")
    first_occurrences = windows.groupBy("window").agg(F.min(location).alias("earliest"))
    return join_null_safe(
        windows, first_occurrences, ["window"], where=location > col("earliest")
    )


def _merged(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn(
            "passage",
            count_if("opens").over(
                doc_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("passage")
    )


def _remove_spans(texts: pa.Array, passages: pa.Array) -> pa.Array:
    cleaned_texts = [None] * len(texts)
    for row in np.flatnonzero(texts.is_valid()).tolist():
        text = texts[row].as_buffer().to_pybytes()
        # Subtract 1 because `split_words` prepends a space to the text.
        word_starts = np.append(split_words(texts[row : row + 1]).starts - 1, len(text))
        cut_offsets = word_starts.take(
            [
                word_idx
                for passage in passages[row].as_py()
                for word_idx in passage.values()
            ],
            mode="clip",
        )
        keep_ranges = np.concatenate([[0], cut_offsets, [len(text)]]).reshape(-1, 2)
        cleaned_texts[row] = b"".join(text[start:end] for start, end in keep_ranges)
    return pa.array(cleaned_texts, pa.binary()).view(pa.string())
