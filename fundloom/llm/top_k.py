"""Exact top-k search using the three-phase uniform threshold (TPUT) algorithm (Cao and Wang, "Efficient top-k query
calculation in distributed networks", PODC 2004).

The corpus is hash-partitioned into shards and each vector is split into `m` parts. For a given query, each part of a
shard yields a list of partial scores, and a vector's score is the sum of its entries across those lists.

1. Take the top k entries of every list. The k-th highest score among them, across all shards, is a safe cutoff.
2. Send the cutoff to all shards. A vector that reaches the cutoff must score at least cutoff / m in some list, so each
   list only needs to return the entries at or above that uniform threshold.
3. Compute the exact scores of those candidates and rank them.

All lists of a shard are processed in one task, so only the cutoffs and k hits per query and shard cross the network.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    transform,
)

from fundloom.llm.frames import self_contained
from fundloom.llm.vectors import (
    SHARD_ROWS,
    to_matrix,
    select_top_hits,
    filter_finite_vectors,
    inner_products,
    rank_top_hits,
    scan_shards,
    squared_norm,
)
from fundloom.operators.groups import get_top_n_rows
from fundloom.session import materialize

# Below this squared norm, the inner product of any two vectors fits in 64 bits.
MAX_SQUARED_NORM = 2.0**62
# Partial scores are doubles, so lower the threshold by this fraction of the maximum score to allow for rounding error.
ROUNDING_TOLERANCE = 1e-12

HITS_SCHEMA = "query_id long, vec_id long, score long"


@self_contained
def exact_top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    scale: float = 1.0,
    parts: int = 2,
    shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return up to `k` hits per query by highest integer inner product (`query_id`, `rank`, `vec_id`, `score`).

    Both inputs need `vec_id` and `embedding` columns. Each component x is quantized to floor(`scale` * x), and shorter
    vectors are zero-padded. A query never matches its own id, and ties are broken by the smaller id. Rows rejected by
    `filter_finite_vectors` are excluded, as are vectors whose norm could overflow a 64-bit score. Other columns are
    ignored. The result is empty if either input is empty, and does not depend on `parts` or `shard_rows`.
    """
    # Only the first k duplicates of a vector can be hits. Keep one extra in case the query itself is among them.
    corpus = materialize(
        get_top_n_rows(
            _quantize_vectors(corpus, scale), "copy", ["vector"], ["vec_id"], k + 1
        ).drop("copy")
    )
    queries = materialize(
        _quantize_vectors(queries, scale).withColumnRenamed("vec_id", "query_id")
    )
    corpus_size, dimensions = corpus.agg(count("*"), F.max(size("vector"))).first()
    num_shards = max(math.ceil(corpus_size / shard_rows), 1)
    corpus = corpus.withColumn("shard", pmod(F.hash("vec_id"), lit(num_shards)))

    def search_all_shards(
        queries_df: DataFrame, choose: Callable[..., np.ndarray]
    ) -> DataFrame:
        probes = queries_df.withColumn(
            "shard", explode(sequence(lit(0), lit(num_shards - 1)))
        )
        return rank_top_hits(
            scan_shards(
                corpus,
                probes,
                partial(_score_candidates, choose, k, parts, dimensions or 0),
                HITS_SCHEMA,
            ),
            k,
        )

    initial_hits = search_all_shards(queries, partial(_select_top_entries, k))
    cutoffs = initial_hits.filter(col("rank") == k).select(
        "query_id", col("score").cast("double").alias("cutoff")
    )
    queries_with_cutoffs = materialize(
        queries.join(cutoffs, "query_id", "left").fillna(-math.inf, "cutoff")
    )
    hits = search_all_shards(
        queries_with_cutoffs, partial(_select_entries_above_threshold, parts)
    )
    return hits.select("query_id", "rank", "vec_id", "score")


def _quantize_vectors(df: DataFrame, scale: float) -> DataFrame:
    scaled_df = filter_finite_vectors(df).withColumn(
        "vector", transform("vector", lambda component: component * scale)
    )
    valid_df = scaled_df.filter(squared_norm("vector") < MAX_SQUARED_NORM)
    return valid_df.withColumn(
        "vector", transform("vector", lambda component: floor(component))
    )


def _score_candidates(
    choose: Callable[..., np.ndarray],
    k: int,
    parts: int,
    dimensions: int,
    shard: pa.Table,
    batches: list[pa.Table],
) -> Iterator[pa.Table]:
    """Yield each query's top `k` exact scores among the candidates `choose` selects from any partial score list."""
    vec_ids = shard["vec_id"].to_numpy()
    vectors = to_matrix(shard["vector"], dimensions)
    corpus_parts = np.array_split(vectors.astype(np.float64), parts, axis=1)
    max_norm = np.linalg.norm(vectors, axis=1).max(initial=0)
    for batch in batches:
        query_ids = batch["query_id"].to_numpy()
        queries = to_matrix(batch["vector"], dimensions)
        rounding = ROUNDING_TOLERANCE * max_norm * np.linalg.norm(queries, axis=1)
        candidate_mask = np.zeros((len(queries), len(vectors)), bool)
        for query_part, corpus_part in zip(
            np.array_split(queries.astype(np.float64), parts, axis=1),
            corpus_parts,
            strict=True,
        ):
            candidate_mask |= choose(query_part @ corpus_part.T, batch, rounding)
        query_idx, corpus_idx = np.nonzero(
            candidate_mask & (query_ids[:, None] != vec_ids)
        )
        scores = inner_products(queries, vectors, query_idx, corpus_idx)
        yield select_top_hits(
            {
                "query_id": query_ids[query_idx],
                "vec_id": vec_ids[corpus_idx],
                "score": scores,
            },
            k,
        )


def _select_top_entries(k: int, lists: np.ndarray, *_: object) -> np.ndarray:
    """Return a mask of the top `k` entries of each list, plus one in case the query itself is among them."""
    mask = np.full(lists.shape, lists.shape[1] <= k)
    if lists.shape[1] > k:
        np.put_along_axis(
            mask, np.argpartition(lists, -k - 1, axis=1)[:, -k - 1 :], True, axis=1
        )
    return mask


def _select_entries_above_threshold(
    parts: int, lists: np.ndarray, queries: pa.Table, rounding: np.ndarray
) -> np.ndarray:
    return lists >= (queries["cutoff"].to_numpy() / parts - rounding)[:, None]
