"""Shared vector search helpers: vector validation, and cogrouping query blocks with corpus shards of bounded size."""

from collections.abc import Callable, Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fundloom.llm.batches import ragged_indices
from fundloom.llm.frames import deduplicate_by_key
from fundloom.operators.groups import get_top_n_rows
from fundloom.session import materialize

# A task holds one shard and one block of queries in memory, and scores the queries in small batches.
SHARD_ROWS = 8192
BLOCK_QUERIES = 8192
QUERIES_AT_ONCE = 128


def filter_finite_vectors(rows: DataFrame) -> DataFrame:
    """Return one row per `vec_id`, with its `embedding` cast to a `vector` column of doubles.

    Rows are deduplicated by id, keeping the greatest vector. Rows with a null id are dropped, as are vectors that are
    null or contain a null or non-finite component.
    """
    rows = rows.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    rows = deduplicate_by_key(rows.dropna(subset="vec_id"), "vec_id", "vector")
    return rows.filter(
        forall("vector", lambda component: F.abs(component) < float("inf"))
    )


def squared_norm(vector: str) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `dimensions`. Inner products with the corpus are unchanged."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    if (lengths == dimensions).all():
        return components.reshape(len(vectors), dimensions)
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max())), components.dtype)
    matrix[ragged_indices(lengths)] = components
    return matrix[:, :dimensions]


def inner_products(
    queries: np.ndarray,
    corpus: np.ndarray,
    query_idx: np.ndarray,
    corpus_idx: np.ndarray,
) -> np.ndarray:
    """Compute the inner product for each index pair, summing in component order so identical vectors tie exactly."""
    total = np.zeros(len(query_idx), corpus.dtype)
    for query_components, corpus_components in zip(queries.T, corpus.T, strict=True):
        total += query_components[query_idx] * corpus_components[corpus_idx]
    return total


def select_top_hits(hits: Mapping[str, np.ndarray], count: int) -> pa.Table:
    """Return the top `count` hits per `query_id` by `score`, breaking ties by the smaller `vec_id`."""
    order = np.lexsort((hits["vec_id"], -hits["score"], hits["query_id"]))
    _, ranks = ragged_indices(np.unique(hits["query_id"], return_counts=True)[1])
    return pa.table(dict(hits)).take(order[ranks < count])


def rank_top_hits(hits: DataFrame, count: int) -> DataFrame:
    """Select hits as `select_top_hits` does, but across all shards, and add a 1-based `rank`."""
    return get_top_n_rows(hits, "rank", ["query_id"], [desc("score"), "vec_id"], count)


def scan_shards(
    corpus: DataFrame,
    probes: DataFrame,
    scan_fn: Callable[[pa.Table, list[pa.Table]], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Apply `scan_fn` to each `shard` of the corpus and small batches of its probes, which must have a `query_id`.

    To bound the number of probes per task, they are hash-partitioned into blocks and the shard is replicated per block.
    """

    def scan_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        batches = [
            block.slice(offset, QUERIES_AT_ONCE)
            for offset in range(0, len(block), QUERIES_AT_ONCE)
        ]
        return pa.concat_tables(scan_fn(shard, batches or [block]))

    block_counts = materialize(
        probes.groupBy("shard").agg(ceil(F.count("*") / BLOCK_QUERIES).alias("blocks"))
    )
    replicated_corpus = corpus.join(block_counts, "shard").withColumn(
        "block", explode(sequence(lit(1), "blocks"))
    )
    partitioned_probes = probes.join(block_counts.toDF(*block_counts.columns), "shard")
    partitioned_probes = partitioned_probes.withColumn(
        "block", pmod(xxhash64("query_id"), col("blocks")) + 1
    )
    return (
        replicated_corpus.groupBy("shard", "block")
        .cogroup(partitioned_probes.groupBy("shard", "block"))
        .applyInArrow(scan_block, schema)
    )
