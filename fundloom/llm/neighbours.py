"""Approximate nearest neighbour search by inner product, using a priority search k-means tree (Muja and Lowe,
"Scalable nearest neighbor algorithms for high dimensional data", 2014).

The tree is fitted on a bounded sample and shipped to every task. Each vector is assigned to a leaf, and leaves are
packed into equal-sized shards, so a skewed leaf spans several shards. Each query is routed only to the shards of the
leaves it visits. The number of leaves to visit is calibrated against an exhaustive search on a sample of the queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, collect_list, exists, expr, size

from fundloom.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    ragged_indices,
)
from fundloom.llm.frames import is_in_hash_sample
from fundloom.llm.kmeans_tree import KMeansTree, fit_kmeans_tree
from fundloom.llm.vectors import (
    QUERIES_AT_ONCE,
    SHARD_ROWS,
    to_matrix,
    select_top_hits,
    filter_finite_vectors,
    inner_products,
    rank_top_hits,
    scan_shards,
)
from fundloom.session import materialize

# The number of visited leaves grows by this factor at each calibration step.
VISIT_GROWTH_FACTOR = 1.05
# Maximum rounding difference between a matrix product and the final score, relative to the largest possible score.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Layout:
    """Shard layout: the vectors of leaf `n` start at slot offset `slots[n]`, and each shard has `shard_rows` slots."""

    tree: KMeansTree
    slots: np.ndarray
    shard_rows: int


class VectorIndex(NamedTuple):
    """A sharded vector index. `entries` holds every valid vector with its `vec_id`, `leaf` and `shard`."""

    layout: Layout
    entries: DataFrame


class Calibration(NamedTuple):
    """The calibrated number of leaf `visits` and the `recall` it achieved on the sampled queries."""

    visits: int
    recall: float


def build_index(
    corpus: DataFrame,
    *,
    sample_size: int = 32_768,
    branching: int = 32,
    leaf_size: int = 32,
    shard_rows: int = SHARD_ROWS,
    seed: int = 0,
) -> VectorIndex:
    """Index all (`vec_id`, `embedding`) rows with a k-means tree fitted on up to about `sample_size` of them.

    Zero vectors and rows rejected by `filter_finite_vectors` are excluded. Shorter vectors are treated as zero-padded.
    Other columns are ignored, and empty input produces an index that returns no results.
    """
    spark = corpus.sparkSession
    vectors = materialize(_filter_valid_vectors(corpus), bulk=True)
    num_vectors, dimensions = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    sample = vectors.filter(
        is_in_hash_sample("vec_id", sample_size, num_vectors)
    ).toArrow()["vector"]
    tree = fit_kmeans_tree(
        to_matrix(sample, dimensions or 1), branching, leaf_size, seed
    )

    def assign_leaves(batch: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(to_matrix(batch, tree.dimensions)))

    limit_arrow_batch_size(spark)
    assigned_vectors = materialize(
        vectors.withColumn("leaf", arrow_udf(assign_leaves, "int")("vector")), bulk=True
    )
    # Safe to collect: the number of leaves is bounded by the number of sampled vectors.
    leaf_sizes = np.zeros(tree.leaf_count, np.int64)
    for leaf, count in assigned_vectors.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = count
    slots = lengths_to_offsets(leaf_sizes)
    # Balance the shard sizes so that the last shard is not a small remainder.
    shard_rows = (
        math.ceil(num_vectors / math.ceil(num_vectors / shard_rows))
        if num_vectors
        else shard_rows
    )
    leaf_ranges = spark.createDataFrame(
        pa.table(
            {
                "leaf": np.arange(len(leaf_sizes)),
                "first": slots[:-1],
                "size": leaf_sizes,
            }
        )
    )
    shard = expr(
        f"(first + pmod(xxhash64(vec_id, leaf), size)) div {shard_rows}"
    ).alias("shard")
    entries = assigned_vectors.join(broadcast(leaf_ranges), "leaf").select(
        "vec_id", "vector", "leaf", shard
    )
    return VectorIndex(Layout(tree, slots, shard_rows), entries)


def calibrate_leaf_visits(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    sample_size: int = 256,
) -> Calibration:
    """Increase the number of leaf visits until recall@k on about `sample_size` sampled queries reaches `recall`."""
    tree = index.layout.tree
    queries = _filter_valid_vectors(queries)
    sample = materialize(
        queries.filter(is_in_hash_sample("vec_id", sample_size, queries.count()))
    )
    ground_truth = (
        _search_index(index, sample, k, tree.leaf_count)
        .groupBy("query_id")
        .agg(collect_list("leaf"))
    )
    vectors_by_id = dict(sample.collect())
    # Zero-based rank of each true neighbour's leaf in its query's visit order.
    leaf_ranks = []
    for query_id, leaves in ground_truth.collect():
        query = to_matrix(pa.array([vectors_by_id[query_id]]), tree.dimensions)[0]
        leaf_ranks += np.argsort(list(tree.best_bins_first(query)))[leaves].tolist()
    visits = 1
    leaf_ranks = np.array(leaf_ranks or [0])
    while np.mean(leaf_ranks < visits) < min(recall, 1):
        visits = math.ceil(visits * VISIT_GROWTH_FACTOR)
    return Calibration(
        min(visits, tree.leaf_count), float(np.mean(leaf_ranks < visits))
    )


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, visits: int
) -> DataFrame:
    """Return the top `k` inner products (`query_id`, `rank`, `vec_id`, `score`) in each query's first `visits` leaves.

    More leaves are visited if needed, until the query has `k` candidates or all leaves are exhausted. Self-matches by
    id are excluded, and ties are broken by the smaller id. Scores are exact, in double precision. Queries follow the
    same input rules as `build_index`.
    """
    return _search_index(index, _filter_valid_vectors(queries), k, visits).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return filter_finite_vectors(df).filter(
        exists("vector", lambda component: component != 0)
    )


def _search_index(
    index: VectorIndex, queries: DataFrame, k: int, visits: int
) -> DataFrame:
    schema = "shard long, query_id long, vector array<double>, leaves array<int>"
    probes = materialize(
        queries.mapInArrow(
            partial(_route_queries_to_shards, index.layout, k, visits), schema
        ),
        bulk=True,
    )
    scan_fn = partial(_scan_leaves, k, index.layout.tree.dimensions)
    return rank_top_hits(
        scan_shards(
            index.entries,
            probes,
            scan_fn,
            "query_id long, vec_id long, score double, leaf int",
        ),
        k,
    )


def _select_leaves_to_visit(
    layout: Layout, query: np.ndarray, k: int, visits: int
) -> np.ndarray:
    leaf_sizes = np.diff(layout.slots)
    visit_order = layout.tree.best_bins_first(query)
    leaves = np.fromiter(islice(visit_order, visits), np.int32)
    while leaf_sizes[leaves].sum() <= k and len(leaves) < len(leaf_sizes):
        leaves = np.append(leaves, np.int32(next(visit_order)))
    return leaves[leaf_sizes[leaves] > 0]


def _route_queries_to_shards(
    layout: Layout, k: int, visits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one probe per query and target shard, listing the `leaves` to scan in that shard."""
    first_shard = layout.slots[:-1] // layout.shard_rows
    last_shard = (layout.slots[1:] - 1) // layout.shard_rows
    for batch in batches:
        probes, buffered_rows = [], 0
        for query_idx, query in enumerate(
            to_matrix(batch["vector"], layout.tree.dimensions)
        ):
            leaves = np.sort(_select_leaves_to_visit(layout, query, k, visits))
            leaf_indices, shard_offsets = ragged_indices(
                last_shard[leaves] - first_shard[leaves] + 1
            )
            shards, leaf_counts = np.unique(
                first_shard[leaves[leaf_indices]] + shard_offsets, return_counts=True
            )
            repeated_query = batch.take(np.full(len(shards), query_idx))
            leaves_per_shard = pa.ListArray.from_arrays(
                lengths_to_offsets(leaf_counts).astype(np.int32), leaves[leaf_indices]
            )
            probe = {
                "shard": shards,
                "query_id": repeated_query["vec_id"],
                "vector": repeated_query["vector"],
                "leaves": leaves_per_shard,
            }
            probes.append(pa.record_batch(probe))
            buffered_rows += len(shards)
            if buffered_rows >= QUERIES_AT_ONCE or query_idx == len(batch) - 1:
                yield pa.concat_batches(probes)
                probes, buffered_rows = [], 0


def _scan_leaves(
    k: int, dimensions: int, shard: pa.Table, batches: list[pa.Table]
) -> Iterator[pa.Table]:
    """Yield the top `k` hits for each probe among the vectors in its leaves."""
    shard = shard.sort_by("leaf")
    vec_ids = shard["vec_id"].to_numpy()
    leaves = shard["leaf"].to_numpy()
    vectors = to_matrix(shard["vector"], dimensions)
    shard_leaves, leaf_sizes = np.unique(leaves, return_counts=True)
    leaf_offsets = lengths_to_offsets(leaf_sizes)
    max_norm = np.linalg.norm(vectors, axis=1).max(initial=0)
    for batch in batches:
        query_ids = batch["query_id"].to_numpy()
        queries = to_matrix(batch["vector"], dimensions)
        probe_indices = pc.list_parent_indices(batch["leaves"]).to_numpy()
        probed_leaves = pc.list_flatten(batch["leaves"])
        visit_mask = np.zeros((len(shard_leaves) + 1, len(queries)), bool)
        visit_mask[
            pc.index_in(probed_leaves, pa.array(shard_leaves))
            .fill_null(len(shard_leaves))
            .to_numpy(),
            probe_indices,
        ] = True

        scores = np.full((len(queries), len(vectors)), -np.inf)
        for leaf_idx in np.flatnonzero(visit_mask[:-1].any(axis=1)):
            leaf_slice = slice(leaf_offsets[leaf_idx], leaf_offsets[leaf_idx + 1])
            scores[visit_mask[leaf_idx], leaf_slice] = (
                queries[visit_mask[leaf_idx]] @ vectors[leaf_slice].T
            )
        scores[query_ids[:, None] == vec_ids] = -np.inf
        is_candidate = scores > -np.inf
        if len(vectors) > k:
            tolerance = ROUNDING_TOLERANCE * max_norm * np.linalg.norm(queries, axis=1)
            is_candidate &= (
                scores >= (np.partition(scores, -k, axis=1)[:, -k] - tolerance)[:, None]
            )
        query_indices, vector_indices = np.nonzero(is_candidate)
        exact_scores = inner_products(queries, vectors, query_indices, vector_indices)
        yield select_top_hits(
            {
                "query_id": query_ids[query_indices],
                "vec_id": vec_ids[vector_indices],
                "score": exact_scores,
                "leaf": leaves[vector_indices],
            },
            k,
        )
