"""Exact top-k set similarity join by intersection size, avoiding a quadratic self-join on common items.

Rare items have few owners, so their overlaps are counted with a self-join. Each owner's common items are encoded as
a bitmask. Identical masks are scored once, block against block, and each task emits only its top matches.

A top match either shares a rare item or is a top match by common items alone: without a shared rare item, any peer
that outranks it on common items also outranks it overall. For pairs that share a rare item, the common-item overlap
is looked up only if it could change the ranking.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    md5,
    pmod,
    sequence,
    size,
    sort_array,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from fundloom.operators.groups import get_top_n_rows
from fundloom.operators.joins import join_null_safe
from fundloom.session import materialize

PAIR = ["owner", "peer"]
BLOCK_SETS = 8192
SETS_AT_ONCE = 256


def find_top_overlaps(
    owner_items: DataFrame, count: int, common_threshold: int = 128
) -> DataFrame:
    """Find the `count` peers that share the most items with each `owner`, given distinct (`owner`, `item`) rows.

    Returns `owner`, `peer`, `shared` and `rank`, with ties broken by ascending peer. An item is common if it has
    more than `common_threshold` owners. The threshold affects performance but not the result.
    """
    common_items = materialize(
        owner_items.groupBy("item").count().filter(col("count") > common_threshold)
    )
    rare_df = owner_items.join(common_items, "item", "left_anti")
    cooccurrences = rare_df.join(
        rare_df.select(col("owner").alias("peer"), "item"), "item"
    ).filter(col("owner") != col("peer"))
    pairs = cooccurrences.groupBy(PAIR).agg(F.count("*").alias("shared"))
    if not common_items.isEmpty():
        common_df = owner_items.join(common_items, "item", "left_semi")
        item_sets = materialize(
            common_df.groupBy("owner").agg(
                sort_array(collect_list("item")).alias("items")
            )
        )
        pairs = _add_common_items(materialize(pairs), item_sets, count)
    return _select_top_peers(pairs, count)


def _add_common_items(
    rare_pairs: DataFrame, item_sets: DataFrame, count: int
) -> DataFrame:
    # Skip the search for owners with fewer common items than their k-th best rare overlap: no new peer could rank.
    thresholded_sets = item_sets.join(
        _compute_overlap_thresholds(rare_pairs, count), "owner", "left"
    )
    item_sets = materialize(
        thresholded_sets.withColumn(
            "searches", size("items") >= zeroifnull("floor")
        ).drop("floor")
    )
    common_pairs = materialize(_find_top_peers_by_bitmask(item_sets, count))
    # Upper bound on the number of common items that an owner can share with any peer outside `common_pairs`.
    upper_bound = (
        when(col("searches"), zeroifnull("floor"))
        .otherwise(size("items"))
        .alias("ceiling")
    )
    upper_bounds = item_sets.join(
        _compute_overlap_thresholds(common_pairs, count), "owner", "left"
    ).select("owner", "items", upper_bound)

    all_pairs = rare_pairs.withColumn("settled", lit(False)).unionByName(
        common_pairs.withColumn("settled", lit(True))
    )
    candidates = materialize(
        all_pairs.groupBy(PAIR).agg(
            F.sum("shared").alias("shared"), bool_or("settled").alias("settled")
        )
    )
    bounds = upper_bounds.join(_compute_overlap_thresholds(candidates, count), "owner")
    can_reach_top_k = expr("ceiling > 0 AND shared + ceiling >= floor")
    unresolved_pairs = join_null_safe(
        candidates.filter("NOT settled"), bounds, ["owner"], where=can_reach_top_k
    )
    common_overlaps = join_null_safe(
        unresolved_pairs,
        item_sets.selectExpr("owner AS peer", "items AS peer_items"),
        ["peer"],
    ).select(*PAIR, size(array_intersect("items", "peer_items")).alias("shared"))
    return (
        candidates.drop("settled")
        .union(common_overlaps)
        .groupBy(PAIR)
        .agg(F.sum("shared").alias("shared"))
    )


def _find_top_peers_by_bitmask(item_sets: DataFrame, count: int) -> DataFrame:
    """Find the top peers of each owner flagged `searches`, considering only the `items` in `item_sets`."""
    item_sets = item_sets.withColumn("kind", unhex(md5(to_json("items"))))
    # Ties go to the smallest peer, so keep only the first `count` owners of identical sets, plus one for self-matches.
    peers = materialize(
        get_top_n_rows(item_sets, "place", ["kind"], ["owner"], count + 1).selectExpr(
            "owner AS peer", "items"
        )
    )
    query_sets = (
        item_sets.filter("searches").select("kind", "items").dropDuplicates(["kind"])
    )
    num_blocks = math.ceil(peers.count() / BLOCK_SETS)
    block_ids = explode(sequence(lit(0), lit(num_blocks - 1)))
    query_blocks = query_sets.select(
        "*",
        pmod(F.hash("kind"), lit(num_blocks)).alias("row"),
        block_ids.alias("column"),
    )
    peer_blocks = peers.select(
        "*",
        block_ids.alias("row"),
        pmod(F.hash("peer"), lit(num_blocks)).alias("column"),
    )

    def build_bitmasks(item_lists: pa.ChunkedArray, vocabulary: pa.Array) -> np.ndarray:
        """Encode each list as a column of 64-bit words, with one bit per item in `vocabulary`."""
        bit_idx = (
            pc.index_in(pc.list_flatten(item_lists), vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        bit_idx, list_idx = (
            bit_idx[bit_idx >= 0].astype(np.uint64),
            pc.list_parent_indices(item_lists).to_numpy()[bit_idx >= 0],
        )
        words = np.zeros((len(vocabulary) // 64 + 1, len(item_lists)), np.uint64)
        np.bitwise_or.at(words, (bit_idx // 64, list_idx), 1 << bit_idx % 64)
        return words

    def score_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by([("peer", "descending")])
        vocabulary = pc.unique(pc.list_flatten(queries["items"]))
        query_masks = build_bitmasks(queries["items"], vocabulary)
        peer_masks = build_bitmasks(candidates["items"], vocabulary)
        # Scores pack the overlap into the high 32 bits and the peer index into the low 32, so higher is better.
        top_scores = np.zeros((len(queries), min(count + 1, len(candidates))), np.int64)
        for start in range(0, len(queries) if len(candidates) else 0, SETS_AT_ONCE):
            batch = slice(start, start + SETS_AT_ONCE)
            overlaps = np.zeros((len(top_scores[batch]), len(candidates)), np.int64)
            for query_word, peer_word in zip(query_masks, peer_masks, strict=True):
                nonzero_idx = np.flatnonzero(query_word[batch])
                overlaps[nonzero_idx] += np.bitwise_count(
                    query_word[batch][nonzero_idx, None] & peer_word
                )
            top_scores[batch] = np.partition(
                overlaps << 32 | np.arange(len(candidates)), -top_scores.shape[1]
            )[:, -top_scores.shape[1] :]
        query_idx, score_idx = np.nonzero(top_scores >> 32)
        overlaps, peer_idx = np.divmod(top_scores[query_idx, score_idx], 1 << 32)
        return pa.table(
            {
                "kind": queries["kind"].take(query_idx),
                "peer": candidates["peer"].take(peer_idx),
                "shared": overlaps,
            }
        )

    schema = f"kind binary, peer {dict(peers.dtypes)['peer']}, shared bigint"
    scored = (
        query_blocks.groupBy("row", "column")
        .cogroup(peer_blocks.groupBy("row", "column"))
        .applyInArrow(score_block, schema)
    )
    matches = get_top_n_rows(
        scored, "place", ["kind"], [desc("shared"), "peer"], count + 1
    )
    pairs = join_null_safe(
        item_sets.filter("searches"),
        matches,
        ["kind"],
        where=col("owner") != col("peer"),
    )
    return _select_top_peers(pairs, count).select(*PAIR, "shared")


def _compute_overlap_thresholds(pairs: DataFrame, count: int) -> DataFrame:
    """Return the smallest overlap among each owner's top `count` matches as `floor`, or 0 if it has fewer matches."""
    threshold = when(F.count("*") == count, F.min("shared")).otherwise(0)
    return (
        _select_top_peers(pairs, count).groupBy("owner").agg(threshold.alias("floor"))
    )


def _select_top_peers(pairs: DataFrame, count: int) -> DataFrame:
    return get_top_n_rows(pairs, "rank", ["owner"], [desc("shared"), "peer"], count)
