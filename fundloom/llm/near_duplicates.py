"""Near-duplicate detection with bottom-k sketches (Broder, "On the resemblance and containment of documents", 1997).

All shingles are hashed with a single hash function, and a document's sketch is its k smallest hashes. Documents with
identical shingle sets collapse into one node. An inverted index over the sketch values generates candidate pairs, the
union sketch estimates their Jaccard similarity, and pairs that pass are verified against the full shingle sets.

Posting lists that are too long for all-pairs comparison, due to boilerplate or large duplicate groups, are not
truncated. Their nodes are reindexed on all their shingles, which gives an exact similarity bound (Xiao et al.,
"Efficient similarity joins for near duplicate detection", WWW 2008), and are compared with a few leaders per iteration
until no posting list can merge any more components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    min_by,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from fundloom.functions.names import quoted
from fundloom.llm.batches import to_list_array, map_text_batches
from fundloom.llm.frames import get_texts_by_id, deduplicate_by_key, self_contained
from fundloom.llm.words import hash_ngrams, split_words
from fundloom.operators.components import connected_components
from fundloom.operators.joins import join_null_safe
from fundloom.session import materialize, materialize_keys

# The number of leaders sampled per long posting list grows by this factor each iteration, up to MAX_LEADERS.
LEADER_GROWTH = 32
MAX_LEADERS = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: two documents match if the Jaccard similarity of their shingle sets is at least `percent`%.

    `miss_chance` bounds the false negative probability of the sketch filter. `short_list` is the maximum posting list
    length for direct all-pairs comparison; it does not affect the result.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-9
    short_list: int = 32

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or self.shingle_words < 1
            or self.sketch_size < 1
        ):
            raise ValueError(f"Not a usable similarity: {self}")

    def least_overlap(self) -> int:
        """Return a matching pair's minimum overlap in a full union sketch, with confidence 1 - `miss_chance`."""
        size = self.sketch_size
        threshold = self.percent / 100
        binomial_pmf = (
            math.comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size + 1)
        )
        return next(
            n
            for n, cdf in enumerate(accumulate(binomial_pmf))
            if cdf > self.miss_chance
        )


@self_contained
def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `n_shingles`, `component_id` (smallest id in the connected component) and a `kept` flag per `doc_id`.

    Texts are tokenized on ASCII whitespace, and only A-Z is lowercased. A text shorter than one shingle yields a single
    shingle; a null or blank text yields none and matches nothing. Texts are never truncated, and shingles are compared
    by 64-bit hash. Rows with a null id are dropped, and duplicate ids resolve to the maximum text. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = get_texts_by_id(documents)
    schema = "doc_id long, n_shingles long, fingerprint binary, sketch array<long>"
    sketches = materialize(
        map_text_batches(texts, partial(_compute_sketches, similarity), schema)
    )
    nodes = materialize(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), first("sketch").alias("sketch"))
    )
    doc_nodes = join_null_safe(
        sketches.drop("sketch"), nodes.drop("sketch"), ["fingerprint"], "left"
    )
    component_id = coalesce("component", "node", "doc_id")
    return join_null_safe(
        doc_nodes,
        _find_duplicate_components(nodes, texts, similarity),
        ["node"],
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest id. All columns and null-id rows are kept."""
    documents = deduplicate_by_key(documents, "doc_id", "text")
    duplicate_ids = (
        near_duplicate_groups(documents, similarity)
        .filter(~col("kept"))
        .select("doc_id")
    )
    return documents.join(
        materialize_keys(duplicate_ids), "doc_id", "left_anti"
    ).select(*map(quoted, documents.columns))


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = split_words(pc.ascii_lower(texts))
    pad_width = shingle_words - 1
    # Zero-pad each text so that a short text still produces one full shingle.
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], pad_width), 0
    )
    shingles = hash_ngrams(padded_hashes, shingle_words).view(np.int64)
    starts = words.offsets[:-1] + pad_width * np.arange(len(texts))
    counts = np.maximum(words.counts() - pad_width, words.counts() > 0)
    return [
        _deduplicate_sorted(shingles[start : start + count])
        for start, count in zip(starts, counts, strict=True)
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _compute_sketches(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "sketch": to_list_array(
                [shingles[: similarity.sketch_size] for shingles in sets]
            ),
        }
    )


def _compute_full_shingle_sets(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    sets = to_list_array(compute_shingle_sets(batch["text"], similarity.shingle_words))
    yield pa.record_batch(
        {"node": batch["node"], "crowded": batch["crowded"], "shingles": sets}
    )


def _find_duplicate_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `component` of each `node` that is connected to a node with a smaller id."""
    prefix_filter = (
        col("remaining") * similarity.sketch_size
        >= col("size") * similarity.least_overlap()
    )
    postings = materialize(_build_inverted_index(nodes, "sketch").filter(prefix_filter))
    is_long_list = col("length") > similarity.short_list
    candidate_nodes = materialize_keys(
        postings.groupBy("node").agg(bool_or(is_long_list).alias("crowded"))
    )
    sets = map_text_batches(
        texts.withColumnRenamed("doc_id", "node").join(candidate_nodes, "node"),
        partial(_compute_full_shingle_sets, similarity),
        "node long, crowded boolean, shingles array<long>",
    )
    sets = materialize(
        sets.withColumn("sketch", F.slice("shingles", 1, similarity.sketch_size))
    )

    exact_postings = materialize(
        _build_exact_postings(sets.filter("crowded"), similarity)
    )
    leaders = _select_central_leaders(exact_postings)
    leader_count = 1
    pairs = _generate_candidate_pairs(postings.filter(~is_long_list)).unionByName(
        _pair_with_leaders(exact_postings, leaders)
    )
    components = connected_components(_links(pairs, sets, similarity))
    while not exact_postings.isEmpty():
        # Each leader has been compared with every candidate in its posting list, so it can be removed from that list.
        exact_postings = materialize(
            _find_unresolved_postings(
                exact_postings.join(leaders, ["value", "node"], "left_anti"), components
            )
        )
        leader_candidates = materialize(
            _find_candidates_outside_main_component(exact_postings)
        )
        if leader_candidates.isEmpty():
            break
        leader_count = min(leader_count * LEADER_GROWTH, MAX_LEADERS)
        leaders = _sample_leaders(leader_candidates, leader_count)
        edges = materialize(
            _links(
                _pair_with_leaders(exact_postings, leaders),
                sets.filter("crowded"),
                similarity,
            )
        )
        components = (
            components
            if edges.isEmpty()
            else connected_components(edges.union(components))
        )
    return components


def _build_inverted_index(nodes: DataFrame, values: str) -> DataFrame:
    """Return one posting per node and `value` shared with another node, along with the posting list's `length`.

    `size` is the node's total number of values, and `remaining` counts the current value plus the more frequent ones.
    If this is the rarest value two nodes share, their overlap is at most `remaining`, so postings where it is too low
    can be pruned without losing a match (prefix filtering).
    """
    postings = nodes.select("node", F.size(values).cast("long").alias("size"), values)
    postings = postings.select("node", "size", explode(values).alias("value"))
    list_lengths = (
        postings.groupBy("value")
        .agg(F.count("*").alias("length"))
        .filter(col("length") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("length"), "value")
    return join_null_safe(postings, list_lengths, ["value"]).withColumn(
        "remaining", row_number().over(frequency_window).cast("long")
    )


def _generate_candidate_pairs(postings: DataFrame) -> DataFrame:
    posting_lists = postings.groupBy("value").agg(collect_list("node").alias("nodes"))
    return (
        posting_lists.select("nodes", explode("nodes").alias("node"))
        .select("node", explode("nodes").alias("neighbour"))
        .filter(col("node") > col("neighbour"))
    )


def _build_exact_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index the full shingle sets. `reach` is the largest set size that the remaining shingles can still match."""
    percent = similarity.percent
    return (
        _build_inverted_index(sets, "shingles")
        .filter(col("remaining") * 100 >= col("size") * percent)
        .withColumn("reach", expr(f"remaining * {100 + percent} div {percent} - size"))
        .select("value", "node", "size", "reach", col("node").alias("component"))
    )


def _leader_sort_key() -> Column:
    """Return a sort key that ranks first the node with the least unique content, the likeliest to match the others."""
    return struct(col("size") - col("reach"), "node")


def _select_central_leaders(postings: DataFrame) -> DataFrame:
    leaders = postings.groupBy("value").agg(
        min_by(struct(*postings.columns), _leader_sort_key()).alias("leader")
    )
    return materialize(leaders.select("leader.*"))


def _sample_leaders(postings: DataFrame, count: int) -> DataFrame:
    """Hash-sample about `count` postings per list, and at least one. A node has the same hash in all its lists."""
    hashed_postings = postings.withColumn("lot", xxhash64("node").cast("double"))
    min_hash, max_hash = F.min("lot"), F.max("lot")
    thresholds = hashed_postings.groupBy("value").agg(
        (min_hash + (max_hash - min_hash) * (count + 1) / F.count("*")).alias("bound")
    )
    return materialize(
        join_null_safe(
            hashed_postings,
            thresholds,
            ["value"],
            "left_semi",
            col("lot") <= col("bound"),
        )
    )


def _pair_with_leaders(postings: DataFrame, leaders: DataFrame) -> DataFrame:
    leaders = leaders.select(
        "value", struct("node", "size", "reach", "component").alias("leader")
    )
    is_candidate = expr(
        "size <= leader.reach AND leader.size <= reach AND component != leader.component"
    )
    return join_null_safe(postings, leaders, ["value"], where=is_candidate).select(
        greatest("node", "leader.node").alias("node"),
        least("node", "leader.node").alias("neighbour"),
    )


def _find_unresolved_postings(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Return postings whose list spans multiple components. `main` is the component of the list's most central node."""
    postings = join_null_safe(
        postings.select("value", "node", "size", "reach"), components, ["node"], "left"
    )
    postings = postings.withColumn("component", coalesce("component", "node"))
    list_summaries = postings.groupBy("value").agg(
        min_by("component", _leader_sort_key()).alias("main"),
        (F.min("component") < F.max("component")).alias("mixed"),
    )
    return join_null_safe(
        postings, list_summaries.filter("mixed").drop("mixed"), ["value"]
    )


def _find_candidates_outside_main_component(postings: DataFrame) -> DataFrame:
    """Return matchable postings outside their list's main component, where every missing edge has an endpoint."""
    max_reach_by_size = postings.groupBy(
        "value", col("size").alias("partner_size")
    ).agg(F.max("reach").alias("partner_reach"))
    is_candidate = expr("size <= partner_reach AND partner_size <= reach")
    return join_null_safe(
        postings.filter(col("component") != col("main")),
        max_reach_by_size,
        ["value"],
        "left_semi",
        is_candidate,
    )


def _links(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter candidate pairs by their union sketch estimate, then verify them against the full shingle sets."""
    union_sketch = F.slice(
        sort_array(array_union("ours", "theirs")), 1, similarity.sketch_size
    )
    intersection = array_intersect("ours", "theirs")
    jaccard_estimate = F.size(array_intersect(union_sketch, intersection)) / F.size(
        union_sketch
    )
    filtered_pairs = _join_pair_sets(pairs.distinct(), sets, "sketch").filter(
        jaccard_estimate >= similarity.least_overlap() / similarity.sketch_size
    )
    # 100 * overlap >= percent * (total_size - overlap), rearranged so that the intersection is computed only once.
    total_size = F.size("ours").cast("long") + F.size("theirs")
    is_match = (
        F.size(intersection).cast("long") * (100 + similarity.percent)
        >= total_size * similarity.percent
    )
    return (
        _join_pair_sets(filtered_pairs, sets, "shingles")
        .filter(is_match)
        .select("node", "neighbour")
    )


def _join_pair_sets(pairs: DataFrame, sets: DataFrame, values: str) -> DataFrame:
    node_values = sets.select("node", values)
    pairs = pairs.select("node", "neighbour").join(
        node_values.toDF("node", "ours"), "node"
    )
    return pairs.join(node_values.toDF("neighbour", "theirs"), "neighbour")
