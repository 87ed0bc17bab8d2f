"""Peer groups of funds with a similar sector mix, learned by k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from fundloom.books import CODES, BusinessCodes
from fundloom.functions.numbers import safe_divide
from fundloom.funds.snapshots import FUND
from fundloom.instruments.master import get_sector_periods
from fundloom.operators.groups import with_group_total
from fundloom.operators.joins import join_null_safe, join_validity_periods
from fundloom.operators.ordering import with_row_index
from fundloom.session import materialize


def compute_sector_weights(
    holdings: DataFrame, class_members: DataFrame, codes: BusinessCodes = CODES
) -> DataFrame:
    """Each `sector`'s `share` of the value of a fund's classified long lots; a lot counts once per period."""
    periods = get_sector_periods(class_members, codes).dropna(subset="sector")
    counted = periods.groupBy(periods.columns).count()
    classified = join_validity_periods(
        holdings.filter(col("market_value") > 0), counted, ["iv_id"], "position_date"
    )
    values = classified.groupBy(FUND, "sector").agg(
        expr("sum(market_value * count)").alias("value")
    )
    return with_group_total(values, "total", "value", [FUND]).select(
        FUND, "sector", safe_divide(col("value"), col("total")).alias("share")
    )


def assign_peer_groups(mix: DataFrame, groups: int = 8, seed: int = 1) -> DataFrame:
    """Each fund's `peer_group`, from 0. There are no more groups than there are different mixes."""
    vectors = materialize(_build_sparse_vectors(mix).sortWithinPartitions(FUND))
    groups = vectors.select("features").distinct().limit(groups).count()
    if groups < 2:
        return vectors.select(FUND, lit(0).alias("peer_group"))
    model = KMeans(
        k=groups, seed=seed, maxIter=50, solver="row", predictionCol="peer_group"
    ).fit(vectors)
    return model.transform(vectors).select(FUND, "peer_group")


def group_means(mix: DataFrame, assignments: DataFrame) -> DataFrame:
    """The `mean_share` of each sector over the funds of each peer group, where a fund without the sector has 0."""
    sums = (
        mix.join(assignments, FUND)
        .groupBy("peer_group", "sector")
        .agg(F.sum("share").alias("share"))
    )
    sizes = assignments.groupBy("peer_group").count()
    return sums.join(sizes, "peer_group").selectExpr(
        "peer_group", "sector", "share / count AS mean_share"
    )


def compute_centroid_distances(
    mix: DataFrame, assignments: DataFrame, means: DataFrame
) -> DataFrame:
    """Each fund's number of `sectors`, its `peer_group` and its Euclidean `distance` from that group's mean."""
    lengths = means.groupBy("peer_group").agg(
        count("*").alias("group_sectors"),
        expr("sum(mean_share * mean_share)").alias("group_square"),
    )
    # The sectors that the fund lacks contribute the rest of the mean's squared length.
    lacking = "IF(sectors = group_sectors, 0, greatest(group_square - held_square, 0))"
    return (
        mix.join(assignments, FUND)
        .join(means, ["peer_group", "sector"])
        .groupBy(FUND, "peer_group")
        .agg(
            count("*").cast("int").alias("sectors"),
            expr("sum(pow(share - mean_share, 2))").alias("held_difference"),
            expr("sum(mean_share * mean_share)").alias("held_square"),
        )
        .join(lengths, "peer_group")
        .selectExpr(
            FUND,
            "sectors",
            "peer_group",
            f"sqrt(held_difference + {lacking}) AS distance",
        )
    )


def _build_sparse_vectors(mix: DataFrame) -> DataFrame:
    """Each fund's shares as `features`, with one dimension for every sector."""
    sectors = materialize(
        with_row_index(mix.select("sector").distinct(), "dimension", [], ["sector"])
    )
    entries = sort_array(collect_list(struct("dimension", "share")))
    stored_form = struct(
        lit(0).alias("type"),
        lit(sectors.count()).alias("size"),
        entries["dimension"].alias("indices"),
        entries["share"].alias("values"),
    )
    # No built-in function makes a sparse vector, but the JSON reader does.
    vector = from_json(
        to_json(struct(stored_form.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )
    return (
        join_null_safe(mix, sectors, ["sector"])
        .groupBy(FUND)
        .agg(vector["vector"].alias("features"))
    )
