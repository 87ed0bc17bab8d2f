"""Look-through analysis: resolve fund-of-funds holdings into weights in the underlying instruments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, when

from fundloom.funds.snapshots import FUND
from fundloom.operators.columns import union_by_name
from fundloom.operators.joins import join_null_safe
from fundloom.session import materialize

# Truncate the lineage at this interval to keep query plans small and limit recomputation after an executor loss.
LEVELS_PER_CHECKPOINT = 3


def find_fund_units(
    weights: DataFrame, funds: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Map each instrument that is a share class of a fund in `weights` to that fund's code (`unit_of`).

    If several funds match, the smallest code is used.
    """
    funds_with_weights = funds.join(
        weights.select(col(FUND).alias("code")).distinct(), "code", "left_semi"
    )
    share_classes = funds_with_weights.select(
        "code", explode("share_classes.isin").alias("isin")
    )
    issuers = share_classes.groupBy("isin").agg(F.min("code").alias("code")).dropna()
    return (
        join_null_safe(lookups, issuers, ["isin"])
        .groupBy("iv_id")
        .agg(F.min("code").alias("unit_of"))
    )


def compute_look_through_weights(
    weights: DataFrame, funds: DataFrame, lookups: DataFrame, levels: int = 10
) -> DataFrame:
    """Expand fund units into the held funds' weights, up to `levels` deep. Each fund's weights still sum to 1.

    Units still unresolved at that depth, for example due to a cycle, are kept as instruments. Only the fund-to-fund
    stakes are traversed iteratively; the much larger set of instruments is joined once, at the end.
    """
    if levels < 1:
        return weights
    weights = materialize(weights)
    holdings = join_null_safe(
        weights,
        materialize(find_fund_units(weights, funds, lookups)),
        ["iv_id"],
        "left",
    )
    is_unit = col("unit_of").isNotNull()

    direct_stakes = materialize(
        holdings.filter(is_unit)
        .groupBy(FUND, "unit_of")
        .agg(F.sum("weight").alias("weight"))
    )
    # A held fund's instruments contribute at every level, but the units it holds remain only at the deepest level.
    stake = when(is_unit, col("unresolved")).otherwise(col("stake"))
    indirect_weights = join_null_safe(
        holdings,
        _compute_transitive_stakes(direct_stakes, levels),
        [FUND],
        where=stake.isNotNull(),
    ).select(
        col("holder").alias(FUND), "iv_id", (stake * col("weight")).alias("weight")
    )
    direct_weights = holdings.filter(~is_unit).select(FUND, "iv_id", "weight")
    return (
        direct_weights.unionByName(indirect_weights)
        .groupBy(FUND, "iv_id")
        .agg(F.sum("weight").alias("weight"))
    )


def _compute_transitive_stakes(direct_stakes: DataFrame, levels: int) -> DataFrame:
    """Sum each `holder`'s `stake` in a fund over all paths of up to `levels` hops.

    `unresolved` is the part of the stake that comes from paths of exactly `levels` hops.
    """
    one_hop = direct_stakes.toDF("holder", FUND, "stake")
    stakes = one_hop.withColumn("unresolved", col("stake"))
    for level in range(1, levels):
        extended_paths = stakes.join(direct_stakes, FUND).selectExpr(
            "holder",
            f"unit_of AS {FUND}",
            "stake * weight AS stake",
            "unresolved * weight AS unresolved",
        )
        stakes = (
            union_by_name([extended_paths, one_hop])
            .groupBy("holder", FUND)
            .agg(F.sum("stake").alias("stake"), F.sum("unresolved").alias("unresolved"))
        )
        if level % LEVELS_PER_CHECKPOINT == 0:
            stakes = materialize(stakes)
    return stakes
