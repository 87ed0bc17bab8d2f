"""Eligibility rules and valuation for the holdings in a position snapshot."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from fundloom.books import CODES, BusinessCodes
from fundloom.functions.numbers import safe_divide
from fundloom.funds.snapshots import (
    FUND,
    FUND_DAY,
    get_latest_snapshots,
    get_snapshot_rows,
)
from fundloom.operators.groups import with_group_total
from fundloom.session import materialize


def market_value() -> Column:
    """Return a lot's market value at the mid price, falling back to the offer price and then the bid price."""
    return coalesce("mid_market_value", "off_market_value", "bid_market_value")


def get_eligibility_checks(codes: BusinessCodes = CODES) -> dict[str, Column]:
    """Return the predicates that a holding must satisfy, keyed by name. A null result fails, as in a WHERE clause."""
    is_accrual_only = (
        col("price_source").eqNullSafe(codes.accrual_price_source)
        & (col("accrued_interest") != 0)
        & (col("mid_position") == 0)
    )
    # An asset class is a code prefix. Comparing full codes gives the same order and allows Parquet predicate pushdown.
    main_code = col("fmc_code_main")
    alternate_code = col("fmc_code_alternate")
    is_class_consistent = (main_code < codes.first_security_class) | (
        alternate_code >= codes.first_security_class
    )
    is_excluded = reduce(
        or_,
        map(main_code.startswith, codes.excluded_asset_classes),
        main_code == codes.unclassified_asset,
    )
    return {
        "cash": col("secid") != codes.cash_marker,
        "accrual": ~is_accrual_only,
        "class": ~is_excluded & is_class_consistent,
    }


def filter_eligible_lots(
    positions: DataFrame, codes: BusinessCodes = CODES
) -> DataFrame:
    """Filter out cash lots, accrual-only lots and lots outside the reported asset classes."""
    return positions.filter(reduce(and_, get_eligibility_checks(codes).values()))


def get_snapshot_holdings(
    positions: DataFrame, snapshots: DataFrame, codes: BusinessCodes = CODES
) -> DataFrame:
    """Return the eligible lots of the given snapshots, including duplicates."""
    return get_snapshot_rows(filter_eligible_lots(positions, codes), snapshots).select(
        *FUND_DAY,
        "position_time",
        "iv_id",
        market_value().alias("market_value"),
        col("mid_position").alias("holding"),
        col("mid_price_local").alias("mkt_price"),
        "exch_rate_market",
    )


def get_latest_holdings(
    positions: DataFrame, codes: BusinessCodes = CODES
) -> DataFrame:
    """Return the eligible lots of each fund's latest snapshot."""
    return get_snapshot_holdings(
        positions, materialize(get_latest_snapshots(positions, codes)), codes
    )


def sum_value_by_instrument(holdings: DataFrame) -> DataFrame:
    """Sum `market_value` by fund and instrument, ignoring lots with a null instrument or value."""
    valued_lots = holdings.dropna(subset=["iv_id", "market_value"])
    return valued_lots.groupBy(FUND, "iv_id").agg(
        F.sum("market_value").alias("market_value")
    )


def compute_long_weights(holdings: DataFrame) -> DataFrame:
    """Compute each instrument's `weight` as its share of the total value of the fund's long lots."""
    long_values = sum_value_by_instrument(holdings.filter(col("market_value") > 0))
    return with_group_total(long_values, "total", "market_value", [FUND]).select(
        FUND, "iv_id", safe_divide(col("market_value"), col("total")).alias("weight")
    )
