"""Transformations on the versioned ledger, which stores every version of an entry while reports need the latest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    date_diff,
    expr,
    max_by,
    struct,
    trunc,
    when,
)

from fundloom.books import AMOUNT_TYPE, CODES, TOTAL_TYPE, BusinessCodes
from fundloom.operators.groups import find_first_of_duplicates
from fundloom.operators.joins import join_null_safe
from fundloom.operators.ordering import RunningAggregate, running, with_running_sum

VERSION_CHAIN_KEY = "applied_transaction_id"
GROSS_AMOUNT = "unconverted_gross_amount"
# Columns whose changes are reported in the amendment audit trail.
AUDITED_COLUMNS = (
    "fund_code",
    "iv_id",
    "transaction_type",
    "tst_code",
    "trade_date",
    "settlement_date",
    GROSS_AMOUNT,
)


def is_income(codes: BusinessCodes = CODES) -> Column:
    """Return a predicate that matches non-void, non-zero dividend and interest payments."""
    return (
        col("transaction_type").isin(*codes.income_types)
        & (col("tst_code") != codes.void_status)
        & (col(GROSS_AMOUNT) != 0)
    )


def get_current_versions(
    transactions: DataFrame,
    columns: Sequence[str],
    condition: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `columns` of the latest version (highest `id`) in each version chain, if it satisfies `condition`.

    Versions with a null chain key form a single chain. A version that fails `condition` still supersedes earlier
    ones, so the filter cannot be applied before the aggregation, but only that version's id needs to be shuffled.
    """
    latest_version = max_by(when(condition, struct(*columns)), "id").alias("current")
    return (
        transactions.groupBy(*by, VERSION_CHAIN_KEY)
        .agg(latest_version)
        .dropna(subset="current")
        .select(*by, "current.*")
    )


def find_amendments(
    transactions: DataFrame, audited_columns: Sequence[str] = AUDITED_COLUMNS
) -> DataFrame:
    """Compare each version with its predecessor, returning the days elapsed, `changed` columns and amount change.

    Only chains with multiple versions are sorted. Versions with a null chain key are ignored.
    """
    compared_columns = list(
        dict.fromkeys(
            ["id", "fund_code", "transaction_date", GROSS_AMOUNT, *audited_columns]
        )
    )
    versions_df = transactions.dropna(subset=VERSION_CHAIN_KEY).select(
        VERSION_CHAIN_KEY, *compared_columns
    )
    amended_df = join_null_safe(
        versions_df,
        find_first_of_duplicates(versions_df, "first_id", [VERSION_CHAIN_KEY], "id"),
        [VERSION_CHAIN_KEY],
        "left_semi",
    )
    with_previous_df = running(
        amended_df,
        [VERSION_CHAIN_KEY],
        ["id"],
        {"previous": RunningAggregate(F.max, struct(*compared_columns))},
        inclusive=False,
    )
    previous = col("previous")
    changed_columns = [
        when(~col(name).eqNullSafe(previous[name]), name) for name in audited_columns
    ]
    return with_previous_df.dropna(subset="previous").select(
        "id",
        previous["id"].alias("previous_id"),
        VERSION_CHAIN_KEY,
        "fund_code",
        date_diff("transaction_date", previous["transaction_date"]).alias("days_later"),
        concat_ws(",", *changed_columns).alias("changed"),
        (col(GROSS_AMOUNT) - previous[GROSS_AMOUNT])
        .cast(AMOUNT_TYPE)
        .alias("amount_change"),
    )


def compute_monthly_income(
    transactions: DataFrame, codes: BusinessCodes = CODES, trailing_months: int = 12
) -> DataFrame:
    """Aggregate income by fund, price currency and settlement month, with a rolling total over calendar months."""
    group_keys = ["fund_code", "ccy_code_price"]
    condition = (
        is_income(codes)
        & col("fund_code").isNotNull()
        & col("settlement_date").isNotNull()
    )
    payments = get_current_versions(
        transactions, [*group_keys, "settlement_date", GROSS_AMOUNT], condition
    )
    month_window = Window.partitionBy(group_keys).orderBy(
        expr("12 * year(month_start) + month(month_start)")
    )
    return (
        payments.groupBy(
            *group_keys, trunc("settlement_date", "month").alias("month_start")
        )
        .agg(
            count("*").alias("payments"),
            F.sum(GROSS_AMOUNT).cast(AMOUNT_TYPE).alias("income"),
        )
        .withColumn(
            "trailing_income",
            F.sum("income").over(month_window.rangeBetween(1 - trailing_months, 0)),
        )
    )


def running_balances(transactions: DataFrame) -> DataFrame:
    """Compute running control totals over all versions in booking order, both overall and per fund and currency."""
    group_keys = ["fund_code", "ccy_code_price"]
    amounts = transactions.select("id", *group_keys, col(GROSS_AMOUNT).alias("amount"))
    totals = with_running_sum(
        amounts,
        "ledger_total",
        "amount",
        [],
        ["id"],
        subtotals={"fund_total": group_keys},
    )
    return totals.withColumns(
        {name: col(name).cast(TOTAL_TYPE) for name in ("ledger_total", "fund_total")}
    )


def get_latest_tickers(transactions: DataFrame) -> DataFrame:
    """Return the most recently booked non-null `ticker` for each instrument."""
    non_null_df = transactions.dropna(subset=["iv_id", "ticker"])
    return non_null_df.groupBy("iv_id").agg(max_by("ticker", "id").alias("ticker"))
