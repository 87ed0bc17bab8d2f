"""Ledger views and data quality checks that help analysts trace the income extract back to its source rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, when

from fundloom.books import CODES, DEFAULT_AS_OF
from fundloom.functions.dates import format_day
from fundloom.funds.extracts import get_fund_group_members, filter_lookback_window
from fundloom.ledger.entries import (
    VERSION_CHAIN_KEY,
    GROSS_AMOUNT,
    get_current_versions,
    is_income,
)
from fundloom.operators.groups import get_latest_rows, flag_duplicates
from fundloom.operators.joins import join_datasets
from fundloom.operators.validation import Rule, flag_violations, explode_violations
from fundloom.sources.tables import read_table

SUMMARY_COLUMNS = [
    "id",
    "transaction_number",
    "fund_code",
    "iv_id",
    "transaction_type",
    "tst_code",
    GROSS_AMOUNT,
]


def recent_transactions(
    spark: SparkSession, books: str, as_of: date = DEFAULT_AS_OF, days: int = 720
) -> DataFrame:
    """Return the transactions within the income extract's lookback window."""
    return filter_lookback_window(_ledger(spark, books), as_of, days).select(
        *SUMMARY_COLUMNS, "transaction_date", "trade_date"
    )


def income_versions(spark: SparkSession, books: str) -> DataFrame:
    """Return all dividend and interest versions, including superseded ones."""
    return _ledger(spark, books).filter(is_income()).select(SUMMARY_COLUMNS)


def current_entries(spark: SparkSession, books: str) -> DataFrame:
    """Return the current version of every entry, including voided ones."""
    return get_latest_rows(
        _ledger(spark, books).select(VERSION_CHAIN_KEY, *SUMMARY_COLUMNS),
        [VERSION_CHAIN_KEY],
        ["id"],
    )


def group_transactions(
    spark: SparkSession, books: str, group: str | None = None
) -> DataFrame:
    """Return the transactions of funds in `group` (any group by default), each exactly once."""
    member_funds = get_fund_group_members(read_table(spark, books, "funds"), group)
    return (
        _ledger(spark, books)
        .join(member_funds, "fund_code", "left_semi")
        .select(SUMMARY_COLUMNS)
    )


def amendment_flags(spark: SparkSession, books: str) -> DataFrame:
    """Return every transaction, flagged if it duplicates an earlier transaction number."""
    transaction_numbers = _ledger(spark, books).select("id", "transaction_number")
    return flag_duplicates(
        transaction_numbers, "is_amendment", ["transaction_number"], "id"
    )


def repeated_numbers(spark: SparkSession, books: str) -> DataFrame:
    """Return violations of the uniqueness constraint on the transaction number."""
    return _find_rule_violations(spark, books, Rule("unique", ["transaction_number"]))


def missing_values(spark: SparkSession, books: str) -> DataFrame:
    """Return violations of the not-null constraints on fund, instrument and amount."""
    return _find_rule_violations(
        spark, books, Rule("not_null", ["fund_code", "iv_id", GROSS_AMOUNT])
    )


def key_violations(spark: SparkSession, books: str) -> DataFrame:
    """Return primary key violations, checking the id and the transaction number independently."""
    return _find_rule_violations(spark, books, Rule("primary_key", [0, 1]))


def amount_differences(spark: SparkSession, books: str) -> DataFrame:
    """Return the difference between the absolute booked amount and the absolute value of quantity times price."""
    priced_amount = col("shares_par_value") * col("unconverted_unit_price")
    difference = F.abs(GROSS_AMOUNT) - F.abs(priced_amount)
    return _ledger(spark, books).select(
        "id", priced_amount.alias("priced_amount"), difference.alias("difference")
    )


def settlement_deadlines(
    spark: SparkSession,
    books: str,
    trade_days: int = 2,
    income_days: int = 45,
    fee_days: int = 30,
) -> DataFrame:
    """Return each transaction's settlement due date and whether it settled late.

    Due dates are offset from the trade date for trades and fees, and from the ex-date for income. Other types have none.
    """
    transaction_type = col("transaction_type")
    due_date = (
        when(
            transaction_type.isin(*CODES.trade_types),
            date_add("trade_date", trade_days),
        )
        .when(
            transaction_type.isin(*CODES.income_types), date_add("ex_date", income_days)
        )
        .when(transaction_type == CODES.fee_type, date_add("trade_date", fee_days))
    )
    return _ledger(spark, books).select(
        "id",
        due_date.alias("due_date"),
        (col("settlement_date") > due_date).alias("is_late"),
    )


def printed_dates(spark: SparkSession, books: str) -> DataFrame:
    """Return each transaction's dates in the format used on statements."""
    formatted_dates = [
        format_day(col(name)).alias(name)
        for name in ("trade_date", "ex_date", "settlement_date")
    ]
    return _ledger(spark, books).select("id", *formatted_dates)


def issuer_spellings(spark: SparkSession, books: str) -> DataFrame:
    """Return each transaction's issuer name alongside the name in the instrument master."""
    vehicles = read_table(spark, books, "investment_vehicles")
    joined_df = join_datasets(
        _ledger(spark, books),
        vehicles,
        [("iv_id", "id")],
        suffixes=("_ledger", "_master"),
    )
    return joined_df.select("id_ledger", "id_master", "issuer_ledger", "issuer_master")


def settlements_with_cash(spark: SparkSession, books: str) -> DataFrame:
    """Join each cash row to its fund's net settlements for that day by currency, using current, non-void entries."""
    group_keys = ["fund_code", "settlement_date", "ccy_code_price"]
    entries = get_current_versions(
        _ledger(spark, books),
        [*group_keys, GROSS_AMOUNT],
        col("tst_code") != CODES.void_status,
    )
    daily_totals = entries.groupBy(group_keys).agg(
        F.sum(GROSS_AMOUNT).alias("settling")
    )
    join_keys = ["fund_code", ("position_date", "settlement_date")]
    joined_df = join_datasets(
        read_table(spark, books, "cash_components"), daily_totals, join_keys
    )
    return joined_df.select(
        "fund_code",
        "position_date",
        "position_time",
        "pending_cash",
        "ccy_code_price",
        "settling",
    )


def _ledger(spark: SparkSession, books: str) -> DataFrame:
    return read_table(spark, books, "fund_transactions")


def _find_rule_violations(spark: SparkSession, books: str, rule: Rule) -> DataFrame:
    return explode_violations(
        flag_violations(_ledger(spark, books).select(SUMMARY_COLUMNS), [rule], "id")
    )
