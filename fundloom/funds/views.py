"""Lightweight views of positions and cash that help analysts trace an extract back to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fundloom.books import AMOUNT_TYPE, Books
from fundloom.functions.numbers import percentage, safe_divide
from fundloom.funds.cash import compute_cash_balances
from fundloom.funds.holdings import (
    filter_eligible_lots,
    get_eligibility_checks,
    get_latest_holdings,
    market_value,
)
from fundloom.funds.snapshots import (
    FUND,
    FUND_DAY,
    SNAPSHOT_KEY,
    get_latest_snapshots,
    get_snapshot_rows,
)
from fundloom.instruments.master import get_domiciled_vehicles, identifiers
from fundloom.operators.groups import with_group_total
from fundloom.operators.joins import join_on_keys
from fundloom.session import materialize
from fundloom.sources.tables import read_table

CASH_JOIN_KEY = [*FUND_DAY, "position_time"]


def lot_values(spark: SparkSession, books_dir: str) -> DataFrame:
    """Return every lot with the market value used in the reports."""
    return _select_lot_values(read_table(spark, books_dir, "positions"))


def lot_test_results(spark: SparkSession, books_dir: str) -> DataFrame:
    """Return every lot with the result of each holdings eligibility check. A null result counts as a failure."""
    check_cols = [
        check.alias(f"passes_{name}")
        for name, check in get_eligibility_checks().items()
    ]
    return read_table(spark, books_dir, "positions").select(
        *SNAPSHOT_KEY, "iv_id", *check_cols
    )


def eligible_lot_history(spark: SparkSession, books_dir: str) -> DataFrame:
    """Return the lots that pass the holdings eligibility checks, across all snapshots."""
    return _select_lot_values(
        filter_eligible_lots(read_table(spark, books_dir, "positions"))
    )


def latest_snapshot_lots(spark: SparkSession, books_dir: str) -> DataFrame:
    """Return all lots in each fund's latest snapshot, including cash and other ineligible lots."""
    positions = read_table(spark, books_dir, "positions")
    return _select_lot_values(
        get_snapshot_rows(positions, materialize(get_latest_snapshots(positions)))
    )


def lot_shares(spark: SparkSession, books_dir: str) -> DataFrame:
    """Return each lot's share of the total market value of its snapshot."""
    lots = with_group_total(
        lot_values(spark, books_dir), "total", "market_value", SNAPSHOT_KEY
    )
    return lots.withColumn(
        "share", safe_divide(col("market_value"), col("total"))
    ).drop("total")


def described_lots(spark: SparkSession, books_dir: str) -> DataFrame:
    """Enrich lots with the fund name and the instrument's name, country and ISIN, dropping unmatched lots."""
    books = Books.read(spark, books_dir)
    instruments = get_domiciled_vehicles(books.investment_vehicles).join(
        identifiers(books.iv_synonym_lookups), "iv_id"
    )
    return (
        join_on_keys(_select_lot_values(books.positions), instruments, ["iv_id"])
        .join(books.funds.selectExpr(f"code AS {FUND}", "name AS fund_name"), FUND)
        .select(
            *SNAPSHOT_KEY,
            "fund_name",
            "iv_id",
            "stock_name",
            "country_of_domicile",
            "isin",
            "market_value",
        )
    )


def lots_of_unknown_funds(spark: SparkSession, books_dir: str) -> DataFrame:
    """Return lots whose fund is missing from the `funds` table. These do not count towards any fund's AUM."""
    fund_codes = read_table(spark, books_dir, "funds").select(col("code").alias(FUND))
    return lot_values(spark, books_dir).join(fund_codes, FUND, "left_anti")


def holdings_by_currency(spark: SparkSession, books_dir: str) -> DataFrame:
    """Sum the market value of each fund's latest holdings by currency. Unknown instruments have a null currency."""
    currencies = read_table(spark, books_dir, "investment_vehicles").selectExpr(
        "id AS iv_id", "ccy_code_base"
    )
    holdings = get_latest_holdings(read_table(spark, books_dir, "positions")).join(
        currencies, "iv_id", "left"
    )
    return holdings.groupBy(FUND, "ccy_code_base").agg(
        F.sum("market_value").alias("market_value")
    )


def snapshot_values_with_cash(spark: SparkSession, books_dir: str) -> DataFrame:
    """Join the total market value of each snapshot's holdings to each of its cash balances."""
    totals = (
        eligible_lot_history(spark, books_dir)
        .groupBy(SNAPSHOT_KEY)
        .agg(F.sum("market_value").alias("market_value"))
    )
    return totals.join(_load_cash_balances(spark, books_dir), CASH_JOIN_KEY)


def valuation_times(spark: SparkSession, books_dir: str) -> DataFrame:
    """Return the distinct (fund, date, time) combinations that have positions or cash."""
    cash = read_table(spark, books_dir, "cash_components").withColumnRenamed(
        "fund_code", FUND
    )
    return (
        read_table(spark, books_dir, "positions")
        .select(CASH_JOIN_KEY)
        .union(cash.select(CASH_JOIN_KEY))
        .distinct()
    )


def cash_without_resends(spark: SparkSession, books_dir: str) -> DataFrame:
    """Deduplicate the cash components, keeping one copy of each resent row."""
    return read_table(spark, books_dir, "cash_components").distinct()


def investable_percentages(spark: SparkSession, books_dir: str) -> DataFrame:
    """Return the investable percentage of each cash balance, rounded to three decimal places."""
    total = (col("investable") + col("uninvestable")).cast(AMOUNT_TYPE)
    percent = percentage(col("investable"), total, 3).cast("decimal(28,3)")
    return _load_cash_balances(spark, books_dir).select(
        *CASH_JOIN_KEY, total.alias("cash"), percent.alias("investable_percent")
    )


def _select_lot_values(positions: DataFrame) -> DataFrame:
    return positions.select(
        *SNAPSHOT_KEY, "iv_id", market_value().alias("market_value")
    )


def _load_cash_balances(spark: SparkSession, books_dir: str) -> DataFrame:
    return compute_cash_balances(
        read_table(spark, books_dir, "cash_components")
    ).withColumnRenamed("fund_code", FUND)
