"""Fund accounting tables and the site-specific business codes used to interpret them."""

from dataclasses import dataclass, fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundloom.sources.tables import read_table

# Decimal types for monetary amounts and for their running or grand totals.
AMOUNT_TYPE = "decimal(28,2)"
TOTAL_TYPE = "decimal(38,2)"

# Default as-of date for the built-in reports.
DEFAULT_AS_OF = date(2024, 7, 1)


@dataclass(frozen=True)
class BusinessCodes:
    """Codes used in the accounting tables. Comparisons are exact, and a null value fails every comparison."""

    cash_marker: str = "CASH"
    accrual_price_source: str = "EXCL"
    excluded_asset_classes: tuple[str, ...] = ("005", "040")
    first_security_class: str = "010"
    unclassified_asset: str = "000000000"
    sector_scheme: str = "SECTOR"
    ticker_synonym: str = "TICKER"
    income_types: tuple[str, ...] = ("DV", "FD", "IN")
    trade_types: tuple[str, ...] = ("BUY", "SELL")
    fee_type: str = "FEE"
    void_status: str = "VOID"
    confirmed_status: str = "OK"
    portfolio_code_type: str = "MAIN"
    share_class: str = "A"
    active_status: str = "ACTIVE"
    top_level_indicator: str = "F"


CODES = BusinessCodes()


@dataclass(frozen=True)
class Books:
    """Input tables for the fund reports. See `sources.tables` for their schemas."""

    positions: DataFrame
    cash_components: DataFrame
    fund_transactions: DataFrame
    funds: DataFrame
    investment_vehicles: DataFrame
    iv_synonym_lookups: DataFrame
    iv_class_members: DataFrame
    iv_synonyms: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, books_dir: str) -> "Books":
        return cls(*(read_table(spark, books_dir, table.name) for table in fields(cls)))

    def of_fund(self, fund_code: str | None) -> "Books":
        """Filter positions and cash components to one fund. No filter is applied if `fund_code` is None."""
        if fund_code is None:
            return self
        return replace(
            self,
            positions=self.positions.filter(col("total_fund_code") == fund_code),
            cash_components=self.cash_components.filter(col("fund_code") == fund_code),
        )
