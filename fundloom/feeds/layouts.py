"""Layouts of the exchange's inbound feeds. Files are matched to a feed by a keyword in their path."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundloom.functions.numbers import money_pattern
from fundloom.sources.delimited import (
    STANDARD_NULL_TOKENS,
    Field,
    Layout,
    make_numbered_fields,
    make_text_fields,
)
from fundloom.sources.tables import read_table

ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"


@dataclass(frozen=True)
class Feed:
    name: str
    layout: Layout

    @property
    def keyword(self) -> str:
        return f"_{self.name}_"

    def lines(self, lines_df: DataFrame) -> DataFrame:
        """Filter `lines_df` to rows whose file path contains this feed's keyword."""
        return lines_df.filter(col("file_path").contains(self.keyword))

    def read(self, spark: SparkSession, books_dir: str) -> DataFrame:
        """Read this feed's raw lines from the `feed_lines` landing table."""
        return self.lines(read_table(spark, books_dir, "feed_lines"))


def _fields_from_headers(*headers: str) -> tuple[Field, ...]:
    return tuple(Field(header.lower(), source=header) for header in headers)


# Vendor price quotes.
PRICES = Feed(
    "prices",
    Layout(
        (
            Field("isin"),
            Field("price_time", "datetime"),
            Field("price", "largefloat"),
            Field("volume", "largeinteger"),
            Field("ccy", "category"),
        ),
        separator="|",
        null_tokens=("N/A", "NaN"),
    ),
)

# Each file is a full snapshot of an application's regions. 'NA' is a valid region code, not a null token.
REGIONS = Feed("regions", Layout(make_text_fields("rgn_cd", "rgn_name", "description")))

# Corrections to an instrument's SEDOL and RIC, keyed by ISIN.
IDENTIFIER_FIXES = Feed("idfix", Layout(make_text_fields("isin", "sedol", "ric_code")))

# Custodian position lots. Each file starts with two title lines and a header row.
CUSTODY = Feed(
    "custody",
    Layout(
        _fields_from_headers("FUND", "ISIN", "POSITION_DATE", "QUANTITY"),
        separator=";",
        header_lines=3,
        by_name=True,
        null_tokens=("n/a",),
    ),
)
CUSTODY_LOTS = Layout(
    (
        *make_text_fields("fund_code", "isin"),
        Field("position_date", "date", pattern=ISO_DATE_PATTERN),
        Field("quantity", "decimal(18,2)", pattern=money_pattern(16)),
    ),
    separator=";",
    header_lines=3,
    quoted=False,
)

# Adjustments to a snapshot's pending cash. Files have no header row.
CASH_MOVES = Feed("cashmoves", Layout(make_numbered_fields(4), header_lines=0))
CASH_MOVE_AMOUNTS = Layout(
    (
        Field("fund_code"),
        Field("position_date", "date", pattern=ISO_DATE_PATTERN),
        Field("position_time"),
        Field("amount", "decimal(14,2)", pattern=money_pattern(12)),
    ),
    header_lines=0,
)

# Broker fees. The columns and their order vary between files.
FEES = Feed(
    "fees",
    Layout(
        _fields_from_headers(
            "FUND", "TRADE_DATE", "BROKER", "QUANTITY", "FEE", "CCY", "NOTE"
        ),
        by_name=True,
        null_tokens=STANDARD_NULL_TOKENS,
    ),
)

# Ordered trades for one trading book. Sells have a negative quantity.
TRADES = Feed(
    "trades",
    Layout(
        (
            Field("qty", "largeinteger", pattern=r"-?\d{1,9}"),
            Field("price", "decimal(18,2)", pattern=money_pattern(9)),
        ),
        separator=" ",
        quoted=False,
    ),
)

FEEDS_WITH_HEADER = (PRICES, REGIONS, IDENTIFIER_FIXES, CUSTODY, FEES, TRADES)

# Schema of a single record in an order service response.
ORDER_RECORD_SCHEMA = """
    orderId string, fund string, side string, state string, quantity bigint, note string,
    security struct<isin: string, currency: string>,
    execution struct<price: double, broker: struct<code: string>>
"""
