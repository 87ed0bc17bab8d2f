"""Diagnostic views of pending feeds, for inspecting a file before or after it is loaded."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fundloom.feeds.jobs import PRICE_RULES
from fundloom.feeds.layouts import (
    CASH_MOVE_AMOUNTS,
    CASH_MOVES,
    FEES,
    ORDER_RECORD_SCHEMA,
    PRICES,
)
from fundloom.functions.dates import parse_timestamp
from fundloom.operators.columns import cast_by_position, drop_empty_rows, nan_to_null
from fundloom.operators.joins import join_datasets
from fundloom.plans.load import Load, validate_records
from fundloom.session import new_scratch_path
from fundloom.sinks.quarantine import read_violations, write_violations
from fundloom.sources.delimited import Field, parse_records, make_text_fields
from fundloom.sources.responses import flatten_records
from fundloom.sources.tables import read_table


def typed_cash_moves(spark: SparkSession, books: str) -> DataFrame:
    """Return the cash movements with date and amount cast leniently, so invalid values become null."""
    layout = replace(
        CASH_MOVES.layout, fields=make_text_fields(*CASH_MOVE_AMOUNTS.names)
    )
    types = ["String", "largeinteger", "category", "date", "category", "decimal(18,2)"]
    return cast_by_position(
        parse_records(CASH_MOVES.read(spark, books), layout), types, strict=False
    )


def fee_amounts(spark: SparkSession, books: str) -> DataFrame:
    """Return each fee amount as a double.

    Brokers send 'NaN' for a missing amount. It is converted to null so that it does not propagate through sums.
    """
    layout = replace(
        FEES.layout, fields=[Field("fee", "double", source="FEE")], null_tokens=()
    )
    return nan_to_null(parse_records(FEES.read(spark, books), layout))


def filled_fee_records(spark: SparkSession, books: str) -> DataFrame:
    """Return the fee records that have at least one populated field."""
    return drop_empty_rows(
        parse_records(FEES.read(spark, books), FEES.layout), FEES.layout.names
    )


def price_times(spark: SparkSession, books: str) -> DataFrame:
    """Return each quote's raw vendor timestamp alongside the value that a load would parse from it."""
    layout = replace(PRICES.layout, fields=make_text_fields("isin", "written"))
    parsed_time = parse_timestamp(col("written"), layout.date_formats)
    return parse_records(PRICES.read(spark, books), layout).withColumn(
        "price_time", parsed_time
    )


def ordered_and_quoted(spark: SparkSession, books: str) -> DataFrame:
    """Return each ISIN in the order service's responses with its order count, quote count and instrument ID."""
    records = flatten_records(
        read_table(spark, books, "api_responses"), ORDER_RECORD_SCHEMA, separator="_"
    )
    orders = records.groupBy(col("security_isin").alias("isin")).agg(
        count("*").alias("order_records")
    )
    quotes = (
        parse_records(PRICES.read(spark, books), PRICES.layout)
        .groupBy("isin")
        .agg(count("*").alias("quotes"))
    )
    orders_with_quotes = join_datasets(orders.dropna(), quotes, ["isin"], "left")
    instruments = read_table(spark, books, "iv_synonym_lookups").select("isin", "iv_id")
    return join_datasets(orders_with_quotes, instruments, ["isin"], "left")


def price_quarantine(
    spark: SparkSession, books: str, output: str | None = None
) -> DataFrame:
    """Validate the price files without loading them, write the violation report and return its contents."""
    path = f"{output or new_scratch_path(spark, 'quarantine')}/prices.csv"
    records = validate_records(
        PRICES.read(spark, books), Load([], PRICES.layout, rules=PRICE_RULES)
    )
    columns = ["file_path", "original_index", *PRICES.layout.names]
    write_violations(records, path, columns)
    return read_violations(spark, path, records.select(columns).schema)
