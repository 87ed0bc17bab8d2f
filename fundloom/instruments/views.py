"""Lightweight views of the instrument master data, including export formats for downstream systems."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundloom.books import DEFAULT_AS_OF
from fundloom.functions.text import fill_template, concat_null_as_empty
from fundloom.instruments.master import (
    get_current_tickers,
    identifiers,
    get_sector_periods,
)
from fundloom.operators.columns import (
    Constant,
    insert_constants,
    select_and_rename,
    rename_by_position,
)
from fundloom.operators.joins import join_datasets
from fundloom.operators.ordering import with_row_index
from fundloom.operators.updates import update_by_key
from fundloom.sinks.messages import pack_envelopes
from fundloom.sources.tables import read_table

SECURITY_MESSAGE_TEMPLATE = (
    "<security><id>${0}</id><issuer>${1}</issuer><issue>${2}</issue></security>"
)


def instrument_names(spark: SparkSession, books_dir: str) -> DataFrame:
    """Return each instrument's display name as used in the extracts."""
    return _read_vehicles(spark, books_dir).select(
        "id", concat_null_as_empty(" ", "issuer", "issue").alias("stock_name")
    )


def unpadded_identifiers(spark: SparkSession, books_dir: str) -> DataFrame:
    """Return the identifiers as formatted in the extracts, with leading zeros stripped from `sedol`."""
    return identifiers(read_table(spark, books_dir, "iv_synonym_lookups"))


def instruments_with_identifiers(spark: SparkSession, books_dir: str) -> DataFrame:
    """Left join instruments to their identifiers."""
    lookups = read_table(spark, books_dir, "iv_synonym_lookups")
    joined = join_datasets(
        _read_vehicles(spark, books_dir), lookups, [("id", "iv_id")], "left"
    )
    return joined.select("id", "issuer", "sedol", "isin", "ric_code")


def instruments_with_sectors(spark: SparkSession, books_dir: str) -> DataFrame:
    """Left join instruments to their sector periods."""
    periods = get_sector_periods(read_table(spark, books_dir, "iv_class_members"))
    return (
        _read_vehicles(spark, books_dir)
        .selectExpr("id AS iv_id", "issuer")
        .join(periods, "iv_id", "left")
    )


def instruments_with_tickers(
    spark: SparkSession, books_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Left join instruments to their unexpired tickers."""
    tickers = get_current_tickers(read_table(spark, books_dir, "iv_synonyms"), as_of)
    return (
        _read_vehicles(spark, books_dir)
        .selectExpr("id AS iv_id", "issuer")
        .join(tickers, "iv_id", "left")
    )


def issuers_as_last_booked(spark: SparkSession, books_dir: str) -> DataFrame:
    """Return the instruments with `issuer` updated from each instrument's latest transaction."""
    updates = read_table(spark, books_dir, "fund_transactions").selectExpr(
        "iv_id AS id", "issuer", "id AS booking"
    )
    return update_by_key(
        _read_vehicles(spark, books_dir), updates, ["id"], ["issuer"], ["booking"]
    )


def isin_directory(spark: SparkSession, books_dir: str) -> DataFrame:
    """Return the mapping from ISIN to instrument ID."""
    return read_table(spark, books_dir, "iv_synonym_lookups").select("isin", "iv_id")


def synonym_list(spark: SparkSession, books_dir: str) -> DataFrame:
    """Return the synonyms with the column names that downstream consumers expect."""
    column_names = ["instrument_id", "name_type", "name", "valid_to"]
    return rename_by_position(read_table(spark, books_dir, "iv_synonyms"), column_names)


def domicile_list(spark: SparkSession, books_dir: str) -> DataFrame:
    """Return each instrument's country and currency with the column names that downstream consumers expect."""
    column_mapping = {
        "iso_country_code_3char": "country",
        "ccy_code_base": "currency",
        "id": "instrument_id",
    }
    return select_and_rename(_read_vehicles(spark, books_dir), column_mapping)


def identifier_feed(spark: SparkSession, books_dir: str) -> DataFrame:
    """Return the identifiers with constant `source_system` and `feed_version` columns added."""
    constants = [
        Constant(0, "source_system", "MASTER"),
        Constant(2, "feed_version", "1", "integer"),
    ]
    return insert_constants(
        read_table(spark, books_dir, "iv_synonym_lookups"), constants
    )


def security_messages(
    spark: SparkSession, books_dir: str, template: str = SECURITY_MESSAGE_TEMPLATE
) -> DataFrame:
    """Render each instrument as an XML message."""
    vehicles = _read_vehicles(spark, books_dir)
    return vehicles.select(
        "id", fill_template(template, vehicles.columns).alias("message")
    )


def security_envelopes(
    spark: SparkSession, books_dir: str, batch_size: int = 100
) -> DataFrame:
    """Batch the instrument messages into envelopes of up to `batch_size`, grouped by currency and ordered by ID."""
    vehicles = _read_vehicles(spark, books_dir)
    group_cols = ["ccy_code_base"]
    indexed = with_row_index(vehicles, "place", group_cols, ["id"])
    return pack_envelopes(
        indexed,
        SECURITY_MESSAGE_TEMPLATE,
        vehicles.columns,
        group_cols,
        "place",
        batch_size,
    )


def _read_vehicles(spark: SparkSession, books_dir: str) -> DataFrame:
    return read_table(spark, books_dir, "investment_vehicles")
