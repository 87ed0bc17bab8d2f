"""Predefined reports on the instrument master data. Each reads its input tables from `books_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from fundloom.books import CODES, Books, BusinessCodes
from fundloom.instruments import audits
from fundloom.session import new_scratch_path
from fundloom.sinks.delimited import Dialect, publish_delimited
from fundloom.sources.delimited import filter_data_lines
from fundloom.sources.lines import read_lines
from fundloom.sources.tables import read_table

INSTRUMENT_CSV_DIALECT = Dialect(header=("ID", "ISSUER", "ISSUE", "CCY", "COUNTRY"))


def orphan_references(
    spark: SparkSession, books_dir: str, codes: BusinessCodes = CODES
) -> DataFrame:
    """Return referenced instruments that are missing from a master table and so silently dropped from the extracts."""
    return audits.find_missing_instruments(Books.read(spark, books_dir), codes)


def class_period_audit(spark: SparkSession, books_dir: str) -> DataFrame:
    """Return the gaps and overlaps in each instrument's classification periods."""
    return audits.find_period_gaps_and_overlaps(
        read_table(spark, books_dir, "iv_class_members")
    )


def price_outliers(spark: SparkSession, books_dir: str) -> DataFrame:
    """Return lot prices that deviate by more than 20% from the median for their instrument and date."""
    return audits.find_price_outliers(read_table(spark, books_dir, "positions"))


def instrument_identity_clusters(spark: SparkSession, books_dir: str) -> DataFrame:
    """Cluster the instrument IDs that refer to the same security."""
    return audits.cluster_by_shared_identifiers(
        read_table(spark, books_dir, "iv_synonym_lookups")
    )


def instrument_delivery(
    spark: SparkSession, books_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the instruments as CSV and return the raw text of each record as written."""
    output_dir = output_dir or new_scratch_path(spark, "deliveries")
    file_name = "instruments.csv"
    publish_delimited(
        read_table(spark, books_dir, "investment_vehicles"),
        f"{output_dir}/{file_name}",
        INSTRUMENT_CSV_DIALECT,
    )
    data_lines = filter_data_lines(
        read_lines(spark, output_dir, [file_name], header_lines=1, multiline=True)
    )
    first_field = substring_index("line_text", INSTRUMENT_CSV_DIALECT.separator, 1)
    return data_lines.select(
        first_field.cast("bigint").alias("id"), col("line_text").alias("record")
    )
