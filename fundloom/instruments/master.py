"""Instrument master data prepared for report joins, with `iv_id` as the join key."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from fundloom.books import CODES, Books, BusinessCodes
from fundloom.functions.text import concat_null_as_empty, strip_leading_zeros
from fundloom.operators.joins import is_unexpired


def identifiers(lookups: DataFrame) -> DataFrame:
    """Return `sedol` (leading zeros stripped), `isin` and `ric_code`. An instrument may have multiple rows."""
    return lookups.withColumn("sedol", strip_leading_zeros(col("sedol")))


def get_domiciled_vehicles(vehicles: DataFrame) -> DataFrame:
    """Return the name, currency and country of instruments with a non-null country of domicile."""
    return vehicles.filter(col("iso_country_code_3char").isNotNull()).select(
        col("id").alias("iv_id"),
        col("iso_country_code_3char").alias("country_of_domicile"),
        concat_null_as_empty(" ", "issuer", "issue").alias("stock_name"),
        col("ccy_code_base").alias("instrument_currency"),
    )


def get_sector_periods(
    class_members: DataFrame, codes: BusinessCodes = CODES
) -> DataFrame:
    """Return each instrument's `sector` history, with validity periods from `valid_from` to `valid_to`."""
    return class_members.filter(col("ivct_code") == codes.sector_scheme).selectExpr(
        "ivcm_iv_id AS iv_id",
        "ivcg1_display_description AS sector",
        "ivcm_effective_start_date AS valid_from",
        "ivcm_effective_end_date AS valid_to",
    )


def get_current_tickers(
    synonyms: DataFrame, as_of: date, codes: BusinessCodes = CODES
) -> DataFrame:
    """Return each instrument's `ticker` values that have not expired on the `as_of` date."""
    is_current_ticker = (col("syt_code") == codes.ticker_synonym) & is_unexpired(
        col("effective_end_date"), as_of
    )
    return synonyms.filter(is_current_ticker).select(
        "iv_id", col("external_reference").alias("ticker")
    )


def get_enriched_periods(
    books: Books, as_of: date, codes: BusinessCodes = CODES
) -> DataFrame:
    """Return distinct sector periods enriched with master data, for instruments with identifiers and a domicile.

    Pre-joining the master tables means that the much larger lot data only has to be joined once.
    """
    return (
        get_sector_periods(books.iv_class_members, codes)
        .distinct()
        .join(get_domiciled_vehicles(books.investment_vehicles), "iv_id")
        .join(identifiers(books.iv_synonym_lookups).distinct(), "iv_id")
        .join(
            get_current_tickers(books.iv_synonyms, as_of, codes).distinct(),
            "iv_id",
            "left",
        )
    )


def get_period_match_counts(books: Books, codes: BusinessCodes = CODES) -> DataFrame:
    """Return sector periods with their join fan-out, for instruments with identifiers and a domicile.

    `matches` is the number of rows that joining a lot to the master tables would produce. Multiplying by it is
    equivalent to that join, regardless of how many duplicate rows the tables contain.
    """
    period_counts = (
        get_sector_periods(books.iv_class_members, codes)
        .groupBy("iv_id", "valid_from", "valid_to")
        .count()
    )
    lookup_counts = books.iv_synonym_lookups.groupBy("iv_id").agg(
        count("*").alias("lookups")
    )
    return (
        period_counts.join(lookup_counts, "iv_id")
        .join(get_domiciled_vehicles(books.investment_vehicles), "iv_id")
        .selectExpr("iv_id", "valid_from", "valid_to", "count * lookups AS matches")
    )
