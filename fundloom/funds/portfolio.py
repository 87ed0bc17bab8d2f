"""Portfolio analytics, and an audit of the rows excluded from the extracts."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    least,
    lit,
    min_by,
    struct,
    when,
)

from fundloom.books import AMOUNT_TYPE, CODES, Books, BusinessCodes
from fundloom.functions.numbers import safe_divide
from fundloom.funds.extracts import assets_under_management
from fundloom.funds.holdings import (
    get_eligibility_checks,
    sum_value_by_instrument,
    market_value,
)
from fundloom.funds.snapshots import (
    FUND,
    FUND_DAY,
    get_latest_snapshots,
    get_snapshot_rows,
    get_valuation_snapshots,
)
from fundloom.instruments.master import get_domiciled_vehicles, get_sector_periods
from fundloom.operators.groups import get_top_n_rows, with_group_total
from fundloom.operators.joins import join_null_safe, join_validity_periods
from fundloom.operators.overlap import find_top_overlaps
from fundloom.session import materialize

EXPOSURE_DIMENSIONS = {
    "sector": "sector",
    "country_of_domicile": "country",
    "instrument_currency": "currency",
}


class IssuerLimits(NamedTuple):
    """Limits in percent of fund value: the `large` issuer threshold, and caps on a `single` issuer and `all_large`."""

    large: int
    single: int
    all_large: int


UCITS_LIMITS = IssuerLimits(large=5, single=10, all_large=40)


def compute_aum_history(books: Books, codes: BusinessCodes = CODES) -> DataFrame:
    """Compute assets under management per valuation day, with the `aum_change` since the fund's previous row."""
    daily_aum = assets_under_management(
        books, materialize(get_valuation_snapshots(books.positions, codes)), codes
    )
    previous_aum = lag("aum").over(Window.partitionBy(FUND).orderBy("position_date"))
    return daily_aum.withColumn(
        "aum_change", (col("aum") - previous_aum).cast(AMOUNT_TYPE)
    )


def compute_exposure(position_lines: DataFrame) -> DataFrame:
    """Aggregate each fund's lines by sector, by country and by currency. Nulls, as on cash lines, form a `bucket`."""
    buckets = (
        position_lines.withColumnsRenamed(EXPOSURE_DIMENSIONS)
        .unpivot(
            [FUND, "market_value"],
            list(EXPOSURE_DIMENSIONS.values()),
            "dimension",
            "bucket",
        )
        .groupBy(FUND, "dimension", "bucket")
        .agg(
            count("*").alias("line_count"),
            F.sum("market_value").cast(AMOUNT_TYPE).alias("market_value"),
        )
    )
    buckets_with_totals = with_group_total(
        materialize(buckets), "total", "market_value", [FUND, "dimension"]
    )
    return buckets_with_totals.withColumn(
        "share", safe_divide(col("market_value"), col("total"))
    ).drop("total")


def get_top_holdings(holdings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each fund's `top_n` instruments by value, with their individual and cumulative shares of its holdings."""
    instrument_values = sum_value_by_instrument(holdings)
    order_by = [desc("market_value"), "iv_id"]
    top_holdings = get_top_n_rows(
        instrument_values, "holding_rank", [FUND], order_by, top_n
    )
    cumulative_value = F.sum("market_value").over(
        Window.partitionBy(FUND).orderBy("holding_rank")
    )
    fund_totals = instrument_values.groupBy(FUND).agg(
        F.sum("market_value").alias("total")
    )
    return top_holdings.join(fund_totals, FUND).select(
        FUND,
        "holding_rank",
        "iv_id",
        col("market_value").cast(AMOUNT_TYPE),
        safe_divide(col("market_value"), col("total")).alias("share"),
        safe_divide(cumulative_value, col("total")).alias("cumulative_share"),
    )


def find_most_similar_funds(weights: DataFrame, top_n: int = 5) -> DataFrame:
    """Find each fund's `top_n` peers by shared instrument count, with the weight overlap (sum of minimum weights)."""
    weights = materialize(
        weights.select(col(FUND).alias("owner"), col("iv_id").alias("item"), "weight")
    )
    peer_weights = weights.toDF("peer", "item", "peer_weight")
    return (
        join_null_safe(
            weights, find_top_overlaps(weights.drop("weight"), top_n), ["owner"]
        )
        .join(peer_weights, ["peer", "item"])
        .groupBy("owner", "rank", "peer", "shared")
        .agg(F.sum(least("weight", "peer_weight")))
        .toDF(FUND, "peer_rank", "peer_code", "shared_instruments", "weight_overlap")
    )


def compute_issuer_concentration(
    holdings: DataFrame, vehicles: DataFrame, limits: IssuerLimits = UCITS_LIMITS
) -> DataFrame:
    """Compute the share of each fund's long value in its largest issuer and in all large issuers, and flag breaches.

    Lots with an unknown issuer count towards the fund's total but not towards any issuer, so a fund may have no issuers.
    """
    issuers = vehicles.selectExpr("id AS iv_id", "issuer")
    lots_with_issuer = holdings.filter(col("market_value") > 0).join(
        issuers, "iv_id", "left"
    )
    issuer_values = materialize(
        lots_with_issuer.groupBy(FUND, "issuer").agg(
            F.sum("market_value").alias("value")
        )
    )
    value = col("value")
    total = col("total")
    largest_value = col("largest")
    large_total = col("large")
    return (
        with_group_total(issuer_values, "total", "value", [FUND])
        .withColumn("value", when(col("issuer").isNotNull(), value).otherwise(0))
        .groupBy(FUND, "total")
        .agg(
            count("issuer").alias("issuers"),
            min_by("issuer", struct(-value, "issuer")).alias("largest_issuer"),
            F.max(value).alias("largest"),
            F.sum(when(value * 100 > total * limits.large, value).otherwise(0)).alias(
                "large"
            ),
        )
        .select(
            FUND,
            "issuers",
            "largest_issuer",
            safe_divide(largest_value, total).alias("largest_share"),
            safe_divide(large_total, total).alias("large_issuers_share"),
            (
                (largest_value * 100 > total * limits.single)
                | (large_total * 100 > total * limits.all_large)
            ).alias("in_breach"),
        )
    )


def audit_exclusions(books: Books, codes: BusinessCodes = CODES) -> DataFrame:
    """Count and value the rows of each fund's latest snapshot by `outcome`: 'reported' or the first exclusion reason."""
    failed_checks = [
        when(~check.eqNullSafe(True), name)
        for name, check in get_eligibility_checks(codes).items()
    ]
    lots = materialize(
        get_snapshot_rows(
            books.positions, materialize(get_latest_snapshots(books.positions, codes))
        ).select(
            *FUND_DAY,
            "iv_id",
            coalesce(*failed_checks).alias("failed_test"),
            market_value().alias("market_value")
        )
    )
    gaps = _find_master_data_gaps(
        lots.select("iv_id", "position_date").distinct(), books, codes
    )
    return (
        join_null_safe(lots, gaps, ["iv_id", "position_date"], "left")
        .groupBy(FUND, coalesce("failed_test", "gap", lit("reported")).alias("outcome"))
        .agg(
            count("*").alias("row_count"),
            F.sum("market_value").cast(AMOUNT_TYPE).alias("market_value"),
        )
    )


def _find_master_data_gaps(
    instrument_days: DataFrame, books: Books, codes: BusinessCodes
) -> DataFrame:
    """Return the instrument-date pairs with missing master data, with the first failed lookup as `gap`."""
    identified_instruments = books.iv_synonym_lookups.select(
        "iv_id", lit(True).alias("identified")
    ).distinct()
    enriched = instrument_days.join(identified_instruments, "iv_id", "left")
    enriched = enriched.join(
        get_domiciled_vehicles(books.investment_vehicles), "iv_id", "left"
    )
    gap_reason = (
        when(col("identified").isNull(), "no_identifier")
        .when(col("country_of_domicile").isNull(), "no_vehicle")
        .when(col("valid_from").isNull(), "no_sector")
    )
    classified = join_validity_periods(
        enriched,
        get_sector_periods(books.iv_class_members, codes),
        ["iv_id"],
        "position_date",
        "left",
    )
    return (
        classified.select("iv_id", "position_date", gap_reason.alias("gap"))
        .dropna(subset="gap")
        .distinct()
    )
