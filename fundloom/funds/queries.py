"""Predefined fund reports. Each reads from the `books` directory; any writes go to `output` or a scratch directory."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from fundloom import storage
from fundloom.books import CODES, DEFAULT_AS_OF, Books, BusinessCodes
from fundloom.feeds.layouts import CUSTODY, CUSTODY_LOTS
from fundloom.funds import (
    cash,
    closing,
    extracts,
    holdings,
    movements,
    peers,
    portfolio,
)
from fundloom.funds.look_through import compute_look_through_weights
from fundloom.funds.publish import compute_control_totals, publish_extracts
from fundloom.funds.snapshots import FUND, SNAPSHOT_KEY, get_latest_snapshots
from fundloom.ledger.forecast import aggregate_daily_payments
from fundloom.operators import sketches
from fundloom.operators.joins import join_datasets
from fundloom.session import materialize, new_scratch_path
from fundloom.sinks.delimited import publish_delimited
from fundloom.sinks.tables import PartitionedTable, StoredTable, publish_table
from fundloom.sources.delimited import parse_records
from fundloom.sources.tables import read_table

CLOSING_COLUMNS = [
    *SNAPSHOT_KEY,
    "iv_id",
    "secid",
    "mid_position",
    "mid_market_value",
    "loaded_at",
]
LOAD_CUTOFFS = (datetime(2024, 6, 1), datetime(2024, 6, 28, 15))


def snapshot_key(
    spark: SparkSession, books: str, codes: BusinessCodes = CODES
) -> DataFrame:
    """Return the date, time and official flag of each fund's latest snapshot."""
    return get_latest_snapshots(read_table(spark, books, "positions"), codes)


def latest_holdings(
    spark: SparkSession, books: str, codes: BusinessCodes = CODES
) -> DataFrame:
    """Return the eligible lots of each fund's latest snapshot, with their market value."""
    return holdings.get_latest_holdings(read_table(spark, books, "positions"), codes)


def cash_balances(spark: SparkSession, books: str) -> DataFrame:
    """Compute investable and uninvestable cash per fund and snapshot."""
    return cash.compute_cash_balances(read_table(spark, books, "cash_components"))


def fund_positions(
    spark: SparkSession,
    books: str,
    as_of: date = DEFAULT_AS_OF,
    codes: BusinessCodes = CODES,
    fund: str | None = None,
) -> DataFrame:
    """Build the position extract: latest holdings with identifiers and sector, two cash lines and portfolio weights."""
    return extracts.build_position_extract(
        *_load_latest_snapshots(spark, books, codes, fund), as_of, codes
    )


def fund_aum(
    spark: SparkSession,
    books: str,
    codes: BusinessCodes = CODES,
    fund: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute AUM at each fund's latest snapshot. Funds with conflicting cash are written to a report instead."""
    tables, snapshots = _load_latest_snapshots(spark, books, codes, fund)
    output = output or new_scratch_path(spark, "assets")
    balances = materialize(extracts.summarize_snapshot_cash(tables, snapshots))
    publish_delimited(
        extracts.conflicting_cash(balances), f"{output}/conflicting_cash.csv"
    )
    return extracts.assets_under_management(tables, snapshots, codes, balances).drop(
        "position_date"
    )


def fund_aum_json(
    spark: SparkSession, books: str, fund: str | None = None, output: str | None = None
) -> DataFrame:
    """Write each fund's AUM as JSON Lines, and return the documents with their parsed fields."""
    documents_path = f"{output or new_scratch_path(spark, 'assets')}/documents"
    aum = extracts.assets_under_management(
        *_load_latest_snapshots(spark, books, CODES, fund)
    )
    storage.publish(
        spark,
        documents_path,
        extracts.with_aum_document(aum).select("document").write.text,
    )
    document_schema = (
        aum.select(*extracts.AUM_DOCUMENT.values()).toDF(*extracts.AUM_DOCUMENT).schema
    )
    parsed_documents = spark.read.text(documents_path).select(
        from_json("value", document_schema).alias("members"), "value"
    )
    output_columns = [
        "account_code",
        "account_currency",
        "investment",
        "cash",
        "aum",
        "document",
    ]
    return parsed_documents.select("members.*", "value").toDF(*output_columns)


def fund_dividends(
    spark: SparkSession,
    books: str,
    as_of: date = DEFAULT_AS_OF,
    days: int = 720,
    codes: BusinessCodes = CODES,
    group: str | None = None,
) -> DataFrame:
    """Build the income extract: each fund group's current dividend and interest transactions in the last `days` days."""
    return extracts.build_income_extract(
        Books.read(spark, books), as_of, days, codes, group
    )


def fund_accounts(
    spark: SparkSession,
    books: str,
    as_of: date = DEFAULT_AS_OF,
    codes: BusinessCodes = CODES,
) -> DataFrame:
    """Build the account extract: active top-level funds with their legal-entity and share-class identifiers."""
    return extracts.build_account_extract(
        read_table(spark, books, "funds"), as_of, codes
    )


def fund_extracts_publish(
    spark: SparkSession,
    books: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Publish the four extracts as one dated set, and return its control totals."""
    output = output or new_scratch_path(spark, "extracts")
    publish_extracts(Books.read(spark, books), as_of, output)
    return compute_control_totals(spark, output, as_of)


def fund_aum_history(
    spark: SparkSession, books: str, output: str | None = None
) -> DataFrame:
    """Write AUM per fund and valuation day to a table partitioned by date, and return it."""
    history = portfolio.compute_aum_history(Books.read(spark, books))
    return publish_table(
        history,
        f"{output or new_scratch_path(spark, 'assets')}/history",
        "position_date",
    )


def fund_exposure(
    spark: SparkSession, books: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate each fund's position extract by sector, country and currency."""
    return portfolio.compute_exposure(
        extracts.build_position_lines(*_load_latest_snapshots(spark, books), as_of)
    )


def top_holdings(spark: SparkSession, books: str, count: int = 10) -> DataFrame:
    """Return each fund's largest holdings, with their individual and cumulative weights."""
    return portfolio.get_top_holdings(latest_holdings(spark, books), count)


def position_changes(spark: SparkSession, books: str) -> DataFrame:
    """Return the quantity changes per fund and instrument between consecutive valuation days."""
    return movements.compute_quantity_changes(read_table(spark, books, "positions"))


def fund_performance(spark: SparkSession, books: str) -> DataFrame:
    """Attribute each fund's change in value to price and trading effects, and compute its returns and drawdown."""
    return movements.compute_performance_attribution(
        read_table(spark, books, "positions")
    )


def missing_income(
    spark: SparkSession, books: str, codes: BusinessCodes = CODES
) -> DataFrame:
    """Find dividends and interest that a fund is entitled to but that only other funds have booked."""
    payments = materialize(
        aggregate_daily_payments(
            read_table(spark, books, "fund_transactions"), codes
        ).drop("amount")
    )
    return movements.find_unbooked_income(
        read_table(spark, books, "positions"), payments
    )


def issuer_concentration(
    spark: SparkSession,
    books: str,
    limits: portfolio.IssuerLimits = portfolio.UCITS_LIMITS,
) -> DataFrame:
    """Check each fund's latest holdings against the single-issuer and aggregate concentration limits."""
    vehicles = read_table(spark, books, "investment_vehicles")
    return portfolio.compute_issuer_concentration(
        latest_holdings(spark, books), vehicles, limits
    )


def holdings_exclusion_audit(
    spark: SparkSession, books: str, codes: BusinessCodes = CODES
) -> DataFrame:
    """Report how much of each fund's latest snapshot is excluded from the extracts, by reason."""
    return portfolio.audit_exclusions(Books.read(spark, books), codes)


def fund_overlap(spark: SparkSession, books: str, count: int = 5) -> DataFrame:
    """For each fund, find the funds with the most instruments in common."""
    return portfolio.find_most_similar_funds(
        holdings.compute_long_weights(latest_holdings(spark, books)), count
    )


def fund_look_through(spark: SparkSession, books: str, levels: int = 10) -> DataFrame:
    """Compute each fund's look-through weights in the instruments it holds directly or through other funds."""
    weights = holdings.compute_long_weights(latest_holdings(spark, books))
    funds = read_table(spark, books, "funds")
    lookups = read_table(spark, books, "iv_synonym_lookups")
    return compute_look_through_weights(weights, funds, lookups, levels)


def fund_peer_clusters(
    spark: SparkSession, books: str, groups: int = 8, output: str | None = None
) -> DataFrame:
    """Cluster funds by sector weights, write the centroids, and return each fund's distance from its centroid."""
    sector_weights = materialize(
        peers.compute_sector_weights(
            latest_holdings(spark, books), read_table(spark, books, "iv_class_members")
        )
    )
    assignments = materialize(peers.assign_peer_groups(sector_weights, groups))
    centroids = publish_table(
        peers.group_means(sector_weights, assignments),
        f"{output or new_scratch_path(spark, 'peers')}/group_means",
    )
    return peers.compute_centroid_distances(sector_weights, assignments, centroids)


def positions_incremental_merge(
    spark: SparkSession,
    books: str,
    cutoffs: Sequence[datetime] = LOAD_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Build the closing positions table incrementally, with `cutoffs` splitting the rows into batches by arrival time.

    A rerun with the same `output` merges only rows that no earlier batch has processed, regardless of its cutoffs.
    """
    output = output or new_scratch_path(spark, "closing")
    positions = read_table(spark, books, "positions")
    target = PartitionedTable(
        f"{output}/positions", positions.select(CLOSING_COLUMNS).schema, "position_date"
    )
    rejects = StoredTable(f"{output}/rejects", positions.schema)
    batch_cutoffs = [*sorted(cutoffs), None]
    checkpoint_path = f"{output}/consumed"
    arrivals = closing.summarize_arrivals(
        target, positions, batch_cutoffs, checkpoint_path
    )
    for cutoff in batch_cutoffs:
        closing.merge_new_positions(
            target, rejects, positions, cutoff, checkpoint_path, arrivals
        )
    return target.read(spark)


def custody_reconciliation(
    spark: SparkSession, books: str, output: str | None = None
) -> DataFrame:
    """Reconcile the custodians' statements with the closing positions, and write the breaks as a report."""
    records = parse_records(CUSTODY.read(spark, books), CUSTODY_LOTS, audit=True)
    positions = read_table(spark, books, "positions")
    lookups = read_table(spark, books, "iv_synonym_lookups")
    result = materialize(
        closing.reconcile_custody(
            records.filter("NOT unreadable").dropna(), positions, lookups
        )
    )
    breaks = result.filter(col("status") != closing.MATCH)
    publish_delimited(
        breaks, f"{output or new_scratch_path(spark, 'custody')}/breaks.csv"
    )
    return result


def lots_with_cash(
    spark: SparkSession, books: str, match_nulls: bool = True
) -> DataFrame:
    """Join each lot to the traded and pending cash of its snapshot. By default, null times match each other."""
    positions = read_table(spark, books, "positions")
    components = read_table(spark, books, "cash_components")
    join_keys = [(FUND, "fund_code"), "position_date", "position_time"]
    joined = join_datasets(positions, components, join_keys, match_nulls=match_nulls)
    return joined.select(
        *SNAPSHOT_KEY,
        "iv_id",
        "mid_market_value",
        "traded_capital_cash",
        "pending_cash",
    )


def approx_distinct_holdings(spark: SparkSession, books: str) -> DataFrame:
    """Estimate the distinct instrument and holding counts per day, plus an overall row with a null date."""
    lots = read_table(spark, books, "positions").filter(col("iv_id").isNotNull())
    return sketches.estimate_distinct(
        lots, "position_date", {"instruments": ["iv_id"], "holdings": [FUND, "iv_id"]}
    )


def approx_value_quantiles(
    spark: SparkSession, books: str, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of lot market value per day."""
    lot_values = read_table(spark, books, "positions").withColumn(
        "market_value", holdings.market_value()
    )
    return sketches.estimate_percentiles(
        lot_values, ["position_date"], "market_value", percentiles
    )


def approx_frequent_keys(
    spark: SparkSession, books: str, min_share: float = 0.01
) -> DataFrame:
    """Find the most frequent funds, instruments, issuers and security ids (heavy hitters) in the positions."""
    positions = read_table(spark, books, "positions")
    return sketches.find_frequent_values(
        positions, [FUND, "iv_id", "issuer", "secid"], min_share
    )


def _load_latest_snapshots(
    spark: SparkSession,
    books: str,
    codes: BusinessCodes = CODES,
    fund: str | None = None,
) -> tuple[Books, DataFrame]:
    tables = Books.read(spark, books).of_fund(fund)
    return tables, materialize(get_latest_snapshots(tables.positions, codes))
