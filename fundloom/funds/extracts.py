"""The four client extracts: positions, assets under management, income and accounts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    struct,
    to_json,
)

from fundloom.books import AMOUNT_TYPE, CODES, Books, BusinessCodes
from fundloom.functions.numbers import percentage
from fundloom.funds.cash import get_balances_for_snapshots
from fundloom.funds.holdings import get_snapshot_holdings
from fundloom.funds.snapshots import FUND, FUND_DAY
from fundloom.instruments.master import (
    get_period_match_counts,
    get_enriched_periods,
    identifiers,
)
from fundloom.ledger.entries import get_current_versions, is_income
from fundloom.operators.columns import union_by_name
from fundloom.operators.groups import with_group_total
from fundloom.operators.joins import join_validity_periods, is_unexpired
from fundloom.session import materialize

POSITION_COLUMNS = [
    "position_date",
    FUND,
    "country_of_domicile",
    "sector",
    "stock_name",
    "instrument_currency",
    "sedol",
    "isin",
    "ticker",
    "ric_code",
    "market_value",
    "holding",
    "mkt_price",
]

# Display names of the two cash lines, and the placeholder for their security identifiers.
CASH_LINES = {"investable": "Cash(Investable)", "uninvestable": "Cash(Uninvestable)"}
CASH_IDENTIFIER = "Cash"

# The income extract's fixed status, and the mapping from its columns to their ledger source columns.
INCOME_STATUS = "Paid"
INCOME_COLUMNS = {
    "sharespar": "shares_par_value",
    "netamount": "unconverted_gross_amount",
    "dividendrate": "unconverted_unit_price",
    "exdate": "ex_date",
    "paydate": "settlement_date",
    "instrument_ccy": "ccy_code_price",
    "dividend_ccy": "ccy_code_settlement",
}

# Maps the keys of a fund's AUM JSON document to their source columns.
AUM_DOCUMENT = {
    "accountCode": FUND,
    "accountCurrency": "ccy_code_base",
    "investment": "investment",
    "cash": "cash",
    "aum": "aum",
}


def build_position_lines(
    books: Books, snapshots: DataFrame, as_of: date, codes: BusinessCodes = CODES
) -> DataFrame:
    """Return the snapshots' holdings enriched with instrument details, plus two cash lines per fund.

    Lots are dropped if their instrument has no identifiers, domicile or sector on the position date. Lines are
    deduplicated on all output columns plus the exchange rate, so identical lots count once.
    """
    holdings = get_snapshot_holdings(books.positions, snapshots, codes)
    securities = join_validity_periods(
        holdings, get_enriched_periods(books, as_of, codes), ["iv_id"], "position_date"
    )
    cash = (
        get_balances_for_snapshots(books.cash_components, snapshots)
        .withColumnsRenamed(CASH_LINES)
        .unpivot(FUND_DAY, None, "stock_name", "market_value")
        .withColumns(
            dict.fromkeys(["sedol", "isin", "ticker", "ric_code"], lit(CASH_IDENTIFIER))
            | dict.fromkeys(["holding", "mkt_price", "exch_rate_market"], lit(0))
        )
    )
    return (
        union_by_name([securities.select(*POSITION_COLUMNS, "exch_rate_market"), cash])
        .distinct()
        .drop("exch_rate_market")
    )


def build_position_extract(
    books: Books, snapshots: DataFrame, as_of: date, codes: BusinessCodes = CODES
) -> DataFrame:
    """Return the position lines sorted by fund and stock name.

    Each line's `portfolio_weight` is its percentage of the fund's total value, including cash.
    """
    # Materialize because the lines are read three times: for the totals, the range-partition sampling and the sort.
    lines = materialize(build_position_lines(books, snapshots, as_of, codes), bulk=True)
    lines = with_group_total(lines, "total", "market_value", [FUND])
    weight = percentage(col("market_value"), col("total"), 3).cast("decimal(28,3)")
    return lines.select(*POSITION_COLUMNS, weight.alias("portfolio_weight")).orderBy(
        FUND, "stock_name"
    )


def assets_under_management(
    books: Books,
    snapshots: DataFrame,
    codes: BusinessCodes = CODES,
    cash: DataFrame | None = None,
) -> DataFrame:
    """Compute `investment`, `cash` and their sum `aum` for each snapshot, in the fund's base currency.

    Unlike in the position extract, identical lots are not deduplicated. A snapshot needs at least one holding and
    exactly one cash balance; `conflicting_cash` lists those with several. Pass `cash` to reuse a result of
    `summarize_snapshot_cash`.
    """
    cash = summarize_snapshot_cash(books, snapshots) if cash is None else cash
    holdings = get_snapshot_holdings(books.positions, snapshots, codes)
    matched = join_validity_periods(
        holdings, get_period_match_counts(books, codes), ["iv_id"], "position_date"
    )
    investments = matched.groupBy(FUND_DAY).agg(
        expr("sum(market_value * matches)").cast(AMOUNT_TYPE).alias("investment")
    )
    total = (col("investment") + col("cash")).cast(AMOUNT_TYPE)
    return (
        investments.join(cash.filter(col("balances") == 1), FUND_DAY)
        .join(books.funds.select(col("code").alias(FUND), "ccy_code_base"), FUND)
        .select(*FUND_DAY, "ccy_code_base", "investment", "cash", total.alias("aum"))
    )


def summarize_snapshot_cash(books: Books, snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's count of distinct cash `balances` and its total `cash`, valid only if the count is 1."""
    cash = F.max(col("investable") + col("uninvestable")).cast(AMOUNT_TYPE)
    balances = get_balances_for_snapshots(books.cash_components, snapshots)
    return balances.groupBy(FUND_DAY).agg(
        count("*").alias("balances"), cash.alias("cash")
    )


def conflicting_cash(cash: DataFrame) -> DataFrame:
    """Filter the output of `summarize_snapshot_cash` to snapshots with multiple distinct `balances`."""
    return cash.filter(col("balances") > 1).drop("cash")


def with_aum_document(assets: DataFrame) -> DataFrame:
    """Add a `document` column with each fund's assets serialized as single-line JSON, keeping null fields."""
    payload = struct(*(col(name).alias(key) for key, name in AUM_DOCUMENT.items()))
    return assets.withColumn(
        "document", to_json(payload, {"ignoreNullFields": "false"})
    )


def filter_lookback_window(
    transactions: DataFrame, as_of: date, days: int
) -> DataFrame:
    """Keep the transactions booked after `as_of` minus `days` days and traded on or before `as_of`."""
    booked_recently = col("transaction_date") > as_of - timedelta(days=days)
    return transactions.filter(booked_recently & (col("trade_date") <= as_of))


def get_fund_group_members(funds: DataFrame, group: str | None = None) -> DataFrame:
    """Return one row per fund group (`fg_code`) and `fund_code`, optionally filtered to a single `group`."""
    group_code = explode(array_distinct("fg_codes")).alias("fg_code")
    members = funds.select(group_code, col("code").alias("fund_code"))
    return members.filter(
        col("fg_code").isNotNull() if group is None else col("fg_code") == group
    )


def build_income_extract(
    books: Books,
    as_of: date,
    days: int = 720,
    codes: BusinessCodes = CODES,
    group: str | None = None,
) -> DataFrame:
    """Return the dividends and interest of each fund group over the last `days` days.

    An entry's current version is selected from the group's transactions in that window. If that version is voided,
    zero or not income, the entry is excluded regardless of its earlier versions.
    """
    base_columns = ["fund_code", "transaction_number", "extract_time", "ticker"]
    ledger_columns = [
        *base_columns,
        "iv_id",
        "issuer",
        *INCOME_COLUMNS.values(),
        "exchange_rate",
    ]
    recent = filter_lookback_window(books.fund_transactions, as_of, days).join(
        get_fund_group_members(books.funds, group), "fund_code"
    )
    payments = get_current_versions(
        recent, ledger_columns, is_income(codes), by=["fg_code"]
    )
    return payments.join(identifiers(books.iv_synonym_lookups), "iv_id").select(
        "fg_code",
        *base_columns,
        "sedol",
        "isin",
        "issuer",
        lit(INCOME_STATUS).alias("status"),
        *(col(source).alias(name) for name, source in INCOME_COLUMNS.items()),
        "exchange_rate",
    )


def build_account_extract(
    funds: DataFrame, as_of: date, codes: BusinessCodes = CODES
) -> DataFrame:
    """Return the active top-level funds, exploded by main `lei` and unexpired share-class `isin` (null if missing)."""
    legal_entities = F.filter(
        "legal_entity_ids",
        lambda entity: entity["portfolio_code_type"] == codes.portfolio_code_type,
    )
    share_classes = F.filter(
        "share_classes",
        lambda entry: (entry["sct_code"] == codes.share_class)
        & is_unexpired(entry["effective_end_date"], as_of),
    )
    return (
        funds.filter(col("status_code") == codes.active_status)
        .filter(col("fund_sub_fund_indicator") == codes.top_level_indicator)
        .withColumn("lei", explode_outer(legal_entities["lei"]))
        .select(
            "code", "name", "lei", explode_outer(share_classes["isin"]).alias("isin")
        )
    )
