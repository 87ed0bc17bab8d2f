"""Ledger reports and delivery jobs. Each takes `books`, the directory that contains the source tables."""

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from fundloom.books import AMOUNT_TYPE, CODES, DEFAULT_AS_OF, BusinessCodes
from fundloom.instruments.master import get_sector_periods
from fundloom.ledger import entries, forecast
from fundloom.operators.columns import count_non_null_values, union_by_name
from fundloom.operators.joins import join_datasets, join_validity_periods
from fundloom.operators.validation import Rule, flag_violations, has_violations
from fundloom.plans.targets import (
    Delivery,
    FileTarget,
    SqlTarget,
    StagedTarget,
    TableTarget,
    deliver,
)
from fundloom.session import materialize, run_concurrently, new_scratch_path
from fundloom.sinks.delimited import Dialect, publish_delimited, read_delimited
from fundloom.sinks.ordered import read_sorted, write_sorted
from fundloom.sinks.tables import StoredTable, publish_table
from fundloom.sources.tables import read_table

OPEN_END_DATE = date(2099, 12, 31)
FORECAST_CUTOFF = date(2024, 1, 1)

SETTLEMENT_SCHEMA = f"""
    settlement_date date, ccy_code_price string, transaction_count bigint, inflow {AMOUNT_TYPE}, outflow {AMOUNT_TYPE}
"""
SETTLEMENT_SUMMARY_SQL = """
    SELECT settlement_date, ccy_code_price, count(*),
           sum(greatest(unconverted_gross_amount, 0)), sum(least(unconverted_gross_amount, 0))
    FROM {rows}
    GROUP BY settlement_date, ccy_code_price
"""


def income_by_month(
    spark: SparkSession, books: str, codes: BusinessCodes = CODES
) -> DataFrame:
    """Return monthly dividends and interest per fund and currency, with a trailing twelve-month total."""
    return entries.compute_monthly_income(_ledger(spark, books), codes)


def income_forecast(
    spark: SparkSession,
    books: str,
    cutoff: date = FORECAST_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Forecast each holding's income for the half year from `cutoff`; write the model, forecasts and error metrics."""
    output = output or new_scratch_path(spark, "forecast")
    payments = materialize(forecast.aggregate_daily_payments(_ledger(spark, books)))
    model = publish_table(
        forecast.fit_income_model(payments, cutoff), f"{output}/model"
    )
    forecasts = publish_table(
        forecast.forecast_income(payments, model, cutoff), f"{output}/forecasts"
    )
    publish_delimited(
        forecast.compute_forecast_errors(forecasts), f"{output}/errors.csv"
    )
    return forecasts


def ledger_amendments(spark: SparkSession, books: str) -> DataFrame:
    """Return the ledger's audit trail: the changes between each amendment and the version it replaced."""
    return entries.find_amendments(_ledger(spark, books))


def running_balances(spark: SparkSession, books: str) -> DataFrame:
    """Return the ledger's running control total and the running balance per fund and currency."""
    return entries.running_balances(_ledger(spark, books))


def transactions_with_sector(
    spark: SparkSession, books: str, codes: BusinessCodes = CODES
) -> DataFrame:
    """Join each transaction to every sector that was valid for its instrument on the trade date."""
    sector_periods = get_sector_periods(
        read_table(spark, books, "iv_class_members"), codes
    )
    return join_validity_periods(
        _ledger(spark, books).select("id", "iv_id", "trade_date"),
        sector_periods,
        ["iv_id"],
        "trade_date",
    )


def traded_and_held(spark: SparkSession, books: str) -> DataFrame:
    """Compare transactions with positions per fund and instrument, using a full outer join to keep unmatched keys."""
    join_keys = ["fund_code", "iv_id"]
    positions = read_table(spark, books, "positions").withColumnRenamed(
        "total_fund_code", "fund_code"
    )
    # max() on a string column forces a sort aggregate, so pre-aggregate duplicate rows with a hash aggregate.
    traded_df, held_df = (
        df.groupBy(*join_keys, "issuer")
        .count()
        .groupBy(join_keys)
        .agg(F.max("issuer").alias("issuer"), F.sum("count").alias("row_count"))
        for df in (_ledger(spark, books), positions)
    )
    return join_datasets(
        traded_df,
        held_df,
        join_keys,
        "outer",
        suffixes=("_ledger", "_book"),
        unique_keys=True,
    )


def invalid_transactions(spark: SparkSession, books: str) -> DataFrame:
    """Return distinct transactions that have a null number or fund, or that duplicate an earlier number."""
    rules = [
        Rule("primary_key", ["transaction_number"]),
        Rule("not_null", ["fund_code"]),
    ]
    invalid_df = flag_violations(_ledger(spark, books), rules, "id").filter(
        has_violations()
    )
    return invalid_df.select(
        "transaction_number", "fund_code", "iv_id", "transaction_type", "tst_code"
    ).distinct()


def sorted_ledger(
    spark: SparkSession, books: str, output: str | None = None
) -> DataFrame:
    """Write the ledger sorted by fund, issuer and trade date, and return each row's position in the files."""
    sort_keys = ["fund_code", "issuer", "trade_date"]
    df = _ledger(spark, books).select("id", *sort_keys)
    path = f"{output or new_scratch_path(spark, 'sorted')}/ledger"
    write_sorted(df, path, [*sort_keys, "id"])
    return read_sorted(spark, path, df.schema, "sort_position").select(
        "id", "sort_position", *sort_keys
    )


def narrowed_extracts(
    spark: SparkSession,
    books: str,
    codes: BusinessCodes = CODES,
    output: str | None = None,
) -> DataFrame:
    """Write extracts of trades, fees and other transactions without their all-null columns; return the columns kept."""
    output, transaction_type = output or new_scratch_path(spark, "narrowed"), col(
        "transaction_type"
    )
    extract_name = (
        when(transaction_type.isin(*codes.trade_types), "trades")
        .when(transaction_type == codes.fee_type, "fees")
        .otherwise("other")
    )
    df = _ledger(spark, books).withColumn("extract_name", extract_name)
    non_null_counts = materialize(count_non_null_values(df, ["extract_name"]))
    columns_by_extract: dict[str, list[str]] = {}
    for row in sorted(non_null_counts.collect()):
        columns_by_extract.setdefault(row.extract_name, []).append(row.column_name)
    extracts = {
        name: df.filter(col("extract_name") == name).select(columns)
        for name, columns in columns_by_extract.items()
    }
    run_concurrently(
        spark, lambda name: publish_table(extracts[name], f"{output}/{name}"), extracts
    )
    return non_null_counts.select(
        "extract_name", "column_name", "column_pos", "non_null"
    )


def ledger_deliveries(
    spark: SparkSession,
    books: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Deliver the ledger once per `as_of` to a table and two delimited file formats; return each target's contents."""
    output = output or new_scratch_path(spark, "deliveries")
    df = _ledger(spark, books).select("id", "fund_code", "issuer", entries.GROSS_AMOUNT)
    table = StoredTable(f"{output}/table", df.schema)
    file_targets = {
        "comma_file": FileTarget(f"{output}/transactions.csv"),
        "pipe_file": FileTarget(
            f"{output}/transactions.txt", Dialect(separator="|", header=False)
        ),
    }
    deliver(
        _build_delivery(df, as_of),
        [TableTarget(table, truncate=True), *file_targets.values()],
        f"{output}/receipts",
    )
    dfs_by_target = {"table": table.read(spark)}
    dfs_by_target |= {
        name: read_delimited(spark, target.path, df.schema, target.dialect)
        for name, target in file_targets.items()
    }
    return union_by_name(
        [
            target_df.select(lit(name).alias("target"), "*")
            for name, target_df in dfs_by_target.items()
        ]
    )


def merged_tickers(
    spark: SparkSession,
    books: str,
    as_of: date = DEFAULT_AS_OF,
    codes: BusinessCodes = CODES,
) -> DataFrame:
    """Merge the latest tickers into a copy of the synonyms table: expire old rows and insert open-ended new ones."""
    is_ticker = f"syt_code = '{codes.ticker_synonym}'"
    yesterday = f"DATE '{as_of - timedelta(days=1)}'"
    expire_replaced_sql = f"""
        SELECT iv_id, syt_code, external_reference,
               IF(replaced AND {is_ticker} AND effective_end_date > {yesterday}, {yesterday}, effective_end_date)
                   AS effective_end_date
        FROM {{target}} LEFT JOIN (SELECT iv_id AS new_id, true AS replaced FROM {{rows}}) ON iv_id <=> new_id
    """
    fill_end_date_sql = f"""
        SELECT iv_id, syt_code, external_reference,
               coalesce(effective_end_date, IF({is_ticker}, DATE '{OPEN_END_DATE}', NULL)) AS effective_end_date
        FROM {{target}}
    """
    tickers = entries.get_latest_tickers(_ledger(spark, books)).select(
        "iv_id",
        lit(codes.ticker_synonym).alias("syt_code"),
        col("ticker").alias("external_reference"),
    )
    table = StoredTable.starting_with(
        new_scratch_path(spark, "table"), read_table(spark, books, "iv_synonyms")
    )
    StagedTarget(
        table, on_start=expire_replaced_sql, on_finish=fill_end_date_sql
    ).receive(_build_delivery(tickers, as_of))
    return table.read(spark)


def _ledger(spark: SparkSession, books: str) -> DataFrame:
    return read_table(spark, books, "fund_transactions")


def _build_delivery(df: DataFrame, as_of: date = DEFAULT_AS_OF) -> Delivery:
    return Delivery(df, df.columns, label=f"ledger-{as_of}", env="dev")
