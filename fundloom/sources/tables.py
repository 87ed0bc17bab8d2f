"""Schemas and readers for a fund manager's source tables, stored as files or directories named `<table>.parquet`.

Explicit schemas document the data model and avoid scanning Parquet footers for schema inference on every read.
"""

from pyspark.sql import DataFrame, SparkSession

from fundloom import storage

# Streams process a backlog in micro-batches of this size, so an interruption loses at most one batch of work.
BATCH_BYTES = 256 * 2**30
# File streams skip files more than `maxFileAge` older than the newest. Set it high so late files are still processed.
UNLIMITED_FILE_AGE = "36500d"

CASH_AMOUNT_COLUMNS = (
    "traded_capital_cash",
    "unsettled_capital_long",
    "management_fees_capital",
    "aim_stic",
    "term_deposits_short",
    "spot_fx",
    "closed_forward_fx_short",
    "estimated_distributions",
    "collateral_received",
    "traded_income_cash",
    "unsettled_income",
    "traded_margin_cash",
    "debenture_include",
    "total_loans_include",
    "term_deposits_long",
    "repos",
    "pending_cash",
    "contra_futures",
    "closed_forward_fx_long",
    "open_forward_fx",
    "unidentified_component",
    "accrued_int_securities",
    "accrued_int_cash",
    "collateral_paid",
)

SCHEMAS = {
    # One row per lot per snapshot. A snapshot is keyed by fund, date, time and official flag.
    "positions": """
        total_fund_code string, position_date date, position_time string, official_yn string,
        iv_id bigint, issuer string, secid string,
        mid_market_value decimal(18,2), off_market_value decimal(18,2), bid_market_value decimal(18,2),
        mid_position decimal(18,2), mid_price_local decimal(18,2), exch_rate_market decimal(9,4),
        price_source string, accrued_interest decimal(18,2), fmc_code_main string, fmc_code_alternate string,
        loaded_at timestamp_ntz
    """,
    # Cash balances per fund and snapshot.
    "cash_components": "fund_code string, position_date date, position_time string, "
    + ", ".join(f"{amount_col} decimal(18,2)" for amount_col in CASH_AMOUNT_COLUMNS),
    # One row per version of a ledger entry. Versions share `applied_transaction_id`; the highest `id` is current.
    "fund_transactions": """
        id bigint, transaction_number bigint, applied_transaction_id bigint, fund_code string, iv_id bigint,
        transaction_type string, tst_code string,
        transaction_date date, trade_date date, ex_date date, settlement_date date,
        extract_time string, ticker string, issuer string,
        shares_par_value decimal(18,4), unconverted_unit_price decimal(18,4), unconverted_gross_amount decimal(18,2),
        exchange_rate decimal(18,4), ccy_code_price string, ccy_code_settlement string
    """,
    "funds": """
        code string, name string, ccy_code_base string, status_code string, fund_sub_fund_indicator string,
        fg_codes array<string>,
        legal_entity_ids array<struct<portfolio_code_type: string, lei: string>>,
        share_classes array<struct<sct_code: string, isin: string, effective_end_date: date>>
    """,
    # Instrument reference data: instruments, identifiers, effective-dated classifications and synonyms.
    "investment_vehicles": """
        id bigint, issuer string, issue string, ccy_code_base string, iso_country_code_3char string
    """,
    "iv_synonym_lookups": "iv_id bigint, sedol string, isin string, ric_code string",
    "iv_class_members": """
        ivcm_iv_id bigint, ivct_code string, ivcg1_display_description string,
        ivcm_effective_start_date date, ivcm_effective_end_date date
    """,
    "iv_synonyms": "iv_id bigint, syt_code string, external_reference string, effective_end_date date",
    # Raw lines of pending input files, numbered from 0.
    "feed_lines": "file_path string, line_no bigint, line_text string",
    # File store listing, including the binary content of scripts and templates.
    "stored_files": "file_path string, last_modified timestamp_ntz, content binary",
    # Raw API responses landed from the order service.
    "api_responses": "response_id bigint, received_at timestamp_ntz, body string",
    # One row per run of a job's extract or load stage.
    "run_log": """
        run_id bigint, process_id string, logger string, trigger_type string,
        return_status string, return_message string, update_timestamp timestamp_ntz
    """,
}


def table_path(folder: str, table_name: str) -> str:
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )


def stream_table(
    spark: SparkSession, folder: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a table's rows as its files arrive, oldest first, in micro-batches of about `batch_bytes`."""
    path = table_path(folder, table_name)
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        maxFileAge=UNLIMITED_FILE_AGE, maxBytesPerTrigger=batch_bytes
    )
    # File streams require a directory or a glob, so a single-file table is passed as a glob pattern.
    return reader.parquet(
        table_path(folder, f"{{{table_name}}}")
        if storage.is_file(spark, path)
        else path
    )
