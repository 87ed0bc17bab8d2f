"""Predefined feed reports and jobs. Each takes `books`, the directory of the source tables.

Any output is written to `output`, or to a new scratch directory by default. Jobs use that directory as their exchange,
so a rerun with the same `output` processes only the files that have not been delivered yet.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, substring_index

from fundloom import storage
from fundloom.books import AMOUNT_TYPE
from fundloom.feeds import jobs
from fundloom.feeds.changes import diff_consecutive_files
from fundloom.feeds.layouts import (
    CASH_MOVE_AMOUNTS,
    CASH_MOVES,
    CUSTODY,
    FEEDS_WITH_HEADER,
    FEES,
    ORDER_RECORD_SCHEMA,
    PRICES,
    REGIONS,
    TRADES,
)
from fundloom.feeds.orders import compute_order_lifecycles
from fundloom.feeds.trades import match_trades_fifo
from fundloom.functions import paths
from fundloom.functions.fields import null_if_token
from fundloom.functions.text import null_if_empty
from fundloom.funds.snapshots import SNAPSHOT_KEY
from fundloom.operators.columns import rename_by_position, union_by_name, append_footer
from fundloom.operators.joins import join_datasets
from fundloom.operators.validation import (
    Rule,
    Severity,
    explode_violations,
    has_violations,
)
from fundloom.plans.exchange import Exchange
from fundloom.plans.inbox import TableInbox, get_distinct_files
from fundloom.plans.job import run_extract, run_job, run_load
from fundloom.plans.load import (
    Load,
    get_accepted_records,
    validate_records,
    compute_file_outcomes,
)
from fundloom.plans.run_log import FAILURE, SUCCESS
from fundloom.plans.targets import MessageTarget
from fundloom.session import materialize, run_concurrently, new_scratch_path
from fundloom.sinks.delimited import publish_delimited, read_delimited
from fundloom.sinks.quarantine import write_violations
from fundloom.sinks.tables import PartitionedTable, StoredTable
from fundloom.sinks.versioned import VERSION_KEY, VersionedOutputs
from fundloom.sources.delimited import (
    STANDARD_NULL_TOKENS,
    extract_header_names,
    infer_types,
    parse_with_header_row,
    parse_records,
    parse_with_text_fallback,
    filter_data_lines,
)
from fundloom.sources.lines import with_file_row_index, with_global_row_index
from fundloom.sources.responses import flatten_records
from fundloom.sources.tables import read_table

ENV = "dev"
REGION_FOOTER = {"rgn_cd": "TRAILER", "rgn_name": "END"}
REGION_NULL_TOKENS = ("-", "N/A")

STAGED_TRADES_SCHEMA = """
    source_system string, txn_id bigint, feed_version int, fund string, isin string, issuer string,
    trade_date date, amount decimal(18,2)
"""
STAGED_ORDERS_SCHEMA = """
    response_id bigint, record_no int, order_id string, fund_code string, fund_name string, isin string,
    quantity bigint, price double, source_system string
"""


def typed_prices(spark: SparkSession, books: str) -> DataFrame:
    """Parse the price files into their declared types; `unreadable` flags malformed numbers or extra fields."""
    return parse_records(PRICES.read(spark, books), PRICES.layout, audit=True)


def fee_column_types(spark: SparkSession, books: str) -> DataFrame:
    """Infer the type of each column in each fee file from all of its values."""
    return infer_types(FEES.read(spark, books), FEES.layout)


def cash_moves(spark: SparkSession, books: str) -> DataFrame:
    """Parse the cash movements into numbered string columns, then rename the columns by position."""
    positional_df = parse_records(CASH_MOVES.read(spark, books), CASH_MOVES.layout)
    return rename_by_position(
        positional_df, ["file_path", "line_no", *CASH_MOVE_AMOUNTS.names]
    )


def custody_statements(
    spark: SparkSession, books: str, header_row: int = 2
) -> DataFrame:
    """Parse the custody statements as strings, skipping the title lines above the header."""
    return parse_with_header_row(
        CUSTODY.read(spark, books), CUSTODY.layout, header_row, "row_index"
    ).drop("line_no")


def regions_by_null_tokens(spark: SparkSession, books: str) -> DataFrame:
    """Parse the region files with both the load's null tokens (feed-specific) and the extract's (plus standard)."""
    tokens_by_stage = {
        "load": REGION_NULL_TOKENS,
        "extract": REGION_NULL_TOKENS + STANDARD_NULL_TOKENS,
    }
    stage_cols = [
        null_if_token(col(name), tokens).alias(f"{stage}_{name.removeprefix('rgn_')}")
        for stage, tokens in tokens_by_stage.items()
        for name in REGIONS.layout.names
    ]
    return parse_records(REGIONS.read(spark, books), REGIONS.layout).select(
        "file_path", "line_no", *stage_cols
    )


def prices_with_text_fallback(spark: SparkSession, books: str) -> DataFrame:
    """Parse the price files, keeping numbers as strings in any file where a volume overflows 64 bits."""
    return parse_with_text_fallback(PRICES.read(spark, books), PRICES.layout).select(
        "file_path",
        "line_no",
        "as_text",
        "isin",
        "price_time",
        "price",
        "volume",
        "price_text",
        "volume_text",
        "ccy",
    )


def stacked_fee_files(spark: SparkSession, books: str) -> DataFrame:
    """Union all fee files by column name, keeping the values as strings."""
    return parse_records(FEES.read(spark, books), replace(FEES.layout, null_tokens=()))


def line_positions(spark: SparkSession, books: str) -> DataFrame:
    """Assign each non-empty line a consecutive index within its file and another across all files."""
    lines = filter_data_lines(read_table(spark, books, "feed_lines"), 0).drop(
        "line_text"
    )
    return with_global_row_index(
        with_file_row_index(lines, "file_ordinal"), "ordinal", "file_ordinal"
    )


def flattened_orders(spark: SparkSession, books: str) -> DataFrame:
    """Flatten the order service's responses into one row per record and one column per field."""
    responses = read_table(spark, books, "api_responses").drop("received_at")
    return flatten_records(
        responses, ORDER_RECORD_SCHEMA, separator="_"
    ).withColumnRenamed("orderId", "order_id")


def quotes_per_identifier(spark: SparkSession, books: str) -> DataFrame:
    """Count the price lines and files that quote each identifier row's ISIN, using a null-safe join."""
    isin = null_if_empty(
        substring_index("line_text", PRICES.layout.separator, 1)
    ).alias("isin")
    counts_per_file = (
        filter_data_lines(PRICES.read(spark, books)).groupBy(isin, "file_path").count()
    )
    quote_counts = counts_per_file.groupBy("isin").agg(
        F.sum("count").alias("quotes"), count("*").alias("files")
    )
    joined = join_datasets(
        quote_counts, read_table(spark, books, "iv_synonym_lookups"), ["isin"], "right"
    )
    return joined.select("iv_id", "isin", "sedol", "quotes", "files")


def feed_delta(spark: SparkSession, books: str) -> DataFrame:
    """Return the regions added, removed or changed in each file relative to its application's previous file."""
    lines = REGIONS.read(spark, books)
    records = parse_records(lines, REGIONS.layout)
    files = get_distinct_files(lines).withColumn(
        "series", paths.folder_of(col("file_path"))
    )
    return diff_consecutive_files(
        files, records, "rgn_cd", ["rgn_name", "description"]
    ).selectExpr(
        "file_path",
        "rgn_cd",
        "change_type",
        "old.rgn_name AS old_name",
        "new.rgn_name AS new_name",
        "old.description AS old_description",
        "new.description AS new_description",
    )


def feed_header_changes(spark: SparkSession, books: str) -> DataFrame:
    """Detect columns added, dropped or moved since the job's previous file; positional loads miss this schema drift."""
    lines = read_table(spark, books, "feed_lines")
    path = col("file_path")
    headers = materialize(
        union_by_name(
            [
                extract_header_names(feed.lines(lines), feed.layout)
                for feed in FEEDS_WITH_HEADER
            ]
        )
    )
    files = get_distinct_files(headers).withColumn(
        "series", concat_ws("/", paths.folder_of(path), paths.job_of(path))
    )
    return diff_consecutive_files(
        files, headers, "column_name", ["column_pos"], order="column_pos"
    ).selectExpr(
        "file_path",
        "column_name",
        "change_type",
        "old.column_pos AS old_pos",
        "new.column_pos AS new_pos",
    )


def order_lifecycle(spark: SparkSession, books: str) -> DataFrame:
    """Return each order's duration from first report to terminal state, and whether it was later reopened."""
    return compute_order_lifecycles(read_table(spark, books, "api_responses"))


def realised_pnl(spark: SparkSession, books: str) -> DataFrame:
    """Each trade file's profit and loss, split into a realised and an unrealised part by first in, first out."""
    return match_trades_fifo(TRADES.read(spark, books))


def violation_report(
    spark: SparkSession, books: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return violations of the region rules: unique code, unique name and non-null description."""
    rules = [Rule("primary_key", [0, 1]), Rule("not_null", ["description"])]
    load = Load([], REGIONS.layout, rules=rules, strict=False)
    invalid_records = materialize(
        validate_records(REGIONS.read(spark, books), load).filter(has_violations()),
        bulk=True,
    )
    lineage_cols = ["file_path", "original_index"]
    path = f"{output or new_scratch_path(spark, 'quarantine')}/regions.csv"
    write_violations(invalid_records, path, [*REGIONS.layout.names, *lineage_cols])
    return explode_violations(invalid_records).select(
        *lineage_cols, "column_pos", "reason", *REGIONS.layout.names
    )


def severity_comparison(
    spark: SparkSession, books: str, output: str | None = None
) -> DataFrame:
    """Load the region files at each severity level, with the code as primary key, and compare the outcomes."""
    output_dir = output or new_scratch_path(spark, "severities")
    lines = REGIONS.read(spark, books)
    load = Load(
        [], REGIONS.layout, rules=[Rule("primary_key", ["rgn_cd"])], strict=False
    )
    records = materialize(validate_records(lines, load), bulk=True)
    files = materialize(get_distinct_files(lines))
    columns = [*REGIONS.layout.names, "file_path", "original_index"]

    def load_with_severity(severity: Severity) -> DataFrame:
        outcomes = materialize(
            compute_file_outcomes(files, records, replace(load, severity=severity))
        )
        write_violations(
            records, f"{output_dir}/{severity.value}/violations.csv", columns
        )
        accepted_records = get_accepted_records(records, outcomes, severity).select(
            columns
        )
        storage.publish(
            spark,
            f"{output_dir}/{severity.value}/delivered",
            accepted_records.write.parquet,
        )
        return outcomes.withColumn("severity", lit(severity.value))

    results = union_by_name(run_concurrently(spark, load_with_severity, Severity))
    return results.select(
        "file_path", "severity", "records", "offenders", "delivered", "status"
    )


def regions_with_trailer(
    spark: SparkSession, books: str, output: str | None = None
) -> DataFrame:
    """Write each region file's records in their original order, followed by a trailer row, and return the rows."""
    lines = REGIONS.read(spark, books)
    records = parse_records(lines, REGIONS.layout, index="row_no").drop("line_no")
    rows = materialize(
        append_footer(
            records,
            get_distinct_files(lines).select("file_path"),
            REGION_FOOTER,
            "row_no",
        ),
        bulk=True,
    )
    path = f"{output or new_scratch_path(spark, 'deliveries')}/regions"
    publish_delimited(
        rows,
        path,
        columns=REGIONS.layout.names,
        order=["row_no"],
        folder_by=["file_path"],
    )
    return rows


def region_versions(
    spark: SparkSession, books: str, output: str | None = None
) -> DataFrame:
    """Store every region file as a version of its application's output, and list the stored versions."""
    lines = REGIONS.read(spark, books)
    region_files = read_table(spark, books, "stored_files").join(
        get_distinct_files(lines), "file_path", "left_semi"
    )
    source = col("file_path").alias("source")
    store = VersionedOutputs(
        output or new_scratch_path(spark, "versions"),
        "line_no bigint, line_text string",
    )
    store.deliver(
        region_files.select(
            paths.folder_of(col("file_path")).alias("output"), source, "last_modified"
        ),
        filter_data_lines(lines).select(source, "line_no", "line_text"),
    )
    version_counts = store.versions(spark).join(
        store.history(spark).groupBy(VERSION_KEY).count(), VERSION_KEY, "left"
    )
    return version_counts.selectExpr(
        "output AS folder",
        "version",
        "source AS file_path",
        "version_stamp",
        "zeroifnull(count) AS row_count",
        "is_current",
    )


def extract_job(
    spark: SparkSession,
    books: str,
    env: str = ENV,
    run_time: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the trade extract and return the staged records."""
    staged_path = run_extract(
        spark,
        jobs.build_trade_extract_job(books),
        _create_exchange(spark, output),
        env,
        run_time,
    )
    return read_delimited(spark, staged_path, STAGED_TRADES_SCHEMA)


def extract_api_job(
    spark: SparkSession,
    books: str,
    env: str = ENV,
    run_time: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the order extract and return the staged records."""
    staged_path = run_extract(
        spark,
        jobs.build_order_extract_job(books),
        _create_exchange(spark, output),
        env,
        run_time,
    )
    return read_delimited(spark, staged_path, STAGED_ORDERS_SCHEMA)


def configured_job_run(
    spark: SparkSession,
    books: str,
    env: str = ENV,
    run_time: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the order review, a declarative job that uses every step type, and return its target table."""
    exchange = _create_exchange(spark, output)
    table = StoredTable(exchange.table_path("order_review"), jobs.ORDER_REVIEW_SCHEMA)
    job = jobs.order_review(
        books,
        _create_inbox(spark, books),
        table,
        exchange.delivery_path(jobs.REVIEW_FILE_TEMPLATE),
    )
    run_job(spark, job, exchange, env, run_time)
    return table.read(spark)


def region_refresh_job(
    spark: SparkSession, books: str, env: str = ENV, output: str | None = None
) -> DataFrame:
    """Refresh each application's regions from its files, and return the full region table."""
    exchange = _create_exchange(spark, output)
    table = PartitionedTable(
        exchange.table_path("current_regions"), jobs.CURRENT_REGION_SCHEMA, "folder"
    )
    run_load(
        spark,
        jobs.build_region_refresh_job(table),
        exchange,
        env,
        inbox=_create_inbox(spark, books),
    )
    return table.read(spark).fillna({"folder": ""})


def load_message_job(
    spark: SparkSession,
    books: str,
    template: str = jobs.REGION_MESSAGE_TEMPLATE,
    batch_size: int = 100,
    transaction: str | None = "all",
    env: str = ENV,
    output: str | None = None,
) -> DataFrame:
    """Batch the region records into XML envelopes, and return the outbox."""
    exchange = _create_exchange(spark, output)
    target = MessageTarget(
        exchange.table_path("region_outbox"), template, batch_size, transaction
    )
    run_load(
        spark,
        jobs.build_region_messages_job(target),
        exchange,
        env,
        inbox=_create_inbox(spark, books),
    )
    return target.outbox.read(spark)


def load_update_job(
    spark: SparkSession, books: str, env: str = ENV, output: str | None = None
) -> DataFrame:
    """Apply the corrections from the listed files to a copy of the identifier table, and return that copy."""
    exchange = _create_exchange(spark, output)
    lookups = read_table(spark, books, "iv_synonym_lookups")
    table = StoredTable.starting_with(
        exchange.table_path("lookups"), lookups.withColumn("updated", lit(False))
    )
    inbox = replace(
        _create_inbox(spark, books), listing=read_table(spark, books, "stored_files")
    )
    run_load(
        spark, jobs.build_identifier_corrections_job(table), exchange, env, inbox=inbox
    )
    return table.read(spark)


def cash_movement_job(
    spark: SparkSession, books: str, env: str = ENV, output: str | None = None
) -> DataFrame:
    """Apply the cash movements to a copy of the cash table, and return each row's pending cash and movement count."""
    exchange = _create_exchange(spark, output)
    cash = read_table(spark, books, "cash_components")
    initial_cols = {
        "pending_cash": col("pending_cash").cast(AMOUNT_TYPE),
        "moves": lit(0).cast("bigint"),
    }
    table = StoredTable.starting_with(
        exchange.table_path("cash"), cash.withColumns(initial_cols)
    )
    run_load(
        spark,
        jobs.build_cash_movements_job(table),
        exchange,
        env,
        inbox=_create_inbox(spark, books),
    )
    return table.read(spark).select(
        "fund_code", "position_date", "position_time", *initial_cols
    )


def position_reprice_job(
    spark: SparkSession, books: str, env: str = ENV, output: str | None = None
) -> DataFrame:
    """Reprice a copy of the positions from the price files, and return each lot with its `updates` count."""
    exchange = _create_exchange(spark, output)
    initial_positions = read_table(spark, books, "positions").withColumn(
        "updates", lit(0).cast("bigint")
    )
    table = StoredTable.starting_with(
        exchange.table_path("positions"), initial_positions
    )
    job = jobs.build_repricing_job(
        table, read_table(spark, books, "iv_synonym_lookups")
    )
    run_load(spark, job, exchange, env, inbox=_create_inbox(spark, books))
    amount_cols = ["mid_position", "mid_price_local", "mid_market_value"]
    return table.read(spark).select(*SNAPSHOT_KEY, "iv_id", *amount_cols, "updates")


def stored_script_job(
    spark: SparkSession,
    books: str,
    script: str = jobs.FUND_NAMES_SCRIPT,
    header_row: int = 2,
    env: str = ENV,
    output: str | None = None,
) -> DataFrame:
    """Render the custody statements with the stored templates, and return every lot with its file's status."""
    exchange = _create_exchange(spark, output)
    job = jobs.build_statement_messages_job(
        books, _create_inbox(spark, books), exchange, script, header_row
    )
    run_job(spark, job, exchange, env)
    (target,) = job.load.targets
    tables_by_status = {SUCCESS: target.outbox, FAILURE: target.undelivered}
    lots = union_by_name(
        [
            table.read(spark).withColumn("status", lit(status))
            for status, table in tables_by_status.items()
        ]
    )
    file_path = col("source_path").alias("file_path")
    return lots.select(
        file_path,
        "row_index",
        *jobs.STATEMENT_FIELDS,
        "template_path",
        "status",
        "message",
    )


def _create_inbox(spark: SparkSession, books: str) -> TableInbox:
    return TableInbox(read_table(spark, books, "feed_lines"))


def _create_exchange(spark: SparkSession, output: str | None) -> Exchange:
    return Exchange(output or new_scratch_path(spark, "exchange"))
