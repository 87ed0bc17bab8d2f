"""The standing jobs of the exchange. Each function takes the locations involved and returns the job's description."""

from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame

from fundloom.feeds.layouts import (
    CASH_MOVE_AMOUNTS,
    CASH_MOVES,
    CUSTODY,
    FEES,
    IDENTIFIER_FIXES,
    ORDER_RECORD_SCHEMA,
    PRICES,
    REGIONS,
)
from fundloom.functions.numbers import DECIMAL_PATTERN
from fundloom.operators.columns import Constant
from fundloom.operators.validation import Rule, Severity
from fundloom.plans.exchange import Exchange
from fundloom.plans.extract import Extract, Join, Query, Rename
from fundloom.plans.inbox import FolderInbox, Inbox
from fundloom.plans.job import Job
from fundloom.plans.load import Load
from fundloom.plans.scripts import Script
from fundloom.plans.sources import (
    FileSource,
    ParquetSource,
    QuerySource,
    ResponseSource,
)
from fundloom.plans.targets import (
    Accumulate,
    Assign,
    FileTarget,
    MessageTarget,
    RefreshTarget,
    StagedTarget,
    TableTarget,
    ConditionalUpdate,
)
from fundloom.plans.templates import StoredTemplateTarget
from fundloom.sinks.delimited import Dialect
from fundloom.sinks.external import CatalogTable, DatabaseTable
from fundloom.sinks.tables import PartitionedTable, StoredTable
from fundloom.sources.delimited import Field, Layout, make_text_fields
from fundloom.sources.tables import table_path

APP = "central"

PRICE_SCHEMA = """
    source_system string, file_path string, original_index bigint,
    isin string, price_time timestamp_ntz, price double, volume bigint, ccy string
"""
REGION_COLUMNS = "rgn_cd string, rgn_name string, description string"
REGION_HISTORY_SCHEMA = f"file_path string, original_index bigint, {REGION_COLUMNS}"
CURRENT_REGION_SCHEMA = (
    f"folder string, file_path string, line_no bigint, {REGION_COLUMNS}"
)
IDENTIFIER_SCHEMA = "isin string, sedol string, ric_code string"
ORDER_REVIEW_SCHEMA = """
    order_id string, fund_code string, fund_name string, isin string, quantity bigint, price double,
    booked_trades bigint, fee_notes bigint, source_system string
"""
STATEMENT_FIELDS = ("fund", "fund_name", "isin", "position_date", "quantity")
STATEMENT_MESSAGE_SCHEMA = """
    source_path string, row_index bigint, fund string, fund_name string, isin string, position_date string,
    quantity string, template_path string, message string
"""

REVIEW_FILE_TEMPLATE = "order_review_[env]_[datetime].txt"
PRICE_FILE_TEMPLATE = "prices_[env]/[file]"
FUND_NAMES_SCRIPT = f"file:{Path(__file__).parent / 'scripts' / 'fund_names.sql'}"

PRICE_RULES = (Rule("primary_key", ["isin"]), Rule("not_null", ["price"]))
REGION_MESSAGE_TEMPLATE = (
    "<region><code>${0}</code><name>${1}</name><note>${2}</note></region>"
)


def build_default_jobs(books: str, exchange: Exchange) -> dict[str, Job]:
    """The jobs that work from the exchange's own input folder, by name, with their outputs in the exchange."""
    inbox = FolderInbox(exchange.input_folder(APP))

    def table(name: str, schema: str) -> StoredTable:
        return StoredTable(exchange.table_path(name), schema)

    described = [
        build_trade_extract_job(books),
        build_order_extract_job(books),
        build_fee_extract_job(books, inbox),
        build_identifier_copy_job(books, table("identifiers", IDENTIFIER_SCHEMA)),
        order_review(
            books,
            inbox,
            table("order_review", ORDER_REVIEW_SCHEMA),
            exchange.delivery_path(REVIEW_FILE_TEMPLATE),
        ),
        build_price_load_job(
            table("prices", PRICE_SCHEMA), exchange.delivery_path(PRICE_FILE_TEMPLATE)
        ),
        build_region_history_job(table("regions", REGION_HISTORY_SCHEMA)),
    ]
    return {job.name: job for job in described}


def build_trade_extract_job(books: str) -> Job:
    """Stage the ledger's purchases and sales with the isin of their instrument."""
    trades = QuerySource(
        "SELECT * FROM {ENV}_transactions WHERE transaction_type IN ('BUY', 'SELL')",
        tables={
            "[ENV]_transactions": ParquetSource.of_books(books, "fund_transactions")
        },
    )
    kept = [
        "id",
        "fund_code",
        "isin",
        "issuer",
        "trade_date",
        "unconverted_gross_amount",
    ]
    extract = Extract(
        sources={
            "trades": trades,
            "identifiers": ParquetSource.of_books(books, "iv_synonym_lookups"),
        },
        steps=[
            Join(
                "identified",
                "trades",
                "identifiers",
                on=["iv_id"],
                how="left",
                columns=kept,
            ),
            Rename(
                "identified",
                ["txn_id", "fund", "isin", "issuer", "trade_date", "amount"],
            ),
        ],
        constants=[
            Constant(0, "source_system", "LEDGER"),
            Constant(2, "feed_version", 2, "integer"),
        ],
    )
    return Job(APP, "central_ledger", extract)


def build_order_extract_job(books: str) -> Job:
    """Stage the order service's records of known funds, with the fund's name."""
    kept = [
        "response_id",
        "record_no",
        "orderId",
        "fund",
        "name",
        "security.isin",
        "quantity",
        "execution.price",
    ]
    names = [
        "response_id",
        "record_no",
        "order_id",
        "fund_code",
        "fund_name",
        "isin",
        "quantity",
        "price",
    ]
    extract = Extract(
        sources={
            "orders": ResponseSource(
                ParquetSource.of_books(books, "api_responses"), ORDER_RECORD_SCHEMA
            ),
            "funds": ParquetSource.of_books(books, "funds"),
        },
        steps=[
            Join("named", "orders", "funds", on=[("fund", "code")], columns=kept),
            Rename("named", names),
        ],
        constants=[Constant(len(names), "source_system", "API")],
    )
    return Job(APP, "central_orders", extract)


def build_fee_extract_job(books: str, inbox: Inbox) -> Job:
    """Stage four columns of the fee files, wherever each file has them, with the fund's name and the row's index."""
    headings = {
        "fund_code": "FUND",
        "broker": "BROKER",
        "fee": "FEE",
        "currency": "CCY",
    }
    layout = replace(
        FEES.layout,
        fields=[Field(name, source=heading) for name, heading in headings.items()],
    )
    index = ["file_path", "row_index"]
    extract = Extract(
        sources={
            "fees": FileSource(inbox, layout, FEES.keyword),
            "funds": ParquetSource.of_books(books, "funds"),
        },
        steps=[
            Join(
                "named",
                "fees",
                "funds",
                [("fund_code", "code")],
                "left",
                columns=[*headings, "name"],
                index=index,
            ),
            Rename("named", [*index, *headings, "fund_name"]),
        ],
    )
    return Job(APP, "central_charges", extract)


def build_identifier_copy_job(
    books: str, table: StoredTable | CatalogTable | DatabaseTable
) -> Job:
    """Replace a table's content by the identifiers of all instruments that have an isin."""
    lookups = {"lookups": ParquetSource.of_books(books, "iv_synonym_lookups")}
    extract = Extract(
        {
            "identifiers": QuerySource(
                "SELECT isin, sedol, ric_code FROM lookups", lookups
            )
        }
    )
    load = Load(
        targets=[TableTarget(table, truncate=True)],
        layout=Layout(make_text_fields("isin", "sedol", "ric_code")),
        rules=[Rule("not_null", [0])],
    )
    return Job(APP, "central_identifiers", extract, load)


def order_review(
    books: str, fee_inbox: Inbox, table: StoredTable, delivery_path: str
) -> Job:
    """List each filled order with what supports it: the fund's booked trades in that security, and its fee notes.

    Orders without a known fund, a security, a quantity or a price are quarantined.
    """
    fills = """
        SELECT latest.* FROM (
            SELECT max_by(
                struct(orderId, fund, state, security_isin AS isin, quantity, execution_price),
                struct(received_at, response_id, record_no)
            ) AS latest
            FROM orders GROUP BY orderId
        ) WHERE latest.state = 'FILLED'
    """
    trade_counts = """
        SELECT fund_code, isin, count(DISTINCT id) AS booked_trades FROM trades
        WHERE transaction_type IN ('BUY', 'SELL') GROUP BY fund_code, isin
    """
    kept = [
        "orderId",
        "fund",
        "name",
        "isin",
        "quantity",
        "execution_price",
        "booked_trades",
        "fee_notes",
    ]
    fields = [
        *make_text_fields("order_id", "fund_code", "fund_name", "isin"),
        Field("quantity", "largeinteger"),
        Field("price", "double"),
        Field("booked_trades", "largeinteger"),
        Field("fee_notes", "largeinteger"),
    ]
    extract = Extract(
        sources={
            "orders": ResponseSource(
                ParquetSource.of_books(books, "api_responses"),
                ORDER_RECORD_SCHEMA,
                separator="_",
            ),
            "funds": ParquetSource.of_books(books, "funds"),
            "ledger": ParquetSource.of_books(books, "fund_transactions"),
            "identifiers": ParquetSource.of_books(books, "iv_synonym_lookups"),
            "fees": FileSource(fee_inbox, FEES.layout, FEES.keyword),
        },
        steps=[
            Query("fills", fills),
            Join("trades", "ledger", "identifiers", on=["iv_id"], match_nulls=False),
            Query("trade_counts", trade_counts),
            Query(
                "fee_counts",
                "SELECT fund, count(fee) AS fee_notes FROM fees GROUP BY fund",
            ),
            Join("named", "fills", "funds", [("fund", "code")], "left"),
            Join(
                "booked",
                "named",
                "trade_counts",
                [("fund", "fund_code"), "isin"],
                "left",
            ),
            Join("review", "booked", "fee_counts", ["fund"], "left", columns=kept),
            Rename("review", [field.name for field in fields]),
        ],
    )
    load = Load(
        targets=[
            TableTarget(table, truncate=True),
            FileTarget(
                delivery_path, Dialect(separator="|"), footer={"order_id": "END"}
            ),
        ],
        layout=Layout(fields),
        constants=[Constant(len(fields), "source_system", "API")],
        rules=[
            Rule("primary_key", ["order_id"]),
            Rule("not_null", ["fund_name", "isin", "quantity", "price"]),
        ],
    )
    return Job(APP, "central_review", extract, load)


def build_price_load_job(table: StoredTable, delivery_path: str) -> Job:
    """Deliver each file's first quote of every isin, if it has a price, to a table and then to delimited files."""
    load = Load(
        targets=[TableTarget(table), FileTarget(delivery_path, index=True)],
        layout=PRICES.layout,
        constants=[Constant(0, "source_system", "VENDOR")],
        rules=PRICE_RULES,
        keyword=PRICES.keyword,
    )
    return Job(APP, "central_prices", load=load)


def build_price_forwarding_job(delivery_path: str) -> Job:
    """Pass each price file on by itself, without the quotes that have no isin; one with a huge volume as written."""
    dialect = Dialect(
        header=[name.upper() for name in PRICES.layout.names],
        timestamp_format="yyyy-MM-dd HH:mm:ss",
    )
    load = Load(
        targets=[FileTarget(delivery_path, dialect, footer={"isin": "TRAILER"})],
        layout=PRICES.layout,
        rules=[Rule("not_null", ["isin"])],
        keyword=PRICES.keyword,
        text_fallback=True,
    )
    return Job(APP, "central_forwarding", load=load)


def build_repricing_job(positions: StoredTable, lookups: DataFrame) -> Job:
    """Give the lots of a quote's instrument and day its price, where theirs is missing or more than 1% off."""
    # Counting in cents keeps the product within the six decimals that wide decimals preserve.
    cents = "try_multiply(CAST(target.mid_position * target.exch_rate_market * 100 AS decimal(30,4)), change.price)"
    gap = "try_multiply(abs(try_subtract(target.mid_price_local, change.price)), 100)"
    update = ConditionalUpdate(
        keys={"iv_id": "iv_id", "position_date": "date(price_time)"},
        assignments={
            "mid_price_local": "try_cast(change.price AS decimal(18,2))",
            "mid_market_value": f"try_cast(round({cents}) / 100 AS decimal(18,2))",
            "updates": "target.updates + 1",
        },
        where=f"coalesce({gap} > abs(change.price), true)",
        links=lookups.select("isin", "iv_id"),
    )
    exact = Field("price", "decimal(38,2)", pattern=DECIMAL_PATTERN)
    fields = [
        exact if field.name == "price" else field for field in PRICES.layout.fields
    ]
    layout = replace(PRICES.layout, fields=fields)
    load = Load(
        [StagedTarget(positions, updates=[update])],
        layout,
        rules=PRICE_RULES,
        keyword=PRICES.keyword,
    )
    return Job(APP, "central_repricing", load=load)


def build_statement_messages_job(
    books: str,
    inbox: Inbox,
    exchange: Exchange,
    script: str = FUND_NAMES_SCRIPT,
    header_row: int = 2,
) -> Job:
    """Turn each lot of the custodians' statements, with its fund's name, into a message in its application's form."""
    name = "central_statements"
    index = ["file_path", "row_index"]
    extract = Extract(
        sources={
            "lots": FileSource(
                inbox, CUSTODY.layout, CUSTODY.keyword, header_row=header_row
            ),
            "names": QuerySource(
                Script(script), {"[ENV]_funds": ParquetSource.of_books(books, "funds")}
            ),
        },
        steps=[
            Join(
                "named",
                "lots",
                "names",
                [("fund", "code")],
                "left",
                [*index, *STATEMENT_FIELDS],
                match_nulls=False,
            ),
            Rename("named", ["source_path", "row_index", *STATEMENT_FIELDS]),
        ],
    )
    target = StoredTemplateTarget(
        outbox=StoredTable(
            exchange.table_path("statement_outbox"), STATEMENT_MESSAGE_SCHEMA
        ),
        undelivered=StoredTable(
            exchange.table_path("undelivered_statements"), STATEMENT_MESSAGE_SCHEMA
        ),
        listing=table_path(books, "stored_files"),
        source="source_path",
        fields=STATEMENT_FIELDS,
        log=exchange.run_log,
        job=name,
    )
    layout = Layout(
        [
            Field("source_path"),
            Field("row_index", "largeinteger"),
            *make_text_fields(*STATEMENT_FIELDS),
        ]
    )
    return Job(APP, name, extract, Load([target], layout, strict=False, numbered=False))


def build_price_capture_job(table: StoredTable) -> Job:
    """Append every quote of every readable price file to a table, unvalidated."""
    return Job(
        APP,
        "central_quotes",
        load=Load([TableTarget(table)], PRICES.layout, keyword=PRICES.keyword),
    )


def build_region_history_job(table: StoredTable) -> Job:
    """Append each region file's named regions to a table, the first of every code."""
    rules = [Rule("primary_key", ["rgn_cd"]), Rule("not_null", ["rgn_name"])]
    load = Load(
        [TableTarget(table)],
        REGIONS.layout,
        rules=rules,
        strict=False,
        keyword=REGIONS.keyword,
    )
    return Job(APP, "central_region_history", load=load)


def build_region_refresh_job(table: PartitionedTable) -> Job:
    """Let each region file replace its application's regions, without the records that have no code."""
    rules = [Rule("not_null", [0])]
    load = Load(
        [RefreshTarget(table)],
        REGIONS.layout,
        rules=rules,
        strict=False,
        keyword=REGIONS.keyword,
    )
    return Job(APP, "central_regions", load=load)


def build_region_messages_job(target: MessageTarget) -> Job:
    """Turn every record of the region files into a message."""
    load = Load([target], REGIONS.layout, strict=False, keyword=REGIONS.keyword)
    return Job(APP, "central_region_messages", load=load)


def build_identifier_corrections_job(lookups: StoredTable) -> Job:
    """Apply the corrections of sedol and ric_code, by isin."""
    target = StagedTarget(
        lookups, updates=[Assign(keys=["isin"], columns=["sedol", "ric_code"])]
    )
    load = Load(
        [target],
        IDENTIFIER_FIXES.layout,
        strict=False,
        keyword=IDENTIFIER_FIXES.keyword,
        numbered=False,
    )
    return Job(APP, "central_idfix", load=load)


def build_cash_movements_job(cash_components: StoredTable) -> Job:
    """Add every complete movement to the pending cash of its snapshot."""
    update = Accumulate(
        keys=["fund_code", "position_date", "position_time"],
        amounts={"pending_cash": "amount"},
    )
    load = Load(
        targets=[StagedTarget(cash_components, updates=[update])],
        layout=CASH_MOVE_AMOUNTS,
        rules=[Rule("not_null", CASH_MOVE_AMOUNTS.names)],
        severity=Severity.DROP,
        strict=False,
        keyword=CASH_MOVES.keyword,
    )
    return Job(APP, "central_cashmoves", load=load)
