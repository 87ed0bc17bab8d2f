"""DuckDB reference queries for the final result of each stream. The tests compare streaming output against these."""

from fundloom.feeds.sql import JOB, LAST_ORDER_RECORDS, TRADE_RECORDS
from fundloom.funds.sql import SNAPSHOT_COLUMNS, MARKET_VALUE_EXPR

STREAM_ROUTE_BY_FILE = f"""
    SELECT if(routable, named_app, NULL) AS app, if(routable, named_job, NULL) AS job,
           count(DISTINCT file_path) AS files, count(*) AS line_count, sum(length(line_text))::BIGINT AS characters
    FROM (
        SELECT *, split(file_path, '/')[2] AS named_app, {JOB} AS named_job,
               named_app <> '' AND named_job <> '' AS routable
        FROM feed_lines
    ) GROUP BY ALL
"""

STREAM_RUNNING_PNL = f"""
    SELECT file_path, count(*) AS trades, max(line_no) AS last_line_no, sum(daily_pnl) AS pnl,
           max(running_pnl) AS high_pnl, min(running_pnl) AS low_pnl
    FROM ({TRADE_RECORDS}) WHERE daily_pnl IS NOT NULL GROUP BY ALL
"""

STREAM_LEDGER_UPSERT = """
    SELECT applied_transaction_id, id, fund_code, iv_id, transaction_type, tst_code, transaction_date,
           unconverted_gross_amount, count(*) OVER chain AS versions
    FROM fund_transactions WINDOW chain AS (PARTITION BY applied_transaction_id) QUALIFY id = max(id) OVER chain
"""

STREAM_ORDER_UPSERT = f"""
    SELECT order_id, fund, state, quantity, security_isin AS isin, execution_price AS price, response_id, received_at
    FROM ({LAST_ORDER_RECORDS}) WHERE order_id IS NOT NULL
"""

STREAM_SNAPSHOT_VALUE = f"""
    SELECT {SNAPSHOT_COLUMNS}, count(*) AS row_count, count(*) - count({MARKET_VALUE_EXPR}) AS unpriced,
           sum({MARKET_VALUE_EXPR})::DECIMAL(28,2) AS market_value, max(loaded_at) AS last_loaded_at
    FROM positions GROUP BY ALL
"""

STREAM_RUN_FAILURES = """
    SELECT logger, date_trunc('hour', update_timestamp) AS hour_start, count(*) AS runs,
           count(*) FILTER (return_status = 'FAILURE') AS failures,
           count(*) FILTER (return_status = 'PROCESSING') AS unfinished,
           count(DISTINCT process_id) FILTER (return_status = 'FAILURE') AS failing_jobs
    FROM run_log GROUP BY ALL
"""
