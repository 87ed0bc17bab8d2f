"""Reference DuckDB SQL for the ledger reports. Tests compare each report's output against these queries."""

from fundloom.feeds.sql import DUPLICATE_REASON, NULL_REASON

SUMMARY_COLUMNS = "id, transaction_number, fund_code, iv_id, transaction_type, tst_code, unconverted_gross_amount"
IS_INCOME = "transaction_type IN ('DV', 'FD', 'IN') AND tst_code <> 'VOID' AND unconverted_gross_amount <> 0"
IS_DUPLICATE_NUMBER = (
    "row_number() OVER (PARTITION BY transaction_number ORDER BY id) > 1"
)
CURRENT_VERSIONS = "SELECT * FROM fund_transactions QUALIFY id = max(id) OVER (PARTITION BY applied_transaction_id)"

INCOME_BY_MONTH = f"""
    SELECT *, sum(income) OVER (
        PARTITION BY fund_code, ccy_code_price ORDER BY month_start RANGE INTERVAL 11 MONTHS PRECEDING
    ) AS trailing_income
    FROM (
        SELECT fund_code, ccy_code_price, date_trunc('month', settlement_date)::DATE AS month_start,
               count(*) AS payments, sum(unconverted_gross_amount)::DECIMAL(28,2) AS income
        FROM ({CURRENT_VERSIONS})
        WHERE {IS_INCOME} AND fund_code IS NOT NULL AND settlement_date IS NOT NULL GROUP BY ALL
    )
"""

# Covers only the income forecast columns that do not depend on the model.
INCOME_TO_FORECAST = f"""
    SELECT fund_code, iv_id,
           coalesce(sum(unconverted_gross_amount) FILTER (year(ex_date) = 2023), 0) AS last_year,
           coalesce(sum(unconverted_gross_amount) FILTER (ex_date BETWEEN '2024-01-01' AND '2024-06-30'), 0) AS actual
    FROM ({CURRENT_VERSIONS})
    WHERE {IS_INCOME} AND unconverted_gross_amount > 0 AND fund_code IS NOT NULL AND iv_id IS NOT NULL
    GROUP BY fund_code, iv_id HAVING min(ex_date) < '2024-01-01'
"""

AUDITED_COLUMNS = "fund_code iv_id transaction_type tst_code trade_date settlement_date unconverted_gross_amount"
CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(later.{name} IS DISTINCT FROM earlier.{name}, '{name}', NULL)"
    for name in AUDITED_COLUMNS.split()
)
LEDGER_AMENDMENTS = f"""
    SELECT later.id, previous_id, later.applied_transaction_id, later.fund_code,
           (later.transaction_date - earlier.transaction_date)::INTEGER AS days_later,
           concat_ws(',', {CHANGED_COLUMN_EXPRS}) AS changed,
           (later.unconverted_gross_amount::DECIMAL(27,2) - earlier.unconverted_gross_amount) AS amount_change
    FROM (
        SELECT *, lag(id) OVER (PARTITION BY applied_transaction_id ORDER BY id) AS previous_id
        FROM fund_transactions WHERE applied_transaction_id IS NOT NULL
    ) later JOIN fund_transactions earlier ON earlier.id = previous_id
"""

RUNNING_BALANCES = """
    SELECT id, fund_code, ccy_code_price, unconverted_gross_amount AS amount,
           if(amount IS NULL, NULL, sum(amount) OVER (ORDER BY id)) AS ledger_total,
           if(amount IS NULL, NULL, sum(amount) OVER (PARTITION BY fund_code, ccy_code_price ORDER BY id)) AS fund_total
    FROM fund_transactions
"""

TRANSACTIONS_WITH_SECTOR = """
    SELECT id, iv_id, trade_date, ivcg1_display_description AS sector,
           ivcm_effective_start_date AS valid_from, ivcm_effective_end_date AS valid_to
    FROM fund_transactions JOIN iv_class_members ON iv_id = ivcm_iv_id
    WHERE ivct_code = 'SECTOR' AND trade_date BETWEEN valid_from AND valid_to
"""

TRADED_AND_HELD = """
    SELECT coalesce(l.fund_code, b.total_fund_code) AS fund_code, coalesce(l.iv_id, b.iv_id) AS iv_id,
           l.issuer AS issuer_ledger, l.n AS row_count_ledger, b.issuer AS issuer_book, b.n AS row_count_book
    FROM (SELECT fund_code, iv_id, max(issuer) AS issuer, count(*) AS n FROM fund_transactions GROUP BY ALL) l
    FULL JOIN (SELECT total_fund_code, iv_id, max(issuer) AS issuer, count(*) AS n FROM positions GROUP BY ALL) b
        ON l.fund_code IS NOT DISTINCT FROM b.total_fund_code AND l.iv_id IS NOT DISTINCT FROM b.iv_id
"""

INVALID_TRANSACTIONS = f"""
    SELECT DISTINCT transaction_number, fund_code, iv_id, transaction_type, tst_code FROM fund_transactions
    QUALIFY transaction_number IS NULL OR fund_code IS NULL OR {IS_DUPLICATE_NUMBER}
"""

SORTED_LEDGER = """
    SELECT id, row_number() OVER (ORDER BY fund_code NULLS LAST, issuer NULLS LAST, trade_date NULLS LAST, id) - 1
               AS sort_position,
           fund_code, issuer, trade_date
    FROM fund_transactions
"""

NARROWED_EXTRACTS = """
    WITH counts AS (
        SELECT CASE WHEN transaction_type IN ('BUY', 'SELL') THEN 'trades' WHEN transaction_type = 'FEE' THEN 'fees'
                    ELSE 'other' END AS extract_name,
               count(COLUMNS(*))
        FROM fund_transactions GROUP BY extract_name
    ), places AS (
        SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE fund_transactions)
    )
    SELECT extract_name, column_name,
           (row_number() OVER (PARTITION BY extract_name ORDER BY place) - 1)::INTEGER AS column_pos, non_null
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (extract_name)) INTO NAME column_name VALUE non_null)
    JOIN places USING (column_name) WHERE non_null > 0
"""

LEDGER_DELIVERIES = """
    SELECT 'table' AS target, id, fund_code, issuer, unconverted_gross_amount FROM fund_transactions
    UNION ALL
    SELECT unnest(['comma_file', 'pipe_file']), id, nullif(fund_code, ''), nullif(issuer, ''), unconverted_gross_amount
    FROM fund_transactions
"""

SETTLEMENT_TOTALS = """
    SELECT settlement_date, ccy_code_price, count(*) AS transaction_count,
           coalesce(sum(unconverted_gross_amount) FILTER (unconverted_gross_amount > 0), 0)::DECIMAL(28,2) AS inflow,
           coalesce(sum(unconverted_gross_amount) FILTER (unconverted_gross_amount < 0), 0)::DECIMAL(28,2) AS outflow
    FROM fund_transactions WHERE tst_code = 'OK' GROUP BY ALL
"""

MERGED_TICKERS = """
    WITH tickers AS (
        SELECT iv_id, arg_max(ticker, id) AS ticker FROM fund_transactions
        WHERE iv_id IS NOT NULL AND ticker IS NOT NULL GROUP BY ALL
    )
    SELECT iv_id, syt_code, external_reference,
           CASE WHEN syt_code <> 'TICKER' THEN effective_end_date
                WHEN effective_end_date IS NULL THEN DATE '2099-12-31'
                WHEN iv_id IN (SELECT iv_id FROM tickers) THEN least(effective_end_date, DATE '2024-06-30')
                ELSE effective_end_date END AS effective_end_date
    FROM iv_synonyms
    UNION ALL SELECT iv_id, 'TICKER', ticker, DATE '2099-12-31' FROM tickers
"""

INCOME_VERSIONS = f"SELECT {SUMMARY_COLUMNS} FROM fund_transactions WHERE {IS_INCOME}"
CURRENT_ENTRIES = (
    f"SELECT applied_transaction_id, {SUMMARY_COLUMNS} FROM ({CURRENT_VERSIONS})"
)
AMENDMENT_FLAGS = f"SELECT id, transaction_number, {IS_DUPLICATE_NUMBER} AS is_amendment FROM fund_transactions"

RECENT_TRANSACTIONS = f"""
    SELECT {SUMMARY_COLUMNS}, transaction_date, trade_date FROM fund_transactions
    WHERE transaction_date > DATE '2022-07-12' AND trade_date <= DATE '2024-07-01'
"""

GROUP_TRANSACTIONS = f"""
    SELECT {SUMMARY_COLUMNS} FROM fund_transactions WHERE fund_code IN (SELECT code FROM funds WHERE list_count(fg_codes) > 0)
"""


def _violations_sql(*checks: tuple[int, str, str]) -> str:
    return " UNION ALL ".join(f"""
        SELECT {SUMMARY_COLUMNS}, {column_pos} AS column_pos, {reason} AS reason
        FROM (SELECT *, {failure_condition} AS failed FROM fund_transactions) WHERE failed
        """ for column_pos, reason, failure_condition in checks)


REPEATED_NUMBERS = _violations_sql((1, DUPLICATE_REASON, IS_DUPLICATE_NUMBER))
KEY_VIOLATIONS = _violations_sql(
    (1, DUPLICATE_REASON, IS_DUPLICATE_NUMBER),
    (1, NULL_REASON, "transaction_number IS NULL"),
)
MISSING_VALUES = _violations_sql(
    (2, NULL_REASON, "fund_code IS NULL"),
    (3, NULL_REASON, "iv_id IS NULL"),
    (6, NULL_REASON, "unconverted_gross_amount IS NULL"),
)

AMOUNT_DIFFERENCES = """
    SELECT id, shares_par_value::DECIMAL(19,4) * unconverted_unit_price AS priced_amount,
           abs(unconverted_gross_amount) - abs(priced_amount) AS difference
    FROM fund_transactions
"""

SETTLEMENT_DEADLINES = """
    SELECT id,
           CASE WHEN transaction_type IN ('BUY', 'SELL') THEN trade_date + 2
                WHEN transaction_type IN ('DV', 'FD', 'IN') THEN ex_date + 45
                WHEN transaction_type = 'FEE' THEN trade_date + 30 END AS due_date,
           settlement_date > due_date AS is_late
    FROM fund_transactions
"""

PRINTED_DATES = """
    SELECT id, upper(strftime(trade_date, '%d-%b-%Y')) AS trade_date, upper(strftime(ex_date, '%d-%b-%Y')) AS ex_date,
           upper(strftime(settlement_date, '%d-%b-%Y')) AS settlement_date
    FROM fund_transactions
"""

ISSUER_SPELLINGS = """
    SELECT t.id AS id_ledger, v.id AS id_master, t.issuer AS issuer_ledger, v.issuer AS issuer_master
    FROM fund_transactions t JOIN investment_vehicles v ON v.id = t.iv_id
"""

SETTLEMENTS_WITH_CASH = f"""
    SELECT fund_code, position_date, position_time, pending_cash, ccy_code_price, settling
    FROM cash_components JOIN (
        SELECT fund_code, settlement_date AS position_date, ccy_code_price,
               sum(unconverted_gross_amount)::DECIMAL(28,2) AS settling
        FROM ({CURRENT_VERSIONS}) WHERE tst_code <> 'VOID' GROUP BY ALL
    ) USING (fund_code, position_date)
"""
