"""DuckDB reference queries that the tests use as the expected results of the fund reports."""

from fundloom.ledger.sql import CURRENT_VERSIONS, IS_INCOME

MARKET_VALUE_EXPR = "coalesce(mid_market_value, off_market_value, bid_market_value)"
SNAPSHOT_COLUMNS = "total_fund_code, position_date, position_time, official_yn"
CASH_FILTER = "secid <> 'CASH'"
ACCRUAL_FILTER = "NOT (coalesce(price_source, 'NONE') = 'EXCL' AND accrued_interest <> 0 AND mid_position = 0)"
ASSET_CLASS_FILTER = """NOT (
    fmc_code_main[1:3] IN ('005', '040') OR fmc_code_main = '000000000'
    OR (fmc_code_main[1:3] >= '010' AND fmc_code_alternate[1:3] < '010')
)"""
SECTOR_JOIN_CONDITION = """
    ivcm_iv_id = h.iv_id AND ivct_code = 'SECTOR'
    AND h.position_date BETWEEN ivcm_effective_start_date AND ivcm_effective_end_date
"""


def _snapshot_keys_sql(fund_dates_query: str) -> str:
    return f"""
        WITH timed AS (
            SELECT total_fund_code, position_date, max(position_time) AS position_time
            FROM positions SEMI JOIN ({fund_dates_query}) USING (total_fund_code, position_date) GROUP BY ALL
        )
        SELECT total_fund_code, position_date, position_time, max(official_yn) AS official_yn
        FROM timed LEFT JOIN positions USING (total_fund_code, position_date, position_time) GROUP BY ALL
    """


def _holdings_sql(snapshots_query: str) -> str:
    return f"""
        SELECT total_fund_code, position_date, position_time, iv_id, {MARKET_VALUE_EXPR} AS market_value,
               mid_position AS holding, mid_price_local AS mkt_price, exch_rate_market
        FROM positions JOIN ({snapshots_query}) USING ({SNAPSHOT_COLUMNS})
        WHERE {CASH_FILTER} AND {ACCRUAL_FILTER} AND {ASSET_CLASS_FILTER}
    """


def _to_cents_sql(amount: str) -> str:
    return f"(({amount})::DECIMAL(38,2) * 100)::HUGEINT"


def _rounded_division_sql(dividend: str, divisor: str) -> str:
    """Build a rounded division using integer arithmetic, because DuckDB divides decimals as doubles."""
    abs_quotient = (
        f"(2 * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    )
    return f"(sign({dividend}) * sign({divisor}) * ({abs_quotient}))::DECIMAL(28,0)"


def _percentage_sql(value: str, total: str) -> str:
    return f"({_rounded_division_sql(_to_cents_sql(value) + ' * 100000', _to_cents_sql(total))} * 0.001)::DECIMAL(28,3)"


def _closing_rows_sql(relation: str) -> str:
    return f"""
        SELECT * FROM {relation} WHERE position_time IS NOT NULL AND official_yn IS NOT NULL
        QUALIFY rank() OVER (
            PARTITION BY total_fund_code, position_date ORDER BY position_time DESC, official_yn DESC
        ) = 1
    """


SNAPSHOT_KEY = _snapshot_keys_sql("""
    SELECT total_fund_code, max(position_date) AS position_date
    FROM positions WHERE NOT contains(issuer, 'CASH') GROUP BY ALL
""")
DAILY_SNAPSHOTS = _snapshot_keys_sql(
    "SELECT * FROM positions WHERE NOT contains(issuer, 'CASH')"
)
LATEST_HOLDINGS = _holdings_sql(SNAPSHOT_KEY)

CASH_BALANCES = """
    SELECT DISTINCT fund_code, position_date, position_time,
        (traded_capital_cash::DECIMAL(28,2) - unsettled_capital_long + management_fees_capital + aim_stic
         + term_deposits_short + spot_fx + closed_forward_fx_short - estimated_distributions + collateral_received
         + traded_income_cash - unsettled_income)::DECIMAL(28,2) AS investable,
        (unsettled_capital_long::DECIMAL(28,2) + traded_margin_cash + debenture_include + total_loans_include
         + term_deposits_long + repos + pending_cash + contra_futures + closed_forward_fx_long + open_forward_fx
         + unidentified_component + accrued_int_securities + accrued_int_cash + collateral_paid
         + unsettled_income)::DECIMAL(28,2) AS uninvestable
    FROM cash_components
"""
FUND_CASH = (
    f"SELECT fund_code AS total_fund_code, * EXCLUDE (fund_code) FROM ({CASH_BALANCES})"
)

FUND_POSITIONS = f"""
    WITH cash AS (
        SELECT position_date, total_fund_code, unnest(['Cash(Investable)', 'Cash(Uninvestable)']) AS stock_name,
               unnest([investable, uninvestable]) AS amount
        FROM ({FUND_CASH}) JOIN ({SNAPSHOT_KEY}) USING (total_fund_code, position_date, position_time)
    ), lines AS (
        SELECT h.position_date, h.total_fund_code, v.iso_country_code_3char AS country_of_domicile,
               ivcg1_display_description AS sector, concat(v.issuer, ' ', v.issue) AS stock_name,
               v.ccy_code_base AS instrument_currency, nullif(ltrim(l.sedol, '0'), '') AS sedol, l.isin,
               s.external_reference AS ticker, l.ric_code, h.market_value::DECIMAL(28,2) AS market_value,
               h.holding, h.mkt_price, h.exch_rate_market
        FROM ({LATEST_HOLDINGS}) h
        JOIN iv_synonym_lookups l ON l.iv_id = h.iv_id
        JOIN investment_vehicles v ON v.id = h.iv_id AND v.iso_country_code_3char IS NOT NULL
        JOIN iv_class_members ON {SECTOR_JOIN_CONDITION}
        LEFT JOIN iv_synonyms s ON s.iv_id = h.iv_id AND syt_code = 'TICKER' AND effective_end_date > DATE '2024-06-30'
        UNION
        SELECT position_date, total_fund_code, NULL, NULL, stock_name, NULL, 'Cash', 'Cash', 'Cash', 'Cash',
               amount, 0, 0, 0
        FROM cash
    )
    SELECT * EXCLUDE (exch_rate_market, total), {_percentage_sql("market_value", "total")} AS portfolio_weight
    FROM (SELECT *, sum(market_value) OVER (PARTITION BY total_fund_code) AS total FROM lines)
"""


def _aum_sql(snapshots_query: str) -> str:
    return f"""
        WITH investments AS (
            SELECT h.total_fund_code, h.position_date, sum(market_value)::DECIMAL(28,2) AS investment
            FROM ({_holdings_sql(snapshots_query)}) h
            JOIN iv_synonym_lookups l ON l.iv_id = h.iv_id
            JOIN investment_vehicles v ON v.id = h.iv_id AND v.iso_country_code_3char IS NOT NULL
            JOIN iv_class_members ON {SECTOR_JOIN_CONDITION}
            GROUP BY ALL
        ), balances AS (
            SELECT total_fund_code, position_date, (investable + uninvestable)::DECIMAL(28,2) AS cash
            FROM ({FUND_CASH}) JOIN ({snapshots_query}) USING (total_fund_code, position_date, position_time)
            QUALIFY count(*) OVER (PARTITION BY total_fund_code, position_date) = 1
        )
        SELECT total_fund_code, position_date, ccy_code_base, investment, cash,
               (investment + cash)::DECIMAL(28,2) AS aum
        FROM investments JOIN balances USING (total_fund_code, position_date) JOIN funds ON code = total_fund_code
    """


FUND_AUM = f"SELECT * EXCLUDE (position_date) FROM ({_aum_sql(SNAPSHOT_KEY)})"

FUND_AUM_HISTORY = f"""
    SELECT *, (aum - lag(aum) OVER (PARTITION BY total_fund_code ORDER BY position_date))::DECIMAL(28,2) AS aum_change
    FROM ({_aum_sql(DAILY_SNAPSHOTS)})
"""

FUND_AUM_JSON = f"""
    SELECT total_fund_code AS account_code, ccy_code_base AS account_currency, investment, cash, aum,
           '{{"accountCode":' || to_json(total_fund_code)::VARCHAR
           || ',"accountCurrency":' || coalesce(to_json(ccy_code_base)::VARCHAR, 'null')
           || ',"investment":' || coalesce(investment::VARCHAR, 'null') || ',"cash":' || coalesce(cash::VARCHAR, 'null')
           || ',"aum":' || coalesce(aum::VARCHAR, 'null') || '}}' AS document
    FROM ({FUND_AUM})
"""

FUND_DIVIDENDS = """
    WITH members AS (
        SELECT DISTINCT * FROM (SELECT unnest(fg_codes) AS fg_code, code AS fund_code FROM funds)
        WHERE fg_code IS NOT NULL
    ), versions AS (
        SELECT * FROM fund_transactions JOIN members USING (fund_code)
        WHERE transaction_date > DATE '2022-07-12' AND trade_date <= DATE '2024-07-01'
        QUALIFY id = max(id) OVER (PARTITION BY fg_code, applied_transaction_id)
    )
    SELECT fg_code, fund_code, transaction_number, extract_time, ticker, nullif(ltrim(sedol, '0'), '') AS sedol, isin,
           issuer, 'Paid' AS status, shares_par_value AS sharespar, unconverted_gross_amount AS netamount,
           unconverted_unit_price AS dividendrate, ex_date AS exdate, settlement_date AS paydate,
           ccy_code_price AS instrument_ccy, ccy_code_settlement AS dividend_ccy, exchange_rate
    FROM versions JOIN iv_synonym_lookups USING (iv_id)
    WHERE transaction_type IN ('DV', 'FD', 'IN') AND tst_code <> 'VOID' AND unconverted_gross_amount <> 0
"""

FUND_ACCOUNTS = """
    SELECT f.code, f.name, e.entity.lei AS lei, c.class.isin AS isin
    FROM funds f
    LEFT JOIN (SELECT code, unnest(legal_entity_ids) AS entity FROM funds) e
        ON e.code = f.code AND e.entity.portfolio_code_type = 'MAIN'
    LEFT JOIN (SELECT code, unnest(share_classes) AS class FROM funds) c
        ON c.code = f.code AND c.class.sct_code = 'A' AND c.class.effective_end_date > DATE '2024-06-30'
    WHERE status_code = 'ACTIVE' AND fund_sub_fund_indicator = 'F'
"""

FUND_EXTRACTS_PUBLISH = " UNION ALL ".join(
    f"""
    SELECT '{extract_name}' AS extract_name, DATE '2024-07-01' AS as_of, count(*) AS row_count,
           count(DISTINCT {fund_col}) AS fund_count, sum({amount_expr})::DECIMAL(38,2) AS total
    FROM ({query})
    """
    for extract_name, query, fund_col, amount_expr in (
        ("fund_positions", FUND_POSITIONS, "total_fund_code", "market_value"),
        ("fund_dividends", FUND_DIVIDENDS, "fund_code", "netamount"),
        ("fund_aum", FUND_AUM, "total_fund_code", "aum"),
        ("fund_accounts", FUND_ACCOUNTS, "code", "NULL::INTEGER"),
    )
)

FUND_EXPOSURE = f"""
    WITH buckets AS (
        SELECT total_fund_code, dimension, bucket, count(*) AS line_count,
               sum(market_value)::DECIMAL(28,2) AS market_value
        FROM (
            SELECT total_fund_code, market_value, unnest(['sector', 'country', 'currency']) AS dimension,
                   unnest([sector, country_of_domicile, instrument_currency]) AS bucket
            FROM ({FUND_POSITIONS})
        ) GROUP BY ALL
    )
    SELECT *, market_value / nullif(sum(market_value) OVER (PARTITION BY total_fund_code, dimension), 0) AS share
    FROM buckets
"""

TOP_HOLDINGS = f"""
    SELECT total_fund_code, (row_number() OVER ranked)::INTEGER AS holding_rank, iv_id, market_value,
           market_value / nullif(sum(market_value) OVER fund, 0) AS share,
           sum(market_value) OVER ranked / nullif(sum(market_value) OVER fund, 0) AS cumulative_share
    FROM (
        SELECT total_fund_code, iv_id, sum(market_value)::DECIMAL(28,2) AS market_value
        FROM ({LATEST_HOLDINGS}) WHERE iv_id IS NOT NULL AND market_value IS NOT NULL GROUP BY ALL
    )
    WINDOW fund AS (PARTITION BY total_fund_code),
           ranked AS (PARTITION BY total_fund_code ORDER BY market_value DESC, iv_id)
    QUALIFY holding_rank <= 10
"""

CONSECUTIVE_HOLDINGS = f"""
    WITH quantities AS (
        SELECT total_fund_code, position_date, iv_id, sum(coalesce(mid_position, 0))::DECIMAL(28,2) AS held,
               sum({MARKET_VALUE_EXPR})::DECIMAL(28,2) AS worth,
               nullif(sum(mid_position) FILTER ({MARKET_VALUE_EXPR} IS NOT NULL), 0)::DECIMAL(28,2) AS priced_units,
               (sum({MARKET_VALUE_EXPR}) FILTER (mid_position IS NOT NULL))::DECIMAL(28,2) AS priced_worth
        FROM ({_closing_rows_sql("(SELECT * FROM positions WHERE iv_id IS NOT NULL)")}) GROUP BY ALL
    ), days AS (
        SELECT *, lag(position_date) OVER (PARTITION BY total_fund_code ORDER BY position_date) AS previous_date
        FROM (SELECT DISTINCT total_fund_code, position_date FROM quantities) QUALIFY previous_date IS NOT NULL
    ), earlier AS (
        SELECT days.*, iv_id, held, worth, priced_units, priced_worth FROM days
        JOIN quantities q ON q.total_fund_code = days.total_fund_code AND q.position_date = previous_date
    ), later AS (
        SELECT * FROM days JOIN quantities USING (total_fund_code, position_date)
    )
    SELECT total_fund_code, position_date, iv_id, previous_date,
           coalesce(earlier.held, 0) AS previous_quantity, coalesce(later.held, 0) AS quantity,
           coalesce(earlier.worth, 0) AS previous_value, coalesce(later.worth, 0) AS new_value,
           earlier.priced_units AS old_units, earlier.priced_worth AS old_worth, later.priced_units AS new_units,
           coalesce(new_units, old_units) AS last_units,
           if(new_units IS NULL, old_worth, later.priced_worth) AS last_worth
    FROM earlier FULL JOIN later USING (total_fund_code, position_date, iv_id, previous_date)
"""

POSITION_CHANGES = f"""
    SELECT total_fund_code, position_date, iv_id, previous_date, previous_quantity, quantity,
           CASE WHEN previous_quantity = 0 THEN 'OPEN' WHEN quantity = 0 THEN 'CLOSE'
                WHEN quantity > previous_quantity THEN 'INCREASE' ELSE 'DECREASE' END AS change_type
    FROM ({CONSECUTIVE_HOLDINGS}) WHERE previous_quantity <> quantity
"""


def _value_at_last_price_sql(quantity: str) -> str:
    return (
        _rounded_division_sql(
            f"{_to_cents_sql(quantity)} * {_to_cents_sql('last_worth')}",
            _to_cents_sql("last_units"),
        )
        + " * 0.01"
    )


FUND_PERFORMANCE = f"""
    WITH periods AS (
        SELECT total_fund_code, position_date, previous_date, sum(previous_value)::DECIMAL(28,2) AS opening_value,
               sum(new_value)::DECIMAL(28,2) AS closing_value,
               sum(if(kept, {_value_at_last_price_sql("old_units")} - old_worth, 0))::DECIMAL(28,2) AS price_effect,
               coalesce(sum({_value_at_last_price_sql("quantity")} - {_value_at_last_price_sql("previous_quantity")}), 0)::DECIMAL(28,2)
                   AS trading_effect,
               (closing_value - opening_value - price_effect - trading_effect)::DECIMAL(28,2) AS unpriced_effect,
               price_effect / nullif(greatest(sum(old_worth) FILTER (kept), 0), 0) AS period_return
        FROM (SELECT *, old_units IS NOT NULL AND new_units IS NOT NULL AS kept FROM ({CONSECUTIVE_HOLDINGS}))
        GROUP BY total_fund_code, position_date, previous_date
    ), chained AS (
        SELECT *, product(greatest(1 + coalesce(period_return, 0), 0))
                  OVER (PARTITION BY total_fund_code ORDER BY position_date) AS growth
        FROM periods
    )
    SELECT * EXCLUDE (growth), growth - 1 AS cumulative_return,
           growth / greatest(max(growth) OVER (PARTITION BY total_fund_code ORDER BY position_date), 1) - 1 AS drawdown
    FROM chained
"""

MISSING_INCOME = f"""
    WITH paydays AS (
        SELECT iv_id, ex_date, list(DISTINCT fund_code) AS paid FROM ({CURRENT_VERSIONS})
        WHERE {IS_INCOME} AND unconverted_gross_amount > 0 AND fund_code IS NOT NULL GROUP BY ALL
    )
    SELECT total_fund_code AS fund_code, iv_id, ex_date, least(previous_quantity, h.quantity) AS quantity,
           len(paid) AS funds_paid
    FROM ({CONSECUTIVE_HOLDINGS}) h JOIN paydays USING (iv_id)
    WHERE previous_quantity > 0 AND h.quantity > 0 AND ex_date > previous_date AND ex_date <= position_date
      AND NOT list_contains(paid, total_fund_code)
"""

ISSUER_CONCENTRATION = f"""
    SELECT total_fund_code, count(issuer) AS issuers, first(issuer ORDER BY held DESC, issuer) AS largest_issuer,
           max(held) / total AS largest_share, sum(if(held * 20 > total, held, 0)) / total AS large_issuers_share,
           max(held) * 10 > total OR sum(if(held * 20 > total, held, 0)) * 5 > total * 2 AS in_breach
    FROM (
        SELECT total_fund_code, issuer, if(issuer IS NULL, 0, sum(market_value)) AS held,
               sum(sum(market_value)) OVER (PARTITION BY total_fund_code) AS total
        FROM ({LATEST_HOLDINGS}) LEFT JOIN investment_vehicles ON id = iv_id
        WHERE market_value > 0 GROUP BY total_fund_code, issuer
    ) GROUP BY total_fund_code, total
"""

HOLDINGS_EXCLUSION_AUDIT = f"""
    SELECT total_fund_code, outcome, count(*) AS row_count, sum({MARKET_VALUE_EXPR})::DECIMAL(28,2) AS market_value
    FROM (
        SELECT h.*, CASE
            WHEN ({CASH_FILTER}) IS NOT TRUE THEN 'cash'
            WHEN ({ACCRUAL_FILTER}) IS NOT TRUE THEN 'accrual'
            WHEN ({ASSET_CLASS_FILTER}) IS NOT TRUE THEN 'class'
            WHEN NOT EXISTS (FROM iv_synonym_lookups l WHERE l.iv_id = h.iv_id) THEN 'no_identifier'
            WHEN NOT EXISTS (FROM investment_vehicles WHERE id = h.iv_id AND iso_country_code_3char IS NOT NULL)
                THEN 'no_vehicle'
            WHEN NOT EXISTS (FROM iv_class_members WHERE {SECTOR_JOIN_CONDITION}) THEN 'no_sector'
            ELSE 'reported' END AS outcome
        FROM positions h JOIN ({SNAPSHOT_KEY}) USING ({SNAPSHOT_COLUMNS})
    ) GROUP BY ALL
"""

LONG_WEIGHTS = f"""
    SELECT total_fund_code, iv_id,
           sum(market_value) / sum(sum(market_value)) OVER (PARTITION BY total_fund_code) AS weight
    FROM ({LATEST_HOLDINGS}) WHERE iv_id IS NOT NULL AND market_value > 0 GROUP BY total_fund_code, iv_id
"""

FUND_OVERLAP = f"""
    WITH weights AS ({LONG_WEIGHTS})
    SELECT a.total_fund_code,
           row_number() OVER (PARTITION BY a.total_fund_code ORDER BY count(*) DESC, b.total_fund_code)::INTEGER
               AS peer_rank,
           b.total_fund_code AS peer_code, count(*) AS shared_instruments,
           sum(least(a.weight, b.weight)) AS weight_overlap
    FROM weights a JOIN weights b ON a.iv_id = b.iv_id AND a.total_fund_code <> b.total_fund_code
    GROUP BY a.total_fund_code, b.total_fund_code
    QUALIFY peer_rank <= 5
"""

FUND_LOOK_THROUGH = f"""
    WITH RECURSIVE direct AS MATERIALIZED ({LONG_WEIGHTS}), units AS MATERIALIZED (
        SELECT iv_id, min(code) AS code
        FROM iv_synonym_lookups JOIN (SELECT code, unnest(share_classes).isin AS isin FROM funds) USING (isin)
        WHERE code IN (SELECT total_fund_code FROM direct) GROUP BY ALL
    ), resolved AS (
        SELECT 0 AS level, * FROM direct
        UNION ALL
        SELECT level + 1, r.total_fund_code, coalesce(d.iv_id, r.iv_id), sum(r.weight * coalesce(d.weight, 1))
        FROM resolved r LEFT JOIN units u ON u.iv_id = r.iv_id LEFT JOIN direct d ON d.total_fund_code = u.code
        WHERE level < 10 GROUP BY 1, 2, 3
    )
    SELECT total_fund_code, iv_id, weight FROM resolved WHERE level = 10
"""

POSITIONS_INCREMENTAL_MERGE = f"""
    SELECT {SNAPSHOT_COLUMNS}, iv_id, secid, mid_position, mid_market_value, loaded_at FROM ({_closing_rows_sql("positions")})
"""

CUSTODY_RECONCILIATION = rf"""
    WITH custody AS (
        SELECT f[1] AS fund_code, try_cast(f[3] AS DATE) AS position_date, f[2] AS isin,
               sum(try_cast(f[4] AS DECIMAL(18,2)))::DECIMAL(28,2) AS custody_quantity
        FROM (SELECT split(line_text, ';') AS f FROM feed_lines WHERE contains(file_path, '_custody_') AND line_no > 2)
        WHERE len(f) = 4 AND f[1] <> '' AND f[2] <> '' AND regexp_full_match(f[4], '-?\d{{1,16}}(\.\d\d?)?')
          AND regexp_full_match(f[3], '\d{{4}}-\d\d-\d\d') AND year(try_cast(f[3] AS DATE)) > 0
        GROUP BY ALL
    ), book AS (
        SELECT total_fund_code AS fund_code, position_date, isin,
               sum(coalesce(mid_position, 0))::DECIMAL(28,2) AS book_quantity
        FROM ({_closing_rows_sql("positions")}) p
        JOIN (SELECT iv_id, min(isin) AS isin FROM iv_synonym_lookups WHERE isin IS NOT NULL GROUP BY ALL) USING (iv_id)
        WHERE EXISTS (FROM custody c WHERE c.fund_code = p.total_fund_code AND c.position_date = p.position_date)
        GROUP BY ALL
    )
    SELECT *, CASE WHEN book_quantity IS NULL THEN 'CUSTODY_ONLY' WHEN custody_quantity IS NULL THEN 'BOOK_ONLY'
                   WHEN book_quantity = custody_quantity THEN 'MATCH' ELSE 'DIFFERENT' END AS status
    FROM custody FULL JOIN book USING (fund_code, position_date, isin)
"""

LOTS_WITH_CASH = """
    SELECT total_fund_code, p.position_date, p.position_time, official_yn, iv_id, mid_market_value,
           traded_capital_cash, pending_cash
    FROM positions p JOIN cash_components c
        ON total_fund_code = fund_code AND p.position_date = c.position_date
        AND p.position_time IS NOT DISTINCT FROM c.position_time
"""

LOT_VALUES = f"SELECT {SNAPSHOT_COLUMNS}, iv_id, {MARKET_VALUE_EXPR} AS market_value FROM positions"
ELIGIBLE_LOT_HISTORY = (
    f"{LOT_VALUES} WHERE {CASH_FILTER} AND {ACCRUAL_FILTER} AND {ASSET_CLASS_FILTER}"
)
LATEST_SNAPSHOT_LOTS = f"{LOT_VALUES} JOIN ({SNAPSHOT_KEY}) USING ({SNAPSHOT_COLUMNS})"
LOTS_OF_UNKNOWN_FUNDS = (
    f"{LOT_VALUES} WHERE total_fund_code NOT IN (SELECT code FROM funds)"
)
CASH_WITHOUT_RESENDS = "SELECT DISTINCT * FROM cash_components"

LOT_TEST_RESULTS = f"""
    SELECT {SNAPSHOT_COLUMNS}, iv_id, {CASH_FILTER} AS passes_cash, {ACCRUAL_FILTER} AS passes_accrual,
           {ASSET_CLASS_FILTER} AS passes_class
    FROM positions
"""

LOT_SHARES = f"""
    SELECT *, market_value / nullif(sum(market_value) OVER (PARTITION BY {SNAPSHOT_COLUMNS}), 0) AS share FROM ({LOT_VALUES})
"""

DESCRIBED_LOTS = f"""
    SELECT {SNAPSHOT_COLUMNS}, name AS fund_name, iv_id, concat(issuer, ' ', issue) AS stock_name,
           iso_country_code_3char AS country_of_domicile, isin, market_value
    FROM ({LOT_VALUES}) JOIN iv_synonym_lookups USING (iv_id) JOIN funds ON code = total_fund_code
    JOIN investment_vehicles ON id = iv_id AND iso_country_code_3char IS NOT NULL
"""

HOLDINGS_BY_CURRENCY = f"""
    SELECT total_fund_code, ccy_code_base, sum(market_value)::DECIMAL(28,2) AS market_value
    FROM ({LATEST_HOLDINGS}) LEFT JOIN investment_vehicles ON id = iv_id GROUP BY ALL
"""

SNAPSHOT_VALUES_WITH_CASH = f"""
    SELECT * FROM (
        SELECT {SNAPSHOT_COLUMNS}, sum(market_value)::DECIMAL(28,2) AS market_value FROM ({ELIGIBLE_LOT_HISTORY}) GROUP BY ALL
    ) JOIN ({FUND_CASH}) USING (total_fund_code, position_date, position_time)
"""

VALUATION_TIMES = """
    SELECT total_fund_code, position_date, position_time FROM positions
    UNION SELECT fund_code, position_date, position_time FROM cash_components
"""

INVESTABLE_PERCENTAGES = f"""
    SELECT total_fund_code, position_date, position_time, (investable + uninvestable)::DECIMAL(28,2) AS cash,
           {_percentage_sql("investable", "investable + uninvestable")} AS investable_percent
    FROM ({FUND_CASH})
"""
