"""DuckDB reference queries that the tests use as the expected results of the instrument reports."""

from fundloom.feeds.sql import escape_xml_sql

ORPHAN_REFERENCES = """
    WITH used AS (
        SELECT iv_id, coalesce(p.n, 0) AS position_rows, coalesce(t.n, 0) AS transaction_rows
        FROM (SELECT iv_id, count(*) AS n FROM positions WHERE iv_id IS NOT NULL GROUP BY ALL) p
        FULL JOIN (SELECT iv_id, count(*) AS n FROM fund_transactions WHERE iv_id IS NOT NULL GROUP BY ALL) t
            USING (iv_id)
    )
    SELECT iv_id, 'investment_vehicles' AS missing_from, position_rows, transaction_rows FROM used
    WHERE iv_id NOT IN (SELECT id FROM investment_vehicles)
    UNION ALL
    SELECT iv_id, 'iv_synonym_lookups', position_rows, transaction_rows FROM used
    WHERE iv_id NOT IN (SELECT iv_id FROM iv_synonym_lookups)
    UNION ALL
    SELECT iv_id, 'iv_class_members', position_rows, transaction_rows FROM used
    WHERE iv_id NOT IN (SELECT ivcm_iv_id FROM iv_class_members WHERE ivct_code = 'SECTOR')
"""

CLASS_PERIOD_AUDIT = """
    WITH periods AS (
        SELECT ivcm_iv_id, ivct_code, ivcm_effective_start_date AS first_day, ivcm_effective_end_date AS last_day
        FROM iv_class_members WHERE first_day <= last_day
    ), stretches AS (
        SELECT *, lead(from_date) OVER (PARTITION BY ivcm_iv_id, ivct_code ORDER BY from_date) - 1 AS to_date
        FROM (SELECT DISTINCT ivcm_iv_id, ivct_code, unnest([first_day, last_day + 1]) AS from_date FROM periods)
        QUALIFY to_date IS NOT NULL
    ), covered AS (
        SELECT ivcm_iv_id, ivct_code, from_date, to_date,
               CASE count(*) FILTER (from_date BETWEEN first_day AND last_day)
                   WHEN 0 THEN 'GAP' WHEN 1 THEN 'FINE' ELSE 'OVERLAP' END AS problem
        FROM stretches JOIN periods USING (ivcm_iv_id, ivct_code) GROUP BY ivcm_iv_id, ivct_code, from_date, to_date
    ), islands AS (
        SELECT *, row_number() OVER (PARTITION BY ivcm_iv_id, ivct_code ORDER BY from_date)
                  - row_number() OVER (PARTITION BY ivcm_iv_id, ivct_code, problem ORDER BY from_date) AS island
        FROM covered
    )
    SELECT ivcm_iv_id, ivct_code, problem, min(from_date) AS from_date, max(to_date) AS to_date
    FROM islands WHERE problem <> 'FINE' GROUP BY ivcm_iv_id, ivct_code, problem, island
"""

PRICE_OUTLIERS = """
    WITH priced AS (SELECT * FROM positions WHERE iv_id IS NOT NULL AND mid_price_local > 0), medians AS (
        SELECT iv_id, position_date, count(*) AS group_rows,
               list_sort(list(mid_price_local))[(count(*) + 1) // 2] AS median_price
        FROM priced GROUP BY iv_id, position_date HAVING count(*) >= 3
    )
    SELECT iv_id, position_date, total_fund_code, mid_price_local, median_price, count(*) AS row_count, group_rows
    FROM priced JOIN medians USING (iv_id, position_date)
    WHERE abs(mid_price_local - median_price)::DECIMAL(38,2) * 5 > median_price GROUP BY ALL
"""

INSTRUMENT_IDENTITY_CLUSTERS = """
    WITH RECURSIVE names AS (
        SELECT iv_id, unnest(['sedol', 'isin', 'ric']) AS kind, unnest([ltrim(sedol, '0'), isin, ric_code]) AS name
        FROM iv_synonym_lookups
    ), links AS (
        SELECT DISTINCT a.iv_id AS one, b.iv_id AS other FROM names a JOIN names b USING (kind, name) WHERE name <> ''
    ), reachable AS (
        SELECT iv_id, iv_id AS reached FROM iv_synonym_lookups
        UNION
        SELECT iv_id, other FROM reachable JOIN links ON one = reached
    )
    SELECT iv_id, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_size FROM reachable GROUP BY ALL
"""

INSTRUMENT_DELIVERY = r"""
    SELECT id, array_to_string(list_transform(
        [id::VARCHAR, issuer, issue, ccy_code_base, iso_country_code_3char],
        lambda field: CASE WHEN regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
                           ELSE coalesce(field, '') END
    ), ',') AS record
    FROM investment_vehicles
"""

INSTRUMENT_NAMES = (
    "SELECT id, concat(issuer, ' ', issue) AS stock_name FROM investment_vehicles"
)
UNPADDED_IDENTIFIERS = (
    "SELECT * REPLACE (nullif(ltrim(sedol, '0'), '') AS sedol) FROM iv_synonym_lookups"
)
ISIN_DIRECTORY = "SELECT isin, iv_id FROM iv_synonym_lookups"
SYNONYM_LIST = (
    "SELECT * FROM iv_synonyms AS synonyms(instrument_id, name_type, name, valid_to)"
)

INSTRUMENTS_WITH_IDENTIFIERS = """
    SELECT id, issuer, sedol, isin, ric_code FROM investment_vehicles LEFT JOIN iv_synonym_lookups ON iv_id = id
"""

INSTRUMENTS_WITH_SECTORS = """
    SELECT id AS iv_id, issuer, ivcg1_display_description AS sector,
           ivcm_effective_start_date AS valid_from, ivcm_effective_end_date AS valid_to
    FROM investment_vehicles LEFT JOIN iv_class_members ON ivcm_iv_id = id AND ivct_code = 'SECTOR'
"""

INSTRUMENTS_WITH_TICKERS = """
    SELECT id AS iv_id, issuer, external_reference AS ticker FROM investment_vehicles
    LEFT JOIN iv_synonyms s ON s.iv_id = id AND syt_code = 'TICKER' AND effective_end_date > DATE '2024-06-30'
"""

ISSUERS_AS_LAST_BOOKED = """
    SELECT v.* REPLACE (if(t.id IS NULL, v.issuer, t.issuer) AS issuer), t.id IS NOT NULL AS updated
    FROM investment_vehicles v
    LEFT JOIN (SELECT * FROM fund_transactions QUALIFY id = max(id) OVER (PARTITION BY iv_id)) t ON t.iv_id = v.id
"""

DOMICILE_LIST = """
    SELECT iso_country_code_3char AS country, ccy_code_base AS currency, id AS instrument_id FROM investment_vehicles
"""

IDENTIFIER_FEED = """
    SELECT 'MASTER' AS source_system, iv_id, 1 AS feed_version, sedol, isin, ric_code FROM iv_synonym_lookups
"""

SECURITY_MESSAGE_EXPR = f"""
    '<security><id>' || id || '</id><issuer>' || {escape_xml_sql("issuer")} || '</issuer><issue>' || {escape_xml_sql("issue")}
    || '</issue></security>'
"""
SECURITY_MESSAGES = (
    f"SELECT id, {SECURITY_MESSAGE_EXPR} AS message FROM investment_vehicles"
)

SECURITY_ENVELOPES = f"""
    SELECT ccy_code_base, place // 100 AS batch_no, count(*) AS messages,
           '<envelope ack="info"  >' || string_agg({SECURITY_MESSAGE_EXPR}, '' ORDER BY id) || '</envelope>' AS envelope
    FROM (SELECT *, row_number() OVER (PARTITION BY ccy_code_base ORDER BY id) - 1 AS place FROM investment_vehicles)
    GROUP BY ALL
"""
