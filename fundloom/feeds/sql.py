"""What each feed report and job returns, stated plainly in DuckDB SQL. The tests compare the results with these."""

STANDARD_TOKENS = """
    '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL',
    'NaN', 'n/a', 'nan', 'null'
"""
FOLDER = "regexp_replace(file_path, '/?[^/]*$', '')"
FILE_NAME = "split(file_path, '/')[-1]"
STEM = f"if(contains({FILE_NAME}, '.'), array_to_string(split({FILE_NAME}, '.')[:-2], '.'), {FILE_NAME})"
JOB = f"coalesce(array_to_string(split({STEM}, '_')[:-2], '_'), '')"
PLACE = "row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1"
INTEGER, DECIMAL = r"'-?\d+'", r"'-?\d+(\.\d+)?'"


def split_lines(feed: str, separator: str = ",") -> str:
    """A feed's lines with their unquoted fields in the list `f`."""
    written = f"""regexp_extract_all(line_text || '{separator}', '("(?:[^"]|"")*"|[^{separator}]*)[{separator}]', 1)"""
    unquoted = """CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END"""
    return f"""
        SELECT *, list_transform({written}, lambda field: {unquoted}) AS f
        FROM feed_lines WHERE contains(file_path, '_{feed}_')
    """


def without(value: str, tokens: str = "''") -> str:
    """Null for an empty value and for the tokens."""
    return f"CASE WHEN {value} NOT IN ('', {tokens}) THEN {value} END"


def records(
    feed: str,
    names: str,
    separator: str = ",",
    tokens: str = "''",
    header_lines: int = 1,
) -> str:
    """A feed's records as text, by position, with their `place` in the file."""
    fields = ", ".join(
        f"{without(f'f[{place}]', tokens)} AS {name}"
        for place, name in enumerate(names.split(), 1)
    )
    return f"""
        SELECT file_path, line_no, {fields}, len(f) AS width, {PLACE} AS place
        FROM ({split_lines(feed, separator)}) WHERE line_no >= {header_lines} AND line_text <> ''
    """


def fields_by_header_sql(headings: str, tokens: str) -> str:
    """The fields under the headings, which the list `header` holds."""
    values = {
        heading.lower(): f"f[list_position(header, '{heading}')]"
        for heading in headings.split()
    }
    return ", ".join(
        f"{without(value, tokens)} AS {name}" for name, value in values.items()
    )


def fee_records_sql(tokens: str) -> str:
    return f"""
        SELECT file_path, line_no, {fields_by_header_sql("FUND TRADE_DATE BROKER QUANTITY FEE CCY NOTE", tokens)},
               {PLACE} AS place
        FROM ({split_lines("fees")})
        LEFT JOIN (SELECT file_path, f AS header FROM ({split_lines("fees")}) WHERE line_no = 0) USING (file_path)
        WHERE line_no > 0 AND line_text <> ''
    """


def escape_xml_sql(value: str) -> str:
    return f"replace(replace(replace(coalesce({value}, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


def repeats(column: str) -> str:
    return f"row_number() OVER (PARTITION BY file_path, {column} ORDER BY line_no) > 1"


REGION_RECORDS = records("regions", "rgn_cd rgn_name description")
REGION_FILES = f"SELECT DISTINCT file_path, {FOLDER} AS folder FROM feed_lines WHERE contains(file_path, '_regions_')"
CASH_MOVE_RECORDS = records(
    "cashmoves", "fund_code position_date position_time amount", header_lines=0
)

PRICE_RECORDS = rf"""
    SELECT *,
        CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d-[A-Za-z]{{3}}-\d{{4}}')
              AND NOT contains(time_text, '0000')
             THEN try_strptime(time_text, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%d-%b-%Y']) END AS price_time,
        CASE WHEN regexp_full_match(price_text, {DECIMAL}) THEN try_cast(price_text AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(volume_text, {INTEGER}) THEN try_cast(volume_text AS BIGINT) END AS volume,
        width > 5 OR (price IS NULL) <> (price_text IS NULL) OR (volume IS NULL) <> (volume_text IS NULL) AS unreadable
    FROM ({records("prices", "isin time_text price_text volume_text ccy", "|", "'N/A', 'NaN'")})
"""

TRADE_RECORDS = rf"""
    SELECT file_path, line_no, {PLACE} AS row_index,
           CASE WHEN regexp_full_match(f[1], '-?\d{{1,9}}') THEN f[1]::BIGINT END AS qty,
           CASE WHEN regexp_full_match(f[2], '-?\d{{1,9}}(\.\d\d?)?') THEN f[2]::DECIMAL(18,2) END AS price,
           (nullif(qty, 0) * price::DECIMAL(19,2))::DECIMAL(28,2) AS daily_pnl,
           if(daily_pnl IS NULL, NULL, sum(daily_pnl) OVER (PARTITION BY file_path ORDER BY line_no)) AS running_pnl
    FROM (SELECT *, split(line_text, ' ') AS f FROM feed_lines)
    WHERE contains(file_path, '_trades_') AND line_no > 0 AND line_text <> ''
"""

ORDER_RECORDS = """
    WITH bodies AS (
        SELECT *, CASE WHEN json_valid(body) THEN body::JSON -> '$.data' END AS data FROM api_responses
    ), elements AS (
        SELECT response_id, received_at, unnest(range(json_array_length(data)::BIGINT))::INTEGER AS record_no,
               unnest(data -> '$[*]') AS r
        FROM bodies WHERE json_type(data) = 'ARRAY'
    )
    SELECT response_id, record_no, r ->> '$.orderId' AS order_id, r ->> '$.fund' AS fund, r ->> '$.side' AS side,
           r ->> '$.state' AS state,
           CASE WHEN json_type(r, '$.quantity') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(r ->> '$.quantity' AS BIGINT) END AS quantity,
           r ->> '$.note' AS note, r ->> '$.security.isin' AS security_isin,
           r ->> '$.security.currency' AS security_currency,
           CASE WHEN json_type(r, '$.execution.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (r ->> '$.execution.price')::DOUBLE END AS execution_price,
           r ->> '$.execution.broker.code' AS execution_broker_code, received_at
    FROM elements WHERE json_type(r) = 'OBJECT'
"""
LAST_ORDER_RECORDS = f"""
    SELECT * FROM ({ORDER_RECORDS})
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, response_id DESC, record_no DESC) = 1
"""

TYPED_PRICES = f"SELECT file_path, line_no, isin, price_time, price, volume, ccy, unreadable FROM ({PRICE_RECORDS})"
CASH_MOVES = f"SELECT * EXCLUDE (width, place) FROM ({CASH_MOVE_RECORDS})"
STACKED_FEE_FILES = f"""SELECT * EXCLUDE (place) FROM ({fee_records_sql("''")})"""
FLATTENED_ORDERS = f"SELECT * EXCLUDE (received_at) FROM ({ORDER_RECORDS})"

FEE_COLUMN_TYPES = f"""
    WITH cells AS (
        SELECT file_path, line_no, unnest(range(len(f)))::INTEGER AS column_pos, unnest(f) AS field
        FROM ({split_lines("fees")})
    )
    SELECT h.file_path, h.column_pos, h.field AS column_name,
           CASE WHEN count(v.field) = 0 THEN 'String'
                WHEN bool_and(regexp_full_match(v.field, {INTEGER}) AND try_cast(v.field AS BIGINT) IS NOT NULL)
                    THEN 'largeinteger'
                WHEN bool_and(regexp_full_match(v.field, {DECIMAL})) THEN 'largefloat'
                ELSE 'String' END AS inferred_type,
           count(v.field) AS non_null
    FROM cells h LEFT JOIN cells v
        ON v.file_path = h.file_path AND v.column_pos = h.column_pos AND v.line_no > 0
        AND v.field NOT IN ('', {STANDARD_TOKENS})
    WHERE h.line_no = 0 GROUP BY h.file_path, h.column_pos, h.field
"""

CUSTODY_STATEMENTS = f"""
    WITH numbered AS (SELECT *, {PLACE} AS place FROM ({split_lines("custody", ";")}) WHERE line_text <> '')
    SELECT file_path, place - 3 AS row_index, {fields_by_header_sql("FUND ISIN POSITION_DATE QUANTITY", "'n/a'")}
    FROM numbered JOIN (SELECT file_path, f AS header FROM numbered WHERE place = 2) USING (file_path)
    WHERE place > 2
"""

LOAD_TOKENS = "'-', 'N/A'"
EXTRACT_TOKENS = f"{LOAD_TOKENS}, {STANDARD_TOKENS}"
REGIONS_BY_NULL_TOKENS = f"""
    SELECT file_path, line_no,
           {without("rgn_cd", LOAD_TOKENS)} AS load_cd, {without("rgn_name", LOAD_TOKENS)} AS load_name,
           {without("description", LOAD_TOKENS)} AS load_description,
           {without("rgn_cd", EXTRACT_TOKENS)} AS extract_cd, {without("rgn_name", EXTRACT_TOKENS)} AS extract_name,
           {without("description", EXTRACT_TOKENS)} AS extract_description
    FROM ({REGION_RECORDS})
"""

PRICES_WITH_TEXT_FALLBACK = f"""
    SELECT file_path, line_no, as_text, isin, price_time, if(as_text, NULL, price) AS price,
           if(as_text, NULL, volume) AS volume, if(as_text, price_text, NULL) AS price_text,
           if(as_text, volume_text, NULL) AS volume_text, ccy
    FROM (
        SELECT *, bool_or(volume IS NULL AND coalesce(regexp_full_match(volume_text, {INTEGER}), false))
                      OVER (PARTITION BY file_path) AS as_text
        FROM ({PRICE_RECORDS})
    )
"""

LINE_POSITIONS = f"""
    SELECT file_path, line_no, {PLACE} AS file_ordinal, row_number() OVER (ORDER BY file_path, line_no) - 1 AS ordinal
    FROM feed_lines WHERE line_text <> ''
"""

QUOTES_PER_IDENTIFIER = """
    SELECT iv_id, l.isin, sedol, quotes, files
    FROM (
        SELECT nullif(split_part(line_text, '|', 1), '') AS isin, count(*) AS quotes, count(DISTINCT file_path) AS files
        FROM feed_lines WHERE contains(file_path, '_prices_') AND line_no > 0 AND line_text <> '' GROUP BY ALL
    ) q RIGHT JOIN iv_synonym_lookups l ON q.isin IS NOT DISTINCT FROM l.isin
"""

HEADER_LINES = " UNION ALL ".join(
    f"SELECT file_path, f FROM ({split_lines(feed, separator)}) WHERE line_no = {2 if feed == 'custody' else 0}"
    for feed, separator in zip(
        ["prices", "regions", "idfix", "custody", "fees", "trades"],
        "|,,;, ",
        strict=True,
    )
)
FEED_HEADER_CHANGES = f"""
    SELECT file_path, column_name,
           CASE WHEN old_pos IS NULL THEN 'ADDED' WHEN new_pos IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change_type,
           old_pos, new_pos
    FROM (
        SELECT *, list_position(earlier, column_name) - 1 AS old_pos, list_position(f, column_name) - 1 AS new_pos
        FROM (
            SELECT *, lag(f) OVER (PARTITION BY {FOLDER}, {JOB} ORDER BY file_path) AS earlier
            FROM ({HEADER_LINES}) QUALIFY earlier IS NOT NULL
        ), unnest(list_distinct(earlier || f)) AS names(column_name)
    ) WHERE old_pos IS DISTINCT FROM new_pos
"""

ORDER_LIFECYCLE = f"""
    SELECT order_id, count(*) AS records, min(received_at) AS first_seen_at,
           min(received_at) FILTER (execution_price IS NOT NULL) AS first_traded_at,
           min(received_at) FILTER (state IN ('FILLED', 'CANCELLED')) AS finished_at,
           date_sub('second', first_seen_at, finished_at) AS seconds_open,
           coalesce(max(received_at) FILTER (state NOT IN ('FILLED', 'CANCELLED')) > finished_at, false) AS reopened
    FROM ({ORDER_RECORDS}) WHERE order_id IS NOT NULL GROUP BY order_id
"""

FEED_DELTA = f"""
    WITH firsts AS (SELECT * FROM ({REGION_RECORDS}) WHERE rgn_cd IS NOT NULL QUALIFY NOT {repeats("rgn_cd")}),
    pairs AS (
        SELECT file_path AS later, lag(file_path) OVER (PARTITION BY folder ORDER BY file_path) AS earlier
        FROM ({REGION_FILES}) QUALIFY earlier IS NOT NULL
    )
    SELECT later AS file_path, rgn_cd,
           CASE WHEN o.line_no IS NULL THEN 'ADDED' WHEN n.line_no IS NULL THEN 'REMOVED' ELSE 'CHANGED' END
               AS change_type,
           o.rgn_name AS old_name, n.rgn_name AS new_name,
           o.description AS old_description, n.description AS new_description
    FROM (SELECT * FROM pairs JOIN firsts ON file_path = earlier) o
    FULL JOIN (SELECT * FROM pairs JOIN firsts ON file_path = later) n USING (later, rgn_cd)
    WHERE change_type <> 'CHANGED' OR old_name IS DISTINCT FROM new_name
       OR old_description IS DISTINCT FROM new_description
"""

NULL_REASON = "'Null Value Validation: Null Value'"
DUPLICATE_REASON = "'Primary Key Validation: Duplicate Value'"

VIOLATION_REPORT = " UNION ALL ".join(
    f"""
    SELECT file_path, place AS original_index, {position} AS column_pos, {reason} AS reason,
           rgn_cd, rgn_name, description
    FROM (SELECT *, {failed} AS failed FROM ({REGION_RECORDS})) WHERE failed
    """
    for position, reason, failed in (
        (0, NULL_REASON, "rgn_cd IS NULL"),
        (1, NULL_REASON, "rgn_name IS NULL"),
        (2, NULL_REASON, "description IS NULL"),
        (0, DUPLICATE_REASON, repeats("rgn_cd")),
        (1, DUPLICATE_REASON, repeats("rgn_name")),
    )
)

SEVERITY_COMPARISON = f"""
    WITH counts AS (
        SELECT file_path, count(line_no) AS records, count(*) FILTER (offends) AS offenders
        FROM ({REGION_FILES})
        LEFT JOIN (SELECT *, rgn_cd IS NULL OR {repeats("rgn_cd")} AS offends FROM ({REGION_RECORDS})) USING (file_path)
        GROUP BY ALL
    )
    SELECT file_path, severity, records, offenders,
           CASE severity WHEN 1 THEN records WHEN 2 THEN records - offenders ELSE if(offenders = 0, records, 0) END
               AS delivered,
           if(severity = 3 AND offenders > 0, 'FAILURE', 'SUCCESS') AS status
    FROM (SELECT *, unnest([1, 2, 3]) AS severity FROM counts)
"""

REGIONS_WITH_TRAILER = f"""
    SELECT file_path, place AS row_no, rgn_cd, rgn_name, description, false AS is_footer FROM ({REGION_RECORDS})
    UNION ALL
    SELECT file_path, count(line_no), 'TRAILER', 'END', NULL, true
    FROM ({REGION_FILES}) LEFT JOIN ({REGION_RECORDS}) USING (file_path) GROUP BY file_path
"""

REGION_VERSIONS = f"""
    SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY last_modified, file_path)::INTEGER AS version,
           file_path, strftime(last_modified, '%Y-%m-%d_%H-%M-%S') AS version_stamp, row_count,
           version = count(*) OVER (PARTITION BY folder) AS is_current
    FROM (
        SELECT file_path, {FOLDER} AS folder, count(*) FILTER (line_no > 0 AND line_text <> '') AS row_count
        FROM feed_lines WHERE contains(file_path, '_regions_') GROUP BY ALL
    ) JOIN stored_files USING (file_path)
"""

EXTRACT_JOB = """
    SELECT 'LEDGER' AS source_system, id AS txn_id, 2 AS feed_version, nullif(fund_code, '') AS fund,
           nullif(isin, '') AS isin, nullif(issuer, '') AS issuer, trade_date, unconverted_gross_amount AS amount
    FROM fund_transactions LEFT JOIN iv_synonym_lookups USING (iv_id) WHERE transaction_type IN ('BUY', 'SELL')
"""

EXTRACT_API_JOB = f"""
    SELECT response_id, record_no, nullif(order_id, '') AS order_id, nullif(code, '') AS fund_code,
           nullif(name, '') AS fund_name, nullif(security_isin, '') AS isin, quantity, execution_price AS price,
           'API' AS source_system
    FROM ({ORDER_RECORDS}) JOIN funds ON code = fund
"""

CONFIGURED_JOB_RUN = f"""
    SELECT order_id, nullif(o.fund, '') AS fund_code, name AS fund_name, security_isin AS isin, quantity,
           execution_price AS price, booked_trades, fee_notes, 'API' AS source_system
    FROM ({LAST_ORDER_RECORDS}) o JOIN funds ON code = o.fund
    LEFT JOIN (
        SELECT fund_code, isin, count(DISTINCT id) AS booked_trades
        FROM fund_transactions JOIN iv_synonym_lookups USING (iv_id)
        WHERE transaction_type IN ('BUY', 'SELL') GROUP BY ALL
    ) t ON t.fund_code = o.fund AND t.isin = security_isin
    LEFT JOIN (SELECT fund, count(fee) AS fee_notes FROM ({fee_records_sql(STANDARD_TOKENS)}) GROUP BY ALL) n
        ON n.fund = o.fund
    WHERE state = 'FILLED' AND order_id <> '' AND name <> '' AND security_isin <> ''
      AND quantity IS NOT NULL AND execution_price IS NOT NULL
"""

REGION_REFRESH_JOB = f"""
    SELECT folder, file_path, line_no, rgn_cd, rgn_name, description
    FROM ({REGION_RECORDS})
    JOIN (SELECT folder, max(file_path) AS file_path FROM ({REGION_FILES}) GROUP BY ALL) USING (file_path)
    WHERE rgn_cd IS NOT NULL
"""

LOAD_MESSAGE_JOB = f"""
    SELECT file_path, place // 100 AS batch_no, count(*) AS messages,
           '<envelope ack="info" transaction="all" >' || string_agg(
               '<region><code>' || {escape_xml_sql("rgn_cd")} || '</code><name>' || {escape_xml_sql("rgn_name")} || '</name><note>'
               || {escape_xml_sql("description")} || '</note></region>', '' ORDER BY line_no
           ) || '</envelope>' AS envelope
    FROM ({REGION_RECORDS}) GROUP BY ALL
"""

LOAD_UPDATE_JOB = f"""
    SELECT iv_id, if(c.isin IS NULL, t.sedol, c.sedol) AS sedol, t.isin,
           if(c.isin IS NULL, t.ric_code, c.ric_code) AS ric_code, c.isin IS NOT NULL AS updated
    FROM iv_synonym_lookups t LEFT JOIN (
        SELECT * FROM ({records("idfix", "isin sedol ric_code")}) JOIN stored_files USING (file_path)
        QUALIFY row_number() OVER (PARTITION BY isin ORDER BY last_modified DESC, file_path DESC, line_no DESC) = 1
    ) c ON c.isin = t.isin
"""

CASH_MOVEMENT_JOB = rf"""
    SELECT c.fund_code, c.position_date, c.position_time,
           (pending_cash + coalesce(total, 0))::DECIMAL(28,2) AS pending_cash, coalesce(moves, 0) AS moves
    FROM cash_components c LEFT JOIN (
        SELECT fund_code, position_date, position_time, count(*) AS moves,
               sum(try_cast(amount AS DECIMAL(14,2))) AS total
        FROM ({CASH_MOVE_RECORDS}) WHERE regexp_full_match(amount, '-?\d{{1,12}}(\.\d\d?)?') GROUP BY ALL
    ) m ON m.fund_code = c.fund_code AND m.position_date = c.position_date::VARCHAR
       AND m.position_time = c.position_time
"""

TYPED_CASH_MOVES = f"""
    SELECT file_path, line_no, fund_code, try_cast(position_date AS DATE) AS position_date, position_time,
           try_cast(amount AS DECIMAL(18,2)) AS amount
    FROM ({CASH_MOVE_RECORDS})
"""

FEE_AMOUNTS = f"SELECT file_path, line_no, nullif(try_cast(fee AS DOUBLE), 'NaN') AS fee FROM ({STACKED_FEE_FILES})"
PRICE_TIMES = f"SELECT file_path, line_no, isin, time_text AS written, price_time FROM ({PRICE_RECORDS})"

FILLED_FEE_RECORDS = f"""
    SELECT * EXCLUDE (place) FROM ({fee_records_sql(STANDARD_TOKENS)})
    WHERE coalesce(fund, trade_date, broker, quantity, fee, ccy, note) IS NOT NULL
"""

ORDERED_AND_QUOTED = f"""
    SELECT isin, order_records, quotes, iv_id
    FROM (SELECT security_isin AS isin, count(*) AS order_records FROM ({ORDER_RECORDS}) GROUP BY ALL)
    LEFT JOIN (SELECT isin, count(*) AS quotes FROM ({PRICE_RECORDS}) GROUP BY ALL) USING (isin)
    LEFT JOIN iv_synonym_lookups USING (isin)
    WHERE isin IS NOT NULL
"""

PRICE_QUARANTINE = " UNION ALL ".join(
    f"""
    SELECT file_path, place AS original_index, isin, price_time, price, volume, ccy,
           {position} AS column_pos, {reason} AS reason
    FROM (SELECT *, {failed} AS failed FROM ({PRICE_RECORDS})) WHERE failed
    """
    for position, reason, failed in (
        (0, NULL_REASON, "NOT unreadable AND isin IS NULL"),
        (0, DUPLICATE_REASON, "NOT unreadable AND " + repeats("isin")),
        (2, NULL_REASON, "NOT unreadable AND price IS NULL"),
        ("NULL", "'Layout Validation: Unreadable Record'", "unreadable"),
    )
)

# Unit number n of the purchases is closed against unit number n of the sales, by whichever trade comes later.
REALISED_PNL = f"""
    WITH trades AS (
        SELECT *, sum(abs(qty)) OVER (PARTITION BY file_path, qty > 0 ORDER BY row_index) AS last_unit,
               last_unit - abs(qty) AS units_before
        FROM ({TRADE_RECORDS}) WHERE daily_pnl IS NOT NULL
    ), closings AS (
        SELECT b.file_path, greatest(b.row_index, s.row_index) AS row_index,
               sum((least(b.last_unit, s.last_unit) - greatest(b.units_before, s.units_before))::DECIMAL(19,0)
                   * (s.price - b.price)) AS gain
        FROM trades b JOIN trades s ON b.file_path = s.file_path AND b.qty > 0 AND s.qty < 0
            AND b.units_before < s.last_unit AND s.units_before < b.last_unit
        GROUP BY ALL
    )
    SELECT file_path, row_index, qty, price, coalesce(gain, 0)::DECIMAL(38,2) AS realised,
           sum(realised) OVER so_far AS running_realised, (sum(qty) OVER so_far)::BIGINT AS open_qty,
           running_pnl + running_realised AS open_cost, open_qty * price::DECIMAL(19,2) - open_cost AS unrealised
    FROM trades LEFT JOIN closings USING (file_path, row_index)
    WINDOW so_far AS (PARTITION BY file_path ORDER BY row_index)
"""

POSITION_REPRICE_JOB = f"""
    WITH RECURSIVE changes AS (
        SELECT iv_id, price_time::DATE AS position_date, price_text::DECIMAL(38,2) AS price,
               row_number() OVER (PARTITION BY iv_id, price_time::DATE ORDER BY file_path, place) AS step
        FROM (
            FROM ({PRICE_RECORDS})
            QUALIFY NOT bool_or(unreadable) OVER (PARTITION BY file_path)
                AND NOT {repeats("isin")} AND price IS NOT NULL
        ) JOIN (SELECT DISTINCT iv_id, isin FROM iv_synonym_lookups) USING (isin)
    ), lots AS MATERIALIZED (
        SELECT row_number() OVER () AS lot, * FROM positions
    ), states AS (
        SELECT lot, iv_id, position_date, mid_price_local AS local_price, mid_market_value AS lot_value,
               0::BIGINT AS updates, 1::BIGINT AS step, mid_position::DECIMAL(19,2) * exch_rate_market AS factor
        FROM lots
        UNION ALL
        SELECT lot, iv_id, position_date, if(applies, try_cast(price AS DECIMAL(18,2)), local_price),
               if(applies, try(round(factor * price, 2)::DECIMAL(18,2)), lot_value), updates + applies::INT, step + 1,
               factor
        FROM (
            SELECT *, coalesce(abs(local_price - price) * 100 > abs(price), true) AS applies
            FROM states JOIN changes USING (iv_id, position_date, step)
        )
    )
    SELECT total_fund_code, lots.position_date, position_time, official_yn, lots.iv_id, mid_position,
           local_price AS mid_price_local, lot_value AS mid_market_value, updates
    FROM lots JOIN states USING (lot) QUALIFY step = max(step) OVER (PARTITION BY lot)
"""
