"""DuckDB SQL reference queries that define the expected output of the monitoring reports in tests."""

from fundloom.feeds.sql import FILE_NAME, FOLDER, JOB, STEM, escape_xml_sql

STAGED_AT = rf"""
    try_strptime(regexp_extract({STEM}, '_(\d{{4}}(-\d\d){{5}}-\d{{6}})$', 1), '%Y-%m-%d-%H-%M-%S-%f')
"""

LATEST_RUN = """
    SELECT process_id, logger, run_id, trigger_type, return_status, return_message, update_timestamp FROM run_log
    QUALIFY row_number() OVER (PARTITION BY process_id, logger ORDER BY update_timestamp DESC, run_id DESC) = 1
"""

RUN_OUTAGES = """
    WITH runs AS (
        SELECT *, count(*) FILTER (return_status = 'SUCCESS') OVER stage AS streak, row_number() OVER stage AS place,
               lead(update_timestamp) OVER stage AS next_time
        FROM run_log WHERE return_status IN ('SUCCESS', 'FAILURE')
        WINDOW stage AS (PARTITION BY process_id, logger ORDER BY update_timestamp, run_id)
    )
    SELECT first(run_id ORDER BY place) AS first_run_id, process_id, logger, min(update_timestamp) AS started_at,
           count(*) AS failures, last(return_message ORDER BY place) AS last_message,
           last(next_time ORDER BY place) AS recovered_at
    FROM runs WHERE return_status = 'FAILURE' GROUP BY process_id, logger, streak
"""

OVERDUE_JOBS = """
    SELECT process_id, logger, min(age) AS silent_minutes,
           list_sort(list(pause))[(count(pause) * 95 + 99) // 100] AS usual_minutes,
           silent_minutes > usual_minutes AS overdue
    FROM (
        SELECT *, age - lag(age) OVER (PARTITION BY process_id, logger ORDER BY age) AS pause
        FROM (
            SELECT DISTINCT process_id, logger, date_sub('minute', update_timestamp, TIMESTAMP '2024-07-01') AS age
            FROM run_log WHERE update_timestamp < TIMESTAMP '2024-07-01'
        )
    ) GROUP BY process_id, logger
"""

FAILURE_MAIL = f"""
    SELECT process_id, run_date, count(*) AS failures,
           process_id || ' ' || upper(strftime(run_date, '%d-%b-%Y')) AS subject,
           '<table>' || string_agg(
               '<tr><td>' || {escape_xml_sql("logger")} || '</td><td>' || {escape_xml_sql("return_message")} || '</td></tr>', ''
               ORDER BY update_timestamp, run_id
           ) || '</table>' AS body
    FROM (SELECT *, update_timestamp::DATE AS run_date FROM run_log WHERE return_status = 'FAILURE')
    GROUP BY process_id, run_date
"""

FILE_MANIFEST = f"""
    SELECT file_path, split(file_path, '/')[2] AS app, {FILE_NAME} AS file_name,
           if(contains(file_name, '.'), split(file_name, '.')[-1], NULL) AS extension, {JOB} AS job,
           {STAGED_AT} AS staged_at, last_modified
    FROM stored_files WHERE file_path LIKE 'exchange/%' AND file_path LIKE '%/input/%' AND file_path NOT LIKE '%/'
"""

LATEST_FILE = rf"""
    SELECT feed, file_path, last_modified, count(*) OVER (PARTITION BY feed) AS files
    FROM (
        SELECT *, regexp_replace(file_path, '[^/]*$', '') || regexp_extract({FILE_NAME}, '^(.*?)_\d{{4}}-', 1) AS feed
        FROM stored_files WHERE file_path LIKE '%.csv' AND regexp_matches({FILE_NAME}, '_\d{{4}}-')
    )
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY last_modified DESC, file_path) = 1
"""

RETENTION_SPLIT = f"""
    SELECT file_path, {FOLDER} AS folder, last_modified,
           row_number() OVER (PARTITION BY folder ORDER BY last_modified DESC, file_path) AS age_rank,
           age_rank > 180 AS expired
    FROM stored_files WHERE split(file_path, '/')[3] = 'archive' AND file_path NOT LIKE '%/'
"""

FILE_LOAD_LATENCY = f"""
    SELECT file_path, job, last_modified, run_id,
           (epoch_us(update_timestamp) - epoch_us(last_modified)) // 1000000 AS wait_seconds
    FROM (SELECT *, {JOB} AS job FROM stored_files WHERE file_path LIKE '%/input/%' AND file_path NOT LIKE '%/')
    ASOF LEFT JOIN (
        SELECT process_id, update_timestamp, min(run_id) AS run_id FROM run_log
        WHERE logger = 'load' AND return_status = 'SUCCESS' GROUP BY ALL
    ) ON job = process_id AND last_modified <= update_timestamp
"""

CHECK_NOT_EMPTY = """
    SELECT file_path,
           count(*) FILTER (line_text <> '' AND line_no >= CASE
               WHEN contains(file_path, '_cashmoves_') THEN 0 WHEN contains(file_path, '_custody_') THEN 3 ELSE 1 END
           ) AS records,
           records = 0 AS is_empty
    FROM stored_files LEFT JOIN feed_lines USING (file_path)
    WHERE split(file_path, '/')[3] = 'input' AND (file_path LIKE '%.csv' OR file_path LIKE '%.txt')
    GROUP BY file_path
"""

FILES_PER_JOB = f"""
    SELECT split(file_path, '/')[2] AS app, split(file_path, '/')[3] AS area, {JOB} AS job, count(*) AS files,
           max({STAGED_AT}) AS last_staged_at
    FROM stored_files WHERE file_path NOT LIKE '%/' GROUP BY ALL
"""
