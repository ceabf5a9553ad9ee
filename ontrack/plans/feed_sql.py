"""DuckDB reference SQL of the keyed-table, load and feed-audit jobs."""

from __future__ import annotations

from ontrack.plans.parsing_sql import field, finite, flights_ctes, integer, java_hash_shard, parsed_cte

_ROW_KEY = "concat_ws('_', " + ", ".join(f"coalesce({field(i)}, '')" for i in (6, 0, 2, 5, 11)) + ")"
_CELLS = (
    f"{_ROW_KEY} AS row_key, line AS entire_row, {field(6)} AS carrier, {field(0)} AS year, "
    f"{field(2)} AS month, {field(37)} AS arr_delay_minutes, {field(41)} AS cancelled"
)
_LOADABLE = "coalesce(line, '') <> '' AND wf"
_LAST_FIRST = "landed_at DESC, file_name DESC, line_no DESC, line_id DESC"

CHECK_LOADABLE_LINES_SQL = "WITH " + parsed_cte() + """
SELECT line_id, file_name, line_no,
       CASE WHEN coalesce(line, '') = '' THEN 'blank' WHEN oq THEN 'unclosed_quote' ELSE 'short' END AS reason
FROM p WHERE coalesce(line, '') = '' OR oq OR nf < 42
"""

QUARANTINE_MALFORMED_LINES_SQL = "WITH " + flights_ctes() + """
SELECT line_id, file_name, line_no, reason FROM (
  SELECT *, CASE WHEN oq THEN 'unclosed_quote' WHEN nf < 42 THEN 'short'
                 WHEN NOT regexp_full_match(year_text, '[+-]?[0-9]+') THEN 'bad_year'
                 WHEN NOT regexp_full_match(month_text, '[+-]?[0-9]+') THEN 'bad_month'
                 WHEN coalesce(delay_text, '') <> '' AND delay IS NULL THEN 'bad_delay' END AS reason
  FROM fl) WHERE reason IS NOT NULL
"""

FLIGHT_TABLE_ROWS_SQL = "WITH " + parsed_cte() + f"""
SELECT line_id, {_CELLS} FROM p WHERE {_LOADABLE}
"""

LATEST_FLIGHT_PER_KEY_SQL = "WITH " + parsed_cte() + f"""
, r AS (SELECT *, {_ROW_KEY} AS row_key FROM p WHERE {_LOADABLE})
SELECT row_key, line_id, line AS entire_row, count(*) OVER (PARTITION BY row_key) AS n_lines
FROM r QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY {_LAST_FIRST}) = 1
"""

FLIGHT_TABLE_DIFF_SQL = "WITH " + parsed_cte() + f"""
, r AS (SELECT {_ROW_KEY} AS row_key, line AS new_row FROM p WHERE {_LOADABLE}
        QUALIFY row_number() OVER (PARTITION BY {_ROW_KEY} ORDER BY {_LAST_FIRST}) = 1)
SELECT coalesce(o.row_key, r.row_key) AS row_key,
       CASE WHEN o.row_key IS NULL THEN 'added' WHEN r.row_key IS NULL THEN 'removed'
            WHEN o.entire_row IS NOT DISTINCT FROM r.new_row THEN 'unchanged' ELSE 'replaced' END AS change,
       o.entire_row AS old_row, r.new_row
FROM flight_cells o FULL OUTER JOIN r ON o.row_key = r.row_key
"""

UPSERT_FLIGHT_TABLE_SQL = "WITH " + parsed_cte() + f"""
, r AS (SELECT {_CELLS}, CAST(landed_at AS TIMESTAMP) AS written_at FROM p WHERE {_LOADABLE}
        QUALIFY row_number() OVER (PARTITION BY {_ROW_KEY} ORDER BY {_LAST_FIRST}) = 1)
SELECT * FROM r
UNION ALL
SELECT row_key, entire_row, carrier, year, month, arr_delay_minutes, cancelled, written_at
FROM flight_cells WHERE row_key NOT IN (SELECT row_key FROM r)
"""

LOAD_FLIGHT_TABLE_REFUSED_SQL = """
SELECT row_key, entire_row, carrier, year, month, arr_delay_minutes, cancelled,
       CAST((row_key >= 'E') AS INTEGER) + CAST((row_key >= 'I') AS INTEGER)
       + CAST((row_key >= 'N') AS INTEGER) + CAST((row_key >= 'T') AS INTEGER) AS key_range
FROM flight_cells
"""

_LATEST_ATTEMPT = """
la AS (SELECT landing_id, count(*) AS attempts,
              arg_max(status, (started_at, attempt_id)) AS last_status FROM load_log GROUP BY landing_id)
"""

PENDING_DELIVERIES_SQL = "WITH d AS (SELECT landing_id, min(file_name) AS file_name, min(landed_at) AS landed_at " \
    "FROM ontime_lines GROUP BY landing_id), " + _LATEST_ATTEMPT + """
SELECT d.landing_id, d.file_name, d.landed_at, CAST(coalesce(la.attempts, 0) AS BIGINT) AS attempts,
       la.last_status,
       CAST(row_number() OVER (ORDER BY d.landed_at, d.landing_id) AS INTEGER) AS apply_order
FROM d LEFT JOIN la ON d.landing_id = la.landing_id
WHERE la.last_status IS NULL OR la.last_status <> 'applied'
"""

RESUME_FLIGHT_LOAD_SQL = "WITH " + _LATEST_ATTEMPT + ", " + parsed_cte(
    "(SELECT * FROM ontime_lines WHERE landing_id NOT IN "
    "(SELECT landing_id FROM la WHERE last_status = 'applied'))"
) + f"""
, r AS (SELECT {_CELLS}, CAST(landed_at AS TIMESTAMP) AS written_at FROM p WHERE {_LOADABLE}
        QUALIFY row_number() OVER (PARTITION BY {_ROW_KEY} ORDER BY {_LAST_FIRST}) = 1)
SELECT * FROM r
UNION ALL
SELECT row_key, entire_row, carrier, year, month, arr_delay_minutes, cancelled, written_at
FROM flight_cells WHERE row_key NOT IN (SELECT row_key FROM r)
"""

LOAD_LOG_ANOMALIES_SQL = """
WITH per AS (SELECT landing_id, count(*) AS attempts, count(*) FILTER (WHERE status = 'applied') AS applied,
                    arg_max(status, (started_at, attempt_id)) AS last_status,
                    arg_max(finished_at IS NULL, (started_at, attempt_id)) AS last_open
             FROM load_log GROUP BY landing_id),
known AS (SELECT landing_id FROM ontime_lines UNION SELECT landing_id FROM landed_files),
k AS (SELECT landing_id, 'applied_twice' AS kind, attempts FROM per WHERE applied >= 2
      UNION ALL SELECT landing_id, 'failed_left', attempts FROM per WHERE last_status = 'failed'
      UNION ALL SELECT landing_id, 'stopped', attempts FROM per WHERE last_status = 'started' AND last_open
      UNION ALL SELECT landing_id, 'unknown', attempts FROM per
                WHERE landing_id NOT IN (SELECT landing_id FROM known WHERE landing_id IS NOT NULL))
SELECT landing_id, kind, attempts FROM k
"""

VALIDATE_LANDED_FILES_SQL = "WITH " + parsed_cte() + f"""
, c AS (SELECT landing_id, count(*) FILTER (WHERE coalesce({field(0)} <> 'Year', true)) AS actual_lines,
               min(file_name) AS line_file FROM p GROUP BY landing_id)
SELECT coalesce(m.landing_id, c.landing_id) AS landing_id, coalesce(m.file_name, c.line_file) AS file_name,
       m.declared_lines, CAST(coalesce(c.actual_lines, 0) AS BIGINT) AS actual_lines,
       CASE WHEN c.landing_id IS NULL THEN 'missing' WHEN m.landing_id IS NULL THEN 'unlisted'
            WHEN m.declared_lines IS NULL THEN 'undeclared'
            WHEN m.declared_lines <> coalesce(c.actual_lines, 0) THEN 'mismatch' ELSE 'ok' END AS status
FROM landed_files m FULL OUTER JOIN c ON m.landing_id = c.landing_id
"""

EXACT_DUPLICATE_LINES_SQL = """
SELECT line, count(*) AS copies, count(DISTINCT file_name) AS files,
       arg_min(line_id, (landed_at, file_name, line_no, line_id)) AS first_line_id
FROM ontime_lines WHERE coalesce(line, '') <> '' GROUP BY line HAVING count(*) >= 2
"""

FILE_QUALITY_REPORT_SQL = "WITH " + flights_ctes() + """
SELECT landing_id, min(file_name) AS file_name, min(landed_at) AS landed_at, count(*) AS lines,
       count(*) FILTER (WHERE regexp_full_match(coalesce(line, ''), '\\s*')) AS blank,
       count(*) FILTER (WHERE year_text = 'Year') AS headers,
       count(*) FILTER (WHERE NOT (coalesce(line, '') <> '' AND wf)) AS unloadable,
       count(*) FILTER (WHERE NOT (coalesce(line, '') <> '' AND wf) OR year IS NULL OR month IS NULL
                        OR (coalesce(delay_text, '') <> '' AND delay IS NULL)) AS malformed
FROM fl GROUP BY landing_id
"""

REDELIVERY_DIFF_SQL = """
WITH files AS (SELECT DISTINCT file_name FROM ontime_lines),
pairs AS (SELECT file_name, left(file_name, length(file_name) - 7) || '.csv' AS original FROM files
          WHERE file_name LIKE '%.v2.csv'
            AND left(file_name, length(file_name) - 7) || '.csv' IN (SELECT file_name FROM files)),
c AS (SELECT file_name, line, count(*) AS n FROM ontime_lines GROUP BY 1, 2),
x AS (SELECT p.file_name, p.original, c.line,
             sum(CASE WHEN c.file_name = p.file_name THEN n ELSE 0 END) AS n_new,
             sum(CASE WHEN c.file_name = p.original THEN n ELSE 0 END) AS n_old
      FROM pairs p JOIN c ON c.file_name = p.file_name OR c.file_name = p.original
      GROUP BY p.file_name, p.original, c.line)
SELECT p.file_name, p.original,
       CAST(coalesce(sum(least(n_new, n_old)), 0) AS BIGINT) AS kept,
       CAST(coalesce(sum(n_new - least(n_new, n_old)), 0) AS BIGINT) AS added,
       CAST(coalesce(sum(n_old - least(n_new, n_old)), 0) AS BIGINT) AS removed
FROM pairs p LEFT JOIN x ON x.file_name = p.file_name
GROUP BY p.file_name, p.original
"""

CARRIER_CODE_VARIANTS_SQL = "WITH " + parsed_cte() + f"""
, v AS (SELECT upper(regexp_replace({field(6)}, '^\\s+|\\s+$', '', 'g')) AS normalized, {field(6)} AS variant,
               count(*) AS lines FROM p WHERE wf GROUP BY 1, 2)
SELECT normalized, variant, lines FROM v
WHERE normalized <> '' AND normalized IN (SELECT normalized FROM v GROUP BY 1 HAVING count(*) >= 2)
"""

LATE_LINES_REPORT_SQL = "WITH " + parsed_cte() + f"""
, d AS (SELECT landing_id, file_name, regexp_extract(file_name, 'ontime/([0-9]{{4}}-[0-9]{{2}})/', 1) AS period,
               CASE WHEN regexp_full_match({field(5)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    THEN TRY_CAST({field(5)} AS DATE) END AS fd
        FROM p WHERE wf),
e AS (SELECT *, TRY_CAST(period || '-01' AS DATE) AS ps FROM d WHERE fd IS NOT NULL)
SELECT landing_id, min(file_name) AS file_name, min(period) AS period, count(*) AS dated,
       count(*) FILTER (WHERE fd < ps) AS late,
       CAST(max(CASE WHEN fd < ps THEN date_diff('day', fd, ps) END) AS INTEGER) AS max_days_late
FROM e GROUP BY landing_id
"""

DELIVERY_LAG_REPORT_SQL = """
SELECT feed, period, count(*) AS files,
       min(epoch_us(landed_at) - epoch_us(CAST(TRY_CAST(period || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP))) / 3.6e9
         AS min_lag_hours,
       max(epoch_us(landed_at) - epoch_us(CAST(TRY_CAST(period || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP))) / 3.6e9
         AS max_lag_hours
FROM landed_files WHERE period IS NOT NULL GROUP BY feed, period
"""

SCAN_FLIGHT_TABLE_SQL = """
SELECT row_key, entire_row, carrier, year, month, arr_delay_minutes, cancelled FROM flight_cells
WHERE year = '2007' AND cancelled = '0.00'
"""

KEY_RANGE_BALANCE_SQL = """
SELECT year, CAST((row_key >= 'E') AS INTEGER) + CAST((row_key >= 'I') AS INTEGER)
             + CAST((row_key >= 'N') AS INTEGER) + CAST((row_key >= 'T') AS INTEGER) AS key_range,
       count(*) AS rows, min(row_key) AS min_key, max(row_key) AS max_key
FROM flight_cells GROUP BY ALL
"""

KEY_RANGE_ASSIGN_SQL = """
SELECT row_key, year, CAST((row_key >= 'E') AS INTEGER) + CAST((row_key >= 'I') AS INTEGER)
       + CAST((row_key >= 'N') AS INTEGER) + CAST((row_key >= 'T') AS INTEGER) AS key_range
FROM flight_cells
"""

STORED_KEY_MONTHS_SQL = f"""
SELECT row_key, {integer("string_split(row_key, '_')[3]")} AS key_month FROM flight_cells
"""

REPARSE_STORED_ROWS_SQL = "WITH " + parsed_cte("flight_cells", "entire_row") + f"""
SELECT row_key, {field(0)} AS year, {field(2)} AS month, {field(5)} AS flight_date, {field(6)} AS carrier,
       {field(11)} AS origin, {field(17)} AS dest, {field(37)} AS arr_delay_minutes, {field(41)} AS cancelled
FROM p WHERE wf
"""

MONTHLY_MEAN_FROM_TABLE_SQL = "WITH " + flights_ctes(
    "(SELECT row_key, entire_row FROM flight_cells WHERE year = '2007' AND cancelled = '0.00')", "entire_row"
) + """
SELECT carrier, month, sum(delay) AS total, count(*) AS n, sum(delay) / count(*) AS mean,
       CAST(floor(sum(delay) / count(*) + 0.5) AS BIGINT) AS rounded
FROM fl WHERE wf AND year = 2007 AND month BETWEEN 1 AND 12 AND coalesce(cancelled <> '1', true)
  AND flight_date <> '' AND carrier <> '' AND dest <> '' AND delay IS NOT NULL
GROUP BY carrier, month
"""

VERIFY_FLIGHT_CELLS_SQL = "WITH " + parsed_cte("flight_cells", "entire_row") + f"""
SELECT row_key, problem FROM (
  SELECT row_key, CASE
    WHEN coalesce(entire_row, '') = '' OR NOT wf THEN 'unparsable'
    WHEN row_key IS DISTINCT FROM {_ROW_KEY.replace("line", "entire_row")} THEN 'key'
    WHEN carrier IS DISTINCT FROM {field(6)} OR year IS DISTINCT FROM {field(0)}
      OR month IS DISTINCT FROM {field(2)} OR arr_delay_minutes IS DISTINCT FROM {field(37)}
      OR cancelled IS DISTINCT FROM {field(41)} THEN 'cells' END AS problem
  FROM p) WHERE problem IS NOT NULL
"""

_MONTHS = range(1, 13)

MONTHLY_DELAY_FROM_TABLE_SQL = "WITH " + flights_ctes(
    "(SELECT row_key, entire_row FROM flight_cells WHERE year = '2007' AND cancelled = '0.00')", "entire_row"
) + """
, m AS (SELECT carrier, month, CAST(floor(sum(delay) / count(*) + 0.5) AS BIGINT) AS v FROM fl
        WHERE wf AND year = 2007 AND month BETWEEN 1 AND 12 AND coalesce(cancelled <> '1', true)
          AND flight_date <> '' AND carrier <> '' AND dest <> '' AND delay IS NOT NULL GROUP BY 1, 2),
r AS (SELECT carrier, month, """ + java_hash_shard("carrier") + """ AS shard, """ + " || ', ' || ".join(
    f"'({k}, ' || CASE WHEN month = {k} THEN CAST(v AS VARCHAR) ELSE '0' END || ')'" for k in _MONTHS
) + """ AS text FROM m)
SELECT shard, carrier, month,
       CAST(row_number() OVER (PARTITION BY shard ORDER BY carrier, month) AS INTEGER) AS line_no, text
FROM r
"""

CARRIER_SHARDS_SQL = "WITH " + parsed_cte() + f"""
, c AS (SELECT {field(6)} AS carrier, count(*) AS lines FROM p WHERE wf GROUP BY 1)
SELECT carrier, """ + java_hash_shard("carrier") + """ AS shard, lines FROM c WHERE carrier <> ''
"""

# Two decimals rounded half up on the double's exact decimal value.
MEAN_BY_TEXT_KEY_SQL = f"""
WITH k AS (SELECT carrier || '_' || year || '_' || month AS key, {integer('month')} AS month_no,
                  {finite('arr_delay_minutes')} AS value
           FROM flight_cells WHERE cancelled = '0.00' AND {integer('month')} BETWEEN 1 AND 12),
g AS (SELECT key, count(value) AS n, avg(value) AS mean, min(month_no) AS month_no FROM k GROUP BY key)
SELECT key, n, mean, """ + " || ', ' || ".join(
    f"'({k}, ' || CASE WHEN month_no = {k} AND n > 0 "
    f"THEN printf('%.2f', round(CAST(mean AS DECIMAL(38, 20)), 2)) ELSE '0' END || ')'"
    for k in _MONTHS
) + """ AS text FROM g
"""
