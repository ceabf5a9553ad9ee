"""DuckDB reference SQL of the jobs on actual flights and on the keyed table's history."""

from __future__ import annotations

from ontrack.functions.fields import FIELD_NAMES
from ontrack.plans.parsing_sql import field, finite, integer, parsed_cte

_ROW_KEY = "concat_ws('_', " + ", ".join(f"coalesce({field(i)}, '')" for i in (6, 0, 2, 5, 11)) + ")"
_FLIGHT = ", ".join(f"{field(i)} AS {name}" for name, i in
                    {"d": 5, "carrier": 6, "flight_num": 10, "origin": 11, "dest": 17, "sched_dep": 23}.items())
_LAST_FLIGHT = ("row_number() OVER (PARTITION BY d, carrier, flight_num, origin, dest, sched_dep "
                "ORDER BY landed_at DESC, file_name DESC, line_no DESC, line_id DESC) = 1")
_REAL_DATE = "regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(d AS DATE) IS NOT NULL"

FLIGHT_TABLE_HISTORY_SQL = "WITH " + parsed_cte() + f"""
, k AS (SELECT *, {_ROW_KEY} AS row_key FROM p WHERE wf)
, s AS (SELECT * FROM k QUALIFY row_number() OVER (
          PARTITION BY row_key, landed_at ORDER BY file_name DESC, line_no DESC, line_id DESC) = 1)
, c AS (SELECT * FROM s QUALIFY lag(line) OVER (PARTITION BY row_key ORDER BY landed_at) IS DISTINCT FROM line)
SELECT row_key, CAST(row_number() OVER w AS INTEGER) AS version, line AS entire_row,
       CAST(landed_at AS TIMESTAMP) AS valid_from, CAST(lead(landed_at) OVER w AS TIMESTAMP) AS valid_to
FROM c WINDOW w AS (PARTITION BY row_key ORDER BY landed_at)
"""

TWO_LEG_DELAY_SQL = "WITH " + parsed_cte() + f"""
, n AS (SELECT *, {_FLIGHT} FROM p WHERE wf)
, l AS (SELECT * FROM n QUALIFY {_LAST_FLIGHT})
, f AS (SELECT CAST(d AS DATE) AS flight_date, origin, dest, {field(24)} AS dep, {field(35)} AS arr, {finite(field(37))} AS delay
        FROM l WHERE {_REAL_DATE} AND d BETWEEN '2007-06-01' AND '2008-05-31' AND {field(41)} = '0.00')
, k AS (SELECT * FROM f WHERE delay IS NOT NULL AND regexp_full_match(dep, '[0-9]{{4}}') AND regexp_full_match(arr, '[0-9]{{4}}'))
, b AS (SELECT origin, row_number() OVER (ORDER BY count(*) DESC, origin) AS place FROM k GROUP BY origin)
, o AS (SELECT (SELECT origin FROM b WHERE place = 1) AS o, (SELECT origin FROM b WHERE place = 2) AS d)
SELECT x.flight_date, count(*) AS pairs, sum(x.delay + y.delay) AS total_delay, sum(x.delay + y.delay) / count(*) AS mean_delay
FROM k x JOIN k y ON x.flight_date = y.flight_date AND x.dest = y.origin AND x.arr < y.dep, o
WHERE x.origin = o.o AND y.dest = o.d AND x.dest NOT IN (o.o, o.d) AND x.arr > x.dep GROUP BY 1
"""

FLIGHT_ARCHIVE_SQL = "WITH " + parsed_cte() + f"""
, n AS (SELECT *, {_FLIGHT}, {integer(field(0))} AS year, {integer(field(2))} AS month FROM p WHERE wf)
, a AS (SELECT * FROM n WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND {_REAL_DATE} AND carrier <> '')
SELECT CAST(d AS DATE) AS flight_date, carrier, flight_num, origin, dest, sched_dep, year, month, {field(9)} AS tail,
       {finite(field(25))} AS dep_delay, {finite(field(36))} AS arr_delay, {finite(field(37))} AS arr_delay_minutes,
       {finite(field(48))} AS distance,
       CASE {field(41)} WHEN '1.00' THEN true WHEN '0.00' THEN false END AS cancelled,
       CASE {field(43)} WHEN '1.00' THEN true WHEN '0.00' THEN false END AS diverted, line_id,
       count(*) OVER (PARTITION BY d, carrier, flight_num, origin, dest, sched_dep) AS copies
FROM a QUALIFY {_LAST_FLIGHT}
"""

CSV_FIELD_PROFILE_SQL = "WITH " + parsed_cte() + f"""
, r AS (SELECT * FROM p WHERE wf AND {field(0)} <> 'Year')
, v AS ({" UNION ALL ".join(f"SELECT {i} AS position, '{name}' AS field, {field(i)} AS v FROM r" for i, name in enumerate(FIELD_NAMES))})
SELECT position, field, count(*) FILTER (WHERE v IS NULL) AS absent, count(*) FILTER (WHERE v = '') AS empty,
       count(*) FILTER (WHERE v <> '') AS filled, count(*) FILTER (WHERE v <> '' AND {finite('v')} IS NOT NULL) AS numeric,
       count(DISTINCT nullif(v, '')) AS distinct_values, max(length(nullif(v, ''))) AS max_length
FROM v GROUP BY 1, 2
"""

# Every version's rows and changes, then the newest three.
FLIGHT_TABLE_RETENTION_SQL = "WITH " + parsed_cte() + f"""
, k AS (SELECT *, {_ROW_KEY} AS row_key, strftime(landed_at, '%Y-%m') AS m FROM p WHERE wf)
, u AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY m, row_key
          ORDER BY landed_at DESC, file_name DESC, line_no DESC, line_id DESC) = 1)
, s AS (SELECT row_key, m, line, false AS old FROM u UNION ALL SELECT row_key, '', entire_row, true FROM flight_cells)
, c AS (SELECT *, lag(line) OVER (PARTITION BY row_key ORDER BY m) IS DISTINCT FROM line AS changed,
               row_number() OVER (PARTITION BY row_key ORDER BY m) = 1 AS added FROM s)
, v AS (SELECT m, count(*) FILTER (WHERE added) AS added, count(*) FILTER (WHERE changed AND NOT old) AS changed_rows FROM c GROUP BY m)
SELECT CAST(row_number() OVER (ORDER BY m) - 1 AS INTEGER) AS version, nullif(m, '') AS landed_month,
       CAST(sum(added) OVER (ORDER BY m) AS BIGINT) AS table_rows, changed_rows
FROM v QUALIFY row_number() OVER (ORDER BY m DESC) <= 3
"""
