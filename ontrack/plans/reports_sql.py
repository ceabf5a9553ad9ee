"""DuckDB reference SQL of the flight-level delay reports (year 2007)."""

from __future__ import annotations

from ontrack.plans.parsing_sql import eligible_ctes, field, finite, flights_ctes, java_hash_shard

_EL = "WITH " + eligible_ctes(2007)

MONTHLY_MEAN_SQL = _EL + """
SELECT carrier, month, sum(delay) AS total, count(*) AS n, sum(delay) / count(*) AS mean,
       CAST(ceil(sum(delay) / count(*)) AS INTEGER) AS ceil_mean
FROM el GROUP BY carrier, month
"""

MONTHLY_DELAY_WIDE_SQL = _EL + """
, m AS (SELECT carrier, month, count(*) AS n, CAST(ceil(avg(delay)) AS INTEGER) AS c FROM el GROUP BY 1, 2)
SELECT carrier, """ + ", ".join(
    f"CAST(coalesce(max(CASE WHEN month = {k} THEN c END), 0) AS INTEGER) AS m{k}" for k in range(1, 13)
) + """, CAST(sum(n) AS BIGINT) AS flights
FROM m GROUP BY carrier
"""

MONTHLY_DELAY_ALL_YEARS_SQL = "WITH " + eligible_ctes(None) + """
SELECT carrier, year, month, sum(delay) AS total, count(*) AS n, sum(delay) / count(*) AS mean
FROM el GROUP BY carrier, year, month
"""

MONTHLY_DELAY_BY_ORIGIN_SQL = _EL + """
SELECT origin, month, count(*) AS n, avg(delay) AS mean, CAST(ceil(avg(delay)) AS INTEGER) AS ceil_mean
FROM el GROUP BY origin, month
"""

DAILY_CARRIER_DELAY_SQL = _EL + """
SELECT carrier, flight_date, count(*) AS n, avg(delay) AS mean,
       CAST(count(*) FILTER (WHERE delay >= 15) AS BIGINT) AS late15
FROM el GROUP BY carrier, flight_date
"""

YEAR_OVER_YEAR_DELAY_SQL = "WITH " + eligible_ctes(None) + """
SELECT carrier, month,
       count(*) FILTER (WHERE year = 2007) AS n_this,
       count(*) FILTER (WHERE year = 2006) AS n_prev,
       avg(delay) FILTER (WHERE year = 2007) AS mean_this,
       avg(delay) FILTER (WHERE year = 2006) AS mean_prev,
       avg(delay) FILTER (WHERE year = 2007) - avg(delay) FILTER (WHERE year = 2006) AS change
FROM el WHERE year IN (2006, 2007) GROUP BY carrier, month
"""

CANCELLATION_RATE_MONTHLY_SQL = "WITH " + flights_ctes() + """
SELECT carrier, month, count(*) AS flights,
       count(*) FILTER (WHERE cancelled = '1.00') AS cancelled,
       count(*) FILTER (WHERE cancelled IS NULL OR cancelled NOT IN ('0.00', '1.00')) AS unknown,
       (count(*) FILTER (WHERE cancelled = '1.00')) / count(*) AS rate
FROM fl WHERE wf AND year = 2007 AND month BETWEEN 1 AND 12 AND carrier <> ''
GROUP BY carrier, month
"""

ON_TIME_RATE_MONTHLY_SQL = _EL + """
SELECT carrier, month, count(*) AS n, count(*) FILTER (WHERE delay < 15) AS on_time,
       (count(*) FILTER (WHERE delay < 15)) / count(*) AS rate
FROM el GROUP BY carrier, month
"""

DELAY_GROUP_HISTOGRAM_SQL = _EL + """
SELECT carrier, CAST(least(floor(delay / 15), 12) AS INTEGER) AS grp, count(*) AS flights
FROM el GROUP BY 1, 2
"""

_CAUSES = {"carrier_min": 50, "weather_min": 51, "nas_min": 52, "security_min": 53, "late_aircraft_min": 54}

DELAY_CAUSE_BREAKDOWN_SQL = _EL + ", c AS (SELECT carrier, month, " + ", ".join(
    f"{finite(field(i))} AS {n}" for n, i in _CAUSES.items()
) + """ FROM el)
SELECT carrier, month, """ + ", ".join(f"coalesce(sum({n}), 0.0) AS {n}" for n in _CAUSES) + """,
       count(*) FILTER (WHERE """ + " OR ".join(f"{n} IS NOT NULL" for n in _CAUSES) + """) AS attributed
FROM c GROUP BY carrier, month
"""

TAIL_DAILY_ROTATIONS_SQL = "WITH " + flights_ctes() + """
SELECT carrier, tail, flight_date, count(DISTINCT line) AS flights, min(crs_dep) AS first_dep,
       max(crs_dep) AS last_dep
FROM fl WHERE wf AND year = 2007 AND cancelled = '0.00' AND flight_date <> '' AND carrier <> '' AND tail <> ''
GROUP BY carrier, tail, flight_date
"""

ROUTE_MONTHLY_DELAY_SQL = _EL + """
SELECT origin, dest, month, count(*) AS n, avg(delay) AS mean, count(*) FILTER (WHERE delay >= 15) AS late15
FROM el GROUP BY origin, dest, month
"""

CARRIER_MONTH_RANK_SQL = _EL + """
, m AS (SELECT month, carrier, count(*) AS n, sum(delay) / count(*) AS mean FROM el GROUP BY month, carrier)
SELECT month, carrier, n, mean, CAST(rank() OVER (PARTITION BY month ORDER BY mean) AS INTEGER) AS rank FROM m
"""

ORIGIN_DELAY_OUTLIER_DAYS_SQL = _EL + """
, d AS (SELECT origin, flight_date, count(*) AS n, avg(delay) AS day_mean FROM el GROUP BY 1, 2),
s AS (SELECT *, avg(day_mean) OVER (PARTITION BY origin) AS origin_mean,
             stddev_pop(day_mean) OVER (PARTITION BY origin) AS origin_sd FROM d)
SELECT origin, flight_date, n, day_mean, origin_mean, origin_sd FROM s
WHERE origin_sd > 0 AND day_mean > origin_mean + 3 * origin_sd
"""

DEPARTURE_HOUR_DELAY_SQL = _EL + """
, h AS (SELECT CASE WHEN CAST(substr(crs_dep, 1, 2) AS INTEGER) = 24 THEN 0
                    ELSE CAST(substr(crs_dep, 1, 2) AS INTEGER) END AS hour, delay
        FROM el WHERE regexp_full_match(crs_dep, '[0-9]{4}'))
SELECT hour, count(*) AS n, avg(delay) AS mean, (count(*) FILTER (WHERE delay >= 15)) / count(*) AS late_share
FROM h GROUP BY hour
"""

ELIGIBLE_FLIGHTS_SQL = _EL + """
SELECT line_id, carrier, month, delay FROM el
"""

TYPED_FLIGHTS_SQL = "WITH " + flights_ctes() + """
SELECT line_id, year, month, flight_date, carrier, origin, dest, cancelled, delay FROM fl
WHERE wf AND year IS NOT NULL AND month IS NOT NULL AND (delay IS NOT NULL OR coalesce(delay_text, '') = '')
"""

LOSSY_KEY_IMPACT_SQL = "WITH " + flights_ctes() + """
, csv AS (SELECT carrier, month, count(*) AS csv_n, avg(delay) AS csv_mean FROM fl
          WHERE wf AND year = 2007 AND month BETWEEN 1 AND 12 AND cancelled = '0.00' AND flight_date <> ''
            AND carrier <> '' AND dest <> '' AND delay IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, concat_ws('_', coalesce(carrier, ''), coalesce(year_text, ''), coalesce(month_text, ''),
                          coalesce(flight_date, ''), coalesce(origin, '')) AS row_key
      FROM fl WHERE wf AND coalesce(line, '') <> ''),
w AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY row_key
      ORDER BY landed_at DESC, file_name DESC, line_no DESC, line_id DESC) = 1),
tab AS (SELECT carrier, month, count(*) AS table_n, avg(delay) AS table_mean FROM w
        WHERE year = 2007 AND year_text = '2007' AND month BETWEEN 1 AND 12 AND cancelled = '0.00'
          AND flight_date <> '' AND carrier <> '' AND dest <> '' AND delay IS NOT NULL GROUP BY 1, 2)
SELECT csv.carrier, csv.month, csv_n, CAST(coalesce(table_n, 0) AS BIGINT) AS table_n, csv_mean, table_mean
FROM csv LEFT JOIN tab ON csv.carrier = tab.carrier AND csv.month = tab.month
"""

CARRIER_DELAY_TREND_SQL = _EL + """
, m AS (SELECT carrier, month, count(*) AS n, sum(delay) AS total, sum(delay) / count(*) AS mean FROM el GROUP BY 1, 2)
SELECT carrier, month, n, mean,
       sum(total) OVER w / sum(n) OVER w AS trailing_mean
FROM m WINDOW w AS (PARTITION BY carrier ORDER BY month RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

CANCELLATION_PEAK_DAYS_SQL = "WITH " + flights_ctes() + """
, d AS (SELECT carrier, flight_date, count(*) AS cancelled FROM fl
        WHERE wf AND year = 2007 AND month BETWEEN 1 AND 12 AND carrier <> '' AND flight_date <> ''
          AND cancelled = '1.00' GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY carrier ORDER BY cancelled DESC) AS INTEGER) AS rank FROM d)
SELECT carrier, flight_date, cancelled, rank FROM r WHERE rank <= 3
"""

_MONTHS = range(1, 13)
_MONTHLY_CEIL = _EL + """
, m AS (SELECT carrier, month, CAST(ceil(avg(delay)) AS INTEGER) AS c FROM el GROUP BY 1, 2),
w AS (SELECT carrier, """ + ", ".join(f"coalesce(max(CASE WHEN month = {k} THEN c END), 0) AS v{k}" for k in _MONTHS) + """
      FROM m GROUP BY carrier)
"""

CARRIER_YEAR_VECTOR_SQL = _MONTHLY_CEIL + """
SELECT carrier, [""" + ", ".join(f"v{k}" for k in _MONTHS) + """] AS vector,
       '[' || concat_ws(', ', """ + ", ".join(f"v{k}" for k in _MONTHS) + """) || ']' AS text
FROM w
"""

MONTHLY_DELAY_FROM_CSV_SQL = _MONTHLY_CEIL + """
, r AS (SELECT m.carrier, m.month, """ + java_hash_shard("m.carrier") + """ AS shard,
               '[' || concat_ws(', ', """ + ", ".join(f"CASE WHEN {k} <= m.month THEN w.v{k} ELSE 0 END" for k in _MONTHS) + """) || ']' AS text
        FROM m JOIN w ON m.carrier = w.carrier)
SELECT shard, carrier, month,
       CAST(row_number() OVER (PARTITION BY shard ORDER BY carrier DESC, month) AS INTEGER) AS line_no, text
FROM r
"""

SHARD_BALANCE_SQL = _EL + """
, m AS (SELECT carrier, month, count(*) AS n FROM el GROUP BY 1, 2)
SELECT """ + java_hash_shard("carrier") + """ AS shard, count(DISTINCT carrier) AS carriers,
       count(*) AS report_lines, CAST(sum(n) AS BIGINT) AS flights
FROM m GROUP BY 1
"""

HOPS_FROM_HUB_SQL = _EL + """
, e AS (SELECT DISTINCT origin AS src, dest AS dst FROM el),
hub AS (SELECT origin FROM el GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1),
n AS (SELECT count(*) AS nodes FROM (SELECT src FROM e UNION SELECT dst FROM e)),
bfs AS (
  WITH RECURSIVE walk(airport, hops) AS (
    SELECT origin, 0 FROM hub
    UNION
    SELECT e.dst, walk.hops + 1 FROM walk JOIN e ON e.src = walk.airport, n WHERE walk.hops < n.nodes)
  SELECT airport, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY airport)
SELECT airport, hops FROM bfs
"""

AIRPORT_COMPONENTS_SQL = _EL + """
, e AS (SELECT origin AS src, dest AS dst FROM el UNION SELECT dest, origin FROM el),
reach AS (
  WITH RECURSIVE walk(airport, label) AS (
    SELECT src, src FROM e
    UNION
    SELECT e.dst, walk.label FROM walk JOIN e ON e.src = walk.airport)
  SELECT airport, min(label) AS component FROM walk GROUP BY airport)
SELECT airport, component, count(*) OVER (PARTITION BY component) AS size FROM reach
"""
