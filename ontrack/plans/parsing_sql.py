"""DuckDB SQL fragments that parse delivered lines the way the Spark jobs do.

These state the jobs' results independently of Spark: the reference SQL of
each job starts from these common table expressions over a view named
``ontime_lines`` (and ``flight_cells``, ``landed_files``, ``load_log``).
"""

from __future__ import annotations

# A comma and the field after it (the line is matched with a comma in front):
# runs of characters other than comma and quote, or quoted segments.
FIELD_RE = r',((?:[^,"]+|"[^"]*")*)'
INTEGER_RE = r"[+-]?[0-9]+"
FINITE_RE = r"\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*"


def unquote(x: str) -> str:
    """SQL expression: field text without quotes, doubled quotes made single."""
    return (
        f"(CASE WHEN contains({x}, '\"') THEN replace(regexp_replace({x}, "
        f"'\"((?:[^\"]|\"\")*)\"', '\\1', 'g'), '\"\"', '\"') ELSE {x} END)"
    )


def field(i: int, array: str = "f") -> str:
    """SQL expression: unquoted field ``i`` (0-based)."""
    return unquote(f"{array}[{i + 1}]")


def integer(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{INTEGER_RE}') THEN TRY_CAST({x} AS INTEGER) END)"


def finite(x: str) -> str:
    value = f"TRY_CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({x}, '{FINITE_RE}') AND NOT isinf({value}) THEN {value} END)"


def parsed_cte(source: str = "ontime_lines", line: str = "line", name: str = "p", keep: str = "*") -> str:
    """CTE ``name``: the source rows plus field list ``f``, count ``nf``, ``oq`` and ``wf``."""
    text = f"coalesce({line}, '')"
    fields = f"regexp_extract_all(',' || {text}, '{FIELD_RE}', 1)"
    return (
        f"{name} AS (SELECT {keep}, {fields} AS f, "
        f"len({fields}) AS nf, "
        f"(length({text}) - length(replace({text}, '\"', ''))) % 2 = 1 AS oq, "
        f"((length({text}) - length(replace({text}, '\"', ''))) % 2 = 0 "
        f"AND len({fields}) >= 42) AS wf FROM {source})"
    )


NAMED = {
    "year_text": 0, "month_text": 2, "flight_date": 5, "carrier": 6, "tail": 9, "origin": 11,
    "dest": 17, "crs_dep": 23, "delay_text": 37, "cancelled": 41,
}


def flights_ctes(source: str = "ontime_lines", line: str = "line") -> str:
    """CTEs ``p`` (parsed) and ``fl`` (named and typed fields) over ``source``."""
    named = ", ".join(f"{field(i)} AS {n}" for n, i in NAMED.items())
    return (
        parsed_cte(source, line)
        + f", fx AS (SELECT *, {named} FROM p)"
        + f", fl AS (SELECT *, {integer('year_text')} AS year, {integer('month_text')} AS month, "
        + f"{finite('delay_text')} AS delay FROM fx)"
    )


def report_rules(year: int | None) -> str:
    """SQL predicate over ``fl``: the monthly report's validity rules."""
    cond = (
        "wf AND year IS NOT NULL AND month BETWEEN 1 AND 12 AND cancelled = '0.00' "
        "AND flight_date <> '' AND carrier <> '' AND dest <> '' AND delay IS NOT NULL"
    )
    return cond if year is None else f"{cond} AND year = {year}"


def eligible_ctes(year: int | None = 2007) -> str:
    """CTEs through ``el``: the flights the monthly report counts."""
    return flights_ctes() + f", el AS (SELECT * FROM fl WHERE {report_rules(year)})"


def java_hash_shard(x: str, shards: int = 6) -> str:
    """SQL expression: |Java String.hashCode(x)| mod shards, from the text's code points."""
    h = (
        f"list_reduce(list_transform(string_split({x}, ''), lambda c: CAST(unicode(c) AS BIGINT)), "
        "lambda acc, c: (acc * 31 + c) % 4294967296, CAST(0 AS BIGINT))"
    )
    signed = f"(CASE WHEN {h} >= 2147483648 THEN {h} - 4294967296 ELSE {h} END)"
    return f"CAST(abs({signed}) % {shards} AS INTEGER)"
