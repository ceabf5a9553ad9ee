"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["ontime_lines", "landed_files", "load_log", "flight_cells"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 4) if math.isfinite(v) else str(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str) -> None:
    cols, expected = duck_rows(data_dir, sql)
    got_df = spark_df.select(*cols)
    got = [tuple(r) for r in got_df.collect()]
    assert len(got) == len(expected), f"{len(got)} rows from Spark, {len(expected)} expected"

    def key(row):
        return tuple(("n", None) if v is None else _norm(v) for v in row)

    for g, e in zip(sorted(got, key=key), sorted(expected, key=key)):
        assert all(_close(a, b) for a, b in zip(g, e)), f"{g} != {e}"
