"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from starloom.plans.sql import statement
from starloom.schemas import FEEDS, RAW_SCHEMAS

TABLES = (*RAW_SCHEMAS, "feed_lines")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def delivered_duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """The raw tables with the accepted delivered rows beside the present ones.

    A delivered category master replaces the present one.
    """
    con = duckdb.connect()
    con.execute(f"CREATE VIEW feed_lines AS SELECT * FROM read_parquet('{source_dir}/feed_lines.parquet')")
    for feed in FEEDS:
        delivered = f"SELECT {', '.join(feed.columns)} FROM ({statement('judged_' + feed.kind.lower())}) WHERE reason IS NULL"
        present = f"SELECT {', '.join(feed.columns)} FROM read_parquet('{source_dir}/{feed.table}.parquet')"
        if feed.kind == "PX_CAT_G1V2":
            present += f" WHERE NOT EXISTS ({delivered})"
        con.execute(f"CREATE TABLE {feed.table} AS {present} UNION ALL {delivered}")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return [tuple(r) for r in df.select(*cols).collect()], cols


def duck_rows(con, sql: str, drop=()):
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in drop]
    return [tuple(r) for r in con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()], cols


def assert_same(df, con, sql: str, drop=(), digits: int = 6):
    s_rows, s_cols = spark_rows(df, drop)
    d_rows, d_cols = duck_rows(con, sql, drop)
    assert s_cols == d_cols, (s_cols, d_cols)
    s, d = normalise(s_rows, digits), normalise(d_rows, digits)
    if s != d:
        only_s = list((s - d).elements())[:5]
        only_d = list((d - s).elements())[:5]
        raise AssertionError(
            f"{sum(s.values())} spark rows vs {sum(d.values())} reference rows\n"
            f"only in spark: {only_s}\nonly in reference: {only_d}"
        )
