"""Column functions on small built rows, checked against Python's calendar."""

from __future__ import annotations

import datetime as dt

import pytest

from starloom.functions.dates import int_to_date, is_impossible_date


def _py(v):
    if v is None or not (10_000_000 <= v <= 99_999_999):
        return None
    try:
        return dt.date(v // 10_000, v // 100 % 100, v % 100)
    except ValueError:
        return None


def test_int_to_date_matches_python_calendar(spark):
    values = [20240229, 20230229, 21000229, 20000229, 20230230, 20231301, 20230100, 20230131, 20230431,
              0, -20240101, 2024, 202401011, 10000101, 99991231, None, 19000228, 19000229]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = {r["v"]: (r["d"], r["bad"]) for r in df.select("v", int_to_date("v").alias("d"), is_impossible_date("v").alias("bad")).collect()}
    for v in values:
        expected = _py(v)
        assert got[v][0] == expected, v
        eight = v is not None and 10_000_000 <= v <= 99_999_999
        assert bool(got[v][1]) == (eight and expected is None), v


def test_strict_parse_raises_on_impossible_day(spark):
    df = spark.createDataFrame([(20230230,)], "v int")
    with pytest.raises(Exception):
        df.select(int_to_date("v", strict=True)).collect()
