"""Column-cleaning operators.

Each operator returns a new DataFrame with the named columns rewritten in
place (same name, same position).  All are narrow transformations built from
JVM expressions, so a chain of them compiles into one whole-stage-codegen
projection with no shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.codes import decode
from starloom.functions.dates import int_to_date
from starloom.functions.text import is_blank


def _replace(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Rewrite columns in place, reading every expression from the input row."""
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Discard rows where any key column is NULL."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df if cond is None else df.where(cond)


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip leading and trailing spaces (spaces only) from string columns."""
    return _replace(df, {c: F.trim(F.col(c)) for c in cols})


def decode_column(df: DataFrame, col: str, mapping: Mapping[str, str], default: str) -> DataFrame:
    """Replace a code column by its label; unknown codes and NULL give ``default``."""
    return _replace(df, {col: decode(col, mapping, default)})


def standardize(df: DataFrame, col: str, synonyms: Mapping[str, str], blank: str) -> DataFrame:
    """Map known spellings to one value; NULL or blank gives ``blank``.

    Any other value passes through exactly as delivered (untrimmed, own case).
    """
    raw = F.col(col)
    fallback = F.when(raw.isNull() | is_blank(raw), F.lit(blank)).otherwise(raw)
    return _replace(df, {col: decode(raw, synonyms, fallback)})


def split_key(df: DataFrame, col: str, head_name: str, head_len: int = 5, tail_from: int = 7) -> DataFrame:
    """Split a composite key into a category id and the remainder.

    ``head_name`` receives the first ``head_len`` characters with ``-`` turned
    into ``_`` and is inserted before ``col``; ``col`` keeps the text from
    character ``tail_from`` on (empty when shorter, NULL stays NULL).
    """
    raw = F.col(col)
    head = F.translate(F.substring(raw, 1, head_len), "-", "_")
    tail = F.when(raw.isNotNull(), F.expr(f"substring(`{col}`, {tail_from})"))
    out = []
    for c in df.columns:
        if c == col:
            out += [head.alias(head_name), tail.alias(col)]
        else:
            out.append(F.col(c))
    return df.select(*out)


def fill_defaults(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a default per column (other values, negatives too, stay)."""
    return _replace(df, {c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def to_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop the time of day from timestamp columns."""
    return _replace(df, {c: F.col(c).cast("date") for c in cols})


def parse_int_dates(df: DataFrame, cols: Iterable[str], strict: bool = False) -> DataFrame:
    """``yyyymmdd`` integers to dates; see :func:`starloom.functions.dates.int_to_date`."""
    return _replace(df, {c: int_to_date(c, strict) for c in cols})


def repaired_amount(amount: Column, qty: Column, price: Column) -> Column:
    """Amount, recomputed as quantity x |price| when missing, not positive or inconsistent.

    A comparison with NULL is not a difference, so a positive amount with a
    NULL quantity or price is kept (SQL three-valued logic of ``WHEN``).
    """
    expected = qty * F.abs(price)
    bad = (amount <= 0) | (amount != expected) | amount.isNull()
    return F.when(bad, expected).otherwise(amount)


def repaired_price(amount: Column, qty: Column, price: Column) -> Column:
    """Price, recomputed as raw amount / quantity (truncated) when missing or not positive."""
    # ``div`` truncates toward zero, like integer division in the source.
    quotient = F.call_function("div", amount, F.nullif(qty, F.lit(0))).cast("int")
    return F.when(price.isNull() | (price <= 0), quotient).otherwise(price)


def repair_measures(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Repair amount and price from each other, both reading the raw row.

    Done in one projection so the repaired amount never feeds the price repair
    (100, 2, 0 gives amount 0, price 50).  Integer arithmetic; ANSI mode makes
    an overflow raise.  Quantity is never changed.
    """
    a, q, p = F.col(amount), F.col(qty), F.col(price)
    return _replace(df, {amount: repaired_amount(a, q, p), price: repaired_price(a, q, p)})


def strip_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Remove one leading ``prefix`` (matched in any case) from a string column."""
    raw = F.col(col)
    n = len(prefix)
    rest = F.expr(f"substring(`{col}`, {n + 1})")
    return _replace(df, {col: F.when(F.upper(raw).startswith(prefix.upper()), rest).otherwise(raw)})


def remove_chars(df: DataFrame, col: str, chars: str) -> DataFrame:
    """Delete every occurrence of each character in ``chars``."""
    return _replace(df, {col: F.translate(F.col(col), chars, "")})


def null_future_dates(df: DataFrame, col: str, as_of: _dt.date) -> DataFrame:
    """Blank dates after ``as_of``; ``as_of`` itself and old dates are kept."""
    return _replace(df, {col: F.when(F.col(col) <= F.lit(as_of), F.col(col))})


def prefer_source(primary: Column, fallback: Column, unknown: str) -> Column:
    """``primary`` unless it equals ``unknown`` (or is NULL); then ``fallback``; then ``unknown``."""
    return F.when(primary != F.lit(unknown), primary).otherwise(F.coalesce(fallback, F.lit(unknown)))


def stamp_load_time(df: DataFrame, at: _dt.datetime | None = None, name: str = "dwh_create_date") -> DataFrame:
    """Append the load timestamp: one driver-side literal (now by default), equal on every row."""
    at = at or _dt.datetime.now().replace(microsecond=0)
    return df.withColumn(name, F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz"))


__all__ = [
    "decode_column",
    "drop_null_keys",
    "fill_defaults",
    "null_future_dates",
    "parse_int_dates",
    "prefer_source",
    "remove_chars",
    "repair_measures",
    "split_key",
    "stamp_load_time",
    "standardize",
    "strip_prefix",
    "to_dates",
    "trim_columns",
]
