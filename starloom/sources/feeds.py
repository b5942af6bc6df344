"""Delivered CSV files, one row per text line, parsed into the raw tables' types.

A delivery is a set of comma-delimited files with a header line.  Quotes are
ordinary characters, an empty field is NULL, and a carriage return before the
line end is not part of the last field.  Every data line is judged by column
expressions (no Python per row):

* ``empty``       - nothing but a carriage return;
* ``field_count`` - more or fewer fields than the feed's columns;
* ``too_long``    - a text field over 50 characters;
* ``type``        - a field that is not the column's integer, date
  (``yyyy-mm-dd``) or timestamp (``yyyy-mm-dd`` with optional ``hh:mm:ss``).

The first reason that applies is kept; accepted lines carry typed columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.schemas import FEEDS, STRING_WIDTH, Feed
from starloom.session import stored

_INTEGER = r"^[+-]?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_BOM = "\ufeff"  # byte-order mark some files start with


def file_kind(source_file: Column) -> Column:
    """Feed kind named in a file's base name (case ignored), or NULL."""
    base = F.lower(F.element_at(F.split(source_file, "/"), -1))
    expr = None
    for feed in FEEDS:
        cond = base.contains(feed.kind.lower())
        expr = F.when(cond, F.lit(feed.kind)) if expr is None else expr.when(cond, F.lit(feed.kind))
    return expr


def line_text(line: Column) -> Column:
    """Line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def header_text(line: Column) -> Column:
    """Header line without a leading byte-order mark and trailing carriage return."""
    return F.regexp_replace(line_text(line), f"^{_BOM}", "")


def _parse(value: Column, dtype: T.DataType) -> Column:
    """Typed value of a non-NULL field, or NULL when it does not parse."""
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(value.rlike(_INTEGER), value.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.when(value.rlike(_DATE), value.try_cast("date"))
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(value.rlike(_TIMESTAMP), value.try_cast("timestamp_ntz"))
    return value


def judge_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Data lines of one feed with ``reason`` (NULL when accepted) and the typed columns.

    Input columns: ``source_file``, ``line_no``, ``line``.  Header lines
    (``line_no = 1``) are excluded.
    """
    text = line_text(F.col("line"))
    fields = F.split(text, ",", -1)
    values, long_checks, type_checks = [], [], []
    for i, field in enumerate(feed.schema.fields):
        raw = F.try_element_at(fields, F.lit(i + 1))
        value = F.when(raw != "", raw)
        typed = _parse(value, field.dataType)
        values.append(typed.alias(field.name))
        if isinstance(field.dataType, T.StringType):
            long_checks.append(F.coalesce(F.length(value) > STRING_WIDTH, F.lit(False)))
        else:
            type_checks.append(value.isNotNull() & typed.isNull())
    any_long = F.greatest(*long_checks) if len(long_checks) > 1 else long_checks[0]
    any_bad = F.greatest(*type_checks) if len(type_checks) > 1 else (type_checks[0] if type_checks else F.lit(False))
    reason = (
        F.when(text == "", "empty")
        .when(F.size(fields) != len(feed.schema.fields), "field_count")
        .when(any_long, "too_long")
        .when(any_bad, "type")
    )
    return lines.where(F.col("line_no") > 1).select("source_file", "line_no", "line", reason.alias("reason"), *values)


def judge_delivery(lines: DataFrame) -> DataFrame:
    """Data lines of all feeds, each judged once and kept in the shared checkpoint folder.

    ``feed`` is the file's kind, NULL for files of no kind.  Every line fills the struct
    column named like its feed's raw table; rejected ones have a ``reason``.
    """
    kind = file_kind(F.col("source_file"))
    unknown = lines.where(kind.isNull() & (F.col("line_no") > 1))
    parts = [unknown.select("source_file", F.lit(None).cast("string").alias("feed"), "line_no", "line", F.lit(None).cast("string").alias("reason"))]
    for feed in FEEDS:
        judged = judge_lines(feed_lines_of(lines, feed), feed)
        row = F.struct(*feed.columns).alias(feed.table)
        parts.append(judged.select("source_file", F.lit(feed.kind).alias("feed"), "line_no", "line", "reason", row))
    return stored(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts))


def feed_lines_of(lines: DataFrame, feed: Feed) -> DataFrame:
    """Lines of the files whose name marks them as ``feed``."""
    return lines.where(file_kind(F.col("source_file")) == feed.kind)


def accepted_rows(lines: DataFrame, feed: Feed) -> DataFrame:
    """Typed rows of the accepted data lines of one feed, with file and line of origin."""
    judged = judge_lines(feed_lines_of(lines, feed), feed)
    return judged.where(F.col("reason").isNull()).select("source_file", "line_no", *feed.columns)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every rejected data line of every feed with its reason."""
    frames = [
        judge_lines(feed_lines_of(lines, feed), feed)
        .where(F.col("reason").isNotNull())
        .select("source_file", "line_no", "line", "reason")
        for feed in FEEDS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
