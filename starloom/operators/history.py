"""Record-history operators: newest record per key and validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tie_breakers(df: DataFrame, used: Sequence[str]) -> list[Column]:
    """Remaining columns in schema order, ascending with NULLs first.

    Appended to every ordering so that ties resolve the same way on every run,
    whatever the partitioning.
    """
    return [F.col(c).asc_nulls_first() for c in df.columns if c not in used]


def latest_per_key(df: DataFrame, keys: Sequence[str], newest: str) -> DataFrame:
    """Keep one row per key: the latest ``newest`` value (NULL loses), ties by the other columns.

    Planned as a hash shuffle on ``keys`` with a per-partition top-1
    (``WindowGroupLimit``) applied before the exchange, so each map task ships
    at most one row per key.
    """
    order = [F.col(newest).desc_nulls_last(), *tie_breakers(df, [*keys, newest])]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def close_validity(
    df: DataFrame,
    group: Column,
    start: str,
    end: str,
    first_order: Sequence[str] = (),
) -> DataFrame:
    """Derive each version's inclusive end date from the next version's start.

    Within ``group`` rows are ordered by ``start``, then ``first_order``, then
    the remaining columns (NULL first).  A version ends the day before the next
    one starts; the last stays open (NULL).  An existing ``end`` column only
    breaks ties and is then replaced in place.  Two versions starting the same day give an end before the start,
    as in the source.
    """
    used = [start, *first_order]
    order = [F.col(c).asc_nulls_first() for c in used] + tie_breakers(df, used)
    w = Window.partitionBy(group).orderBy(*order)
    next_start = F.lead(F.col(start)).over(w)
    return df.withColumn(end, F.date_sub(next_start.cast("date"), 1))


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Versions with no end date."""
    return df.where(F.col(end).isNull())
