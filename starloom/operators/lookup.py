"""Left-outer lookups on normalised keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateLookupKey(ValueError):
    """A lookup table holds a key more than once while uniqueness was required."""


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after proving the side has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the side is
    returned unhinted and the join stays a shuffle join (adaptive execution may
    still switch strategy from runtime sizes).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def project(df: DataFrame, names: dict[str, str | Column]) -> DataFrame:
    """Select, order and rename: output name -> input column name or expression."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in names.items()])


def lookup(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    right_key: Column,
    columns: Sequence[str],
    require_unique: bool = False,
    key_name: str = "_lookup_key",
) -> DataFrame:
    """Left-join ``columns`` of ``right`` onto ``left`` where the keys are equal.

    A NULL or unmatched key keeps the left row with NULL attributes; a key held
    k times on the right yields k rows.  With ``require_unique`` a repeated
    right key raises :class:`DuplicateLookupKey` instead.  The key expressions
    are materialised as one column so a following lookup on the same key reuses
    the shuffle partitioning.
    """
    keyed_right = right.select(right_key.alias(key_name), *[F.col(c) for c in columns])
    if require_unique:
        dup = keyed_right.where(F.col(key_name).isNotNull()).groupBy(key_name).count().where("count > 1")
        if dup.limit(1).count():
            raise DuplicateLookupKey(f"lookup key repeats in the right-hand table: {dup.first()[0]!r}")
    keyed_left = left if key_name in left.columns else left.withColumn(key_name, left_key)
    return keyed_left.join(keyed_right, key_name, "left")


def hot_keys(df: DataFrame, keys: Sequence[str], min_share: float = 0.01, sample_rows: int = 200_000, seed: int = 17) -> dict[str, list]:
    """For each key column, the values that appear to hold at least ``min_share`` of all rows.

    One pass over a sample of about ``sample_rows`` rows covers all columns, and at
    most about ``1 / min_share`` values per column come back.  The lists only tell which keys
    to spread over tasks; results never depend on them.
    """
    n = df.count()
    fraction = min(1.0, sample_rows / max(n, 1))
    sampled = df.select(*keys).sample(fraction=fraction, seed=seed) if fraction < 1.0 else df.select(*keys)
    counts = sampled.groupingSets([[F.col(k)] for k in keys], *keys).agg(F.grouping_id().alias("_set"), F.count(F.lit(1)).alias("_rows"))
    rows = counts.where(F.col("_rows") >= max(2.0, min_share * fraction * n)).collect()
    # Bit i of the grouping id, from the left, is 0 where column i is grouped on.
    everything = 2 ** len(keys) - 1
    return {
        k: [r[k] for r in rows if r["_set"] == everything - 2 ** (len(keys) - 1 - i) and r[k] is not None]
        for i, k in enumerate(keys)
    }


def salted_lookup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: Column,
    columns: Sequence[str],
    hot: Sequence,
    salts: int = 32,
) -> DataFrame:
    """:func:`lookup` whose hot and missing keys are spread over many tasks.

    Left rows with a key in ``hot`` get one of ``salts`` numbers, and the right rows of
    these keys are repeated once per number, so every pair still meets exactly once.
    Left rows without a key match nothing and are spread alike.  Right rows may be of
    any size; nothing is broadcast here.
    """
    spread = F.pmod(F.xxhash64(*left.columns), F.lit(salts)).cast("int")
    is_hot = F.col(left_key).isin(list(hot)) if hot else F.lit(False)
    salted_left = left.withColumn("_salt", F.when(F.col(left_key).isNull() | is_hot, spread).otherwise(0))
    salted_right = right.select(right_key.alias(left_key), *columns)
    if hot:
        every = F.sequence(F.lit(0), F.lit(salts - 1))
        salted_right = salted_right.withColumn("_salt", F.explode(F.when(is_hot, every).otherwise(F.array(F.lit(0)))))
    else:
        salted_right = salted_right.withColumn("_salt", F.lit(0))
    return salted_left.join(salted_right, [left_key, "_salt"], "left").drop("_salt")
