"""Order documents along a Hilbert curve over their metadata and cut the order into shards.

Each metadata column is quantised to a few bits by its own quantiles, so that few
values spread over the whole range as evenly as many; the Hilbert index of the resulting grid cell keeps documents that are close in all
columns close in the order.  Shards are equal runs of that order, so a filter
on any of the columns finds its rows in few files.  Only built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from starloom.operators.keys import number_rows, running_sum
from starloom.session import stored


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Position (bigint) of a grid cell on the Hilbert curve through ``2**bits`` steps per axis.

    ``cells`` are integers from 0 to ``2**bits - 1``; ``bits * len(cells)`` may
    be at most 62.  Consecutive positions differ by one step along one axis.
    """
    n = len(cells)
    if n == 0 or bits * n > 62:
        raise ValueError("use 1 to 62 index bits in total")
    x = [c.cast("bigint") for c in cells]
    # Fold over (bit, axis) from the top: undo the excess rotation of each level.
    steps = F.array(*[
        F.struct(F.lit(1 << b).cast("bigint").alias("q"), F.lit(i).alias("i"))
        for b in range(bits - 1, 0, -1) for i in range(n)
    ]) if bits > 1 else F.array().cast("array<struct<q:bigint,i:int>>")

    def turn(axes: Column, step: Column) -> Column:
        first, own = F.get(axes, F.lit(0)), F.get(axes, step["i"])
        low = step["q"] - 1
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        flip = own.bitwiseAND(step["q"]) != 0
        return F.transform(axes, lambda a, k: (
            F.when(flip, F.when(k == 0, a.bitwiseXOR(low)).otherwise(a))
            .when((k == 0) | (k == step["i"]), F.when(step["i"] == 0, a).otherwise(a.bitwiseXOR(swap)))
            .otherwise(a)
        ))

    def interleave(axes: Column) -> Column:
        # Gray code along the axes, then the parity correction of the last axis.
        gray = [F.get(axes, F.lit(0))]
        for i in range(1, n):
            gray.append(F.get(axes, F.lit(i)).bitwiseXOR(gray[-1]))
        fix = F.lit(0).cast("bigint")
        for b in range(bits - 1, 0, -1):
            fix = fix.bitwiseXOR(F.when(gray[-1].bitwiseAND(F.lit(1 << b)) != 0, F.lit((1 << b) - 1)).otherwise(F.lit(0)))
        out = F.lit(0).cast("bigint")
        for b in range(bits - 1, -1, -1):
            for g in gray:
                bit = F.shiftright(g.bitwiseXOR(fix), b).bitwiseAND(F.lit(1))
                out = F.shiftleft(out, 1).bitwiseOR(bit)
        return out

    return F.aggregate(steps, F.array(*x), turn, interleave)


def _value(df: DataFrame, name: str) -> Column:
    """A column as text or as a number that keeps its order."""
    kind = df.schema[name].dataType
    if isinstance(kind, (NumericType, StringType)):
        return F.col(name) if isinstance(kind, StringType) else F.col(name).cast("double")
    return F.unix_micros(F.col(name).cast("timestamp")).cast("double")


def _text_cuts(df: DataFrame, value: Column, steps: int) -> list[tuple[str, int]]:
    """Texts at which ``steps`` equal shares of the rows begin, each with the cell that it opens.

    Whole values are compared.  At most ``steps`` rows reach the driver.
    """
    counts = stored(df.select(value.alias("value")).where("value is not null").groupBy("value").count())
    total = counts.agg(F.sum("count")).first()[0]
    if total is None:
        return []
    # Rounded, so that values of nearly equal shares meet the curve's halves and quarters.
    cell = F.least(F.round(F.col("before") * steps / F.lit(total)), F.lit(steps - 1)).cast("int")
    begins = running_sum(counts, [F.col("value")], "count", "before").groupBy(cell.alias("cell")).agg(F.min("value").alias("value"))
    return sorted((r["value"], r["cell"]) for r in begins.collect())


def _cells(df: DataFrame, by: Sequence[str], steps: int) -> list[Column]:
    """For every column the share of rows below its value, from 0 to ``steps - 1``; 0 for NULL."""
    values = {c: _value(df, c) for c in by}
    texts = [c for c in by if isinstance(df.schema[c].dataType, StringType)]
    shares = [i / steps for i in range(1, steps)]
    numbers = [F.percentile_approx(values[c], shares, 10_000).alias(c) for c in by if c not in texts]
    found = df.select(*numbers).first() if numbers else {}
    # A text opens its own cell; a number lies in the cell after the last cut below it.
    return [
        _reached(_text_cuts(df, values[c], steps), lambda cut, v=values[c]: cut <= v) if c in texts
        else _reached([(x, i + 1) for i, x in enumerate(found[c] or ())], lambda cut, v=values[c]: cut < v)
        for c in by
    ]


def _reached(cuts: list[tuple], begun: Callable[[Column], Column]) -> Column:
    """The highest cell of those ``cuts`` whose value has ``begun``, else 0."""
    if not cuts:
        return F.lit(0)
    held = F.array(*[F.struct(F.lit(x).alias("from"), F.lit(cell).alias("cell")) for x, cell in cuts])
    below = F.filter(held, lambda cut: begun(cut["from"]))
    return F.coalesce(F.array_max(F.transform(below, lambda cut: cut["cell"])), F.lit(0))


def hilbert_shards(documents: DataFrame, by: Sequence[str], shards: int, key: str, bits: int = 6) -> DataFrame:
    """Assign every row to one of ``shards`` shards along the Hilbert order of columns ``by``.

    Adds ``curve_index``, ``shard`` (from 0) and ``slot`` (gapless from 0 in
    each shard), replacing columns of those names.  Shard row counts differ by
    at most one.  A value's cell is the share of rows with smaller values, in
    ``2**bits`` steps; NULL counts as the smallest value.  Few columns prune best,
    as each adds to the number of shards that a filter on another one needs.  Ties on the
    curve are ordered by ``key`` and then by all other columns, so reruns agree
    whatever the partitioning.  Pass a narrow table (ids and metadata): the rows
    are sorted and stored as given.
    """
    rest = [c for c in documents.columns if c not in ("curve_index", "shard", "slot")]
    cells = _cells(documents, by, 2**bits)
    indexed = documents.select(*rest, hilbert_index(cells, bits).alias("curve_index"))
    order = [F.col("curve_index"), F.col(key).asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in rest if c != key]
    numbered = number_rows(indexed, order, "_place")
    rows = numbered.count()
    place = F.col("_place") - 1
    # Row p goes to shard floor(p * shards / rows); the shard starts at ceil(shard * rows / shards).
    shard = F.floor(place * shards / F.lit(max(rows, 1))) if rows * shards < 2**52 else F.expr(f"(_place - 1) * {shards} div {rows}")
    begins = F.expr(f"(shard * {rows}L + {shards - 1}) div {shards}")
    return numbered.withColumn("shard", shard.cast("int")).withColumn("slot", place - begins).drop("_place")


def shard_report(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Put every document into a shard by language, source and text size; sizes and checksums included."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    narrow = stored(documents.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), "lang", "source",
    ))
    out = hilbert_shards(narrow, ["lang", "source", "size"], shards, key="doc_id")
    return out.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "lang", "source", "curve_index",
    )
