"""Mix documents of several sources along a time-varying curriculum.

A schedule states a source's weight as training runs from time 0 to 1.  Its
integral is the source's share of the budget; inverting its running integral
turns "this many words of the source came before" into the time at which a
document is due.  Sorting by that time gives the training order.

Only aggregates per source meet in one place; documents are ordered by one
distributed sort, so a source holding most of the rows is no special case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import running_sum
from starloom.session import stored

Schedule = Sequence[tuple[float, float]]

#: Weights over time as (time, weight) knots, dealt out to the sources in code-point
#: order and repeating.  They integrate to 3, 1 and 2 and add up to 6 at any time.
DEFAULT_SCHEDULES: tuple[Schedule, ...] = (
    ((0.0, 4.0), (1.0, 2.0)),
    ((0.0, 1.0), (1.0, 1.0)),
    ((0.0, 1.0), (1.0, 3.0)),
)


def _area(schedule: Schedule) -> float:
    """Integral of a piecewise-linear schedule that spans times 0 to 1 with weights >= 0."""
    area = sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))
    if schedule[0][0] != 0 or schedule[-1][0] != 1 or any(w < 0 for _, w in schedule) or area <= 0:
        raise ValueError("a schedule runs from time 0 to 1 with weights of at least 0, not all 0")
    return area


def _due(schedule: Schedule, share: Column) -> Column:
    """Time at which the running integral reaches ``share`` (0 to 1) of the whole."""
    need, total, before = share * _area(schedule), F.lit(1.0), 0.0
    segments = []
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        slope = (w1 - w0) / (t1 - t0)
        rest = F.greatest(need - before, F.lit(0.0))
        root = F.sqrt(F.greatest(F.lit(w0 * w0) + 2 * slope * rest, F.lit(0.0)))
        step = F.when(rest > 0, 2 * rest / (w0 + root)).otherwise(0.0)
        before += (t1 - t0) * (w0 + w1) / 2
        segments.append((before, F.least(t0 + step, F.lit(t1))))
    for upto, time in reversed(segments):
        total = F.when(need <= upto, time).otherwise(total)
    return total


def source_targets(
    sizes: DataFrame, source: str, schedules: Sequence[Schedule], budget: float, max_repeats: float
) -> DataFrame:
    """Words wanted from each source; ``sizes`` has one row per source with ``source_size``.

    ``budget`` (a multiple of all words) is shared by the integrals of the
    schedules.  No target exceeds ``max_repeats`` times its source; what is over
    is shared again by weight.  With sources ordered by cap per weight, the
    level that the uncapped ones reach is the highest of the levels computed at
    each source, so no iteration is needed.
    """
    everyone = Window.orderBy(F.col(source).asc_nulls_last())
    areas = F.array(*[F.lit(_area(s)) for s in schedules])
    ranked = sizes.withColumn("_rank", F.row_number().over(everyone) - 1).withColumn(
        "_start", F.coalesce(F.sum("source_size").over(everyone.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    ranked = ranked.withColumn("_weight", F.get(areas, F.col("_rank") % len(schedules))).withColumn(
        "_cap", F.col("source_size") * float(max_repeats)
    )
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), "_rank")
    capped = F.coalesce(F.sum("_cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levels = ranked.withColumn("_level", (total * float(budget) - capped) / open_weight)
    level = F.max("_level").over(Window.partitionBy())
    return levels.withColumn("target", F.least("_cap", level * F.col("_weight"))).select(
        source, "source_size", "target", "_rank", "_start"
    )


def mix_sources(
    documents: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    size: str = "size",
    schedules: Sequence[Schedule] = DEFAULT_SCHEDULES,
    budget: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 11,
) -> DataFrame:
    """Decide how much of every document the mix takes, and when.

    Returns one row per input row: ``key``, ``source``, ``size`` (words; NULL
    counts as 0), ``source_size``, ``target``, ``taken`` (words taken, repeats
    counted) and ``positions`` (training time from 0 to 1 of each copy, empty if
    none is taken).  A source is read in a fixed shuffled order, as often as its
    target asks; the last pass stops inside the document that reaches the
    target.  NULL is a source of its own.  Reruns give the same rows.
    """
    narrow = stored(documents.select(
        F.col(key).alias("_key"), F.col(source).alias("_source"), F.coalesce(size, F.lit(0)).cast("long").alias("_size")
    ))
    sizes = narrow.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    targets = source_targets(sizes, "_source", schedules, budget, max_repeats)
    order = [F.col("_source").asc_nulls_last(), F.xxhash64("_key", F.lit(seed)), F.col("_key").asc_nulls_first(), "_size"]
    placed = running_sum(narrow, order, "_size", "_before")
    joined = placed.join(targets.withColumnRenamed("_source", "_s"), F.col("_source").eqNullSafe(F.col("_s")))
    words, whole = F.floor("target"), F.col("source_size")
    passes = F.when(whole > 0, F.floor(words / whole)).otherwise(0)
    before = F.col("_before") - F.col("_start")
    last = F.greatest(F.least(words - passes * whole - before, F.col("_size")), F.lit(0))
    copies = passes + F.when(last > 0, 1).otherwise(0)
    ready = joined.select(
        F.col("_key").alias(key), F.col("_source").alias(source), F.col("_size").alias(size),
        "source_size", "target", (passes * F.col("_size") + last).cast("long").alias("taken"),
        F.when(F.col("_size") > 0, copies).otherwise(0).alias("_copies"), before.alias("_offset"),
        (F.col("_rank") % len(schedules)).alias("_schedule"),
    )

    def due(copy: Column) -> Column:
        share = (copy * F.col("source_size") + F.col("_offset")) / F.col("target")
        time = F.lit(None).cast("double")
        for i, schedule in enumerate(schedules):
            time = F.when(F.col("_schedule") == i, _due(schedule, share)).otherwise(time)
        return time

    numbers = F.when(F.col("_copies") > 0, F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1))
    positions = F.coalesce(F.transform(numbers, due), F.array().cast("array<double>"))
    return ready.withColumn("positions", positions).drop("_copies", "_offset", "_schedule")


def training_order(mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per copy that the mix takes, range-sorted by training time (``position``)."""
    rest = [c for c in mixed.columns if c != "positions"]
    return mixed.select(*rest, F.explode("positions").alias("position")).orderBy("position", key)


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixture_report(documents: DataFrame) -> DataFrame:
    """Mix all documents by words, in the order of their first use; documents not taken come last."""
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(sized).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "positions")
