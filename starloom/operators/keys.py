"""Gap-free surrogate keys without a single-partition sort.

``row_number()`` over an un-partitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by the full key order (one
distributed sort), tagged with ``monotonically_increasing_id`` (partition index
in the upper bits, position in the partition in the lower 33 bits) and
checkpointed so the sort's sampled boundaries cannot change between reads.
One row per partition is then counted; the running total of earlier
partitions, at most one row per shuffle partition and therefore a bounded
broadcast, turns each position into a global 1..N number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir

_POSITION_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name`` (bigint) numbering rows 1..N in ``order``; ``order`` must be total.

    The result is materialised in the shared checkpoint folder, so later reads
    see one fixed numbering.
    """
    checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), _POSITION_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per non-empty partition: the window below sees at most
    # spark.sql.shuffle.partitions rows, never table rows.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_row_id") - F.shiftleft(F.col("_part"), _POSITION_BITS)
    numbered = (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + position + 1).cast("long"))
    )
    return numbered.select(name, *df.columns)


def running_sum(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows strictly before each row in ``order``.

    Same plan as :func:`number_rows`: one distributed sort, a checkpoint, a
    per-partition total, and a bounded broadcast of partition offsets; the sum
    within a partition is a window over that partition's rows only.
    """
    checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_row_id"), _POSITION_BITS)).checkpoint(eager=True)
    sums = tagged.groupBy("_part").agg(F.sum(F.col(value).cast("long")).alias("_part_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", F.coalesce(F.sum("_part_sum").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy("_row_id").rowsBetween(Window.unboundedPreceding, -1)
    local = F.coalesce(F.sum(F.col(value).cast("long")).over(within), F.lit(0))
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(name, (F.col("_offset") + local).cast("long"))
    return out.select(*df.columns, name)
