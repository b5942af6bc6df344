"""Helpers for work on many vectors or sets at a time inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Cut batches to at most ``rows`` rows, so that what a worker derives from one stays small."""
    for batch in batches:
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)


def usable(vector: Column, limit: float | None = None) -> Column:
    """Whether a vector is non-NULL, not empty and holds only finite numbers (up to ``limit`` in size)."""
    top = F.lit(float("inf") if limit is None else limit)

    def fits(x: Column) -> Column:
        size = F.abs(x.cast("double"))
        return x.isNotNull() & ~F.isnan(x) & (size < top)

    return F.coalesce((F.size(vector) > 0) & F.forall(vector, fits), F.lit(False))


def blocks(rows: DataFrame, size: int, name: str, rows_known: int) -> DataFrame:
    """Deal rows into blocks of about ``size`` by a hash of all columns; one array ``rows`` per block.

    ``name`` numbers the blocks from 0.  Hashing fills blocks evenly whatever the
    ids are, as long as few rows repeat in full; ``rows_known`` is the row count.
    """
    count = max(1, -(-rows_known // size))
    number = F.pmod(F.xxhash64(*rows.columns), F.lit(count)).cast("int").alias(name)
    return rows.groupBy(number).agg(F.collect_list(F.struct(*rows.columns)).alias("rows"))


def matrices(rows: pa.StructArray, vector: str, kind: type) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """A block's vectors by their length: positions in the block and one matrix."""
    column = rows.field(vector)
    lengths = np.diff(np.asarray(column.offsets))
    flat = np.asarray(column.flatten())
    begins = np.concatenate(([0], lengths.cumsum()))
    out = {}
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        out[int(n)] = (at, flat[begins[at][:, None] + np.arange(n)].astype(kind))
    return out


def smallest_reachable(ids: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For every position, the smallest id reachable through pairs of positions."""
    label = ids.copy()
    while True:
        before = label.copy()
        for x, y in pairs:
            least = np.minimum(label[x], label[y])
            np.minimum.at(label, x, least)
            np.minimum.at(label, y, least)
        if (before == label).all():
            return label
