"""Find near-duplicate vectors by cosine similarity.

Vectors are scaled to length 1 and rounded to whole numbers from -127 to 127.
Tiles of such vectors are multiplied as matrices.  The length of what rounding
took from a vector bounds the error of each product, so only pairs that may
reach the threshold are computed again in double precision.

Equal vectors are one row of the tiles.  Inside a task, links are reduced to
counts and to one component label per vector; pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.vectors import blocks, matrices, smallest_reachable, usable
from starloom.operators.graph import connected_components
from starloom.session import stored

_STRIPE = 512


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers (held in single precision, where their products are exact), scale and rounding error."""
    scale = np.abs(x).max(1) / 127
    q = np.rint(x / scale[:, None])
    return q.astype(np.float32), scale, np.linalg.norm(x - q * scale[:, None], axis=1) + 1e-7


def _links(a: np.ndarray, b: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs between two tiles of unit vectors whose cosine is at least ``least``."""
    (qa, sa, ea), (qb, sb, eb) = _quantised(a), _quantised(b)
    # |a.b - qa.qb| <= ea + eb + ea * eb; the tile's worst case screens, each pair's own bound decides.
    worst = np.float32((least - ea.max() - eb.max() - ea.max() * eb.max()) / (sa.max() * sb.max()) - 1)
    for begin in range(0, len(a), _STRIPE):
        product = qa[begin : begin + _STRIPE] @ qb.T
        i, j = np.nonzero(product >= worst)
        near = product[i, j] * sa[begin + i] * sb[j] + ea[begin + i] + eb[j] + ea[begin + i] * eb[j] >= least
        i, j = begin + i[near], j[near]
        for part in range(0, len(i), 1 << 17):
            x, y = i[part : part + (1 << 17)], j[part : part + (1 << 17)]
            true = np.einsum("ij,ij->i", a[x], b[y]) >= least
            yield x[true], y[true]


def near_duplicate_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.95, tile: int = 2048
) -> DataFrame:
    """Link all vectors whose cosine is at least ``least`` and name their components.

    Returns per row ``key``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest key reachable, its own included) and ``kept``
    (whether it is that smallest one).  Vectors that are NULL, empty, all zero or
    hold NULL or non-finite components link with nothing, nor do vectors of
    different length.  Repeated keys keep their rows.
    """
    rows = stored(vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")))
    linkable = usable(F.col("v")) & F.exists("v", lambda x: x != 0)
    distinct = stored(rows.where(linkable).groupBy("v").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")))
    count = distinct.count()
    tiles = stored(blocks(distinct, tile, "t", count))
    n = max(1, -(-count // tile))
    # Tile t meets the tiles up to half way round, so each pair of tiles meets once and all tiles are read equally often.
    ahead = F.explode(F.sequence(F.lit(0), F.lit(n // 2))).alias("d")
    mine = tiles.select("t", "rows", ahead).where((F.col("d") * 2 < n) | (F.col("t") < F.col("d")) | (F.col("d") == 0))
    mine = mine.select("t", "rows", ((F.col("t") + F.col("d")) % n).alias("u"))
    met = mine.join(tiles.select(F.col("t").alias("u"), F.col("rows").alias("others")), "u").select(
        (F.col("t") == F.col("u")).alias("same"), "rows", "others"
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, mine, others in zip(*batch.columns):
                mine, others, same = mine.values, others.values, same.as_py()
                there = matrices(others, "v", np.float64)
                out = [np.zeros(0, np.int64)] * 3
                for length, (at, a) in matrices(mine, "v", np.float64).items():
                    if length not in there:
                        continue
                    to, b = there[length]
                    # Scale by the largest component first, so that squares neither overflow nor vanish.
                    a, b = (x / np.abs(x).max(1, keepdims=True) for x in (a, b))
                    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
                    ids = np.concatenate((np.asarray(mine.field("first"))[at], np.asarray(others.field("first"))[to]))
                    copies = [np.asarray(r.field("copies"))[w] for r, w in ((mine, at), (others, to))]
                    links, pairs = np.zeros(len(ids)), []
                    for x, y in _links(a, b, least):
                        if same:
                            x, y = x[x != y], y[x != y]
                        links[: len(a)] += np.bincount(x, copies[1][y], len(a))
                        if not same:
                            links[len(a) :] += np.bincount(y, copies[0][x], len(b))
                        pairs.append((x, y + len(a)))
                    if same:  # both halves hold the same vectors
                        pairs.append((np.arange(len(a)), np.arange(len(a)) + len(a)))
                    label, linked = smallest_reachable(ids, pairs), links > 0
                    out = [np.concatenate(x) for x in zip(out, (ids[linked], label[linked], links[linked].astype(np.int64)))]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], ["first", "label", "links"])

    found = stored(met.mapInArrow(link, "first long, label long, links long"))
    near = found.groupBy("first").agg(F.sum("links").alias("links"))
    component = connected_components(found, "first", "label").withColumnRenamed("node", "first")
    groups = distinct.join(near, "first", "left").join(component, "first", "left")
    groups = groups.select("v", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "first").alias("component"))
    labelled = rows.where(linkable).join(groups, "v").select(
        "id", (F.col("copies") - 1 + F.col("links")).alias("n_links"), F.col("component").alias("component_id")
    )
    alone = rows.where(~linkable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    both = labelled.union(alone)
    return both.select(F.col("id").alias(key), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
