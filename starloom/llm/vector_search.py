"""Exact search for the vectors with the largest inner products.

Distances from every vector to a table of pivots, chosen far apart, are computed
once and stored with the vector.  By the triangle inequality, a query and a
candidate lie at least as far apart as their distances to any pivot differ, which
bounds their inner product from above.  Candidates are evaluated in the order of
that bound until the next bound cannot beat the scores already found, so the
result is exact.

Queries and candidates meet in blocks of bounded size.  Every query brings the
score that its best candidates in a small sample already reach, so no block
starts from nothing.  Only each block's best few leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.vectors import blocks, matrices, small_batches, usable
from starloom.session import stored

#: Inner products of whole-number vectors with smaller squares are exact in floating point.
_EXACT = 2.0**52
_PORTION = 512
#: Rows from which pivots and first scores are taken.
SAMPLE_ROWS = 1024


def far_apart(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the points, each the farthest from those chosen before it."""
    chosen, near = [0], np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < count and near.max() > 0:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return points[chosen]


def _distances(vectors: np.ndarray, pivots: np.ndarray, width: int) -> np.ndarray:
    """One row per vector, filled up with zeros to ``width`` columns."""
    far = np.zeros((len(vectors), width), np.float32)
    for i, pivot in enumerate(pivots):
        far[:, i] = np.linalg.norm(vectors - pivot, axis=1)
    return far


def _best(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, k: int, least: float):
    """Ids and scores of the ``k`` best candidates in the order of ``bounds``, and how many were evaluated.

    Candidates that cannot reach ``least`` may be left out.
    """
    order = np.argsort(-bounds, kind="stable")
    found_ids, found, evaluated = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for begin in range(0, len(order), _PORTION):
        part = order[begin : begin + _PORTION]
        part = part[bounds[part] >= (max(least, found[-1]) if len(found) == k else least)]
        if not len(part):
            break
        part = part[ids[part] != own]
        evaluated += len(part)
        found_ids = np.concatenate((found_ids, ids[part]))
        found = np.concatenate((found, (vectors[part] @ query).astype(np.int64)))
        top = np.lexsort((found_ids, -found))[:k]
        found_ids, found = found_ids[top], found[top]
    return found_ids, found, evaluated


def _best_large(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, k: int):
    """The same for vectors whose products need integers of any size; all are evaluated."""
    whole = [int(x) for x in query]
    scores = [(-sum(int(x) * y for x, y in zip(v, whole)), int(i)) for i, v in zip(ids, vectors) if i != own]
    top = sorted(scores)[:k]
    return [i for _, i in top], [-s for s, _ in top], len(scores)


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding",
    scale: int = 1024, pivots: int = 32, query_block: int = 1024, candidate_block: int = 16_384,
) -> DataFrame:
    """The ``k`` candidates with the largest integer inner product for every query.

    Each component counts as ``floor(scale * x)``.  Returns ``query_id``, ``rank``
    (from 1), ``key``, ``score`` and ``evaluated``, the number of candidates whose
    product with the query was computed; ties go to the smaller key, fewer rows come
    back if there are fewer candidates.  A query is never its own candidate.
    Vectors that are NULL, empty or hold NULL or non-finite components take no
    part; only vectors of equal length are compared.  Large components are exact,
    but slower; a result beyond 64 bits raises an error.  Rows repeated in full
    count once.
    """
    def floor(x):
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < _EXACT, F.floor(scaled).cast("double")).otherwise(scaled)

    def whole(df: DataFrame) -> DataFrame:
        found = df.select(F.col(key).cast("long").alias("id"), F.transform(vector, floor).alias("v"))
        return found.where(usable(F.col("v"))).distinct()

    base = stored(whole(candidates))
    rows = base.count()
    sample: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for r in base.orderBy(F.xxhash64("id"), "id", "v").limit(SAMPLE_ROWS).collect():
        if sum(x * x for x in r["v"]) < _EXACT:
            sample.setdefault(len(r["v"]), ([], []))[0].append(r["id"])
            sample[len(r["v"])][1].append(r["v"])
    sample = {n: (np.array(ids), np.array(v)) for n, (ids, v) in sample.items()}
    chosen = {n: far_apart(v, pivots) for n, (_, v) in sample.items()}

    def measure(asked: bool):
        def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                far, least = np.zeros((batch.num_rows, pivots), np.float32), np.full(batch.num_rows, -np.inf)
                ids = np.asarray(batch.column(0))
                for n, (at, vectors) in matrices(batch.to_struct_array(), "v", np.float64).items():
                    small = (vectors**2).sum(1) < _EXACT
                    at, vectors = at[small], vectors[small]
                    if n not in sample or not len(at):
                        continue
                    far[at] = _distances(vectors, chosen[n], pivots)
                    if asked and len(sample[n][0]) > k:
                        scores = np.where(ids[at][:, None] == sample[n][0], -np.inf, vectors @ sample[n][1].T)
                        least[at] = np.partition(scores, -k, 1)[:, -k]
                ends = pa.array(np.arange(batch.num_rows + 1) * pivots, pa.int32())
                columns = [batch.column(0), batch.column(1), pa.ListArray.from_arrays(ends, pa.array(far.ravel())), pa.array(least)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "v", "far", "least"])

        return distances

    form = "id long, v array<double>, far array<float>, least double"
    measured = stored(base.mapInArrow(measure(False), form).drop("least"))
    asked = stored(whole(queries).mapInArrow(measure(True), form))
    left = blocks(measured, candidate_block, "c", rows)
    right = blocks(asked, query_block, "q", asked.count()).withColumnRenamed("rows", "asked")
    # Every block of queries goes to every block of candidates: the stated query set against all rows.
    parts = max(1, -(-rows // candidate_block))
    met = right.withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).join(left, "c").select("rows", "asked")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held, questions in zip(batch.column(0), batch.column(1)):
                out: list[list[int]] = [[], [], [], []]

                def add(query_id: int, found, scores, evaluated: int) -> None:
                    # The count goes with the first row only, so that sums are right.
                    count = [evaluated] + [0] * (len(found) - 1) if len(found) else []
                    for column, values in zip(out, ([query_id] * len(found), found, scores, count)):
                        column.extend(map(int, values))

                held, questions = held.values, questions.values
                there, far = matrices(held, "v", np.float64), matrices(held, "far", np.float64)[pivots][1]
                asking_far = matrices(questions, "far", np.float64)[pivots][1]
                least = np.asarray(questions.field("least"))
                for n, (at, asking) in matrices(questions, "v", np.float64).items():
                    if n not in there:
                        continue
                    where, vectors = there[n]
                    ids, own = np.asarray(held.field("id"))[where], np.asarray(questions.field("id"))[at]
                    squares, own_squares = (vectors**2).sum(1), (asking**2).sum(1)
                    small = squares < _EXACT
                    plain, plain_ids, plain_far, plain_squares = vectors[small], ids[small], far[where][small], squares[small]
                    for i, query in enumerate(asking):
                        if own_squares[i] >= _EXACT:
                            add(own[i], *_best_large(query, own[i], ids, vectors, k))
                            continue
                        mine = asking_far[at[i]]
                        gap = np.abs(plain_far - mine).max(1, initial=0)
                        # Stored distances are rounded: stay below the true gap and above the true product.
                        gap = np.maximum(gap - 1e-6 * (plain_far.max(1, initial=0) + mine.max(initial=0)), 0)
                        bounds = (plain_squares + own_squares[i]) * (0.5 + 1e-12) - gap**2 / 2 + 1
                        add(own[i], *_best(query, own[i], plain_ids, plain, bounds, k, least[at[i]]))
                        if not small.all():
                            add(own[i], *_best_large(query, own[i], ids[~small], vectors[~small], k))
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], ["query_id", "id", "score", "evaluated"])

    partial = met.mapInArrow(search, "query_id long, id long, score long, evaluated long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = partial.select(
        "*", F.row_number().over(best).alias("rank"), F.sum("evaluated").over(Window.partitionBy("query_id")).alias("_all")
    ).where(F.col("rank") <= k)
    return ranked.select(
        "query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(key), "score", F.col("_all").alias("evaluated")
    )
