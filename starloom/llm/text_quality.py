"""Score the quality of texts with a small convolutional network on their bytes.

A text is covered by overlapping chunks.  Learned filters slide over the bytes of each
chunk, and the strongest response of every filter is kept.  The means of these responses
over all chunks give one probability.  Inputs are single bytes, so a filter is a table
of one weight per place and byte value, and a response is a sum of table rows.

Whole texts are scored.  The network is trained on a bounded sample of labelled texts
(``max_documents``), each seen through at most ``max_chunks`` chunks spread over it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.vectors import small_batches

CHUNK, OVERLAP = 512, 32
FILTERS, WIDTH = 16, 6
#: Chunks filtered at a time; their responses fit the processor's cache.
_TOGETHER = 32


def text_chunks(data: np.ndarray) -> np.ndarray:
    """Overlapping chunks that cover all bytes, one per row; the last is filled up with zeros."""
    step = CHUNK - OVERLAP
    count = max(1, -(-(len(data) - OVERLAP) // step))
    padded = np.zeros((count - 1) * step + CHUNK, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]


@dataclass
class QualityModel:
    """Filters (place, byte value, filter), the weight of each filter's mean response, and the bias."""

    filters: np.ndarray
    weights: np.ndarray
    bias: float

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Response of every filter at every place of a few chunks."""
        places = CHUNK - WIDTH + 1
        total = np.take(self.filters[0], chunks[:, :places], axis=0)
        for i in range(1, WIDTH):
            total += np.take(self.filters[i], chunks[:, i : i + places], axis=0)
        return total

    def scorer(self) -> Callable[[list[np.ndarray]], np.ndarray]:
        """Function that gives texts, as bytes, their probability of good quality.

        Two neighbouring places of the filters are looked up at once.
        """
        pairs = [(self.filters[i][:, None] + self.filters[i + 1][None]).reshape(-1, FILTERS) for i in range(0, WIDTH, 2)]
        places = CHUNK - WIDTH + 1

        def strongest(chunks: np.ndarray) -> np.ndarray:
            both = chunks[:, :-1].astype(np.intp) * 256 + chunks[:, 1:]
            total = np.take(pairs[0], both[:, :places], axis=0)
            for i, table in enumerate(pairs[1:], 1):
                total += np.take(table, both[:, 2 * i : 2 * i + places], axis=0)
            while total.shape[1] > 1:  # much faster than one maximum over the places
                half = (total.shape[1] + 1) // 2
                total = np.maximum(total[:, :half], total[:, -half:])
            return np.maximum(total[:, 0], 0)

        def scores(texts: list[np.ndarray]) -> np.ndarray:
            chunks = [text_chunks(t) for t in texts]
            counts = np.array([len(c) for c in chunks])
            every = np.concatenate(chunks)
            found = np.concatenate([strongest(every[i : i + _TOGETHER]) for i in range(0, len(every), _TOGETHER)])
            means = np.add.reduceat(found, np.cumsum(counts) - counts) / counts[:, None]
            return _probability(means @ self.weights + self.bias)

        return scores


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_quality_model(
    chunks: list[np.ndarray], labels: np.ndarray, importance: np.ndarray, visits: int = 16_000, rate: float = 0.05, decay: float = 1e-3
) -> QualityModel:
    """Train on texts given as chunks, labelled 0 or 1, by stochastic gradients.

    Texts are visited about ``visits`` times altogether, and each at most 60 times.

    Only the strongest place of a filter in a chunk passes its gradient on.  Zero
    bytes fill chunks up, so they keep zero weights.  With one label only, the score
    of every text is the smoothed share of label 1.
    """
    rng = np.random.default_rng(11)
    good = float((importance * labels).sum())
    prior = np.log((good + 1) / (importance.sum() - good + 1))
    model = QualityModel(np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(FILTERS), prior)
    if len(set(labels.tolist())) < 2:
        return model
    model.filters = rng.normal(0, 0.1, model.filters.shape).astype(np.float32)
    model.filters[:, 0] = 0
    model.weights = rng.choice([-0.3, 0.3], FILTERS)
    seen = [np.full(model.filters.shape, 1e-6, np.float32), np.full(FILTERS, 1e-6), np.full(1, 1e-6)]
    column = np.arange(FILTERS)

    def step(i: int, gradient: np.ndarray) -> np.ndarray:
        seen[i] += gradient**2
        return rate * gradient / np.sqrt(seen[i])

    for _ in range(min(60, -(-visits // len(chunks)))):
        order = rng.permutation(len(chunks))
        for begin in range(0, len(order), _TOGETHER):
            gradient = [np.zeros_like(model.filters), decay * model.weights, np.zeros(1)]
            batch = order[begin : begin + _TOGETHER]
            for text in batch:
                own = chunks[text]
                responses = np.concatenate([model.responses(own[i : i + _TOGETHER]) for i in range(0, len(own), _TOGETHER)])
                places = responses.argmax(1)
                top = np.take_along_axis(responses, places[:, None], 1)[:, 0]
                means = np.maximum(top, 0).mean(0)
                error = importance[text] * (_probability(means @ model.weights + model.bias) - labels[text]) / len(batch)
                gradient[1] += error * means
                gradient[2] += error
                passed = np.where(top > 0, error * model.weights / len(own), 0)
                for i in range(WIDTH):
                    np.add.at(gradient[0][i], (np.take_along_axis(own, places + i, 1), column), passed)
            gradient[0][:, 0] = 0
            model.filters -= step(0, gradient[0])
            model.weights -= step(1, gradient[1])
            model.bias -= float(step(2, gradient[2])[0])
    return model


def _as_bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)


def train_quality_model(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    max_documents: int = 3000, max_chunks: int = 16,
) -> QualityModel:
    """Learn from the documents that ``labels`` marks 1 (good) or 0 by their key.

    Each label gives at most half of ``max_documents``, chosen by a hash of the key, and
    counts as much as all its rows.  Other labels and NULL keys teach nothing.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("key is not null and label in (0, 1)")
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = [F.xxhash64("key"), F.col("key")]
    chosen = known.where("label = 0").orderBy(*order).limit(max_documents // 2)
    chosen = chosen.unionByName(known.where("label = 1").orderBy(*order).limit(max_documents // 2))
    texts = documents.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text")).join(F.broadcast(chosen), "key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            parts = []
            for value in batch.column(2):
                own = text_chunks(_as_bytes(value))
                parts.append(own[np.unique(np.linspace(0, len(own) - 1, max_chunks).astype(int))].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(parts, pa.binary())], ["h", "label", "chunks"])

    seen = texts.select(F.xxhash64("key").alias("h"), "label", "text").mapInArrow(cut, "h long, label int, chunks binary")
    rows = seen.orderBy("h", "label", "chunks").limit(max_documents).collect()
    marks = np.array([r["label"] for r in rows], int)
    shares = {m: totals[m] / max(1, (marks == m).sum()) for m in totals}
    importance = np.array([shares[m] for m in marks.tolist()], float)
    return fit_quality_model(
        [np.frombuffer(r["chunks"], np.uint8).reshape(-1, CHUNK) for r in rows], marks, importance / (importance.mean() if len(rows) else 1)
    )


def quality_of(text: Column, model: QualityModel) -> Column:
    """Probability, from 0 to 1, that a whole text is of good quality; NULL counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = model.scorer()
        for texts in batches:
            parts = [scores([_as_bytes(t) for t in texts[at : at + 50]]) for at in range(0, len(texts), 50)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return score(text.cast("binary"))


def quality_report(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score of every document, learned from four fifths of the labelled ones; the rest is held out."""

    def held_out(key: str) -> Column:
        return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))

    model = train_quality_model(documents, labels.where(~held_out("doc_id")))
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), quality_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
