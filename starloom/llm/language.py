"""Identify the language of texts from character n-grams.

A sparse multinomial logistic regression on TF-IDF weights, trained online by
follow-the-regularised-leader with elastic-net penalties; a temperature fitted
on texts left out of the training turns its scores into probabilities.

Document frequencies come from every labelled text.  The classifier itself is
fitted on a bounded sample (``max_documents``, shared evenly by the labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: N-grams are hashed into this many features.
FEATURES = 1 << 14
UNKNOWN = "und"
_letters: np.ndarray | None = None


def _is_letter(codes: np.ndarray) -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return _letters[codes]


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a whole text and how often each occurs.

    Letters count in lower case; anything between them counts as one blank.
    Pairs and triples of characters are used.  Both arrays are empty if the text
    is NULL or holds no letter.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _is_letter(codes)
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0)
    codes = np.where(letter, codes, 32)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    codes = np.concatenate(([32], codes[keep], [32])).astype(np.uint64)
    pairs = codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    triples = pairs[:-1] * np.uint64(0xD6E8FEB86659FD93) + codes[2:] * np.uint64(0xA0761D6478BD642F)
    slots = np.concatenate((pairs, triples)) >> np.uint64(64 - 14)
    counts = np.bincount(slots.astype(np.int64), minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found, counts[found].astype(float)


@dataclass
class LanguageModel:
    """Weights per feature and label, inverse document frequencies and the temperature."""

    labels: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def vector(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.idf[found]
        return values / (np.linalg.norm(values) or 1.0)

    def scores(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.vector(found, counts) @ self.weights[found] + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest label and its probability; ``und`` and 0 without letters or labels."""
        found, counts = ngram_counts(text)
        if not len(found) or not self.labels:
            return UNKNOWN, 0.0
        p = _softmax(self.scores(found, counts) / self.temperature)
        best = int(p.argmax())
        return self.labels[best], float(p[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _fit_ftrl(
    model: LanguageModel, rows: list[tuple[int, np.ndarray, np.ndarray]], epochs: int,
    alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.001,
) -> None:
    """Set the model's weights from ``(label, features, counts)`` rows, one at a time."""
    k = len(model.labels)
    z, n = np.zeros((FEATURES + 1, k)), np.zeros((FEATURES + 1, k))

    def weights(at) -> np.ndarray:
        own, seen = z[at], n[at]
        shrunk = np.where(np.abs(own) > l1, own - np.sign(own) * l1, 0.0)
        return -shrunk / ((beta + np.sqrt(seen)) / alpha + l2)

    rng = np.random.default_rng(5)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            label, found, counts = rows[i]
            at = np.append(found, FEATURES)  # the last feature is the bias
            x = np.append(model.vector(found, counts), 1.0)
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            squared = gradient**2
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / alpha * w
            n[at] += squared
    everything = weights(slice(None))
    model.weights, model.bias = everything[:-1].astype(np.float32), everything[-1]


def _fit_temperature(model: LanguageModel, rows: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
    """Choose the temperature that makes the left-out labels likeliest."""
    if not rows:
        return
    scores = np.array([model.scores(found, counts) for _, found, counts in rows])
    labels = np.array([label for label, _, _ in rows])
    options = np.geomspace(0.05, 20, 120)

    def loss(t: float) -> float:
        return -np.log(np.maximum(_softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean()

    model.temperature = float(min(options, key=loss))


def train_language_model(
    labelled: DataFrame, key: str, text: str, label: str, max_documents: int = 6000, epochs: int = 3
) -> LanguageModel:
    """Learn from rows with a non-NULL ``label``; texts without letters teach nothing.

    At most about ``max_documents`` texts train the classifier, chosen by a hash
    of ``key``, an equal share for every label; every fifth of them only sets the
    temperature.
    """
    known = labelled.where(F.col(label).isNotNull()).select(
        F.col(label).cast("string").alias("label"), F.col(text).alias("text"), F.xxhash64(key).alias("h")
    )
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    labels = sorted(sizes)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for value in batch.column(0):
                found, _ = ngram_counts(value.as_py())
                total[found] += 1
                total[-1] += len(found) > 0
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["feature", "n"])

    counted = known.select("text").mapInArrow(frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    df = np.zeros(FEATURES + 1)
    for r in counted.collect():
        df[r["feature"]] = r["n"]
    idf = np.log((1 + df[-1]) / (1 + df[:-1])) + 1
    model = LanguageModel(labels, idf.astype(np.float32), np.zeros((FEATURES, len(labels)), np.float32), np.zeros(len(labels)))
    if not labels:
        return model

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [ngram_counts(value.as_py()) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2),
                pa.array([f.astype("<u2").tobytes() for f, _ in rows], pa.binary()),
                pa.array([np.minimum(c, 65535).astype("<u2").tobytes() for _, c in rows], pa.binary()),
            ], ["label", "h", "found", "counts"])

    share = max_documents / len(labels)
    rate = F.lit(0.0)
    for name, size in sizes.items():
        rate = F.when(F.col("label") == name, min(1.0, share / size)).otherwise(rate)
    chosen = known.where(F.pmod("h", F.lit(1_000_003)) < rate * 1_000_003)
    sample = chosen.select("label", "text", "h").mapInArrow(vectors, "label string, h long, found binary, counts binary")
    number = {name: i for i, name in enumerate(labels)}
    fit, left_out = [], []
    for r in sorted(sample.collect(), key=lambda r: (r["h"], r["label"])):
        row = (number[r["label"]], np.frombuffer(r["found"], "<u2").astype(int), np.frombuffer(r["counts"], "<u2").astype(float))
        if len(row[1]):
            (left_out if (r["h"] >> 20) % 5 == 0 else fit).append(row)
    _fit_ftrl(model, fit, epochs)
    _fit_temperature(model, left_out)
    return model


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct ``(lang, score)`` of a text under ``model``."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


@dataclass
class KnownLanguages:
    """How rare each feature is per learned label, and how rare a text's features may be on average.

    ``rare_labels`` have too few texts to tell what is usual in them.
    """

    labels: list[str]
    rarity: np.ndarray
    limit: float
    rare_labels: list[str]

    def surprise(self, text: str | None, label: str | None = None) -> float | None:
        """Mean rarity of a text's features in ``label``, or else in the one that fits best; None without letters.

        Three standard errors are taken off, as the mean of a short text says little.
        """
        found, counts = ngram_counts(text)
        if not len(found):
            return None
        rarity, size = self.rarity[found], counts.sum()
        mean = counts @ rarity / size
        spread = np.sqrt(counts @ (rarity - mean) ** 2 / size)
        usual = mean - 3 * spread / np.sqrt(size)
        return float(usual.min() if label is None else usual[self.labels.index(label)])


def learn_known_languages(labelled: DataFrame, text: str, label: str, least_texts: int = 20) -> KnownLanguages | None:
    """Learn from all rows with a non-NULL ``label`` which texts are in a known language; None without any.

    Four fifths are counted, one fifth sets the limit: per label three times as far
    above the median as 95% of its texts lie, and at least 2 (features seven times
    rarer than usual), so that clean texts stay and a few spoilt ones do not matter.  The most generous label decides.
    Folds go by the text's checksum, so copies stay together.  Labels with fewer
    than ``least_texts`` left-out texts set no limit.
    """
    known = labelled.where(F.col(label).isNotNull()).select(
        F.col(label).cast("string").alias("label"), F.col(text).alias("text"),
        (F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8")) % 5 == 0).alias("left_out"),
    )
    labels = sorted(r["label"] for r in known.select("label").distinct().collect())
    if not labels:
        return None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                found, counts = ngram_counts(value.as_py())
                total.setdefault(name, np.zeros(FEATURES, np.int64))[found] += counts.astype(np.int64)
        for name, own in total.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(own[seen])], ["label", "feature", "n"])

    counted = known.where("not left_out").select("label", "text").mapInArrow(count, "label string, feature long, n long")
    # At most one row per label and feature, however many texts there are.
    summed = counted.groupBy("label", "feature").agg(F.sum("n").alias("n")).toArrow()
    often = np.full((FEATURES, len(labels)), 0.5)
    number = {name: i for i, name in enumerate(labels)}
    often[np.asarray(summed["feature"]), [number[x] for x in summed["label"].to_pylist()]] += np.asarray(summed["n"])
    model = KnownLanguages(labels, -np.log(often / often.sum(0)), float("inf"), labels)
    usual = known.where("left_out").select("label", text_surprise(F.col("text"), model).alias("x")).groupBy("label").agg(
        F.count("x").alias("n"), F.percentile_approx("x", [0.5, 0.95], 10_000).alias("q")
    ).where(F.col("n") >= least_texts).collect()
    if usual:
        model.limit = max(r["q"][0] + max(2.0, 3 * (r["q"][1] - r["q"][0])) for r in usual)
        model.rare_labels = sorted(set(labels) - {r["label"] for r in usual})
    return model


def text_surprise(text: Column, model: KnownLanguages) -> Column:
    """``model.surprise`` of every text; NULL without letters."""

    @F.pandas_udf("double")
    def surprise(texts: pd.Series) -> pd.Series:
        return pd.Series([model.surprise(t) for t in texts], dtype="float64")

    return F.nanvl(surprise(text), F.lit(None).cast("double"))


def identified_language(text: Column, label: Column, model: LanguageModel, known: KnownLanguages) -> Column:
    """Struct ``(lang, surprise)``: the language under ``model`` and how unusual the text is in it.

    Where ``label`` names another learned language, the one that fits better counts for
    ``surprise``.  It is NULL without letters.
    """

    @F.pandas_udf("lang string, surprise double")
    def identify(texts: pd.Series, labels: pd.Series) -> pd.DataFrame:
        langs = [model.predict(t)[0] for t in texts]
        unusual = [known.surprise(t, lang) for t, lang in zip(texts, langs)]
        for i, (t, lang, own) in enumerate(zip(texts, langs, labels)):
            if own != lang and own in known.labels and unusual[i] is not None:
                unusual[i] = min(unusual[i], known.surprise(t, own))
        return pd.DataFrame({"lang": langs, "surprise": pd.Series(unusual, dtype="float64")})

    return identify(text, label.cast("string"))


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: a third of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.encode(key.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def language_report(documents: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out, then predict every document."""
    known = documents.where(~held_out(F.col("doc_id")))
    model = train_language_model(known, "doc_id", "text", "lang")
    found = documents.select("doc_id", language_of(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score"
    )
