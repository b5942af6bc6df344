"""Accept or reject web pages by their URL.

Rules on host and path decide where they apply.  For all other URLs two
character models, one of accepted and one of rejected URLs, are compared: each
predicts a character from up to four characters before it, falling back
smoothly to shorter contexts it has seen more often.  A URL is accepted if its
log-likelihood ratio per character reaches a threshold calibrated on URLs that
the models were not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.vectors import blocks
from starloom.session import stored

#: Longest context in bytes.
ORDER = 4
#: Weight of the shorter context's prediction, in observations.
SMOOTHING = 2.0
#: Bits for a byte or the start of a URL, and URLs scored at a time.
_BITS = 9
_BLOCK = 4096


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII lower case; else empty."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct ``(rule, verdict)`` of the longest rule that fits, or NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(urls: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every URL: its URL, and the byte with the ``ORDER`` bytes before it as one number.

    Every byte takes ``_BITS`` bits, the last one the lowest; 0 stands for what lies before the URL.
    """
    raw = [(u or "").encode("utf-8", "replace") for u in urls]
    lengths = np.array([len(r) for r in raw], np.int64)
    start = np.zeros(ORDER, np.int64)
    joined = np.concatenate([start, *(x for r in raw for x in (np.frombuffer(r, np.uint8) + np.int64(1), start))])
    owner = np.repeat(np.arange(len(raw)), lengths)
    at = np.arange(len(owner)) + (owner + 1) * ORDER
    gram = np.zeros(len(owner), np.int64)
    for n in range(ORDER + 1):
        gram |= joined[at - n] << (n * _BITS)
    return owner, gram


def _counts(known: DataFrame) -> DataFrame:
    """How often each gram occurs in rejected (``n0``) and in accepted (``n1``) URLs, from ``url`` and ``side``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, gram = _grams(batch.column(0).to_pylist())
            found, at = np.unique(gram, return_inverse=True)
            accepted = np.bincount(at, np.asarray(batch.column(1))[owner], len(found)).astype(np.int64)
            both = np.bincount(at, minlength=len(found))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (found, both - accepted, accepted)], ["gram", "n0", "n1"])

    return known.select("url", "side").mapInArrow(count, "gram long, n0 long, n1 long")


def _gram_ratios(counts: DataFrame) -> DataFrame:
    """Log-likelihood ratio of accepted to rejected for the last byte of every gram in ``counts``."""
    shorter = None
    for n in range(ORDER + 1):
        own = F.col("gram").bitwiseAND(F.lit((1 << (n + 1) * _BITS) - 1)).alias("own")
        level = counts.groupBy(own).agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
        # A context has one row for each byte that follows it, so at most 256.
        context = Window.partitionBy(F.shiftright("own", _BITS))
        level = level.select("*", F.sum("n0").over(context).alias("all0"), F.sum("n1").over(context).alias("all1"))
        if shorter is None:
            level = level.select("*", F.lit(1 / 256).alias("q0"), F.lit(1 / 256).alias("q1"))
        else:
            level = level.withColumn("less", F.col("own").bitwiseAND(F.lit((1 << n * _BITS) - 1))).join(shorter, "less")
        p = [(F.col(f"n{side}") + SMOOTHING * F.col(f"q{side}")) / (F.col(f"all{side}") + SMOOTHING) for side in (0, 1)]
        shorter = level.select(F.col("own").alias("less"), p[0].alias("q0"), p[1].alias("q1"))
    return shorter.select(F.col("less").alias("gram"), (F.log("q1") - F.log("q0")).alias("ratio"))


def url_ratios(urls: DataFrame, known: DataFrame) -> DataFrame:
    """``url`` and ``ratio``, the log-likelihood ratio of accepted to rejected per byte, for every distinct URL.

    The models learn from all rows of ``known``: ``url`` and ``side`` (1 accepted,
    0 rejected).  Their counts stay a table that grows with the URLs; a task holds
    a block of URLs and the grams that occur in it.
    """
    distinct = stored(urls.select("url").where("url is not null").distinct())
    held = stored(blocks(distinct, _BLOCK, "block", distinct.count()))

    def occurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch.column(0), batch.column(1)):
                found = np.unique(_grams(rows.values.field("url").to_pylist())[1])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), block.as_py()), pa.int32()), pa.array(found)], ["block", "gram"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, grams in zip(batch.column(0), batch.column(1)):
                texts, known_grams = rows.values.field("url"), np.asarray(grams.values.field("gram"))
                order = np.argsort(known_grams)
                owner, gram = _grams(texts.to_pylist())
                ratio = np.asarray(grams.values.field("ratio"))[order][np.searchsorted(known_grams[order], gram)]
                total = np.bincount(owner, ratio, len(texts)) / np.maximum(np.bincount(owner, minlength=len(texts)), 1)
                yield pa.RecordBatch.from_arrays([texts.cast(pa.string()), pa.array(total)], ["url", "ratio"])

    needed = stored(held.select("block", "rows").mapInArrow(occurring, "block int, gram long"))
    # Grams that only occur in URLs to judge count 0 times.
    counts = stored(_counts(known).union(needed.select("gram", F.lit(0).cast("long"), F.lit(0).cast("long"))).groupBy("gram").agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1")
    ))
    weights = needed.join(_gram_ratios(counts), "gram").groupBy("block").agg(F.collect_list(F.struct("gram", "ratio")).alias("grams"))
    # A block of nothing but an empty URL has no grams.
    none = F.array().cast("array<struct<gram:bigint,ratio:double>>")
    met = held.join(weights, "block", "left").select("rows", F.coalesce("grams", none).alias("grams"))
    return met.mapInArrow(score, "url string, ratio double")


def _threshold(known: DataFrame, bins: int = 100) -> float:
    """Threshold with the fewest mistakes when both kinds weigh the same, from a histogram of ``ratio``.

    Without examples of both kinds it is 0.
    """
    step = F.round(F.greatest(F.least("ratio", F.lit(5.0)), F.lit(-5.0)) * bins).cast("int")
    rows = known.groupBy(step.alias("bin"), "side").count().collect()
    size = [sum(r["count"] for r in rows if r["side"] == s) for s in (0, 1)]
    if not all(size):
        return 0.0
    found = np.zeros((2, 10 * bins + 2))
    for r in rows:
        found[r["side"], r["bin"] + 5 * bins] = r["count"] / size[r["side"]]
    below = np.concatenate((np.zeros((2, 1)), found.cumsum(1)), 1)
    mistakes = below[1] + 1 - below[0]
    best = np.flatnonzero(mistakes <= mistakes.min() + 1e-12)
    return (best[len(best) // 2] - 5 * bins - 0.5) / bins


def judge_urls(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: ``host``, ``path``, the ``rule`` that decides or NULL, ``verdict`` and ``ratio``.

    The rules' own verdicts teach the models.  A NULL or empty URL gives no
    evidence either way (ratio 0) and is allowed unless the threshold is positive.
    """
    parts = pages.select(F.col(key), F.col(url).alias("_url"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    ruled = parts.withColumn("_rule", rule_for(F.col("host"), F.col("path"), rules))
    # Four fifths of the URLs with a rule are counted, one fifth sets the threshold.  Folds go
    # by the URL's checksum, so copies of a URL stay together.
    known = ruled.where("_rule is not null and _url is not null").select(
        F.col("_url").alias("url"), (F.col("_rule.verdict") == "allow").cast("int").alias("side"),
        (F.crc32(F.encode("_url", "UTF-8")) % 5 == 0).alias("left_out"),
    )
    ratios = stored(url_ratios(ruled.select(F.col("_url").alias("url")), known.where("not left_out")))
    threshold = _threshold(known.where("left_out").join(ratios, "url"))
    judged = ruled.join(ratios.withColumnRenamed("url", "_url"), "_url", "left").withColumn("ratio", F.coalesce("ratio", F.lit(0.0)))
    own = F.when(F.col("ratio") >= threshold, "allow").otherwise("block")
    return judged.select(
        key, "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce(F.col("_rule.verdict"), own).alias("verdict"), "ratio"
    )
