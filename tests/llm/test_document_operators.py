"""Text quality, phrase mining and fill-in-the-middle examples against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import collocations, fill_middle, text_quality


def _phrases(rows, longest, least, top, covered):
    """The same ranking by counting every phrase of every text in memory."""
    counts, words = defaultdict(Counter), Counter()
    low = {i: i + 32 for i in range(65, 91)}
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(low)):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {
            q[i : i + k]
            for q, b in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
            if 100 * b >= covered * frequent[q[i : i + k]]
        }
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, p.decode(), -a, left, right, words[lang], -score


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_match_counting_in_memory(spark, longest):
    rng = random.Random(longest)
    bits = ["New", "york", "the", "é", "a", "a", "b", " ", "\t", ".", "!?", "\n", ",", "rare word"]
    texts = [(rng.choice(["en", "de", None]), " ".join(rng.choice(bits) for _ in range(rng.randint(0, 60)))) for _ in range(300)]
    rows = texts + [("en", None), ("en", ""), (None, "a " * 5000)] + [("de", "New York, the a b")] * 40
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("pos", F.lit(1)).withColumn("n", F.lit("clash"))
    found = collocations.collocations(docs, longest=longest, min_count=5, top=40)
    assert sorted(map(tuple, found.collect())) == sorted(_phrases(rows, longest, 5, 40, 50))
    assert collocations.collocations(docs.limit(0), longest=longest).count() == 0


def test_collocations_count_the_same_with_word_lists_of_any_size(spark, monkeypatch):
    rng = random.Random(9)
    rows = [(rng.choice(["en", None]), " ".join(rng.choice(["new", "york", "a", "b", ". c", "once%d" % i]) for _ in range(40))) for i in range(200)]
    monkeypatch.setattr(collocations, "DICTIONARY_BYTES", 0)
    monkeypatch.setattr(collocations, "KEY_BITS", 0)
    found = collocations.collocations(spark.createDataFrame(rows, "lang string, text string"), min_count=5, top=40)
    assert sorted(map(tuple, found.collect())) == sorted(_phrases(rows, 3, 5, 40, 50))


def test_scores_stay_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_017, 3_000_000_019, 3_000_000_037
    row = spark.createDataFrame([(a, [left, a], [right, a])], "a long, firsts array<long>, lasts array<long>")
    assert row.select(collocations._weakest_cut(2)["score"]).first()[0] == 10**6 * a * a // (left * right)


@pytest.mark.parametrize("marks", ["thin", "half", "full", "long runs", "mixed"])
def test_boundary_set_selects_every_rank(marks):
    rng = np.random.default_rng(4)
    size = 3 * fill_middle.BLOCK + 77
    chance = {"thin": 0.001, "half": 0.5, "full": 1.0, "long runs": 0.5, "mixed": 0.5}[marks]
    bits = rng.random(size) < chance
    if marks == "long runs":
        bits = np.repeat(rng.random(size // 500 + 1) < 0.5, 500)[:size]
    if marks == "mixed":
        bits[: fill_middle.BLOCK], bits[fill_middle.BLOCK : 2 * fill_middle.BLOCK] = True, False
    found = fill_middle.BoundarySet(bits)
    places = np.flatnonzero(bits)
    assert len(found) == len(places)
    for rank in {0, len(places) - 1, *rng.integers(0, len(places), 300).tolist()}:
        assert found.select(rank) == places[rank]


def _example(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    start, stop = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:start], text[start:stop], text[stop:]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return "plain", text, len(text), None, None
    if h[3] % 100 < 20:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(text), start, stop - start
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(text), start, stop - start


def test_fill_in_middle_matches_slicing(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice(["a", "é", "😀", "\n", " ", "<P", "<", ">"]) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    texts += [None, "", "has <S> inside", "x" * 200_000, "é😀a" * 60_000]
    rows = list(enumerate(texts)) + [(None, "no key"), (3, texts[3]), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("example", F.lit("old")).withColumn("form", F.lit(7))
    made = fill_middle.fill_in_middle(docs)
    assert made.columns == docs.columns
    restored = fill_middle.restored_text(F.col("example.output"), F.col("example.form"))
    for r in made.withColumn("restored", restored).collect():
        e = r.example
        assert (e.form, e.output, e.units, e.prefix_units, e.middle_units) == _example(r.doc_id, r.text)
        assert r.restored == (r.text or "")
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("unit, ends", [("word", r"(?<=\s)(?=\S)"), ("line", r"(?<=\n)")])
def test_cuts_fall_between_units(spark, unit, ends):
    text = "one two\nthree  four\n\nfive"
    allowed = {0, len(text), *(m.start() for m in re.finditer(ends, text))}
    docs = spark.createDataFrame([(i, text) for i in range(60)], "doc_id long, text string")
    for r in fill_middle.fill_in_middle(docs, unit=unit, rate=100, suffix_first=0).select("example.*").collect():
        prefix, suffix, middle = re.fullmatch("<P>(.*)<S>(.*)<M>(.*)", r.output, re.S).groups()
        assert {len(prefix), len(prefix + middle)} <= allowed
        assert prefix + middle + suffix == text


def test_fill_in_middle_report(spark):
    docs = spark.createDataFrame([(i, "some text é") for i in range(30)], "doc_id long, text string")
    for r in fill_middle.fill_in_middle_report(docs).collect():
        form, output, n, prefix, middle = _example(r.doc_id, "some text é")
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256("some text é".encode()).hexdigest()


@pytest.mark.parametrize("size", [0, 1, 6, 31, 32, 33, 511, 512, 513, 992, 993, 5000])
def test_chunks_cover_every_window(size):
    data = np.arange(size) % 251 + 1
    chunks = text_quality.text_chunks(data.astype(np.uint8))
    windows = {c[i : i + 6].tobytes() for c in chunks for i in range(text_quality.CHUNK - 5)}
    assert {data[i : i + 6].astype(np.uint8).tobytes() for i in range(size - 5)} <= windows
    assert len(chunks) == 1 or (len(chunks) - 1) * (text_quality.CHUNK - text_quality.OVERLAP) + text_quality.OVERLAP < size


def test_scores_equal_the_plain_network():
    rng = np.random.default_rng(1)
    shape = (text_quality.WIDTH, 256, text_quality.FILTERS)
    model = text_quality.QualityModel(rng.normal(size=shape).astype(np.float32), rng.normal(size=text_quality.FILTERS), 0.2)
    texts = [rng.integers(1, 256, n).astype(np.uint8) for n in (0, 3, 700, 20_000)]
    for text, score in zip(texts, model.scorer()(texts)):
        means = np.maximum(model.responses(text_quality.text_chunks(text)).max(1), 0).mean(0)
        assert score == pytest.approx(1 / (1 + np.exp(-np.clip(means @ model.weights + model.bias, -30, 30))), abs=1e-5)


def test_quality_is_learned_and_odd_rows_get_a_score(spark):
    # Made-up texts: good ones are plain words, bad ones are full of signs.
    rng = random.Random(6)

    def text(good):
        return " ".join(rng.choice(["some", "plain", "words", "here"]) + ("" if good else rng.choice(["$$", "||"])) for _ in range(rng.randint(5, 300)))

    rows = [(i, text(i % 4 > 0)) for i in range(300)] + [(900, None), (901, ""), (None, "no key"), (5, "again"), (902, "word " * 60_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("label", F.lit("clash")).withColumn("score", F.lit(0))
    marks = [(i, int(i % 4 > 0), 0) for i in range(300)] + [(7, None, 0), (None, 1, 0), (8, 5, 0), (9, 1, 0)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, text int")
    report = text_quality.quality_report(docs, labels).collect()
    assert len(report) == len(rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in report)
    held_out = [r for r in report if r.held_out and r.doc_id is not None and r.doc_id < 300]
    assert len(held_out) > 30
    assert sum(r.predicted == (r.doc_id % 4 > 0) for r in held_out) >= 0.95 * len(held_out)
    assert text_quality.quality_report(docs.limit(0), labels).count() == 0
    unlearned = text_quality.quality_report(docs, labels.limit(0)).collect()
    assert {round(r.score, 6) for r in unlearned} == {0.5}
