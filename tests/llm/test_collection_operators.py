"""Operators that compare or combine many rows, against brute force."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import language
from starloom.llm.mixing import mix_sources
from starloom.llm.shingle_join import similar_documents
from starloom.llm.vector_duplicates import near_duplicate_vectors
from starloom.llm.vector_search import top_inner_products


def _components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def _vectors():
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 8))
    rows = [(i, (base[i % 40] + rng.normal(size=8) * (i % 3) * 0.1).tolist()) for i in range(200)]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0], rows[3][1]]
    return rows, [(200 + i, v) for i, v in enumerate(odd)]


def test_vector_search_is_exact(spark):
    rows, odd = _vectors()
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit(0))
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in [*rows, odd[-1]]}
    found = top_inner_products(df.where("vec_id % 10 = 0"), df, 5, candidate_block=64, query_block=8).collect()
    for q in range(0, 200, 10):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == best
    assert top_inner_products(df.limit(0), df.limit(0), 5).count() == 0


def test_vector_search_keeps_large_components(spark):
    rng = random.Random(2)
    sizes = [0.5, 40_000.0, 3e9]
    rows = [(i, [rng.uniform(-1, 1) * sizes[i % 3 if i % 5 == 0 else 0] for _ in range(4)]) for i in range(60)]
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    small = df.where("vec_id % 3 < 2")  # products of the largest vectors exceed 64 bits
    ids = [i for i in whole if i % 3 < 2]
    found = {}
    for r in top_inner_products(small, small, 3, candidate_block=16).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert found == {q: sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in ids if i != q)[:3] for q in ids}
    with pytest.raises(Exception, match="(?i)too large|too big|overflow|out of"):
        top_inner_products(df, df, 3).collect()


def test_vector_search_skips_most_of_other_clusters(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(20, 16))
    df = spark.createDataFrame(
        [(i, (c / np.linalg.norm(c)).tolist()) for i, c in enumerate(centres[np.arange(4000) % 20] + rng.normal(size=(4000, 16)) * 0.05)],
        "vec_id long, embedding array<double>",
    )
    found = top_inner_products(df.where("vec_id % 100 = 0"), df, 10).select("query_id", "evaluated").distinct().collect()
    assert len(found) == 40 and max(r.evaluated for r in found) < 4000 / 3


def test_near_duplicate_vectors_match_all_pairs(spark):
    rows, odd = _vectors()
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    usable = dict([*rows, odd[-1]])
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in usable.items()}
    links = [(a, b) for a in unit for b in unit if a < b and unit[a] @ unit[b] >= 0.95]
    label = _components([i for i, _ in rows + odd], links)
    for r in near_duplicate_vectors(df, tile=50).collect():
        assert r.n_links == sum(r.vec_id in pair for pair in links)
        assert (r.component_id, r.kept) == (label[r.vec_id], label[r.vec_id] == r.vec_id)


def test_similar_documents_match_all_pairs(spark):
    rng, words = random.Random(4), [f"w{i}" for i in range(200)]
    base = [rng.choice(words) for _ in range(80)]
    texts = [None, "", " \n", "ONE two", "one  two", "ß É", "ß é"]
    for _ in range(150):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(80)] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(base[:40] + rng.choices(words, k=30)) for _ in range(50)] + [" ".join(rng.choices(words[:2], k=8)) for _ in range(60)]

    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i : i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set())

    sets = [shingles(t) for t in texts]
    links = [
        (a, b) for a in range(len(sets)) for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    label = _components(range(len(texts)), links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("size", F.lit("x"))
    for r in similar_documents(docs, words=4, percent=85).collect():
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), label[r.doc_id])


@pytest.mark.parametrize(("length", "words", "percent"), [(9, 4, 85), (8, 5, 80)])
def test_short_text_links_to_itself_with_one_more_word(spark, length, words, percent):
    texts = [" ".join(f"w{i}" for i in range(length + more)) for more in (0, 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.component_id for r in similar_documents(docs, words=words, percent=percent).collect()] == [0, 0]


def test_mixture_reaches_its_targets(spark):
    rows = [(i, None if i % 9 == 0 else f"s{i % 5}", i % 30) for i in range(400)] + [(900, "empty", None), (901, "s1", 25), (901, "s1", 25)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("target", F.lit("x"))
    found = mix_sources(docs).collect()
    total = sum(r[2] or 0 for r in rows)
    targets = {r.source: r.target for r in found}
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    for source, target in targets.items():
        own = [r for r in found if r.source == source]
        assert target <= 2 * own[0].source_size + 1e-6
        assert abs(sum(r.taken for r in own) - target) <= 1
        assert all(r.taken <= 2 * r["size"] and all(0 <= p <= 1 for p in r.positions) for r in own)
    assert sorted(map(str, mix_sources(docs.repartition(3)).collect())) == sorted(map(str, found))


def test_pipeline_keeps_one_copy_and_packs_the_rest(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(200)
    docs = docs.union(docs.limit(20)).cache()
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, odd_dir)
        assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and len(ids) > 100


def test_pipeline_packs_in_training_order_and_keeps_copies_apart(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(9)
    sizes = [0, 1, 1, 5, 40, 700, 1500, 5000]
    rows = [(i, f"s{i % 3}", " ".join(["word"] * rng.choice(sizes))) for i in range(600)] + [(None, None, None)] * 3 + [(900, "s1", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    path = str(tmp_path / "mixed")
    corpus_pipeline.mix_by_source(spark, docs, "").write.parquet(path)
    mixed = spark.read.parquet(path)
    order = [r.doc_id for r in mixed.coalesce(1).select("doc_id", "_metadata.file_name", "_metadata.row_index").orderBy("file_name", "row_index").collect()]
    assert len(order) > len(set(order)) > 100
    found = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    held, place = {}, {}
    for r in found:
        held.setdefault(r.sequence_id, []).append(r)
    assert sorted(held) == list(range(len(held)))
    for pieces in held.values():
        assert len({r.doc_id for r in pieces}) == len(pieces)
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    assert sum(r.piece == 0 for r in found) == len(order)
    # A document that appears once lies in the stretch of sequences that its place in the order gives.
    stretches = {}
    for i, doc in enumerate(order):
        place.setdefault(doc, []).append(i * 32 // len(order))
    for r in found:
        if len(place[r.doc_id]) == 1:
            stretches.setdefault(place[r.doc_id][0], set()).add(r.sequence_id)
    ends = [(min(s), max(s)) for _, s in sorted(stretches.items())]
    assert len(ends) > 20 and all(a[1] < b[0] for a, b in zip(ends, ends[1:]))
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), "").count() == 0


def test_pipeline_drops_texts_in_no_learned_language(spark):
    words = {"en": ["the", "house", "with", "that", "thing"], "de": ["das", "haus", "mit", "nicht", "schön"]}
    rng = random.Random(5)
    rows = [(" ".join(rng.choices(words[lang], k=rng.randint(3, 40))), lang) for _ in range(300) for lang in words]
    rows += [("kolme pientä", "fi"), ("that house", None), ("nicht schön", None)]
    # Made up for the test: a language without labels, random letters, and no letters.
    strange = ["où êtes-vous allés cet après-midi", "xqzvk jwpfy qqgx zzkvb", "12 !", None]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows + [(t, None) for t in strange])], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(len(rows)))


def test_pipeline_identifies_the_language_before_it_judges_a_text(spark):
    words = {"en": ["the", "house", "with", "that", "thing"], "de": ["das", "haus", "mit", "nicht", "schön"]}
    docs = spark.createDataFrame([(i, " ".join(words[x][i % 5:] + words[x]), x) for i in range(200) for x in words], "doc_id long, text string, lang string")
    known = language.learn_known_languages(docs, "text", "lang")
    model = language.train_language_model(docs, "doc_id", "text", "lang")
    found = docs.select("lang", language.identified_language(docs.text, F.lit(None), model, known).alias("found")).collect()
    assert all(r.found.lang == r.lang and r.found.surprise <= known.limit for r in found)
    assert known.surprise("das haus mit nicht", "en") > known.surprise("das haus mit nicht", "de")
