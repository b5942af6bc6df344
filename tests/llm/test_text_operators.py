"""Operators on single texts, and what they do with odd rows."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.llm import packing, personal_data, sharding, token_counts
from starloom.llm.language import UNKNOWN, language_of, train_language_model
from starloom.llm.url_filter import Rule, judge_urls


def vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def _luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _spans(text):
    """The base kinds by plain regular expressions, one match after the other."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                (kind == "ip" and max(map(int, m[0].split("."))) > 255)
                or (kind == "card" and not (16 <= len(digits) <= 19 and _luhn(digits)))
                or (kind == "phone" and not 8 <= len(digits) <= 15)
            ):
                continue
            yield kind, m.start(), m.end()


def test_personal_data_matches_plain_search(spark):
    # Made-up pieces of personal data, strung together at random.
    pieces = ["4", "0", " ", "-", ".", "+", "@", "a", "é", "😀", "\n", "4111 1111 1111 1111", "1.2.3.4", "a@b.c", "+1 (988) 555-2485"]
    rng = random.Random(3)
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 25))) for _ in range(1500)] + [None, "", "7" * 30_000, "x" * 30_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("score", F.lit(1))
    base = personal_data.BASE_KINDS
    for r in personal_data.find_personal_data(rows).collect():
        assert [(s.kind, s.start, s.end) for s in r.spans if s.kind in base] == list(_spans(r.text))


def test_personal_data_checks_accounts_and_context(spark):
    # Made-up account and identity numbers.
    texts = ["pay GB82 WEST 1234 5698 7654 32 now", "pay GB83 WEST 1234 5698 7654 32 now", "SSN 123-45-6789", "order 123-45-6789", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    masked = [r.text for r in personal_data.mask_personal_data(rows).collect()]
    assert masked == ["pay <iban> now", texts[1], "SSN <national_id>", texts[3], None]


def test_personal_data_keeps_whole_accounts_and_long_lists(spark):
    # Made-up addresses and an account number of a length divisible by four, with a word in capitals after it.
    rng = random.Random(8)
    gaps = ["".join(rng.choices("é x", k=rng.choice([1, 30, 300, 600]))) for _ in range(400)]
    many = "".join(f"{gap} a{i}@b.co " for i, gap in enumerate(gaps))
    texts = ["to ES91 2100 0418 4502 0005 1332 OK", many, " a@b.co +1 (988) 555-2485" * 150, "", None]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(rows).collect()}
    assert [(s.kind, s.start, s.end) for s in found[0].spans] == [("iban", 3, 32)]
    for i in (1, 2):
        assert [(s.kind, s.start, s.end) for s in found[i].spans] == list(_spans(texts[i]))
        assert all(texts[i][s.start : s.end] == s.value for s in found[i].spans)
    masked = [r.text for r in personal_data.mask_personal_data(rows).orderBy("doc_id").collect()]
    assert masked == ["to <iban> OK", "".join(f"{gap} <email> " for gap in gaps), " <email> <phone>" * 150, "", None]
    assert personal_data.personal_data_report(rows.limit(0)).count() == 0


@pytest.mark.parametrize("axes, bits", [(1, 3), (2, 3), (3, 2)])
def test_hilbert_curve_visits_every_cell_by_single_steps(spark, axes, bits):
    cells = spark.createDataFrame(list(itertools.product(range(2**bits), repeat=axes)), [f"c{i}" for i in range(axes)])
    index = sharding.hilbert_index([F.col(c) for c in cells.columns], bits)
    path = [r[:-1] for r in sorted(cells.select("*", index.alias("i")).collect(), key=lambda r: r.i)]
    assert len(set(path)) == 2 ** (bits * axes)
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(path, path[1:]))


def test_shards_are_even_and_gapless(spark):
    rows = [(i, None if i % 7 == 0 else i % 5, "same", i) for i in range(101)] + [(5, 1, "same", 5)] * 2
    docs = spark.createDataFrame(rows, "id long, a long, b string, shard long")
    shards: dict[int, list[int]] = {}
    for r in sharding.hilbert_shards(docs, ["a", "b"], 8, key="id").collect():
        shards.setdefault(r.shard, []).append(r.slot)
    assert sorted(len(s) for s in shards.values()) == [12] + [13] * 7
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert sharding.hilbert_shards(docs.limit(0), ["a", "b"], 8, key="id").count() == 0


def test_filters_need_few_shards(spark):
    rng = random.Random(6)
    # The sources share their first letters, and one holds a third of all rows.
    sources = ["common_crawl_a"] * 3 + [f"common_crawl_{x}" for x in "bcdefg"]
    rows = [(i, rng.choice(["de", "en", "es", "fr"]), rng.choice(sources), rng.randrange(3)) for i in range(4000)]
    rows += [(4000 + i, None, None, None) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, size int")
    found = sharding.hilbert_shards(docs, ["lang", "source", "size"], 40, key="doc_id").collect()
    assert len(found) == len(rows)
    for column, most in (("lang", 20), ("source", 24)):
        shards = {}
        for r in found:
            shards.setdefault(r[column], set()).add(r.shard)
        assert max(map(len, shards.values())) <= most, {k: len(v) for k, v in shards.items()}


def test_token_trees_follow_random_edits():
    count = token_counts._counter(vocabulary("byte_bpe_50k.tiktoken"))
    bits, rng = ["a", "the", "'s", " ", "  ", "\n", "é", "12", "!?", "word", "日本"], random.Random(2)
    for length in [30] * 300 + [3000] * 30:
        text = "".join(rng.choice(bits) for _ in range(rng.randint(0, length)))
        tree = token_counts.TokenTree.build([(len(p), count(p)) for p in token_counts._pieces(text)])
        for _ in range(4):
            start, new = rng.randint(0, len(text) + 3), "".join(rng.choice(bits) for _ in range(rng.choice([0, 1, 60])))
            text, _ = tree.edit(text, start, start + rng.choice([0, 3, 50]), new, count)
            assert tree.nodes[1] == (len(text), count(text))


def test_packing_reaches_the_optimum_on_small_cases():
    def fewest(sizes, capacity):
        best = len(sizes)

        def place(i, used):
            nonlocal best
            if len(used) >= best:
                return
            if i == len(sizes):
                best = len(used)
                return
            for j, u in enumerate(used):
                if u + sizes[i] <= capacity and u not in used[:j]:
                    place(i + 1, [*used[:j], u + sizes[i], *used[j + 1 :]])
            place(i + 1, [*used, sizes[i]])

        place(0, [])
        return best

    rng = random.Random(1)
    for _ in range(500):
        capacity = rng.randint(1, 30)
        sizes = sorted((rng.randint(1, capacity) for _ in range(rng.randint(0, 8))), reverse=True)
        used: dict[int, int] = {}
        for length, begin, end, first, each, _ in packing.plan_packing({s: sizes.count(s) for s in sizes}, capacity):
            for k in range(end - begin):
                used[first + k // each] = used.get(first + k // each, 0) + length
        assert sum(used.values()) == sum(sizes) and max(used.values(), default=0) <= capacity
        assert len(used) == fewest(sizes, capacity)


def test_packed_ids_spell_every_text(spark):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    texts = [None, "", "It's ONE, two;\tthree 4567", "word " * 300, "é É ΣΑΣ <|endoftext|> 日本", "x" * 400]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("length", F.lit("x"))
    found = packing.pack_pieces(packing.token_pieces(docs, path, 64), 64).collect()
    plain = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = b"".join(r.ids for r in sorted(found, key=lambda r: r.piece) if r.doc_id == i)
        assert [int.from_bytes(ids[k : k + 4], "little") for k in range(0, len(ids), 4)] == plain.encode(text or "", add_special_tokens=False).ids + [0]
    places = sorted((r.sequence_id, r.offset, r.length) for r in found)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(places, places[1:]))
    assert packing.pack_pieces(packing.token_pieces(docs.limit(0), path, 64), 64).count() == 0


def test_language_model_tells_left_out_texts_apart(spark):
    words = {"en": ["the", "house", "with", "that", "thing"], "de": ["das", "haus", "mit", "nicht", "schön"]}
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(rng.randint(3, 40))), lang) for i in range(300) for lang in words]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    model = train_language_model(docs.where("id < 200"), "id", "text", "lang")
    found = docs.where("id >= 200").select("lang", language_of(F.col("text"), model).alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in found) >= 0.99 * len(found)
    assert all(0 <= r.found.score <= 1 for r in found)
    assert model.predict(None) == model.predict("12 !") == (UNKNOWN, 0.0)
    assert train_language_model(docs.limit(0), "id", "text", "lang").predict("the") == (UNKNOWN, 0.0)


def test_url_rules_win_over_the_models(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/")]
    urls = ["http://A.example.com/en/x?q", "http://www.example.com/en/", "http://x.com", "http://x.com/a#b", "no url", "", None, "s://h?q://z/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
    found = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert [found[i].rule for i in range(8)] == ["example.com/en/", "www.example.com/en/", None, "com/", None, None, None, None]
    assert (found[0].host, found[0].path, found[0].verdict) == ("a.example.com", "/en/x", "block")
    assert [(found[i].host, found[i].path) for i in (4, 5, 6, 7)] == [("", "")] * 3 + [("h", "")]
    assert {r.verdict for r in found.values()} <= {"allow", "block"}


def test_url_models_count_every_context_apart(spark):
    rng = random.Random(6)
    urls = [f"s://h.{rng.choice(['com', 'net', 'org'])}/" + "".join(chr(rng.randrange(33, 127)) for _ in range(40)) for _ in range(4000)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(pages, [Rule("allow", "h.com", "/"), Rule("block", "h.net", "/")]).collect()}
    counts = {"allow": Counter(), "block": Counter()}
    for i, url in enumerate(urls):
        if found[i].rule and zlib.crc32(url.encode()) % 5:
            padded = "\0" * 4 + url
            for at in range(4, len(padded)):
                for n in range(5):
                    counts[found[i].verdict].update([padded[at - n : at + 1], (padded[at - n : at],)])

    def likelihood(side, padded, at):
        p = 1 / 256
        for n in range(5):
            p = (counts[side][padded[at - n : at + 1]] + 2 * p) / (counts[side][(padded[at - n : at],)] + 2)
        return math.log(p)

    for i in range(0, 4000, 40):
        padded = "\0" * 4 + urls[i]
        ratio = sum(likelihood("allow", padded, at) - likelihood("block", padded, at) for at in range(4, len(padded)))
        assert found[i].ratio == pytest.approx(ratio / len(urls[i]), abs=1e-9)
