"""Mine the phrases whose words belong together, separately for every language.

Words are counted first.  Every text then becomes the numbers of its frequent words,
with 0 for anything else, and phrases of each length are counted over these numbers:
each task adds up its own batches, Spark sums them.  A phrase is only as frequent as its
parts, so those with a rare part are left out early.  Counts are complete: nothing but
groups below the minimum count is left out.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.vectors import small_batches
from starloom.operators.keys import number_rows
from starloom.session import stored

UNKNOWN = "und"
#: Largest list of frequent words that every task gets whole, in bytes; longer ones are joined.
DICTIONARY_BYTES = 64 << 20
#: Words counted at once in a task.
BLOCK = 1 << 20
#: Phrases whose word numbers fit into so many bits are counted as single numbers.
KEY_BITS = 63
#: Marks of frequent phrases; a prime, as phrases are hashed by remainder.
SLOTS = (1 << 27) - 39
_FACTOR = 1_000_003
_BREAKS = ",;:!?\n\x0b\x0c\r"


def _spaced(text: Column) -> Column:
    """A text with A-Z in lower case and blanks between words; ``.`` stands wherever a piece ends."""
    even = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase + _BREAKS + "\t", string.ascii_lowercase + "." * len(_BREAKS) + " ")
    return F.replace(even, F.lit("."), F.lit(" . "))


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array, pa.Array]]:
    """Per language of a batch: its name, the words of its texts, and the row within the language of each."""
    languages, texts = batch.column(0), batch.column(1)
    for name in languages.unique().to_pylist():
        words = pc.split_pattern(texts.filter(pc.equal(languages, name)), " ")
        rows, flat = pc.list_parent_indices(words), pc.list_flatten(words)
        real = pc.not_equal(flat, "")
        yield name, flat.filter(real), rows.filter(real)


def _word_counts(texts: DataFrame) -> DataFrame:
    """How often each language uses each word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2500):
            for name, words, _ in _by_language(batch):
                found = pc.value_counts(words.filter(pc.not_equal(words, ".")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(found), pa.string()), found.field("values"), found.field("counts")], ["lang", "phrase", "a"]
                )

    return texts.mapInArrow(count, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def _as_numbers(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """Every text as the numbers of its frequent words in order, 0 for other words and ends of pieces, and a last 0."""
    size = frequent.agg(F.sum(F.octet_length("phrase") + 8)).first()[0] or 0
    if size > DICTIONARY_BYTES:
        words = texts.select(F.monotonically_increasing_id().alias("doc"), "lang", "text")
        words = stored(words).select("doc", "lang", F.posexplode(F.split("text", " +")).alias("pos", "phrase")).where("phrase <> ''")
        numbered = words.join(frequent, ["lang", "phrase"], "left").select("doc", F.struct("pos", F.coalesce("id", F.lit(0)).alias("id")).alias("at"))
        in_order = numbered.groupBy("doc").agg(F.array_sort(F.collect_list("at"))["id"].alias("ids"))
        return in_order.select(F.concat("ids", F.array(F.lit(0))).alias("ids"))
    table = frequent.select("lang", "phrase", "id").toArrow().combine_chunks()
    known = {}
    for name in table["lang"].unique().to_pylist():
        own = table.filter(pc.equal(table["lang"], name))
        known[name] = own["phrase"].combine_chunks(), np.append(own["id"].to_numpy(), 0).astype(np.int32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2500):
            for name, words, rows in _by_language(batch):
                if name not in known or not len(words):
                    continue
                phrases, ids = known[name]
                found = ids[pc.fill_null(pc.index_in(words, phrases), -1).to_numpy(zero_copy_only=False)]
                ends = np.flatnonzero(np.diff(rows.to_numpy(), append=-1)) + 1
                offsets = np.append(0, ends + np.arange(1, len(ends) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, np.insert(found, ends, 0))], ["ids"])

    return texts.mapInArrow(encode, "ids array<int>")


def _marks(phrases: DataFrame, length: int) -> np.ndarray:
    """One bit per slot that holds a frequent phrase: at most 16 MB, however many phrases there are."""
    slot = reduce(lambda h, i: (h * _FACTOR + F.col("words")[i]) % SLOTS, range(length), F.lit(0).cast("long")) + 1
    parts = phrases.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    marks = np.zeros((SLOTS // 32768 + 1, 4096), np.uint8)
    for r in parts.collect():
        marks[r["part"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return marks.ravel()


def _phrase_counts(numbers: DataFrame, length: int, marks: np.ndarray | None) -> DataFrame:
    """Count the phrases of ``length`` frequent words whose shorter parts are marked."""
    names = [f"w{i}" for i in range(length)]

    def marked(words: list[np.ndarray]) -> np.ndarray:
        slot = reduce(lambda h, w: (h * _FACTOR + w) % SLOTS, words, np.int64(0))
        return (marks[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)

    def block(ids: np.ndarray) -> list[pa.RecordBatch]:
        ends = [ids[i:len(ids) - length + 1 + i] for i in range(length)]
        whole = np.flatnonzero(np.logical_and.reduce([w != 0 for w in ends]))
        words = [w[whole] for w in ends]
        if marks is not None:
            for part in (slice(None, -1), slice(1, None)):
                seen = marked([w.astype(np.int64) for w in words[part]])
                words = [w[seen] for w in words]
        bits = int(ids.max()).bit_length()
        if bits * length > KEY_BITS:
            found = pa.table(words, names).group_by(names, use_threads=False).aggregate([([], "count_all")])
            return found.select([*names, "count_all"]).rename_columns([*names, "a"]).combine_chunks().to_batches()
        # All words of a phrase fit into one number, which sorts faster than it hashes.
        packed = np.sort(reduce(lambda key, w: key << bits | w, words, np.int64(0)))
        last = np.flatnonzero(np.append(packed[1:] != packed[:-1], True)[:len(packed)])
        once = [(packed[last] >> bits * i & (1 << bits) - 1).astype(np.int32) for i in reversed(range(length))]
        return [pa.RecordBatch.from_arrays([*map(pa.array, once), pa.array(np.diff(last, prepend=-1))], [*names, "a"])]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch.column(0).flatten().to_numpy())
            size += len(held[-1])
            if size >= BLOCK:
                yield from block(np.concatenate(held))
                held, size = [], 0
        if size >= length:
            yield from block(np.concatenate(held))

    counted = numbers.mapInArrow(count, ", ".join(f"{n} int" for n in names) + ", a long")
    return counted.groupBy(*names).agg(F.sum("a").alias("a")).select(F.array(*names).alias("words"), "a")


def _longer(phrases: DataFrame, parts: DataFrame, length: int) -> DataFrame:
    """Phrases made of two overlapping ones, with the counts of all their beginnings and ends."""
    begin = parts.select(F.col("id").alias("left"), F.col("words").alias("begin"), "lang", "phrase", "firsts")
    end = parts.select(F.col("id").alias("right"), F.col("words").alias("end"), "last", "lasts")
    cut = phrases.withColumns({"begin": F.slice("words", 1, length - 1), "end": F.slice("words", 2, length - 1)})
    return cut.join(begin, "begin").join(end, "end").select(
        F.monotonically_increasing_id().alias("id"), "words", "left", "right", "lang", "a", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last",
        F.concat("firsts", F.array("a")).alias("firsts"), F.concat("lasts", F.array("a")).alias("lasts"),
    )


def _weakest_cut(length: int) -> Column:
    """The cut in two with the lowest score: a struct of score, words before it, and both parts' counts."""

    def exact(x: Column) -> Column:
        return x.cast("decimal(15,0)")

    cuts = []
    for k in range(1, length):
        before, after = F.col("firsts")[k - 1], F.col("lasts")[length - k - 1]
        scaled = exact(F.col("a")) * exact(F.col("a")) * F.lit(1_000_000).cast("decimal(7,0)")
        score = F.call_function("div", scaled, exact(before) * exact(after))
        cuts.append(F.struct(score.cast("long").alias("score"), F.lit(k).alias("k"), before.alias("l"), after.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(
    documents: DataFrame, text: str = "text", language: str = "lang",
    longest: int = 3, min_count: int = 10, top: int = 2000, covered_percent: int = 50,
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words per language, the strongest first.

    Pieces end at ``. , ; : ! ?`` and line ends; phrases stay within a piece.  ``a`` counts a
    phrase, ``n`` all words of its language.  A phrase scores by the cut that holds it together
    least: ``1,000,000 * a * a / (l * r)``, rounded down, where ``l`` and ``r`` count the parts.
    Phrases found fewer than ``min_count`` times are left out, and so are those that occur
    within one longer phrase in ``covered_percent`` of all cases or more.  NULL texts are empty,
    NULL languages count as ``und``, repeated rows count each time.  Other columns play no part.
    """
    texts = documents.select(
        F.coalesce(F.col(language).cast("string"), F.lit(UNKNOWN)).alias("lang"), _spaced(F.col(text)).alias("text")
    )
    counted = stored(_word_counts(texts))
    totals = counted.groupBy("lang").agg(F.sum("a").alias("n"))
    frequent = number_rows(counted.where(F.col("a") >= min_count), [F.col("lang").asc(), F.col("phrase").asc()], "id")
    frequent = stored(frequent.withColumn("id", F.col("id").cast("int")))
    numbers = stored(_as_numbers(texts, frequent))
    level = frequent.select(
        "id", F.array("id").alias("words"), "lang", "a", "phrase", F.col("phrase").alias("last"), F.array("a").alias("firsts"), F.array("a").alias("lasts")
    )
    phrases = []
    for length in range(2, longest + 1):
        marks = _marks(level, length - 1) if length > 2 else None
        found = _phrase_counts(numbers, length, marks).where(F.col("a") >= min_count)
        level = stored(_longer(found, level, length))
        phrases.append(level)

    kept = []
    for length, level in enumerate(phrases, 2):
        if length < longest:
            longer = phrases[length - 1]
            parts = longer.select(F.col("left").alias("id"), F.col("a").alias("within")).union(longer.select("right", "a"))
            level = level.join(parts.groupBy("id").agg(F.max("within").alias("within")), "id", "left").where(
                F.col("within").isNull() | (100 * F.col("within") < covered_percent * F.col("a"))
            )
        kept.append(level.select("lang", "phrase", "a", _weakest_cut(length).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    scored = reduce(DataFrame.union, kept).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
