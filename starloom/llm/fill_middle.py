"""Turn documents into fill-in-the-middle examples: prefix, suffix, then the missing middle.

A text may be cut at any of its boundaries: between characters, before words or
after line ends.  Its boundaries form a set of byte offsets, kept in blocks as a
sorted array, a bitmap or runs, whichever is smallest.  The cuts are the boundaries
of two random ranks; the set finds the byte offset of a rank without decoding the
text.  The bytes themselves are cut and joined by Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
UNITS = ("character", "word", "line")
BLOCK = 1 << 16


class _Array:
    """Positions of a thinly filled block."""

    def __init__(self, marks: np.ndarray):
        self.places = np.flatnonzero(marks).astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.places[rank])


class _Bitmap:
    """One bit per position, with the number of bits set before every 64-bit word."""

    def __init__(self, marks: np.ndarray):
        packed = np.packbits(marks, bitorder="little")
        self.words = np.pad(packed, (0, -len(packed) % 8)).view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.before, rank, "right")) - 1
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        return word * 64 + int(np.flatnonzero(bits)[rank - self.before[word]])


class _Runs:
    """Starts of runs of neighbouring positions, with the number of positions before each."""

    def __init__(self, starts: np.ndarray, lengths: np.ndarray):
        self.starts, self.before = starts, np.cumsum(lengths) - lengths

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.starts[run] + rank - self.before[run])


class BoundarySet:
    """An ordered set of offsets that answers which offset has a given rank (from 0)."""

    def __init__(self, marks: np.ndarray):
        self.blocks: list[_Array | _Bitmap | _Runs] = []
        counts = []
        for at in range(0, len(marks), BLOCK):
            part = marks[at : at + BLOCK]
            count = int(np.count_nonzero(part))
            turns = np.flatnonzero(part[1:] != part[:-1]) + 1
            edges = np.concatenate(([0] if part[0] else [], turns, [len(part)] if part[-1] else [])).astype(np.int64)
            # Bytes that each form would take.
            sizes = {"array": 2 * count, "bitmap": len(part) // 8, "runs": 2 * len(edges)}
            form = min(sizes, key=sizes.get)
            if form == "runs":
                self.blocks.append(_Runs(edges[::2], edges[1::2] - edges[::2]))
            else:
                self.blocks.append(_Array(part) if form == "array" else _Bitmap(part))
            counts.append(count)
        self.before = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, rank: int) -> int:
        block = int(np.searchsorted(self.before, rank, "right")) - 1
        return block * BLOCK + self.blocks[block].select(rank - int(self.before[block]))


def boundaries(data: np.ndarray, unit: str) -> BoundarySet:
    """Where UTF-8 bytes may be cut: their start, their end and every start of a ``unit`` between."""
    marks = np.ones(len(data) + 1, bool)
    if len(data):
        if unit == "character":
            marks[1:-1] = (data[1:] & 0xC0) != 0x80
        elif unit == "line":
            marks[1:-1] = data[:-1] == 10
        else:
            blank = (data == 32) | ((data >= 9) & (data <= 13))
            marks[1:-1] = blank[:-1] & ~blank[1:]
    return BoundarySet(marks)


def _cuts(unit: str):
    """Function of texts and two draws each: units per text, ranks and byte offsets of both cuts."""

    @F.arrow_udf("units long, first long, second long, first_byte int, second_byte int")
    def cut(texts: pa.Array, draw1: pa.Array, draw2: pa.Array) -> pa.Array:
        rows = []
        for text, *draws in zip(texts, draw1.to_pylist(), draw2.to_pylist()):
            data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
            allowed = boundaries(data, unit)
            first, second = sorted(d % len(allowed) for d in draws)
            rows.append((len(allowed) - 1, first, second, allowed.select(first), allowed.select(second)))
        columns = np.array(rows, np.int64).reshape(-1, 5).T
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
        names = ("units", "first", "second", "first_byte", "second_byte")
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return cut


def fill_in_middle(
    documents: DataFrame, key: str = "doc_id", text: str = "text", into: str = "example",
    unit: str = "character", rate: int = 90, suffix_first: int = 20, seed: int = 1,
) -> DataFrame:
    """Add the struct ``into`` with the training text made from each whole text.

    ``rate`` percent of the documents are cut in three; of these, ``suffix_first``
    percent show the suffix before the prefix.  All draws follow from ``seed`` and the
    document's key, so a rerun gives the same examples.  The struct holds ``form``
    (``plain``, ``psm`` or ``spm``), ``output``, ``units`` and, unless plain,
    ``prefix_units`` and ``middle_units``.  NULL texts count as empty; empty texts and
    texts that hold a marker stay plain.  Rows with a NULL key share one draw.  A
    column named ``into`` is replaced; all others stay.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    form = (
        F.when((whole == "") | marked | (draws[2] % 100 >= rate), PLAIN)
        .when(draws[3] % 100 < suffix_first, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    cut = documents.withColumn(into, F.struct(form.alias("form"), _cuts(unit)(whole.cast("binary"), *draws[:2]).alias("cut")))
    chosen, place, data = F.col(into)["form"], F.col(into)["cut"], whole.cast("binary")
    start, stop = place["first_byte"], place["second_byte"]
    prefix = F.substring(data, F.lit(1), start).cast("string")
    middle = F.substring(data, start + 1, stop - start).cast("string")
    suffix = F.substring(data, stop + 1, F.octet_length(data)).cast("string")
    output = (
        F.when(chosen == PREFIX_FIRST, F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(chosen == SUFFIX_FIRST, F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(whole)
    )
    is_cut = chosen != PLAIN
    return cut.withColumn(into, F.struct(
        chosen.alias("form"), output.alias("output"), place["units"].alias("units"),
        F.when(is_cut, place["first"]).alias("prefix_units"),
        F.when(is_cut, place["second"] - place["first"]).alias("middle_units"),
    ))


def restored_text(output: Column, form: Column) -> Column:
    """The whole text that an example was made from."""
    parts = F.split(output, "<[PSM]>", -1)
    return (
        F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
        .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def fill_in_middle_report(documents: DataFrame) -> DataFrame:
    """Per document: characters, form, cut lengths, and digests of the example and of the text rebuilt from it."""
    made = fill_in_middle(documents.select("doc_id", "text")).select("doc_id", "example.*")
    return made.select(
        "doc_id", F.col("units").alias("n"), "form",
        F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
