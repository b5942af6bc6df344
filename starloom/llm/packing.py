"""Tokenise documents and pack them into training sequences of a fixed length.

Only lengths matter for packing, and there are at most ``capacity`` different
ones.  The driver therefore plans on the histogram of lengths: how many pieces
of each length go where.  Spark numbers the pieces within each length and reads
every piece's place from that plan, so pieces never meet in one task.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import number_rows
from starloom.session import stored

#: Encoded words that a worker remembers, at most twice over; the longest unused go first.
MEMO_WORDS = 400_000
#: A worker forgets them when it has encoded nothing for this long.
IDLE_SECONDS = 5
_LONGEST_WORD = 64
_STEM = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


@cache
def _tokenizer(path: str):
    """One tokenizer per Python worker and vocabulary."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordEncoder(dict):
    """Token ids of texts, as little-endian 32-bit integers, one word at a time.

    For vocabularies that drop white space, so that words encode independently.
    Words already seen come from memory; a new word is encoded as its letters in
    lower case and its trailing marks, which other words share.
    """

    def __init__(self, path: str):
        super().__init__()
        self._older: dict[str, bytes] = {}
        self._tokenizer = _tokenizer(path)

    def _encode(self, word: str) -> bytes:
        ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def __missing__(self, word: str) -> bytes:
        known = self._older.get(word)
        if known is not None:
            self[word] = known
            return known
        parts = _STEM.fullmatch(word) if len(word) <= _LONGEST_WORD else None
        if parts is None:
            found = self._encode(word)
        elif parts[2] or not word.islower():
            found = self[parts[1].lower()] + (self[parts[2]] if parts[2] else b"")
        else:
            found = self._encode(word)
        if len(word) <= _LONGEST_WORD:
            self[word] = found
        return found

    def ids(self, text: str) -> bytes:
        if len(self) > MEMO_WORDS:
            self._older = dict(self)
            self.clear()
        plain = text.replace("\n", " ").replace("\t", " ").replace("\r", " ")
        return b"".join(map(self.__getitem__, plain.split(" ")))


_kept: dict[str, tuple[WordEncoder, Timer]] = {}


@contextmanager
def _encoder(path: str) -> Iterator[WordEncoder]:
    """The Python worker's encoder: the next task goes on with its memory, unless none comes for a while.

    Workers outlive a query's tasks and would otherwise hold the memory through later stages.
    """
    encoder, timer = _kept.pop(path, (None, None))
    if timer:
        timer.cancel()
    encoder = encoder or WordEncoder(path)
    yield encoder
    timer = Timer(IDLE_SECONDS, _kept.pop, (path, None))
    timer.daemon = True
    _kept[path] = encoder, timer
    timer.start()


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int, end_id: int = 0, keep_ids: bool = True, carry: str | None = None) -> DataFrame:
    """Encode every whole text, close it with ``end_id`` and cut what exceeds ``capacity``.

    ``vocabulary`` is the path of a white-space-dropping vocabulary file for the
    ``tokenizers`` library, present on every executor.  Returns ``doc_id``,
    ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` and, with
    ``keep_ids``, ``ids`` (little-endian unsigned 32-bit).  NULL texts count as
    empty and give one piece holding ``end_id``.  ``carry`` names a whole-number
    column of the documents to repeat on their pieces.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    schema += f", `{carry}` long" if carry else ""
    width, close = capacity * 4, end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _encoder(vocabulary) as encoder:
            for batch in batches:
                rows: list[list] = [[] for _ in range(6)]
                pieces_of: list[int] = []
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = encoder.ids(text.as_py() or "") + close
                    for piece, at in enumerate(range(0, len(ids), width)):
                        part = ids[at : at + width]
                        for column, value in zip(rows, (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part)):
                            column.append(value)
                    pieces_of.append(-(-len(ids) // width))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                arrays = [pa.array(r, k) for r, k in zip(rows[: 5 + keep_ids], kinds)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + keep_ids]
                if carry:
                    arrays.append(batch.column(2).take(pa.array(np.repeat(np.arange(batch.num_rows), pieces_of))))
                    names.append(carry)
                yield pa.RecordBatch.from_arrays(arrays, names)

    carried = [F.col(carry).cast("long")] if carry else []
    return documents.select(F.col("doc_id").cast("long"), "text", *carried).mapInArrow(cut, schema)


class _Plan:
    """Places for runs of equally long pieces, by their number within their length."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {n: c for n, c in counts.items() if c}
        self.capacity, self.sequences = capacity, 0
        self._used: dict[int, int] = defaultdict(int)
        self.rows: list[tuple[int, int, int, int, int, int]] = []

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def put(self, length: int, pieces: int, first: int, each: int, offset: int) -> None:
        """Put the next ``pieces`` of a length into sequences from ``first`` on, ``each`` to a sequence."""
        begin = self._used[length]
        self._used[length] += pieces
        self.left[length] -= pieces
        if not self.left[length]:
            del self.left[length]
        self.rows.append((length, begin, begin + pieces, first, each, offset))


def _fix_dominating(plan: _Plan) -> None:
    """Martello-Toth reduction: settle pieces whose best company is provably known.

    For the longest piece, a set of companions dominates if every other possible
    set could take its place elsewhere.  That holds for no companion when none
    fits, for one that fills the sequence exactly, and for the largest that fits
    when no two do, or when no two together are larger than it and no three fit.
    """
    sizes = sorted(plan.left)
    for length in sorted(plan.left, reverse=True):
        while (count := plan.left.get(length, 0)):
            room = plan.capacity - length
            if len(sizes) != len(plan.left):
                sizes = [s for s in sizes if s in plan.left]
            fitting = sizes[: bisect_right(sizes, room)]
            if length <= room and count == 1:
                fitting.remove(length)
            if not fitting:
                plan.put(length, count, plan.open(count), 1, 0)
                continue
            best = fitting[-1]
            if best != room:
                small: list[int] = []
                for s in fitting:
                    small += [s] * min(3 - len(small), plan.left[s] - (s == length))
                    if len(small) == 3:
                        break
                if len(small) > 1 and small[0] + small[1] <= room:
                    if (len(small) > 2 and sum(small) <= room) or _largest_pair(plan, fitting, length, room) > best:
                        break
            if best == length:
                plan.put(length, count // 2 * 2, plan.open(count // 2), 2, 0)
                continue
            pairs = min(count, plan.left[best])
            first = plan.open(pairs)
            plan.put(length, pairs, first, 1, 0)
            plan.put(best, pairs, first, 1, length)


def _largest_pair(plan: _Plan, fitting: list[int], length: int, room: int) -> int:
    """Largest total of two remaining pieces, besides one of ``length``, within ``room``."""
    low, high, best = 0, len(fitting) - 1, 0
    while low <= high:
        total = fitting[low] + fitting[high]
        twice = low != high or plan.left[fitting[low]] - (fitting[low] == length) > 1
        if total > room or not twice:
            high -= 1
        else:
            best, low = max(best, total), low + 1
    return best


def _best_fit(plan: _Plan) -> None:
    """Best fit decreasing for what is left, many equal pieces and equally full sequences at a time."""
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sizes: list[int] = []

    def free(room: int, first: int, count: int) -> None:
        if room and count:
            if not rooms[room]:
                sizes.insert(bisect_left(sizes, room), room)
            rooms[room].append((first, count))

    for length in sorted(plan.left, reverse=True):
        while (count := plan.left.get(length, 0)):
            at = bisect_left(sizes, length)
            if at == len(sizes):
                free(plan.capacity, plan.open(bins := -(-count // (plan.capacity // length))), bins)
                at = bisect_left(sizes, length)
            room = sizes[at]
            first, bins = rooms[room].pop()
            if not rooms[room]:
                sizes.pop(at)
            each = min(room // length, count)
            filled = min(bins, count // each)
            plan.put(length, filled * each, first, each, plan.capacity - room)
            free(room - each * length, first, filled)
            free(room, first + filled, bins - filled)


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Pack ``counts[length]`` pieces of each length into as few sequences as it can.

    Returns rows ``(length, begin, end, first, each, offset)``: the pieces
    numbered ``begin`` to ``end`` (exclusive) of a length go to the sequences
    from ``first`` on, ``each`` side by side from ``offset``.
    """
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError("lengths must lie between 1 and the capacity")
    plan = _Plan(counts, capacity)
    _fix_dominating(plan)
    _best_fit(plan)
    return plan.rows


def pack_pieces(pieces: DataFrame, capacity: int, group: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece (``doc_id``, ``piece``, ``length``, ...).

    Sequences are filled without gaps from offset 0.  With ``group``, a column of
    whole numbers, pieces of different groups never share a sequence, and sequences
    are numbered in the order of the groups; the driver plans on one histogram of
    lengths per group, so their number must be bounded.  Pieces are stored as given
    while they are numbered.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces)
    own = F.col(group).cast("long") if group else F.lit(0).cast("long")
    counts: dict[int, dict[int, int]] = defaultdict(dict)
    for r in pieces.groupBy(own.alias("group"), "length").count().collect():
        counts[r["group"]][r["length"]] = r["count"]
    rows, total, sequences = [], 0, 0
    for part in sorted(counts):
        start = {}
        for n in sorted(counts[part]):
            start[n] = total
            total += counts[part][n]
        used = sequences
        for length, begin, end, first, each, offset in plan_packing(counts[part], capacity):
            rows.append((part, length, start[length] + begin, start[length] + end, used + first, each, offset))
            sequences = max(sequences, used + first - (begin - end) // each)
    plan = spark.createDataFrame(rows, "_group long, _length long, _begin long, _end long, _first long, _each long, _at long")
    order = [F.col(c).asc_nulls_first() for c in ([group] if group else []) + ["length", "doc_id", "piece"]]
    numbered = number_rows(pieces, order, "_number")
    # At most a few plan rows per group and length: bounded by the capacity, not by the data.
    within = (F.col("length") == F.col("_length")) & (F.col("_number") > F.col("_begin")) & (F.col("_number") <= F.col("_end"))
    placed = numbered.join(F.broadcast(plan), within & (own == F.col("_group")))
    nth = F.col("_number") - 1 - F.col("_begin")
    return placed.select(
        *pieces.columns, F.expr("_first + (_number - 1 - _begin) div _each").alias("sequence_id"),
        (F.col("_at") + nth % F.col("_each") * F.col("length")).alias("offset"),
    )


def pack_in_order(pieces: DataFrame, capacity: int, position: str, rows: int, stretches: int = 32) -> DataFrame:
    """:func:`pack_pieces` for documents in training order, some of which appear more than once.

    ``position`` is a document's place among ``rows``, from 0.  The order is cut into
    ``stretches``; every sequence holds documents of one stretch, numbered in
    training order, and no sequence holds two copies of a document.  The driver
    plans once per stretch and copy, so a document should not appear very often.
    """
    stretch = F.least(F.floor(F.col(position) * stretches / F.lit(max(rows, 1))), F.lit(stretches - 1))
    # Documents without an id are no copies of each other.
    same = Window.partitionBy("_stretch", "doc_id", "piece", F.when(F.col("doc_id").isNull(), F.col(position))).orderBy(position)
    grouped = pieces.withColumn("_stretch", stretch.cast("long")).withColumn("_copy", F.row_number().over(same))
    # Groups follow the stretches; within one, first copies come before second ones.
    grouped = grouped.withColumn("_group_id", F.shiftleft("_stretch", 32) + F.col("_copy")).drop("_stretch", "_copy")
    return pack_pieces(grouped, capacity, "_group_id").drop("_group_id")


def stored_positions(documents: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Add ``name``, each row's place (from 0) in the files that ``documents`` is read from, and count the rows.

    Spark names the files of a write in the order of its partitions, so a sorted
    table gets its order back.  Rows that do not come straight from files are stored first.
    """
    try:
        placed = documents.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return stored_positions(stored(documents), name)
    # One row per file, so neither the window nor the broadcast grows with the rows of a file.
    files = stored(placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows")))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    numbered = placed.join(F.broadcast(offsets), "_file").withColumn(name, F.col("_before") + F.col("_row"))
    rows = files.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]
    return numbered.select(*[c for c in documents.columns if c != name], name), rows
