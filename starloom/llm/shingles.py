"""Word shingles of whole texts as 64-bit hashes, computed on many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; a longer text is hashed on its own.
_CHUNK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(20)
_BYTES = _rng.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``size`` of each."""
    global _powers
    if len(_powers[0]) < size:
        size = max(size, _CHUNK)
        tables = []
        for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = tables[0], tables[1]
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit hashes evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and how many words the texts ending at ``ends`` hold."""
    up, down = _power_table(len(data) + 1)
    word = ~_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    begins = np.concatenate(([0], ends[:-1]))
    edges = begins[begins < len(data)]
    first[edges] |= word[edges]
    last = word.copy()
    last[:-1] &= ~word[1:] | first[1:]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * up[: len(data)], dtype=np.uint64)))
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = mixed((sums[stop] - sums[start]) * down[start])
    return hashes, np.searchsorted(start, ends) - np.searchsorted(start, begins)


def _sets(hashes: np.ndarray, words: int) -> np.ndarray:
    """Distinct shingle hashes of one text, ascending, as signed 64-bit integers."""
    count = len(hashes)
    if not count:
        return np.zeros(0, np.int64)
    width = min(words, count)
    total = np.full(count - width + 1, width, np.uint64)
    for i in range(width):
        total = (total + hashes[i : count - width + 1 + i]) * np.uint64(_BASE + 2 * i)
        total ^= total >> np.uint64(29)
    return np.unique(mixed(total).view(np.int64))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For every text of an Arrow string array, its set of shingles of ``words`` words.

    Words are runs without ASCII white space, with A-Z in lower case.  A text of
    fewer words gives its whole sequence as one shingle; NULL and blank texts
    give an empty set.
    """
    raw = texts.cast(pa.large_binary())
    lengths = np.array([len(x.as_buffer()) if x.is_valid else 0 for x in raw], np.int64)
    begin = 0
    while begin < len(raw):
        end = begin + max(1, int(np.searchsorted(lengths[begin:].cumsum(), _CHUNK, "right")))
        part = raw.slice(begin, end - begin)
        data = np.frombuffer(b"".join(x.as_py() or b"" for x in part), np.uint8)
        hashes, counts = _word_hashes(data, lengths[begin:end].cumsum()) if len(data) else (np.zeros(0, np.uint64), np.zeros(end - begin, np.int64))
        at = 0
        for count in counts:
            yield _sets(hashes[at : at + count], words)
            at += count
        begin = end
