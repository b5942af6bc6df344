"""Keep token counts of documents up to date while they are edited.

Every document has a segment tree over pieces of its text.  Pieces end where
the vocabulary's split pattern surely separates words, so their counts add up.
An edit encodes only the pieces it touches, and neighbours whose common edge it
may have removed; the sums above them follow.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabularies split a text into words before encoding.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Code points that a piece aims at.
PIECE = 512
_TREE = "array<struct<chars:int,tokens:int>>"
_encodings: dict[str, object] = {}


def _counter(path: str):
    """Function that counts the tokens of a text, one encoder per Python worker."""
    if path not in _encodings:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encodings[path] = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encode = _encodings[path].encode_ordinary
    return lambda text: len(encode(text))


def _pieces(text: str) -> list[str]:
    """Cut a text before white space that follows other characters, about every ``PIECE`` code points."""
    out, begin = [], 0
    while begin < len(text):
        end = begin + PIECE
        while end < len(text) and not (text[end].isspace() and not text[end - 1].isspace()):
            end += 1
        out.append(text[begin:end])
        begin = end
    return out


class TokenTree:
    """Segment tree of (code points, tokens) over the pieces of one text.

    ``nodes[1]`` is the total; node ``i`` sums nodes ``2i`` and ``2i + 1``; the
    second half of ``nodes`` holds the pieces.
    """

    def __init__(self, nodes: list[tuple[int, int]]):
        self.nodes = nodes

    @classmethod
    def build(cls, leaves: Sequence[tuple[int, int]]) -> TokenTree:
        size = 1
        while size < len(leaves):
            size *= 2
        nodes = [(0, 0)] * size + list(leaves) + [(0, 0)] * (size - len(leaves))
        for i in range(size - 1, 0, -1):
            nodes[i] = (nodes[2 * i][0] + nodes[2 * i + 1][0], nodes[2 * i][1] + nodes[2 * i + 1][1])
        return cls(nodes)

    @property
    def leaves(self) -> list[tuple[int, int]]:
        return self.nodes[len(self.nodes) // 2 :]

    def find(self, at: int) -> tuple[int, int]:
        """The piece that holds code point ``at`` (or the last one with text) and where it starts."""
        i, start, half = 1, 0, len(self.nodes) // 2
        at = max(0, min(at, self.nodes[1][0] - 1))
        while i < half:
            i *= 2
            if at - start >= self.nodes[i][0]:
                start += self.nodes[i][0]
                i += 1
        return i - half, start

    def set(self, leaf: int, value: tuple[int, int]) -> None:
        i = leaf + len(self.nodes) // 2
        change = value[0] - self.nodes[i][0], value[1] - self.nodes[i][1]
        while i:
            self.nodes[i] = self.nodes[i][0] + change[0], self.nodes[i][1] + change[1]
            i //= 2

    def edit(self, text: str, start: int, end: int, new: str, count) -> tuple[str, int]:
        """Replace ``text[start:end]`` by ``new``; returns the text and how many code points were encoded."""
        start = max(0, min(start, len(text)))
        end = max(start, min(end, len(text)))
        first, left = self.find(start)
        last, right = self.find(max(start, end - 1))
        right += self.leaves[last][0]
        if start == left and left:  # the edge before this piece may be gone
            first, left = self.find(left - 1)
        while right < len(text):
            changed = text[left:start] + new + text[end:right]
            if changed and not changed[-1].isspace() and text[max(right, end)].isspace():
                break
            last, right = self.find(right)
            right += self.leaves[last][0]
        changed = text[left:start] + new + text[end:right]
        if len(changed) <= 4 * PIECE:
            for leaf in range(first + 1, last + 1):
                self.set(leaf, (0, 0))
            self.set(first, (len(changed), count(changed)))
        else:
            fresh = [(len(p), count(p)) for p in _pieces(changed)]
            kept = self.leaves
            self.nodes = TokenTree.build([x for x in kept[:first] + fresh + kept[last + 1 :] if x[0]]).nodes
        return text[:start] + new + text[end:], len(changed)


def count_tokens(documents: DataFrame, vocabulary: str, text: str = "text", tree: str = "tree") -> DataFrame:
    """Add the token tree of every whole text; its second node (``tree[1].tokens``) is the total.

    ``vocabulary`` is the path of a rank file of a byte-level vocabulary, present
    on every executor.  NULL texts count as empty.
    """
    @F.arrow_udf(_TREE)
    def build(texts: pa.Array) -> pa.Array:
        count = _counter(vocabulary)
        return _as_arrow([TokenTree.build([(len(p), count(p)) for p in _pieces(t.as_py() or "")]) for t in texts])

    return documents.withColumn(tree, build(F.col(text)))


def _as_arrow(trees: list[TokenTree]) -> pa.Array:
    ends, chars, tokens = [0], [], []
    for t in trees:
        chars += [n[0] for n in t.nodes]
        tokens += [n[1] for n in t.nodes]
        ends.append(len(chars))
    nodes = pa.StructArray.from_arrays([pa.array(chars, pa.int32()), pa.array(tokens, pa.int32())], ["chars", "tokens"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), nodes)


def apply_edits(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Apply each row's edits to its ``text`` and ``tree``.

    ``edits`` is an array of ``(start, end, new)``, applied in turn, each in code
    points of the text that the previous ones left; positions beyond the text
    mean its end, a NULL ``new`` deletes.  Returns ``doc_id``, ``text``, ``tree``,
    ``tokens_before``, ``tokens_after`` and ``encoded_chars``, the code points
    that had to be encoded again.
    """
    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(vocabulary)
        for batch in batches:
            texts, trees, before, encoded = [], [], [], []
            for text, nodes, edits in zip(*(batch.column(i) for i in (1, 2, 3))):
                text, nodes = text.as_py() or "", nodes.values
                tree = TokenTree(list(zip(nodes.field("chars").to_pylist(), nodes.field("tokens").to_pylist())))
                before.append(_total(tree))
                work = 0
                for e in edits.as_py() or ():
                    text, again = tree.edit(text, e["start"], e["end"], e["new"] or "", count)
                    work += again
                texts.append(text)
                trees.append(tree)
                encoded.append(work)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), _as_arrow(trees), pa.array(before, pa.int64()),
                 pa.array([_total(t) for t in trees], pa.int64()), pa.array(encoded, pa.int64())],
                ["doc_id", "text", "tree", "tokens_before", "tokens_after", "encoded_chars"],
            )

    schema = f"doc_id long, text string, tree {_TREE}, tokens_before long, tokens_after long, encoded_chars long"
    return documents.select(F.col("doc_id").cast("long"), "text", "tree", "edits").mapInArrow(update, schema)


def _total(tree: TokenTree) -> int:
    return tree.nodes[1][1]
