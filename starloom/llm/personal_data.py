"""Find and mask personal data with built-in column functions.

Regular expressions propose spans, checksums (Luhn for cards, mod-97 for bank
accounts) and value ranges confirm them, and words close to a span adjust its
score.  Everything is a row-wise expression: no shuffle, no Python worker.

Kinds in reporting order:

* ``email``, ``ip``, ``card``, ``phone``: kept whenever their format and
  checksum hold; context only raises the score.
* ``iban``: an international bank account number of its country's length that passes mod-97.
* ``national_id``: three-two-four digits, kept only when a word such as "SSN"
  stands close by, as the bare format also fits order numbers.

NULL and empty texts have no spans.  Positions count code points, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: how to propose it, confirm it and score it."""

    name: str
    pattern: str
    needs: str
    score: float
    context: str


#: Countries by the length of their account numbers.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO EG GT HU LB NI PL SV",
    29: "BR PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _account_pattern() -> str:
    """Two letters, two digits and the rest of the country's length, in groups of four or in one."""
    forms = []
    for length, countries in ACCOUNT_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        tail = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        forms.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{tail}")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


#: Code points in one portion of a text, and items in one portion of a running result.
_BLOCK, _PORTION = 256, 64
_BYTE = "0*(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"

# Quantifiers are possessive and runs start at their first character (or right
# after the previous match), so a scan never re-reads a long run.  Neither
# changes what matches.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@", 0.9, "mail|contact|write|reply",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", ".", 0.7, "address|host|server|client|login"),
    # A whole run of digits with single separators, 16 to 19 digits long.
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
        "", 0.8, "card|visa|credit|payment|paid",
    ),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", _account_pattern(), "", 0.8, "iban|account|bank|transfer"),
    Kind(
        "national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "-", 0.3, "ssn|social security|national id|tax id",
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod97(value: Column) -> Column:
    """Remainder of an account number after moving its first four characters to the end."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), step)


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    if kind == "iban":
        return _mod97(value) == 1
    return F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(items: Column, end: Callable, made: Callable, kind: str) -> Column:
    """``made(at, item)`` of every item, where ``at`` is ``end(at, item)`` of the item before, or 0.

    Appending copies an array, so results are gathered in portions first: the
    time grows with the number of items rather than with its square.
    """
    none = F.array().cast(f"array<{kind}>")

    def one(state: Column, item: Column) -> Column:
        out = F.array_append(state["out"], made(state["at"], item))
        return F.struct(end(state["at"], item).alias("at"), out.alias("out"))

    def portion(state: Column, part: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), none.alias("out"))
        return F.aggregate(part, begin, one, lambda s: F.struct(
            s["at"].alias("at"), F.array_append(state["out"], s["out"]).alias("out")
        ))

    def everything(held: Column) -> Column:
        last = F.greatest(F.size(held) - 1, F.lit(0))
        parts = F.transform(F.sequence(F.lit(0), last, F.lit(_PORTION)), lambda i: F.slice(held, i + 1, F.lit(_PORTION)))
        begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<array<{kind}>>").alias("out"))
        return F.aggregate(parts, begin, portion, lambda s: F.flatten(s["out"]))

    return _with(items, everything)


def _blocks(text: Column) -> Column:
    """A text in portions, from which :func:`_between` cuts without reading from its start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))


def _between(blocks: Column, start: Column, end: Column) -> Column:
    """Code points ``start`` to ``end`` (exclusive) of a text given by its :func:`_blocks`."""
    first = F.floor(start / _BLOCK)
    held = F.slice(blocks, (first + 1).cast("int"), (F.ceil(end / _BLOCK) - first).cast("int"))
    return F.substr(F.array_join(held, ""), (start - first * _BLOCK + 1).cast("int"), (end - start).cast("int"))


def _proposed(text: Column, kind: Kind) -> Column:
    """All matches of a kind with their positions, from the pieces of text between them."""
    form = "struct<start:bigint,end:bigint,value:string>"

    def end(at: Column, pair: Column) -> Column:
        return at + F.length(pair["gap"]) + F.length(pair["value"])

    def span(at: Column, pair: Column) -> Column:
        return F.struct((at + F.length(pair["gap"])).alias("start"), end(at, pair).alias("end"), pair["value"].alias("value"))

    def placed(values: Column) -> Column:
        gaps = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(values))
        pairs = F.zip_with(values, gaps, lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
        return F.when(F.size(values) > 0, _running(pairs, end, span, form))

    found = _with(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), placed)
    # Most texts lack the kind's fixed character and skip both scans.
    return F.coalesce(F.when(F.contains(text, F.lit(kind.needs)), found) if kind.needs else found, F.array().cast(f"array<{form}>"))


def personal_spans(text: Column, min_score: float = 0.5, reach: int = 40) -> Column:
    """Array of ``(kind, start, end, value, score)`` for one text, by kind and then start.

    ``reach`` is the number of code points before and after a span in which
    context words count.  Spans scoring below ``min_score`` are dropped; base
    kinds start above 0.5.
    """
    text = F.coalesce(text, F.lit(""))
    form = "struct<kind:string,start:bigint,end:bigint,value:string,score:double>"

    def scored(kind: Kind, blocks: Column):
        def one(span: Column) -> Column:
            before = F.greatest(span["start"] - reach, F.lit(0))
            near = F.concat_ws(" ", _between(blocks, before, span["start"]), _between(blocks, span["end"], span["end"] + reach))
            bonus = F.when(F.lower(near).rlike(rf"\b(?:{kind.context})"), 0.3).otherwise(0.0)
            return F.struct(
                F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                span["value"].alias("value"), F.least(F.lit(1.0), F.lit(kind.score) + bonus).alias("score"),
            )

        return one

    def of_kind(kind: Kind) -> Column:
        confirmed = F.filter(_proposed(text, kind), lambda span: _confirmed(kind.name, span["value"]))
        found = _with(confirmed, lambda spans: F.when(
            F.size(spans) > 0, _with(_blocks(text), lambda blocks: F.transform(spans, scored(kind, blocks)))
        ))
        return F.coalesce(found, F.array().cast(f"array<{form}>"))

    return F.filter(F.concat(*map(of_kind, KINDS)), lambda s: s["score"] >= min_score)


def find_personal_data(documents: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add the array column ``spans`` (replacing one of that name) to every row."""
    return documents.withColumn(spans, personal_spans(F.col(text)))


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span in ``text`` by its kind in angle brackets, e.g. ``<email>``.

    Overlapping spans are masked once, under the name of the one that starts
    first.  Other columns and NULL texts stay as they are.
    """
    whole = F.col(text)

    def masked(spans: Column, blocks: Column) -> Column:
        def piece(at: Column, span: Column) -> Column:
            kept = _between(blocks, at, span["start"])
            return F.when(span["start"] >= at, F.concat(kept, F.lit("<"), span["kind"], F.lit(">"))).otherwise("")

        pieces = _running(spans, lambda at, span: F.greatest(at, span["end"]), piece, "string")
        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(pieces, ""), _between(blocks, last, F.length(whole).cast("bigint")))

    ordered = F.array_sort(F.transform(
        personal_spans(whole), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    ))
    changed = _with(ordered, lambda spans: F.when(
        F.size(spans) > 0, _with(_blocks(whole), lambda blocks: masked(spans, blocks))
    ))
    return documents.withColumn(text, F.coalesce(changed, whole))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """One row per document: spans per base kind, a digest of the base spans, and all spans as text."""
    found = documents.select("doc_id", personal_spans(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[count(k) for k in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )
