"""Personal data in texts: mail and network addresses, card and phone numbers.

Identifiers written plainly are found in the text itself.  Disguised ones ("jane (at) mail
dot example dot org", look-alike letters, spelled digits) are found in a normalised copy,
which a transducer makes while it notes where each rewritten part came from; matches there
are mapped back to the characters of the source text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import map_texts, read_documents, texts_of

KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: Four numbers or more with dots between; a longer chain holds several addresses.
DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3,}+")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9]){11,}+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")

#: Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(zip(
    "АВЕКМНОРСТХУІЈЅаеорсухіјѕԁԛԝһΑΒΕΖΗΙΚΜΝΟΡΤΥΧοανι",
    "ABEKMHOPCTXYIJSaeopcyxijsdqwhABEZHIKMNOPTYXoavi", strict=True))
#: Digits as words: English, German, French, Spanish.  The articles "un" and "une" are left out.
SPELLED = {word: str(digit) for words in (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro - deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
) for digit, word in enumerate(words.split()) if word != "-"}
AT, DOT = "at|arroba|arobase", "dot|punkt|punto"
INVISIBLE = "­​‌‍⁠﻿"
#: What the transducer rewrites.
DISGUISE = re.compile(
    rf"(?P<inner>[\[({{<]\s?(?:(?P<at>{AT}|@)|{DOT}|\.)\s?[\])}}>])|[{INVISIBLE}]+"
    rf"|\b(?:(?P<word_at>{AT})|(?P<word_dot>{DOT})|(?P<plus>plus)|(?P<digit>{'|'.join(SPELLED)}))\b", re.IGNORECASE)
SPELLED_DOMAIN = re.compile(rf"\s[A-Za-z0-9-]+(?:\s(?:{DOT})\s|\s?[\[({{<]\s?(?:{DOT}|\.)\s?[\])}}>])", re.IGNORECASE)
PLAIN_DOMAIN = re.compile(r"\s[A-Za-z0-9-]+\.[A-Za-z]{2}")
#: A word that is a mailbox rather than prose: it holds a digit, dot or underscore.
MAILBOX = re.compile(r"[A-Za-z0-9%+-]*[0-9._][A-Za-z0-9._%+-]*$")
NUMBER_AHEAD = re.compile(rf"\s?(?:[0-9]|(?:{'|'.join(SPELLED)})\b)", re.IGNORECASE)
SPELLED_AHEAD = re.compile(rf"\s(?:{'|'.join(SPELLED)})\b", re.IGNORECASE)
LATIN = re.compile(r"[\x00-ɏ]*")


class Span(NamedTuple):
    """A find: code points ``start`` to ``end``, the latter exclusive."""

    start: int
    rank: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.rank]}:{self.start}:{self.end}"


def luhn(digits: str) -> bool:
    """Whether the digits pass the check that card numbers end with."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers as written, leftmost and without overlap within a kind."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            found.append(Span(start, 0, last))
        at = text.find("@", max(at + 1, last))
    for chain in DOTTED.finditer(text):
        parts, start = chain[0].split("."), chain.start()
        for i in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[i:i + 4])) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[i:i + 4]):
                found.append(Span(start, 1, end))
            start = end + 1
    for number in DIGITS.finditer(text):
        digits = NO_DIGIT.sub("", number[0])
        if len(digits) <= 19 and luhn(digits):
            found.append(Span(number.start(), 2, number.end()))
    for number in PHONE.finditer(text):
        if 9 <= len(NO_DIGIT.sub("", number[0])) <= 15:
            found.append(Span(number.start(), 3, number.end()))
    return sorted(found)


@cache
def characters() -> dict[int, str]:
    """Look-alike letters, full-width signs and digits of other scripts, each with its ASCII form."""
    import unicodedata

    table = {ord(a): b for a, b in LOOKALIKES.items()} | {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
    for c in range(0x250, 0x20000):
        value = unicodedata.decimal(chr(c), None)
        if value is not None:
            table[c] = str(value)
    return table


class Normalised(NamedTuple):
    """A rewritten text; part i starts at ``starts[i]`` here and covers ``sources[i]`` there."""

    text: str
    starts: list[int]
    sources: list[tuple[int, int, bool]]

    def source(self, span: Span) -> tuple[Span, bool]:
        """The span in the source text, and whether a rewritten part lies in it."""
        first, last = bisect_right(self.starts, span.start) - 1, bisect_right(self.starts, span.end - 1) - 1
        a, b = self.sources[first], self.sources[last]
        start = a[0] if a[2] else a[0] + span.start - self.starts[first]
        end = b[1] if b[2] else b[0] + span.end - self.starts[last]
        return Span(start, span.rank, end), any(s[2] for s in self.sources[first:last + 1])


def rewrite(text: str, match: re.Match) -> tuple[int, int, str] | None:
    """The characters that a disguise takes with the blanks around it, and what they mean."""
    start, end, kind = match.start(), match.end(), match.lastgroup
    if kind is None:
        return start, end, ""
    if kind == "digit":
        # Spelled digits in a row make one number.
        return start, end + bool(SPELLED_AHEAD.match(text, end)), SPELLED[match[0].lower()]
    if kind == "plus":
        return (start, end + text[end:end + 1].isspace(), "+") if NUMBER_AHEAD.match(text, end) else None
    before, after = text[start - 1:start].isspace(), text[end:end + 1].isspace()
    if kind in ("word_at", "word_dot"):
        if not (before and after):
            return None
        if kind == "word_at" and not SPELLED_DOMAIN.match(text, end) and not (
                PLAIN_DOMAIN.match(text, end) and MAILBOX.search(text[max(0, start - 65):start - 1].split(" ")[-1])):
            return None
    return start - before, end + after, "@" if kind == "word_at" or match["at"] else "."


def normalise(text: str, table: dict[int, str]) -> Normalised | None:
    """The text without disguises, or None where it has none."""
    plain = text if LATIN.fullmatch(text) else text.translate(table)
    out, starts, sources, at, size = [], [], [], 0, 0

    def add(part: str, start: int, end: int, changed: bool) -> None:
        nonlocal size
        if part:
            out.append(part)
            starts.append(size)
            sources.append((start, end, changed))
            size += len(part)

    changed = plain != text
    for match in DISGUISE.finditer(plain):
        if found := rewrite(plain, match):
            start = max(found[0], at)
            add(plain[at:start], at, start, False)
            add(found[2], start, found[1], True)
            at, changed = found[1], True
    if not changed:
        return None
    add(plain[at:], at, len(plain), False)
    return Normalised("".join(out), starts, sources)


def disguised_spans(text: str, plain: list[Span], table: dict[int, str]) -> list[Span]:
    """Identifiers that only the normalised text shows, as spans of the source text."""
    copy = normalise(text, table)
    if copy is None:
        return []
    found = {copy.source(span)[0] for span in plain_spans(copy.text)}
    return sorted(s for s in found if not any(p.rank == s.rank and p.start <= s.start and s.end <= p.end for p in plain))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, plain, disguised): the spans of every text, as arrays of ``kind:start:end``.

    Positions are code points.  A null or empty text has no spans; repeated rows and null
    ids are kept; other columns are not read.  Time is linear in a text's length.
    """
    def start():
        table = characters()

        def apply(ids, texts):
            plain = [plain_spans(t) for t in texts]
            return {"doc_id": ids, "plain": [[str(s) for s in p] for p in plain],
                    "disguised": [[str(s) for s in disguised_spans(t, p, table)] for t, p in zip(texts, plain)]}
        return apply

    return map_texts(texts_of(docs, id_col, text_col),
                     "doc_id long, plain array<string>, disguised array<string>", start)


def mask(text: str, table: dict[int, str]) -> str:
    """The text with each identifier replaced by its kind in angle brackets."""
    plain = plain_spans(text)
    spans = sorted([*plain, *disguised_spans(text, plain, table)], key=lambda s: (s.start, -s.end))
    out, at = [], 0
    for span in spans:
        if span.start >= at:
            out += [text[at:span.start], f"<{KINDS[span.rank]}>"]
        at = max(at, span.end)
    return "".join([*out, text[at:]]) if spans else text


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every identifier in the texts masked; null texts stay null, all else as it was."""
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        table = characters()
        return texts.map(lambda t: mask(t, table), na_action="ignore")

    return docs.withColumn(text_col, masked(F.col(text_col)))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document.

    The counts and ``base_sha256`` cover identifiers as written; ``spans`` lists those and
    the disguised ones, and ``n_disguised`` counts the latter.
    """
    found = find_personal_data(read_documents(spark, tables_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")

    order = F.array_sort(F.transform(F.concat("plain", "disguised"), lambda s: F.struct(
        F.split_part(s, F.lit(":"), F.lit(2)).cast("long").alias("start"),
        F.array_position(F.array(*map(F.lit, KINDS)), F.split_part(s, F.lit(":"), F.lit(1))).alias("rank"),
        F.split_part(s, F.lit(":"), F.lit(3)).cast("long").alias("end"), s.alias("span"))))
    return found.select("doc_id", *map(count, KINDS), F.sha2(F.array_join("plain", ",").cast("binary"), 256).alias("base_sha256"),
                        F.array_join(order["span"], ",").alias("spans"),
                        F.size("disguised").cast("long").alias("n_disguised"))
