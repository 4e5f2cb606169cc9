"""Find e-mail addresses, IP addresses, card numbers and phone numbers, also in disguise.

Plain identifiers are found by pattern. A chain of transducers then undoes common disguises:
look-alike letters (Cyrillic ``а`` for ``a``), digits spelled as words, and ``at`` and ``dot``
for ``@`` and ``.``. Each transducer knows which source characters every character of its
output stands for, so an identifier found in the rewritten text is reported, like all others,
by its place in the original text.

All patterns run in time proportional to the text, whatever it holds.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.batches import pieces

KINDS = ("email", "ip", "card", "phone")

#: Cyrillic and Greek letters that look like the Latin letters below them.
LOOK_ALIKES = (
    "авеѕіјкмнорсԁтухԛԝАВЕЅІЈКМНОРСТУХΑΒΕΖΗΙΚΜΝΟΡΤΥΧαορνικυ",
    "aBesijkMHopcdTyxqwABESIJKMHOPCTYXABEZHIKMNOPTYXaopviku")
#: Characters that take no room on a page.
INVISIBLE = "­​‌‍⁠﻿"
#: Spelled digits from 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = ("zero one two three four five six seven eight nine",
               "null eins zwei drei vier fünf sechs sieben acht neun",
               "zéro un deux trois quatre cinq six sept huit neuf",
               "cero uno dos tres cuatro cinco seis siete ocho nueve")
AT_WORDS, DOT_WORDS = "at|arobase|arroba|ät", "dot|point|punkt|punto"

TEXT_BYTES = 8 << 20

_FOUND = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("begin", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("disguised", T.BooleanType())]))

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Whatever an IP address or a card number is made of, so that prose is passed over once.
_NUMBERS = re.compile(r"[0-9][0-9 .-]{6,}+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for host in _HOST.finditer(text):
        begin = at = host.start()
        while begin > last and text[begin - 1] in _LOCAL:
            begin -= 1
        if begin < at:
            last = host.end()
            yield begin, last


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) < 256


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(begin, kind, end) of all identifiers that are written plainly; ``kind`` is a place in ``KINDS``."""
    for begin, end in _emails(text):
        yield begin, 0, end
    for run in _NUMBERS.finditer(text):
        for m in _IP.finditer(text, *run.span()):
            if all(map(_small, m[0].split("."))):
                yield m.start(), 1, m.end()
        for m in _CARD.finditer(text, *run.span()):
            if m.end() - m.start() >= 12:
                digits = _digits(m[0])
                if 12 <= len(digits) <= 19 and _luhn(digits):
                    yield m.start(), 2, m.end()
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield m.start(), 3, m.end()


class Rewritten:
    """A text after replacements, that knows the source of each of its characters."""

    def __init__(self, text: str, edits: Iterable[tuple[int, int, str]]):
        out, size, done = [], 0, 0
        self._begins, self._edits = [], []
        for begin, end, new in edits:
            out += text[done:begin], new
            size += begin - done
            self._begins.append(size)
            self._edits.append((size + len(new), begin, end))
            size, done = size + len(new), end
        self.text = "".join([*out, text[done:]]) if self._edits else text

    def source(self, at: int) -> tuple[int, int]:
        """Begin and end of the source characters that the character ``at`` stands for."""
        edit = bisect_right(self._begins, at) - 1
        if edit < 0:
            return at, at + 1
        new_end, begin, end = self._edits[edit]
        return (begin, end) if at < new_end else (end + at - new_end, end + at - new_end + 1)


@cache
def _letters() -> dict[str, str]:
    """Characters other than ASCII that stand for one ASCII letter, digit or sign."""
    table = dict(zip(*LOOK_ALIKES)) | dict.fromkeys(INVISIBLE, "")
    for code in range(128, 0x1FBFA):
        char = chr(code)
        digit = unicodedata.digit(char, None)
        same = unicodedata.normalize("NFKC", char) if digit is None else str(digit)
        if len(same) == 1 and "!" <= same <= "~":
            table.setdefault(char, same)
    return table


def plain_letters(text: str) -> Iterator[tuple[int, int, str]]:
    used = _letters().keys() & set(text)
    if used:
        for m in re.finditer("[" + "".join(map(re.escape, used)) + "]", text):
            yield *m.span(), _letters()[m[0]]


_VALUES = {word: str(i) for words in DIGIT_WORDS for i, word in enumerate(words.split())}
_WORD = "(?:" + "|".join(sorted(_VALUES, key=len, reverse=True)) + ")"
_SPELLED = re.compile(rf"\b(?:plus[ -])?{_WORD}(?:[ -](?:{_WORD}|[0-9]+)){{2,}}+\b", re.IGNORECASE)
_TOKEN = re.compile(r"([^ -]+)([ -]?)")


def spelled_digits(text: str) -> Iterator[tuple[int, int, str]]:
    """Three or more digits in a row that begin with a spelled one, closed up."""
    for run in _SPELLED.finditer(text):
        for m in _TOKEN.finditer(text, *run.span()):
            word = m[1].lower()
            yield *m.span(1), "+" if word == "plus" else _VALUES.get(word, word)
            if m[2] and m.end() < run.end():
                yield *m.span(2), ""


_LABEL = "[A-Za-z0-9-]{1,63}"
_SIGNS = re.compile(
    rf"[\[({{<] {{0,2}}(?:(?P<at>{AT_WORDS}|@)|{DOT_WORDS}|\.) {{0,2}}[\])}}>]"
    rf"|(?<=[0-9]) (?:{DOT_WORDS}) (?=[0-9])"
    rf"|(?P<address>(?:(?<=[A-Za-z0-9]) (?:{AT_WORDS}) |@){_LABEL}(?: (?:{DOT_WORDS}) {_LABEL}){{1,8}})", re.IGNORECASE)
_SPACED = re.compile(rf" (?:({AT_WORDS})|{DOT_WORDS}) ", re.IGNORECASE)


def at_and_dot(text: str) -> Iterator[tuple[int, int, str]]:
    """``[at]`` and ``(dot)`` in brackets of any kind; without brackets only where both make an address."""
    done = 0
    for m in _SIGNS.finditer(text):
        if m["address"]:
            for word in _SPACED.finditer(text, *m.span()):
                yield *word.span(), "@" if word[1] else "."
            done = m.end()
            continue
        begin, end = m.span()
        while begin > max(done, m.start() - 2) and text[begin - 1] == " ":
            begin -= 1
        # Spaces after the sign stay where another sign may need them.
        if text[end:end + 1] == " " and text[end + 1:end + 2] in _LOCAL:
            end += 1
        yield begin, end, "@" if m["at"] else "."
        done = end


TRANSDUCERS = plain_letters, spelled_digits, at_and_dot


@cache
def _signs_of_disguise() -> str:
    """A pattern found in every text that a transducer changes, for Arrow's linear-time search."""
    letters = "".join(f"\\x{{{ord(c):x}}}" for c in _letters())
    return (f"[{letters}]|(?i:{_WORD}[ -](?:{_WORD}|[0-9]+)[ -](?:{_WORD}|[0-9])"
            rf"|[\[({{<] {{0,2}}(?:{AT_WORDS}|@|{DOT_WORDS}|\.) {{0,2}}[\])}}>]"
            rf"|[0-9] (?:{DOT_WORDS}) [0-9]|(?: (?:{AT_WORDS}) |@){_LABEL} (?:{DOT_WORDS}) )")


def spans(text: str, disguised: bool = True) -> list[tuple[int, int, int, bool]]:
    """(begin, kind, end, disguised) of all identifiers in ``text``, in order; without
    ``disguised``, only of the plain ones."""
    plain = sorted(plain_spans(text))
    steps, current = [], text
    for transducer in TRANSDUCERS if disguised else ():
        step = Rewritten(current, transducer(current))
        if step.text is not current:
            steps.append(step)
            current = step.text
    if not steps:
        return [(*span, False) for span in plain]
    found = {(begin, kind, end): False for begin, kind, end in plain}
    for begin, kind, end in plain_spans(current):
        seen, last = current[begin:end], end - 1
        for step in reversed(steps):
            begin, last = step.source(begin)[0], step.source(last)[1] - 1
        if text[begin:last + 1] != seen:
            found.setdefault((begin, kind, last + 1), True)
    return sorted((*span, disguised) for span, disguised in found.items())


def _spans_of(texts: pa.Array) -> Iterator[list[tuple[int, int, int, bool]]]:
    disguised = pc.match_substring_regex(texts.fill_null(""), _signs_of_disguise())
    return (spans(t.as_py() or "", d.as_py()) for t, d in zip(texts, disguised))


def find_personal_data(docs: DataFrame, text_col: str = "text", found_col: str = "found") -> DataFrame:
    """``docs`` with ``found_col`` in place of the text: an array of (kind, begin, end, disguised).

    Places are code points of the original text, the end exclusive, in order of begin and then of
    ``KINDS``. A disguised identifier is reported beside a plain one that lies inside it. NULL
    and empty texts have none. Repeated rows are kept, as are all other columns; one that is
    already called ``found_col`` is an error.
    """
    names = [c for c in docs.columns if c != text_col]
    if found_col in names:
        raise ValueError(f"the table already has a column {found_col!r}")
    schema = T.StructType([*(docs.schema[c] for c in names), T.StructField(found_col, _FOUND)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int64()), ("end", pa.int64()),
                                   ("disguised", pa.bool_())]))
        for b in pieces(batches, text_col, TEXT_BYTES):
            found = [[{"kind": KINDS[k], "begin": s, "end": e, "disguised": d} for s, k, e, d in own]
                     for own in _spans_of(b[text_col])]
            yield pa.RecordBatch.from_arrays([*(b[c] for c in names), pa.array(found, kind)], names=[*names, found_col])

    return docs.mapInArrow(run, schema)


def masked(text: str, found: list[tuple[int, int, int, bool]]) -> str:
    """``text`` with every identifier replaced by its kind in brackets; of overlapping ones, the first names it."""
    out, done = [], 0
    for begin, kind, end, _ in found:
        if begin >= done:
            out += text[done:begin], f"[{KINDS[kind]}]"
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every identifier in its text replaced by its kind in brackets; NULL texts stay."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, text_col, TEXT_BYTES):
            clean = pa.array([masked(t.as_py(), own) if t.is_valid else None
                              for t, own in zip(b[text_col], _spans_of(b[text_col]))], pa.string())
            yield pa.RecordBatch.from_arrays([clean if c == text_col else b[c] for c in names], names=names)

    return docs.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers in every document: how many of each kind, and where."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, KINDS),
        F.sha2(listed(F.filter("found", lambda s: ~s["disguised"])), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))
