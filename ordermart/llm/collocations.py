"""Phrases whose words occur together far more often than chance explains (collocations).

Frequent phrases are found as Toivonen proposed. A sample of the texts proposes phrases. One
pass over all texts then counts, exactly, the proposed phrases and their negative border: the
phrases that were not proposed although both phrases one word shorter were. If nothing on the
border is frequent, nothing beyond it can be, and the result is complete. Otherwise one more
pass counts whatever lies behind the frequent border phrases, which closes the set.

A pass knows the proposed phrases as a bitmap of their fingerprints. Its size has a fixed
bound, so it can be sent to all tasks however many phrases there are. Phrases that share a bit
with a proposed one are counted in vain, and none is missed. A last pass reads off the text of
the frequent phrases and counts them by it, so no result rests on a fingerprint alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.batches import pieces
from ordermart.llm.windows import Fingerprints, runs, text_bytes
from ordermart.plans.sizing import broadcast_if_small
from ordermart.session import cut_lineage

#: Share of the texts in the sample, and how much rarer than expected a phrase may be in it to be
#: proposed. Both only change how many passes are needed, never the result.
SAMPLE, SLACK = 0.1, 0.4
#: Bounds of a bitmap, in bits as a power of two (4 KB to 32 MB), and its bits for each phrase.
LEAST_BITS, MOST_BITS, BITS_PER_PHRASE = 15, 28, 16
PIECE_BYTES = 1 << 20

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?\n\v\f\r"]] = True
_SPACE = np.zeros(256, bool)
_SPACE[[*b" \t"]] = True
_PLAIN = np.frombuffer(bytes(range(256)).lower().replace(b"\t", b" "), np.uint8)


class Phrases:
    """The words of a piece of text, and the fingerprints of its phrases."""

    def __init__(self, langs: list[str], text: np.ndarray, rows: np.ndarray):
        self.text, apart = _PLAIN[text], _BREAK[text]
        self.begin, self.end = runs(~apart & ~_SPACE[text], rows)
        row = np.searchsorted(rows, self.begin, "right") - 1
        self.part = np.searchsorted(np.flatnonzero(apart), self.begin) + row
        marks = {lang: hashlib.blake2b(lang.encode(), digest_size=8).digest() for lang in set(langs)}
        self._langs = np.frombuffer(b"".join(marks[lang] for lang in langs), np.uint64)[row]

    def fingerprints(self, seed: int) -> Fingerprints:
        words = Fingerprints.of_bytes(self.text, seed).ranges(self.begin, self.end)
        return Fingerprints(words + self._langs)

    def starts(self, length: int) -> np.ndarray:
        """Whether a phrase of ``length`` words starts at each word."""
        n = max(0, len(self.part) - length + 1)
        return np.append(self.part[:n] == self.part[length - 1:], np.zeros(len(self.part) - n, bool))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """Languages, bytes and rows of pieces of a bounded size; longer texts are cut where phrases end."""
    for b in pieces(batches, "text", PIECE_BYTES):
        text, rows = text_bytes(b["text"])
        cuts = []
        if len(rows) == 2:
            ends = np.flatnonzero(_BREAK[text])
            at = np.searchsorted(ends, np.arange(PIECE_BYTES, len(text), PIECE_BYTES))
            cuts = np.unique(ends[at[at < len(ends)]]).tolist()
        if not cuts:
            yield b["lang"].to_pylist(), text, rows
            continue
        for begin, end in pairwise([0, *cuts, len(text)]):
            yield b["lang"].to_pylist(), text[begin:end], np.array([0, end - begin])


def _bits(phrases: DataFrame, power: int | None = None) -> np.ndarray:
    """A bitmap of the phrases' fingerprints, 2 to the ``power`` bits, packed into bytes."""
    if power is None:
        power = min(MOST_BITS, max(LEAST_BITS, (phrases.count() * BITS_PER_PHRASE).bit_length()))
    place = F.shiftrightunsigned("phrase", 64 - power) + 1
    blocks = (phrases.groupBy(F.bitmap_bucket_number(place).alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    out = np.zeros(1 << power - 3, np.uint8)
    for block, bits in blocks:
        out[(block - 1) * len(bits):block * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _known(bits: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    place = phrases >> np.uint64(65 - len(bits).bit_length() - 3)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _counts(texts: DataFrame, least: float, choose: Callable, longest: int) -> DataFrame:
    """(phrase, n) for the fingerprints that ``choose`` picks, where they occur ``least`` times.

    ``choose(length, starts, fingerprints, state)`` returns the places to count; it keeps what it
    needs from one length to the next in ``state``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _texts(batches):
            phrases = Phrases(*part)
            marks, found, state = phrases.fingerprints(1), [], {}
            for length in range(1, longest + 1):
                counted = choose(length, phrases.starts(length), marks, state)
                found.append(marks.ranges(counted, counted + length))
            values, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], names=["phrase", "n"])

    counts = texts.mapInArrow(count, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
    return cut_lineage(counts.where(F.col("n") >= least))


def _every(length, starts, marks, state):
    return np.flatnonzero(starts)


def _inside(bits: np.ndarray, seen: np.ndarray | None = None) -> Callable:
    """Phrases whose parts one word shorter are both in ``bits``, unless a pass over ``seen`` had them.

    After such a pass, a part that is counted only now passes for frequent too. So one more pass
    reaches every frequent phrase behind the border, however much longer it is.
    """
    def choose(length, starts, marks, state):
        reached = {}
        for name, known in ("new", bits), ("old", seen):
            parts = state.get(name, starts)
            reached[name] = starts & (parts & np.append(parts[1:], False) if length > 1 else known is not None)
            words = np.flatnonzero(reached[name])
            state[name] = np.zeros(len(starts), bool)
            if len(words):
                state[name][words] = _known(known, marks.ranges(words, words + length))
        counted = reached["new"] & ~reached["old"]
        if seen is not None:
            state["new"] |= counted
        return np.flatnonzero(counted)

    return choose


def _named(texts: DataFrame, bits: np.ndarray, longest: int) -> DataFrame:
    """(lang, phrase, words, f): the phrases in ``bits`` by their text. The row with 0 words and
    no phrase has all words of its language."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, text, rows in _texts(batches):
            phrases = Phrases(langs, text, rows)
            first, second = phrases.fingerprints(1), phrases.fingerprints(2)
            row = np.searchsorted(rows, phrases.begin, "right") - 1
            own = phrases.text.tobytes()
            lang, names, words, number = [*langs], [None] * len(langs), [0] * len(langs), np.bincount(
                row, minlength=len(langs)).tolist()
            choose, state = _inside(bits), {}
            for length in range(1, longest + 1):
                choose(length, phrases.starts(length), first, state)
                at = np.flatnonzero(state["new"])
                one, two = first.ranges(at, at + length), second.ranges(at, at + length)
                order = np.argsort(one)
                at, one, two = at[order], one[order], two[order]
                new = np.flatnonzero(np.append(True, (one[1:] != one[:-1]) | (two[1:] != two[:-1]))[:len(at)])
                number += np.diff(new, append=len(at)).tolist()
                at = at[new]
                texts = (own[s:e] for s, e in zip(phrases.begin[at].tolist(), phrases.end[at + length - 1].tolist()))
                names += texts if length == 1 else [b" ".join(t.split()) if b"  " in t else t for t in texts]
                lang += [langs[i] for i in row[at].tolist()]
                words += [length] * len(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.string()), pa.array(names, pa.binary()).cast(pa.string()),
                 pa.array(words, pa.int32()), pa.array(number, pa.int64())], names=["lang", "phrase", "words", "f"])

    return (texts.mapInArrow(name, "lang string, phrase string, words int, f long")
            .groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")))


def frequent_phrases(docs: DataFrame, least: int, longest: int, text_col: str = "text",
                     lang_col: str = "lang") -> DataFrame:
    """(lang, phrase, words, f): all phrases of up to ``longest`` words that occur ``least`` times
    in their language, single words included, and one row for each language with 0 words, no
    phrase, and f the number of all its words.

    Case from A to Z is ignored. Phrases end at ``. , ; : ! ?`` and line ends; words are apart by
    spaces and tabs. A text in no language counts for ``und``; NULL texts are empty. Repeated
    rows count again.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    bits = _bits(_counts(texts.sample(SAMPLE, seed=1), max(2, least * SAMPLE * SLACK), _every, longest))
    frequent = _counts(texts, least, _inside(bits), longest)
    grown = bits | _bits(frequent, len(bits).bit_length() + 2)
    if (grown != bits).any():
        frequent = frequent.unionByName(_counts(texts, least, _inside(grown, bits), longest))
    named = _named(texts, _bits(frequent), longest)
    return cut_lineage(named.where((F.col("f") >= least) | (F.col("words") == 0)))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, absorbed_percent: int = 100,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Frequent phrases of 2 to ``longest`` words with their score: lang, phrase, a, l, r, n, score.

    A phrase that occurs ``a`` times is cut in two, and the parts occur ``l`` and ``r`` times among
    ``n`` words. The score is 1000 * a * n / (l * r), rounded down, 1000 being what chance gives.
    The cut with the lowest score counts, then the first one. A phrase is left out when one that
    contains it occurs at least ``absorbed_percent`` of its times.
    """
    counts = frequent_phrases(docs, least, longest, text_col, lang_col)
    whole = counts.where("words > 1").withColumnRenamed("f", "a")
    inner = F.expr("flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), "
                   "i -> array_join(slice(split(phrase, ' '), i, size), ' '))))")
    longer = (whole.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("_longer")))
    whole = (whole.join(longer, ["lang", "phrase"], "left")
             .where(F.coalesce(F.col("_longer") * 100 < F.col("a") * absorbed_percent, F.lit(True))))
    known = broadcast_if_small(counts.where(F.col("words").between(1, longest - 1)).select("lang", "phrase", "f"))
    cuts = (whole.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', k - words)"))
            .join(known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
            .join(F.broadcast(counts.where("words = 0").select("lang", F.col("f").alias("n"))), "lang"))
    big = "CAST({} AS DECIMAL(19, 0))".format
    score = F.expr(f"(1000 * {big('a')} * {big('n')}) div ({big('l')} * {big('r')})")
    return (cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut"))
            .select("lang", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language with the highest scores."""
    found = collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.withColumn("rank", F.row_number().over(best)).where("rank <= 2000")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
