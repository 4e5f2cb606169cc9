"""Remove long byte strings that occur more than once in a corpus.

All suffixes of all texts would be sorted by a suffix array, but only groups that agree in
their first 400 bytes matter. So this is a radix sort of limited depth, with the most
significant digit first. The first digit is the least 16-gram in those bytes, on which equal
strings agree; it deals the suffixes to buckets, where neighbours with the same digit
travel as one string. Two more digits, fingerprints of each half of the 400 bytes, then
order the suffixes within a bucket. A suffix alone in its group drops out after any pass,
and the groups left after the last one are exactly the repeated strings (see ``windows``).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import windows
from ordermart.llm.windows import Bucket, Fingerprints

#: Bytes of a string that may occur only once, and of the grams that name its bucket.
LENGTH, GRAM = 400, 16
#: Words of the grams that name the bucket of a string of words.
WORD_GRAM = 4


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, whole_characters: bool = False,
                          id_col: str = "doc_id", text_col: str = "text", n_words: int | None = None) -> DataFrame:
    """``docs`` with its text replaced by ``_cut``: kept binary, n_tokens (bytes), n_removed, n_spans.

    A byte is removed if it lies in a string of ``length`` bytes that also starts anywhere
    else, in this or another text; matches may overlap, and no copy stays. Texts are read as
    UTF-8 and judged as given. ``whole_characters`` keeps a character that is only partly
    covered, so that what is kept is UTF-8 too. ``n_spans`` counts the runs removed.
    With ``n_words``, a string of that many whole words that recurs is removed too, however short.

    NULL texts are empty. Repeated rows are copies of each other. Every row is returned,
    with all other columns; only one named ``_cut`` gives way.
    """
    def cut(text, rows, common):
        runs = windows.window_runs(Fingerprints.of_bytes(text, 0).sliding(GRAM), rows, length, GRAM, common)
        return runs, rows, runs[0], runs[0] + runs[1] + length - 1

    def digits(text, rows):
        counts, at = windows.places(rows, length)
        half = length // 2
        return (counts, Fingerprints.of_bytes(text, 1).sliding(half)[at],
                Fingerprints.of_bytes(text, 2).sliding(length - half)[at + half])

    def judge(bucket: Bucket):
        string, low, high = _repeats(bucket, digits, length)
        span, holder = windows.holders(string, bucket.which)
        return holder, low[span], high[span]

    def keep(text, rows, spans):
        gone = windows.covered(spans, rows)
        if whole_characters:
            start = np.flatnonzero((text & 0xC0) != 0x80)
            size = np.diff(start, append=len(text))
            gone = np.repeat(np.logical_and.reduceat(gone, start), size) if len(start) else gone
        starts = gone.copy()
        starts[1:] &= ~gone[:-1]
        begins = rows[:-1][np.diff(rows) > 0]
        starts[begins] = gone[begins]
        left, spans = (np.append(0, np.cumsum(x))[rows] for x in (~gone, starts))
        own, ends = text[~gone].tobytes(), left.tolist()
        return ([own[i:j] for i, j in zip(ends, ends[1:])], np.diff(rows), np.diff(rows) - np.diff(left), np.diff(spans))

    keyed, total = windows.keyed(docs, id_col, text_col)
    texts = keyed.select("_id", "_part", "_text")
    spans = windows.repeated_spans(texts, total, cut, judge)
    if n_words:
        spans = spans.union(_short_word_spans(texts, total, n_words, length))
    return windows.kept_texts(windows.with_spans(keyed, spans), keep, "binary")


def _repeats(bucket: Bucket, digits: Callable, window: int) -> tuple[np.ndarray, ...]:
    """(string, begin, end) of the runs of windows in a bucket that occur more than once."""
    counts, *both = windows.digits_of(bucket, digits)
    flagged = np.repeat(np.bincount(bucket.which, minlength=len(counts)) > 1, counts)
    for members, _ in windows.equal_windows(*both):
        flagged[members] = True
    return windows.spans_of(flagged, np.cumsum(counts) - counts, window)


def _short_word_spans(texts: DataFrame, total: int, n_words: int, length: int) -> DataFrame:
    """Spans of bytes in strings of ``n_words`` words that recur and take less than ``length`` bytes.

    Longer ones are found as byte strings, so only the runs that have a short one travel.
    """
    gram = min(WORD_GRAM, n_words)

    def cut(text, rows, common):
        begin, end = windows.words(text, rows)
        grams = Fingerprints(Fingerprints.of_bytes(text, 0).ranges(begin, end)).sliding(gram)
        first, size, least, row = windows.window_runs(grams, np.searchsorted(begin, rows), n_words, gram, common)
        short = np.append(0, np.cumsum(end[n_words - 1:] - begin[:max(0, len(begin) - n_words + 1)] < length))
        some = short[first + size] > short[first] if len(first) else np.zeros(0, bool)
        first, size, least, row = first[some], size[some], least[some], row[some]
        return (begin[first], size, least, row), rows, begin[first], end[first + size + n_words - 2]

    def digits(text, rows):
        begin, end = windows.words(text, rows)
        counts, at = windows.places(np.searchsorted(begin, rows), n_words)
        return counts, *(Fingerprints.of_bytes(text, s).ranges(begin[at], end[at + n_words - 1]) for s in (1, 2))

    def judge(bucket: Bucket):
        string, low, high = _repeats(bucket, digits, n_words)
        begin, end = windows.words(bucket.text, bucket.rows)
        firsts = np.searchsorted(begin, bucket.rows)
        low, high = (x - bucket.rows[string] for x in (begin[firsts[string] + low], end[firsts[string] + high - 1]))
        span, holder = windows.holders(string, bucket.which)
        return holder, low[span], high[span]

    return windows.repeated_spans(texts, total, cut, judge)


def dedup_document_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its bytes, those in strings of 400 bytes that recur, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id", F.col("_cut.n_tokens").alias("n_bytes"), "_cut.n_removed", "_cut.n_spans",
        F.sha2("_cut.kept", 256).alias("kept_sha256"))
