"""Remove word sequences that an earlier document already has.

Super-k-mer partitioning: consecutive windows of words that share their least run of
three words travel as one packed string to the bucket that it names. There, sorting the windows
finds the first document of each sequence exactly (see ``windows``).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import windows
from ordermart.llm.windows import Bucket, Fingerprints

#: Words of a window, and of the grams that name its bucket.
WINDOW, GRAM = 13, 3


def remove_repeated_words(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` with its text replaced by ``_cut``: kept string, n_tokens, n_removed and n_spans.

    Words are runs of bytes other than space and U+0009 to U+000D. A word is removed if it
    lies in ``window`` consecutive words that also start in a document with a smaller id;
    all are judged on the given texts. ``kept`` joins the other words by one space.

    NULL texts have no words. Rows with a NULL id come after all others, and like rows that
    share an id they are never compared with each other. Every row is returned,
    with all other columns; only one named ``_cut`` gives way.
    """
    gram = min(GRAM, window)

    def cut(text, rows, common):
        begin, end = windows.words(text, rows)
        firsts = np.searchsorted(begin, rows)
        grams = Fingerprints(Fingerprints.of_bytes(text, 0).ranges(begin, end)).sliding(gram)
        runs = windows.window_runs(grams, firsts, window, gram, common)
        return runs, firsts, begin[runs[0]], end[runs[0] + runs[1] + window - 2]

    def digits(text, rows):
        begin, end = windows.words(text, rows)
        counts, at = windows.places(np.searchsorted(begin, rows), window)
        return counts, *(Fingerprints(Fingerprints.of_bytes(text, s).ranges(begin, end)).sliding(window)[at]
                         for s in (1, 2))

    def judge(bucket: Bucket):
        counts, *both = windows.digits_of(bucket, digits)
        first = np.cumsum(counts) - counts
        owner = np.minimum.reduceat(bucket.ids, np.searchsorted(bucket.which, np.arange(len(counts))))
        flagged = np.zeros(counts.sum(), bool)
        for members, starts in windows.equal_windows(*both):
            if len(members):
                own = owner[windows.row_of(members, first)]
                least = np.minimum.reduceat(own, starts)
                flagged[members] = np.repeat(least, np.diff(starts, append=len(members))) < own
        # The first holder of a string loses what other strings have; later holders lose all of it.
        is_first = bucket.ids == owner[bucket.which]
        string, low, high = windows.spans_of(flagged, first, window)
        own = np.flatnonzero(is_first)
        span, holder = windows.holders(string, bucket.which[own])
        later = np.flatnonzero(~is_first)
        return (np.concatenate([own[holder], later]), np.concatenate([low[span], np.zeros(len(later), np.int64)]),
                np.concatenate([high[span], (counts + window - 1)[bucket.which[later]]]))

    def keep(text, rows, spans):
        begin, end = windows.words(text, rows)
        firsts = np.searchsorted(begin, rows)
        stays = ~windows.covered(spans, firsts)
        own, left = text.tobytes(), np.append(0, np.cumsum(stays))[firsts]
        words = [own[s:e] for s, e in zip(begin[stays].tolist(), end[stays].tolist())]
        ends = left.tolist()
        edge = np.append(False, stays[1:] < stays[:-1])[:len(stays)]
        edge[firsts[:-1][np.diff(firsts) > 0]] = False
        gone = ~stays & (edge | np.isin(np.arange(len(stays)), firsts))
        return ([b" ".join(words[i:j]) for i, j in zip(ends, ends[1:])], np.diff(firsts),
                np.diff(firsts) - np.diff(left), np.diff(np.append(0, np.cumsum(gone))[firsts]))

    keyed, total = windows.keyed(docs, id_col, text_col)
    texts = keyed.select("_id", "_part", "_text")
    spans = windows.repeated_spans(texts, total, cut, judge)
    return windows.kept_texts(windows.with_spans(keyed, spans), keep, "string")


def dedup_document_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its words, how many an earlier document already has, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_words(docs).select(
        "doc_id", F.col("_cut.n_tokens").alias("n_words"), "_cut.n_removed",
        F.sha2("_cut.kept", 256).alias("kept_sha256"))
