"""Reject junk and toxic documents with a classifier trained on weak labels.

Seven simple labellers look at each document and vote bad, good or nothing. They overlap and
err, so a latent-class model weighs them: expectation-maximisation over the counts of all vote
patterns estimates how each labeller votes on bad and on good documents, and gives each
pattern its probability of being bad. These probabilities are the labels that a linear
scorer over hashed words, text statistics and votes learns. It then judges every document.

One labeller needs examples: the words that mark toxic text, in any language, come from a
bounded sample of documents with known labels.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.batches import pieces
from ordermart.llm.windows import KERNEL_BYTES, Fingerprints, text_bytes, words

#: Labelled documents that the toxic words are found in, and documents that the scorer learns
#: from. Both are hash samples; all else covers every document.
LABELLED_SAMPLE, TRAINING_SAMPLE = 20_000, 8_000
#: Different words that must precede a toxic word in the sample. Copies of one text give one.
CONTEXTS = 8
#: Hashed word features, the statistics of a text, the steps each is told apart in, and labellers.
WORD_FEATURES, STATISTICS, STEPS, LABELLERS = 1 << 18, 5, 16, 7
FEATURES = WORD_FEATURES + STATISTICS * STEPS + 3 * LABELLERS
#: Pull of each weight towards 0 while training, so that words without a clear sign have none.
PULL = 2e-3
#: For each statistic: bad if above the first bound, good if below the second.
BOUNDS = ((0.30, 0.10),  # capitals among ASCII letters
          (0.08, 0.03),  # ASCII marks other than . and , among bytes
          (0.45, 0.30),  # words of which the last byte is a mark
          (0.20, 0.05),  # words that repeat the word before
          (0.75, 0.60))  # words that the text had before


def toxic_words(docs: DataFrame, labels: DataFrame, sample: int = LABELLED_SAMPLE) -> list[str]:
    """Words of toxic documents that no other labelled document has, by up to ``sample`` of them.

    ``labels`` has doc_id and toxic. The sample bounds the result. Without toxic examples
    there are no such words.
    """
    known = labels.where("toxic is not null").select("doc_id", "toxic").distinct()
    share = min(1.0, sample / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    text = docs.select("doc_id", F.split(F.lower("text"), r"[^\p{L}]+").alias("words")).join(known, "doc_id")
    pairs = text.select("toxic", F.explode(F.arrays_zip(
        F.col("words").alias("word"), F.concat(F.array(F.lit("")), "words").alias("before"))).alias("p"))
    found = (pairs.where("length(p.word) > 1").groupBy(F.col("p.word").alias("word"))
             .agg(F.max((F.col("toxic") == 0).cast("int")).alias("clean"),
                  F.count_distinct("p.before").alias("contexts"))
             .where(f"clean = 0 and contexts >= {CONTEXTS}"))
    return sorted(r.word for r in found.collect())


def _hashed(text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    return Fingerprints.of_bytes(text, 5).ranges(begin, end) % np.uint64(WORD_FEATURES)


_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_LETTER = _CAPITAL.copy()
_LETTER[97:123] = True
_MARK = np.zeros(256, bool)
_MARK[33:127] = True
_MARK[[*range(48, 58), *range(65, 91), *range(97, 123), 44, 46]] = False
#: Lower case for ASCII letters; digits and marks part words.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[:97] = np.where(_LETTER[:97], _PLAIN[:97], 32)
_PLAIN[123:128] = 32


def describe(column: pa.Array, toxic: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Votes (1 bad, -1 good, 0 none; a row per text), and the distinct (text, feature) pairs
    with where each text's begin."""
    text, rows = text_bytes(column)
    n = len(rows) - 1

    def share(flags: np.ndarray, of: np.ndarray, places: np.ndarray) -> np.ndarray:
        part, whole = (np.diff(np.append(0, np.cumsum(x))[places]) for x in (flags, of))
        return part / np.maximum(whole, 1)

    begin, end = words(text, rows)
    firsts = np.searchsorted(begin, rows)
    word = Fingerprints.of_bytes(text, 5).ranges(begin, end)
    row = np.repeat(np.arange(n), np.diff(firsts))
    same = np.append(False, (word[1:] == word[:-1]) & (row[1:] == row[:-1]))[:len(word)]
    order = np.lexsort((word, row))
    again = np.append(False, (word[order][1:] == word[order][:-1]) & (row[order][1:] == row[order][:-1]))[:len(word)]
    ones = np.ones(max(len(text), len(word)), bool)
    shares = np.stack([share(_CAPITAL[text], _LETTER[text], rows), share(_MARK[text], ones[:len(text)], rows),
                       share(_MARK[text[end - 1]], ones[:len(word)], firsts), share(same, ones[:len(word)], firsts),
                       share(again, ones[:len(word)], firsts)], axis=1)
    bad, good = np.array(BOUNDS).T
    votes = np.where(shares > bad, 1, np.where(shares < good, -1, 0)).astype(np.int8)

    plain = _PLAIN[text]
    begin, end = words(plain, rows)
    feature = _hashed(plain, begin, end).astype(np.int64)
    row = np.repeat(np.arange(n), np.diff(np.searchsorted(begin, rows)))
    listed = np.frombuffer("".join(toxic).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in toxic], dtype=np.int64)
    marked = np.zeros(WORD_FEATURES, bool)
    if len(toxic):
        marked[_hashed(listed, np.append(0, ends[:-1]), ends).astype(np.int64)] = True
    harm = np.bincount(row[marked[feature]], minlength=n)
    votes = np.column_stack([votes, np.where(harm > 1, 1, 0), np.where(harm > 0, 1, -1)]).astype(np.int8)

    step = np.minimum((shares * STEPS).astype(np.int64), STEPS - 1)
    extra = WORD_FEATURES + np.arange(STATISTICS) * STEPS + step
    extra = np.column_stack([extra, FEATURES - 3 * LABELLERS + 3 * np.arange(LABELLERS) + votes + 1])
    pairs = np.unique(np.concatenate([row * FEATURES + feature, (np.arange(n)[:, None] * FEATURES + extra).ravel()]))
    return votes, pairs // FEATURES, pairs % FEATURES, np.searchsorted(pairs // FEATURES, np.arange(n + 1))


def vote_model(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The probability that a document with each vote pattern is bad, by expectation-maximisation.

    Votes are taken as independent within the bad and within the good documents. The start
    takes a document for bad if any labeller does. Steps never lower the likelihood; they end
    when no probability moves by more than 1e-6.
    """
    bad = np.where((patterns > 0).any(axis=1), 0.9, 0.1)
    while True:
        score = np.zeros((len(patterns), 2))
        for k, belief in enumerate((1 - bad, bad)):
            weight = counts * belief
            score[:, k] = np.log(weight.sum() + 1)
            for votes in patterns.T:
                seen = np.array([weight[votes == v].sum() for v in (-1, 0, 1)]) + 0.5
                score[:, k] += np.log(seen / seen.sum())[votes + 1]
        new = 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -500, 500)))
        if np.abs(new - bad).max(initial=0) < 1e-6:
            return new
        bad = new


def train_scorer(features: list[np.ndarray], bad: np.ndarray, epochs: int = 30) -> np.ndarray:
    """Weights of a logistic regression on feature sets, with the constant last (AdaGrad steps, sparse)."""
    weights = np.zeros(FEATURES + 1)
    seen = np.full(FEATURES + 1, 1e-6)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(features)), max(1, len(features) // 64)):
            if not len(part):
                continue
            at = np.concatenate([features[i] for i in part])
            row = np.repeat(np.arange(len(part)), [len(features[i]) for i in part])
            p = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[at], len(part)) + weights[-1], -500, 500)))
            slope = np.bincount(at, (p - bad[part])[row], FEATURES + 1) / len(part)
            slope[-1] = (p - bad[part]).mean()
            seen += slope * slope
            rate = 0.1 / np.sqrt(seen)
            weights -= rate * slope
            weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - PULL * rate[:-1], 0)
    return weights


def judge_quality(docs: DataFrame, labels: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``_quality`` (bad double, keep boolean): all rows and columns stay.

    ``bad`` is the scorer's probability that the text is junk or toxic, and ``keep`` is
    ``bad`` < 0.5. Texts without any word, NULL and empty ones included, are bad by rule (1.0).
    ``labels`` (doc_id, toxic) may be empty.
    """
    toxic = toxic_words(docs, labels)
    texts = docs.select(F.col(f"`{text_col}`").alias("text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, "text", KERNEL_BYTES):
            votes = describe(b["text"], toxic)[0]
            found, count = np.unique(votes, axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([v.tobytes() for v in found], pa.binary()), pa.array(count)], names=["votes", "n"])

    counted = texts.mapInArrow(vote, "votes binary, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    patterns = np.array([np.frombuffer(r.votes, np.int8) for r in counted], np.int8).reshape(len(counted), LABELLERS)
    counts = np.array([r.n for r in counted], dtype=float)
    belief = dict(zip((bytes(r.votes) for r in counted), vote_model(patterns, counts)))

    share = min(1.0, TRAINING_SAMPLE / max(1.0, counts.sum()))
    chosen = texts.where(F.pmod(F.xxhash64(F.lit(9), "text"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, "text", KERNEL_BYTES):
            votes, _, feature, firsts = describe(b["text"], toxic)
            packed = [feature[i:j].astype(np.int32).tobytes() for i, j in zip(firsts, firsts[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(packed, pa.binary()), pa.array([belief[v.tobytes()] for v in votes], pa.float64())],
                names=["features", "bad"])

    rows = chosen.mapInArrow(learn, "features binary, bad double").distinct().orderBy("features").collect()
    weights = train_scorer([np.frombuffer(r.features, np.int32) for r in rows], np.array([r.bad for r in rows]))
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, text_col, KERNEL_BYTES):
            _, row, feature, _ = describe(b[text_col], toxic)
            total = np.bincount(row, weights[feature], b.num_rows) + weights[-1]
            said = pc.match_substring_regex(b[text_col].fill_null(""), r"[^ \t-\r]").to_numpy(zero_copy_only=False)
            bad = np.where(said, 1 / (1 + np.exp(-np.clip(total, -500, 500))), 1.0)
            out = pa.StructArray.from_arrays([pa.array(bad), pa.array(bad < 0.5)], names=["bad", "keep"])
            yield pa.RecordBatch.from_arrays([*b.columns, out], names=[*names, "_quality"])

    schema = docs.select("*", F.lit(None).cast("struct<bad: double, keep: boolean>").alias("_quality")).schema
    return docs.mapInArrow(score, schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the probability that it is junk or toxic, and whether to keep it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return judge_quality(docs, labels).select("doc_id", "_quality.bad", "_quality.keep")
