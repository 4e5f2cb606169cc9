"""Collocations against plain counting. All texts are made up."""

import random
import re
from collections import Counter

import pytest

from ordermart.llm import collocations as module
from ordermart.llm.collocations import collocations, document_collocations, frequent_phrases


def plain_counts(rows, least, longest):
    phrases, words = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for part in re.split("[.,;:!?\x0A-\x0D]", text):
            own = re.findall("[^\x20\x09]+", part)
            words[lang] += len(own)
            phrases.update((lang, " ".join(own[i:i + k])) for k in range(1, longest + 1)
                           for i in range(len(own) - k + 1))
    return {key: n for key, n in phrases.items() if n >= least}, words


def plain_collocations(rows, least, longest, percent):
    f, n = plain_counts(rows, least, longest)
    out = set()
    for (lang, phrase), a in f.items():
        own = phrase.split(" ")
        around = [b for (other, longer), b in f.items()
                  if other == lang and f" {phrase} " in f" {longer} " and longer != phrase]
        if len(own) == 1 or any(100 * b >= percent * a for b in around):
            continue
        cuts = []
        for k in range(1, len(own)):
            left, right = f[lang, " ".join(own[:k])], f[lang, " ".join(own[k:])]
            cuts.append((1000 * a * n[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        out.add((lang, phrase, a, left, right, n[lang], score))
    return out


def texts():
    rng = random.Random(2)
    words = ["a", "b", "C", "dé", "İ", "new", "york", "city", "x.y", " ", "ß,"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n"])
                                                    for _ in range(rng.randint(0, 60)))) for _ in range(150)]
    # A text that only holds phrases of its own, which a sample may miss.
    return [*rows, ("en", "rare old tale " * 40), ("en", None), ("fr", ""), *[("de", "New York City hall")] * 30]


@pytest.mark.parametrize("sample", [0.0, 0.3, 1.0])
def test_counts_and_scores_equal_plain_counting(spark, monkeypatch, sample):
    monkeypatch.setattr(module, "SAMPLE", sample)
    monkeypatch.setattr(module, "PIECE_BYTES", 700)
    rows = texts()
    docs = spark.createDataFrame(rows, "lang string, text string")
    f, n = plain_counts(rows, 12, 4)
    got = {(r.lang, r.phrase): r.f for r in frequent_phrases(docs, 12, 4).collect()}
    assert got == f | {(lang, None): count for lang, count in n.items()}
    found = collocations(docs, least=12, longest=4, absorbed_percent=90)
    assert {tuple(r) for r in found.collect()} == plain_collocations(rows, 12, 4, 90)


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    n, a, part = 4_000_000_000_000_000, 3_000_000_000_001, 3_000_000_000_007
    counts = [("en", None, 0, n), ("en", "p", 1, part), ("en", "q", 1, part), ("en", "p q", 2, a)]
    frame = spark.createDataFrame(counts, "lang string, phrase string, words int, f long")
    monkeypatch.setattr(module, "frequent_phrases", lambda *_: frame)
    [row] = collocations(frame).collect()
    assert row.score == 1000 * a * n // (part * part)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_collocations(spark, str(tmp_path)).collect() == []
