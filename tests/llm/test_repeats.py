"""Removal of repeated word and byte windows against brute force. All texts are made up."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ordermart.llm import windows
from ordermart.llm.repeated_bytes import dedup_document_bytes, remove_repeated_bytes
from ordermart.llm.substring_dedup import dedup_document_words, remove_repeated_words

SCHEMA = "doc_id long, text string"


def plain_words(docs, n):
    """For each (id, text): kept text, words, removed words."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    first = {}
    for i, w in sorted(words.items()):
        for k in range(len(w) - n + 1):
            first.setdefault(tuple(w[k:k + n]), i)
    out = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - n + 1) if first[tuple(w[k:k + n])] < i for j in range(k, k + n)}
        out[i] = " ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone)
    return out


def plain_bytes(docs, n):
    """For each (id, text): kept bytes, bytes, removed bytes, removed runs."""
    texts = {i: (t or "").encode() for i, t in docs}
    seen = Counter(t[k:k + n] for t in texts.values() for k in range(len(t) - n + 1))
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for k in range(len(t) - n + 1):
            if seen[t[k:k + n]] > 1:
                gone[k:k + n] = b"\1" * n
        out[i] = bytes(b for b, g in zip(t, gone) if not g), len(t), sum(gone), len(re.findall(b"\1+", gone))
    return out


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdeé漢", k=rng.randint(1, 6)))
    passages = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(12)]
    texts = []
    for _ in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.4 else " ".join(word() for _ in range(rng.randint(1, 30)))
                 for _ in range(rng.randint(1, 6))]
        texts.append(rng.choice([" ", "\n", "  \t"]).join(parts))
    texts += [texts[3]] * 4 + ["ab " * 200, "ab " * 150, "a" * 300, "a" * 90, None, "", " \n ", "x", "a b c d"]
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("n", [4, 13])
def test_words_match_brute_force(spark, docs, n):
    got = remove_repeated_words(spark.createDataFrame(docs, SCHEMA), n).select("doc_id", "_cut.*").collect()
    assert {r.doc_id: (r.kept, r.n_tokens, r.n_removed) for r in got} == plain_words(docs, n)


@pytest.mark.parametrize("n", [40, 101])
def test_bytes_match_brute_force(spark, docs, n):
    frame = spark.createDataFrame(docs, SCHEMA)
    got = remove_repeated_bytes(frame, n).select("doc_id", "_cut.*").collect()
    plain = plain_bytes(docs, n)
    assert {r.doc_id: (bytes(r.kept), r.n_tokens, r.n_removed, r.n_spans) for r in got} == plain
    for r in remove_repeated_bytes(frame, n, whole_characters=True).select("doc_id", "_cut.kept").collect():
        r.kept.decode()
        assert len(r.kept) >= len(plain[r.doc_id][0])


@pytest.mark.parametrize("n, n_words", [(40, 12), (101, 20)])
def test_short_words_match_brute_force(spark, docs, n, n_words):
    texts = {i: (t or "").encode() for i, t in docs}
    strings = defaultdict(list)
    for i, t in texts.items():
        words = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", t)]
        for (begin, _), (_, end) in zip(words, words[n_words - 1:]):
            strings[t[begin:end]].append((i, begin, end))
        for k in range(len(t) - n + 1):
            strings[t[k:k + n], n].append((i, k, k + n))
    gone = {i: bytearray(len(t)) for i, t in texts.items()}
    for places in strings.values():
        for i, begin, end in places if len(places) > 1 else ():
            gone[i][begin:end] = b"\1" * (end - begin)
    got = remove_repeated_bytes(spark.createDataFrame(docs, SCHEMA), n, n_words=n_words).select("doc_id", "_cut.kept")
    assert {r.doc_id: bytes(r.kept) for r in got.collect()} == {
        i: bytes(b for b, g in zip(t, gone[i]) if not g) for i, t in texts.items()}


def test_common_grams_and_small_kernels_change_nothing(spark, docs, monkeypatch):
    monkeypatch.setattr(windows, "BUCKET_BYTES", 4000)
    monkeypatch.setattr(windows, "SAMPLED", 2)
    found = []
    find = windows.common_grams
    monkeypatch.setattr(windows, "common_grams", lambda *a: found.append(find(*a)) or found[-1])
    frame = spark.createDataFrame(docs, SCHEMA)
    got = remove_repeated_words(frame, 13).select("doc_id", "_cut.*").collect()
    assert {r.doc_id: (r.kept, r.n_tokens, r.n_removed) for r in got} == plain_words(docs, 13)
    got = remove_repeated_bytes(frame, 101).select("doc_id", "_cut.*").collect()
    assert {r.doc_id: (bytes(r.kept), r.n_tokens, r.n_removed, r.n_spans) for r in got} == plain_bytes(docs, 101)
    assert [f.any() for f in found] == [True, True]


def test_a_passage_in_every_text_does_not_fill_a_bucket():
    rng = np.random.default_rng(5)
    passage = rng.integers(97, 123, 600, np.uint8)
    text = np.concatenate([np.concatenate([rng.integers(97, 123, 500, np.uint8), passage, rng.integers(97, 123, 500, np.uint8)])
                           for _ in range(300)])
    rows = np.arange(301) * 1600
    grams = windows.Fingerprints.of_bytes(text, 0).sliding(16)

    def fullest(common):
        """Bytes of distinct strings that share one gram, at most."""
        first, size, least, _ = windows.window_runs(grams, rows, 400, 16, common)
        strings = defaultdict(set)
        for i, n, gram in zip(first.tolist(), size.tolist(), least.tolist()):
            strings[gram].add(text[i:i + n + 399].tobytes())
        return max(sum(map(len, s)) for s in strings.values())

    common = np.zeros(1 << windows.CLASS_BITS, bool)
    common[windows._class_of(windows.Fingerprints.of_bytes(passage, 0).sliding(16))] = True
    # Some texts have the same letter beside the passage, and so share a gram across its edge.
    assert fullest(common) * 20 < fullest(None)


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_equal_windows_in_ranges(monkeypatch, size):
    monkeypatch.setattr(windows, "SORTED_WINDOWS", 700)
    rng = np.random.default_rng(size)
    first, second = rng.integers(0, 1 << 64, 40, np.uint64)[rng.integers(0, 40, (2, size))]
    groups = defaultdict(list)
    for i, pair in enumerate(zip(first.tolist(), second.tolist())):
        groups[pair].append(i)
    got = [sorted(g.tolist()) for members, starts in windows.equal_windows(first, second)
           for g in np.split(members, starts[1:]) if len(g)]
    assert sorted(got) == sorted(g for g in groups.values() if len(g) > 1)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(1, text, "x", 5), (1, text, "x", 5), (None, text, None, None), (None, "b", "y", 1), (2, text + " c", "z", 2), (2, "d", "z", 2)]
    frame = spark.createDataFrame(rows, SCHEMA + ", which string, id int")
    got = defaultdict(list)
    words = remove_repeated_words(frame)
    assert words.columns == ["doc_id", "which", "id", "_cut"]
    for r in words.select("doc_id", "_cut.kept").collect():
        got[r.doc_id].append(r.kept)
    assert {k: sorted(v) for k, v in got.items()} == {1: [text, text], None: ["", "b"], 2: ["c", "d"]}
    kept = [bytes(r.kept) for r in remove_repeated_bytes(frame).select("_cut.kept").collect()]
    assert sorted(kept) == [b"", b"", b"", b" c", b"b", b"d"]
    for remove in (remove_repeated_words, remove_repeated_bytes):
        assert remove(frame.limit(0)).count() == 0


def test_all_documents(spark, data_root):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    sha = lambda b: hashlib.sha256(b).hexdigest()
    assert {r.doc_id: tuple(r)[1:] for r in dedup_document_words(spark, f"{data_root}/sf0.001").collect()} == {
        i: (n, gone, sha(kept.encode())) for i, (kept, n, gone) in plain_words(docs, 13).items()}
    assert {r.doc_id: tuple(r)[1:] for r in dedup_document_bytes(spark, f"{data_root}/sf0.001").collect()} == {
        i: (n, gone, spans, sha(kept)) for i, (kept, n, gone, spans) in plain_bytes(docs, 400).items()}


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_columns_with_clashing_names_stay(spark, remove):
    names = ["_id", "_part", "_spans", "_text", "_rest", "id", "a.b"]
    frame = spark.createDataFrame([(1, "a b", *names), (2, None, *names)], ["doc_id", "text", *names])
    got = remove(frame)
    assert got.columns == ["doc_id", *names, "_cut"]
    assert sorted(tuple(r)[:-1] for r in got.collect()) == [(1, *names), (2, *names)]
