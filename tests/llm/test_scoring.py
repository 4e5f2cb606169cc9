"""Cross-entropy difference tells target-like texts apart. All texts are made up."""

import math
import random
from collections import Counter

import pytest

from ordermart.llm import scoring
from ordermart.llm.scoring import score_texts


def plain_scores(docs, chosen):
    """Score of each (id, text) with words, from trigram models of all other texts."""
    tokens = {i: ["", "", *t.split()] for i, t in docs}
    grams = lambda t: Counter(tuple(t[k - n + 1:k + 1]) for k in range(1, len(t)) for n in (1, 2, 3) if k - n + 1 >= 0)
    own = {i: grams(t) for i, t in tokens.items()}
    vocabulary = len({w for t in tokens.values() for w in t})
    every, target = (sum((own[i] for i in ids), Counter()) for ids in (own, chosen))

    def loss(t, seen):
        total, bits = sum(n for g, n in seen.items() if len(g) == 1), 0
        for k in range(2, len(t)):
            p = (seen[t[k],] + 1) / (total + vocabulary)
            for n in (2, 3):
                p = (seen[tuple(t[k - n + 1:k + 1])] + 16 * p) / (seen[tuple(t[k - n + 1:k])] + 16)
            bits -= math.log2(p)
        return bits / (len(t) - 2)

    return {i: loss(t, target - own[i] if i in chosen else target) - loss(t, every - own[i]) for i, t in tokens.items()}


def test_held_out_texts_of_the_target_score_lower(spark):
    rng = random.Random(1)
    make = lambda words: " ".join(rng.choices(words, k=60))
    good, other = ["river", "stone", "green", "house"], ["xqz", "kkw", "vvj", "zzt"]
    docs = [(i, make(good if i % 2 else other), i) for i in range(200)]
    frame = spark.createDataFrame([*docs, (None, None, 1), (500, "", 1), (500, "", 1)], "doc_id long, text string, target int")
    chosen = spark.createDataFrame([(i,) for i in range(1, 100, 2)] * 2 + [(None,)], "doc_id long")
    rows = score_texts(frame, chosen).collect()
    assert len(rows) == 203 and sum(r.score is None for r in rows) == 3
    held = [r for r in rows if r.score is not None and r.doc_id >= 100]
    assert max(r.score for r in held if r.doc_id % 2) < min(r.score for r in held if not r.doc_id % 2)
    assert score_texts(frame.limit(0), chosen).count() == 0


def test_word_order_counts(spark):
    # All words begin and end alike, so that both orders have the same short byte strings.
    words = [f"ab{c * 3}yz" for c in "cdefghijkl"]
    turn = lambda i: " ".join((words[i % 10:] + words[:i % 10])[::1 if i % 2 else -1])
    frame = spark.createDataFrame([(i, turn(i)) for i in range(80)], "doc_id long, text string")
    chosen = spark.createDataFrame([(i,) for i in range(1, 40, 2)], "doc_id long")
    held = [r for r in score_texts(frame, chosen).collect() if r.doc_id >= 40]
    assert max(r.score for r in held if r.doc_id % 2) + 0.5 < min(r.score for r in held if not r.doc_id % 2)


@pytest.mark.parametrize("sizes", [{}, {"PIECE_BYTES": 300, "BUCKET_GRAMS": 50}])
def test_scores_match_brute_force(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(scoring, name, value)
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choices("abcdefgh", range(1, 9), k=rng.randint(1, 40)))) for i in range(60)]
    chosen = set(range(0, 60, 3))
    got = score_texts(spark.createDataFrame(docs, "doc_id long, text string"),
                      spark.createDataFrame([(i,) for i in chosen], "doc_id long")).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {i: len(t.split()) for i, t in docs}
    assert {r.doc_id: r.score for r in got} == pytest.approx(plain_scores(docs, chosen))
