"""Near duplicates against all pairs, on made-up texts."""

import random
import re

from ordermart.llm.jaccard_join import near_duplicates


def plain(docs, similarity=0.8):
    sets = {}
    for i, t in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        sets[i] = frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else None
    first = {}
    for i in sorted(sets):
        first.setdefault(sets[i] or i, i)
    cls = {i: first[sets[i] or i] for i in sets}
    reps = [i for i in set(cls.values()) if sets[i]]
    near = {i: {j for j in reps if i != j and len(sets[i] & sets[j]) * 5 >= 4 * len(sets[i] | sets[j])} for i in reps}
    out = {}
    for i in sets:
        seen, todo = {cls[i]}, [cls[i]]
        while todo:
            new = near.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        out[i] = cls[i], len(near.get(cls[i], ())), min(seen), min(seen) == i
    return out


def test_matches_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    base = [[f"w{rng.randint(0, 3000)}" for _ in range(rng.randint(5, 200))] for _ in range(60)]
    license_line = [f"l{i}" for i in range(12)]
    texts = []
    for _ in range(1500):
        w = list(rng.choice(base[:3] if rng.random() < 0.5 else base))
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            w[rng.randrange(len(w))] = f"x{rng.randint(0, 9**6)}"
        texts.append("  ".join(w + license_line * rng.randint(0, 1)))
    docs = list(zip(rng.sample(range(10**6), len(texts) + 6), texts + [None, "", "a", "a", "a b", "\t"]))
    monkeypatch.setattr("ordermart.llm.jaccard_join.BLOCK_BYTES", 50_000)  # so that groups take several blocks
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain(docs)


def test_odd_rows(spark):
    frame = spark.createDataFrame([(None, "a", 1), (3, "b", 2), (2, "b", None)], "doc_id long, text string, unit int")
    got = sorted(map(tuple, near_duplicates(frame).collect()), key=repr)
    assert got == [(2, 2, 0, 2, True), (3, 2, 0, 2, False), (None, None, 0, None, True)]
    assert near_duplicates(frame.limit(0)).count() == 0
