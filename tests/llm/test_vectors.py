"""Vector search and near duplicates against brute force, on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from ordermart.llm.neighbours import hilbert_keys, nearest
from ordermart.llm.vector_dedup import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, unit int"
ODD = [(9001, None, 1, 1), (9002, [0.0] * 8, 1, 1), (9003, [float("nan")] * 8, 1, 1), (9004, [None] * 8, 1, 1),
       (9005, [float("inf")] * 8, 1, 1)]


def vectors(n=700):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 8))
    x = (centres[rng.integers(0, 60, n)] + rng.normal(size=(n, 8)) * 0.15).astype(np.float32)
    x[5:40] = x[5]
    return x, [int(v) if v else None for v in rng.integers(0, 4, n)]


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_search_recall(spark, monkeypatch):
    monkeypatch.setattr("ordermart.llm.neighbours.BLOCK", 64)
    x, labels = vectors()
    frame = spark.createDataFrame([*((i, v.tolist(), labels[i], i) for i, v in enumerate(x)), *ODD], SCHEMA)
    got = {}
    for r in nearest(frame, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    y, hits = x.astype(float), 0
    assert set(got) == set(range(0, 700, 20))
    for q, found in got.items():
        exact = (y * y[q]).sum(axis=1)
        assert all(s == exact[i] for i, s in found) and q not in [i for i, _ in found]
        assert found == sorted(found, key=lambda f: (-f[1], f[0])) and len(found) == 10
        hits += len({i for i, _ in found} & set([i for i in np.lexsort((np.arange(700), -exact)) if i != q][:10]))
    assert hits >= 0.9 * 10 * len(got)
    assert nearest(frame.limit(0), F.lit(True)).count() == 0


def test_vectors_without_structure_cost_one_ordering_and_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr("ordermart.llm.neighbours.BLOCK", 64)
    x = np.random.default_rng(6).normal(size=(900, 48)).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist(), 1, i) for i, v in enumerate(x)], SCHEMA)
    got = {(r.query_id, r.rank): r.vec_id for r in nearest(frame, F.col("vec_id") % 20 == 0).collect()}
    y = x.astype(float)
    for q in range(0, 900, 20):
        order = [i for i in np.lexsort((np.arange(900), -(y * y[q]).sum(axis=1))) if i != q]
        assert [got[q, rank] for rank in range(1, 21)] == order[:20]


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("ordermart.llm.vector_dedup.BLOCK", 50)
    x, labels = vectors()
    frame = spark.createDataFrame([*((i, v.tolist(), labels[i], i) for i, v in enumerate(x)), *ODD], SCHEMA)
    got = {r.vec_id: tuple(r)[1:] for r in similar_vectors(frame).collect()}
    y = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    like = y @ y.T >= 0.93
    near = {i: [j for j in np.flatnonzero(like[i]) if j != i and labels[i] is not None and labels[i] == labels[j]] for i in range(700)}
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - seen
            seen |= new
            todo += new
        assert got[i] == (len(near[i]), min(seen), min(seen) == i)
    assert all(got[r[0]] == (0, r[0], True) for r in ODD)
    assert similar_vectors(frame.limit(0)).count() == 0
