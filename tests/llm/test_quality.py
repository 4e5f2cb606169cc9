"""The quality classifier against known labels, and its vote model. Odd texts are made up."""

import numpy as np

from ordermart.llm.quality import document_quality, judge_quality, vote_model


def test_accuracy_on_known_labels(spark, data_root):
    """The labels' quality is never trained on; toxic is, for the words that mark it."""
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).join(labels, "doc_id").collect()
    clean = [r.keep for r in rows if r.quality == 1 and r.toxic == 0]
    junk = [r.keep for r in rows if r.quality == 0]
    toxic = [r.keep for r in rows if r.toxic == 1]
    assert sum(clean) >= 0.97 * len(clean)
    assert sum(junk) <= 0.03 * len(junk)
    assert sum(toxic) <= 0.15 * len(toxic)


def test_vote_model_finds_the_better_labellers():
    rng = np.random.default_rng(0)
    bad = rng.random(20_000) < 0.2
    votes = np.stack([np.where(rng.random(20_000) < right, np.where(bad, 1, -1), 0) for right in (0.9, 0.7, 0.5)], axis=1)
    votes[rng.random(20_000) < 0.02, 2] = 1
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    belief = vote_model(patterns, counts.astype(float))[which.ravel()]
    seen = (votes != 0).any(axis=1)
    assert ((belief > 0.5) == bad)[seen].mean() > 0.97


def test_odd_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = [(1, None, "a"), (1, None, "a"), (None, "", None), (2, "x" * 100_000, "b"), (3, "\u0000 !", "c"), (4, " \t\n", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, votes string")
    got = judge_quality(docs, labels)
    assert got.columns == ["doc_id", "text", "votes", "_quality"] and got.count() == 6
    blank = got.where("text IS NULL OR text = '' OR doc_id = 4").collect()
    assert {(r.doc_id, r._quality.bad, r._quality.keep) for r in blank} == {
        (1, 1.0, False), (None, 1.0, False), (4, 1.0, False)}
    assert judge_quality(docs.limit(0), labels).count() == 0
