"""Source mixing: targets by hand, words near them, shards, and odd rows. All texts are made up."""

from collections import Counter

import pytest

from ordermart.llm.mixing import mix_documents, mix_sources, shard_quotas, source_targets


def corpus(spark, sizes):
    rows = [(i * 7, " ".join(["w"] * n), s) for i, (s, n) in enumerate((s, n) for s, ns in sizes for n in ns)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_targets_reshare_what_small_sources_cannot_take(spark):
    totals = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 100)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(totals).collect()}
    # 3300 words by 5, 2, 1, 5: a and the source without a name stop at 200, b at 2000 takes 2/3 of the rest.
    assert got == pytest.approx({"a": 200, None: 200, "b": 2900 * 2 / 3, "c": 2900 / 3})


def test_each_source_comes_near_its_target(spark):
    docs = corpus(spark, [("a", range(1, 90)), ("b", range(1, 200)), ("c", [5] * 900), (None, [3, 0, 9]), ("d", [1])])
    mix = mix_sources(docs, shard_words=5_000)
    rows = mix.select("doc_id", "source", "_mix.*").collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r["size"]
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 200 for s in target)
    assert max(Counter(r.doc_id for r in rows).values()) <= 2
    shards = Counter(r.shard for r in rows)
    assert len(shards) > 3
    assert sorted(map(tuple, rows), key=repr) == sorted(
        map(tuple, mix_sources(docs, shard_words=5_000).select("doc_id", "source", "_mix.*").collect()), key=repr)


def test_every_slot_has_one_shard_and_shards_are_equal(spark):
    quotas = {0: 70, 3: 29, 9: 1}
    rows = shard_quotas(spark, quotas, 7).collect()
    assert Counter((r.stratum, r["at"]) for r in rows) == Counter((s, i) for s, n in quotas.items() for i in range(n))
    assert set(Counter(r.shard for r in rows).values()) <= {14, 15}


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, rank int, blocks int, shard string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b", "s", 1, 1, "x"), (1, None, "s", None, 1, "x"), (2, "", None, 1, 1, "x"), (3, "c", "s", 1, 1, "x")]
    got = mix_sources(spark.createDataFrame(rows + rows[-1:], schema))
    assert got.columns == ["doc_id", "text", "source", "rank", "blocks", "shard", "_mix"]
    assert {r.source for r in got.collect()} == {"s"}


def test_digest_covers_all_documents(spark, data_root):
    got = mix_documents(spark, f"{data_root}/sf0.01").collect()
    assert len(got) == spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").count()
    taken, target = Counter(), {}
    for r in got:
        assert r.taken <= 2 * r["size"]
        taken[r.source_size, r.target] += r.taken
    assert all(abs(n - t) <= 0.05 * t for (_, t), n in taken.items())
