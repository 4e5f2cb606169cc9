"""The corpus pipeline from end to end."""

import random

import corpus_pipeline


def test_stages_keep_the_columns_and_the_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        assert docs.count() > 0.6 * before, name
        before = docs.count()


def test_run_returns_tokens(spark, data_root):
    got = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert got.columns == ["doc_id", "lang", "source", "n_chars", "tokens"]
    assert got.where("length(tokens) % 4 <> 0").isEmpty() and not got.isEmpty()


def test_repeated_passages_of_short_words_are_cut(spark):
    # Made-up texts: 55 words of one to three letters, and 45 of them, each in two documents.
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 3))) for _ in range(n))
    long, short = words(55), words(45)
    assert len(long) < corpus_pipeline.PASSAGE_BYTES
    own = [words(70) for _ in range(4)]
    texts = [f"{own[0]} X {long} Y", f"{own[1]} Z {long}", f"{own[2]} X {short} Y", f"{own[3]} Z {short}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "length(text) n_chars")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {0: f"{own[0]} X  Y", 1: f"{own[1]} Z ", 2: texts[2], 3: texts[3]}
