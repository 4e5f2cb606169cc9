"""BPE encoding and decoding against the tokenizers library, on made-up and given texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordermart.llm.bpe import Encoder, decode_tokens, encode_texts, tokenize_documents

PARTS = ["a", "A", "é", "e\u0301", "Σ", "ς", "İ", "ß", "1", "²", "'", "s", "'s", "'T", " ", " ", "\x1c", "\x85", "\u3000", "!", "!!",
         "<|endoftext|>", "<|startoftext|>", "</w>", "漢", "字", "😀", "\u200d", "\x00", "th", "in", "lllll", "aaaa", "\ue000", "ﬁ", "\u212b"]


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_text_match_the_library(file):
    library = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as f:
        encoder = Encoder(f.read())
    rng = random.Random(3)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += ["".join(rng.choices("abcaehintsr", k=rng.randint(1, 60))) for _ in range(3000)] + ["", "a" * 20_000, "ab " * 5000]
    for text, known in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        packed = encoder.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == known.ids, repr(text)
        assert encoder.decode(packed) == library.decode(known.ids, skip_special_tokens=False)


def test_other_columns_and_odd_rows_stay(spark, file):
    rows = [(1, None, "x"), (1, None, "x"), (None, "", None), (2, "Hello  there", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    ids = encode_texts(docs, file)
    assert ids.columns == ["doc_id", "lang", "tokens"]
    got = sorted((tuple(r) for r in decode_tokens(ids, file).collect()), key=repr)
    assert got == [(1, "x", ""), (1, "x", ""), (2, "y", "hello</w> there</w>"), (None, None, "")]
    assert encode_texts(docs.limit(0), file).count() == 0


def test_other_kinds_of_tokenizer_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        with pytest.raises(ValueError):
            Encoder(f.read())


def test_digests_of_documents(spark, data_root, file):
    import hashlib

    library = Tokenizer.from_file(file)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    got = {r.doc_id: tuple(r)[1:] for r in tokenize_documents(spark, f"{data_root}/sf0.001").collect()}
    for i, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                          hashlib.sha256(decoded.encode()).hexdigest())
