"""Identifiers in text. All of them, and the texts around them, are made up for the tests."""

import hashlib
import random
import re
import time

import pyarrow as pa
import pytest

from ordermart.llm.personal_data import (
    KINDS, _spans_of, document_personal_data, find_personal_data, mask_personal_data, plain_spans, spans)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def by_pattern(text):
    return sorted((m.start(), k, m.end()) for k, kind in enumerate(KINDS)
                  for m in re.finditer(PATTERNS[kind], text) if valid(kind, m[0]))


def test_plain_identifiers_equal_those_of_the_patterns():
    rng = random.Random(7)
    parts = ["a", "b.c", "@", ".", "-", " ", "+", "1", "0", "255", "256", "4111 1111 1111 1111",
             "411111111111111", "(", ")", "x@y.z", "1.2.3.4", "+1 (017) 555-7713", "_", "é", "٣", "\n", "00", "5500-0000-0000-0004"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert sorted(plain_spans(text)) == by_pattern(text), text


def found(text):
    return [(KINDS[kind], text[begin:end]) for begin, kind, end, _ in spans(text)]


@pytest.mark.parametrize("text, want", [
    ("mail jоhn@exаmple.com now", ("email", "jоhn@exаmple.com")),                  # Cyrillic о and а
    ("mail john@example．com now", ("email", "john@example．com")),                 # full-width stop
    ("mail jo​hn@example​.com now", ("email", "jo​hn@example​.com")),
    ("mail john [at] example (dot) com, now", ("email", "john [at] example (dot) com")),
    ("mail john.d at example dot co dot uk", ("email", "john.d at example dot co dot uk")),
    ("écrire à jean arobase exemple point fr", ("email", "jean arobase exemple point fr")),
    ("from 192[.]168[.]0[.]1 again", ("ip", "192[.]168[.]0[.]1")),
    ("from 10 dot 20 dot 30 dot 40.", ("ip", "10 dot 20 dot 30 dot 40")),
    ("card four one one one 1111 1111 1111 ok", ("card", "four one one one 1111 1111 1111")),
    ("call plus four four seven seven one two three four five", ("phone", "plus four four seven seven one two three four five")),
    ("ruf +４９ 170 123456 an", ("phone", "+４９ 170 123456")),
])
def test_disguised_identifiers_are_reported_by_their_place_in_the_source(text, want):
    assert want in found(text)
    assert [*_spans_of(pa.array([text, None]))] == [spans(text), []]


@pytest.mark.parametrize("text", [
    "", "Look at example.com for more.", "We met at noon (at the dot).", "one two three four five six seven eight nine",
    "He is at home. Dot is out.", "Он пишет по-русски, 12 страниц.", "plus one", "une ou deux, trois ou quatre"])
def test_clean_texts_have_none(text):
    assert spans(text) == []


def test_long_texts_take_time_in_proportion():
    began = time.monotonic()
    for part in ["a", "1", " ", "1.", "+1", "a@", "at a dot ", "(", "one ", "1 ", ".", "- ", "@a dot a"]:
        assert len(spans(part * (400_000 // len(part)))) < 200_000
    assert time.monotonic() - began < 120


def test_tables(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "a@b.cd"), (3, "a@b.cd"), (None, "é 😀 a@b.cd, x (at) b.cd"),
            (4, "y" * 3_000_000 + " a@b.cd")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    assert {i: r.spans for i, r in got.items()} == {
        1: "", 2: "", 3: "email:0:6", None: "email:4:10,email:12:23", 4: "email:3000001:3000007"}
    assert (got[None].n_email, got[None].n_phone) == (2, 0)
    assert got[None].base_sha256 == hashlib.sha256(b"email:4:10").hexdigest()
    assert [r.text for r in mask_personal_data(docs.where("doc_id = 3 OR doc_id IS NULL OR doc_id = 1")).collect()] == [
        None, "[email]", "[email]", "é 😀 [email], [email]"]
    assert find_personal_data(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        find_personal_data(docs.withColumn("found", docs.doc_id))
