"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

A text's BPE encoding has a useful property: cut after any token, what lies before the cut
is the encoding of that prefix. So each prefix of a word has one last token, and the word
needs one pass. For each prefix, an Aho-Corasick automaton (the suffix automaton of the
vocabulary) lists the tokens that end there; the last token is the one that may follow the
last token of the shorter prefix it leaves. Following these back gives the encoding,
without a merge loop, in time linear in the word even for very long words.

Two tokens may stand side by side when no merge joins them across the cut before their own
merges have hidden the pieces next to it (``Encoder.may_follow``).
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.batches import pieces

#: Text bytes that a task encodes at a time, and entries of a worker's memo tables.
PIECE_BYTES, MEMO_ENTRIES = 2 << 20, 400_000

#: Stands for the end-of-word suffix in the automaton; byte-level text never holds it.
_END = "\ue000"
#: These end a word for ``str.split`` but not for the tokenizers' split patterns.
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that byte-level BPE writes for each byte.

    Printable Latin-1 bytes stand for themselves, the rest for U+0100 onwards.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(other)) for b in range(256)]


class Encoder:
    """A tokenizer file's BPE model with byte-level symbols and an end-of-word suffix.

    ``spec`` is the text of a ``tokenizers`` JSON file that normalises by NFC, white space
    and lower case, keeps what a split pattern matches, and has no decoder. Others are
    refused, since their rules for words differ.
    """

    def __init__(self, spec: str):
        spec_json = json.loads(spec)
        model = spec_json["model"]
        steps = [s["type"] for s in (spec_json["normalizer"] or {}).get("normalizers", [])]
        split, *levels = (spec_json["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if (model["type"] != "BPE" or not model["end_of_word_suffix"] or steps != ["NFC", "Replace", "Lowercase"]
                or spec_json["decoder"] or split.get("behavior") != "Removed" or not split.get("invert")
                or [(s["type"], s["use_regex"], s["add_prefix_space"]) for s in levels] != [("ByteLevel", False, False)]):
            raise ValueError("this kind of tokenizer file is not supported")
        suffix = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix = suffix
        self.bytes = dict(enumerate(byte_symbols()))
        missing = [s for b in self.bytes.values() for s in (b, b + suffix) if s not in self.ids]
        if missing:
            raise ValueError(f"the vocabulary lacks bytes: {missing[:5]}")
        self.split = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec_json["added_tokens"]}
        self.special_split = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.strings = {i: s for s, i in (self.ids | self.special).items()}
        self.packed = {i: i.to_bytes(4, "little") for i in self.strings}

        self.merge: dict[tuple[int, int], int] = {}
        made: dict[int, tuple[int, int, int]] = {}  # token: left part, right part, rank of the merge
        for rank, (a, b) in enumerate(m.split(" ") if isinstance(m, str) else m for m in model["merges"]):
            pair = self.ids[a], self.ids[b]
            self.merge[pair] = rank
            made.setdefault(self.ids[a + b], (*pair, rank))
        self.made = made
        self.automaton = ahocorasick.Automaton()
        for s, i in self.ids.items():
            s = s.removesuffix(suffix) + _END if s.endswith(suffix) and s != suffix else s
            self.automaton.add_word(s, (len(s), i))
        self.automaton.make_automaton()
        self.lefts = {i: self._edge(i, 0) for i in self.ids.values()}
        self.rights = {i: self._edge(i, 1) for i in self.ids.values()}
        self.may_follow = lru_cache(MEMO_ENTRIES)(self._may_follow)
        self.words: dict[str, bytes] = {}  # ids of words between white space
        self.known: dict[str, bytes] = {}  # and of the pieces that the split pattern finds in them

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces that ``token`` has at one side (0 left, 1 right) while it is merged, each
        with the rank of the merge that hides it."""
        edge = [(token, float("inf"))]
        while token in self.made:
            until = self.made[token][2]
            token = self.made[token][side]
            edge.append((token, until))
        return edge

    def _may_follow(self, first: int, second: int) -> bool:
        """Whether BPE leaves these tokens apart when their characters stand side by side.

        Merges happen in rank order. A merge across the cut takes place if both pieces are
        still there at its rank; of equal merges the leftmost is first, so it beats one
        inside ``second`` but not one inside ``first``.
        """
        for a, a_until in self.rights[first]:
            for b, b_until in self.lefts[second]:
                rank = self.merge.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def word(self, text: str) -> bytes:
        """Packed ids of one piece of the split pattern."""
        if not (text.isascii() and text.isalnum()):
            text = "".join(map(self.bytes.__getitem__, text.encode()))
        whole = self.ids.get(text + self.suffix)
        if whole is not None:
            return self.packed[whole]
        last: list[int | None] = [None] * (len(text) + 2)
        start_of = [0] * (len(text) + 2)
        may_follow = self.may_follow
        for end, (n, token) in self.automaton.iter(text + _END):
            if last[end + 1] is None:
                start = end + 1 - n
                if not start or ((before := last[start]) is not None and may_follow(before, token)):
                    last[end + 1], start_of[end + 1] = token, start
        ids, at = [], len(text) + 1
        while at:
            ids.append(self.packed[last[at]])
            at = start_of[at]
        ids.reverse()
        return b"".join(ids)

    def _normal(self, text: str) -> str:
        # Character by character, as the file format has it: a capital sigma is never final.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _plain(self, text: str) -> bytes:
        """Packed ids of text without special tokens. Split patterns never match white space,
        so words between it are encoded each by itself, and common ones are remembered."""
        text = self._normal(text)
        words = self.words
        if len(words) > MEMO_ENTRIES:
            words.clear()
        if len(self.known) > MEMO_ENTRIES:
            self.known.clear()
        if _SEPARATORS.search(text):
            return self._pack(text)
        parts = text.split()
        for w in set(parts).difference(words):
            words[w] = self._pack(w)
        return b"".join([words[w] for w in parts])

    def _pack(self, text: str) -> bytes:
        found, known = self.split.findall(text), self.known
        for p in found:
            if p not in known:
                known[p] = self.word(p)
        return b"".join([known[p] for p in found])

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.special_split is None or not self.special_split.search(text):
            return self._plain(text)
        return b"".join(self.packed[self.special[p]] if p in self.special else self._plain(p)
                        for p in self.special_split.split(text))

    def decode(self, packed: bytes) -> str:
        """The tokens' strings joined by spaces, as the file's missing decoder has it."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def _encoder(spec: str) -> Encoder:
    return Encoder(spec)


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text", tokens_col: str = "tokens") -> DataFrame:
    """``docs`` with ``text_col`` replaced by ``tokens_col``: its ids, packed as little-endian uint32.

    Special tokens written out in a text become their ids; none are added. NULL is encoded
    as the empty text. All other columns and rows stay as they are; an older ``tokens_col`` gives way.
    """
    return _with_encoder(docs, tokenizer_file, text_col, tokens_col, "binary")


def decode_tokens(docs: DataFrame, tokenizer_file: str, tokens_col: str = "tokens", text_col: str = "text") -> DataFrame:
    """``docs`` with packed ids replaced by their decoded text. NULL becomes the empty text."""
    return _with_encoder(docs, tokenizer_file, tokens_col, text_col, "string")


def _with_encoder(docs: DataFrame, tokenizer_file: str, source: str, target: str, kind: str) -> DataFrame:
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    others = [c for c in docs.columns if c not in (source, target)]
    docs = docs.select(*(F.col(f"`{c}`") for c in others), F.col(f"`{source}`").alias(target))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec)
        for b in pieces(batches, target, PIECE_BYTES):
            values = b[target].to_pylist()
            done = (pa.array([encoder.encode(v or "") for v in values], pa.binary()) if kind == "binary"
                    else pa.array([encoder.decode(v or b"") for v in values], pa.string()))
            yield pa.RecordBatch.from_arrays([*(b[c] for c in others), done], names=[*others, target])

    schema = docs.select(*(F.col(f"`{c}`") for c in others), F.lit(None).cast(kind).alias(target)).schema
    return docs.mapInArrow(run, schema)


def tokenize_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Number of tokens of each document, with SHA-256 digests of its ids and of their decoded text."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    ids = encode_texts(docs, file).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), "tokens")
    return (decode_tokens(ids, file)
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")))
