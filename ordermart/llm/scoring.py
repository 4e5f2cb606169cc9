"""Score documents by cross-entropy difference: how much more they read like a target corpus.

Two word n-gram models, one of the target documents and one of all documents, share one
vocabulary, order and smoothing. A document's score is the mean over its words of the target
model's loss less the other's. A model of words knows each text that it has counted, so
a document's own counts are left out of both models when it is scored.

The models grow with the corpus and are never in one place. Texts are packed into pieces of a
few megabytes. Each piece sends its distinct n-grams, with their counts, to buckets by hash;
a bucket adds up the counts of all pieces and answers each one. A common n-gram thus makes
one entry for each piece, not one for each document, so no bucket is hot.

N-grams go by hashes that are ``SPARE_BITS`` longer than it takes to number all n-grams of the
corpus: at any size, about one n-gram in a million shares its hash with another. The pieces are
stored in Spark buckets, so that the answers come to them and their texts never travel.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.batches import pieces
from ordermart.llm.mixing import small_side
from ordermart.llm.windows import Fingerprints, scrambled, text_bytes, words
from ordermart.session import output_dir

#: Words of the longest n-grams.
ORDER = 3
#: Weight of the shorter context, as a count added to each context's own.
BACKOFF = 16.0
#: Text of a piece in bytes, and n-grams that a bucket holds.
PIECE_BYTES, BUCKET_GRAMS = 4 << 20, 4 << 20
#: Bits of an n-gram's hash beyond those that number all n-grams.
SPARE_BITS = 20

#: Stands before each text, and in the vocabulary for its end.
_MARK = np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers, all first bytes before all second ones."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pack_rising(values: np.ndarray) -> bytes:
    """Compressed numbers that ascend, whose differences are smaller."""
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _unpack_rising(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


class _Grams:
    """The n-grams of all lengths that end at each token of a piece; a mark begins each text.

    ``order`` sorts them by key, then text; ``first`` has the place of each distinct one there.
    Keys have ``bits`` bits.
    """

    def __init__(self, piece: dict, bits: int):
        self.sizes = _unpack(piece["sizes"], np.int64)
        self.target = _unpack(piece["target"], np.int64)
        self.marks = np.cumsum(self.sizes + 1) - self.sizes - 1
        self.row = np.repeat(np.arange(len(self.sizes)), self.sizes + 1)
        self.is_word = np.ones(len(self.row), bool)
        self.is_word[self.marks] = False
        token = np.full(len(self.row), _MARK)
        token[self.is_word] = _unpack_rising(piece["vocabulary"])[_unpack(piece["words"], np.int32)]
        grams = [token]
        for _ in range(ORDER - 1):
            before = np.roll(grams[-1], 1)
            before[self.marks] = grams[-1][self.marks]
            grams.append(scrambled(before * _MIX + token))
        # The last bit tells single words from longer n-grams.
        keys = (np.concatenate(grams) >> np.uint64(64 - bits)) & ~np.uint64(1)
        keys[:len(token)] |= np.uint64(1)
        self.order = np.argsort(keys, kind="stable")
        keys = keys[self.order]
        self.new = np.append(True, keys[1:] != keys[:-1])
        self.first = np.flatnonzero(self.new)
        self.keys = keys[self.first]
        self.rows = np.tile(self.row, ORDER)[self.order]

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Of each distinct n-gram, in target texts and in all."""
        return np.add.reduceat(self.target[self.rows], self.first), np.diff(self.first, append=len(self.rows))

    def elsewhere(self, target: np.ndarray, every: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The given counts of the distinct n-grams less those of the text itself: (length, token)."""
        start = np.flatnonzero(self.new | np.append(True, self.rows[1:] != self.rows[:-1]))
        size = np.diff(start, append=len(self.rows))
        own, number = np.repeat(size, size), np.cumsum(self.new) - 1
        out = np.empty((2, len(own)))
        out[0, self.order] = target[number] - own * self.target[self.rows]
        out[1, self.order] = every[number] - own
        return out[0].reshape(ORDER, -1), out[1].reshape(ORDER, -1)


def _likelihood(counts: np.ndarray, total: np.ndarray, vocabulary: int) -> np.ndarray:
    """Of each token after those before it, from the counts of the n-grams that end there,
    mixed with the models of shorter contexts and a uniform one."""
    p = (counts[0] + 1) / (total + vocabulary)
    for context, gram in zip(counts, counts[1:]):
        p = (gram + BACKOFF * p) / (np.roll(context, 1) + BACKOFF)
    return p


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (b.slice(i, 1).to_pylist()[0] for b in batches for i in range(b.num_rows))


def _stored_by_piece(packed: DataFrame, buckets: int) -> DataFrame:
    """``packed`` written in Spark buckets by piece, which joins by piece read in place.

    The files lie in the shared folder; the catalog entry only describes the buckets and goes again.
    """
    spark, name = packed.sparkSession, f"pieces_{uuid.uuid4().hex}"
    (packed.write.bucketBy(buckets, "piece").option("path", output_dir(spark, "pieces"))
     .option("compression", "none").saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def score_texts(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, score) for each row of ``docs``; the lower, the more like the target.

    Tokens are words: runs of bytes other than space and U+0009 to U+000D. ``target_ids`` has
    the ids of the target documents in its first column; repeats and NULLs there don't count.
    Texts without words, NULL among them, get a NULL score.
    """
    chosen = target_ids.select(F.col(target_ids.columns[0]).alias("_chosen")).dropna().distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    flagged = texts.join(small_side(chosen), texts["id"] == F.col("_chosen"), "left").select(
        "id", "text", F.col("_chosen").isNotNull().alias("target"))
    kind = texts.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, "text", PIECE_BYTES):
            text, rows = text_bytes(b["text"])
            begin, end = words(text, rows)
            sizes = np.diff(np.searchsorted(begin, rows))
            target = b["target"].to_numpy(zero_copy_only=False).astype(np.int64)
            known, at = np.unique(Fingerprints.of_bytes(text, 0).ranges(begin, end), return_inverse=True)
            packed = _pack(sizes), _pack(target), _pack_rising(known), _pack(at.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, b.num_rows], pa.int32()), b["id"]),
                 *(pa.array([x], pa.binary()) for x in packed),
                 pa.array([int(((sizes + 1) * target).sum())]), pa.array([int((sizes + 1).sum())])],
                names=["ids", "sizes", "target", "vocabulary", "words", "n_target", "n_every"])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = _stored_by_piece(flagged.mapInArrow(
        pack, f"ids array<{kind}>, sizes binary, target binary, vocabulary binary, words binary, n_target long, n_every long")
        .withColumn("piece", F.monotonically_increasing_id()), parts)
    n_target, n_every = (n or 0 for n in packed.agg(F.sum("n_target"), F.sum("n_every")).first())
    buckets = parts * max(1, -(-n_every * ORDER // (parts * BUCKET_GRAMS)))
    bits = min(64, (n_every * ORDER).bit_length() + SPARE_BITS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _rows(batches):
            grams = _Grams(piece, bits)
            bucket = ((grams.keys << np.uint64(64 - bits)) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            # Each bucket gets a block, if an empty one, as its answer also tells how many words it has.
            edges = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64)).tolist()
            target, every = grams.counts()
            blocks = [(_pack_rising(grams.keys[i:j]), _pack(target[i:j]), _pack(every[i:j]))
                      for i, j in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(buckets), pa.int32()), pa.array([piece["piece"]] * buckets, pa.int64()),
                 *(pa.array(x, pa.binary()) for x in zip(*blocks))], names=["bucket", "piece", "keys", "target", "every"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, blocks in groupby(_rows(batches), key=lambda r: r["bucket"]):
            own, keys, target, every = zip(*(
                (r["piece"], _unpack_rising(r["keys"]), _unpack(r["target"], np.int64), _unpack(r["every"], np.int64))
                for r in blocks))
            known, at = np.unique(np.concatenate(keys), return_inverse=True)
            sums = [np.bincount(at, np.concatenate(x), len(known)).astype(np.int64) for x in (target, every)]
            places = np.split(at, np.cumsum([*map(len, keys)])[:-1])
            n_words = int((known & np.uint64(1)).sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), pa.array([bucket] * len(own), pa.int32()),
                 *(pa.array([_pack(x[place]) for place in places], pa.binary()) for x in sums),
                 pa.array([n_words] * len(own), pa.int64())],
                names=["piece", "bucket", "target", "every", "n_words"])

    answers = (packed.select("piece", "sizes", "target", "vocabulary", "words")
               .mapInArrow(deal, "bucket int, piece long, keys binary, target binary, every binary")
               .repartitionById(parts, F.col("bucket")).sortWithinPartitions("bucket")
               .mapInArrow(add, "piece long, bucket int, target binary, every binary, n_words long")
               .groupBy("piece").agg(F.collect_list(F.struct("bucket", "target", "every", "n_words")).alias("answers")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                piece = b.drop_columns(["ids"]).slice(i, 1).to_pylist()[0]
                grams = _Grams(piece, bits)
                answers = sorted(piece["answers"], key=lambda a: a["bucket"])
                target, every = grams.elsewhere(*(np.concatenate([_unpack(a[x], np.int64) for a in answers])
                                                  for x in ("target", "every")))
                size, vocabulary = grams.sizes + 1, sum(a["n_words"] for a in answers)
                gain = np.log2(_likelihood(every, (n_every - size)[grams.row], vocabulary)
                               / _likelihood(target, (n_target - size * grams.target)[grams.row], vocabulary))
                total = np.bincount(grams.row, gain * grams.is_word, len(size))
                yield pa.RecordBatch.from_arrays(
                    [b["ids"].slice(i, 1).flatten(), pa.array(grams.sizes),
                     pa.array(total / np.maximum(grams.sizes, 1), mask=grams.sizes == 0)], names=["id", "n_tokens", "score"])

    return (packed.drop("n_target", "n_every").join(answers, "piece")
            .mapInArrow(score, f"id {kind}, n_tokens long, score double").withColumnRenamed("id", id_col))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-entropy difference of each document, with the documents labelled good as the target."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                       labels.where("quality = 1 and toxic = 0").select("doc_id"))
