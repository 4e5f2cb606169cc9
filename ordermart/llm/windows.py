"""Find windows of tokens that repeat across a corpus, without moving a row for each window.

A window is a fixed number of consecutive tokens (words or bytes) of one text. Equal
windows have equal least grams: the smallest hash among the short runs of tokens inside
them. Consecutive windows mostly share it, so they travel as one string to the bucket that
it names (a super-k-mer), about three times the text in all, instead of one string each.
A bucket then sees every copy of its windows.

A passage in very many texts would fill one bucket, as each copy brings the text around it.
So common grams, estimated from a sample, count as larger than all others. A window that
reaches beyond the passage then has a rarer gram and goes elsewhere, and those inside it are
equal strings, kept once. What the sample holds moves windows between buckets, but changes no result.

Within a bucket, callers compare windows by fingerprints: sums of token hashes by powers of
an odd number, modulo 2**64, of which any range can be read off prefix sums. They use two
with independent random token hashes, 128 bits, so that false matches don't occur in any real corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import pieces
from ordermart.session import cut_lineage

#: Text that a task packs at a time, and text that a bucket holds, in bytes.
PIECE_BYTES, BUCKET_BYTES = 2 << 20, 4 << 20
#: Text that a kernel works on at a time, as its arrays take about 50 times the room.
KERNEL_BYTES = 512 << 10
#: Bytes that travel for each byte of text.
COPIES = 3
#: Windows that are sorted at a time, at about 60 bytes each.
SORTED_WINDOWS = 1 << 19
#: One of so many texts is sampled for common grams, which are counted in 2**20 classes.
SAMPLED, CLASS_BITS = 16, 20

_BLOCK = "bucket int, strings binary, sizes binary, which binary, ids binary, parts binary, firsts binary"
_SPAN = "id long, part long, begin int, end int"


_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=4)
def _byte_values(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 64, 256, np.uint64)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Values whose high bits alone are random, made random in every bit."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


class Fingerprints:
    """Fingerprints of any range of a sequence of random 64-bit token values."""

    def __init__(self, values: np.ndarray):
        size = -(-(len(values) + 1) // (1 << 20)) << 20  # few sizes, so that the tables are reused
        self.inverse = _powers(pow(_BASE, -1, 1 << 64), size)
        values *= _powers(_BASE, size)[:len(values)]
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, out=self.sums[1:])

    @classmethod
    def of_bytes(cls, text: np.ndarray, seed: int) -> Fingerprints:
        return cls(_byte_values(seed)[text])

    def ranges(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scrambled((self.sums[end] - self.sums[begin]) * self.inverse[begin])

    def sliding(self, length: int) -> np.ndarray:
        """Of each range of ``length`` tokens, by its first token."""
        n = max(0, len(self.sums) - length)
        return scrambled((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column (NULL: none), and where each row's begin, with the end."""
    column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    text = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return text[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(text: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each word: bytes other than space and 0x09 to 0x0D, within one row."""
    return runs((text != 32) & ((text < 9) | (text > 13)), rows)


def runs(marked: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of marked bytes within one row."""
    inside = np.append(marked, False)
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[rows[:-1]] = inside[rows[:-1]]
    ends = np.zeros(len(inside), bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    cut = rows[1:][rows[1:] > 0]
    ends[cut] = inside[cut - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _class_of(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - CLASS_BITS)).astype(np.int32)


def window_runs(grams: np.ndarray, firsts: np.ndarray, window: int, gram: int,
                common: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with one least gram: first token, number of windows, gram, row.

    ``grams`` has the hash of each gram by its first token, ``firsts`` the first token of
    each row, with the number of tokens. ``common`` says for each class of grams whether
    they come after all others.
    """
    if common is not None:
        grams = grams >> np.uint64(1) | common[_class_of(grams)].astype(np.uint64) << np.uint64(63)
    begin, end = firsts[:-1], firsts[1:] - window + 1  # of the windows of each row
    row = np.flatnonzero(end > begin)
    begin, end = begin[row], end[row]
    if not len(row):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    least = _least(grams, window - gram + 1)
    edge = np.zeros(len(least) + 1, bool)
    edge[1:-1] = least[1:] != least[:-1]
    edge[begin] = edge[end] = True
    start = np.flatnonzero(edge)
    size = np.diff(start, append=len(least))
    at = np.searchsorted(begin, start, "right") - 1
    real = (at >= 0) & (start < end[at])
    return start[real], size[real], least[start[real]], row[at[real]]


def keyed(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """Each text of ``docs`` as _text, with _id and _part that together name it, and the bytes of all.

    _part is 0 unless ids repeat or are NULL; then it tells texts apart by their hash. The
    other columns travel in the struct _rest, where their names can't clash with these.
    """
    sizes = cut_lineage(docs.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length(text_col)).alias("bytes")))
    total, most, known, rows = sizes.agg(F.sum("bytes"), F.max("n"), F.count(id_col), F.count(F.lit(1))).first()
    part = F.lit(0) if (most or 1) == 1 and known == rows else F.xxhash64(text_col)
    # NULL ids come last, where no other id is above them.
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "_cut")]
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("_id"),
                       part.cast("long").alias("_part"), F.col(text_col).alias("_text"),
                       F.struct(*rest).alias("_rest")), total or 0


class Bucket(NamedTuple):
    """All windows of one bucket: its distinct strings, and who holds them."""

    text: np.ndarray      # the strings' bytes, one after the other
    rows: np.ndarray      # where each begins, with the end
    which: np.ndarray     # the string of each holder, ascending
    ids: np.ndarray       # its text: _id and _part
    parts: np.ndarray
    firsts: np.ndarray    # and the place of the string's first token in it


def _row_pieces(rows: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive rows (first, end) whose text fits a kernel; a longer one comes alone."""
    low, n = 0, len(rows) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(rows, rows[low] + KERNEL_BYTES, "right")) - 1)
        yield low, high
        low = high


def common_grams(docs: DataFrame, total_bytes: int, cut: Callable) -> np.ndarray | None:
    """For each class of grams, whether its strings would take much of a bucket; None if none does.

    A class also needs 16 times its even share of all strings, so at most a sixteenth of the
    classes reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, "_text", KERNEL_BYTES):
            (_, _, least, _), _, begin, end = cut(*text_bytes(b["_text"]), None)
            found, which = np.unique(_class_of(least), return_inverse=True)
            size = np.bincount(which, end - begin, len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(size)], names=["class", "size"])

    least_size = max(BUCKET_BYTES // 8, total_bytes * COPIES * 16 >> CLASS_BITS)
    found = (docs.where(F.pmod(F.xxhash64("_id", "_part"), F.lit(SAMPLED)) == 0)
             .mapInArrow(count, "class int, size long").groupBy("class").agg(F.sum("size").alias("size"))
             .where(F.col("size") * SAMPLED > least_size).select("class").collect())
    if not found:
        return None
    common = np.zeros(1 << CLASS_BITS, bool)
    common[[r[0] for r in found]] = True
    return common


def repeated_spans(docs: DataFrame, total_bytes: int, cut: Callable, judge: Callable) -> DataFrame:
    """(id, part, begin, end): the spans of tokens that ``judge`` finds in the buckets.

    ``cut(text, rows, common)`` returns the runs of ``window_runs`` and where their strings begin
    and end; ``judge(bucket)`` returns holder numbers and spans relative to their strings.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = parts * max(1, -(-total_bytes * COPIES // (parts * BUCKET_BYTES)))
    common = common_grams(docs, total_bytes, cut)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=6).compress
        for b in pieces(batches, "_text", PIECE_BYTES):
            text, rows = text_bytes(b["_text"])
            found = []
            for low, high in _row_pieces(rows):
                at = rows[low]
                (first, _, least, row), firsts, begin, end = cut(text[at:rows[high]], rows[low:high + 1] - at, common)
                found.append((least, row + low, first - firsts[row], begin + at, end + at))
            least, row, place, begin, end = map(np.concatenate, zip(*found))
            if not len(row):
                continue
            bucket = (least >> np.uint64(20)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            own, bucket, row, place = text.tobytes(), bucket[order], row[order], place[order].astype(np.int32)
            ids, part = (b[c].to_numpy(zero_copy_only=False)[row] for c in ("_id", "_part"))
            spans = list(zip(begin[order].tolist(), end[order].tolist()))
            edges = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket))
            out = []
            for i, j in zip(edges[:-1].tolist(), edges[1:].tolist()):
                known: dict[bytes, int] = {}
                which = [known.setdefault(own[s:e], len(known)) for s, e in spans[i:j]]
                out.append((int(bucket[i]), pack(b"".join(known)), *map(pack, (
                    np.array([*map(len, known)], np.int32), np.array(which, np.int32), ids[i:j], part[i:j], place[i:j]))))
            numbers, *packed = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int32()), *(pa.array(x, pa.binary()) for x in packed)],
                names=["bucket", "strings", "sizes", "which", "ids", "parts", "firsts"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        blocks = (tuple(c[i].as_py() for c in b.columns) for b in batches for i in range(b.num_rows))
        for _, own in groupby(blocks, key=lambda r: r[0]):
            known: dict[bytes, int] = {}
            columns = [], [], [], []
            for _, strings, *packed in own:
                strings = unpack(strings)
                sizes, which, *rest = (np.frombuffer(unpack(x), t) for x, t in zip(
                    packed, (np.int32, np.int32, np.int64, np.int64, np.int32)))
                ends = np.cumsum(sizes, dtype=np.int64)
                number = np.array([known.setdefault(strings[s:e], len(known))
                                   for s, e in zip((ends - sizes).tolist(), ends.tolist())])
                for column, values in zip(columns, (number[which], *rest)):
                    column.append(values)
            which, ids, part, firsts = map(np.concatenate, columns)
            order = np.argsort(which, kind="stable")
            rows = np.cumsum([0, *map(len, known)], dtype=np.int64)
            text = np.frombuffer(b"".join(known), np.uint8)
            del known, columns
            bucket = Bucket(text, rows, which[order], ids[order], part[order], firsts[order])
            holder, begin, end = judge(bucket)
            for i in range(0, len(holder), 100_000):
                h, place = holder[i:i + 100_000], bucket.firsts[holder[i:i + 100_000]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.ids[h]), pa.array(bucket.parts[h]),
                     pa.array((place + begin[i:i + 100_000]).astype(np.int32)),
                     pa.array((place + end[i:i + 100_000]).astype(np.int32))], names=["id", "part", "begin", "end"])

    return (docs.mapInArrow(deal, _BLOCK)
            .repartitionById(parts, F.col("bucket")).sortWithinPartitions("bucket")
            .mapInArrow(gather, _SPAN))


def places(firsts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """How many windows each row has, and the first token of every window."""
    counts = np.diff(firsts) - window + 1
    return counts, np.arange(counts.sum()) + np.repeat(firsts[:-1] - (np.cumsum(counts) - counts), counts)


def digits_of(bucket: Bucket, digits: Callable) -> tuple[np.ndarray, ...]:
    """How many windows each string of a bucket has, and the two digits of every window.

    ``digits(text, rows)`` returns these for some of the strings.
    """
    found = [digits(bucket.text[bucket.rows[i]:bucket.rows[j]], bucket.rows[i:j + 1] - bucket.rows[i])
             for i, j in _row_pieces(bucket.rows)]
    return tuple(map(np.concatenate, zip(*found)))


def equal_windows(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows equal to another one: their numbers, group by group, and where each group begins.

    ``first`` has the first digit of each window and ``second`` the other. Ranges of the
    first digit are sorted one after the other, each in two passes of a radix sort, the most
    significant digit first. Windows alone after a pass drop out.
    """
    ranges = len(first) // SORTED_WINDOWS + 1
    own = ((first >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.uint16)
    for number in range(ranges):
        members = np.flatnonzero(own == number)
        group = np.zeros(0, np.uint64)
        starts = np.zeros(0, np.int64)
        for digit in (first, second):
            bits = np.uint64(len(starts).bit_length())
            key = (group << (np.uint64(64) - bits) | digit[members] >> bits) if bits else digit[members]
            order = np.argsort(key)
            key, members = key[order], members[order]
            new = np.append(True, key[1:] != key[:-1])[:len(key)]
            more = ~new | ~np.append(new[1:], True)[:len(key)]
            members, new = members[more], new[more]
            starts = np.flatnonzero(new)
            group = (np.cumsum(new) - 1).astype(np.uint64)
        yield members, starts


def row_of(tokens: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The row of each token; rows without tokens have none."""
    return np.searchsorted(firsts, tokens, "right") - 1


def spans_of(flagged: np.ndarray, firsts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of flagged windows as (string, begin, end), in tokens from the string's first.

    ``flagged`` has all windows, string by string; ``firsts`` the first one of each string.
    """
    edge = np.zeros(len(flagged) + 1, bool)
    edge[1:-1] = flagged[1:] != flagged[:-1]
    edge[firsts] = True
    start = np.flatnonzero(edge[:-1])
    end = np.append(start[1:], len(flagged))
    real = flagged[start]
    start, end = start[real], end[real]
    string = row_of(start, firsts)
    return string, start - firsts[string], end - firsts[string] + window - 1


def holders(string: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every (span, holder) for spans of the given strings; ``which`` is the holders' string."""
    low, high = np.searchsorted(which, string), np.searchsorted(which, string, "right")
    span = np.repeat(np.arange(len(string)), high - low)
    holder = np.arange(len(span)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[span]
    return span, holder


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with ``_spans``, the array of (begin, end) found for each, or NULL."""
    found = (spans.groupBy(F.col("id").alias("_id"), F.col("part").alias("_part"))
             .agg(F.collect_list(F.struct("begin", "end")).alias("_spans")))
    return docs.join(found, ["_id", "_part"], "left")


def covered(spans: pa.Array, firsts: np.ndarray) -> np.ndarray:
    """For a batch of rows with ``_spans``, whether each token lies in one.

    ``firsts`` has the first token of each row, with the number of tokens.
    """
    size = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = spans.flatten()
    base = np.repeat(firsts[:-1], size)
    depth = np.zeros(int(firsts[-1]) + 1, np.int64)
    np.add.at(depth, base + flat.field("begin").to_numpy(), 1)
    np.add.at(depth, base + flat.field("end").to_numpy(), -1)
    return np.cumsum(depth[:-1]) > 0


def kept_texts(docs: DataFrame, cut: Callable, kind: str) -> DataFrame:
    """The caller's columns of ``with_spans``, with a struct ``_cut`` (kept, n_tokens, n_removed,
    n_spans) in place of the text.

    ``cut(text, rows, spans)`` returns these four as lists, for the rows of a batch.
    """
    schema = docs.select("_rest", F.lit(None).cast(
        f"struct<kept: {kind}, n_tokens: bigint, n_removed: bigint, n_spans: bigint>").alias("_cut")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, "_text", KERNEL_BYTES):
            kept, *numbers = cut(*text_bytes(b["_text"]), b["_spans"])
            kept = pa.array(kept, pa.binary())
            out = pa.StructArray.from_arrays(
                [kept.cast(pa.string()) if kind == "string" else kept, *(pa.array(n, pa.int64()) for n in numbers)],
                names=["kept", "n_tokens", "n_removed", "n_spans"])
            yield pa.RecordBatch.from_arrays([b["_rest"], out], names=["_rest", "_cut"])

    return docs.mapInArrow(run, schema).select("_rest.*", "_cut")
