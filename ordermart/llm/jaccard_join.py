"""Near-duplicate documents: a join of word-shingle sets on their Jaccard similarity.

Candidates come from chosen paths. In each run, all sets that share a sampled token (the least
of their shingles under one random order) meet in a bucket. A bucket that is small is compared
by brute force. A large one is split on further sampled tokens, which similar sets mostly
share; before that, the sets like one pivot of the bucket leave it, linked to that pivot, so
that a large group of near copies doesn't come back at each level. A pair of similarity s
misses a run with probability about 1 - s, so ``RUNS`` runs reach a recall above 0.9999 at 0.8.

Buckets compare small sketches and return only who belongs together. Within each group so
found, all pairs are then compared exactly, in blocks, and only counts and group labels leave
the task: a group of n documents never becomes n * n rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import windows
from ordermart.llm.batches import pieces
from ordermart.llm.mixing import small_side
from ordermart.llm.windows import KERNEL_BYTES, Fingerprints
from ordermart.plans.graph import connected_components
from ordermart.session import cut_lineage

#: Words of a shingle, and the similarity that links two documents.
SHINGLE, SIMILARITY = 5, 0.8
#: Runs of the chosen-path search; tokens that a set is sketched by, one byte each; sets that a
#: bucket compares by brute force; and tokens that a larger one is split on.
RUNS, TOKENS, SMALL, SPLITS = 10, 64, 400, 2
#: Share of equal sketch bytes that makes a candidate: 4 standard deviations below ``SIMILARITY``.
LIKE = 0.6
#: Text of a block within a group, in bytes, and its number of texts.
BLOCK_BYTES, BLOCK_TEXTS = 4 << 20, 1500


def shingle_sets(text: np.ndarray, rows: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row as 48-bit hashes, and where each row's begin, with the end.

    A row with fewer words than a shingle has one, of all its words; without words it has none.
    """
    begin, end = windows.words(text, rows)
    firsts = np.searchsorted(begin, rows)
    prints = Fingerprints(Fingerprints.of_bytes(text, 3).ranges(begin, end))
    count = np.diff(firsts)
    shingles = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    row = np.repeat(np.arange(len(count)), shingles)
    at = np.arange(len(row)) + (firsts[:-1] - np.cumsum(shingles) + shingles)[row]
    hashed = prints.ranges(at, np.minimum(at + size, firsts[1:][row]))
    keys = np.unique(row.astype(np.uint64) << np.uint64(48) | hashed >> np.uint64(16))
    edges = np.searchsorted(keys, np.arange(len(count) + 1, dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64((1 << 48) - 1), edges


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    odd = np.random.default_rng(1).integers(0, 1 << 63, TOKENS, np.uint64) * np.uint64(2) + np.uint64(1)
    for b in pieces(batches, "text", KERNEL_BYTES):
        sets, edges = shingle_sets(*windows.text_bytes(b["text"]))
        full = np.flatnonzero(np.diff(edges))
        begin = edges[:-1][full]
        if not len(full):
            continue
        least = np.stack([np.minimum.reduceat(sets * m, begin) for m in odd], axis=1)
        same = [np.add.reduceat(windows.scrambled(sets * odd[k]), begin) for k in (0, 1)]
        sketch = (windows.scrambled(least) & np.uint64(255)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [b["doc_id"].take(pa.array(full)), *(pa.array(s.view(np.int64)) for s in same),
             pa.array([r.tobytes() for r in least[:, :RUNS]], pa.binary()),
             pa.array([r.tobytes() for r in sketch], pa.binary())],
            names=["doc_id", "same1", "same2", "tokens", "sketch"])


def _start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run: the bucket of the run's token."""
    for b in batches:
        tokens = np.array([np.frombuffer(t, np.uint64) for t in b["tokens"].to_pylist()], np.uint64).reshape(-1, RUNS)
        node = windows.scrambled(tokens + np.arange(RUNS, dtype=np.uint64)).view(np.int64).ravel()
        row = pa.array(np.repeat(np.arange(b.num_rows), RUNS))
        yield pa.RecordBatch.from_arrays([pa.array(node), b["id"].take(row), b["sketch"].take(row)],
                                         names=["node", "id", "sketch"])


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets like their bucket's pivot are linked to it; the others go on to ``SPLITS`` smaller buckets."""
    for b in batches:
        node = b["node"].to_numpy()
        sketch, pivot = (np.frombuffer(b"".join(b[c].to_pylist()), np.uint8).reshape(-1, TOKENS)
                         for c in ("sketch", "pivot_sketch"))
        like = pa.array((sketch == pivot).mean(axis=1) >= LIKE)
        linked, rest = b.filter(like), np.flatnonzero(~like.to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_arrays(
            [linked["node"], linked["id"], linked["sketch"], linked["pivot"]], names=["node", "id", "sketch", "pivot"])
        for k in range(SPLITS):
            choice = windows.scrambled(node[rest].view(np.uint64) + np.uint64(k + 1))
            token = sketch[rest, (choice % np.uint64(TOKENS)).astype(np.int64)]
            child = windows.scrambled(choice * np.uint64(257) + token).view(np.int64)
            on = b.take(pa.array(rest))
            yield pa.RecordBatch.from_arrays(
                [pa.array(child), on["id"], on["sketch"], pa.nulls(len(rest), pa.int64())],
                names=["node", "id", "sketch", "pivot"])


def least_reachable(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first member that each can reach."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.where(linked, label, len(label)).min(axis=1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Brute force within each small bucket; the rows come bucket by bucket."""
    rows = (r for b in batches for r in zip(b["node"].to_pylist(), b["id"].to_pylist(), b["sketch"].to_pylist()))
    ids, roots = [], []
    for _, own in groupby(rows, key=lambda r: r[0]):
        _, member, sketch = zip(*own)
        if len(member) < 2:
            continue
        sketch = np.frombuffer(b"".join(sketch), np.uint8).reshape(-1, TOKENS)
        like = np.stack([(sketch == s).mean(axis=1) >= LIKE for s in sketch])
        for i, root in enumerate(least_reachable(like).tolist()):
            if i != root:
                ids.append(member[i])
                roots.append(member[root])
        if len(ids) > 50_000:
            yield _links(ids, roots)
            ids, roots = [], []
    yield _links(ids, roots)


def _links(ids: list, roots: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(roots, pa.int64())], names=["id", "pivot"])


def candidate_links(sets: DataFrame) -> DataFrame:
    """(id, pivot): sets that may be similar, as links that join each group of them.

    ``sets`` has id, tokens and sketch.
    """
    node = "node long, id long, sketch binary"
    rows, found = cut_lineage(sets.mapInArrow(_start, node)), None
    while True:
        # The pivot is another one in each bucket, so that no pair hangs on one choice.
        order = F.struct(F.xxhash64("node", "id"), "id", "sketch")
        sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("first")).where("n > 1")
        sizes = cut_lineage(sizes.select("node", "n", F.when(F.col("n") > SMALL, F.col("first.id")).alias("pivot"),
                                         F.when(F.col("n") > SMALL, F.col("first.sketch")).alias("pivot_sketch")))
        small = rows.join(sizes.where("pivot is null").select("node"), "node")
        parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        links = small.repartition(parts, "node").sortWithinPartitions("node").mapInArrow(_compare, "id long, pivot long")
        found = links if found is None else found.unionByName(links)
        large = sizes.where("pivot is not null")
        if large.isEmpty():
            return found
        split = cut_lineage(rows.join(small_side(large.drop("n")), "node").mapInArrow(_split, node + ", pivot long"))
        found = found.unionByName(split.where("pivot is not null").select("id", "pivot"))
        rows = split.where("pivot is null").drop("pivot")


def _exact(similarity: float):
    """Compare all texts of a unit (group, block, block) with each other."""
    def links(own: list) -> tuple:
        ids, block, texts = (list(x) for x in zip(*(r[3:] for r in own)))
        data = [t.encode() for t in texts]
        rows = np.cumsum([0, *map(len, data)], dtype=np.int64)
        row_sets = []
        for i in range(0, len(data), 1 << 15):
            part = rows[i:i + (1 << 15) + 1]
            found, edges = shingle_sets(np.frombuffer(b"".join(data[i:i + (1 << 15)]), np.uint8), part - part[0])
            row_sets += [found[a:b] for a, b in zip(edges, edges[1:])]
        n, size = len(ids), np.array([len(s) for s in row_sets])
        _, which, count = np.unique(np.concatenate(row_sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(n), size)
        shared = count > 1  # a shingle that one text has adds to no overlap
        number = np.cumsum(shared) - 1
        at, owner = number[which[shared[which]]], owner[shared[which]]
        order = np.argsort(at, kind="stable")
        at, owner = at[order], owner[order]
        common = np.zeros((n, n), np.float32)
        for low in range(0, int(shared.sum()), 4096):
            i, j = np.searchsorted(at, (low, low + 4096))
            has = np.zeros((n, 4096), np.float32)
            has[owner[i:j], at[i:j] - low] = 1
            common += has @ has.T
        linked = common * (1 + similarity) >= similarity * (size[:, None] + size) - 1e-3
        np.fill_diagonal(linked, False)
        block = np.array(block)
        if own[0][1] != own[0][2]:  # two blocks: pairs within one belong to that block's own unit
            linked &= block[:, None] != block
        return ids, linked.sum(axis=1), np.array(ids)[least_reachable(linked)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(b[c].to_pylist() for c in ("unit", "low", "high", "id", "block", "text"))))
        out: tuple = [], [], []
        for _, own in groupby(rows, key=lambda r: r[:3]):
            for column, values in zip(out, links(list(own))):
                column.extend(values)
            if len(out[0]) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names=["id", "links", "root"])
                out = [], [], []
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names=["id", "links", "root"])

    return run


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, class_id, n_links, component_id, kept) for each row of ``docs``.

    Documents with equal sets of shingles are one class, named by its smallest id. Classes
    link if their sets have a Jaccard similarity of ``similarity`` or more. ``n_links`` counts
    the classes that the document's class links with; ``component_id`` is the smallest id
    reachable by links, and ``kept`` is true for that document alone.

    Texts that are NULL or have no words are in no class but their own. Ids must be unique;
    rows with a NULL id are returned as kept, without a class.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    known = cut_lineage(texts.where("doc_id is not null").mapInArrow(
        _signatures, "doc_id long, same1 long, same2 long, tokens binary, sketch binary"))
    classes = known.groupBy("same1", "same2").agg(F.min(F.struct("doc_id", "tokens", "sketch")).alias("first"))
    classes = cut_lineage(classes.select("same1", "same2", F.col("first.doc_id").alias("id"), "first.tokens", "first.sketch"))
    links = cut_lineage(candidate_links(classes.select("id", "tokens", "sketch")).distinct())
    ends = links.select(F.col("id").alias("n"), F.col("pivot").alias("v")).unionByName(
        links.select(F.col("pivot").alias("n"), F.col("pivot").alias("v")))
    groups = connected_components(ends.select("n"), ends, "n", "v").select(
        F.col("n").alias("id"), F.col("component_id").alias("unit"))

    inside = texts.join(small_side(cut_lineage(groups)), texts["doc_id"] == F.col("id")).select("unit", "id", "text")
    sizes = inside.groupBy("unit").agg(F.greatest(
        F.sum(F.octet_length("text")) / BLOCK_BYTES, F.count(F.lit(1)) / BLOCK_TEXTS).alias("size"))
    blocks = cut_lineage(sizes.select("unit", F.ceil("size").cast("int").alias("blocks")))
    placed = inside.join(small_side(blocks), "unit").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    units = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "unit", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "block", "text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    exact = cut_lineage(units.repartition(parts, "unit", "low", "high").sortWithinPartitions("unit", "low", "high")
                        .mapInArrow(_exact(similarity), "id long, links long, root long"))
    counts = exact.groupBy("id").agg(F.sum("links").alias("n_links")).where("n_links > 0")
    joined = exact.where("links > 0")
    ends = joined.select("id", "root").unionByName(joined.select(F.col("root").alias("id"), "root"))
    components = connected_components(ends.select("id"), ends, "id", "root").select("id", "component_id")

    members = known.select("doc_id", "same1", "same2").join(classes.select("same1", "same2", "id"), ["same1", "same2"])
    found = members.join(counts, "id", "left").join(components, "id", "left").select(
        "doc_id", F.col("id").alias("class_id"), "n_links", "component_id")
    own = F.coalesce("component_id", "class_id", "doc_id")
    return texts.select("doc_id").join(found, "doc_id", "left").select(
        F.col("doc_id").alias(id_col), F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"),
        F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of equal shingle sets, its links to similar classes, and its group."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
