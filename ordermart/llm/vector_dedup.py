"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least c lie within epsilon = sqrt(2 - 2c). They are turned to
their principal directions and sorted by label and by grid cells of that size along the leading
ones. The sequence is cut into blocks. Two intervals of blocks whose bounding boxes are more
than epsilon apart hold no link; others are halved and looked at again, down to pairs of
blocks, which are compared exactly. Only counts and group labels leave a pair of blocks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.jaccard_join import least_reachable
from ordermart.llm.mixing import small_side
from ordermart.llm.vectors import cuts, matrix, usable
from ordermart.plans.graph import connected_components
from ordermart.session import cut_lineage

#: Leading directions that the grid has, and vectors of a block.
GRID, BLOCK = 4, 2048


def block_pairs(labels: np.ndarray, low: np.ndarray, high: np.ndarray, epsilon: float) -> list[tuple[int, int]]:
    """Pairs of blocks (i <= j) that may hold links, by their label range and bounding boxes."""
    found, todo = [], [(0, len(low), 0, len(low))] if len(low) else []
    while todo:
        a, b, c, d = todo.pop()
        if a > c:
            continue
        gap = np.maximum(0, np.maximum(low[a:b].min(0) - high[c:d].max(0), low[c:d].min(0) - high[a:b].max(0)))
        apart = labels[a:b, 1].max() < labels[c:d, 0].min() or labels[c:d, 1].max() < labels[a:b, 0].min()
        if apart or (gap ** 2).sum() > (epsilon + 1e-9) ** 2:
            continue
        if b - a == d - c == 1:
            found.append((a, c))
            continue
        m, n = (a + b + 1) // 2, (c + d + 1) // 2
        todo += [(p, q, r, s) for p, q in ((a, m), (m, b)) if p < q for r, s in ((c, n), (n, d)) if r < s]
    return found


def _links(width: int, cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(b[c].to_pylist() for c in ("one", "two", "block", "id", "label")),
                                                matrix(b["vector"], width)))
        for (one, two), own in groupby(rows, key=lambda r: r[:2]):
            _, _, block, ids, label, vectors = (np.array(c) for c in zip(*own))
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            like = unit @ unit.T
            for i, j in np.argwhere(np.abs(like - cosine) < 1e-9):  # as the plain formula has it
                a, b = vectors[i], vectors[j]
                like[i, j] = (a * b).sum() / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum()))
            linked = (like >= cosine) & (label[:, None] == label)
            if one != two:
                linked &= block[:, None] != block
            np.fill_diagonal(linked, False)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked.sum(axis=1)), pa.array(ids[least_reachable(linked)])],
                                             names=["id", "links", "root"])
    return run


def similar_vectors(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) for each row of ``vectors``.

    Vectors link if their labels are equal and not NULL and their cosine is ``cosine`` or more.
    Vectors that are NULL, zero, or hold a NULL or non-finite component link with nothing, and
    neither do rows with a NULL id. ``component_id`` is the smallest id reachable by links.
    All vectors must have one length; ids must be unique.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col(vector_col)) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"))
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = width or 1
    epsilon = float(np.sqrt(2 - 2 * cosine))

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for b in batches:
            x = matrix(b["vector"], width)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["m"])

    total = sum((np.frombuffer(r.m).reshape(width, width) for r in rows.mapInArrow(moments, "m binary").toLocalIterator()),
                np.zeros((width, width)))
    turn = np.linalg.eigh(total)[1][:, ::-1][:, :GRID]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = matrix(b["vector"], width)
            y = x / np.linalg.norm(x, axis=1, keepdims=True) @ turn
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(list(np.floor(y / epsilon).astype(np.int32)), pa.list_(pa.int32())),
                 pa.array(list(y), pa.list_(pa.float64()))], names=[*b.schema.names, "cell", "lead"])

    keyed = cut_lineage(rows.mapInArrow(place, "id long, label long, vector array<double>, cell array<int>, lead array<double>"))
    edges = cuts(keyed, n, BLOCK, "label", "cell", "id")

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = [bisect_right(edges, (a, tuple(c), i)) for a, c, i in zip(*(b[c].to_pylist() for c in ("label", "cell", "id")))]
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), b["id"], b["label"], b["vector"], b["lead"]],
                                             names=["block", "id", "label", "vector", "lead"])

    placed = cut_lineage(keyed.mapInArrow(block, "block int, id long, label long, vector array<double>, lead array<double>"))
    axes = [F.col("lead")[k] for k in range(min(GRID, width))]
    boxes = placed.groupBy("block").agg(F.min("label"), F.max("label"), F.array(*map(F.min, axes)), F.array(*map(F.max, axes))).collect()
    boxes.sort()
    pairs = block_pairs(np.array([b[1:3] for b in boxes]), np.array([b[3] for b in boxes]), np.array([b[4] for b in boxes]), epsilon)
    names = [b.block for b in boxes]
    units = [(names[k], names[i], names[j]) for i, j in pairs for k in {i, j}]
    units = spark.createDataFrame(units, "block int, one int, two int")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = cut_lineage(placed.drop("lead").join(small_side(units), "block").repartition(parts, "one", "two")
                        .sortWithinPartitions("one", "two").mapInArrow(_links(width, cosine), "id long, links long, root long"))
    found = found.where("links > 0")
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    ends = found.select("id", "root").unionByName(found.select(F.col("root").alias("id"), "root"))
    groups = connected_components(ends.select("id"), ends, "id", "root").select("id", "component_id")
    own = F.coalesce("component_id", "id")
    return (vectors.select(F.col(id_col).cast("long").alias("id")).join(counts, "id", "left").join(groups, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    own.alias("component_id"), F.coalesce(own == F.col("id"), F.lit(True)).alias("kept")))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings with the same label."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
