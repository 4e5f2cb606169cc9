"""Approximate nearest neighbours by shifted space-filling curves.

Vectors are projected to a few random directions, shifted, and sorted along a Hilbert curve,
on which near points mostly lie close together; several such orderings make up for each
other's seams. Each ordering is cut into blocks. A query looks through its own block and its
neighbours on both sides, and reranks all it finds there by the true measure.

How far to look depends on the data, so recall is measured against brute force on a bounded
sample of the queries, and the window is doubled until it reaches the target. Vectors without
any structure need wide windows; where these hold more than one whole ordering, that is read
instead, which finds all.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.vectors import cuts, matrix, usable
from ordermart.session import cut_lineage

#: Orderings; directions and bits for each of their keys; vectors of a block; and queries and
#: recall of the measurement.
ORDERINGS, DIRECTIONS, BITS, BLOCK, MEASURED, RECALL = 3, 8, 7, 4096, 64, 0.95
#: Components of the vectors compared at a time where an ordering is read whole, and scores held at a time.
UNIT, SCORES = 1 << 21, 1 << 22


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of integer cells (a row each), by Skilling's transform."""
    x = cells.astype(np.int64).T.copy()
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for axis in x:
            flip = (axis & bit) > 0
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn, bit = np.zeros_like(x[0]), 1 << (bits - 1)
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | ((axis ^ turn) >> b & 1)
    return key


def _search(k: int, width: int):
    """Rank a unit's vectors for each query sent to it; candidates come before queries."""
    kind = pa.list_(pa.struct([("far", pa.float64()), ("vec_id", pa.int64())]))

    def rank(ids: np.ndarray, vectors: np.ndarray, asked: np.ndarray, queries: np.ndarray) -> Iterator[pa.RecordBatch]:
        step = max(1, SCORES // len(ids))
        for at in range(0, len(asked), step):
            far, near = [], []
            for q, v, row in zip(asked[at:at + step], queries[at:at + step], queries[at:at + step] @ vectors.T):
                row[ids == q] = -np.inf
                least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                some = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least))) if np.isfinite(least) else row > -np.inf)
                # Summed alike for all, so that equal vectors tie.
                exact = (vectors[some] * v).sum(axis=1)
                best = np.lexsort((ids[some], -exact))[:k]
                far.append(-exact[best])
                near.append(ids[some[best]])
            ends = pa.array(np.cumsum([0, *map(len, near)]), pa.int32())
            top = pa.StructArray.from_arrays([pa.array(np.concatenate(far)), pa.array(np.concatenate(near))], fields=list(kind.value_type))
            yield pa.RecordBatch.from_arrays([pa.array(asked[at:at + step]), pa.ListArray.from_arrays(ends, top)], names=["query_id", "top"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, ids, vectors = None, [], []
        for b in batches:
            units, asks, own, x = b["unit"].to_numpy(), b["kind"].to_numpy(), b["id"].to_numpy(), matrix(b["vector"], width)
            edges = [0, *(np.flatnonzero(np.diff(units * 2 + asks)) + 1), len(own)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                if units[start] != unit:
                    unit, ids, vectors = units[start], [], []
                if not asks[start]:
                    ids.append(own[start:end])
                    vectors.append(x[start:end])
                elif ids:
                    ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)] if len(vectors) > 1 else vectors
                    yield from rank(ids[0], vectors[0], own[start:end], x[start:end])
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors found with the largest inner products.

    Every row is a candidate for all queries but its own; ties go to the smaller id. Vectors
    that are NULL, zero, or hold a NULL or non-finite component take no part, and neither do
    rows with a NULL id. All vectors must have one length; ids must be unique.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = width or 1
    rng = np.random.default_rng(0)
    turns = rng.normal(size=(ORDERINGS, width, DIRECTIONS)) / np.sqrt(width)
    shifts = rng.random((ORDERINGS, DIRECTIONS))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = matrix(b["vector"], width)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            keys = []
            for s in range(ORDERINGS):
                cells = ((x @ turns[s]) * np.sqrt(width) / 8 + 0.5 + (shifts[s] - 0.5) / 8) * (1 << BITS)
                keys.append(pa.array(hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1), BITS)))
            yield pa.RecordBatch.from_arrays([*keys, *b.columns], names=[*names, *b.schema.names])

    names = [f"at_{s}" for s in range(ORDERINGS)]
    columns = "id long, vector array<double>, asks boolean"
    keyed = cut_lineage(rows.mapInArrow(place, ", ".join([*(f"{c} long" for c in names), columns])))
    edges = [cuts(keyed, n, BLOCK, c, "id") for c in names]

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b["id"].to_pylist()
            at = [pa.array([bisect_right(cut, own) for own in zip(b[c].to_pylist(), ids)], pa.int64())
                  for c, cut in zip(names, edges)]
            yield pa.RecordBatch.from_arrays([*at, b["id"], b["vector"], b["asks"]], names=b.schema.names)

    placed = cut_lineage(keyed.mapInArrow(block, keyed.schema))
    last = max(map(len, edges))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def search(queries: DataFrame, reach: int | None) -> DataFrame:
        """Look ``reach`` blocks to both sides in each ordering; without it, through one whole ordering."""
        if reach is None:  # several blocks make a unit, so that a query has few lists to merge
            joined = max(1, UNIT // (BLOCK * width))
            known = placed.select(F.expr(f"{names[0]} DIV {joined}").alias("unit"), "id", F.lit(0).alias("kind"), "vector")
            units = F.sequence(F.lit(0).cast("long"), F.lit(last // joined).cast("long"))
        else:
            known = placed.select(F.explode(F.array(*(F.col(c) + s * (last + 1) for s, c in enumerate(names)))).alias("unit"),
                                  "id", F.lit(0).alias("kind"), "vector")
            units = F.flatten(F.array(*(F.sequence(F.greatest(F.lit(0), F.col(c) - reach) + s * (last + 1),
                                                   F.least(F.lit(last), F.col(c) + reach) + s * (last + 1))
                                        for s, c in enumerate(names))))
        asked = queries.select(F.explode(units).alias("unit"), "id", F.lit(1).alias("kind"), "vector")
        found = (known.unionByName(asked).repartitionById(parts, F.col("unit").cast("int")).sortWithinPartitions("unit", "kind")
                 .mapInArrow(_search(k, width), "query_id long, top array<struct<far: double, vec_id: long>>"))
        # A vector is found at most once in each ordering, so the nearest k are among these.
        nearest_first = F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, k * ORDERINGS)
        return found.groupBy("query_id").agg(F.slice(F.array_distinct(nearest_first), 1, k).alias("top"))

    queries = placed.where("asks")
    reach = None
    if last:
        some = [r.id for r in queries.select("id").orderBy(F.xxhash64("id")).limit(MEASURED).collect()]
        true = [(r.query_id, t.vec_id) for r in search(queries.where(F.col("id").isin(some)), None).collect() for t in r.top]
        at = {r.id: np.array(r[1:]) for r in placed.where(F.col("id").isin(list({i for pair in true for i in pair})))
              .select("id", *names).collect()}
        # A query finds each of its nearest that lies within its reach in any ordering.
        away = np.array([np.abs(at[q] - at[i]).min() for q, i in true])
        reach = 1
        while (away <= reach).sum() < recall * len(away):
            reach *= 2
        if ORDERINGS * (2 * reach + 1) > last:  # no dearer, and finds all
            reach = None
    return (search(queries, reach).select("query_id", F.posexplode("top").alias("rank", "t"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "t.vec_id", (-F.col("t.far")).alias("score")))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
