"""Mix the sources of a corpus to target weights and deal the mix to output shards.

1. Each source gets a target number of words: its weight's share of the whole mix, at most
   ``most`` times its own words, with any excess shared out again by weight.
2. Each source is permuted by a hash and cut into blocks. The mix takes whole passes over
   the source and, for the rest of the target, the first blocks of the permutation; the
   block in which the rest runs out is cut between two documents. This fixes each source's
   quota of blocks exactly.
3. A splitting tree deals the quotas to the shards: each node gives its left half a
   multivariate hypergeometric draw of the blocks it holds. Shard contents are thus
   distributed as after one global shuffle, but no row had to move for that. Each shard
   then takes its share as consecutive, so disjoint, runs of each source's permuted blocks.
4. Only within its shard is a document put at a random place.

Only per-source and per-block totals are ever gathered; a block is a fixed share of the
corpus, so a source that holds a third of it is dealt out like all others. All random
choices hash the rows and ``seed``: a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.plans.sizing import fits_broadcast
from ordermart.session import cut_lineage

#: Words of an output shard (about 300 MB of text), and of a block. A small corpus is cut
#: into ``MIN_BLOCKS`` smaller blocks.
SHARD_WORDS, BLOCK_WORDS, MIN_BLOCKS = 50_000_000, 5_000_000, 1024
#: Sources beyond this many share strata of the splitting tree, which bounds its size.
STRATA = 1024


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than space and U+0009 to U+000D. NULL has 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """(source, source_size, rank, blocks, target) for each (source, source_size).

    ``target`` double is the number of words that the mix should take, ``blocks`` the number
    that the source is cut into.

    Sources in code point order, NULL last, weigh ``weights`` in turn and repeating. They
    share ``share`` times all words by weight. No target is above ``most`` times its source;
    what a source can't take goes to those still below that, by weight. If no source can
    take more, the mix stays smaller than ``share``.
    """
    ranked = totals.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("source").isNull(), F.col("source"))) - 1)
    table = F.array(*(F.lit(float(w)) for w in weights))
    ranked = cut_lineage(ranked.withColumn("_weight", F.get(table, F.col("rank") % len(weights))))
    cap = F.col("source_size") * most
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    rate = 0.0
    while True:  # each round finds the sources that the last rate puts above their cap
        full = cap <= F.col("_weight") * rate
        kept, weight = ranked.agg(F.sum(F.when(full, cap).otherwise(0.0)),
                                  F.sum(F.when(full, 0.0).otherwise(F.col("_weight")))).first()
        new = (share * total - (kept or 0.0)) / weight if weight else float("inf")
        if not new > rate * (1 + 1e-12):
            break
        rate = new
        if rate == float("inf"):
            break
    cuts = max(MIN_BLOCKS, total // BLOCK_WORDS)
    return (ranked.withColumn("target", F.least(cap, F.col("_weight") * rate)).drop("_weight")
            .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") * cuts / max(total, 1)))))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 0, shard_words: int = SHARD_WORDS,
                size: Column | None = None) -> DataFrame:
    """Rows of ``docs`` as the mix takes them, once for each time a document is taken.

    Returns all columns of ``docs`` (which needs doc_id, source, and text or ``size``, a
    column expression for a document's number of words) and a struct
    ``_mix`` (shard int, place long, size, source_size, target). Ordering a shard by place
    gives its shuffled order. No document is taken more than ceil(``most``) times. Rows
    equal in doc_id, source and size are taken alike. NULL texts have no words; a
    document without words is taken or left with its block, a source without words is
    left out. An empty table gives an empty mix. ``weights`` must be above zero.
    """
    size = word_count(F.col("text")) if size is None else size
    draw = F.xxhash64(F.lit(seed), "doc_id", "source", "size")
    sized = cut_lineage(docs.select("doc_id", "source", size.alias("size")).select("source", "size", draw.alias("draw")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = cut_lineage(source_targets(totals, weights, share, most))
    plan = cut_lineage(_block_plan(sized, targets, seed, shard_words))

    keyed = docs.withColumn("_mix_size", size).withColumn(
        "_mix_draw", F.xxhash64(F.lit(seed), "doc_id", "source", "_mix_size"))
    blocks = small_side(targets.select("source", "blocks").select(
        F.col("source").alias("_mix_of"), F.col("blocks").alias("_mix_blocks")))
    keyed = keyed.join(blocks, keyed["source"].eqNullSafe(blocks["_mix_of"])).withColumn(
        "_mix_at", F.pmod("_mix_draw", "_mix_blocks"))
    small = fits_broadcast(plan)
    plan = plan.select(F.struct("*").alias("_mix_plan"))
    plan = F.broadcast(plan) if small else plan
    joined = keyed.join(plan, keyed["source"].eqNullSafe(plan["_mix_plan.source"])
                        & (keyed["_mix_at"] == plan["_mix_plan.block"]))
    cut, shards = F.col("_mix_plan.cut"), F.col("_mix_plan.shards")
    taken = F.when(cut.isNull() | (F.col("_mix_draw") < cut), shards).otherwise(
        F.slice(shards, 1, F.col("_mix_plan.passes")))
    own = [F.col(f"`{c}`") for c in docs.columns]
    copies = joined.select(*own, "_mix_size", "_mix_draw", "_mix_plan", F.posexplode(taken).alias("_mix_copy", "_mix_shard"))
    return copies.select(*own, F.struct(
        F.col("_mix_shard").alias("shard"),
        F.xxhash64(F.lit(seed + 1), "_mix_draw", "_mix_copy").alias("place"),
        F.col("_mix_size").alias("size"), F.col("_mix_plan.source_size").alias("source_size"),
        F.col("_mix_plan.target").alias("target")).alias("_mix"))


def small_side(df: DataFrame) -> DataFrame:
    """``df`` marked for a broadcast if its measured size allows; else Spark shuffles both sides."""
    return F.broadcast(df) if fits_broadcast(df) else df


def _block_plan(sized: DataFrame, targets: DataFrame, seed: int, shard_words: int) -> DataFrame:
    """(source, block, source_size, target, passes, cut, shards) for each block that is taken.

    ``shards`` names the output shard of each copy of the block. If ``cut`` is set, the
    copy after ``passes`` holds only documents whose draw is below it.
    """
    targets = small_side(targets)
    by_source = sized.withColumnRenamed("source", "_source")
    placed = (by_source.join(targets, by_source["_source"].eqNullSafe(targets["source"])).drop("_source")
              .withColumn("block", F.pmod("draw", "blocks")))
    passes = F.floor(F.col("target") / F.col("source_size")).cast("int")
    order = F.xxhash64(F.lit(seed), "source", "block")
    blocks = (placed.where("source_size > 0")
              .groupBy("source", "rank", "source_size", "target", "block").agg(F.sum("size").alias("words"))
              .withColumn("passes", passes)
              .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
              .withColumn("end", F.sum("words").over(
                  Window.partitionBy("source").orderBy(order, "block").rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("begin", F.col("end") - F.col("words")))
    blocks = cut_lineage(blocks)

    # Documents of the one block of each source in which the rest of the target runs out.
    split = blocks.where("begin < rest and end > rest").select(
        F.col("source").alias("_source"), F.col("block").alias("_block"), (F.col("rest") - F.col("begin")).alias("left"))
    inside = placed.join(small_side(split), placed["source"].eqNullSafe(F.col("_source"))
                         & (placed["block"] == F.col("_block")))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    cuts = (inside.groupBy("source", "block", "left", "draw").agg(F.sum("size").alias("size"))
            .withColumn("middle", upto - F.col("size") / 2)
            .groupBy("source", "block")
            # Above every draw when all are taken, so that the block still counts as cut.
            .agg(F.coalesce(F.min(F.when(F.col("middle") > F.col("left"), F.col("draw"))),
                            F.lit((1 << 63) - 1)).alias("cut"))
            .select(F.col("source").alias("_source"), F.col("block").alias("_block"), "cut"))
    blocks = (blocks.join(cuts, blocks["source"].eqNullSafe(cuts["_source"]) & (blocks["block"] == cuts["_block"]), "left")
              .drop("_source", "_block"))
    copies = F.col("passes") + F.when(F.col("begin") < F.col("rest"), 1).otherwise(0)
    slots = (blocks.withColumn("copy", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies))))
             .withColumn("stratum", F.col("rank") % STRATA)
             .withColumn("at", F.row_number().over(Window.partitionBy("stratum").orderBy(
                 F.xxhash64(F.lit(seed + 2), "source", "block", "copy"), "source", "block", "copy")) - 1))
    slots = cut_lineage(slots)
    words = targets.agg(F.sum("target")).first()[0] or 0
    quotas = {r["stratum"]: r["count"] for r in slots.groupBy("stratum").count().collect()}
    shards = shard_quotas(sized.sparkSession, quotas, int(-(-words // shard_words)) or 1, seed)
    return (slots.join(shards, ["stratum", "at"])
            .groupBy("source", "block", "source_size", "target", "passes", "cut")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("copy", "shard"))), lambda x: x["shard"]).alias("shards")))


def shard_quotas(spark: SparkSession, quotas: dict[int, int], shards: int, seed: int = 0) -> DataFrame:
    """(stratum, at, shard): the shard of each of a stratum's ``quotas`` slots, by the splitting tree.

    Every shard finds its own leaf: it walks down from the root, and at each node repeats
    the node's draw, whose random numbers depend on the node only. Shards get equal numbers
    of slots, or numbers that differ by one.
    """
    strata = sorted(quotas)
    root = np.array([quotas[s] for s in strata], dtype=np.int64)
    total = int(root.sum())

    def leaves(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"]:
                held, begin = root.copy(), np.zeros_like(root)
                low, high = 0, shards
                while high - low > 1:
                    middle = (low + high) // 2
                    size = total * middle // shards - total * low // shards
                    left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(held, size)
                    if shard < middle:
                        held, high = left, middle
                    else:
                        held, begin, low = held - left, begin + left, middle
                yield pd.DataFrame({
                    "stratum": np.repeat(strata, held), "shard": shard,
                    "at": np.concatenate([np.arange(b, b + n) for b, n in zip(begin, held)] or [[]])})

    return (spark.range(shards if total else 0)
            .mapInPandas(leaves, "stratum int, shard int, at int"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its words, its source's words and target, and the words the mix takes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    taken = mix_sources(sized, size=F.col("size")).groupBy("doc_id").agg(F.sum("_mix.size").alias("taken"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = small_side(source_targets(totals).withColumnRenamed("source", "_source"))
    return (sized.join(targets, sized["source"].eqNullSafe(targets["_source"])).join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
