"""A manifest that proves which documents a dataset holds (a Merkle tree).

Each document is a leaf: the SHA-256 of its fields. The leaves of a source, by document id,
are hashed in runs of 16 until one digest is left, its subroot; the subroots are hashed in the
same way to the root. Whoever knows the root can check one document with the few digests
beside its path, without the dataset.

A node's place in the tree is its address: one hexadecimal digit for each step down from the
root. The tree itself is stored by content, as a table of digest and children, so that equal
subtrees are kept once. Proofs are read top-down: all requested leaves start at the root and
follow the digits of their addresses. Requests below the same node travel as one row until the
last step, so the work is that of reading the requested part of the tree once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.session import cut_lineage

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A step of a path: the child taken (from 0), and the digests of the other children.
_PATH = "array<struct<taken: int, siblings: array<string>>>"


class Manifest(NamedTuple):
    """The digest of the whole dataset (None if it is empty), its leaves and its inner nodes."""

    root: str | None
    #: The rows given, with their subroot and their address below the root.
    leaves: DataFrame
    #: digest and children (an array of digests), one row per distinct inner node.
    nodes: DataFrame


def digest_of_fields(*values: Column) -> Column:
    """SHA-256 (hexadecimal) of the values, each as ``-`` if NULL, else its length in bytes, a
    colon and its text, so that no two rows run together."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _addressed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``address``: the place in its group by ``order``, in as many hexadecimal
    digits as the group's tree is high.

    Rows are laid out in ranges, and each range adds the sizes of those before it, so that a
    large group spreads over many tasks.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = cut_lineage(rows.repartitionByRange(parts, group, *order).withColumn("_range", F.spark_partition_id()))
    sizes = laid.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_size"))
    ranges = Window.partitionBy(group)
    sizes = sizes.select(
        group, "_range", F.sum("_size").over(ranges).alias("_all"),
        (F.sum("_size").over(ranges.orderBy("_range")) - F.col("_size")).alias("_before"))
    place = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)) - 1 + F.col("_before")
    height = F.when(F.col("_all") == 1, 0).otherwise(F.length(F.hex(F.col("_all") - 1)))
    return (laid.join(sizes, [group, "_range"])
            .withColumn("address", F.lpad(F.hex(place), height, "0"))
            .drop("_range", "_all", "_before"))


def _parent(address: str) -> Column:
    return F.expr(f"substring({address}, 1, length({address}) - 1)")


def _grown(leaves: DataFrame, group: str) -> tuple[DataFrame, list[DataFrame]]:
    """The top digest of each group, and the inner nodes of all levels."""
    level, tops, nodes = leaves.select(group, "address", "digest"), [], []
    while True:
        tops.append(level.where("address = ''").select(group, "digest"))
        level = level.where("address != ''")
        if level.isEmpty():
            break
        run = F.array_sort(F.collect_list(F.struct(F.right("address", F.lit(1)).alias("digit"), "digest")))
        level = cut_lineage(
            level.groupBy(group, _parent("address").alias("address")).agg(run.getField("digest").alias("children"))
            .withColumn("digest", F.sha2(F.concat_ws("", "children"), 256)))
        nodes.append(level.select("digest", "children"))
    return _together(tops), nodes


def _together(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def build_manifest(rows: DataFrame, source: str = "source", order: str = "doc_id", leaf: str = "leaf") -> Manifest:
    """The manifest of ``rows``, one leaf each, whose digest is in the column ``leaf``.

    Sources come in the order of their bytes, NULL first; rows of a source by ``order``, NULL
    first. Repeated rows are leaves of their own. Other columns are kept with the leaves;
    ``subroot``, ``address`` and names that start with an underscore are taken.
    """
    # "=" before each name keeps a missing source apart from an empty one, and first.
    rows = rows.withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")))
    # The documents are read and hashed once; laying out ranges looks at its input twice.
    leaves = cut_lineage(_addressed(cut_lineage(rows), "_source", [order, leaf]))
    subroots, below = _grown(leaves.withColumn("digest", F.col(leaf)), "_source")
    subroots = cut_lineage(_addressed(subroots.withColumn("_whole", F.lit(0)), "_whole", ["_source"]))
    roots, above = _grown(subroots, "_whole")
    root = roots.first()
    leaves = (leaves.join(subroots.select("_source", F.col("digest").alias("subroot"), F.col("address").alias("_top")),
                          "_source")
              .withColumn("address", F.concat("_top", "address")).drop("_source", "_top"))
    nodes = [*below, *above] or [leaves.limit(0).select(
        F.col("subroot").alias("digest"), F.array("subroot").alias("children"))]
    return Manifest(root and root["digest"], leaves, _together(nodes).dropDuplicates(["digest"]))


def with_proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """``requests``, rows of ``manifest.leaves``, with ``path``: for each level from the leaf up
    to the root, the place taken and the digests beside it, left to right.

    The path is empty for the only document of a dataset.
    """
    requests = requests.withColumn("_parent", F.when(F.col("address") != "", _parent("address")))
    ends = requests.select("_parent").dropna().distinct()
    asked = cut_lineage(ends.select(F.explode(F.expr(
        "transform(sequence(0, length(_parent)), n -> substring(_parent, 1, n))")).alias("_parent")).distinct())
    depth = asked.agg(F.max(F.length("_parent"))).first()[0]
    front = requests.sparkSession.createDataFrame(
        [("", manifest.root, [])], f"_parent string, digest string, _path {_PATH}")
    taken = F.conv(F.right("_digit", F.lit(1)), 16, 10).cast("int")
    step = F.struct(taken.alias("taken"), F.filter("children", lambda _, i: i != taken).alias("siblings"))
    opened = [front.select("_parent", "_path", F.array("digest").alias("children")).limit(0)]
    for level in range(0 if depth is None else depth + 1):
        here = cut_lineage(front.join(manifest.nodes, "digest").select("_parent", "_path", "children"))
        opened.append(here)
        # Only requested children are taken from their parents' rows, so no path is copied in vain.
        front = (asked.where(F.length("_parent") == level + 1)
                 .select(F.col("_parent").alias("_digit"), _parent("_parent").alias("_parent"))
                 .join(here, "_parent")
                 .select(F.col("_digit").alias("_parent"), F.get("children", taken).alias("digest"),
                         F.array_append("_path", step).alias("_path")))
    found = requests.join(_together(opened), "_parent", "left").withColumn("_digit", F.col("address"))
    path = F.when(F.col("_parent").isNull(), F.array().cast(_PATH)).otherwise(
        F.reverse(F.array_append("_path", step)))
    return found.withColumn("path", path).drop("_parent", "_path", "_digit", "children")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat_ws(
        "", F.slice(step["siblings"], F.lit(1), step["taken"]), digest,
        F.slice(step["siblings"], step["taken"] + 1, F.size(step["siblings"]))), 256))


def prove_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the manifest of all documents and check every document against its root.

    As a trial of the proofs, a fifth of the documents (by the CRC-32 of their ids) are checked
    with their text in lower case. They fail unless their text has no capital from A to Z.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0,
                     digest_of_fields(*fields, F.translate("text", _UPPER, _LOWER)))
    manifest = build_manifest(docs.select(
        "doc_id", "source", digest_of_fields(*fields, F.col("text")).alias("leaf"), altered.alias("altered")))
    proofs = with_proofs(manifest, manifest.leaves)
    root = F.lit(manifest.root)
    return (proofs.withColumn("folded_root", folded(F.coalesce("altered", "leaf"), F.col("path")))
            .select("doc_id", "leaf", "subroot", root.alias("root"),
                    F.sha2(F.concat_ws("", F.flatten("path.siblings")), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == root).alias("verified")))
