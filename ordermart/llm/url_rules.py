"""Block and allow lists for URLs, applied as a sort-merge range join.

A host is written back to front (``blog.example.net`` becomes ``net/example/blog/``), so
that a rule's host is a prefix of the keys of all its subdomains: in key order, each rule
covers one interval, and any two intervals are nested or apart. Both sides are sorted
together, and one sweep keeps the rules whose interval is open on a stack. The work is a
sort, however many rules there are.

Partitions are ranges of (key, row hash), cut at quantiles of a sample, so a host with a
large share of the pages spreads over several partitions. A rule goes to each partition
that its interval touches. The cuts never change the result.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules of ``judge_pages``: (host, path prefix, verdict).
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

#: Sampled keys for each partition; only the balance of the partitions depends on it.
KEYS_PER_PARTITION = 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url) -> tuple:
    """The host (A-Z in lower case) and the path of a URL column.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, the path from
    there to the next ``?`` or ``#``. Both are empty for NULL and for text without ``://``.
    """
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def _key(host):
    return F.concat(F.array_join(F.reverse(F.split(host, "[.]")), "/"), F.lit("/"))


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per row of ``urls``: id, host, path, the rule that decides, and its verdict.

    ``rules`` has string columns host, path and verdict. A rule fits a URL when the URL's
    host is the rule's host or a subdomain of it and the URL's path starts with the rule's
    path. Of the rules that fit, the one with the most characters in host and path wins,
    then the one with the longer host, then ``block`` over ``allow``. ``rule`` is that
    rule's host and path joined, or NULL where none fits and ``default`` holds.

    Repeated rows and NULL ids are kept, each judged by itself. Rules with a NULL take no
    part. Either table may be empty. Other columns are ignored.
    """
    spark = urls.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = host_and_path(F.col(url_col))
    pages = (urls.select(F.col(id_col).cast("long").alias("id"), host.alias("host"), path.alias("path"))
             .withColumn("key", _key(F.col("host")))
             .withColumn("tie", F.xxhash64("id", "path")))
    sample = (pages.select("key", "tie").orderBy(F.xxhash64("key", "tie"))
              .limit(parts * KEYS_PER_PARTITION).collect())
    ordered = sorted((r.key.encode(), r.tie) for r in sample)
    cuts = sorted(set(ordered[KEYS_PER_PARTITION::KEYS_PER_PARTITION]))

    def place_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = [bisect_right(cuts, (k.encode(), t))
                  for k, t in zip(b["key"].to_pylist(), b["tie"].to_pylist())]
            yield _events(pa.array(at, pa.int32()), b["key"], 1, b["id"], b["host"], b["path"], None)

    def place_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at, row = [], []
            for i, key in enumerate(k.encode() for k in b["key"].to_pylist()):
                first = bisect_left(cuts, (key, -(1 << 63)))
                # 0xFF is in no UTF-8 text, so this is past every key that starts with the rule's.
                last = bisect_right(cuts, (key + b"\xff", 0))
                at.extend(range(first, last + 1))
                row.extend([i] * (last + 1 - first))
            r = b.take(pa.array(row, pa.int64()))
            yield _events(pa.array(at, pa.int32()), r["key"], 0, None, r["host"], r["path"], r["verdict"])

    known = (rules.select(*(F.col(c).cast("string").alias(c) for c in ("host", "path", "verdict")))
             .dropna().withColumn("host", F.translate("host", _UPPER, _LOWER))
             .withColumn("key", _key(F.col("host"))))
    events = (pages.mapInArrow(place_pages, _EVENT)
              .unionByName(known.mapInArrow(place_rules, _EVENT)))
    out = "id long, host string, path string, rule string, verdict string"
    return (events.repartitionById(len(cuts) + 1, F.col("part"))
            .sortWithinPartitions("part", "key", "kind")
            .mapInArrow(lambda batches: _sweep(batches, default), out)
            .withColumnRenamed("id", id_col))


_EVENT = "part int, key string, kind int, id long, host string, path string, verdict string"


def _events(part, key, kind, ids, host, path, verdict) -> pa.RecordBatch:
    n = len(part)
    return pa.RecordBatch.from_arrays(
        [part, key, pa.array([kind] * n, pa.int32()),
         ids if ids is not None else pa.nulls(n, pa.int64()), host, path,
         verdict if verdict is not None else pa.nulls(n, pa.string())],
        names=["part", "key", "kind", "id", "host", "path", "verdict"])


def _sweep(batches: Iterator[pa.RecordBatch], default: str) -> Iterator[pa.RecordBatch]:
    """Walk keys in order; the stack holds the hosts with rules that the current key is under."""
    stack: list[tuple[str, str, dict[str, str]]] = []  # key, host, verdict by path
    for b in batches:
        rules, verdicts, pages = [], [], []
        rows = zip(*(b[c].to_pylist() for c in ("key", "kind", "host", "path", "verdict")))
        for i, (key, kind, host, path, verdict) in enumerate(rows):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if kind == 0:
                if not stack or stack[-1][0] != key:
                    stack.append((key, host, {}))
                by_path = stack[-1][2]
                by_path[path] = max(verdict, by_path.get(path, ""))  # "block" sorts after "allow"
                continue
            best = None
            for _, rule_host, by_path in stack:
                fits = next((p for p in _prefixes(path, by_path) if p in by_path), None)
                if fits is not None and (best is None or len(rule_host + fits) >= len(best[0])):
                    best = rule_host + fits, by_path[fits]
            pages.append(i)
            rules.append(best and best[0])
            verdicts.append(best[1] if best else default)
        at = b.take(pa.array(pages, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [at["id"], at["host"], at["path"], pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
            names=["id", "host", "path", "rule", "verdict"])


def _prefixes(path: str, by_path: dict[str, str]) -> Iterator[str]:
    """Candidates among the rules' paths, longest first, without trying each of many rules."""
    if len(by_path) <= len(path):
        return iter(sorted((p for p in by_path if path.startswith(p)), key=len, reverse=True))
    return (path[:n] for n in range(len(path), -1, -1))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of ``PAGE_RULES`` for every crawled page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules)
