"""Manifests and proofs against a plain recursive tree. All documents are made up."""

import hashlib

from pyspark.sql import functions as F

from ordermart.llm.manifest import build_manifest, digest_of_fields, folded, prove_documents, with_proofs

DOC = "doc_id long, source string, lang string, n_chars long, text string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(digests):
    """The top digest, and for each leaf the (place, siblings) of every level."""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for path, place in zip(paths, at):
            run = digests[place // 16 * 16:place // 16 * 16 + 16]
            path.append((place % 16, run[:place % 16] + run[place % 16 + 1:]))
        at = [place // 16 for place in at]
        digests = [sha(*digests[i:i + 16]) for i in range(0, len(digests), 16)]
    return digests[0], paths


def plain_manifest(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r[0] is not None, r[0] or 0, leaf(*r)) for r in by_source[source])
        trees.append((own, *plain_tree([digest for *_, digest in own])))
    root, tops = plain_tree([top for _, top, _ in trees])
    return root, [(i if known else None, digest, top, path + above)
                  for (own, top, paths), above in zip(trees, tops) for (known, i, digest), path in zip(own, paths)]


def made(spark, rows):
    docs = spark.createDataFrame(rows, DOC)
    return build_manifest(docs.withColumn("leaf", digest_of_fields(*(F.col(c) for c in docs.columns))))


def test_proofs_equal_those_of_a_plain_tree(spark):
    rows = [(i, "big", "en", i, f"Text {i}") for i in range(300)]            # three levels
    rows += [(1000 + i, f"s{i:02}", None, None, "é" * i) for i in range(17)]  # sources of one document
    rows += [(2000, None, "en", 0, ""), (2001, None, "en", None, None), (2002, "", "en", 1, "x" * 100_000)]
    rows += [(3000, "copies", "en", 4, "Same")] * 40 + [(None, "copies", "en", 4, "Same")] * 2
    manifest = made(spark, rows)
    got = with_proofs(manifest, manifest.leaves).select(
        "doc_id", "leaf", "subroot", "path", folded(F.col("leaf"), F.col("path")).alias("root")).collect()
    root, want = plain_manifest(rows)
    assert manifest.root == root and {r.root for r in got} == {root}
    found = [(r.doc_id, r.leaf, r.subroot, [(s.taken, s.siblings) for s in r.path]) for r in got]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    # A few documents can be asked for alone.
    few = with_proofs(manifest, manifest.leaves.where("doc_id IN (7, 1003)")).collect()
    assert {r.doc_id: [(s.taken, s.siblings) for s in r.path] for r in few} == {
        i: path for i, _, _, path in want if i in (7, 1003)}


def test_one_document_is_its_own_root(spark):
    manifest = made(spark, [(5, None, None, None, None)])
    [row] = with_proofs(manifest, manifest.leaves).collect()
    assert row.path == [] and row.leaf == row.subroot == manifest.root == leaf(5, None, None, None, None)


def test_altered_documents_fail_and_empty_tables_work(spark, tmp_path):
    def check(name, rows):
        spark.createDataFrame(rows, DOC).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        return {r.doc_id: r for r in prove_documents(spark, f"{tmp_path}/{name}").collect()}

    got = check("some", [(i, "a", "en", 5, "Hello" if i % 2 else "hello") for i in range(60)])
    altered = {i for i, r in got.items() if not r.verified}
    assert altered and all(i % 2 for i in altered)
    assert all((r.folded_root == r.root) == r.verified for r in got.values())
    assert check("none", []) == {}
