"""The hash tree of a dataset against a plain computation of it."""

import hashlib

from pyspark.sql import functions as F

from ledgerflow.llm import manifest

SCHEMA = "doc_id long, source string, text string, root string"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [sha(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0]


def plain_fold(row):
    found = row.leaf
    for left, right in row.proof:
        found = sha(left, found, right)
    return found


def made(spark, rows):
    return manifest.dataset_manifest(spark.createDataFrame(rows, SCHEMA)).collect()


def test_roots_and_proofs(spark):
    # One source needs several blocks; others have one row, null keys and repeated rows.
    rows = [(k, "large", f"text {k}", "a clashing column") for k in range(2000, 0, -1)]
    rows += [(5, None, "é\n", None), (None, None, None, None), (7, "", "", ""), (8, "ä", "x" * 100_000, None), (8, "ä", "x" * 100_000, None), (8, "ä", "y", None)]
    found = made(spark, rows)
    leaves = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r))):
        leaves.setdefault(row[1], []).append(plain_leaf(row))
    subroots = {source: plain_root(nodes) for source, nodes in leaves.items()}
    root = plain_root([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    assert sorted(r.leaf for r in found) == sorted(map(plain_leaf, rows))
    assert all(r.root == root and r.subroot == subroots[r.source] and plain_fold(r) == root for r in found)


def test_changed_row_no_longer_fits(spark):
    rows = spark.createDataFrame([(k, "s", "some\ntext", "") for k in range(5)], SCHEMA)
    changed = manifest.leaf("doc_id", F.when(F.col("doc_id") == 3, "other text").otherwise(F.col("text")))
    leaves = rows.select("doc_id", "source", manifest.leaf("doc_id", "text").alias("leaf"), changed.alias("found"))
    checked = manifest.with_proofs(leaves).select("doc_id", (manifest.folded("found", "proof") == F.col("root")).alias("fits"))
    assert {r.doc_id: r.fits for r in checked.collect()} == {0: True, 1: True, 2: True, 3: False, 4: True}


def test_small_tables(spark):
    assert made(spark, []) == []
    one = made(spark, [(1, "s", "t", "r")])[0]
    assert one.leaf == one.subroot == one.root and one.proof == []
