"""A Merkle tree over a dataset, with a proof for every row.

Rows are hashed to leaves.  In each part of the dataset (such as a source)
every three neighbouring nodes are hashed to their parent until one is left;
the roots of the parts form one more tree.  A row's proof holds its siblings
on the way to the root, so that anyone with the root can check the row without
the others.

Aligned blocks of 3^6 nodes keep each level as one string of hex digits.
Parents are hashes of its substrings of three digests, and a node's siblings
are the substrings beside it.  The blocks' roots are the nodes of the next
round, until every part has one node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.native import numbers
from ledgerflow.operators.ordered import positions
from ledgerflow.session import stored

#: Children of a node, and levels of a block.
FAN, LEVELS = 3, 6
BLOCK = FAN ** LEVELS
#: Hex digits of a digest.
DIGITS = 64


def leaf(*columns: Column | str) -> Column:
    """The SHA-256 of a row's columns, in hex digits.

    A value counts as its text's length in UTF-8 bytes, a colon and the text; null is a dash.
    """
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def folded(found: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof."""
    start = F.col(found) if isinstance(found, str) else found
    return F.aggregate(proof, start, lambda digest, beside: F.sha2(F.concat(beside["left"], digest, beside["right"]), 256))


def _parents(level: Column) -> Column:
    """The next level of a string of digests."""
    run = FAN * DIGITS
    count = F.ceil(F.octet_length(level) / run).cast("int")
    return F.array_join(F.transform(numbers(0, count), lambda k: F.sha2(F.substring(level, k * run + 1, F.lit(run)), 256)), "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, position, size, digest, own) gathered by block, with the levels above them.

    A tree that fits into one block ends with its root; other blocks have all their levels.
    """
    members = F.array_sort(F.collect_list(F.struct("position", "digest", "own")),
                           lambda a, b: (a["position"] - b["position"]).cast("int"))
    lowest = F.array(F.array_join(F.col("members.digest"), "").cast("binary"))
    unfinished = lambda levels: (F.col("size") > BLOCK) | (F.octet_length(F.element_at(levels, -1)) > DIGITS)
    levels = F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), lowest, lambda levels, _: F.when(
        unfinished(levels), F.concat(levels, F.array(_parents(F.element_at(levels, -1))))).otherwise(levels))
    return (nodes.groupBy("tree", "size", F.floor(F.col("position") / BLOCK).alias("block")).agg(members.alias("members"))
            .withColumn("levels", levels))


def _beside(levels: Column, place: Column) -> Column:
    """The siblings of a block's node on each level, those before it and those after it."""
    def segments(level: Column, height: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(FAN), height)).cast("int")
        before = at % FAN
        return F.struct(F.substring(level, (at - before) * DIGITS + 1, before * DIGITS).cast("string").alias("left"),
                        F.substring(level, (at + 1) * DIGITS + 1, (FAN - 1 - before) * DIGITS).cast("string").alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), segments)


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every round, and each tree's root as (tree, root)."""
    rounds = []
    while True:
        blocks = stored(_blocks(nodes), "manifest-blocks")
        rounds.append(blocks)
        roots = blocks.select("tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"),
                              F.element_at("levels", -1).cast("string").alias("digest"), F.lit(None).cast("string").alias("own"))
        if roots.where("size > 1").isEmpty():
            return rounds, roots.select("tree", F.col("digest").alias("root"))
        nodes = roots


def _proven(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(tree, own, digest, proof, above) of the lowest nodes; ``tops`` has the trees' own proofs and anything ``above`` them."""
    known = tops.select("tree", F.lit(0).cast("long").alias("position"), "proof", "above")
    for blocks in reversed(rounds):
        upper = known.select(F.col("tree").alias("_tree"), F.col("position").alias("_block"), F.col("proof").alias("_proof"), "above")
        joined = blocks.join(upper, (F.col("tree") == F.col("_tree")) & (F.col("block") == F.col("_block")))
        members = F.transform("members", lambda m, k: F.struct(
            m["position"].alias("position"), m["digest"].alias("digest"), m["own"].alias("own"),
            F.concat(_beside(F.col("levels"), k), F.col("_proof")).alias("proof")))
        known = joined.select("tree", "above", F.inline(members))
    return known


def with_proofs(leaves: DataFrame, part: str = "source", order: str = "doc_id") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that have a ``leaf``.

    The rows of a ``part`` make one tree, in ascending ``order`` (null first,
    then by leaf); the parts' roots make the tree above, ordered by the part's
    text (null first).  ``proof`` is an array of (left, right), the digests
    beside the row's way to the root, which ``folded`` turns into the root
    again.  All other columns are kept.  An empty table gives no rows.
    """
    given = leaves.select(F.coalesce(F.concat(F.lit("="), F.col(f"`{part}`").cast("string")), F.lit("")).alias("tree"),
                          F.col(f"`{order}`").alias("place_by"), F.col("leaf").alias("digest"),
                          F.struct(*(F.col(f"`{c}`") for c in leaves.columns)).alias("own"))
    rows = positions(stored(given, "manifest-leaves"), ["place_by", "digest"], ["tree"], size="size")
    rounds, subroots = _grown(rows)
    parts = positions(subroots.select(F.lit("").alias("tree"), F.col("root").alias("digest"), F.col("tree").alias("own")), ["own"], size="size")
    upper_rounds, top = _grown(parts)
    nothing = F.slice(F.array(F.struct(F.lit("").alias("left"), F.lit("").alias("right"))), 1, 0)
    tops = _proven(upper_rounds, top.select("tree", nothing.alias("proof"), F.struct("root").alias("above")))
    tops = tops.select(F.col("own").alias("tree"), "proof", F.struct("above.root", F.col("digest").alias("subroot")).alias("above"))
    return _proven(rounds, tops).select("own.*", "above.subroot", "above.root", "proof")


def dataset_manifest(documents: DataFrame, part: str = "source", order: str = "doc_id") -> DataFrame:
    """Per document: part, order, leaf over all its columns, subroot, root and proof."""
    return with_proofs(documents.select(part, order, leaf(*(F.col(f"`{c}`") for c in documents.columns)).alias("leaf")), part, order)
