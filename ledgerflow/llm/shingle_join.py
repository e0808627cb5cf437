"""Similarity join of whole texts on the Jaccard index of their word shingles.

A text is the set of its shingles' hashes.  Texts with equal sets form a class
that the join treats as one.  Hashing divides a set into groups, several times
anew.  Similar sets differ in few shingles, so some group is almost surely the
same in both: an equal group brings the two classes together.  Groups are large
enough that texts which merely share a passage hardly ever have an equal one.

Classes that are so connected, directly or through others, are compared in one
task.  If they are too many, they are divided: first any part of them is linked,
then classes with an equal group that are still apart are compared, two blocks
of them in a task.  There the counts per group are points in an R-tree.  The overlap of a
set with any set below a node is at most the sum of the smaller coordinates of
its point and the node's upper corner, which cuts most branches; pairs that
remain are compared shingle by shingle.  Two classes already linked through
others need no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, floor, log, log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.components import connected_components
from ledgerflow.session import stored

#: Chance at most that a similar pair has no equal group.
MISS = 1e-7
#: Differing shingles of a barely similar pair for each group: more make groups larger, and more of them are needed.
DIFFERING = 1.75
#: About how many classes one task compares with each other; larger neighbourhoods are divided.
TASK_CLASSES = 1024
#: Coordinates of a point, and children of a node of the tree.
AXES, FANOUT = 32, 16
#: Words whose hashes a task remembers.
CACHED_WORDS = 100_000

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
ODD, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * STEP
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def shingles(self, text: str | None, size: int) -> np.ndarray:
        """The sorted hashes of a text's distinct shingles; a text of fewer words is one shingle."""
        words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
        if not words:
            return np.empty(0, np.uint64)
        hashes, size = np.fromiter(map(self.__getitem__, words), np.uint64, len(words)), min(size, len(words))
        total = np.full(len(words) - size + 1, size, np.uint64)
        for k in range(size):
            total = total * ODD + hashes[k:len(words) - size + 1 + k]
        return np.unique(_mixed(total))


def groupings(n: int, percent: int) -> dict[int, int]:
    """How many groups to compare, by bits of a group's number, so that a set of ``n`` shingles meets all similar sets.

    The smaller set of a pair decides, so a set follows every size that a
    smaller partner can have.
    """
    found = {}
    least = ceil(n * percent / 100)
    for m in range(least, n + 1) if n < 256 else np.linspace(least, n, 32).astype(int).tolist():
        if differ := floor(m * (100 - percent) / percent):
            bits = max(1, round(log2(differ / DIFFERING)))
            missed = 1 - 2.0 ** -bits
            equal = missed ** differ * (1 - missed ** ceil(m * percent / 100))
            found[bits] = max(found.get(bits, 0), ceil(log(MISS) / log(1 - equal)))
    return found


class Groupings(dict):
    """The groupings of sets by their size, computed when first asked for."""

    def __init__(self, percent: int):
        super().__init__()
        self.percent = percent

    def __missing__(self, n: int) -> dict[int, int]:
        value = self[n] = groupings(n, self.percent)
        return value


def signatures(shingles: np.ndarray, known: Groupings) -> np.ndarray:
    """One hash for each compared group that isn't empty."""
    found, weights = [np.empty(0, np.uint64)], (_mixed(shingles) >> np.uint64(11)).astype(float)
    for bits, groups in known[len(shingles)].items():
        names = _mixed(np.arange(groups, dtype=np.uint64) + np.uint64(bits << 32))
        rounds = np.arange(ceil(groups / 2 ** bits))
        group = (shingles * (names[rounds, None] | np.uint64(1))) >> np.uint64(64 - bits)
        group = (group.astype(np.int64) + (rounds[:, None] << bits)).ravel()
        sums = np.bincount(group, np.tile(weights, len(rounds)), groups)[:groups]
        found.append(_mixed(sums.view(np.uint64) + names)[sums > 0])
    return np.concatenate(found).view(np.int64)


class Tree:
    """An R-tree over group counts, packed level by level."""

    def __init__(self, points: np.ndarray):
        sizes = points.sum(1)
        self.order = np.lexsort((*points[:, np.argsort(points.var(0))[-3:]].T // 4, sizes // 16))
        corners, least = points[self.order], sizes[self.order]
        self.levels = [(corners, least)]
        while len(corners) > FANOUT:
            starts = range(0, len(corners), FANOUT)
            corners, least = np.maximum.reduceat(corners, starts), np.minimum.reduceat(least, starts)
            self.levels.append((corners, least))

    def near(self, point: np.ndarray, percent: int) -> np.ndarray:
        """Points whose sets may be similar to the set of ``point``."""
        size, at = point.sum(), np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corners, least = self.levels[depth]
            overlap = np.minimum(corners[at], point).sum(1)
            at = at[(100 + percent) * overlap >= percent * (size + least[at])]
            if depth:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < len(self.levels[depth - 1][0])]
        return self.order[at]


def links(sets: list[np.ndarray], asks: np.ndarray, found: np.ndarray, percent: int) -> np.ndarray:
    """For each set the number of the first set that it is linked with, directly or through others.

    Sets with the same ``found`` are known to be linked.
    """
    points = np.zeros((len(sets), AXES), np.int64)
    for row, shingles in zip(points, sets):
        row += np.bincount((shingles & np.uint64(AXES - 1)).astype(np.int64), minlength=AXES)
    _, starts, known = np.unique(found, return_index=True, return_inverse=True)
    tree, label = Tree(points), starts[known]
    for i in np.flatnonzero(asks):
        if (label == label[i]).all():
            continue
        for j in tree.near(points[i], percent):
            if label[j] != label[i]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                    low, high = sorted((label[i], label[j]))
                    label[label == high] = low
    return label


def _linked(members: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b): each ``found`` of a task's members, and the ``found`` of the first member that similar classes link it with.

    ``members`` has node, task, asks and found.  Where each class is its own
    ``found``, b is the smallest class of those linked within the task.
    """
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for batch in batches:
            yield batch[["task", "node", "asks", "found"]].assign(shingles=[words.shingles(t, size).tobytes() for t in batch["text"]])

    def compared(rows: list[tuple]) -> pd.DataFrame:
        label = links([np.frombuffer(r.shingles, np.uint64) for r in rows], np.array([r.asks for r in rows]),
                      np.array([r.found for r in rows]), percent)
        return pd.DataFrame({"a": [r.found for r in rows], "b": [rows[k].found for k in label]}).drop_duplicates()

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if rows and rows[0].task != row.task:
                    yield compared(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield compared(rows)

    return (documents.select("doc_id", "text").join(members.hint("merge"), F.col("doc_id") == F.col("node"))
            .select("task", "node", "asks", "found", "text")
            .mapInPandas(hashed, "task string, node long, asks boolean, found long, shingles binary")
            .repartition("task").sortWithinPartitions("task", "node").mapInPandas(joined, "a long, b long"))


def _across_parts(first: DataFrame, split: DataFrame, signed: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges between sets of classes that were linked within the parts of divided neighbourhoods.

    ``first`` names each class's set by its smallest class.  The smallest class
    of a neighbourhood is in all of its parts, so no two sets of one part are
    linked through another part.

    Only classes that have an equal group and aren't linked yet are compared.
    The largest linked set among a group's classes and the others are each
    divided into blocks, and a task gets two blocks, at most one of them from
    the linked set.  A group that is linked as a whole has nothing left to ask.
    """
    linked = first.toDF("node", "found").join(split.select("node"), "node", "left_semi")
    members = stored(signed.join(linked, "node").select("signature", "node", "found").distinct(), "shingle-open")
    # Near copies have many equal groups; of groups with the same classes one is enough.
    groups = (members.groupBy("signature", "found").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("nodes"))
              .groupBy("signature").agg(F.max(F.struct("n", "found")).alias("main"), F.sum("n").alias("all"), F.bit_xor("nodes").alias("nodes"))
              .where("main.n < all").groupBy("all", "nodes").agg(F.min(F.struct("signature", "main")).alias("g"))
              .select("g.signature", "g.main", "all"))
    half, in_main, place = max(1, TASK_CLASSES // 2), F.col("found") == F.col("main.found"), F.xxhash64("node")
    placed = (members.join(groups, "signature").withColumn("mains", F.ceil(F.col("main.n") / half))
              .withColumn("others", F.ceil((F.col("all") - F.col("main.n")) / half))
              .withColumn("block", F.when(in_main, F.pmod(place, "mains")).otherwise(F.col("mains") + F.pmod(place, "others")))
              .withColumn("with", F.explode(F.sequence(F.when(in_main, F.col("mains")).otherwise(F.lit(0).cast("long")),
                                                       F.col("mains") + F.col("others") - 1))).where("block <> with"))
    task = F.concat_ws("/", "signature", F.least("block", "with"), F.greatest("block", "with"))
    asks = (F.col("block") >= F.col("mains")) & ((F.col("with") < F.col("mains")) | (F.col("block") < F.col("with")))
    return _linked(placed.select(task.alias("task"), "node", asks.alias("asks"), "found"), documents, size, percent)


def similar_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest doc_id that links lead to from each document.

    Two documents are linked if the Jaccard index of their sets of shingles of
    ``size`` words is at least ``percent`` / 100.  Words lie between ASCII
    white space, A-Z counts as a-z.  Texts without words, null ones included,
    have no shingles and are linked with nothing.  Every row of ``documents``
    has a row in the result; rows that share a doc_id count as one document.
    """
    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, known = WordHashes(), Groupings(percent)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = words.shingles(text, size)
                rows.append((len(shingles), *(int(x.view(np.int64)) for x in (shingles.sum(dtype=np.uint64), _mixed(shingles).sum(dtype=np.uint64))),
                             signatures(shingles, known)))
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(rows, columns=["n_shingles", "key", "key2", "signatures"])], axis=1)

    sets = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        described, "doc_id long, n_shingles long, key long, key2 long, signatures array<long>"), "shingle-sets")
    classes = stored(sets.where("n_shingles > 0").groupBy("key", "key2").agg(F.min("doc_id").alias("node")), "shingle-classes")
    signed = (sets.join(classes.select("node"), F.col("doc_id") == F.col("node"), "left_semi")
              .select(F.explode("signatures").alias("signature"), F.col("doc_id").alias("node")))
    near = (signed.withColumn("least", F.min("node").over(Window.partitionBy("signature")))
            .where("node <> least").select("node", "least"))
    around = stored(connected_components(near), "shingle-neighbourhoods")

    tasks = around.groupBy("component").agg(F.ceil(F.count("*") / TASK_CLASSES).alias("parts"))
    placed = around.join(tasks, "component").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    task = F.concat_ws("/", "component", "part")
    leaders = (placed.where("node = component and parts > 1").drop("part")
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    asked = placed.select("component", "part", "node").union(leaders.select("component", "part", "node")).distinct()
    first = stored(_linked(asked.select(task.alias("task"), "node", F.lit(True).alias("asks"), F.col("node").alias("found")),
                           documents, size, percent), "shingle-links")

    split = placed.where("parts > 1")
    # Parts that aren't divided are final; the smallest class of a set has no row here and stands for itself.
    found = (sets.join(classes, ["key", "key2"], "left").join(first.where("a <> b").toDF("node", "found"), "node", "left")
             .select("doc_id", "n_shingles", F.coalesce("found", "node").alias("found")))
    if not tasks.where("parts > 1").isEmpty():
        across = connected_components(_across_parts(first, split, signed, documents, size, percent).where("a <> b"))
        found = found.join(across.toDF("found", "component"), "found", "left").withColumn("found", F.coalesce("component", "found"))
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("found")).alias("component_id"))


def without_near_copies(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of similar ones, that with the smallest doc_id, with all its columns."""
    marked = stored(similar_groups(documents, size, percent).groupBy("doc_id")
                    .agg(F.max(F.expr("doc_id <> component_id")).alias("dropped"), F.count("*").alias("n"))
                    .where("doc_id is not null and (dropped or n > 1)"), "shingle-copies")
    repeated = documents.join(marked.where("not dropped"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return documents.join(marked, "doc_id", "left_anti").unionByName(repeated)
