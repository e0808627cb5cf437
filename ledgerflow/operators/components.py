"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators import joins
from ledgerflow.session import stored


def _nearest(pairs: DataFrame, frequent: bool = True) -> DataFrame:
    """Each node's smallest neighbour or itself, joined back to its pairs.

    The minimum is combined on the map side and joined back so that a node
    with very many neighbours is split over tasks.  ``frequent`` says whether
    there may be such nodes; without them a plain join does.
    """
    least = pairs.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n")).withColumn("m", F.least("u", "m"))
    return joins.with_key_row(pairs, least, "u", "n", "v") if frequent else pairs.join(least, "u")


def _each(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """A row (u, v) for each of the given pairs of columns, in one pass over ``rows``."""
    return rows.select(F.inline(F.array(*[F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in pairs])))


def _degrees(links: DataFrame) -> tuple[int, int]:
    """The most links of any node, and of any node with a smaller neighbour; the latter is 1 if only stars are left."""
    ends = links.select(F.inline(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up")),
                                         F.struct(F.col("v").alias("node"), F.lit(0).alias("up")))))
    counts = ends.groupBy("node").agg(F.count("*").alias("n"), F.max("up").alias("up"))
    return tuple(n or 0 for n in counts.agg(F.max("n"), F.max(F.when(F.col("up") == 1, F.col("n")))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``; a component is named by its smallest node.

    ``edges`` has two columns of one orderable type, in any direction; rows
    with a null end are ignored and a self-loop only introduces its node.
    Stars are contracted in turn (first towards larger, then towards smaller
    neighbours) until each node has its component's smallest node as its only
    neighbour, which takes a number of rounds that grows with the logarithm of
    the longest chain.  Each round is written to the shared folder, so that a
    lost executor never repeats earlier rounds.
    """
    a, b = edges.columns
    given = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    pairs = stored(given.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
                   "component-edges")
    links = pairs.where("u <> v")
    while True:
        most, below = _degrees(links)
        if below <= 1:
            break
        frequent = most > joins.MANY_ROWS
        large = _nearest(_each(links, ("u", "v"), ("v", "u")), frequent).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = _each(_nearest(large.distinct(), frequent), ("v", "m"), ("u", "m"))
        links = stored(small.where("u <> v").distinct(), "component-stars")
    named = _each(links, ("u", "v"), ("v", "v")).union(pairs.where("u = v"))
    return named.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
