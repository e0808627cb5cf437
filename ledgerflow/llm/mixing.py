"""Mixing sources to target weights.

The words of each source are packed into blocks of fixed length.  Every
output slot gets a source and a position within it by drawing without
replacement from all slots of the mix, so the source counts of a shard are
multinomial draws that add up to the targets.  A pseudorandom permutation of
the source's block indexes, another for each pass over the source, turns the
position into the block that fills the slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.native import SPACED_WORD, let, numbers, words
from ledgerflow.session import stored

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: A source is taken at most this often.
MOST_PASSES = 3
#: Blocks of one source are numbered in at most this many packs side by side, each of so many blocks at least.
PACKS, PACK_BLOCKS = 4096, 64
#: Slots that one row of the slot table expands to.
SLOT_RUN = 4096
ROUNDS = 12


def permuted(index: Column, count: Column, *key: Column) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 .. count - 1 that ``key`` selects.

    Each round pairs the numbers up (x with k - x modulo count) and swaps a
    pair or not by a hash of its larger member, which is a bijection.
    """
    def swap(x: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(turn, *key), count) + count - x, count)
        return let(other, lambda y: F.when(
            F.xxhash64(F.greatest(x, y), turn, *key).bitwiseAND(F.lit(1)) == 1, y).otherwise(x))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, swap)


def source_targets(documents: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """(source, source_no, source_size, target): how many words the mix takes of each source.

    All sources together keep their size.  They share it by weight, but none
    gets more than ``MOST_PASSES`` times its own words; what is cut off is
    shared by the others.  The level at which shares stop follows from the
    running sums over the sources in the order in which they reach their cap.
    """
    by_source = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    capped = (by_source.withColumn("source_no", F.row_number().over(order)).withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * float(MOST_PASSES)))
    rising = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before, everything = rising.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing)))
    return (capped.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.struct(
                F.col("cap") / F.col("weight"), "source_no", "level"))).over(everything)["level"])
            .select("source", "source_no", "source_size",
                    F.least("cap", F.coalesce(F.col("weight") * F.col("level"), F.lit(0.0))).alias("target")))


def _packed(sized: DataFrame, sources: DataFrame, block_words: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Each document's words cut along the blocks of its source, and the number of blocks of each source.

    Added to the documents are source_no, block, first_word and n_words.

    A ``text`` is cut here too, so that no later step copies a long text for each of its pieces.
    """
    share = F.col("source_size") / F.greatest(F.sum("source_size").over(Window.partitionBy(F.lit(1))), F.lit(1))
    packs = F.greatest(F.lit(1), F.least(F.ceil(share * PACKS), F.floor(F.col("source_size") / (block_words * PACK_BLOCKS))))
    placed = (sized.where("size > 0").join(sources.withColumn("_packs", packs.cast("long")).select(
                  F.col("source").alias("its_source"), "source_no", "_packs"), F.col("source").eqNullSafe(F.col("its_source")))
              .drop("its_source").withColumn("_lot", F.xxhash64("doc_id", F.lit(seed)))
              .withColumn("_pack", F.pmod("_lot", "_packs")).drop("_packs"))
    ends = placed.withColumn("_end", F.sum("size").over(
        Window.partitionBy("source_no", "_pack").orderBy("_lot", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)))
    lengths = (placed.groupBy("source_no", "_pack").agg(F.ceil(F.sum("size") / block_words).alias("blocks"))
               .withColumn("base", F.sum("blocks").over(Window.partitionBy("source_no").orderBy("_pack")) - F.col("blocks")))
    start = F.col("_end") - F.col("size")
    first = F.floor(start / block_words)
    cut = F.transform(numbers(first, F.floor((F.col("_end") - 1) / block_words) - first + 1), lambda b: F.struct(
        b.alias("block"), F.greatest(b * block_words - start, F.lit(0)).alias("first_word"),
        (F.least((b + 1) * block_words, F.col("_end")) - F.greatest(b * block_words, start)).alias("n_words")))
    pieces = ends.withColumn("_cut", cut)
    if "text" in sized.columns:
        parts = let(F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0)), lambda spaced: F.transform("_cut", lambda c: F.array_join(
            F.slice(spaced, (c["first_word"] + 1).cast("int"), c["n_words"].cast("int")), "")))
        pieces = pieces.withColumn("text", F.when(F.size("_cut") == 1, F.array("text")).otherwise(parts))
    else:
        pieces = pieces.withColumn("text", F.array())
    kept = [c for c in sized.columns if c != "text"]
    pieces = (pieces.join(lengths.select("source_no", "_pack", "base"), ["source_no", "_pack"])
              .select(*kept, "source_no", "base", F.explode(F.arrays_zip("_cut", "text")).alias("_piece"))
              .select(*kept, "source_no", (F.col("base") + F.col("_piece._cut.block")).alias("block"),
                      "_piece._cut.first_word", "_piece._cut.n_words", "_piece.text"))
    return (pieces if "text" in sized.columns else pieces.drop("text"),
            lengths.groupBy("source_no").agg(F.sum("blocks").alias("blocks")))


def _slots(sources: DataFrame, blocks: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """(shard, slot, source_no, pass, block) for every slot of the mix."""
    order = Window.orderBy("source_no")
    drawn = (sources.join(blocks, "source_no")
             .withColumn("slots", F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long"))
             .withColumn("first", F.sum("slots").over(order) - F.col("slots"))
             .withColumn("all", F.sum("slots").over(Window.partitionBy(F.lit(1)))).where("slots > 0"))
    runs = drawn.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(SLOT_RUN).cast("long"))))
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    each = (runs.repartition(tasks, "source_no", "run")
            .withColumn("at", F.explode(numbers(F.col("run"), F.least(F.col("slots") - F.col("run"), F.lit(SLOT_RUN))))))
    turn = F.floor(F.col("at") / F.col("blocks"))
    return each.select(
        permuted(F.col("first") + F.col("at"), F.col("all"), F.lit(seed)).alias("slot"), "source_no", turn.alias("pass"),
        permuted(F.col("at") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source_no"), turn).alias("block")
    ).withColumn("shard", F.floor(F.col("slot") / shard_blocks))


def mix_sources(documents: DataFrame, block_words: int = 64, shard_blocks: int = 8192,
                weights: Sequence[float] = WEIGHTS, seed: int = 17, sources: DataFrame | None = None) -> DataFrame:
    """The mix, one row per piece of a document in a slot.

    ``documents`` has ``doc_id``, ``source`` and ``size`` (its words) and any
    other columns, which every piece keeps; of a ``text`` it keeps its own
    words.  Added are ``shard, slot, pass``
    and the piece's place in the document, ``first_word`` and ``n_words``.
    Documents without words are in no block.  A null source is a source of its
    own.  Rows that share a doc_id are separate documents.  The result depends
    on the rows and the seed alone, not on their order or partitioning.
    ``sources`` is the result of ``source_targets``, if it is known already.
    """
    # As a stored table its size is known, so that no text is shuffled by source for a small one.
    sources = sources or stored(source_targets(documents, weights), "mix-sources")
    pieces, blocks = _packed(documents, sources, block_words, seed)
    return _slots(sources, blocks, shard_blocks, seed).hint("merge").join(pieces, ["source_no", "block"]).drop("source_no", "block")


def words_taken(documents: DataFrame, text: str = "text") -> DataFrame:
    """Per document: size, its source's size and target, how many of its words the mix takes, and in how many shards they are.

    Every row counts for itself, also if others have the same doc_id or it has none.
    """
    # Texts are measured once; what follows reads a narrow table, whose row numbers stay the same.
    sized = stored(documents.select("doc_id", "source", F.size(words(F.col(text))).cast("long").alias("size"))
                   .withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    sources = stored(source_targets(sized), "mix-sources")
    targets = sources.select(F.col("source").alias("its_source"), "source_size", "target")
    taken = (mix_sources(sized, sources=sources).groupBy("row", "shard").agg(F.sum("n_words").alias("n_words"))
             .groupBy("row").agg(F.sum("n_words").alias("taken"), F.count("*").alias("shards")))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (sized.join(targets, F.col("source").eqNullSafe(F.col("its_source"))).join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", number("taken"), number("shards")))


def mixed_documents(documents: DataFrame, block_words: int = 1024) -> DataFrame:
    """The mix as documents again: each piece of a document in a slot is a row with the document's columns.

    ``text`` holds the piece with its white space and ``n_chars`` its length.
    """
    columns = documents.columns
    sized = documents.select(F.struct(*(F.col(f"`{c}`") for c in columns if c not in ("text", "n_chars"))).alias("own"), "doc_id", "source",
                             "text", F.size(words(F.col("text"))).cast("long").alias("size"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return mix_sources(sized, block_words=block_words).select(
        *((changed[c] if c in changed else F.col(f"own.`{c}`")).alias(c) for c in columns))
