"""Benchmark decontamination by spaced seeds.

A mask reads some positions of a short window and ignores the others, so two
windows still agree when words at ignored positions were replaced.  Seeds of
the test items are joined with the seeds of all documents; around each hit
the item is laid over the document and the words are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.native import let, numbers

#: Short windows of which six words are read.  Whichever two of thirteen words are replaced, one of
#: the masks can be laid between them, so every overlap that agrees enough has a seed in common.
MASKS = ("11010111", "111001011")
#: Words compared together around a hit, and how many of them have to agree.
WINDOW, AGREE = 13, 11
#: Test seeds up to this many are sent to every task (32 bytes each); more are joined by a shuffle.
BROADCAST_SEEDS = 1_000_000
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def tokens(text: Column) -> Column:
    """Lower-case words of letters, digits and characters beyond ASCII; a null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def seeds(text: Column) -> Column:
    """(hash, position) of every mask laid at every word; texts shorter than a mask have none."""
    def of(hashes: Column) -> Column:
        found = []
        for mask in MASKS:
            reads = [k for k, bit in enumerate(mask) if bit == "1"]
            found.append(F.transform(numbers(0, F.size(hashes) - len(mask) + 1), lambda i: F.struct(
                F.xxhash64(F.lit(mask), *(F.get(hashes, i + k) for k in reads)).alias("seed"), i.alias("at"))))
        return F.concat(*found)

    return let(F.transform(tokens(text), lambda w: F.xxhash64(w)), of)


def _agreement(document: Column, item: Column, shift: Column) -> Column:
    """Words of ``item``, laid over ``document`` from ``shift``, that agree inside windows which agree enough."""
    same = F.transform(item, lambda w, i: F.when(
        (i + shift >= 0) & (F.get(document, F.greatest(i + shift, F.lit(0))) == w), 1).otherwise(0))
    return let(same, lambda s: F.size(F.filter(s, lambda x, i: (x == 1) & F.exists(
        numbers(F.greatest(i - (WINDOW - 1), F.lit(0)), F.least(i, F.size(s) - WINDOW) - F.greatest(i - (WINDOW - 1), F.lit(0)) + 1),
        lambda k: F.aggregate(F.slice(s, k + 1, WINDOW), F.lit(0), lambda a, y: a + y) >= AGREE))))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, matched_words, item_words) for each document and test item that overlap.

    An overlap is a run of ``WINDOW`` consecutive item words of which at least
    ``AGREE`` stand in the document at the same distances; ``matched_words``
    counts the agreeing words in such runs, at the best alignment.  Items with
    fewer than ``WINDOW`` words never match.  Null texts match nothing;
    repeated rows and rows that share a doc_id count as one document, and
    columns besides ``doc_id, text`` and ``item_id, text`` are ignored.
    """
    items = benchmark.select("item_id", "text")
    item_seeds = (items.select("item_id", F.explode(seeds(F.col("text"))).alias("s"))
                  .select("item_id", F.col("s.seed").alias("seed"), F.col("s.at").alias("item_at")).distinct())
    if item_seeds.limit(BROADCAST_SEEDS + 1).count() <= BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    hits = (documents.select("doc_id", F.explode(seeds(F.col("text"))).alias("s"))
            .select("doc_id", F.col("s.seed").alias("seed"), F.col("s.at").alias("at"))
            .join(item_seeds, "seed")
            .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    laid = (hits.join(items.select("item_id", tokens(F.col("text")).alias("item")), "item_id")
            .groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "item", "shift")).alias("laid")))
    found = (documents.select("doc_id", "text").join(laid, "doc_id")
             .select("doc_id", let(tokens(F.col("text")), lambda words: F.transform("laid", lambda x: F.struct(
                 x["item_id"].alias("item_id"), _agreement(words, x["item"], x["shift"]).alias("matched_words"),
                 F.size(x["item"]).alias("item_words")))).alias("found")))
    return (found.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*").where("matched_words > 0")
            .groupBy("doc_id", "item_id").agg(F.max("matched_words").alias("matched_words"),
                                              F.max("item_words").alias("item_words")))


def leaked_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document that holds test material: how many items, and the longest overlap."""
    return (find_leaks(documents, benchmark).groupBy("doc_id")
            .agg(F.count("*").alias("n_items"), F.max("matched_words").alias("longest_overlap"),
                 F.max(F.col("matched_words") / F.col("item_words")).alias("largest_share")))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test material, with all their columns."""
    return documents.join(find_leaks(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
