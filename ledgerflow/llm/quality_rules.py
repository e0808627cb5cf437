"""Quality rules: a table of thresholds compiled into one projection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.native import let, numbers, removed, words

SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "for", "was", "with",
              "der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "nicht",
              "le", "la", "les", "des", "et", "un", "une", "est", "que", "dans", "de", "en",
              "el", "los", "las", "por", "para", "con", "del", "se", "no", "es", "y", "a")


class Rule(NamedTuple):
    """A document passes if ``measure`` lies between the bounds (None: open), or has fewer than ``from_words`` words."""

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


#: Rules on how a text is written.  They hold for texts of any length.
STYLE_RULES = (
    Rule("symbols_per_word", most=0.25),
    Rule("upper_share", most=0.4, from_words=5),
    Rule("exclaimed_share", most=0.5, from_words=5),
    Rule("twin_share", most=0.3, from_words=5),
    Rule("mean_word_chars", most=40),
    Rule("stop_word_share", least=0.01, from_words=100),
    Rule("duplicate_line_share", most=0.6, from_words=50),
)
#: Rules on length and repetition that go before them.
BASE_RULES = (Rule("n_words", least=50), Rule("repeat_share", most=0.5))


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more.

    Windows are compared by 64-bit hashes.  Only a text with a repeated
    window has its windows sorted to find where they stand.
    """
    def spread(sorted_windows: Column) -> Column:
        same = lambda k, x: F.coalesce(F.get(sorted_windows, k)["h"] == x["h"], F.lit(False))
        starts = F.array_sort(F.transform(
            F.filter(sorted_windows, lambda x, k: same(k - 1, x) | same(k + 1, x)), lambda x: x["i"]))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - x, F.lit(3)))),
            F.lit(0), lambda a, x: a + x))

    windows = F.transform(numbers(1, F.size(tokens) - 2),
                          lambda i: F.xxhash64(F.get(tokens, i - 1), F.get(tokens, i), F.get(tokens, i + 1)))
    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
        let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), spread)))


def measures(text: Column) -> Column:
    """The struct of counts and ratios that rules can name."""
    body = F.coalesce(text, F.lit(""))

    def of(tokens: Column) -> Column:
        per = lambda x, n: F.coalesce(x / F.nullif(n, F.lit(0)), F.lit(0.0))
        n, chars = F.size(tokens), F.length(F.array_join(tokens, ""))
        lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r")) != "")
        counts = F.struct(
            n.cast("long").alias("n_words"), chars.cast("long").alias("word_chars"),
            removed(body, SYMBOLS).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("own"))).alias("lines"),
            repeated_words(tokens).cast("long").alias("n_repeat_words"),
            F.size(F.filter(tokens, lambda w, i: w == F.get(tokens, i - 1))).alias("twins"),
            F.size(F.filter(tokens, lambda w: F.lower(w).isin(*STOP_WORDS))).alias("stops"),
            F.size(F.filter(tokens, lambda w: w.endswith("!"))).alias("exclaimed"),
            F.length(F.regexp_replace(body, r"\P{Lu}+", "")).alias("upper"))
        return let(counts, lambda c: F.struct(
            c["n_words"].alias("n_words"), c["word_chars"].alias("word_chars"), c["n_symbols"].alias("n_symbols"),
            (c["lines"]["all"] - c["lines"]["own"]).cast("long").alias("n_dup_lines"),
            c["n_repeat_words"].alias("n_repeat_words"),
            per(c["n_symbols"], c["n_words"]).alias("symbols_per_word"),
            per(c["upper"], c["word_chars"]).alias("upper_share"),
            per(c["exclaimed"], c["n_words"]).alias("exclaimed_share"),
            per(c["twins"], c["n_words"]).alias("twin_share"),
            per(c["word_chars"], c["n_words"]).alias("mean_word_chars"),
            per(c["stops"], c["n_words"]).alias("stop_word_share"),
            per(c["lines"]["all"] - c["lines"]["own"], c["lines"]["all"]).alias("duplicate_line_share"),
            per(c["n_repeat_words"], c["n_words"]).alias("repeat_share")))

    return let(words(text), of)


def passes(measured: Column, rules: tuple[Rule, ...]) -> Column:
    """Whether the measured document meets every rule."""
    verdict = F.lit(True)
    for rule in rules:
        value, ok = measured[rule.measure], F.lit(True)
        if rule.least is not None:
            ok = ok & (value >= rule.least)
        if rule.most is not None:
            ok = ok & (value <= rule.most)
        verdict = verdict & ((measured["n_words"] < rule.from_words) | ok)
    return verdict


def with_quality(documents: DataFrame, into: str = "quality", text: str = "text") -> DataFrame:
    """Every row with a struct column ``into`` of its measures.

    Rows stay as they are, repeated ones included; a null or blank text
    measures zero everywhere.  A column already named ``into`` is replaced.
    """
    return documents.withColumn(into, measures(F.col(text)))


def keep_quality(documents: DataFrame, rules: tuple[Rule, ...], text: str = "text") -> DataFrame:
    """The rows that meet ``rules``, with their own columns only."""
    return documents.where(passes(measures(F.col(text)), rules))


def document_quality(documents: DataFrame) -> DataFrame:
    """Counts per document, whether it fails the base rules, and whether it is kept."""
    measured = documents.select("doc_id", measures(F.col("text")).alias("m"))
    return measured.select(
        "doc_id", *(F.col(f"m.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        (~passes(F.col("m"), BASE_RULES)).alias("base_failed"),
        passes(F.col("m"), BASE_RULES + STYLE_RULES).alias("kept"))
