"""Groups of spelling variants in a vocabulary.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Whatever the error, one half of a word is free of it.  So a word is
searched twice: its second half is matched exactly and extended to the left with
one error, and its first half likewise to the right.

The search runs in an FM-index of the delimited vocabulary: the rows of its
sorted suffixes that start with a string are an interval, and a letter put in
front of the string leads to the next interval by counting letters.  The search
to the right uses the same index over the reversed words.  Words that share a
half share its outer three letters, so these letters decide which task indexes
a word; a task's index has a bounded number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.native import lower_ascii
from ledgerflow.session import stored

#: Letters at a word's end that partners have in common; words are at least twice as long.
END = 3
#: About how many words one index holds.
INDEX_WORDS = 1 << 16
#: Words searched together.
ASKED = 1 << 14
#: A word is taken for a variant if a near word is this many times as frequent.
DOMINANCE = 5
LETTERS = r"[A-Za-zÀ-ÿ]+"


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in ascending order, by doubling the length compared."""
    n, bits = len(symbols), int(symbols.max()).bit_length()
    length = max(1, 62 // bits)
    padded, keys = np.concatenate([symbols, np.zeros(length, np.int64)]), np.zeros(n, np.int64)
    for k in range(length):
        keys = keys << bits | padded[k:n + k]
    while True:
        order = np.argsort(keys, kind="stable")
        ranks = np.empty(n, np.int64)
        ranks[order] = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        if ranks[order[-1]] == n - 1:
            return order
        keys = ranks * (n + 1)
        keys[:-length] += ranks[length:] + 1
        length *= 2


class WordIndex:
    """An FM-index of distinct words, each between delimiters."""

    def __init__(self, words: list[str]):
        self.words = sorted(words)
        codes = self.codes("\0" + "\0".join(self.words) + "\0")
        self.letters, symbols = np.unique(codes, return_inverse=True)
        self.n = len(symbols)
        self.before = symbols[suffix_order(symbols) - 1]
        # The letters before the suffixes, by letter and row: the place of (letter, row) is the row it leads to.
        self.places = np.sort(self.before * self.n + np.arange(self.n))

    @staticmethod
    def codes(text: str) -> np.ndarray:
        return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)

    def extended(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the strings with a letter more in front."""
        return np.searchsorted(self.places, symbol * self.n + low), np.searchsorted(self.places, symbol * self.n + high)

    def choices(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """(interval, letter, low, high) for every letter that extends each of some intervals."""
        pairs, which = np.unique(np.stack([low, high]), axis=1, return_inverse=True)
        sizes = pairs[1] - pairs[0]
        rows = np.arange(sizes.sum()) + np.repeat(pairs[0] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        found = np.unique(np.repeat(np.arange(len(sizes)), sizes) * len(self.letters) + self.before[rows])
        found = found[found % len(self.letters) > 0]
        interval, symbol = found // len(self.letters), found % len(self.letters)
        to = self.extended(symbol, pairs[0][interval], pairs[1][interval])
        starts = np.searchsorted(interval, np.arange(len(sizes) + 1))
        many = np.diff(starts)[which.ravel()]
        asked = np.repeat(np.arange(len(low)), many)
        at = np.arange(len(asked)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(starts[which.ravel()], many)
        return asked, symbol[at], to[0][at], to[1][at]

    def near(self, asked: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number in ``asked``, number in ``words``) that differ by one error outside the asked word's second half."""
        sizes = np.array([len(w) for w in asked])
        codes, ends = self.codes("".join(asked)), np.cumsum(sizes)
        symbols = np.searchsorted(self.letters, codes)
        symbols[self.letters[np.minimum(symbols, len(self.letters) - 1)] != codes] = len(self.letters)
        # Intervals of words matched so far from their end: without an error, and with one.
        exact = np.arange(len(asked)), np.zeros(len(asked), np.int64), np.full(len(asked), len(self.words) + 1)
        wrong, found = tuple(np.empty(0, np.int64) for _ in range(3)), []

        def step(state: tuple, done: int) -> tuple:
            who, low, high = state
            low, high = self.extended(symbols[ends[who] - 1 - done], low, high)
            return tuple(x[low < high] for x in (who, low, high))

        def joined(*states: tuple) -> tuple:
            return tuple(np.concatenate(x) for x in zip(*states))

        for done in range(int(sizes.max()) + 1):
            branching = tuple(x[done >= sizes[exact[0]] // 2] for x in exact)
            replaced = skipped = tuple(np.empty(0, np.int64) for _ in range(3))
            if len(branching[0]):
                at, symbol, low, high = self.choices(*branching[1:])
                who = branching[0][at]
                wrong = joined(wrong, (who, low, high))
                left = done < sizes[who]
                other = left & (symbol != symbols[ends[who] - 1 - np.minimum(done, sizes[who] - 1)])
                replaced = who[other], low[other], high[other]
                skipped = tuple(x[done < sizes[branching[0]]] for x in branching)
            over = done == sizes[wrong[0]]
            who, low, high = (x[over] for x in wrong)
            low, high = self.extended(np.zeros(len(who), np.int64), low, high)
            # A delimiter's rows are in the order of the words after it; the first is the end of the text.
            found.append((who[low < high], low[low < high] - 1))
            exact, wrong = (tuple(x[done < sizes[state[0]]] for x in state) for state in (exact, wrong))
            if not len(exact[0]) and not len(wrong[0]) and not len(replaced[0]) and not len(skipped[0]):
                break
            exact, wrong = step(exact, done), joined(step(wrong, done), replaced, skipped)
        return tuple(np.concatenate(x) for x in zip(*found))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every ordered pair of near words in a table of distinct words with their counts.

    Words have at least ``2 * END`` letters and no null character.
    """
    ends = F.array(F.struct(F.lit(False).alias("turned"), F.substring(F.col("word"), -END, END).alias("end")),
                   F.struct(F.lit(True).alias("turned"), F.substring("word", 1, END).alias("end")))
    sided = vocabulary.select("word", "n", F.inline(ends))
    parts = sided.groupBy("turned", "end").agg(F.ceil(F.count("*") / INDEX_WORDS).alias("parts"))
    placed = sided.join(parts, ["turned", "end"]).withColumn("part", F.pmod(F.xxhash64("word"), "parts"))
    # Each part of a large group is asked by all of them, two parts in a task.
    cells = F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda k: F.array(
        F.struct(F.col("part").alias("indexed_part"), k.alias("asking_part"), F.lit(True).alias("indexed"), (k == F.col("part")).alias("asks")),
        F.struct(k.alias("indexed_part"), F.col("part").alias("asking_part"), F.lit(False).alias("indexed"), F.lit(True).alias("asks")))))
    cells = F.filter(cells, lambda c: c["indexed"] | (c["indexed_part"] != c["asking_part"]))
    task = ["turned", "end", "indexed_part", "asking_part"]
    tasks = placed.select("word", "n", "turned", "end", F.inline(cells)).repartition(*task).sortWithinPartitions(*task)

    def pairs(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        turn = (lambda w: w[::-1]) if rows["turned"].iloc[0] else (lambda w: w)
        held, asking = rows[rows["indexed"]], rows[rows["asks"]]
        index = WordIndex([turn(w) for w in held["word"]])
        counts = dict(zip(held["word"], held["n"]))
        for at in range(0, len(asking), ASKED):
            some = asking.iloc[at:at + ASKED]
            who, whom = index.near([turn(w) for w in some["word"]])
            if not len(who):
                continue
            near = [turn(index.words[k]) for k in whom]
            yield pd.DataFrame({"word": some["word"].to_numpy()[who], "n": some["n"].to_numpy()[who],
                                "near": near, "near_n": [counts[w] for w in near]})

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Small groups share an index: partners are found in it either way.
        held, size = [], 0
        for batch in batches:
            for key, rows in batch.groupby(task, sort=False):
                last = held[-1].iloc[0] if held else None
                if held and tuple(last[task]) != key and (size + len(rows) > INDEX_WORDS or last["turned"] != key[0]):
                    yield from pairs(pd.concat(held))
                    held, size = [], 0
                held.append(rows)
                size += len(rows)
        if held:
            yield from pairs(pd.concat(held))

    return tasks.mapInPandas(searched, "word string, n long, near string, near_n long").distinct()


def word_counts(documents: DataFrame, text: str = "text", letters: int = 2 * END, least: int = 5) -> DataFrame:
    """(word, n): the runs of letters in all texts, A-Z in lower case, of at least ``letters`` letters and ``least`` occurrences."""
    runs = documents.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS.replace("+", f"{{{letters},}}")), F.lit(0))).alias("run"))
    return (runs.groupBy("run").agg(F.count("*").alias("n"))
            .groupBy(lower_ascii(F.col("run")).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for a table of (word, form): where following the forms ends.

    Each round follows twice as many steps as the one before.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(ahead, "root", "left_semi").isEmpty():
            return steps
        steps = stored(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def spelling_groups(documents: DataFrame, text: str = "text") -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every word that is long and frequent enough.

    ``n_near`` counts the near words.  ``form`` is the most frequent of them
    (ties: the first in code-point order) if it is ``DOMINANCE`` times as
    frequent as the word.  ``root`` is where the forms lead to, the word
    itself if it has none.  Null texts have no words, repeated rows count each,
    and columns besides the text are ignored.  An empty table gives no rows.
    """
    words = stored(word_counts(documents, text), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = (near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")))
    dominant = -F.col("best.less") >= DOMINANCE * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(dominant, F.col("best.near")).alias("form"),
        F.when(dominant, -F.col("best.less")).alias("form_n")), "spelling-forms")
    return (found.join(roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
