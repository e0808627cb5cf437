"""Toxicity by a weighted lexicon.

The lexicon holds word beginnings that mark toxic documents, learned from
labels.  Texts are folded first, so that look-alike letters and digits don't
hide a word, and matched by one Aho-Corasick automaton.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.labels import fitting_sample, held_out

#: Labelled documents that the lexicon and its scale are fitted on, at most.
FIT_DOCUMENTS = 20_000
#: Entries of the lexicon at most, the surest first.
ENTRIES = 5_000
#: Standard deviations by which an entry has to stand in more toxic documents than chance would put it in.
SURPRISE = 6.5
#: Lengths of word beginnings, in characters.
SHORTEST, LONGEST = 4, 12
#: Harmless phrases that hold a marked word.
EXCEPTIONS = ("clown fish", "trash can", "trash bin", "sore loser", "scum line")
THRESHOLD = 0.3

#: Letters of other scripts that look like Latin ones, and digits and signs written for letters.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~\t\n\r\x0b\x0c"
FOLD = str.maketrans(LOOKALIKES | dict.fromkeys(_PUNCTUATION, " "))


def folded(text: str | None) -> str:
    """Lower case, look-alikes as Latin letters, and a space for every punctuation mark."""
    return f" {(text or '').lower().translate(FOLD)} "


class Lexicon(NamedTuple):
    """Weights of word beginnings, and the logistic scale from a text's sums to its score."""

    weights: dict[str, float]
    scale: tuple[float, float, float]


def automaton(weights: dict[str, float]) -> ahocorasick.Automaton:
    """Entries at word starts; exceptions cancel what they cover."""
    found = ahocorasick.Automaton()
    for entry, weight in weights.items():
        found.add_word(f" {entry}", (len(entry), weight))
    for phrase in EXCEPTIONS:
        found.add_word(f" {phrase} ", (len(phrase) + 1, 0.0))
    found.make_automaton()
    return found


def sums(text: str | None, known: ahocorasick.Automaton) -> tuple[float, float]:
    """The weight of a text's marked words, as it is and by the text's length, both on a log scale."""
    line, words, spared = folded(text), {}, set()
    for end, (size, weight) in known.iter(line):
        start = end - size + 1
        if weight:
            words[start] = max(weight, words.get(start, 0.0))
        else:
            spared.update(range(start, end))
    total = sum(w for start, w in words.items() if start not in spared)
    return np.log1p(total), np.log1p(100 * total / (line.count(" ") or 1))


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 30) -> tuple[float, ...]:
    """Logistic regression with a small penalty, by Newton's method."""
    x, w = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return tuple(map(float, w))


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic") -> Lexicon:
    """Learn which word beginnings mark documents with label 1, and how much they weigh.

    An entry stands in surprisingly many toxic documents and mostly in them.
    Without labels of both kinds the lexicon is empty and every score is 0.5.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for batch in batches:
            for text, mark in batch.itertuples(index=False):
                seen.update({(w[:k], mark) for w in set(folded(text).split()) for k in range(SHORTEST, min(LONGEST, len(w)) + 1)})
                seen["", mark] += 1
        yield pd.DataFrame([(w, n * mark, n) for (w, mark), n in seen.items()], columns=["entry", "marked", "n"])

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = automaton(weights)
        for batch in batches:
            yield pd.DataFrame([(*sums(t, known), y) for t, y in batch.itertuples(index=False)], columns=["a", "b", "y"])

    sample = fitting_sample(documents, labels, label, FIT_DOCUMENTS)
    counts = (sample.mapInPandas(counted, "entry string, marked long, n long")
              .groupBy("entry").agg(F.sum("marked").alias("marked"), F.sum("n").alias("n")))
    every = counts.where("entry = ''").first()
    if not every or not 0 < every.marked < every.n:
        return Lexicon({}, (0.0, 0.0, 0.0))
    rate = every.marked / every.n
    surprise = (F.col("marked") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    odds = F.log((F.col("marked") + 0.5) / (F.col("n") - F.col("marked") + 0.5)) - float(np.log(rate / (1 - rate)))
    weights = {r.entry: r.weight for r in counts.where("entry <> '' and marked > 0.8 * n").where(surprise >= SURPRISE)
               .select("entry", odds.alias("weight"), surprise.alias("s")).orderBy(F.desc("s"), "entry").limit(ENTRIES).collect()}
    rows = np.array(sample.mapInPandas(summed, "a double, b double, y double").collect())
    return Lexicon(weights, _logistic(rows[:, :2], rows[:, 2]))


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` of every row: how likely its text is toxic, from 0 to 1.

    Whole texts are scored; null and empty ones get the score of a text
    without marked words.  Repeated rows are scored each.
    """
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, (bias, a, b) = automaton(lexicon.weights), lexicon.scale
        for batch in batches:
            x = np.array([sums(t, known) for t in batch["text"]]).reshape(-1, 2)
            yield batch[["doc_id"]].assign(score=1 / (1 + np.exp(-(bias + a * x[:, 0] + b * x[:, 1]))))

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(scored, f"doc_id {key}, score double")


def toxic_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's toxicity by a lexicon learned from the labels that aren't held out."""
    return score_toxicity(documents, fit(documents, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
