"""A quality classifier that reads documents as bags of passages.

Every passage is encoded by measures of its writing.  A gated attention
network, learned from labels of whole documents, weighs the passages and
scores their weighted sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.labels import fitting_sample, held_out

#: Labelled documents that the model is fitted on, at most.
FIT_DOCUMENTS = 4_000
PASSAGE_WORDS = 64
HIDDEN = 12
STEPS, RATE, DECAY = 400, 0.03, 1e-4
THRESHOLD = 0.7
SIGNS = "#*$%&|<>!?={}[]\\/@~^_+"
FEATURES = 10


def passages(text: str | None) -> np.ndarray:
    """One row of measures for every 64 words of the whole text; a text without words is one row of zeros."""
    words, rows = (text or "").split(), []
    for at in range(0, len(words), PASSAGE_WORDS):
        part = words[at:at + PASSAGE_WORDS]
        line, n = "".join(part), len(part)
        size = len(line)
        rows.append((
            sum(map(line.count, SIGNS)) / n, line.count("!") / n, line.count("|") / n,
            sum(map(str.isupper, part)) / n, sum(map(str.__eq__, part, part[1:])) / n, len(set(part)) / n,
            size / n / 10, sum(map(line.count, "0123456789")) / size, (line.count(".") + line.count(",")) / n, np.log(n) / 4))
    return np.array(rows or [(0.0,) * FEATURES])


class Model(NamedTuple):
    """Centre and spread of the measures, and the network's weights."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]


def _attend(x: np.ndarray, starts: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Score bags of encoded passages; ``starts`` has the first row of each bag."""
    bag = np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
    h = np.tanh(x @ w["encode"] + w["offset"])
    t, g = np.tanh(h @ w["content"]), 1 / (1 + np.exp(-h @ w["gate"]))
    e = (t * g) @ w["attend"]
    e = np.exp(e - np.maximum.reduceat(e, starts)[bag])
    a = e / np.add.reduceat(e, starts)[bag]
    z = np.add.reduceat(a[:, None] * h, starts)
    return {"bag": bag, "h": h, "t": t, "g": g, "a": a, "z": z, "p": 1 / (1 + np.exp(-np.clip(z @ w["out"] + w["bias"], -30, 30)))}


def learn(bags: list[np.ndarray], y: np.ndarray, seed: int = 5) -> Model:
    """Fit the network by gradient descent (Adam) on the log loss of the documents."""
    x = np.concatenate(bags)
    centre, spread = x.mean(0), x.std(0) + 1e-3
    x, starts = (x - centre) / spread, np.cumsum([0, *map(len, bags[:-1])])
    rng = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, HIDDEN), "offset": HIDDEN, "content": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
              "attend": HIDDEN, "out": HIDDEN, "bias": 1}
    w = {k: rng.normal(0, 0.3, shape) * (k not in ("offset", "bias")) for k, shape in shapes.items()}
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        s = _attend(x, starts, w)
        error = (s["p"] - y) / len(y)
        dz = error[:, None] * w["out"]
        from_bag = dz[s["bag"]]
        da = (from_bag * s["h"]).sum(1)
        de = s["a"] * (da - np.add.reduceat(s["a"] * da, starts)[s["bag"]])
        dt = de[:, None] * w["attend"] * s["g"] * (1 - s["t"] ** 2)
        dg = de[:, None] * w["attend"] * s["t"] * s["g"] * (1 - s["g"])
        dh = (s["a"][:, None] * from_bag + dt @ w["content"].T + dg @ w["gate"].T) * (1 - s["h"] ** 2)
        slopes = {"encode": x.T @ dh, "offset": dh.sum(0), "content": s["h"].T @ dt, "gate": s["h"].T @ dg,
                  "attend": (s["t"] * s["g"]).T @ de, "out": s["z"].T @ error, "bias": error.sum(keepdims=True)}
        for k, slope in slopes.items():
            slope = slope + DECAY * w[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope ** 2
            w[k] = w[k] - RATE * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return Model(centre, spread, w)


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality") -> Model | None:
    """Learn from labelled documents that aren't held out; None if there are none."""
    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"bag": [passages(t).astype("f4").tobytes() for t in batch["text"]], "label": batch["label"]})

    rows = sorted(fitting_sample(documents, labels, label, FIT_DOCUMENTS).mapInPandas(encoded, "bag binary, label int").collect())
    if not rows:
        return None
    return learn([np.frombuffer(r.bag, "f4").reshape(-1, FEATURES) for r in rows], np.array([r.label for r in rows], float))


def score_quality(documents: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id`` and ``score`` of every row: how likely its text is good, from 0 to 1.

    All passages of a text count.  Null and blank texts are scored as one
    empty passage, repeated rows each; without a model every score is 0.5.
    """
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            score = np.full(len(batch), 0.5)
            if model and len(batch):
                bags = [passages(t) for t in batch["text"]]
                x = (np.concatenate(bags) - model.centre) / model.spread
                score = _attend(x, np.cumsum([0, *map(len, bags[:-1])]), model.weights)["p"]
            yield batch[["doc_id"]].assign(score=score)

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(scored, f"doc_id {key}, score double")


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's quality by a model learned from the labels that aren't held out."""
    return score_quality(documents, fit(documents, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
