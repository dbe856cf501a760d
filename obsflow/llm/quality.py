"""A text quality classifier: a support vector machine on naive Bayes features.

Each text is the set of its character trigrams (bytes, hashed).  Every trigram
weighs as much as its log-count ratio between good and bad texts, and a linear
hinge-loss model is fitted on these features by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.text import map_texts

#: Number of hashed features; the last one is always present.
FEATURES = 1 << 18
#: How many of them describe a text's length and variety.
SHAPES = 1024


def trigrams(text: str) -> np.ndarray:
    """Distinct hashed byte trigrams of a whole text.

    Four more features tell its length class, how varied its trigrams are for
    that length, how many word pairs repeat one word, and that it is a text.
    """
    data = np.frombuffer(b"  " + text.encode() + b"  ", np.uint8).astype(np.uint32)
    code = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    found = pd.unique((code * np.uint32(2654435761) >> np.uint32(14)) % np.uint32(FEATURES - SHAPES))
    size = int(np.log2(len(code)))
    varied = min(15, int(4 * np.log2(len(code) / len(found))))
    words = text.split()
    doubled = sum(map(eq, words, words[1:]))
    steps = min(7, 1 + 8 * doubled // len(words)) if doubled else 0
    return np.append(found, [FEATURES - SHAPES // 4 + steps, FEATURES - SHAPES + size * 16 + varied, FEATURES - SHAPES // 2 + size, FEATURES - 1])


@dataclass
class Model:
    """Weights of hashed features, and the curve from margins to probabilities."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, features: np.ndarray) -> float:
        margin = self.weights[features].sum() / np.sqrt(len(features))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500))))


def descend(rows: list[np.ndarray], y: np.ndarray, ratio: np.ndarray, cost: float, passes: int) -> np.ndarray:
    """Weights of the hinge-loss model with squared norm penalty."""
    w, alpha = np.zeros(FEATURES), np.zeros(len(rows))
    values = [ratio[row] / np.sqrt(len(row)) for row in rows]
    squares = [max(float(v @ v), 1e-12) for v in values]
    random = np.random.default_rng(5)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            gradient = y[i] * float(w[rows[i]] @ values[i]) - 1
            changed = min(max(alpha[i] - gradient / squares[i], 0.0), cost)
            if changed != alpha[i]:
                w[rows[i]] += (changed - alpha[i]) * y[i] * values[i]
                alpha[i] = changed
    return w


def fit_rows(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 15) -> Model:
    """Fit on feature sets and labels 0 and 1.

    A fifth of the rows is first held back to turn margins into probabilities.
    With one label only, every text gets that label's smoothed share.
    """
    y = np.where(labels == 1, 1.0, -1.0)
    good, bad = int((y > 0).sum()), int((y < 0).sum())
    if good < 5 or bad < 5:
        share = (good + 1) / (good + bad + 2)
        return Model(np.zeros(FEATURES), 0.0, float(np.log(share / (1 - share))))

    def ratio(some: np.ndarray) -> np.ndarray:
        counts = [np.ones(FEATURES), np.ones(FEATURES)]
        for i in some:
            counts[int(y[i] > 0)][rows[i]] += 1
        counts = [c / c.sum() for c in counts]
        return np.log(counts[1] / counts[0])

    def weights(some: np.ndarray) -> np.ndarray:
        r = ratio(some)
        r[-1] = 1.0
        return descend([rows[i] for i in some], y[some], r, cost, passes) * r

    at = np.arange(len(rows))
    held = at % 5 == 0
    trial = Model(weights(at[~held]), 1.0, 0.0)
    margin = np.array([trial.weights[rows[i]].sum() / np.sqrt(len(rows[i])) for i in at[held]])
    target = np.where(y[held] > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    line, x = np.array([1.0, 0.0]), np.stack([margin, np.ones(len(margin))], axis=1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slopes = x.T @ (p - target) + 1e-3 * line
        line -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), slopes).clip(-2, 2)
    return Model(weights(at), float(max(line[0], 0.0)), float(line[1]))


def held_out(key: str):
    """True for the rows kept for measuring: a quarter, by checksum of the key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "quality", rows_per_label: int = 1500) -> Model:
    """Fit on labelled documents that are not held out.

    At most ``rows_per_label`` documents of each label are used, those with
    the smallest hash of their key.  A repeated key counts once.
    """
    known = labels.filter(~held_out(key)).select(F.col(key).alias("k"), F.col(label).alias("label"))
    some = None
    for value in (0, 1):
        part = known.filter(F.col("label") == value).orderBy(F.xxhash64("k"), "k").limit(rows_per_label)
        some = part if some is None else some.union(part)
    texts = (docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).join(F.broadcast(some), F.col("doc") == F.col("k"))
             .groupBy("k", "label").agg(F.min("text").alias("text")))
    sets = map_texts(texts, "text", "features array<int>",
                     lambda: lambda texts: [[trigrams(t).astype(np.int32) for t in texts]], keep_text=False)
    found = sets.toArrow().sort_by([("k", "ascending")])
    rows = [x.values.to_numpy() for x in found["features"]]
    order = np.random.default_rng(3).permutation(len(rows))
    used = found["label"].to_numpy()[order]
    model = fit_rows([rows[i] for i in order], used)
    # The sample is balanced; bring the scores back to the labels' own shares.
    shares = {row["label"]: row["count"] for row in known.filter("label in (0, 1)").groupBy("label").count().collect()}
    if model.slope:
        model.offset += float(np.log(shares[1] / shares[0]) - np.log((used == 1).sum() / (used == 0).sum()))
    return model


def with_scores(df: DataFrame, model: Model, text: str = "text", output: str = "score",
                keep_text: bool = True) -> DataFrame:
    """Add the probability that a whole text is good, from its characters alone.

    Null and empty texts are scored as a text without characters.
    """
    context = df.sparkSession.sparkContext.broadcast(
        Model(model.weights.astype(np.float32), model.slope, model.offset))

    def prepare():
        fitted = context.value
        return lambda texts: [[fitted.score(trigrams(t)) for t in texts]]

    return map_texts(df, text, f"`{output}` double", prepare, keep_text)
