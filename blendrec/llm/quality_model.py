"""A text quality classifier: support vectors over naive Bayes features.

Indicators of byte n-grams are scaled by how much likelier they are in good
than in bad training texts, and a linear hinge-loss model is fitted to them
by dual coordinate descent.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blendrec.llm.ngrams import BUCKETS, distinct, hashed_ngrams
from blendrec.llm.texts import field, map_texts, where_text

#: Labelled documents the model is fitted to; the rest of a larger set is left out by a hash of their ids.
MAX_TRAINING_ROWS = 8000
#: One more indicator for each power of two of words that repeat the word before.
_REPEAT_LEVELS = 24
FEATURES = BUCKETS + _REPEAT_LEVELS


@dataclass
class QualityModel:
    """A weight for each indicator (ratio included), the ratios that set a text's scale, and a bias."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """Likelihood-like scores from 0 to 1; 0.5 is the decision boundary."""
        margins = [self.weights[i] @ self.ratios[i] / scale(self.ratios[i]) + self.bias for i in indicators(texts)]
        return 1 / (1 + np.exp(-2 * np.array(margins)))


def scale(values: np.ndarray) -> float:
    return float(np.sqrt(values @ values)) or 1.0


def indicators(texts: list[bytes | None]) -> list[np.ndarray]:
    """Which features each text has."""
    seen, out = np.zeros(BUCKETS, bool), []
    for text, buckets in zip(texts, hashed_ngrams(texts), strict=True):
        words = (text or b"").split()
        repeats = sum(map(eq, words, words[1:]))
        levels = BUCKETS + np.arange(min(repeats.bit_length(), _REPEAT_LEVELS))
        out.append(np.concatenate([distinct(buckets, seen), levels]))
    return out


def fit_rows(features: list[np.ndarray], good: np.ndarray, cost: float = 1.0, epochs: int = 12) -> QualityModel:
    """Fit to the indicators of texts with labels (true: good). Without both labels, every text scores alike."""
    if good.all() or not good.any():
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), 0.0 if not len(good) else 2.0 * good[0] - 1)
    counts = np.ones((2, FEATURES))
    for own, label in zip(features, good):
        counts[int(label), own] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    ratios = np.log(shares[1] / shares[0])
    scales = [scale(ratios[own]) for own in features]
    sign, alpha = 2.0 * good - 1, np.zeros(len(good))
    weights, bias, order = np.zeros(FEATURES), 0.0, np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(good)):
            own, x = features[i], ratios[features[i]] / scales[i]
            gradient = sign[i] * (weights[own] @ x + bias) - 1
            new = min(max(alpha[i] - gradient / 2, 0.0), cost)  # each row and its bias term have length 1
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weights[own] += step * x
                bias += step
                alpha[i] = new
    return QualityModel(weights, ratios, float(bias))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit to the labelled documents (labels: doc_id, quality), about ``max_rows`` of them at most.

    Rows with a null id or label are not used; an id that is labelled twice
    counts with its higher label.
    """
    given = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    total = given.count()
    share = min(1.0, max_rows / max(total, 1))
    chosen = given.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))

    def start():
        return lambda texts: [[own.astype("<u4").tobytes() for own in indicators(texts)]]

    def train(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "quality": [], "features": []}), *groups]).sort_values(["doc_id", "features"])
        model = fit_rows([np.frombuffer(f, "<u4") for f in rows["features"]], rows["quality"].to_numpy(dtype=float) > 0)
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "ratios": [model.ratios.tobytes()], "bias": [model.bias]})

    # The chosen ids are max_rows at most, give or take the hash's spread. Their texts are read in
    # parallel; the fitting task gets only the numbers of each text's indicators.
    rows = map_texts(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), ["doc_id", "quality"], [field("features", "binary")], start)
    fitted = rows.repartition(1).mapInPandas(train, "weights binary, ratios binary, bias double").first()
    if fitted is None:
        return fit_rows([], np.zeros(0, bool))
    return QualityModel(np.frombuffer(fitted.weights), np.frombuffer(fitted.ratios), fitted.bias)


def score(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` and ``predicted`` (1: good) to every document, from its text alone.

    Null and empty texts get the score of a text without any n-gram. The
    results replace columns of the same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        def work(texts: list) -> tuple:
            scores = shared.value.scores(texts)
            return scores.tolist(), (scores >= 0.5).astype(int).tolist()

        return work

    return map_texts(docs, keep or docs.columns, [field("score", "double"), field("predicted", "int")], start)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for testing: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def remove_poor(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents, unchanged, whose text the model takes for good.

    Null texts are judged as empty ones, and repeated rows are each judged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return where_text(docs, lambda: lambda texts: shared.value.scores(texts) >= 0.5)
