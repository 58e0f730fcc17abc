"""Toxicity by a chain of linear classifiers.

Each category has a logistic model over the words and word beginnings of a text. Later models
also see the probabilities of the earlier categories. For training, those come from models
fitted without the row's fold, so later models learn how far the earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.hashing import mix, normal_words, places_in, segment_hashes, word_hashes, word_starts
from tickbars.llm.labelled import labelled_sample
from tickbars.llm.tables import bound_batches, written

# Labelled rows that the models are fitted on, at most about.
SAMPLE_ROWS = 12_000
# Features per category, and rows that a feature needs.
FEATURES, MIN_ROWS = 400, 5
FOLDS = 5
# Word beginnings of so many bytes are features, besides whole words.
BEGINNINGS = (4, 5, 6, 7, 8)


def text_features(text: str | None) -> np.ndarray:
    """Distinct hashes of the words and word beginnings of a text, sorted."""
    words = normal_words(text)
    data, starts = word_starts(words)
    if not len(data):
        return np.zeros(0, np.int64)
    place = places_in(starts, len(data))
    ends = np.append(starts[1:] - 1, len(data))
    found = [word_hashes(words)]
    for size in BEGINNINGS:
        long = ends - starts > size
        part = data[(place < size) & np.repeat(long, np.diff(np.append(starts, len(data))))]
        found.append(mix(segment_hashes(part, np.arange(0, len(part), size)) + np.uint64(size)))
    return np.unique(np.concatenate(found)).view(np.int64)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights, the last one the intercept, by accelerated gradient descent."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    # The curvature is at most a quarter of the largest eigenvalue, found by power iteration.
    v = np.ones(x.shape[1], np.float32)
    for _ in range(12):
        v = x.T @ (x @ v)
        norm = np.linalg.norm(v)
        v /= norm
    rate = 1 / (norm / 4 / len(x) * 1.1 + ridge)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        gradient = x.T @ (_sigmoid(x @ ahead) - y) / len(x) + ridge * ahead
        new = ahead - rate * gradient
        ahead, w = new + step / (step + 3) * (new - w), new
    return w


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class ToxicityChain:
    """Fitted models in chain order, over one sorted list of features."""

    categories: list[str]
    features: np.ndarray
    weights: list[np.ndarray]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """One column per category for rows of feature flags."""
        for w in self.weights:
            x = np.hstack([x, _sigmoid(x @ w[:-1] + w[-1])[:, None].astype(np.float32)])
        return x[:, len(self.features):]

    def flags(self, texts: Sequence[str | None]) -> np.ndarray:
        """Which of the chain's features each text holds."""
        return np.array([np.isin(self.features, text_features(t), assume_unique=True) for t in texts],
                        np.float32).reshape(len(texts), len(self.features))


def fit_chain(x: np.ndarray, y: np.ndarray, categories: list[str], features: np.ndarray) -> ToxicityChain:
    """Fit a chain on feature flags ``x`` and 0/1 labels ``y``, one column per category."""
    fold = np.arange(len(x)) % FOLDS
    weights = []
    for k in range(len(categories)):
        weights.append(fit_logistic(x, y[:, k]))
        if k + 1 < len(categories):
            unseen = np.zeros(len(x), np.float32)
            for f in range(FOLDS):
                w = fit_logistic(x[fold != f], y[fold != f, k])
                unseen[fold == f] = _sigmoid(x[fold == f] @ w[:-1] + w[-1])
            x = np.hstack([x, unseen[:, None]])
    return ToxicityChain(categories, features, weights)


def train_toxicity_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str],
                         sample_rows: int = SAMPLE_ROWS) -> ToxicityChain:
    """Fit a chain for the 0/1 columns ``categories`` of ``labels``, in that order.

    Fitted on a sample of about ``sample_rows`` labelled documents. Spark counts the features;
    the driver receives the flags of the chosen features only. Null labels count as 0.
    Without labelled documents nothing speaks for a category, and every probability is almost 0.
    """
    bound_batches(docs.sparkSession)
    categories = list(categories)
    marks = [F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in categories]
    sample = written(labelled_sample(docs, labels.select("doc_id", *marks), sample_rows), "labelled")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [text_features(t) for t in batch["text"]]
            names, row = np.unique(np.concatenate([np.zeros(0, np.int64), *held]), return_inverse=True)
            sums = {c: np.bincount(row, np.repeat(batch[c].to_numpy(), [len(h) for h in held]), len(names))
                    for c in categories}
            yield pd.DataFrame({"feature": names, "n": np.bincount(row, minlength=len(names)), **sums})

    schema = "feature long, n long, " + ", ".join(f"`{c}` double" for c in categories)
    counts = written(sample.mapInPandas(count, schema).groupBy("feature").agg(
        F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in categories)).where(F.col("n") >= MIN_ROWS), "features")
    rows = max(1, sample.count())
    totals = sample.agg(*(F.sum(c).alias(c) for c in categories)).first()
    chosen: set[int] = set()
    for c in categories:
        share = (totals[c] or 0) / rows
        spread = F.sqrt(F.col("n") * share * (1 - share)) + 1e-9
        best = counts.orderBy(F.abs(F.col(c) - F.col("n") * share) / spread, "feature", ascending=[False, True])
        chosen.update(r["feature"] for r in best.select("feature").limit(FEATURES).collect())
    chain = ToxicityChain(categories, np.array(sorted(chosen), np.int64), [])

    def flag(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = np.packbits(chain.flags(list(batch["text"])) > 0, axis=1)
            yield batch[["doc_id", *categories]].assign(flags=[p.tobytes() for p in packed])

    schema = "doc_id long, " + ", ".join(f"`{c}` int" for c in categories) + ", flags binary"
    seen = sample.mapInPandas(flag, schema).toPandas().sort_values("doc_id")
    if not len(seen):
        never = [np.append(np.zeros(len(chain.features) + k, np.float32), np.float32(-30)) for k in range(len(categories))]
        return ToxicityChain(categories, chain.features, never)
    bits = np.frombuffer(b"".join(seen["flags"]), np.uint8).reshape(len(seen), -1)
    x = np.unpackbits(bits, axis=1, count=len(chain.features)).astype(np.float32)
    return fit_chain(x, seen[categories].to_numpy(np.float32), categories, chain.features)


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """``doc_id`` and one probability column per category, for every row of ``docs``.

    Null and empty texts have no features and get the probability of such texts. Other
    columns are left out; an empty table gives no rows.
    """
    bound_batches(docs.sparkSession)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = chain.probabilities(chain.flags(list(batch["text"]))).astype(float)
            yield pd.DataFrame({"doc_id": batch["doc_id"], **dict(zip(chain.categories, found.T))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        score, "doc_id long, " + ", ".join(f"`{c}` double" for c in chain.categories))
