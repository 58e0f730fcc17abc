"""Document quality by supervised subword embeddings.

Every word and every run of three or five bytes has a learned vector, found by hash. A
document is the mean of its vectors; a softmax layer turns it into the chance of each label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.hashing import segment_hashes
from tickbars.llm.labelled import labelled_sample
from tickbars.llm.tables import bound_batches

# Labelled rows that the vectors are trained on, at most about.
SAMPLE_ROWS = 4_000
BUCKET_BITS, WIDTH = 16, 12
NGRAMS = (3, 5)
EPOCHS, RATE = 6, 0.5
_STUTTER = np.uint64(0x94D049BB133111EB)


def subword_buckets(text: str | None) -> np.ndarray:
    """Buckets of the words and byte runs of a text, with repeats. Case and signs count.

    A word equal to the one before adds a bucket that all such words share: stuttering shows
    in any language, whatever the word.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return np.zeros(0, np.int64)
    starts = np.append(0, np.flatnonzero((data[:-1] == 32) | (data[:-1] == 10)) + 1)
    words = segment_hashes(np.append(data, np.uint8(32)), starts)
    found = [words, np.full(int((words[1:] == words[:-1]).sum()), _STUTTER)]
    wide = data.astype(np.uint64)
    for size in NGRAMS:
        if len(data) >= size:
            packed = np.full(len(data) - size + 1, size, np.uint64)
            for i in range(size):
                packed = (packed << np.uint64(8)) | wide[i:len(data) - size + 1 + i]
            found.append(packed * np.uint64(0x9E3779B97F4A7C15))
    return (np.concatenate(found) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass
class QualityModel:
    """Each bucket's vector times the softmax weights, and the intercept.

    The mean of products equals the product with the mean, so one number per bucket
    gives the same chance as the vectors.
    """

    pull: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """The chance of label 1."""
        buckets = subword_buckets(text)
        z = self.intercept + (float(self.pull[buckets].mean()) if len(buckets) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit_subwords(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 5) -> QualityModel:
    """Train vectors and softmax by stochastic gradient descent on bucket shares of documents."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (1 << BUCKET_BITS, WIDTH)).astype(np.float32)
    out, bias = np.zeros((2, WIDTH), np.float32), np.zeros(2, np.float32)
    steps = EPOCHS * len(rows)
    for step, i in enumerate(np.concatenate([rng.permutation(len(rows)) for _ in range(EPOCHS)])):
        buckets, share = rows[i]
        rate = RATE * (1 - step / steps)
        mean = share @ vectors[buckets]
        logits = out @ mean + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[int(labels[i])] -= 1
        pull = error @ out
        out -= rate * np.outer(error, mean)
        bias -= rate * error
        # A bucket's share of a long text is tiny; its square root keeps vectors learning.
        vectors[buckets] -= rate * np.sqrt(share)[:, None] * pull
    return QualityModel(vectors @ (out[1] - out[0]), float(bias[1] - bias[0]))


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on about ``sample_rows`` rows of ``labels`` (``doc_id, quality``), over whole texts.

    The driver receives each text's distinct buckets, whose number is bounded, not the text.
    Rows with a null label are ignored. Without rows, every score is one half.
    """
    bound_batches(docs.sparkSession)

    def share(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(subword_buckets(t), return_counts=True) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "quality": batch["quality"],
                "buckets": [b.astype(np.uint16).tobytes() for b, _ in found],
                "shares": [(n / max(1, n.sum())).astype(np.float32).tobytes() for _, n in found]})

    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    rows = (labelled_sample(docs, known, sample_rows)
            .mapInPandas(share, "doc_id long, quality int, buckets binary, shares binary").toPandas().sort_values("doc_id"))
    bags = [(np.frombuffer(b, np.uint16).astype(np.int64), np.frombuffer(s, np.float32))
            for b, s in zip(rows["buckets"], rows["shares"])]
    return fit_subwords(bags, rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: the chance of quality label 1, from the text alone.

    Null and empty texts get the score of the intercept. Other columns are left out; an empty
    table gives no rows.
    """
    bound_batches(docs.sparkSession)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [model.score(t) for t in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(score, "doc_id long, score double")
