"""Bounded samples of labelled documents, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``docs`` joined with at most about ``rows`` of their labels, chosen by a hash of ``doc_id``.

    The labels are broadcast: their number is bounded by ``rows``. Labels of unknown
    documents are ignored, so fewer rows may remain.
    """
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
