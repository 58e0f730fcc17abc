"""From raw documents to training data: filter, clean, deduplicate, mix and encode.

``run(spark, root)`` applies all stages to ``<root>/documents.parquet``. Each stage works on the
Parquet table that the one before it wrote below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.line_dedup import drop_repeated_lines
from tickbars.llm.mixing import mix_sources
from tickbars.llm.near_dedup import drop_near_duplicates
from tickbars.llm.pieces import encode_pieces, load_pieces
from tickbars.llm.queries import mark_toxic
from tickbars.llm.tables import corpus_table, written


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity chain accepts."""
    toxic = mark_toxic(docs, corpus_table(spark, root, "labels")).where("toxic").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without runs of lines that an earlier one holds.

    A document of which only blanks are left is a copy, and goes whole.
    """
    cut = drop_repeated_lines(docs).where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated until sources have their target shares."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids, ready for training."""
    return encode_pieces(docs, load_pieces())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("source mixing", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training data made from ``<root>/documents.parquet``."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
