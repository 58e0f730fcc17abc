"""Corpus jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.chunk_dedup import drop_repeated_passages
from tickbars.llm.line_dedup import drop_repeated_lines
from tickbars.llm.mixing import mix_sources
from tickbars.llm.near_dedup import near_duplicate_classes
from tickbars.llm.neighbours import nearest_vectors
from tickbars.llm.pieces import encode_pieces, load_pieces
from tickbars.llm.pii import personal_data_report
from tickbars.llm.quality import score_quality, train_quality_model
from tickbars.llm.search import search_documents
from tickbars.llm.tables import corpus_table
from tickbars.llm.token_files import load_tokenizer, read_token_files, write_token_files
from tickbars.llm.toxicity import score_toxicity, train_toxicity_chain
from tickbars.llm.whitening import grid_points, whiten
from tickbars.session import new_job_dir

# Chance of the label from which a document counts as toxic, and as of good quality.
TOXIC_FROM, GOOD_FROM = 0.2, 0.3
# One document in so many is a search query, and one vector in so many.
QUERY_EVERY, VECTOR_QUERY_EVERY = 50, 20


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts, places and scores of the personal data in every document."""
    return personal_data_report(corpus_table(spark, root, "documents"))


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and where those stay."""
    return drop_repeated_passages(corpus_table(spark, root, "documents"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicate_classes(corpus_table(spark, root, "documents"))


def repeated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one holds."""
    return drop_repeated_lines(corpus_table(spark, root, "documents"))


def mark_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, junk_score, toxic_score, toxic`` for every document, learned from ``labels``.

    Junk comes first in the chain: insults in broken text weigh differently.
    """
    marks = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    scores = score_toxicity(docs, train_toxicity_chain(docs, marks, ["junk", "toxic"]))
    return scores.select("doc_id", F.col("junk").alias("junk_score"), F.col("toxic").alias("toxic_score"),
                         (F.col("toxic") >= TOXIC_FROM).alias("toxic"))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity scores of every document."""
    return mark_toxic(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document; a fifth of the ids is held out from training."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_quality_model(docs, corpus_table(spark, root, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def piece_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    return encode_pieces(corpus_table(spark, root, "documents"), load_pieces())


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The nearest vectors of every vector whose id is a multiple of 20."""
    vectors = corpus_table(spark, root, "embeddings")
    return nearest_vectors(vectors.where(F.col("vec_id") % VECTOR_QUERY_EVERY == 0), vectors)


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The best BM25 matches of every document whose id is a multiple of 50, over all documents."""
    docs = corpus_table(spark, root, "documents")
    return search_documents(docs.where(F.col("doc_id") % QUERY_EVERY == 0), docs)


def mixed_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """The documents repeated so that small sources count for more, in random order."""
    return mix_sources(corpus_table(spark, root, "documents"))


def whitened_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the main components of all of them, scaled to equal variance."""
    return whiten(grid_points(corpus_table(spark, root, "embeddings")))


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document as the token files hold it: its place, its number of tokens and their checksum."""
    folder = new_job_dir(spark, "tokens")
    write_token_files(corpus_table(spark, root, "documents"), load_tokenizer(), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
