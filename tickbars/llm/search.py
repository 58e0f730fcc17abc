"""Exact BM25 search with an inverted index.

The corpus is indexed in shards. Word counts over all shards give every word its global
weight, so scores of different shards compare and the best of all shards are the best overall.

Within a shard, rare words of a query are looked up in their postings. Frequent words have a
column for every document, so one matrix product bounds what they add for many queries at once.
Only documents whose bound reaches the results so far get an exact score.

Every query meets every document, so time grows with the product of both numbers. Memory does
not: shards, blocks of queries and the columns of frequent words are bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.hashing import normal_words, word_hashes
from tickbars.llm.tables import bound_batches, written

RESULTS = 10
# Saturation of repeated words, and how far a document's length counts.
K1, B = 1.2, 0.75
# A word in more than this share of a shard's documents is frequent there.
FREQUENT = 1 / 16
# Frequent words with a column, the others are looked up; documents of a shard at most.
COLUMNS, SHARD = 1024, 4096
# Queries that one task scores together; query words sent out at once.
QUERIES, QUERY_WORDS = 256, 1_000_000
# Relative error of sums in single precision at most, and absolute error of rounded scores.
SLACK, ROUNDING = 1e-4, 1e-9


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Shards of documents: sorted words, where their postings start, and the postings."""
    for batch in (rows.iloc[i:i + SHARD] for rows in batches for i in range(0, len(rows), SHARD)):
        bags = [np.unique(word_hashes(normal_words(t)), return_counts=True) for t in batch["text"]]
        word = np.concatenate([w for w, _ in bags])
        # Lists are ordered by document within each word.
        order = np.argsort(word, kind="stable")
        words, starts = np.unique(word[order], return_index=True)
        doc = np.repeat(np.arange(len(bags), dtype=np.int32), [len(w) for w, _ in bags])[order]
        count = np.concatenate([n for _, n in bags])[order].astype(np.int32)
        length = np.array([n.sum() for _, n in bags], np.int64)
        yield pd.DataFrame({
            "ids": [batch["doc_id"].to_numpy(np.int64).tobytes()], "lengths": [length.tobytes()],
            "words": [words.tobytes()], "starts": [np.append(starts, len(doc)).astype(np.int64).tobytes()],
            "docs": [doc.tobytes()], "counts": [count.tobytes()], "n": [len(bags)], "total": [int(length.sum())]})


def _frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for words, starts in zip(batch["words"], batch["starts"]):
            yield pd.DataFrame({"word": np.frombuffer(words, np.int64), "n": np.diff(np.frombuffer(starts, np.int64))})


def _query_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [np.unique(word_hashes(normal_words(t))).view(np.int64) for t in batch["text"]]
        yield pd.DataFrame({"query_id": np.repeat(batch["doc_id"].to_numpy(), [len(f) for f in found]),
                            "word": np.concatenate(found)})


class QueryBlock:
    """Queries as rows of word numbers, over one sorted list of their words and weights."""

    def __init__(self, rows: pa.Table):
        query, word, weight = (rows[name].to_numpy() for name in ("query_id", "word", "weight"))
        self.words, first, number = np.unique(word.view(np.uint64), return_index=True, return_inverse=True)
        self.weight = weight[first]
        order = np.argsort(query, kind="stable")
        self.word = number[order].astype(np.int32)
        self.ids, starts = np.unique(query[order], return_index=True)
        self.starts = np.append(starts, len(order))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class BestMatches:
    """The ``k`` best documents so far of every query of a block, over all shards added."""

    def __init__(self, queries: QueryBlock, mean_length: float, k: int):
        self.queries, self.mean_length, self.k = queries, mean_length, k
        self.score, self.doc = np.zeros((len(queries.ids), k)), np.full((len(queries.ids), k), -1)

    def add(self, shard) -> None:
        """Compare every query with every document of ``shard``."""
        queries = self.queries
        ids, lengths, starts = (np.frombuffer(x, np.int64) for x in (shard.ids, shard.lengths, shard.starts))
        words = np.frombuffer(shard.words, np.uint64)
        doc, count = np.frombuffer(shard.docs, np.int32), np.frombuffer(shard.counts, np.int32)
        if not len(words):
            return
        at = np.minimum(np.searchsorted(words, queries.words), len(words) - 1)
        held = words[at] == queries.words
        weight = np.zeros(len(words))
        weight[at[held]] = queries.weight[held]
        # What each posting adds to the score of its document.
        part = np.repeat(weight, np.diff(starts)) * count * (K1 + 1)
        part /= count + (K1 * (1 - B + B * lengths / self.mean_length))[doc]
        first, size = starts[at], np.where(held, starts[at + 1] - starts[at], 0)
        often = np.flatnonzero(size > FREQUENT * len(ids))
        often = often[np.argsort(-size[often], kind="stable")[:COLUMNS]]
        column = np.full(len(size), -1)
        column[often] = np.arange(len(often))
        common = np.zeros((len(often), len(ids)))
        listed = _ranges(first[often], size[often])
        common[np.repeat(np.arange(len(often)), size[often]), doc[listed]] = part[listed]
        rough = common.astype(np.float32)
        size[often] = 0
        for start in range(0, len(queries.ids), QUERIES):
            stop = min(start + QUERIES, len(queries.ids))
            row = np.repeat(np.arange(stop - start), np.diff(queries.starts[start:stop + 1]))
            columns = column[queries.word[queries.starts[start]:queries.starts[stop]]]
            has = np.zeros((stop - start, len(often)), np.float32)
            has[row[columns >= 0], columns[columns >= 0]] = 1
            # Single precision is off by less than the slack, so this is never too low.
            most = has @ rough * np.float32(1 + SLACK)
            for i, query in enumerate(range(start, stop)):
                word = queries.word[queries.starts[query]:queries.starts[query + 1]]
                listed = _ranges(first[word], size[word])
                rare = np.bincount(doc.take(listed), part.take(listed), len(ids))
                self._keep(query, ids, rare, rare + most[i], common, np.flatnonzero(has[i]))

    def _keep(self, query: int, ids: np.ndarray, rare: np.ndarray, most: np.ndarray,
              common: np.ndarray, columns: np.ndarray) -> None:
        """Work out the exact scores of the documents that may be among the best, and keep those that are."""
        near = np.flatnonzero(most > max(0.0, self.score[query, -1] - ROUNDING))
        if len(near) > 4 * self.k:
            # As many documents as are wanted score at least this much.
            least = np.partition(most[near], -self.k)[-self.k] * (1 - 3 * SLACK) - ROUNDING
            near = near[most[near] >= least]
        if len(near):
            exact = np.round(rare[near] + common[columns[:, None], near].sum(axis=0), 9)
            score, doc = np.append(self.score[query], exact), np.append(self.doc[query], ids[near])
            # Equal scores go to the smaller id.
            order = np.lexsort((doc, -score))[:self.k]
            self.score[query], self.doc[query] = score[order], doc[order]

    def rows(self) -> pd.DataFrame:
        """``query_id, doc_id, score`` of the documents kept."""
        held = self.score > 0
        return pd.DataFrame({"query_id": np.repeat(self.queries.ids, held.sum(axis=1)),
                             "doc_id": self.doc[held], "score": self.score[held]})


def search_documents(queries: DataFrame, docs: DataFrame, k: int = RESULTS) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``k`` documents with the highest BM25 scores per query.

    Both tables have ``doc_id, text``; a query is a whole text, each different word counts
    once. Scores are rounded to 9 decimals and ties go to the smaller ``doc_id``. A query
    that is itself in ``docs`` is found like any other document.

    Documents without a word of the query are not listed, so null and empty texts neither find
    nor are found. Ids must not repeat. Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    index = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        _index, "ids binary, lengths binary, words binary, starts binary, docs binary, counts binary, n long, total long"),
        "index")
    sums = index.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).first()
    n, mean_length = sums["n"] or 0, (sums["total"] or 0) / max(1, sums["n"] or 0) or 1.0
    frequencies = index.select("words", "starts").mapInPandas(_frequencies, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n"))
    weight = F.log(1 + (F.lit(float(n)) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    wanted = written(
        queries.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInPandas(_query_words, "query_id long, word long")
        .join(frequencies, "word").select("query_id", "word", weight.alias("weight")), "query-words")
    # Queries go out in blocks of bounded size; each block visits every shard once.
    blocks = max(1, -(-wanted.count() // QUERY_WORDS))
    found = None
    for block in range(blocks):
        own = wanted.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(QueryBlock(own.toArrow()))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            best = BestMatches(shared.value, mean_length, k)
            for batch in batches:
                for shard in batch.itertuples():
                    best.add(shard)
            yield best.rows()

        part = written(index.mapInPandas(search, "query_id long, doc_id long, score double"), "results")
        shared.destroy()
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))
