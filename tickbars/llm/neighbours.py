"""Nearest vectors by inner product, found by a block matrix join on small integers.

Vectors are rounded to signed bytes. The product of a block of queries with a block of
candidates then gives every inner product within a known error, and only pairs that can still
be among the nearest are computed again from the original vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEAREST = 20
# Queries and candidates that one task multiplies, and candidates per tile of the product.
QUERY_BLOCK, CANDIDATE_BLOCK, TILE = 1024, 8192, 2048
# Sums of so many products of two signed bytes are exact in single precision.
EXACT_WIDTH = 1024


def _usable(vector: Column) -> Column:
    """Vectors of finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


class ByteVectors:
    """Rows rounded to signed bytes, with the lengths of the rounded rows and of what is lost."""

    def __init__(self, rows: np.ndarray):
        self.scale = np.abs(rows).max(axis=1) / 127
        self.bytes = np.rint(rows / self.scale[:, None]).astype(np.int8)
        rounded = self.bytes * self.scale[:, None]
        self.length = np.linalg.norm(rounded, axis=1)
        self.lost = np.linalg.norm(rows - rounded, axis=1)


def product_bounds(a: ByteVectors, b: ByteVectors) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest possible inner products of every row of ``a`` with every row of ``b``."""
    total = np.zeros((len(a.bytes), len(b.bytes)))
    for at in range(0, a.bytes.shape[1], EXACT_WIDTH):
        part = slice(at, at + EXACT_WIDTH)
        total += a.bytes[:, part].astype(np.float32) @ b.bytes[:, part].astype(np.float32).T
    total *= a.scale[:, None] * b.scale
    # By Cauchy and Schwarz; the factor covers the rounding of doubles.
    error = (np.outer(a.length, b.lost) + np.outer(a.lost, b.length + b.lost)) * (1 + 1e-9)
    error += 1e-12 * np.outer(a.length, b.length)
    return total - error, total + error


def _distinct(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order and their vectors; of rows that repeat an id the one with the smallest hash."""
    rows = rows.sort_values(["vec_id", "print"]).drop_duplicates("vec_id")
    return rows["vec_id"].to_numpy(), np.array(rows["vector"].tolist(), np.float64)


def _nearest_in_block(k: int):
    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(candidates):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        (query_ids, query), (ids, vectors) = _distinct(queries), _distinct(candidates)
        rounded = ByteVectors(query)
        # The k nearest so far of every query, nearest first; ids increase from tile to tile.
        best = np.full((len(query), k), -np.inf)
        best_id = np.full((len(query), k), -1)
        for at in range(0, len(ids), TILE):
            tile, tile_ids = vectors[at:at + TILE], ids[at:at + TILE]
            least, most = product_bounds(rounded, ByteVectors(tile))
            own = query_ids[:, None] == tile_ids
            least[own], most[own] = -np.inf, -np.inf
            floor = best[:, -1]
            if len(tile) >= k:
                floor = np.maximum(floor, np.partition(least, -k, axis=1)[:, -k])
            row, column = np.nonzero((most >= floor[:, None]) & ~own)
            score = np.concatenate([np.zeros(0), *(
                np.einsum("ij,ij->i", query[row[i:i + 65536]], tile[column[i:i + 65536]])
                for i in range(0, len(row), 65536))])
            row = np.concatenate([np.repeat(np.arange(len(query)), k), row])
            score = np.concatenate([best.ravel(), score])
            found = np.concatenate([best_id.ravel(), tile_ids[column]])
            order = np.lexsort((found, -score, row))
            place = np.arange(len(order)) - np.searchsorted(row[order], np.arange(len(query)))[row[order]]
            order = order[place < k]
            best, best_id = score[order].reshape(-1, k), found[order].reshape(-1, k)
        held = best > -np.inf
        return pd.DataFrame({"query_id": np.repeat(query_ids, held.sum(axis=1)), "vec_id": best_id[held],
                             "score": best[held]})

    return run


def _merged(k: int):
    """The k best rows of each query, kept in a heap. Rows arrive sorted by query."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query, heap, out = None, [], []

        def close() -> None:
            out.extend((query, rank, -minus_id, score)
                       for rank, (score, minus_id) in enumerate(sorted(heap, reverse=True), 1))

        for batch in batches:
            for q, found, score in zip(*(batch[c].tolist() for c in ("query_id", "vec_id", "score"))):
                if q != query:
                    close()
                    query, heap = q, []
                if len(heap) < k:
                    heapq.heappush(heap, (score, -found))
                else:
                    heapq.heappushpop(heap, (score, -found))
            yield pd.DataFrame(out, columns=["query_id", "rank", "vec_id", "score"])
            out.clear()
        close()
        yield pd.DataFrame(out, columns=["query_id", "rank", "vec_id", "score"])

    return run


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` nearest to each query.

    Both tables have ``vec_id, embedding``. The score is the inner product in double precision;
    ties go to the smaller ``vec_id``, and a query never finds its own id. The result is exact.
    Queries with fewer than ``k`` candidates get all of them.

    Vectors that are null, zero, or hold null or infinite components or NaN take no part. Only
    vectors of equal width are compared. Rows that repeat an id count once. Other columns are
    ignored; an empty table gives no rows.
    """

    def side(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return df.where(_usable(vector)).select(
            F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), F.size(vector).alias("width"),
            F.xxhash64(vector).alias("print"))

    queries, vectors = side(queries), side(vectors)
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    blocks = max(1, -(-vectors.count() // CANDIDATE_BLOCK))

    def placed(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")).withColumn(other, every)

    key = ["width", "query_block", "block"]
    near = (placed(queries, "query_block", query_blocks, "block", blocks).groupBy(*key)
            .cogroup(placed(vectors, "block", blocks, "query_block", query_blocks).groupBy(*key))
            .applyInPandas(_nearest_in_block(k), "query_id long, vec_id long, score double"))
    return (near.repartition("query_id").sortWithinPartitions("query_id")
            .mapInPandas(_merged(k), "query_id long, rank int, vec_id long, score double"))
