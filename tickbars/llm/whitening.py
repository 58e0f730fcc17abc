"""Whitened embeddings by subspace iteration; the covariance is only ever multiplied, in Spark passes.

A block of directions is multiplied with the covariance again and again. A Chebyshev polynomial
of the covariance damps the part of the spectrum that nobody asked for, so a few rounds are
enough. Only matrices of (dimensions x directions) reach the driver, whatever the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.tables import written

COMPONENTS = 16
# Directions carried along for each one wanted: the more, the fewer rounds.
CARRIED = 3
# Directions are certain once V*q differs from e*q by no more than this share of the largest e.
TOLERANCE = 1e-12
# Components with a smaller share of the largest variance hold rounding noise only.
LEAST_VARIANCE = 1e-10
# A filter may stretch the strongest direction by this much; more would drown the weaker ones.
MOST_STRETCH, MOST_PASSES, MOST_ROUNDS = 1e10, 20, 100

RESULT = ("vec_id long, component int, n long, deviation long, whitened double, "
          "explained double, identity_error double")


def grid_points(vectors: DataFrame, steps: int = 64, shift: int = 1_000_000) -> DataFrame:
    """``vec_id, x``: each entry ``c`` of ``embedding`` as the whole number ``floor(steps*c)+shift``.

    Whole numbers make sums over any number of rows exact. Vectors that are null or hold null
    or non-finite entries are left out.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda c: F.floor(c.cast("double") * steps) + shift).alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(points: DataFrame, width: int, work: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``work`` applied to blocks of rows, a flat array each, and added up over all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + work(_matrix(batch.column(0), width))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)],
                                             ["place", "value"])

    parts = points.select("x").mapInArrow(run, f"place int, value {kind}")
    sums = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    return sums.sort_values("place")["value"].to_numpy()


class Centre:
    """The mean of ``n`` grid points with the given sums, kept exact as a whole part and a rest."""

    def __init__(self, sums: np.ndarray, n: int):
        self.n = n
        self.whole, self.rest = np.divmod(sums, n)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviations(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``sum((n*x - sums)^2)`` for each row, and whether it fits 64 bits."""
        apart = (x - self.whole) * self.n - self.rest
        # Sums of integers wrap around, so they are right whenever the true sum fits.
        fits = (self.centred(x) * self.n) ** 2 @ np.ones(x.shape[1]) < 2.0**63 * (1 - 1e-9)
        return (apart * apart).sum(axis=1), fits


def leading_directions(times: Callable[[np.ndarray], np.ndarray], width: int,
                       wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance and their unit eigenvectors, as columns.

    ``times(q)`` multiplies the covariance with the columns of ``q``.
    """
    wanted = min(wanted, width)
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((width, min(width, CARRIED * wanted))))[0]
    vq, low = times(q), math.inf
    for _ in range(MOST_ROUNDS):
        product = q.T @ vq
        values, turn = np.linalg.eigh((product + product.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        errors = np.linalg.norm(vq - q * values, axis=0)
        if (errors[:wanted] <= TOLERANCE * values[0]).all():
            return values[:wanted], q[:, :wanted]
        # The rest of the spectrum lies about between these; a wrong guess shows in the next values.
        low = max(0.0, min(low, values[-1] - 2 * errors[-1]))
        middle, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-3 * values[0])
        top = max((values[0] - middle) / half, 1.0 + 1e-9)
        passes = int(math.log(MOST_STRETCH) / math.log(top + math.sqrt(top * top - 1)))
        before, now = q, (vq - middle * q) / half
        for _ in range(min(max(passes, 2), MOST_PASSES) - 1):
            before, now = now, 2 * (times(now) - middle * now) / half - before
        q = np.linalg.qr(now)[0]
        vq = times(q)
    raise RuntimeError(f"the directions are not certain after {MOST_ROUNDS} rounds")


def whiten(points: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each row of ``points`` (``vec_id, x``) along the main components of the distinct points.

    One row per point and component: ``n`` distinct points; ``deviation``, the exact sum over
    dimensions of ``(n*x - sums)^2``; ``whitened``, the place on the component in standard
    deviations; ``explained``, the component's share of the total variance; and
    ``identity_error``, by how much the covariance of the whitened points misses the identity.

    Repeated points weigh once in the fit but all get rows. Points of another length than
    most take no part. Components without variance are left out, so a table that is empty or
    holds one distinct point gives no rows. ``deviation`` is null where it exceeds 64 bits.
    """
    spark = points.sparkSession
    size = F.size("x").alias("size")
    usual = (points.groupBy(size).agg(F.count(F.lit(1)).alias("n")).where("size > 0")
             .orderBy(F.desc("n"), F.desc("size")).first())
    if usual is None:
        return spark.createDataFrame([], RESULT)
    width = usual["size"]
    points = points.where(F.size("x") == width)
    distinct = written(points.select("x").distinct(), "distinct-vectors")
    totals = _summed(distinct, width, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    n, centre = int(totals[-1]), Centre(totals[:-1], int(totals[-1]))

    def times(q: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = centre.centred(x)
            return (c.T @ (c @ q)).ravel()

        return _summed(distinct, width, part, "double").reshape(q.shape) / n

    total = _summed(distinct, width, lambda x: np.array([np.square(centre.centred(x)).sum()]), "double")[0] / n
    values, directions = leading_directions(times, width, components) if total > 0 else (np.zeros(0), None)
    kept = int((values > LEAST_VARIANCE * values.max(initial=0)).sum())
    if not kept:
        return spark.createDataFrame([], RESULT)
    scaled = directions[:, :kept] / np.sqrt(values[:kept])

    def spread(x: np.ndarray) -> np.ndarray:
        z = centre.centred(x) @ scaled
        return (z.T @ z).ravel()

    covariance = _summed(distinct, width, spread, "double").reshape(kept, kept) / n
    identity_error, explained = float(np.abs(covariance - np.eye(kept)).max()), values[:kept] / total

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width)
            deviation, fits = centre.deviations(x)
            rows, each = len(x), np.repeat(np.arange(len(x)), kept)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * kept, n)),
                pa.array(deviation[each], mask=~fits[each]),
                pa.array((centre.centred(x) @ scaled).ravel()),
                pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * kept, identity_error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return points.select("vec_id", "x").mapInArrow(project, RESULT)
