"""Mix the sources of a corpus to target weights by Poisson replication, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A source's share of the mix is its number of documents to this power, scaled to sum 1.
TEMPERATURE = 0.5
# Larger means are drawn as sums of equal parts, so that exp(-mean) stays a normal double.
LARGEST_PART = 64.0


def tempered_weights(docs: DataFrame, power: float = TEMPERATURE) -> DataFrame:
    """``source, weight``: target shares that lift small sources and damp large ones."""
    return docs.groupBy("source").agg(F.pow(F.count(F.lit(1)).cast("double"), F.lit(power)).alias("weight"))


def _poisson_steps(mean: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... repeats, until the rest is below 1e-16."""
    last = (mean + 12 * F.sqrt(mean) + 24).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("steps"))
    return F.aggregate(
        F.sequence(F.lit(1), last), start,
        lambda s, k: F.struct((s["p"] * mean / k).alias("p"),
                              F.concat(s["steps"], F.array(F.element_at(s["steps"], -1) + s["p"] * mean / k)).alias("steps")),
        lambda s: s["steps"])


def repetition_rates(docs: DataFrame, weights: DataFrame, total: float | None = None) -> DataFrame:
    """``source, rate``: mean repeats that give each source its share of ``total`` documents.

    ``total`` is the expected size of the mix, the number of input documents by default.
    Weights need not sum to 1. Sources without a positive weight are left out of the mix.
    """
    sizes = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    wanted = weights.where("weight > 0").groupBy("source").agg(F.sum("weight").alias("weight"))
    shared = sizes.join(wanted, sizes["source"].eqNullSafe(wanted["source"])).select(sizes["source"], "n", "weight")
    sums = shared.agg(F.sum("weight").alias("all_weight")).crossJoin(sizes.agg(F.sum("n").alias("all_n")))
    size = F.lit(float(total)) if total is not None else F.col("all_n")
    return shared.crossJoin(sums).select(
        "source", (F.col("weight") / F.col("all_weight") * size / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, total: float | None = None,
                seed: int = 17) -> DataFrame:
    """``docs`` with each row repeated so that sources reach their target shares, in random order.

    A row's number of repeats is Poisson with its source's mean rate: the distribution is
    inverted at a uniform number hashed from ``seed``, ``doc_id`` and ``text``. Equal inputs give
    equal mixes, whatever the partitions. The order is a global sort by a hash of the row and
    its repeat. ``weights`` has ``source, weight`` and is :func:`tempered_weights` by default.

    A null source is a source of its own. Rows that are alike in id and text repeat alike.
    Null texts count as rows. Other columns are kept; an empty table gives no rows.
    """
    columns = [F.col(f"row.`{c}`") for c in docs.columns]
    weights = tempered_weights(docs) if weights is None else weights
    parts = F.ceil(F.col("rate") / LARGEST_PART).cast("int")
    rates = repetition_rates(docs, weights, total).select(
        F.col("source").alias("mix_source"), parts.alias("parts"), _poisson_steps(F.col("rate") / parts).alias("steps"))
    rows = docs.select(F.struct(*docs.columns).alias("row"),
                       F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))

    def repeats(part: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64("draw", part), 11) + 0.5) * 2.0 ** -53
        return F.size(F.filter("steps", lambda step: step < chance))

    drawn = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda n, part: n + repeats(part))
    joined = rows.join(rates, F.col("row.source").eqNullSafe(F.col("mix_source"))).withColumn("n", drawn)
    copies = joined.where("n > 0").select("row", "draw", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    return copies.orderBy(F.xxhash64("draw", "copy", F.lit(seed))).select(*columns)
