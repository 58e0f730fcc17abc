"""Loads that were sent again with all their times off by the same amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.timebins import MICROS_PER_SECOND, micros
from tickbars.schemas import IDENTITY

# Prices that a symbol has been quoted at more often than this say little about a time offset.
RARE = 8
# Offsets with the most votes that are counted exactly, per load.
CANDIDATES = 5
FEWEST_MATCHES = 10


def offset_votes(resent: DataFrame, ticks: DataFrame) -> DataFrame:
    """``run_id, offset``: the time offsets, in microseconds, that most of a load's rare prices agree on."""
    price = ["symbol", "bid", "ask"]
    rare = ticks.groupBy(*price).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= RARE)
    known = ticks.join(rare, price, "left_semi").withColumnRenamed("micros", "stored")
    votes = (resent.join(known, price).select("run_id", (F.col("micros") - F.col("stored")).alias("offset"))
             .where("offset != 0").groupBy("run_id", "offset").agg(F.count(F.lit(1)).alias("votes")))
    best = Window.partitionBy("run_id").orderBy(F.desc("votes"), F.abs("offset"), F.desc("offset"))
    return votes.withColumn("place", F.row_number().over(best)).where(F.col("place") <= CANDIDATES).select("run_id", "offset")


def shifted_replays(resent: DataFrame, ticks: DataFrame) -> DataFrame:
    """Loads of which at least half match stored ticks at one constant time offset, and more than at none.

    ``resent`` holds each valid identity of each load once, ``ticks`` the stored ticks. Rare prices
    propose offsets; then all of a load's quotes are matched at each proposed offset. So every
    figure given is exact, but a load whose prices are all common may be missed.
    """
    resent = resent.select("run_id", "symbol", "bid", "ask", micros("ts").alias("micros"))
    ticks = ticks.select("symbol", "bid", "ask", micros("ts").alias("micros"))
    sizes = resent.groupBy("run_id").agg(F.count(F.lit(1)).alias("valid_identities"))
    offsets = offset_votes(resent, ticks).unionByName(sizes.select("run_id", F.lit(0).cast("long").alias("offset")))
    matches = (resent.join(offsets, "run_id").withColumn("micros", F.col("micros") - F.col("offset"))
               .join(ticks, ["symbol", "bid", "ask", "micros"], "left_semi")
               .groupBy("run_id", "offset").agg(F.count(F.lit(1)).alias("matched")))
    shifted = F.col("offset") != 0
    best = matches.groupBy("run_id").agg(
        F.max(F.when(shifted, F.struct("matched", (-F.abs("offset")).alias("near"), "offset"))).alias("best"),
        F.coalesce(F.max(F.when(~shifted, F.col("matched"))), F.lit(0)).alias("unshifted"))
    matched = F.col("best.matched")
    return (best.join(sizes, "run_id")
            .where((matched >= FEWEST_MATCHES) & (matched * 2 >= F.col("valid_identities")) & (matched > F.col("unshifted")))
            .select("run_id", (F.col("best.offset").cast("decimal(20,0)") / MICROS_PER_SECOND).cast("decimal(18,6)").alias("offset_seconds"),
                    "valid_identities", matched.alias("matched")))


def identities_by_load(valid: DataFrame) -> DataFrame:
    """Each identity among valid quotes once per load that delivered it."""
    return valid.select("run_id", *IDENTITY).distinct()
