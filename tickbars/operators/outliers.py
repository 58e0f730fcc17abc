"""Exact medians of groups of any size, and quotes far from the usual price of their day."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.timebins import utc_date

# Parts that a range of values is cut into per round.
PARTS = 1024
# Price units of the eighth decimal place in one.
UNITS = 100_000_000

Stage = Callable[[DataFrame], DataFrame]


def middle_sums(counts: DataFrame, keys: list[str], stage: Stage) -> DataFrame:
    """Per group ``middle_sum``, the sum of its two middle values, which is twice the median.

    ``counts`` holds ``keys``, whole numbers ``value`` and how many rows have each, ``n``; a
    value may take several rows. The middle one of an odd number of values counts twice.

    Each round counts the values in every part of a range and goes on with the part that holds
    the middle. Only such counts are shuffled and no group comes together in one task, so one
    that holds most of the rows costs no more than others. ``stage`` stores a table between
    rounds and returns it; a million different values take two or three.
    """
    total = F.col("total")
    # Two middle ranks per group; each has its own range, which shrinks to the value of that rank.
    state = stage(counts.groupBy(*keys).agg(F.min("value").alias("low"), F.max("value").alias("high"), F.sum("n").alias("total"))
                  .select(*keys, "low", "high", F.posexplode(F.array(F.floor((total + 1) / 2), F.floor(total / 2) + 1)).alias("middle", "rank")))
    found = F.col("low") == F.col("high")
    before = F.coalesce(F.sum("n").over(Window.partitionBy(*keys, "middle").orderBy("part")
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    while state.where(~found).limit(1).count():
        width = F.floor((F.col("high") - F.col("low")) / PARTS) + 1
        parts = (counts.join(state.where(~found), keys).where(F.col("value").between(F.col("low"), F.col("high")))
                 .groupBy(*keys, "middle", "rank", F.floor((F.col("value") - F.col("low")) / width).alias("part"))
                 .agg(F.min("value").alias("low"), F.max("value").alias("high"), F.sum("n").alias("n"))
                 .withColumn("before", before))
        narrowed = parts.where((F.col("before") < F.col("rank")) & (F.col("rank") <= F.col("before") + F.col("n")))
        state = stage(state.where(found).unionByName(
            narrowed.withColumn("rank", F.col("rank") - F.col("before")).select(state.columns)))
    return state.groupBy(*keys).agg(F.sum("low").alias("middle_sum"))


def quote_outliers(ticks: DataFrame, stage: Stage, factor: float = 10) -> DataFrame:
    """Ticks whose mid lies more than ``factor`` times the usual deviation from its day's median.

    ``ticks`` are stored ticks with ``feed``, the name of their source; all feeds of a symbol
    and UTC day count together. The usual deviation is the median distance from the median, so
    outliers hardly move either measure. All comparisons are exact.
    """
    keys = ["symbol", "day"]
    ticks = ticks.select("feed", "seq", "symbol", "ts", "mid", utc_date("ts").alias("day"),
                         (F.col("mid") * UNITS).cast("long").alias("value"))
    levels = stage(ticks.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n")))
    medians = stage(middle_sums(levels, keys, stage))
    # Twice the distance from the median is a whole number too.
    apart = F.abs(F.col("value") * 2 - F.col("middle_sum"))
    distances = stage(levels.join(medians, keys).select(*keys, apart.alias("value"), "n"))
    usual = middle_sums(distances, keys, stage).withColumnRenamed("middle_sum", "apart_sum")
    limits = stage(medians.join(usual, keys))
    exact = "decimal(38,6)"
    return (ticks.join(limits, keys)
            .where((apart * 2).cast(exact) > F.col("apart_sum").cast("decimal(20,0)") * F.lit(str(factor)).cast("decimal(17,6)"))
            .select("feed", "seq", "symbol", "ts", "mid", (F.col("middle_sum") / (2.0 * UNITS)).alias("day_median"),
                    (F.col("apart_sum") / (4.0 * UNITS)).alias("day_deviation")))
