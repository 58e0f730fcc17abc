"""Daily summaries of spreads and prices that can be put together for any range of dates.

A summary holds a KLL sketch of the spreads and a HyperLogLog sketch of the price pairs of one
symbol and date. Both stay small however many ticks the date has, and merged sketches answer as if
they had seen all the ticks at once: a price seen on several dates counts once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.schemas import DATE_COL

# Ranks of quantiles are off by about 0.3% at this size, distinct counts by about 0.8%.
QUANTILE_SIZE, DISTINCT_BITS = 1024, 14
_UNIT = Decimal("0.00000001")


def tick_sketches(ticks: DataFrame) -> DataFrame:
    """``symbol, tick_count, spreads, prices, utc_date``: one summary per symbol and date of stored ticks."""
    return ticks.groupBy("symbol", DATE_COL).agg(
        F.count(F.lit(1)).alias("tick_count"),
        F.kll_sketch_agg_bigint((F.col("spread") / F.lit(_UNIT)).cast("bigint"), QUANTILE_SIZE).alias("spreads"),
        F.hll_sketch_agg(F.xxhash64("bid", "ask"), DISTINCT_BITS).alias("prices"))


def trailing_figures(sketches: DataFrame, days: int = 3) -> DataFrame:
    """Per symbol and date with ticks, the figures of that date and the ``days - 1`` dates before it.

    Reads summaries only. ``p50``, ``p90`` and ``p99`` are spreads that occurred.
    """
    if days < 1:
        raise ValueError("days must be at least 1")

    def spread_at(share: float) -> Column:
        units = F.kll_sketch_get_quantile_bigint("spreads", F.lit(share))
        return (units.cast("decimal(19,0)") * F.lit(_UNIT)).cast("decimal(18,8)")

    # Each summary counts for its own date and the days - 1 dates after it.
    later = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later")
    return (sketches.select("*", later).withColumn("day", F.date_add(DATE_COL, F.col("later")))
            .groupBy("symbol", "day").agg(
                F.bool_or(F.col("later") == 0).alias("present"), F.sum("tick_count").alias("tick_count"),
                F.kll_merge_agg_bigint("spreads").alias("spreads"), F.hll_union_agg("prices").alias("prices"))
            .where("present")
            .select("symbol", "day", "tick_count", spread_at(0.5).alias("p50"), spread_at(0.9).alias("p90"),
                    spread_at(0.99).alias("p99"), F.hll_sketch_estimate("prices").cast("double").alias("distinct_prices")))
