"""Comparing the quotes of two feeds, and telling a feed's regular breaks from interruptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.timebins import MICROS_PER_DAY, MICROS_PER_MINUTE, MICROS_PER_SECOND, micros
from tickbars.operators.gaps import with_slice

QUARTER = 15 * MICROS_PER_MINUTE
QUARTERS_PER_DAY = MICROS_PER_DAY // QUARTER


def with_latest_quote(ticks: DataFrame, others: DataFrame) -> DataFrame:
    """``ticks`` with ``other``, the latest of ``others`` of their symbol at or before their time; null if there is none.

    Both hold ``symbol, ts, seq, bid, ask``. Of several at one time the highest ``seq`` is the
    latest. The two are merged in order of time within an hour. What was known when the hour
    began comes from one row per symbol and hour, so no task holds a symbol's whole history.
    """
    quote = F.struct("seq", "ts", "bid", "ask")
    columns = ["symbol", "ts", "seq", "bid", "ask"]
    both = with_slice(ticks.select(*columns, F.lit(1).alias("_own"), F.lit(None).cast(
        "struct<seq:bigint,ts:timestamp,bid:decimal(18,8),ask:decimal(18,8)>").alias("_other"))
        .unionByName(others.select(*columns, F.lit(0).alias("_own"), quote.alias("_other"))))
    earlier = Window.partitionBy("symbol").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    known = both.groupBy("symbol", "_slice").agg(F.max(F.struct("_other.ts", "_other.seq", "_other")).alias("m")).select(
        "symbol", "_slice", F.last("m._other", ignorenulls=True).over(earlier).alias("_known"))
    so_far = (Window.partitionBy("symbol", "_slice").orderBy("ts", "_own", "seq")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (both.withColumn("_latest", F.last("_other", ignorenulls=True).over(so_far)).where("_own = 1")
            .join(known, ["symbol", "_slice"]).select(*columns, F.coalesce("_latest", "_known").alias("other")))


def feed_disagreement(ticks: DataFrame, backup: DataFrame, max_age_seconds: float = 60) -> DataFrame:
    """Ticks whose price range lies wholly above or below that of the backup feed's latest quote.

    Ticks without a backup quote of at most ``max_age_seconds`` are not judged.
    """
    fresh = micros("ts") - micros("other.ts") <= F.lit(int(max_age_seconds * MICROS_PER_SECOND))
    apart = (F.col("bid") > F.col("other.ask")) | (F.col("ask") < F.col("other.bid"))
    return with_latest_quote(ticks, backup).where(fresh & apart).select(
        "seq", "symbol", "ts", "bid", "ask", *[F.col(f"other.{c}").alias(f"backup_{c}") for c in ("seq", "ts", "bid", "ask")])


def trading_calendar(ticks: DataFrame) -> DataFrame:
    """Runs of quarter-hours without a tick, as ``break`` or ``interruption``.

    A quarter-hour is a break if on fewer than half of the symbol's days there is a tick at that
    time of day. Ticks are first reduced to the quarter-hours that hold one, so later steps grow
    with the number of symbols and days only.
    """
    active = ticks.select("symbol", F.floor(micros("ts") / QUARTER).alias("quarter")).distinct()
    days = active.groupBy("symbol").agg(F.min("quarter").alias("first"), F.max("quarter").alias("last")).select(
        "*", F.explode(F.sequence(F.floor(F.col("first") / QUARTERS_PER_DAY), F.floor(F.col("last") / QUARTERS_PER_DAY))).alias("day"))
    start = F.col("day") * QUARTERS_PER_DAY
    span = days.select("symbol", F.explode(F.sequence(
        F.greatest("first", start), F.least("last", start + QUARTERS_PER_DAY - 1))).alias("quarter"))
    marked = (span.join(active.withColumn("_active", F.lit(1)), ["symbol", "quarter"], "left")
              .withColumn("_time", F.pmod("quarter", F.lit(QUARTERS_PER_DAY))))
    same_time = Window.partitionBy("symbol", "_time")
    kind = F.when(F.count("_active").over(same_time) * 2 < F.count(F.lit(1)).over(same_time), "break").otherwise("interruption")
    empty = marked.withColumn("kind", kind).where("_active is null")
    # Within a run, quarter-hours and row numbers grow alike.
    run = F.col("quarter") - F.row_number().over(Window.partitionBy("symbol", "kind").orderBy("quarter"))
    return (empty.withColumn("_run", run).groupBy("symbol", "kind", "_run")
            .agg(F.min("quarter").alias("from"), F.max("quarter").alias("to"))
            .select("symbol", F.timestamp_micros(F.col("from") * QUARTER).alias("start_ts"),
                    F.timestamp_micros((F.col("to") + 1) * QUARTER).alias("end_ts"), "kind"))
