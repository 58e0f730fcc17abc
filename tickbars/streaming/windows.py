"""1-minute and 15-minute bars of a quote stream, each emitted once when its window closes.

The watermark trails the latest quote time by a fixed delay. A window closes when the watermark
passes its end, and quotes behind the watermark are dropped. The store keeps the ticks of open
quarter-hours only. Each micro-batch starts from those of the batch before it and writes its own,
so a batch that is run again after a stop gives the same bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.timebins import MICROS_PER_MINUTE, micros
from tickbars.operators.bars import bars_1m, bars_15m
from tickbars.operators.ticks import first_arrivals, valid_quotes, with_mid_spread
from tickbars.schemas import IDENTITY
from tickbars.sources.store import QuoteStore


def _watermark(ticks: DataFrame, delay: str) -> int | None:
    """Microseconds of the latest time in ``ticks`` less ``delay``; None without ticks."""
    return ticks.agg(micros(F.max("ts") - F.expr(f"INTERVAL {delay}"))).first()[0]


def _open_from(watermark: int | None, minutes: int) -> Column:
    """Start of the first window of ``minutes`` that is open under ``watermark``."""
    width = minutes * MICROS_PER_MINUTE
    return F.timestamp_micros(F.lit(None if watermark is None else watermark - watermark % width).cast("long"))


def _first_ticks(ticks: DataFrame) -> DataFrame:
    """First arrivals in ranges of symbol and time, so that the ticks of a minute lie together."""
    return with_mid_spread(first_arrivals(ticks.repartitionByRange(*IDENTITY)))


def close_windows(store: QuoteStore, batch: DataFrame, batch_id: int, delay: str) -> None:
    """Add the quotes of a micro-batch and store the bars whose windows they close."""
    known = store.read("open_ticks").where(F.col("batch_id") == batch_id - 1).drop("batch_id")
    before = _watermark(known, delay)
    fresh = valid_quotes(batch).select(known.columns)
    if before is not None:
        fresh = fresh.where(F.col("ts") > F.timestamp_micros(F.lit(before)))
    ticks = known.unionByName(fresh)
    watermark = _watermark(ticks, delay)
    if watermark is None:
        return
    minutes = store.stage(bars_1m(_first_ticks(ticks.where(F.col("ts") < _open_from(watermark, 1)))), "closed-minutes")
    quarters = bars_15m(minutes.where(F.col("bucket_ts") < _open_from(watermark, 15)))
    closed = None
    for width, bars in ((1, minutes), (15, quarters)):
        if before is not None:
            bars = bars.where(F.col("bucket_ts") >= _open_from(before, width))
        bars = bars.withColumn("bar_minutes", F.lit(width))
        closed = bars if closed is None else closed.unionByName(bars, allowMissingColumns=True)
    store.overwrite_partitions("windowed_bars", closed.withColumn("batch_id", F.lit(batch_id)))
    # The latest tick is always among these, and the next batch takes the watermark from it.
    still_open = _first_ticks(ticks.where(F.col("ts") >= _open_from(watermark, 15)))
    store.overwrite_partitions("open_ticks", still_open.withColumn("batch_id", F.lit(batch_id)))


def stream_windowed_bars(store: QuoteStore, quotes: DataFrame, checkpoint: str, delay: str = "10 minutes"):
    """Start a query that adds the bars of closed windows of ``quotes`` to ``store``."""
    return (quotes.writeStream.foreachBatch(lambda batch, batch_id: close_windows(store, batch, batch_id, delay))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
