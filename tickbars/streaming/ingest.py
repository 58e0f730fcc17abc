"""Streamed ingest and bar maintenance on a ``QuoteStore``.

Each micro-batch runs the batch ingest: identities already stored are skipped,
so a batch replayed after a failure adds nothing, and the stream checkpoint
records which files were consumed. Bars of a batch's valid quotes are
rebuilt from all stored ticks of their minutes and upserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.timebins import MICROS_PER_MINUTE, floor_time
from tickbars.operators.bars import bars_1m, bars_15m
from tickbars.plans.build import upsert_bars
from tickbars.plans.ingest import ingest_quotes
from tickbars.sources.store import QuoteStore


def refresh_touched_bars(store: QuoteStore, valid: DataFrame, dates: list) -> None:
    """Rebuild the 1-minute and 15-minute bars of the symbol-minutes in ``valid``.

    Only the touched dates are read, and only the touched symbol-minutes (and
    their quarter-hours) are rebuilt, each from all stored ticks in it.
    """
    if not dates:
        return
    minute = floor_time("ts", MICROS_PER_MINUTE)
    touched = valid.select("symbol", F.col("minute").alias("_m"))
    ticks = (store.read("ticks", dates=dates).withColumn("_m", minute)
             .join(touched, ["symbol", "_m"], "left_semi").drop("_m"))
    upsert_bars(store, "bars_1m", bars_1m(ticks), dates=dates)
    quarter = floor_time("bucket_ts", 15 * MICROS_PER_MINUTE)
    touched_q = touched.select("symbol", floor_time("_m", 15 * MICROS_PER_MINUTE).alias("_q")).distinct()
    minutes = (store.read("bars_1m", dates=dates).withColumn("_q", quarter)
               .join(touched_q, ["symbol", "_q"], "left_semi").drop("_q"))
    upsert_bars(store, "bars_15m", bars_15m(minutes), dates=dates)


def stream_ingest(store: QuoteStore, quotes: DataFrame, checkpoint: str,
                  maintain_bars: bool = False):
    """Start a query that ingests each micro-batch of ``quotes`` into ``store``.

    With ``maintain_bars``, each batch also refreshes the bars it touches.
    Returns the started ``StreamingQuery``; with an ``availableNow`` trigger it
    stops once every available file is consumed.
    """

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        outcome = ingest_quotes(store, batch)
        if maintain_bars:
            refresh_touched_bars(store, outcome.valid, outcome.touched_dates)

    return (quotes.writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())
