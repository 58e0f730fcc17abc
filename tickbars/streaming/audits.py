"""Gaps and quality figures kept up to date from a quote stream, late quotes included.

The store keeps every streamed quote by UTC date and, for each symbol and hour, one row of
figures. A micro-batch adds its quotes and works out anew the symbol-hours it touches, each from
all quotes stored for it, so a late quote splits the gap it falls into. Reports join the hours
of a symbol together. An hour holds fewer than 60 gaps over a minute, so no row grows with the
data, and no task holds more than one hour of a symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.prices import exact_mean_double
from tickbars.functions.timebins import elapsed_seconds, utc_date
from tickbars.operators.gaps import DEFAULT_THRESHOLD_SECONDS, exceeds, linked_slices, with_slice
from tickbars.operators.quality import QUALITY_COLUMNS, marked_rows
from tickbars.operators.ticks import conformed_rows, is_bad_quote
from tickbars.schemas import DATE_COL
from tickbars.sources.store import QuoteStore

SLICE_KEY = ["symbol", "_slice"]


def slice_figures(sliced: DataFrame) -> DataFrame:
    """One row of audit figures per symbol and slice of conformed rows that carry ``_slice``."""
    spread = F.col("ask") - F.col("bid")
    gap = F.struct(F.col("_prev_ts").alias("previous_ts"), F.col("ts").alias("current_ts"))
    return (marked_rows(sliced).groupBy(*SLICE_KEY).agg(
        F.count(F.lit(1)).alias("tick_count"),
        F.min("ts").alias("slice_first"), F.max("ts").alias("slice_last"),
        F.min("bid").alias("min_bid"), F.max("ask").alias("max_ask"),
        F.sum(spread).alias("spread_total"), F.count(spread).alias("spread_count"),
        F.count_if("_dup_start").alias("duplicate_identity_groups"),
        F.count_if(is_bad_quote()).alias("bad_tick_count"),
        F.collect_list(F.when(F.col("_gap"), gap)).alias("gaps"))
        .withColumn(DATE_COL, utc_date("slice_first")))


def add_batch(store: QuoteStore, batch: DataFrame, batch_id: int) -> None:
    """Store the quotes of a micro-batch and refresh the slices they touch.

    A batch that comes again after a failure replaces what its first attempt wrote.
    """
    rows = (conformed_rows(batch).withColumn(DATE_COL, utc_date("ts"))
            .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
    store.overwrite_partitions("streamed_quotes", rows)
    added = store.read("streamed_quotes").where(F.col("batch_id") == batch_id)
    dates = store.touched_dates(added, "ts")
    if not dates:
        return
    touched = with_slice(added).select(*SLICE_KEY).distinct()
    held = with_slice(store.read("streamed_quotes", dates=dates)).join(touched, SLICE_KEY, "left_semi")
    store.merge("quote_slices", store.stage(slice_figures(held), "slices"), SLICE_KEY, dates)


def stream_audits(store: QuoteStore, quotes: DataFrame, checkpoint: str):
    """Start a query that keeps the audit figures of ``quotes`` in ``store``."""
    return (quotes.writeStream.foreachBatch(lambda batch, batch_id: add_batch(store, batch, batch_id))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def streamed_gaps(store: QuoteStore) -> DataFrame:
    """Gaps over a minute between consecutive quotes streamed so far."""
    slices = store.read("quote_slices")
    inner = slices.select("symbol", F.inline("gaps"))
    edges = (linked_slices(slices.select(*SLICE_KEY, "slice_first", "slice_last"))
             .where(exceeds("slice_first", "prev_last", DEFAULT_THRESHOLD_SECONDS))
             .select("symbol", F.col("prev_last").alias("previous_ts"),
                     F.col("slice_first").alias("current_ts")))
    return (inner.unionByName(edges)
            .withColumn("gap_seconds", elapsed_seconds("current_ts", "previous_ts")))


def streamed_quality(store: QuoteStore) -> DataFrame:
    """Quality figures per symbol over the quotes streamed so far."""
    gaps = streamed_gaps(store).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("gap_count_over_60s"), F.max("gap_seconds").alias("max_gap_seconds"))
    total = F.sum("spread_total").cast("decimal(29,8)")
    figures = store.read("quote_slices").groupBy("symbol").agg(
        F.sum("tick_count").alias("tick_count"),
        F.min("slice_first").alias("first_tick_ts"), F.max("slice_last").alias("last_tick_ts"),
        F.min("min_bid").alias("min_bid"), F.max("max_ask").alias("max_ask"),
        exact_mean_double(total, F.sum("spread_count")).alias("avg_spread"),
        F.sum("duplicate_identity_groups").alias("duplicate_identity_groups"),
        F.sum("bad_tick_count").alias("bad_tick_count"))
    return (figures.join(gaps, "symbol", "left")
            .withColumn("gap_count_over_60s", F.coalesce("gap_count_over_60s", F.lit(0).cast("bigint")))
            .withColumn("max_gap_seconds",
                        F.coalesce("max_gap_seconds", F.lit(0).cast("decimal(18,6)")))
            .select(*QUALITY_COLUMNS))
