"""Stream jobs over the quote table of a root folder.

Each job treats ``<root>/quotes.parquet`` as the stream, runs until every available file is
consumed, and returns the resulting table. With ``store_root`` a job keeps its tables and stream
checkpoint in that folder: the next call on it goes on where the last one stopped, without losing
or doubling rows. Without it, each call fills a new store below the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.plans.ingest import stored_tick_table
from tickbars.plans.store_jobs import fresh_store
from tickbars.schemas import BAR_1M_COLUMNS, ROLLUP_COLUMNS
from tickbars.sources.store import QuoteStore
from tickbars.streaming.alarms import DEFAULT_SILENCE_SECONDS, stream_silence_alarms
from tickbars.streaming.audits import stream_audits, streamed_gaps, streamed_quality
from tickbars.streaming.ingest import stream_ingest
from tickbars.streaming.sources import quote_stream
from tickbars.streaming.windows import stream_windowed_bars


def _source(spark: SparkSession, root: str) -> DataFrame:
    return quote_stream(spark, f"{root}/quotes.parquet")


def _store(spark: SparkSession, label: str, store_root: str | None) -> QuoteStore:
    return QuoteStore(spark, store_root) if store_root else fresh_store(spark, label)


def stream_ingest_quotes_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Ingest the quote stream into a tick store; returns the stored ticks."""
    store = _store(spark, "stream-ingest", store_root)
    stream_ingest(store, _source(spark, root), f"{store.root}/_checkpoints/ticks").awaitTermination()
    return stored_tick_table(store)


def stream_bars_1m_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Ingest the quote stream and keep both bar tables in step; returns 1-minute bars."""
    store = _store(spark, "stream-bars", store_root)
    stream_ingest(store, _source(spark, root), f"{store.root}/_checkpoints/bars",
                  maintain_bars=True).awaitTermination()
    return store.read("bars_1m").select(*BAR_1M_COLUMNS)


def stream_windowed_bars_job(spark: SparkSession, root: str, delay: str = "10 minutes",
                             store_root: str | None = None) -> DataFrame:
    """1-minute and chained 15-minute bars emitted under a watermark.

    Returns both widths with a ``bar_minutes`` column; windows still open
    when the stream ends are not emitted.
    """
    store = _store(spark, "stream-windowed", store_root)
    stream_windowed_bars(store, _source(spark, root), f"{store.root}/_checkpoints/windows", delay).awaitTermination()
    return store.read("windowed_bars").select("bar_minutes", *ROLLUP_COLUMNS)


def stream_tick_gaps_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Gaps over 60 s of the quote stream, those that late quotes close left out."""
    store = _store(spark, "stream-audits", store_root)
    stream_audits(store, _source(spark, root), f"{store.root}/_checkpoints/audits").awaitTermination()
    return streamed_gaps(store)


def stream_quality_summary_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Per-symbol quality figures of the quote stream."""
    store = _store(spark, "stream-audits", store_root)
    stream_audits(store, _source(spark, root), f"{store.root}/_checkpoints/audits").awaitTermination()
    return streamed_quality(store)


def silence_alarms_job(spark: SparkSession, root: str, threshold_seconds: float = DEFAULT_SILENCE_SECONDS,
                       store_root: str | None = None) -> DataFrame:
    """One alarm per silence of a symbol in the quote stream, raised while the silence lasts."""
    store = _store(spark, "silence-alarms", store_root)
    stream_silence_alarms(store, _source(spark, root), f"{store.root}/_checkpoints/alarms",
                          threshold_seconds).awaitTermination()
    return store.read("silence_alarms").select("symbol", "silent_since", "alarm_at", "last_ts")
