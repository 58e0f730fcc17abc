"""Alarms for symbols that fall silent, raised while the silence lasts.

The store keeps one row per symbol: when it was last heard and its last alarm. Each micro-batch
starts from the rows of the batch before it and writes its own, so a batch that is run again after
a stop gives the same alarms, and none is lost or raised twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.timebins import MICROS_PER_SECOND, micros
from tickbars.sources.store import QuoteStore

DEFAULT_SILENCE_SECONDS = 60


def heard_spans(known: DataFrame, batch: DataFrame, threshold_seconds: float) -> DataFrame:
    """First and last arrival per symbol and span of a threshold, of ``known`` symbols and the quotes of ``batch``.

    Rows of one span are too close for a silence between them, so only the last of a span can
    begin one. However many quotes a busy symbol has, it has few spans.
    """
    fresh = batch.where("symbol IS NOT NULL AND received_at IS NOT NULL").select(
        "symbol", F.col("received_at").alias("last_heard"), F.col("ts").alias("last_ts"),
        F.lit(None).cast("timestamp").alias("last_alarm"))
    span = F.floor(micros("last_heard") / F.lit(round(threshold_seconds * MICROS_PER_SECOND)))
    return (fresh.unionByName(known.select(*fresh.columns)).groupBy("symbol", span.alias("span"))
            .agg(F.min("last_heard").alias("first_heard"), F.max("last_heard").alias("last_heard"),
                 F.max("last_ts").alias("last_ts"), F.max("last_alarm").alias("last_alarm")))


def marked_silences(spans: DataFrame, threshold_seconds: float) -> DataFrame:
    """``spans`` of :func:`heard_spans`, with ``is_alarm`` where a new silence begins.

    A silence begins when nothing of the symbol arrives within the threshold, and it raises an
    alarm once any symbol is heard after that. Batches come in order of ``received_at``.
    """
    threshold = round(threshold_seconds * MICROS_PER_SECOND)
    symbol = Window.partitionBy("symbol").orderBy("span")
    upto = symbol.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.timestamp_micros(F.lit(spans.agg(F.max(micros("last_heard"))).first()[0]).cast("long"))
    alarm_at = F.timestamp_micros(micros("last_heard") + F.lit(threshold))
    return (spans.select("symbol", "last_heard", F.lead("first_heard").over(symbol).alias("next_heard"),
                         F.max("last_ts").over(upto).alias("last_ts"),
                         F.max("last_alarm").over(Window.partitionBy("symbol")).alias("last_alarm"), alarm_at.alias("alarm_at"))
            .withColumn("is_alarm", (F.coalesce(F.col("next_heard"), latest) > F.col("alarm_at"))
                        & (F.col("last_alarm").isNull() | (F.col("last_heard") > F.col("last_alarm"))))
            .drop("next_heard"))


def stream_silence_alarms(store: QuoteStore, quotes: DataFrame, checkpoint: str,
                          threshold_seconds: float = DEFAULT_SILENCE_SECONDS):
    """Start a query that adds the alarms of each micro-batch of ``quotes`` to ``store``."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        known = store.read("heard_symbols").where(F.col("batch_id") == batch_id - 1)
        heard = store.stage(heard_spans(known, batch, threshold_seconds), "heard")
        spans = store.stage(marked_silences(heard, threshold_seconds), "silences")
        heard = spans.groupBy("symbol").agg(
            F.max("last_heard").alias("last_heard"), F.max("last_ts").alias("last_ts"),
            F.greatest(F.max("last_alarm"), F.max(F.when(F.col("is_alarm"), F.col("last_heard")))).alias("last_alarm"))
        alarms = spans.where("is_alarm").withColumnRenamed("last_heard", "silent_since")
        store.overwrite_partitions("silence_alarms", alarms.withColumn("batch_id", F.lit(batch_id)))
        store.overwrite_partitions("heard_symbols", heard.withColumn("batch_id", F.lit(batch_id)))

    return (quotes.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
