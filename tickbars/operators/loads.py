"""What each load contributed: ingest counters, replays and the bars it touched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.timebins import MICROS_PER_MINUTE, floor_time
from tickbars.operators.ticks import first_arrivals, tick_violations
from tickbars.schemas import IDENTITY

def _zero():
    return F.lit(0).cast("bigint")


def _valid_from(v: DataFrame) -> DataFrame:
    return (v.where(F.col("is_valid")).drop("bid", "ask", "violations", "is_valid")
            .withColumnRenamed("rbid", "bid").withColumnRenamed("rask", "ask"))


def ingest_run_counts(quotes: DataFrame) -> DataFrame:
    """Per load: rows received, inserted as stored ticks, skipped as duplicates, invalid.

    ``inserted`` counts the load's rows that are the first arrival of their
    identity (copies under one seq count once); the rest of the valid rows are
    duplicates, and ``rejected = duplicate + invalid``.
    """
    v = tick_violations(quotes)
    received = v.groupBy("run_id").agg(F.count(F.lit(1)).alias("received"),
                                       F.count_if(~F.col("is_valid")).alias("invalid"))
    inserted = (first_arrivals(_valid_from(v)).groupBy("run_id")
                .agg(F.count(F.lit(1)).alias("inserted")))
    return (received.join(inserted, "run_id", "left")
            .withColumn("inserted", F.coalesce("inserted", _zero()))
            .withColumn("duplicate", F.col("received") - F.col("invalid") - F.col("inserted"))
            .withColumn("rejected", F.col("duplicate") + F.col("invalid"))
            .select("run_id", "received", "inserted", "duplicate", "invalid", "rejected"))


def redundant_loads(quotes: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Loads whose valid identities were mostly stored already by other, earlier loads.

    Identities are first reduced per load; a window over each identity's loads
    (one row per load that delivered it) finds the load whose row was stored.
    """
    per_load = (first_arrivals(tick_violations(quotes).transform(_valid_from), by=["run_id"])
                .select(*IDENTITY, "run_id", "seq"))
    w = Window.partitionBy(*IDENTITY)
    marked = (per_load.withColumn("_stored_run", F.min_by("run_id", "seq").over(w))
              .withColumn("_elsewhere", F.col("_stored_run") != F.col("run_id")))
    per_run = marked.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("valid_identities"),
        F.count_if("_elsewhere").alias("already_stored"),
        F.min(F.when(F.col("_elsewhere"), F.col("_stored_run"))).alias("first_run_id"))
    share = (F.col("already_stored") / F.col("valid_identities")).cast("double")
    return (per_run.withColumn("share", share).where(F.col("share") >= min_share)
            .select("run_id", "valid_identities", "already_stored", "share", "first_run_id"))


def load_bar_effects(quotes: DataFrame) -> DataFrame:
    """Replaying loads in order of their first seq: per load, ticks stored and
    1-minute bars created or changed.

    A touched bar is an insert for the first load, in replay order, that stored
    a tick in it and an update for every later one. Each bar's window holds
    one row per load that touched it.
    """
    order = quotes.groupBy("run_id").agg(F.min("seq").alias("first_seq"))
    ticks = first_arrivals(tick_violations(quotes).transform(_valid_from))
    touched = (ticks.groupBy("symbol", floor_time("ts", MICROS_PER_MINUTE).alias("_m"), "run_id")
               .agg(F.count(F.lit(1)).alias("_n"))
               .join(order, "run_id"))
    w = Window.partitionBy("symbol", "_m").orderBy("first_seq")
    marked = touched.withColumn("_insert", F.row_number().over(w) == 1)
    per_run = marked.groupBy("run_id").agg(
        F.sum("_n").alias("ticks_inserted"),
        F.count_if("_insert").alias("bars_inserted"),
        F.count_if(~F.col("_insert")).alias("bars_updated"))
    return (order.join(per_run, "run_id", "left")
            .select("run_id", "first_seq",
                    F.coalesce("ticks_inserted", _zero()).alias("ticks_inserted"),
                    F.coalesce("bars_inserted", _zero()).alias("bars_inserted"),
                    F.coalesce("bars_updated", _zero()).alias("bars_updated")))
