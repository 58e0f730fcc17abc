"""Idempotent tick ingestion into a ``QuoteStore``.

Per batch: validate, keep the first arrival of each identity, drop identities
the store already holds (reading only the dates the batch touches), then append.
Loading the same quotes again adds nothing, so a job that stops part way is
finished by running it again.

The quotes are shuffled once, by date, symbol and time. First arrivals, known
identities and the layout of the files all follow from that order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.timebins import MICROS_PER_MINUTE, floor_time, utc_date
from tickbars.operators.loads import _valid_from
from tickbars.operators.ticks import first_arrivals, tick_violations, with_mid_spread
from tickbars.schemas import DATE_COL, IDENTITY, TICK_COLUMNS
from tickbars.sources.store import QuoteStore

# Arrival number of identities that the store holds: before that of any quote.
HELD = -1 << 63

class InvalidQuotesError(ValueError):
    """A batch held invalid quotes and the ingest was asked to refuse them."""


@dataclass
class IngestOutcome:
    """What one ingest did. Both tables are staged.

    ``valid`` and ``touched_dates`` cover every valid quote of the batch, stored before or
    not: bars built from them are complete even if an earlier load of the batch stopped
    after it had stored its ticks.
    """

    counts: DataFrame  # run_id, received, inserted, duplicate, invalid, rejected
    valid: DataFrame  # symbol and minute of every valid quote of the batch
    touched_dates: list  # UTC dates of those minutes


def _by_date(quotes: DataFrame) -> DataFrame:
    """``quotes`` with their UTC date, in ranges of date and identity.

    Grouping by these columns needs no further shuffle, and each task holds few dates.
    """
    return quotes.withColumn(DATE_COL, utc_date("ts")).repartitionByRange(DATE_COL, *IDENTITY)


def new_ticks(store: QuoteStore, batch: DataFrame, dates: list | None = None) -> DataFrame:
    """Valid first arrivals of ``batch`` whose identity the store does not hold, with ``utc_date``.

    Only the stored dates the batch touches are read; ``dates`` names them if the caller knows
    them. Stored identities join the batch as arrivals before all others, so one grouping finds
    the first arrivals and those that are new.
    """
    valid = tick_violations(batch).transform(_valid_from).select("seq", "run_id", *IDENTITY, "received_at")
    if store.holds("ticks"):
        held = store.read("ticks", dates=store.touched_dates(batch, "ts") if dates is None else dates)
        valid = valid.unionByName(held.select(F.lit(HELD).alias("seq"), *IDENTITY), allowMissingColumns=True)
    first = first_arrivals(_by_date(valid), by=[DATE_COL])
    return with_mid_spread(first.where(~F.col("seq").eqNullSafe(HELD)))


def _shared_deliveries(store: QuoteStore, valid: DataFrame, dates: list) -> DataFrame:
    """The first arrival per load of every quote that several loads delivered, in ``valid`` or before."""
    valid = valid.select("seq", "run_id", *IDENTITY, "received_at")
    if store.holds("ticks"):
        valid = valid.unionByName(store.read("ticks", dates=dates).select(valid.columns))
    loads = F.count(F.lit(1)).over(Window.partitionBy(DATE_COL, *IDENTITY))
    return (first_arrivals(_by_date(valid), by=[DATE_COL, "run_id"]).withColumn("_loads", loads)
            .where("_loads > 1").drop("_loads"))


def _ticks_by_load(store: QuoteStore, dates: list) -> DataFrame:
    return store.read("ticks", dates=dates).groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))


def _numbered(store: QuoteStore, batch: DataFrame) -> DataFrame:
    """``batch`` with arrival numbers that no quote had before, whether it was stored or not."""
    seen = [store.read(name).agg(F.max(column)).first()[0]
            for name, column in (("ticks", "seq"), ("quarantine_ticks", "seq"), ("given_numbers", "last_seq"))]
    first = max((x for x in seen if x is not None), default=0) + 1
    numbered = store.stage(batch.withColumn("seq", F.lit(first) + F.monotonically_increasing_id()), "numbered")
    store.append("given_numbers", numbered.agg(F.max("seq").alias("last_seq")))
    return numbered


def ingest_quotes(store: QuoteStore, batch: DataFrame, on_invalid: str = "quarantine",
                  run_id: int | None = None, now: Column | None = None,
                  keep_deliveries: bool = False) -> IngestOutcome:
    """Append the new valid ticks of ``batch`` and return the ingest counters.

    ``on_invalid``: ``"quarantine"`` writes invalid rows with their reasons to
    ``quarantine_ticks``; ``"raise"`` refuses the whole batch before any write;
    ``"skip"`` only counts them. ``run_id`` stamps a batch that has none.

    ``keep_deliveries`` also writes down which loads delivered a quote that did not come from
    one load alone; ``withdraw_loads`` needs it.

    A batch without ``seq`` is numbered above every number the store has seen, in the
    order ``monotonically_increasing_id`` gives; ties in time are then broken
    by file order, and the numbers are fixed by staging before they are used.
    """
    if on_invalid not in ("quarantine", "raise", "skip"):
        raise ValueError(f"on_invalid must be quarantine, raise or skip, not {on_invalid!r}")
    now = now if now is not None else F.current_timestamp()
    if run_id is not None:
        batch = batch.withColumn("run_id", F.lit(run_id).cast("bigint"))
    if "received_at" not in batch.columns:
        batch = batch.withColumn("received_at", now)
    if "seq" not in batch.columns:
        batch = _numbered(store, batch)
    v = tick_violations(batch)
    if on_invalid == "raise" and v.where(~F.col("is_valid")).limit(1).count() > 0:
        raise InvalidQuotesError("batch holds invalid quotes; see quarantine_ticks")

    valid = store.stage(v.where("is_valid").select(
        "symbol", floor_time("ts", MICROS_PER_MINUTE).alias("minute")).distinct(), "touched")
    dates = store.touched_dates(valid, "minute")
    if keep_deliveries:
        delivered = (with_mid_spread(_shared_deliveries(store, _valid_from(v), dates))
                     .withColumn("tick_id", F.col("seq")))
        if store.holds("deliveries"):
            held = store.read("deliveries", dates=dates).select("seq")
            delivered = store.stage(delivered.join(held, "seq", "left_anti"), "deliveries")
        store.append("deliveries", delivered)
    if on_invalid == "quarantine":
        bad = (v.where(~F.col("is_valid"))
               .withColumn(DATE_COL, utc_date("ts")))
        if store.holds("quarantine_ticks"):
            # A batch that is loaded again adds no row twice.
            bad = store.stage(bad.join(store.read("quarantine_ticks").select("seq"), "seq", "left_anti"), "invalid")
        store.append("quarantine_ticks", bad)

    before = store.stage(_ticks_by_load(store, dates), "held")
    store.append("ticks", new_ticks(store, batch, dates).withColumn("tick_id", F.col("seq"))
                 .sortWithinPartitions(DATE_COL, "symbol", "ts"), laid_out=True)
    received = v.groupBy("run_id").agg(F.count(F.lit(1)).alias("received"),
                                       F.count_if(~F.col("is_valid")).alias("invalid"))
    inserted = (_ticks_by_load(store, dates).unionByName(before.withColumn("n", -F.col("n")))
                .groupBy("run_id").agg(F.sum("n").alias("inserted")))
    counts = (received.join(inserted, "run_id", "left")
              .withColumn("inserted", F.coalesce("inserted", F.lit(0).cast("bigint")))
              .withColumn("duplicate", F.col("received") - F.col("invalid") - F.col("inserted"))
              .withColumn("rejected", F.col("duplicate") + F.col("invalid"))
              .select("run_id", "received", "inserted", "duplicate", "invalid", "rejected"))
    return IngestOutcome(counts=store.stage(counts, "counts"), valid=valid, touched_dates=dates)


def stored_tick_table(store: QuoteStore) -> DataFrame:
    """The store's ticks in the columns a tick report shows."""
    return store.read("ticks").select(*TICK_COLUMNS)
