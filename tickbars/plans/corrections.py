"""Corrections of ticks that are already stored, and of every bar they shaped.

Each correction works out its changes from the stored ticks and stages them. It then replaces
the bars first and the ticks last. A job that stops in between finds the ticks as they were, so
running it again makes the same changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.timebins import MICROS_PER_MINUTE, floor_time, utc_date
from tickbars.operators.bars import bars_1m, bars_15m
from tickbars.operators.gaps import gap_rows, with_slice
from tickbars.operators.ledger import current_runs
from tickbars.operators.quality import normalized_symbol
from tickbars.operators.ticks import first_arrivals, with_mid_spread
from tickbars.schemas import BAR_1M_COLUMNS, BAR_KEY, DATE_COL, IDENTITY, TICK_COLUMNS
from tickbars.sources.store import QuoteStore


def bar_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """1-minute bars that differ in any column: ``action`` and the values after.

    A bar that is gone is ``deleted`` and has null values, one that is new is ``inserted``,
    and others are ``updated``.
    """
    values = F.struct(*[c for c in BAR_1M_COLUMNS if c not in BAR_KEY])
    old, new = F.col("_old"), F.col("_new")
    return (before.select(*BAR_KEY, values.alias("_old")).join(after.select(*BAR_KEY, values.alias("_new")), BAR_KEY, "full")
            .where(~old.eqNullSafe(new))
            .select(*BAR_KEY, F.when(new.isNull(), "deleted").when(old.isNull(), "inserted").otherwise("updated").alias("action"),
                    "_new.*"))


def correct_bars(store: QuoteStore, changes: DataFrame, dates: list, now: Column | None = None) -> None:
    """Make ``changes`` (see :func:`bar_changes`) in the stored 1-minute bars of ``dates``, then
    roll their quarter-hours up again; those without a minute left are deleted."""
    now = now if now is not None else F.current_timestamp()
    minutes = changes.where("action != 'deleted'").drop("action")
    store.merge("bars_1m", minutes.withColumn("created_at", now).withColumn(DATE_COL, utc_date("bucket_ts")),
                BAR_KEY, dates, replaced=changes)
    quarter = floor_time("bucket_ts", 15 * MICROS_PER_MINUTE)
    quarters = store.stage(changes.select("symbol", quarter.alias("bucket_ts")).distinct(), "quarters")
    stored = store.read("bars_1m", dates=dates).withColumn("_quarter", quarter)
    rolled = bars_15m(stored.join(quarters.withColumnRenamed("bucket_ts", "_quarter"), ["symbol", "_quarter"], "left_semi"))
    store.merge("bars_15m", rolled.withColumn("created_at", now).withColumn(DATE_COL, utc_date("bucket_ts")),
                BAR_KEY, dates, replaced=quarters)


def bars_with(store: QuoteStore, kept: DataFrame, come: DataFrame, dates: list, now: Column | None) -> DataFrame:
    """Correct both bar widths as if the ticks of ``dates`` were ``kept`` and ``come``; returns the changed minutes.

    All minutes of the dates are compared: bars are few, while picking the ticks of certain
    minutes would shuffle them all.
    """
    after = bars_1m(kept.unionByName(come, allowMissingColumns=True))
    changes = store.stage(bar_changes(bars_1m(store.read("ticks", dates=dates)), after), "bar-changes")
    if dates:
        correct_bars(store, changes, dates, now)
    return changes


def replace_ticks(store: QuoteStore, kept: DataFrame, come: DataFrame, dates: list, now: Column | None = None) -> DataFrame:
    """Make ``kept`` and ``come`` the stored ticks of ``dates``, correct both bar widths and report the changed minutes.

    ``kept`` is read from the stored ticks; ``come`` is a staged table with the same columns.
    """
    changes = bars_with(store, kept, come, dates, now)
    if dates:
        store.merge("ticks", come.hint("rebalance", F.col(DATE_COL)), IDENTITY, dates, kept=kept)
    return changes


def withdraw_loads(store: QuoteStore, runs: DataFrame, now: Column | None = None) -> DataFrame:
    """Take the quotes of the loads in ``runs`` (``run_id``) back out of the store.

    A quote that another load delivered too stays, as the tick of the first other load that
    did. The store must have been filled with ``keep_deliveries``. Returns the 1-minute bars
    that changed, with their values after.
    """
    runs = runs.select("run_id")
    gone = store.stage(store.read("ticks").join(runs, "run_id", "left_semi"), "withdrawn")
    dates = store.touched_dates(gone, "ts")
    others = (store.read("deliveries", dates=dates).join(runs, "run_id", "left_anti")
              .join(gone.select(*IDENTITY), IDENTITY, "left_semi"))
    heirs = (with_mid_spread(first_arrivals(others)).withColumn("tick_id", F.col("seq"))
             .withColumn(DATE_COL, utc_date("ts")).select(*TICK_COLUMNS, "received_at", DATE_COL))
    kept = store.read("ticks", dates=dates).join(runs, "run_id", "left_anti")
    return replace_ticks(store, kept, store.stage(heirs, "heirs"), dates, now)


def withdraw_failed_loads(store: QuoteStore, now: Column | None = None) -> DataFrame:
    """:func:`withdraw_loads` for every load whose current ledger status is ``failed``."""
    failed = current_runs(store.read("ingestion_runs")).where(F.col("status") == "failed")
    return withdraw_loads(store, store.stage(failed.select("run_id"), "failed"), now)


def unify_symbols(store: QuoteStore, now: Column | None = None) -> DataFrame:
    """Store all spellings of a symbol that differ only in case or surrounding white space under one name.

    The name is the spelling with the most stored ticks, on a tie the smallest. Ticks that
    then are the same quote become one, the first that arrived. Returns the changed minutes.
    """
    ticks = store.read("ticks")
    spellings = store.stage(ticks.groupBy("symbol").agg(F.count(F.lit(1)).alias("n")).withColumn("_one", normalized_symbol()), "spellings")
    names = spellings.groupBy("_one").agg(F.min(F.struct(-F.col("n"), "symbol")).alias("best"))
    renames = store.stage(spellings.join(names, "_one").select("symbol", F.col("best.symbol").alias("name"))
                          .where("symbol != name"), "renames")
    moved = store.stage(ticks.join(renames, "symbol").withColumn("symbol", F.col("name")).drop("name"), "renamed")
    dates = store.touched_dates(moved, "ts")
    ticks = store.read("ticks", dates=dates)
    # Only ticks that have one of the names can be the same as a renamed one.
    named = ticks.join(renames.select(F.col("name").alias("symbol")), "symbol", "left_semi")
    met = store.stage(named.join(moved.select(*IDENTITY), IDENTITY, "left_semi"), "met")
    rest = [c for c in met.columns if c not in IDENTITY]
    come = (moved.unionByName(met).groupBy(*IDENTITY).agg(F.min_by(F.struct(*rest), "seq").alias("first"))
            .select(*IDENTITY, "first.*"))
    kept = ticks.join(renames, "symbol", "left_anti").join(met.select(*IDENTITY), IDENTITY, "left_anti")
    return replace_ticks(store, kept, store.stage(come, "unified"), dates, now)


def backfill_gaps(store: QuoteStore, backup: DataFrame, now: Column | None = None) -> DataFrame:
    """Add the ticks of ``backup`` that fall into gaps of over 60 seconds of their symbol in the store.

    Silence before a symbol's first or after its last stored tick is not filled. A second run
    adds nothing. Returns the changed minutes.
    """
    hour = F.col("_slice")
    gaps = with_slice(gap_rows(store.read("ticks")).withColumn("ts", F.col("previous_ts"))).withColumnRenamed("_slice", "_from")
    gaps = with_slice(gaps.withColumn("ts", F.col("current_ts"))).select(
        "symbol", "previous_ts", "current_ts", F.explode(F.sequence(F.col("_from"), hour)).alias("_slice"))
    inside = (F.col("ts") > F.col("previous_ts")) & (F.col("ts") < F.col("current_ts"))
    come = (with_slice(backup).join(gaps, ["symbol", "_slice"]).where(inside)
            .withColumn(DATE_COL, utc_date("ts")).select(*TICK_COLUMNS, "received_at", DATE_COL))
    come = store.stage(come, "backfill")
    dates = store.touched_dates(come, "ts")
    changes = bars_with(store, store.read("ticks", dates=dates), come, dates, now)
    if dates:
        # No stored tick lies inside a gap, so nothing has to be replaced.
        store.add("ticks", come, IDENTITY)
    return changes
