"""Previous-tick times and silences between consecutive quotes of a symbol.

A window partitioned by symbol alone would put a symbol's whole history into
one task. Instead the lag runs inside ``(symbol, slice)`` partitions, where a
slice is a fixed stretch of time (an hour by default). The first row of a slice
takes the last time of the symbol's previous non-empty slice from a small
per-slice aggregate, so the result equals an unpartitioned ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.timebins import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    elapsed_seconds,
    micros,
)

DEFAULT_THRESHOLD_SECONDS = 60.0
DEFAULT_SLICE_MINUTES = 60


def _slice_micros(slice_minutes: int) -> int:
    if slice_minutes <= 0 or 1440 % slice_minutes:
        raise ValueError(f"slice_minutes must divide 1440, got {slice_minutes!r}")
    return slice_minutes * MICROS_PER_MINUTE


def with_slice(rows: DataFrame, slice_minutes: int = DEFAULT_SLICE_MINUTES) -> DataFrame:
    """Add ``_slice``, the index of the time slice holding ``ts``; slices never span dates."""
    width = _slice_micros(slice_minutes)
    return rows.withColumn("_slice", F.floor(micros("ts") / F.lit(width)))


def slice_window(*order: str) -> Window:
    return Window.partitionBy("symbol", "_slice").orderBy(*order)


def slice_bounds(sliced: DataFrame) -> DataFrame:
    """Per ``(symbol, _slice)``: first and last time, and ``prev_last``, the last
    time of the symbol's previous non-empty slice (NULL for its first slice).

    The aggregate is partial per task and holds one row per symbol-slice, so the
    window over it is small whatever the skew of the rows.
    """
    return linked_slices(sliced.groupBy("symbol", "_slice").agg(
        F.min("ts").alias("slice_first"), F.max("ts").alias("slice_last")))


def linked_slices(slices: DataFrame) -> DataFrame:
    """Add ``prev_last``, the last time of the symbol's previous slice, to one row per slice."""
    w = Window.partitionBy("symbol").orderBy("_slice")
    return slices.withColumn("prev_last", F.lag("slice_last").over(w))


def exceeds(later: Column | str, earlier: Column | str, threshold_seconds) -> Column:
    """True when ``later - earlier`` is strictly over the threshold, in microseconds."""
    diff = micros(later) - micros(earlier)
    if isinstance(threshold_seconds, Column):
        return diff > threshold_seconds * F.lit(MICROS_PER_SECOND)
    return diff > F.lit(float(threshold_seconds) * MICROS_PER_SECOND)


def previous_tick(rows: DataFrame, slice_minutes: int = DEFAULT_SLICE_MINUTES) -> DataFrame:
    """Every row with ``previous_ts``, the time of the row before it by ``(ts, seq)``
    within its symbol, across loads and days; NULL for the symbol's first row."""
    s = with_slice(rows, slice_minutes)
    within = s.withColumn("previous_ts", F.lag("ts").over(slice_window("ts", "seq")))
    bounds = slice_bounds(s).select("symbol", "_slice", "prev_last")
    cols = [c for c in rows.columns] + ["previous_ts"]
    return (within.join(bounds, ["symbol", "_slice"], "left")
            .withColumn("previous_ts", F.coalesce("previous_ts", "prev_last"))
            .select(*cols))


def gap_rows(rows: DataFrame, threshold_seconds: float = DEFAULT_THRESHOLD_SECONDS,
             slice_minutes: int = DEFAULT_SLICE_MINUTES) -> DataFrame:
    """``symbol, previous_ts, current_ts`` for every silence over the threshold.

    Gaps inside a slice come from the windowed lag; gaps that cross a slice
    boundary come from the per-slice bounds, so no row-level join is needed.
    """
    s = with_slice(rows.select("symbol", "ts", "seq"), slice_minutes)
    inner = (s.select("symbol", F.lag("ts").over(slice_window("ts", "seq")).alias("previous_ts"),
                      F.col("ts").alias("current_ts"))
             .where(F.col("previous_ts").isNotNull()
                    & exceeds("current_ts", "previous_ts", threshold_seconds)))
    edges = (slice_bounds(s)
             .select("symbol", F.col("prev_last").alias("previous_ts"),
                     F.col("slice_first").alias("current_ts"))
             .where(F.col("previous_ts").isNotNull()
                    & exceeds("current_ts", "previous_ts", threshold_seconds)))
    return inner.unionByName(edges)


def tick_gaps(rows: DataFrame, threshold_seconds: float = DEFAULT_THRESHOLD_SECONDS,
              slice_minutes: int = DEFAULT_SLICE_MINUTES, ordered: bool = False) -> DataFrame:
    """One row per silence strictly over ``threshold_seconds`` between consecutive rows.

    Silence before a symbol's first or after its last row is not a gap.
    ``gap_seconds`` is exact to the microsecond. With ``ordered`` the report is
    sorted by symbol and closing time, at the cost of a range-partitioned sort.
    """
    out = (gap_rows(rows, threshold_seconds, slice_minutes)
           .withColumn("gap_seconds", elapsed_seconds("current_ts", "previous_ts")))
    return out.orderBy("symbol", "current_ts") if ordered else out


def gap_stats(rows: DataFrame, threshold_seconds: float = DEFAULT_THRESHOLD_SECONDS,
              slice_minutes: int = DEFAULT_SLICE_MINUTES) -> DataFrame:
    """Per symbol of ``rows``: the number of gaps and the longest, both 0 without gaps."""
    gaps = tick_gaps(rows, threshold_seconds, slice_minutes)
    per_symbol = gaps.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("gap_count_over_60s"),
        F.max("gap_seconds").alias("max_gap_seconds"))
    symbols = rows.select("symbol").distinct()
    return (symbols.join(per_symbol, "symbol", "left")
            .select("symbol",
                    F.coalesce("gap_count_over_60s", F.lit(0).cast("bigint"))
                    .alias("gap_count_over_60s"),
                    F.coalesce("max_gap_seconds", F.lit(0).cast("decimal(18,6)"))
                    .alias("max_gap_seconds")))


def _rule_minutes(rules: DataFrame) -> DataFrame:
    """Gap rules expanded to one row per minute of the UTC day they cover."""
    start = F.greatest(F.col("session_start_minute"), F.lit(0))
    end = F.least(F.col("session_end_minute"), F.lit(1440))
    return (rules.where(start < end)
            .select("symbol", "source_name", "threshold_seconds",
                    F.explode(F.sequence(start, end - 1)).alias("_minute")))


def tuned_gaps(rows: DataFrame, rules: DataFrame, sources: DataFrame,
               default_threshold: float = DEFAULT_THRESHOLD_SECONDS,
               slice_minutes: int = DEFAULT_SLICE_MINUTES) -> DataFrame:
    """Gaps judged against thresholds looked up by symbol, feed source and time of day.

    ``rows`` are quote rows (``symbol, ts, seq, run_id``); ``sources`` maps
    ``run_id`` to ``source_name``. A rule applies to a gap when its symbol and
    source are NULL or equal and the minute of the UTC day of the closing row
    lies in its session; the most specific rule wins, else ``default_threshold``.

    Rules are fixed-size, so they are expanded to minutes and each specificity
    level becomes an equi-join; no row is paired with every rule. Where rules of one
    level overlap, the shorter threshold holds.
    Candidates shorter than the smallest threshold anywhere are dropped first.
    """
    smallest = rules.agg(F.min("threshold_seconds")).first()[0]
    floor_s = min(default_threshold, smallest) if smallest is not None else default_threshold
    prev = previous_tick(rows.select("symbol", "ts", "seq", "run_id"), slice_minutes)
    cand = (prev.where(F.col("previous_ts").isNotNull()
                       & exceeds("ts", "previous_ts", floor_s))
            .join(sources.select("run_id", "source_name"), "run_id", "left")
            .withColumn("_minute", (F.pmod(micros("ts"), F.lit(1440 * MICROS_PER_MINUTE))
                                    / F.lit(MICROS_PER_MINUTE)).cast("int")))
    minutes = _rule_minutes(rules)
    levels = [
        ("_t_both", ["symbol", "source_name"],
         F.col("symbol").isNotNull() & F.col("source_name").isNotNull()),
        ("_t_sym", ["symbol"], F.col("symbol").isNotNull() & F.col("source_name").isNull()),
        ("_t_src", ["source_name"], F.col("symbol").isNull() & F.col("source_name").isNotNull()),
        ("_t_any", [], F.col("symbol").isNull() & F.col("source_name").isNull()),
    ]
    for name, keys, which in levels:
        lookup = minutes.where(which).groupBy(*keys, "_minute").agg(
            F.min("threshold_seconds").alias(name))
        cand = cand.join(lookup, keys + ["_minute"], "left")
    threshold = F.coalesce("_t_both", "_t_sym", "_t_src", "_t_any", F.lit(float(default_threshold)))
    return (cand.withColumn("threshold_seconds", threshold)
            .where(exceeds("ts", "previous_ts", F.col("threshold_seconds")))
            .select("symbol", "previous_ts", F.col("ts").alias("current_ts"),
                    elapsed_seconds("ts", "previous_ts").alias("gap_seconds"),
                    "threshold_seconds"))
