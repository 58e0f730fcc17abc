"""Feed audits: tick statistics, duplicates, bad quotes and per-symbol summaries.

Audits take *conformed rows* (``conformed_rows``): every quote with a symbol and
a time, prices rounded, repeats kept. They run on raw feeds as well as on the
tick store, where duplicates and bad quotes cannot exist.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.prices import exact_mean_double
from tickbars.functions.timebins import MICROS_PER_MINUTE, floor_time, micros, utc_date
from tickbars.operators.gaps import (
    DEFAULT_SLICE_MINUTES,
    DEFAULT_THRESHOLD_SECONDS,
    exceeds,
    slice_bounds,
    slice_window,
    with_slice,
)
from tickbars.operators.ticks import is_bad_quote, tick_violations



def tick_stats(rows: DataFrame) -> DataFrame:
    """Per symbol: rows, first and last time, lowest bid, highest ask, exact mean spread."""
    return rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("tick_count"),
        F.min("ts").alias("first_tick_ts"),
        F.max("ts").alias("last_tick_ts"),
        F.min("bid").alias("min_bid"),
        F.max("ask").alias("max_ask"),
        exact_mean_double(F.sum(F.col("ask") - F.col("bid")),
                          F.count(F.col("ask") - F.col("bid"))).alias("avg_spread"))


def duplicate_tick_groups(rows: DataFrame) -> DataFrame:
    """Each identity ``(symbol, ts, bid, ask)`` held by two or more rows; NULLs match NULLs."""
    return (rows.groupBy("symbol", "ts", "bid", "ask")
            .agg(F.count(F.lit(1)).alias("duplicate_count"))
            .where(F.col("duplicate_count") > 1))


def duplicate_counts(rows: DataFrame) -> DataFrame:
    """Per symbol with duplicates, the number of duplicate groups (not surplus rows)."""
    return (duplicate_tick_groups(rows).groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("duplicate_identity_groups")))


def bad_ticks(rows: DataFrame) -> DataFrame:
    """Rows with a non-positive price or an ask below the bid; repeats included."""
    return (rows.where(is_bad_quote())
            .select("seq", "run_id", "symbol", "ts", "bid", "ask"))


def bad_tick_counts(rows: DataFrame) -> DataFrame:
    """Per symbol with bad rows, their number.

    Counted inside the aggregate rather than filtered first, so the rounding
    of prices runs once per row instead of once per comparison.
    """
    return (rows.groupBy("symbol").agg(F.count_if(is_bad_quote()).alias("bad_tick_count"))
            .where(F.col("bad_tick_count") > 0))


def marked_rows(sliced: DataFrame, threshold_seconds: float = DEFAULT_THRESHOLD_SECONDS) -> DataFrame:
    """Rows with the time before them in their slice (``_prev_ts``), whether a gap ends at them
    (``_gap``), and whether they are the second row of a duplicate group (``_dup_start``)."""
    w = slice_window("ts", "bid", "ask", "seq")
    p = {c: F.lag(c, 1).over(w) for c in ("ts", "bid", "ask")}
    pp = {c: F.lag(c, 2).over(w) for c in ("ts", "bid", "ask")}
    same_prev = ((F.col("ts") == p["ts"]) & F.col("bid").eqNullSafe(p["bid"])
                 & F.col("ask").eqNullSafe(p["ask"]))
    prev_same_prev2 = ((p["ts"] == pp["ts"]) & p["bid"].eqNullSafe(pp["bid"])
                       & p["ask"].eqNullSafe(pp["ask"]))
    return (sliced.withColumn("_prev_ts", p["ts"])
            .withColumn("_dup_start", F.coalesce(same_prev, F.lit(False))
                        & ~F.coalesce(prev_same_prev2, F.lit(False)))
            .withColumn("_gap", F.col("_prev_ts").isNotNull()
                        & exceeds("ts", "_prev_ts", threshold_seconds)))


def quality_figures(rows: DataFrame, by_day: bool = False,
                    threshold_seconds: float = DEFAULT_THRESHOLD_SECONDS,
                    slice_minutes: int = DEFAULT_SLICE_MINUTES) -> DataFrame:
    """Tick statistics, duplicate groups, bad rows and gaps per symbol (and UTC day).

    One shuffle serves all figures: rows are partitioned by ``(symbol, slice)``
    and ordered by ``(ts, bid, ask, seq)``. That order keeps the gap lengths of
    the ``(ts, seq)`` order, since rows tied in time are 0 s apart, and it makes
    the rows of a duplicate group adjacent: a group is counted at its second row.
    Gaps across slice boundaries come from the small per-slice aggregate and are
    counted on the date of their closing row.
    """
    s = with_slice(rows.select("symbol", "ts", "seq", "bid", "ask"), slice_minutes)
    windowed = marked_rows(s, threshold_seconds)
    keys = ["symbol"]
    if by_day:
        windowed = windowed.withColumn("day", utc_date("ts"))
        keys = ["symbol", "day"]
    spread = F.col("ask") - F.col("bid")
    main = windowed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tick_count"),
        F.min("ts").alias("first_tick_ts"),
        F.max("ts").alias("last_tick_ts"),
        F.min("bid").alias("min_bid"),
        F.max("ask").alias("max_ask"),
        exact_mean_double(F.sum(spread), F.count(spread)).alias("avg_spread"),
        F.count_if("_dup_start").alias("duplicate_identity_groups"),
        F.count_if(is_bad_quote()).alias("bad_tick_count"),
        F.count_if("_gap").alias("_inner_gaps"),
        F.max(F.when(F.col("_gap"), micros("ts") - micros("_prev_ts"))).alias("_inner_max"))
    edges = (slice_bounds(s)
             .where(F.col("prev_last").isNotNull()
                    & exceeds("slice_first", "prev_last", threshold_seconds)))
    if by_day:
        edges = edges.withColumn("day", utc_date("slice_first"))
    edge_stats = edges.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_edge_gaps"),
        F.max(micros("slice_first") - micros("prev_last")).alias("_edge_max"))
    longest = F.greatest(F.coalesce("_inner_max", F.lit(0)), F.coalesce("_edge_max", F.lit(0)))
    return (main.join(edge_stats, keys, "left")
            .withColumn("gap_count_over_60s",
                        F.col("_inner_gaps") + F.coalesce("_edge_gaps", F.lit(0)))
            .withColumn("max_gap_seconds",
                        (longest.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)"))
            .drop("_inner_gaps", "_inner_max", "_edge_gaps", "_edge_max"))


QUALITY_COLUMNS = ["symbol", "tick_count", "first_tick_ts", "last_tick_ts", "min_bid", "max_ask",
                   "avg_spread", "duplicate_identity_groups", "bad_tick_count",
                   "gap_count_over_60s", "max_gap_seconds"]


def built_bar_counts(rows: DataFrame) -> DataFrame:
    """Per symbol, how many 1-minute and 15-minute bars its conformed ``rows`` build.

    A minute or quarter-hour has a bar exactly when it holds a valid quote, so the bars
    themselves are not built.
    """
    valid = rows.where((F.col("bid") > 0) & (F.col("ask") >= F.col("bid")))
    minutes = valid.groupBy("symbol", floor_time("ts", MICROS_PER_MINUTE).alias("_m")).agg(F.count(F.lit(1)).alias("_rows"))
    quarters = (minutes.groupBy("symbol", floor_time("_m", 15 * MICROS_PER_MINUTE).alias("_q"))
                .agg(F.count(F.lit(1)).alias("_n")))
    return quarters.groupBy("symbol").agg(F.sum("_n").alias("bars_1m_count"),
                                          F.count(F.lit(1)).alias("bars_15m_count"))


def quality_summary(rows: DataFrame, counts: DataFrame,
                    threshold_seconds: float = DEFAULT_THRESHOLD_SECONDS,
                    ordered: bool = False) -> DataFrame:
    """One data-quality row per symbol of ``rows``; missing figures are 0.

    ``counts`` holds ``bars_1m_count`` and ``bars_15m_count`` per symbol, from
    ``built_bar_counts`` or, for stored bars, ``bar_counts``. With ``ordered`` the rows are
    sorted by symbol (binary order).
    """
    figures = quality_figures(rows, threshold_seconds=threshold_seconds)
    zero = F.lit(0).cast("bigint")
    out = (figures.join(counts, "symbol", "left")
           .select(*QUALITY_COLUMNS,
                   F.coalesce("bars_1m_count", zero).alias("bars_1m_count"),
                   F.coalesce("bars_15m_count", zero).alias("bars_15m_count")))
    return out.orderBy("symbol") if ordered else out


def daily_quality_summary(rows: DataFrame,
                          threshold_seconds: float = DEFAULT_THRESHOLD_SECONDS) -> DataFrame:
    """The summary's quality figures per symbol and UTC day of ``ts``.

    Gaps are found over the whole history and counted on the date they end.
    """
    cols = QUALITY_COLUMNS[:1] + ["day"] + QUALITY_COLUMNS[1:]
    return quality_figures(rows, by_day=True, threshold_seconds=threshold_seconds).select(*cols)


def bar_counts(bars_1m: DataFrame, bars_15m: DataFrame) -> DataFrame:
    """Per symbol found in either table, its rows in each; 0 where absent."""
    one = bars_1m.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars_1m_count"))
    fifteen = bars_15m.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars_15m_count"))
    zero = F.lit(0).cast("bigint")
    return (one.join(fifteen, "symbol", "full")
            .select("symbol", F.coalesce("bars_1m_count", zero).alias("bars_1m_count"),
                    F.coalesce("bars_15m_count", zero).alias("bars_15m_count")))


def duplicate_timestamps(rows: DataFrame) -> DataFrame:
    """Each ``(symbol, ts)`` on several rows, with the number of distinct price pairs.

    Counted in two steps, per price pair and then per time, instead of a
    distinct count; a NULL price is one value.
    """
    pairs = rows.groupBy("symbol", "ts", "bid", "ask").agg(F.count(F.lit(1)).alias("n"))
    return (pairs.groupBy("symbol", "ts")
            .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("price_pairs"))
            .where(F.col("row_count") > 1))


def _missing(c: str):
    col = F.col(c)
    return col.isNull() | F.isnan(col) | (F.abs(col) == F.lit(float("inf")))


def missing_quotes(quotes: DataFrame) -> DataFrame:
    """Per symbol value (NULL included): rows, and rows lacking a bid, an ask or both.

    A price is missing when it is NULL or not finite.
    """
    return quotes.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(_missing("bid")).alias("missing_bid"),
        F.count_if(_missing("ask")).alias("missing_ask"),
        F.count_if(_missing("bid") & _missing("ask")).alias("missing_both"))


def spread_spikes(ticks: DataFrame, factor=5) -> DataFrame:
    """Stored ticks whose spread exceeds ``factor`` times their symbol's mean that UTC day.

    The test ``spread * n > factor * total`` is exact in decimals. The per-day
    aggregate is combined map-side and is small; a skewed symbol-day is split by
    adaptive execution's skew handling when the join shuffles.
    """
    f = F.lit(Decimal(str(factor)))
    t = ticks.withColumn("_day", utc_date("ts"))
    daily = t.groupBy("symbol", "_day").agg(F.sum("spread").alias("_total"),
                                            F.count("spread").alias("_n"))
    return (t.join(daily, ["symbol", "_day"])
            .where(F.col("spread") * F.col("_n").cast("decimal(12,0)") > f * F.col("_total"))
            .select("seq", "symbol", "ts", "spread",
                    exact_mean_double(F.col("_total"), F.col("_n")).alias("day_avg_spread")))


# White space around a symbol: Unicode space characters, as in str.strip().
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def normalized_symbol(c: str = "symbol"):
    """The symbol without surrounding white space, lower-cased by Unicode rules."""
    return F.lower(F.regexp_replace(F.col(c), "(?U)" + _EDGE_SPACE, ""))


def symbol_variants(quotes: DataFrame) -> DataFrame:
    """Spellings of one symbol that differ only in case or surrounding white space.

    Rows are first counted per spelling, so the window runs over distinct
    spellings only.
    """
    spellings = (quotes.where(F.col("symbol").isNotNull()).groupBy("symbol")
                 .agg(F.count(F.lit(1)).alias("row_count"))
                 .withColumn("normalized", normalized_symbol()))
    w = Window.partitionBy("normalized")
    return (spellings.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") >= 2)
            .select("normalized", F.col("symbol").alias("spelling"), "row_count"))


def quality_by_run(quotes: DataFrame, current: DataFrame) -> DataFrame:
    """Per load of ``quotes``: rows, invalid, missing and bad rows, repeated rows, time range.

    Rows are first grouped per ``(run_id, seq)``: rows sharing a seq are copies,
    so each group carries one set of flags and a multiplicity. The second step
    then counts rows and distinct seqs without a distinct aggregate.
    ``current`` is the current ledger version of each load, for its source name.
    """
    v = tick_violations(quotes)
    flagged = (v.withColumn("_invalid", ~F.col("is_valid"))
               .withColumn("_missing", _missing("bid") | _missing("ask"))
               .withColumn("_bad", is_bad_quote("rbid", "rask")))
    per_seq = flagged.groupBy("run_id", "seq").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("_invalid").alias("_invalid"), F.max("_missing").alias("_missing"),
        F.max("_bad").alias("_bad"), F.min("ts").alias("_min_ts"), F.max("ts").alias("_max_ts"))
    n = F.col("n")
    per_run = per_seq.groupBy("run_id").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(F.col("_invalid"), n).otherwise(0)).alias("invalid"),
        F.sum(F.when(F.col("_missing"), n).otherwise(0)).alias("missing_price"),
        F.sum(F.when(F.col("_bad"), n).otherwise(0)).alias("bad"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeated_rows"),
        F.min("_min_ts").alias("min_ts"), F.max("_max_ts").alias("max_ts"))
    sources = current.select("run_id", "source_name")
    return (per_run.join(sources, "run_id", "left")
            .select("run_id", "source_name", "rows", "invalid", "missing_price", "bad",
                    "repeated_rows", "min_ts", "max_ts"))


def arrival_delays(quotes: DataFrame, late_seconds: float = 60.0) -> DataFrame:
    """Per load: how long quotes took from quote time to receipt, once per seq.

    ``delay = received_at - ts`` in microseconds, reported in seconds; negative
    delays are early rows, delays over ``late_seconds`` late rows.
    """
    per_seq = (quotes.where(F.col("ts").isNotNull()).groupBy("run_id", "seq")
               .agg(F.min(micros("received_at") - micros("ts")).alias("_d")))
    d = F.col("_d")
    as_seconds = lambda c: (c.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return per_seq.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        as_seconds(F.min(d)).alias("min_delay_seconds"),
        as_seconds(F.max(d)).alias("max_delay_seconds"),
        F.count_if(d > F.lit(late_seconds * 1_000_000)).alias("late_rows"),
        F.count_if(d < 0).alias("early_rows"))


def distinct_identity_estimate(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per symbol: exact rows and a HyperLogLog++ estimate of distinct ``(ts, bid, ask)``.

    The sketch is merged map-side and has a fixed size per symbol; ``rsd`` 0.01
    keeps the estimate well inside 5% of the exact count.
    """
    return rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct("ts", "bid", "ask"), rsd).cast("double")
        .alias("identities_estimate"))


def spread_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per symbol and UTC day: exact tick count and approximate p50, p90 and p99 spread.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error is at
    most ``n / accuracy``, far inside ``0.01 * n + 1``, and every value it returns
    is a spread of the group.
    """
    q = F.percentile_approx("spread", [0.5, 0.9, 0.99], accuracy)
    return (ticks.groupBy("symbol", utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("tick_count"), q.alias("_q"))
            .select("symbol", "day", "tick_count",
                    F.col("_q")[0].cast("decimal(18,8)").alias("p50"),
                    F.col("_q")[1].cast("decimal(18,8)").alias("p90"),
                    F.col("_q")[2].cast("decimal(18,8)").alias("p99")))


def quality_gate(figures: DataFrame, limits: DataFrame) -> DataFrame:
    """Per symbol: whether duplicate groups, bad rows and gaps are within its limits.

    A symbol's limits are the row naming it, else the default row with a NULL
    symbol. The limits table is small and fixed, and adaptive
    execution picks its join; the single default row is read once and applied as literals.
    """
    defaults = limits.where(F.col("symbol").isNull()).limit(2).collect()
    if len(defaults) > 1:
        raise ValueError("quality limits hold more than one default row")
    # Of several limits for one symbol the one with the lowest id holds.
    named = (limits.where(F.col("symbol").isNotNull()).groupBy("symbol")
             .agg(*[F.min_by(c, "limit_id").alias("_l_" + c) for c in
                    ("limit_id", "max_duplicate_groups", "max_bad_ticks", "max_gaps")]))
    d = defaults[0] if defaults else None

    def pick(c):
        fallback = F.lit(d[c] if d is not None else None).cast("bigint")
        return F.when(F.col("_l_limit_id").isNotNull(), F.col("_l_" + c)).otherwise(fallback)

    out = figures.join(named, "symbol", "left")
    passed = ((F.col("duplicate_identity_groups") <= pick("max_duplicate_groups"))
              & (F.col("bad_tick_count") <= pick("max_bad_ticks"))
              & (F.col("gap_count_over_60s") <= pick("max_gaps")))
    return out.select("symbol", "duplicate_identity_groups", "bad_tick_count",
                      "gap_count_over_60s", pick("limit_id").alias("limit_id"),
                      F.coalesce(passed, F.lit(False)).alias("passed"))


def source_quality(by_run: DataFrame) -> DataFrame:
    """Per feed source: loads, rows and the share of invalid, missing-price, bad and
    repeated rows over all its loads (``quality_by_run`` rows as input)."""
    share = lambda c: (F.sum(c) / F.sum("rows")).cast("double")
    return by_run.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("loads"), F.sum("rows").alias("rows"),
        share("invalid").alias("invalid_share"), share("missing_price").alias("missing_price_share"),
        share("bad").alias("bad_share"), share("repeated_rows").alias("repeated_share"))
