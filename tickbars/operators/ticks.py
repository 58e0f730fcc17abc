"""Quote conforming, tick rules and first-arrival deduplication.

A quote row becomes a stored tick when it passes the tick rules and is the
lowest-``seq`` row of its identity ``(symbol, ts, bid, ask)`` after rounding.
``seq`` is the arrival number, so "lowest seq" means "first to arrive".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.prices import (
    mid_price,
    price_positive,
    price_present,
    prices_not_crossed,
    quote_spread,
    to_price,
)
from tickbars.functions.rules import broken_rules
from tickbars.functions.timebins import MICROS_PER_MINUTE, floor_time
from tickbars.schemas import IDENTITY, TICK_COLUMNS

# Tick rules, in the order their names appear in a violations list.
TICK_RULES = ["missing_symbol", "missing_ts", "missing_bid", "missing_ask",
              "bid_not_positive", "ask_not_positive", "ask_below_bid"]


def conform_ticks(quotes: DataFrame) -> DataFrame:
    """Every quote row with exact prices and derived mid and spread; nothing dropped.

    ``bid`` and ``ask`` become ``decimal(18,8)``, NULL when missing, not finite or
    out of range; ``mid`` and ``spread`` are NULL unless both prices are present.
    """
    return (quotes
            .withColumn("bid", to_price("bid"))
            .withColumn("ask", to_price("ask"))
            .withColumn("mid", mid_price())
            .withColumn("spread", quote_spread())
            .select("seq", "run_id", "symbol", "ts", "bid", "ask", "mid", "spread",
                    "received_at"))


def conformed_rows(quotes: DataFrame) -> DataFrame:
    """Quote rows with a symbol and a time, prices rounded; repeats are kept.

    This is the population every feed audit counts: nothing is deduplicated or
    validated beyond having a symbol and a time.
    """
    return (quotes
            .where(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
            .withColumn("bid", to_price("bid"))
            .withColumn("ask", to_price("ask")))


def is_bad_quote(bid="bid", ask="ask"):
    """A present price that is not positive, or an ask below the bid.

    A missing price alone is not bad: the comparisons are NULL and do not fire.
    """
    bid, ask = F.col(bid), F.col(ask)
    return F.coalesce((bid <= 0) | (ask <= 0) | (ask < bid), F.lit(False))


def valid_tick(symbol="symbol", ts="ts", bid="bid", ask="ask"):
    """True when every tick rule holds, stated on the raw doubles.

    It equals the rules on the rounded prices, but the price cast only runs for
    rare rows (huge or crossed prices), so a filter on validity stays cheap
    after the optimizer pushes it below the rounding projection.
    """
    return F.coalesce(F.col(symbol).isNotNull() & F.col(ts).isNotNull()
                      & price_present(bid) & price_present(ask)
                      & price_positive(bid) & price_positive(ask)
                      & prices_not_crossed(bid, ask), F.lit(False))


def tick_violations(quotes: DataFrame) -> DataFrame:
    """Quote rows with rounded prices ``rbid``/``rask`` and their broken tick rules.

    Raw columns pass through unchanged. ``is_valid`` is the plain conjunction of
    the rules; ``violations`` lists the broken ones in ``TICK_RULES`` order and is
    only built for invalid rows (empty otherwise), so validity checks on large
    feeds never materialise lists.
    """
    df = quotes.withColumn("rbid", to_price("bid")).withColumn("rask", to_price("ask"))
    b, a = F.col("rbid"), F.col("rask")
    rules = [
        ("missing_symbol", F.col("symbol").isNull()),
        ("missing_ts", F.col("ts").isNull()),
        ("missing_bid", b.isNull()),
        ("missing_ask", a.isNull()),
        ("bid_not_positive", b <= 0),
        ("ask_not_positive", a <= 0),
        ("ask_below_bid", a < b),
    ]
    df = df.withColumn("is_valid", valid_tick())
    return df.withColumn("violations",
                         F.when(F.col("is_valid"), F.array().cast("array<string>"))
                         .otherwise(broken_rules(rules)))


def validate_ticks(quotes: DataFrame) -> DataFrame:
    """``seq, is_valid, violations`` for every quote row, repeated rows included."""
    return tick_violations(quotes).select("seq", "is_valid", "violations")


def quarantine_ticks(quotes: DataFrame) -> DataFrame:
    """Invalid quote rows with their raw prices and the list of rules they break."""
    return (tick_violations(quotes).where(~F.col("is_valid"))
            .select("seq", "run_id", "symbol", "ts", "bid", "ask", "violations"))


def valid_quotes(quotes: DataFrame) -> DataFrame:
    """Valid quote rows with rounded prices, other columns unchanged."""
    return (tick_violations(quotes).where(F.col("is_valid"))
            .drop("bid", "ask", "violations", "is_valid")
            .withColumnRenamed("rbid", "bid").withColumnRenamed("rask", "ask"))


def with_mid_spread(ticks: DataFrame) -> DataFrame:
    """Add the exact ``mid`` and ``spread`` of each tick."""
    return ticks.withColumn("mid", mid_price()).withColumn("spread", quote_spread())


def first_arrivals(valid: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per identity (plus ``by`` columns), the row with the lowest ``seq``.

    ``min(seq)`` and ``min_by(x, seq)`` keep a hash aggregate with a map-side
    combine, so a heavily replayed identity is collapsed before the shuffle.
    Exact copies share ``seq`` and so collapse to one row as well.
    """
    keys = (by or []) + IDENTITY
    agg = [F.min("seq").alias("seq")]
    for c in ("run_id", "received_at"):
        if c in valid.columns and c not in keys:
            agg.append(F.min_by(c, "seq").alias(c))
    return valid.groupBy(*keys).agg(*agg)


def stored_ticks(quotes: DataFrame) -> DataFrame:
    """The tick store a full idempotent load of ``quotes`` produces.

    One row per identity among valid quotes, the first arrival winning, with
    ``tick_id`` equal to ``seq``: unique, increasing with arrival, and stable
    under reloads.
    """
    ticks = with_mid_spread(first_arrivals(valid_quotes(quotes)))
    return ticks.withColumn("tick_id", F.col("seq")).select(*TICK_COLUMNS, "received_at")


def dedup_ticks(quotes: DataFrame) -> DataFrame:
    """Within each load, the first arrival of every valid identity.

    The same identity delivered by two loads gives two rows; two prices at one
    time are two identities and are both kept.
    """
    return (with_mid_spread(first_arrivals(valid_quotes(quotes), by=["run_id"]))
            .select("seq", "run_id", "symbol", "ts", "bid", "ask", "mid", "spread"))


def run_conflicts(ticks: DataFrame) -> DataFrame:
    """Symbol-minutes whose stored ticks come from two or more loads.

    Counted in two aggregation steps, per (symbol, minute, run) and then per
    (symbol, minute), instead of a distinct count.
    """
    per_run = (ticks.withColumn("bucket_ts", floor_time("ts", MICROS_PER_MINUTE))
               .groupBy("symbol", "bucket_ts", "run_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_run.groupBy("symbol", "bucket_ts")
            .agg(F.min("run_id").alias("min_run_id"), F.max("run_id").alias("max_run_id"),
                 F.count(F.lit(1)).alias("run_count"), F.sum("n").alias("tick_count"))
            .where(F.col("run_count") >= 2))


class RunConflictError(ValueError):
    """A strict bar build met a symbol-minute fed by more than one load."""


def late_ticks(ticks: DataFrame) -> DataFrame:
    """Stored ticks that arrived after a tick of a later minute of their symbol.

    Per symbol-minute the earliest arrival is aggregated first. The first arrival
    of any later minute is then a suffix minimum, taken in two bounded windows:
    over the minutes of one UTC day (at most 1440 rows) and over the symbol's
    days. A tick is late when that arrival came before it.
    """
    from tickbars.functions.timebins import utc_date

    t = ticks.withColumn("bucket_ts", floor_time("ts", MICROS_PER_MINUTE))
    minute_first = (t.groupBy("symbol", "bucket_ts")
                    .agg(F.min("seq").alias("_first"))
                    .withColumn("_day", utc_date("bucket_ts")))
    in_day = (Window.partitionBy("symbol", "_day").orderBy(F.col("bucket_ts").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    later_in_day = minute_first.withColumn("_later_in_day", F.min("_first").over(in_day))
    day_first = minute_first.groupBy("symbol", "_day").agg(F.min("_first").alias("_day_first"))
    later = (Window.partitionBy("symbol").orderBy(F.col("_day").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    later_days = day_first.select("symbol", "_day", F.min("_day_first").over(later).alias("_later_days"))
    first_later = (later_in_day.join(later_days, ["symbol", "_day"])
                   .select("symbol", "bucket_ts",
                           F.least("_later_in_day", "_later_days").alias("first_later_seq")))
    return (t.join(first_later, ["symbol", "bucket_ts"])
            .where(F.col("first_later_seq") < F.col("seq"))
            .select("seq", "run_id", "symbol", "ts", "bucket_ts", "first_later_seq"))
