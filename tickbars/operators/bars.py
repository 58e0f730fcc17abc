"""Open/high/low/close bars of the mid price, and the rules a stored bar obeys.

1-minute bars come from ticks; every wider bar is a rollup of 1-minute bars,
so a wide bar's mean spread is the plain mean of its minutes' means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.prices import mean8
from tickbars.functions.rules import broken_rules
from tickbars.functions.timebins import MICROS_PER_MINUTE, floor_time, order_key
from tickbars.operators.ticks import RunConflictError, run_conflicts
from tickbars.schemas import BAR_1M_COLUMNS, ROLLUP_COLUMNS


def bars_1m(ticks: DataFrame, strict: bool = False) -> DataFrame:
    """1-minute bars of stored ticks (``symbol, ts, seq, mid, spread, run_id``).

    Buckets are half-open minutes labelled by their start. Open and close are
    the mids of the first and last tick by ``(ts, seq)``; the mean spread is
    exact, rounded once to 8 places; ``run_id`` is the largest contributing load.
    With ``strict``, a minute fed by two loads raises ``RunConflictError``
    instead of building.
    """
    if strict and run_conflicts(ticks).limit(1).count() > 0:
        raise RunConflictError("ticks of several loads share a symbol-minute; "
                               "see run_conflicts for the list")
    key = order_key("ts", "seq")
    return (ticks
            .groupBy("symbol", floor_time("ts", MICROS_PER_MINUTE).alias("bucket_ts"))
            .agg(F.min_by("mid", key).alias("open"),
                 F.max("mid").alias("high"),
                 F.min("mid").alias("low"),
                 F.max_by("mid", key).alias("close"),
                 F.count(F.lit(1)).cast("int").alias("tick_count"),
                 mean8(F.sum("spread"), F.count("spread")).alias("avg_spread"),
                 F.max("run_id").alias("run_id"))
            .select(*BAR_1M_COLUMNS))


def check_width(width_minutes: int) -> int:
    """A bar width in minutes that divides a day, so no bar spans two UTC dates."""
    if not isinstance(width_minutes, int) or width_minutes <= 0 or 1440 % width_minutes:
        raise ValueError(f"width_minutes must divide 1440, got {width_minutes!r}")
    return width_minutes


def rollup_bars(bars: DataFrame, width_minutes: int) -> DataFrame:
    """Roll 1-minute bars up into ``width_minutes`` bars counted from the epoch.

    Open of the earliest minute, close of the latest, extreme high and low, the
    number of minute bars, summed ticks, the unweighted mean of the minute
    spreads rounded once to 8 places, and the largest ``run_id``. Partial windows
    are kept. The bin gets its own name until after the aggregate, so first and
    last follow the minute labels.
    """
    check_width(width_minutes)
    return (bars
            .withColumn("_bin", floor_time("bucket_ts", width_minutes * MICROS_PER_MINUTE))
            .groupBy("symbol", "_bin")
            .agg(F.min_by("open", "bucket_ts").alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("close", "bucket_ts").alias("close"),
                 F.count(F.lit(1)).cast("int").alias("source_bar_count"),
                 F.sum("tick_count").cast("int").alias("tick_count"),
                 mean8(F.sum("avg_spread"), F.count("avg_spread")).alias("avg_spread"),
                 F.max("run_id").alias("run_id"))
            .withColumnRenamed("_bin", "bucket_ts")
            .select(*ROLLUP_COLUMNS))


def bars_15m(bars: DataFrame) -> DataFrame:
    """15-minute bars rolled up from 1-minute bars."""
    return rollup_bars(bars, 15)


def _bar_rules(with_source_count: bool):
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    rules = [("missing_open", o.isNull()), ("missing_high", h.isNull()),
             ("missing_low", lo.isNull()), ("missing_close", c.isNull())]
    if with_source_count:
        rules.append(("missing_source_bar_count", F.col("source_bar_count").isNull()))
    rules += [("missing_tick_count", F.col("tick_count").isNull()),
              ("missing_run_id", F.col("run_id").isNull()),
              ("open_not_positive", o <= 0), ("high_not_positive", h <= 0),
              ("low_not_positive", lo <= 0), ("close_not_positive", c <= 0),
              ("high_below_low", h < lo),
              ("open_outside_range", ~o.between(lo, h)),
              ("close_outside_range", ~c.between(lo, h))]
    if with_source_count:
        rules.append(("source_bar_count_not_positive", F.col("source_bar_count") <= 0))
    rules.append(("tick_count_not_positive", F.col("tick_count") <= 0))
    return rules


def bar_violations(bars: DataFrame) -> DataFrame:
    """Every bar with ``violations``, the bar rules it breaks, in rule order.

    Rolled-up bars (with ``source_bar_count``) also need a positive source count.
    A rule over a NULL value does not fire; ``avg_spread`` may be NULL.
    """
    rules = _bar_rules("source_bar_count" in bars.columns)
    return bars.withColumn("violations", broken_rules(rules))


def validate_bars(bars: DataFrame) -> DataFrame:
    """``symbol, bucket_ts, created_at, violations`` for each bar breaking a rule."""
    out = bar_violations(bars).where(F.size("violations") > 0)
    if "created_at" not in bars.columns:
        out = out.withColumn("created_at", F.lit(None).cast("timestamp"))
    return out.select("symbol", "bucket_ts", "created_at", "violations")
