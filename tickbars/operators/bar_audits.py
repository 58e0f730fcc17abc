"""Audits of bar tables: repeated keys, closes that disagree with ticks, missing minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.timebins import MICROS_PER_MINUTE, floor_time, micros


def duplicate_bars(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, each ``(symbol, bucket_ts)`` on several rows and its distinct versions.

    Versions are counted in two steps, per full row (``created_at`` ignored) and
    then per key, instead of a distinct aggregate.
    """
    parts = []
    for name, bars in tables.items():
        value_cols = [c for c in bars.columns if c not in ("created_at",)]
        versions = bars.groupBy(*value_cols).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(versions.groupBy("symbol", "bucket_ts")
                     .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("value_versions"))
                     .where(F.col("row_count") > 1)
                     .select(F.lit(name).alias("table_name"), "symbol", "bucket_ts",
                             "row_count", "value_versions"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bar_mismatches(stored: DataFrame, built: DataFrame) -> DataFrame:
    """Stored 1-minute bars off the minute grid or whose close is not the last tick mid.

    ``built`` holds the bars rebuilt from stored ticks; its close is the mid of
    the minute's last tick by ``(ts, seq)``. A stored row is compared with the
    minute holding its label, and NULL equals only NULL.
    """
    ref = built.select("symbol", F.col("bucket_ts").alias("_minute"),
                       F.col("close").alias("tick_close"))
    s = (stored.withColumn("off_grid", F.pmod(micros("bucket_ts"), F.lit(MICROS_PER_MINUTE)) != 0)
         .withColumn("_minute", floor_time("bucket_ts", MICROS_PER_MINUTE)))
    return (s.join(ref, ["symbol", "_minute"], "left")
            .where(F.col("off_grid") | ~F.col("close").eqNullSafe(F.col("tick_close")))
            .select("symbol", "bucket_ts", "created_at", "close", "tick_close", "off_grid"))


def incomplete_windows(bars: DataFrame, width_minutes: int = 15) -> DataFrame:
    """Windows with fewer minute bars than minutes, inside each symbol's span.

    Non-empty windows are found by grouping the bars (at most ``width_minutes``
    labels each, so the collected list is bounded). Empty windows lie between
    consecutive non-empty windows of a symbol and are generated from that gap
    alone, so complete stretches cost nothing.
    """
    width = width_minutes * MICROS_PER_MINUTE
    step = F.expr("INTERVAL 1 MINUTE")
    win_step = F.expr(f"INTERVAL {width_minutes} MINUTES")
    last_minute = F.expr(f"INTERVAL {width_minutes - 1} MINUTES")
    per_window = (bars.withColumn("_w", floor_time("bucket_ts", width))
                  .groupBy("symbol", "_w")
                  .agg(F.count(F.lit(1)).cast("int").alias("bar_count"),
                       F.collect_set("bucket_ts").alias("_present")))

    def all_minutes(w):
        return F.sequence(w, w + last_minute, step)

    partial = (per_window.where(F.col("bar_count") < width_minutes)
               .select("symbol", F.col("_w").alias("bucket_ts"), "bar_count",
                       F.array_sort(F.array_except(all_minutes(F.col("_w")), F.col("_present")))
                       .alias("missing_minutes")))
    order = Window.partitionBy("symbol").orderBy("_w")
    spans = (per_window.select("symbol", "_w", F.lag("_w").over(order).alias("_prev"))
             .where(F.col("_prev").isNotNull()
                    & (micros("_w") - micros("_prev") > F.lit(width))))
    # A silence is listed by day first, so no array holds more than a day of windows.
    first, last, day = F.col("_prev") + win_step, F.col("_w") - win_step, F.expr("INTERVAL 1 DAY")
    days = spans.select("symbol", first.alias("_first"), last.alias("_last"), F.explode(
        F.sequence(F.date_trunc("day", first), F.date_trunc("day", last), day)).alias("_day"))
    empty = (days.select("symbol", F.explode(F.sequence(
        F.greatest("_first", "_day"), F.least("_last", F.col("_day") + day - win_step), win_step)).alias("bucket_ts"))
             .select("symbol", "bucket_ts", F.lit(0).alias("bar_count"),
                     all_minutes(F.col("bucket_ts")).alias("missing_minutes")))
    return partial.unionByName(empty)


def bar_coverage(bars: DataFrame) -> DataFrame:
    """Per symbol and UTC day: minutes holding a 1-minute bar, minutes in the day's
    active span (first to last bar, inclusive) and the covered share."""
    from tickbars.functions.timebins import utc_date

    day = bars.groupBy("symbol", utc_date("bucket_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("minutes_with_bars"),
        F.min("bucket_ts").alias("first_bar_ts"), F.max("bucket_ts").alias("last_bar_ts"))
    span = ((micros("last_bar_ts") - micros("first_bar_ts")) / F.lit(MICROS_PER_MINUTE) + 1).cast("bigint")
    return (day.withColumn("span_minutes", span)
            .withColumn("coverage", (F.col("minutes_with_bars") / F.col("span_minutes")).cast("double"))
            .select("symbol", "day", "first_bar_ts", "last_bar_ts", "minutes_with_bars",
                    "span_minutes", "coverage"))


def bar_reconciliation(published: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Published bars that differ from the rebuilt bar of their symbol and minute, or have none.

    ``differing_columns`` names the columns whose values differ, a null being equal to a
    null only. Repeated published keys are compared one by one.
    """
    values = ["open", "high", "low", "close", "tick_count", "avg_spread", "run_id"]
    theirs = rebuilt.select("symbol", "bucket_ts", F.lit(True).alias("_has"),
                            *[F.col(c).alias(f"rebuilt_{c}") for c in values])
    has = F.col("_has").isNotNull()
    differing = F.concat(*[F.when(has & ~F.col(c).eqNullSafe(F.col(f"rebuilt_{c}")), F.array(F.lit(c)))
                           .otherwise(F.array().cast("array<string>")) for c in values])
    return (published.join(theirs, ["symbol", "bucket_ts"], "left")
            .select("symbol", "bucket_ts", "created_at", has.alias("has_rebuilt_bar"),
                    differing.alias("differing_columns"), *[f"rebuilt_{c}" for c in values])
            .where(~F.col("has_rebuilt_bar") | (F.size("differing_columns") > 0)))
