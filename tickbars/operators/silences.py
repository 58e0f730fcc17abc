"""Periods in which nearly all symbols are silent at once.

The starts and ends of silences are swept in order of time. Running figures are kept within an
hour and joined by the totals of the hours before, so no window spans more than an hour's
events or one row per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.timebins import elapsed_seconds
from tickbars.operators.gaps import DEFAULT_THRESHOLD_SECONDS, gap_rows, with_slice


def _in_slice() -> Window:
    return Window.partitionBy("_slice").orderBy("ts")


def _slices() -> Window:
    """Over one row per hour that holds an event, however many symbols there are."""
    return Window.orderBy("_slice")


def silence_changes(rows: DataFrame, threshold_seconds: float = DEFAULT_THRESHOLD_SECONDS) -> DataFrame:
    """``ts, present, silent``: by how much the numbers of present and of silent symbols change at a time.

    A symbol is present from its first row to its last, and silent from a gap's start to its end.
    """
    def ends(df: DataFrame, start: str, end: str, present: int, silent: int) -> DataFrame:
        def change(ts: str, sign: int) -> Column:
            return F.struct(F.col(ts).alias("ts"), F.lit(sign * present).alias("present"), F.lit(sign * silent).alias("silent"))

        return df.select(F.explode(F.array(change(start, 1), change(end, -1))).alias("c")).select("c.*")

    spans = rows.groupBy("symbol").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    return (ends(spans, "first", "last", 1, 0)
            .unionByName(ends(gap_rows(rows, threshold_seconds), "previous_ts", "current_ts", 0, 1))
            .groupBy("ts").agg(F.sum("present").alias("present"), F.sum("silent").alias("silent")))


def _running(events: DataFrame, *names: str) -> DataFrame:
    """Replace each of ``names`` by its sum over all events up to this one."""
    so_far = _in_slice().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = _slices().rowsBetween(Window.unboundedPreceding, -1)
    before = events.groupBy("_slice").agg(*[F.sum(n).alias(n) for n in names]).select(
        "_slice", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_{n}_before") for n in names])
    return (events.join(before, "_slice")
            .withColumns({n: F.sum(n).over(so_far) + F.col(f"_{n}_before") for n in names})
            .drop(*[f"_{n}_before" for n in names]))


def shared_silences(changes: DataFrame, share: int = 95) -> DataFrame:
    """The longest unbroken periods in which at least ``share`` percent of the present symbols are silent.

    ``changes`` come from :func:`silence_changes`; they are read several times, so a large feed's
    should be stored first. ``max_silent`` is the largest number of symbols silent at once.
    """
    states = _running(with_slice(changes), "present", "silent").withColumn(
        "quiet", (F.col("present") > 0) & (F.col("silent") * 100 >= F.col("present") * share))
    edges = states.groupBy("_slice").agg(F.min("ts").alias("_first"), F.max_by("quiet", "ts").alias("_last_quiet")).select(
        "_slice", F.lead("_first").over(_slices()).alias("_next_first"), F.lag("_last_quiet").over(_slices()).alias("_quiet_before"))
    # Every state lasts until the next event; a period starts where the state before was not quiet.
    lasting = states.join(edges, "_slice").select(
        "_slice", "ts", "silent", "quiet", F.coalesce(F.lead("ts").over(_in_slice()), "_next_first").alias("until"),
        F.coalesce(F.lag("quiet").over(_in_slice()), "_quiet_before", F.lit(False)).alias("_before"))
    periods = _running(lasting.where("quiet").withColumn("period", (~F.col("_before")).cast("int")), "period")
    return periods.groupBy("period").agg(
        F.min("ts").alias("start_ts"), F.max("until").alias("end_ts"), F.max("silent").alias("max_silent")).select(
        "start_ts", "end_ts", elapsed_seconds("end_ts", "start_ts").alias("duration_seconds"), "max_silent")
