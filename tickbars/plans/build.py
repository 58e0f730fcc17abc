"""Bar builds and upserts into a ``QuoteStore``.

An upsert inserts new ``(symbol, bucket_ts)`` keys, replaces every stored row
of a matching key by the one new bar, and never deletes: stored bars whose key
gets no new bar are carried through unchanged. Only the UTC dates the new bars
touch are rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.timebins import utc_date
from tickbars.operators.bars import bar_violations, bars_1m, bars_15m
from tickbars.schemas import BAR_KEY, DATE_COL
from tickbars.sources.store import QuoteStore


def written_bars(new_bars: DataFrame, stored: DataFrame) -> DataFrame:
    """New bars marked ``update`` when a stored row has the same key, else ``insert``.

    Keys compare exactly, so a stored label off the minute grid matches nothing.
    """
    keys = stored.select(*BAR_KEY).distinct().withColumn("_hit", F.lit(True))
    return (new_bars.join(keys, BAR_KEY, "left")
            .withColumn("action", F.when(F.col("_hit"), "update").otherwise("insert"))
            .drop("_hit"))


def upsert_bars(store: QuoteStore, name: str, new_bars: DataFrame,
                now: Column | None = None, report: bool = False,
                dates: list | None = None) -> DataFrame | None:
    """Merge ``new_bars`` into the store table ``name``.

    ``dates``, when given, must hold every UTC date of ``new_bars`` (a caller
    that built them from those dates knows it); otherwise the dates are
    collected from the new bars. The new bars are staged once, since the merge
    reads them twice and rebuilding them would scan the ticks again. The merged
    dates are staged before the overwrite, so a failed overwrite is rerun from
    the staged rows. With ``report``, the rows written, marked insert or
    update, are staged before the write and returned.
    """
    now = now if now is not None else F.current_timestamp()
    value_cols = [f.name for f in store.schema(name).fields
                  if f.name not in ("created_at", DATE_COL)]
    new = store.stage(new_bars.select(*value_cols)
                      .withColumn("created_at", now)
                      .withColumn(DATE_COL, utc_date("bucket_ts")), "new-bars")
    if dates is None:
        dates = store.touched_dates(new, "bucket_ts")
    written = None
    if report:
        store.finish_merges(name)
        written = store.stage(written_bars(new.drop("created_at", DATE_COL),
                                           store.read(name, dates=dates)), "written")
    store.merge(name, new, BAR_KEY, dates)
    return written


def build_bars(store: QuoteStore, dates: list | None = None, now: Column | None = None,
               strict: bool = False, report: bool = False) -> dict[str, DataFrame | None]:
    """Refresh 1-minute bars from stored ticks, then 15-minute bars from the stored
    1-minute table, for ``dates`` (all dates when None).

    Neither width crosses a UTC midnight, so the dates of the ticks are the
    dates of both bar tables that change.
    """
    ticks = store.read("ticks", dates=dates)
    written_1m = upsert_bars(store, "bars_1m", bars_1m(ticks, strict=strict), now, report, dates)
    minute = store.read("bars_1m", dates=dates)
    written_15m = upsert_bars(store, "bars_15m", bars_15m(minute), now, report, dates)
    return {"bars_1m": written_1m, "bars_15m": written_15m}


def quarantine_bars(store: QuoteStore, name: str, bars: DataFrame) -> DataFrame:
    """Split bars by the bar rules: failing rows go to the bar quarantine table.

    Returns the bars that pass.
    """
    checked = store.stage(bar_violations(bars), "checked-bars")
    failing = checked.where(F.size("violations") > 0).withColumn(DATE_COL, utc_date("bucket_ts"))
    store.append(f"quarantine_{name}", failing)
    return checked.where(F.size("violations") == 0).drop("violations")
