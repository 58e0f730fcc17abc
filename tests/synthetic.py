"""Deterministic quotes generated on the cluster with ``spark.range``.

For minute ``m`` and position ``i`` of ``n`` quotes per minute (both from 0):

- time: start + ``m`` minutes + ``int((60 / n) * i)`` seconds;
- centre: ``base + 0.015*m + 0.8*sin((m + i/n) / 3) + 0.002*i``;
- spread: 0.04 for even ``i``, 0.045 for odd;
- bid and ask: half a spread either side of the centre, rounded to 5 places.

Every symbol gets the same path. Rows are numbered by ``seq`` in symbol, minute
and position order.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.session import ensure_utc

DEFAULT_SYMBOL = "SYNTH_XAUUSD"
DEFAULT_START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def synthetic_ticks(spark: SparkSession, symbols=(DEFAULT_SYMBOL,), start_ts: datetime = DEFAULT_START,
                    minutes: int = 30, ticks_per_minute: int = 4,
                    base_price: float = 2000.0, run_id: int = 1) -> DataFrame:
    """Quotes ``seq, run_id, symbol, ts, bid, ask, received_at`` for every symbol.

    Raises ``ValueError`` naming the argument when ``minutes`` or
    ``ticks_per_minute`` is not positive. Prices are rounded half away from
    zero on the double's decimal form, which can differ from Python's ``round``
    on binary near-ties by one unit in the fifth place.
    """
    if minutes <= 0:
        raise ValueError("minutes must be positive")
    if ticks_per_minute <= 0:
        raise ValueError("ticks_per_minute must be positive")
    ensure_utc(spark)
    symbols = list(symbols)
    per_symbol = minutes * ticks_per_minute
    n = F.lit(ticks_per_minute)
    k = F.col("id")
    r = k % per_symbol
    m = (r / n).cast("long")
    i = r % n
    offset_s = F.floor(F.lit(60.0 / ticks_per_minute) * i)
    start_us = int(start_ts.timestamp() * 1_000_000)
    ts = F.timestamp_micros(F.lit(start_us) + m * 60_000_000 + offset_s * 1_000_000)
    centre = (F.lit(float(base_price)) + F.lit(0.015) * m
              + F.lit(0.8) * F.sin((m + i / n) / F.lit(3.0)) + F.lit(0.002) * i)
    half = F.when(i % 2 == 0, F.lit(0.04)).otherwise(F.lit(0.045)) / F.lit(2.0)
    symbol = F.element_at(F.array(*[F.lit(s) for s in symbols]),
                          (k / per_symbol).cast("int") + 1)
    return (spark.range(len(symbols) * per_symbol)
            .select(k.alias("seq"), F.lit(run_id).cast("bigint").alias("run_id"),
                    symbol.alias("symbol"), ts.alias("ts"),
                    F.round(centre - half, 5).alias("bid"), F.round(centre + half, 5).alias("ask"),
                    ts.alias("received_at")))
