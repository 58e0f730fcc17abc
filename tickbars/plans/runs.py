"""Single-load ledger calls and the open / ingest / close / build sequence.

The ledger is append-only: ``start_run`` appends version 1 of a new load,
``finish_run`` appends a finished version, and the highest version is current.
A load finished twice keeps the later finish; finishing an unknown load adds
its first version.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.operators.ledger import RUN_STATUSES, current_runs
from tickbars.plans.build import build_bars
from tickbars.plans.ingest import ingest_quotes
from tickbars.schemas import FEED_RUNS
from tickbars.sources.store import QuoteStore


def _now_col(now: datetime | None) -> Column:
    return F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()


def start_run(store: QuoteStore, source_name: str, symbol: str,
              now: datetime | None = None) -> int:
    """Open a new load for ``source_name`` and ``symbol``; returns its run_id.

    The id is one above the highest in the ledger. Opening loads assumes a
    single writer per store, as every other ledger write does.
    """
    top = store.read("ingestion_runs").agg(F.max("run_id")).first()[0]
    run_id = (top or 0) + 1
    ts = _now_col(now)
    row = (store.spark.range(1)
           .select(F.lit(run_id).cast("bigint").alias("run_id"), F.lit(1).alias("version"),
                   F.lit(source_name).alias("source_name"), F.lit(symbol).alias("symbol"),
                   ts.alias("started_at"), F.lit(None).cast("timestamp").alias("finished_at"),
                   F.lit("running").alias("status"),
                   *[F.lit(0).cast("bigint").alias(c)
                     for c in ("rows_received", "rows_inserted", "rows_rejected")],
                   F.lit(None).cast("string").alias("notes"), ts.alias("logged_at")))
    store.append("ingestion_runs", row)
    return run_id


def finish_run(store: QuoteStore, run_id: int, rows_received: int, rows_inserted: int,
               rows_rejected: int = 0, status: str = "completed",
               now: datetime | None = None) -> None:
    """Append a finished version of load ``run_id`` with the given counters."""
    if status not in RUN_STATUSES:
        raise ValueError(f"status must be one of {RUN_STATUSES}, not {status!r}")
    ledger = store.read("ingestion_runs").where(F.col("run_id") == F.lit(run_id))
    prior = current_runs(ledger).collect()
    ts = _now_col(now)
    base = prior[0].asDict() if prior else {"source_name": None, "symbol": None,
                                            "started_at": None, "notes": None, "version": 0}
    row = (store.spark.range(1)
           .select(F.lit(run_id).cast("bigint").alias("run_id"),
                   F.lit(base["version"] + 1).cast("int").alias("version"),
                   F.lit(base["source_name"]).cast("string").alias("source_name"),
                   F.lit(base["symbol"]).cast("string").alias("symbol"),
                   F.coalesce(F.lit(base["started_at"]).cast("timestamp"), ts).alias("started_at"),
                   ts.alias("finished_at"), F.lit(status).alias("status"),
                   F.lit(rows_received).cast("bigint").alias("rows_received"),
                   F.lit(rows_inserted).cast("bigint").alias("rows_inserted"),
                   F.lit(rows_rejected).cast("bigint").alias("rows_rejected"),
                   F.lit(base["notes"]).cast("string").alias("notes"), ts.alias("logged_at")))
    store.append("ingestion_runs", row.select(*[f.name for f in FEED_RUNS.fields]))


def load_and_build(store: QuoteStore, staged: DataFrame, source_name: str, symbol: str,
                   on_invalid: str = "quarantine") -> dict[str, int]:
    """Open a load, ingest ``staged`` under it, build both bar widths and close it.

    The load is marked failed when any staged row was invalid, or when ingest or bars stopped, so
    ``recover_loads`` finds it. Returns the row counts of the four tables.
    """
    run_id = start_run(store, source_name, symbol)
    try:
        outcome = ingest_quotes(store, staged, on_invalid=on_invalid, run_id=run_id)
        build_bars(store, dates=outcome.touched_dates)
    except Exception:
        finish_run(store, run_id, 0, 0, status="failed")
        raise
    c = outcome.counts.agg(*[F.coalesce(F.sum(x), F.lit(0)).alias(x)
                             for x in ("received", "inserted", "invalid")]).first()
    finish_run(store, run_id, c["received"], c["inserted"], c["received"] - c["inserted"],
               "failed" if c["invalid"] else "completed")
    return {
        "ingestion_runs": store.read("ingestion_runs").select("run_id").distinct().count(),
        "ticks": store.read("ticks").count(),
        "bars_1m": store.read("bars_1m").count(),
        "bars_15m": store.read("bars_15m").count(),
    }
