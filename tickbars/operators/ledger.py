"""The load ledger, the component status log and rows pointing to unknown loads.

The ledger is append-only: opening, finishing or failing a load appends a new
version of its row, and the row with the highest version is current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.rules import broken_rules
from tickbars.schemas import FEED_RUNS

RUN_STATUSES = ["running", "completed", "failed"]
COMPONENT_STATUSES = ["ready", "running", "failed", "disabled"]
LEDGER_COLUMNS = [f.name for f in FEED_RUNS.fields]


def current_runs(ledger: DataFrame) -> DataFrame:
    """Per run_id, its ledger row with the highest version, as stored."""
    cols = [c for c in LEDGER_COLUMNS if c in ledger.columns]
    latest = ledger.groupBy("run_id").agg(
        F.max_by(F.struct(*[c for c in cols if c != "run_id"]), "version").alias("_r"))
    return latest.select("run_id", *[F.col("_r." + c).alias(c) for c in cols if c != "run_id"])


def run_violations(current: DataFrame) -> DataFrame:
    """Current ledger rows with the rules they break, in order, and ``is_valid``."""
    rules = [
        ("status", ~F.coalesce(F.col("status").isin(RUN_STATUSES), F.lit(False))),
        ("rows_received", F.col("rows_received") < 0),
        ("rows_inserted", F.col("rows_inserted") < 0),
        ("rows_rejected", F.col("rows_rejected") < 0),
        ("finished_at", F.col("finished_at") < F.col("started_at")),
    ]
    return (current.withColumn("violations", broken_rules(rules))
            .withColumn("is_valid", F.size("violations") == 0))


def validate_runs(current: DataFrame) -> DataFrame:
    """``run_id, is_valid, violations`` for every current ledger row."""
    return run_violations(current).select("run_id", "is_valid", "violations")


def trusted_runs(current: DataFrame) -> DataFrame:
    """Current ledger rows that break no rule, for reports that rely on the ledger."""
    return run_violations(current).where("is_valid").drop("violations", "is_valid")


def unfinished_runs(current: DataFrame) -> DataFrame:
    """Loads whose current status is exactly ``running``."""
    return (current.where(F.col("status") == "running")
            .select("run_id", "source_name", "symbol", "started_at", "logged_at"))


def new_run_entries(quotes: DataFrame, ledger: DataFrame, now: Column,
                    source_name: str = "quote_feed") -> DataFrame:
    """Opening ledger rows for loads found in ``quotes`` that the ledger lacks.

    Version 1, status ``running``, zero counters, started at the load's first
    receipt; the symbol is that of the load's first quote.
    """
    per_run = quotes.groupBy("run_id").agg(
        F.min("received_at").alias("started_at"),
        F.min_by("symbol", "seq").alias("symbol"))
    known = ledger.select("run_id").distinct()
    zero = F.lit(0).cast("bigint")
    return (per_run.join(known, "run_id", "left_anti")
            .select("run_id", F.lit(1).alias("version"), F.lit(source_name).alias("source_name"),
                    "symbol", "started_at", F.lit(None).cast("timestamp").alias("finished_at"),
                    F.lit("running").alias("status"), zero.alias("rows_received"),
                    zero.alias("rows_inserted"), zero.alias("rows_rejected"),
                    F.lit(None).cast("string").alias("notes"), now.alias("logged_at")))


def finished_versions(outcome: DataFrame, ledger: DataFrame, now: Column) -> DataFrame:
    """Finished ledger versions from an ingest outcome (``ingest_run_counts`` shape).

    ``status`` is ``failed`` when the load had an invalid row, else ``completed``;
    the version is one above the load's highest, or 1. A load finished before
    is finished again, and the new version wins.
    """
    top = ledger.groupBy("run_id").agg(F.max("version").alias("_top"))
    return (outcome.join(top, "run_id", "left")
            .select("run_id",
                    (F.coalesce("_top", F.lit(0)) + 1).cast("int").alias("version"),
                    F.when(F.col("invalid") > 0, "failed").otherwise("completed").alias("status"),
                    F.col("received").alias("rows_received"),
                    F.col("inserted").alias("rows_inserted"),
                    (F.col("received") - F.col("inserted")).alias("rows_rejected"),
                    now.alias("finished_at")))


def run_reconciliation(current: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per load in the ledger or in quotes: reported vs. delivered row counts."""
    delivered = quotes.groupBy("run_id").agg(F.count(F.lit(1)).alias("_quote_rows"))
    diff = F.col("quote_rows") - F.col("ledger_received")
    return (current.select("run_id", "status", F.col("rows_received").alias("ledger_received"))
            .join(delivered, "run_id", "full")
            .withColumn("quote_rows", F.coalesce("_quote_rows", F.lit(0).cast("bigint")))
            .select("run_id", "status", "ledger_received", "quote_rows",
                    diff.alias("difference"),
                    F.coalesce(diff == 0, F.lit(False)).alias("matches")))


def orphan_rows(tables: dict[str, DataFrame], ledger: DataFrame) -> DataFrame:
    """``table_name, run_id, row_count`` for rows whose non-null run_id the ledger lacks.

    Each table is reduced to counts per run_id before the anti-join, so only one
    row per load takes part in the join however large the table.
    """
    known = ledger.select("run_id").distinct()
    parts = []
    for name, df in tables.items():
        per_run = (df.where(F.col("run_id").isNotNull()).groupBy("run_id")
                   .agg(F.count(F.lit(1)).alias("row_count")))
        parts.append(per_run.join(known, "run_id", "left_anti")
                     .select(F.lit(name).alias("table_name"), "run_id", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def component_state(log: DataFrame) -> DataFrame:
    """Per component: status, notes and time of its latest entry by
    ``(updated_at, entry_id)``, and its latest non-null success time."""
    latest = F.max_by(F.struct("status", "notes", "updated_at"),
                      F.struct("updated_at", "entry_id"))
    return (log.groupBy("component_name")
            .agg(latest.alias("_e"), F.max("last_success_at").alias("last_success_at"))
            .select("component_name", "_e.status", "_e.notes", "_e.updated_at",
                    "last_success_at"))


def validate_component_log(log: DataFrame) -> DataFrame:
    """Entries whose status is not exactly one of the allowed values."""
    ok = F.coalesce(F.col("status").isin(COMPONENT_STATUSES), F.lit(False))
    return log.where(~ok).select("entry_id", "component_name", "status")


def run_durations(current: DataFrame) -> DataFrame:
    """Per load's current version: how long it ran and how fast it received rows.

    ``duration_seconds`` is NULL while the load runs; ``rows_per_second`` is NULL
    when the duration is not positive.
    """
    from tickbars.functions.timebins import elapsed_seconds

    dur = F.when(F.col("finished_at").isNotNull(), elapsed_seconds("finished_at", "started_at"))
    return (current.withColumn("duration_seconds", dur)
            .withColumn("rows_per_second",
                        F.when(F.col("duration_seconds") > 0,
                               F.col("rows_received").cast("double")
                               / F.col("duration_seconds").cast("double")))
            .select("run_id", "source_name", "status", "started_at", "finished_at",
                    "rows_received", "duration_seconds", "rows_per_second"))
