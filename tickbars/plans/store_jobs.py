"""Jobs that write: each opens a fresh ``QuoteStore`` below the shared folder
(``spark.checkpoint.dir``), runs against it and returns the resulting table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tickbars.functions.timebins import MICROS_PER_MINUTE, floor_time, utc_date
from tickbars.operators import audits as A
from tickbars.operators import ledger as R
from tickbars.operators import quality as Q
from tickbars.operators.bars import bars_1m, bars_15m, validate_bars
from tickbars.operators.gaps import gap_stats
from tickbars.operators.outliers import quote_outliers
from tickbars.operators.sketches import tick_sketches, trailing_figures
from tickbars.operators.ticks import conformed_rows, stored_ticks, tick_violations
from tickbars.plans.build import build_bars, quarantine_bars, upsert_bars, written_bars
from tickbars.plans.compaction import compact_store
from tickbars.plans.corrections import backfill_gaps, unify_symbols, withdraw_failed_loads
from tickbars.plans.ingest import ingest_quotes, new_ticks, stored_tick_table
from tickbars.schemas import BAR_1M_COLUMNS, DATE_COL, TICK_COLUMNS, TICKS
from tickbars.session import new_job_dir
from tickbars.sources.layout import clustered_write, range_scan
from tickbars.sources.store import QuoteStore, import_bars
from tickbars.sources.tables import read_table

UTC = timezone.utc
INCREMENT_CUTOFF = datetime(2026, 3, 5, tzinfo=UTC)
RESTART_CUTOFF = datetime(2026, 3, 4, 12, tzinfo=UTC)


def fresh_store(spark: SparkSession, label: str) -> QuoteStore:
    return QuoteStore(spark, new_job_dir(spark, label))


def _received_before(quotes: DataFrame, cutoff: datetime) -> DataFrame:
    return quotes.where(F.col("received_at") < F.lit(cutoff))


def _received_from(quotes: DataFrame, cutoff: datetime) -> DataFrame:
    return quotes.where(F.col("received_at") >= F.lit(cutoff))


# --- ingestion ----------------------------------------------------------------------

def load_ticks_job(spark, root):
    """Ingest every load of the feed into an empty tick store and return the store."""
    store = fresh_store(spark, "load")
    ingest_quotes(store, read_table(spark, root, "quotes"))
    return stored_tick_table(store)


def refresh_sketches(store: QuoteStore, dates: list) -> None:
    """Summarise the stored ticks of ``dates`` anew; the summaries of other dates stay as they are."""
    store.overwrite_partitions("tick_sketches", tick_sketches(store.read("ticks", dates=dates)))


def daily_sketches_job(spark, root, days: int = 3):
    """Spread quantiles and distinct prices over the last ``days`` dates, from stored daily summaries."""
    store = fresh_store(spark, "sketches")
    refresh_sketches(store, ingest_quotes(store, read_table(spark, root, "quotes")).touched_dates)
    return trailing_figures(store.read("tick_sketches"), days)


def quarantine_ticks_job(spark, root):
    """Ingest the feed, diverting invalid quotes with their reasons to the quarantine
    table, and return that table; the tick table receives none of them."""
    store = fresh_store(spark, "quarantine")
    ingest_quotes(store, read_table(spark, root, "quotes"), on_invalid="quarantine")
    return store.read("quarantine_ticks").select("seq", "run_id", "symbol", "ts", "bid", "ask",
                                                  "violations")


def restart_ingest_job(spark, root, cutoff: datetime = RESTART_CUTOFF):
    """Ingest what arrived before ``cutoff``, stop, then ingest the whole feed again.

    The second pass skips every identity the first one stored, so the store
    ends equal to one uninterrupted load.
    """
    store = fresh_store(spark, "restart")
    quotes = read_table(spark, root, "quotes")
    ingest_quotes(store, _received_before(quotes, cutoff))
    ingest_quotes(store, quotes)
    return stored_tick_table(store)


def new_ticks_job(spark, root, cutoff: datetime = INCREMENT_CUTOFF):
    """Identities arriving from ``cutoff`` on that the store built before it lacks."""
    store = fresh_store(spark, "new-ticks")
    quotes = read_table(spark, root, "quotes")
    ingest_quotes(store, _received_before(quotes, cutoff))
    return (new_ticks(store, _received_from(quotes, cutoff))
            .select("seq", "run_id", "symbol", "ts", "bid", "ask", "mid", "spread"))


# --- bar upserts --------------------------------------------------------------------

def _upsert_into_stored(spark, root, table: str, name: str, new: DataFrame):
    store = fresh_store(spark, f"upsert-{name}")
    import_bars(store, name, read_table(spark, root, table))
    upsert_bars(store, name, new)
    return store.read(name).drop(DATE_COL)


def upsert_bars_1m_job(spark, root):
    """The stored 1-minute table after merging the bars built from the feed."""
    new = bars_1m(stored_ticks(read_table(spark, root, "quotes")))
    return _upsert_into_stored(spark, root, "minute_bars", "bars_1m", new)


def bars_1m_job(spark, root):
    """Upsert the feed's 1-minute bars into a table partitioned by UTC date; returns the table."""
    store = fresh_store(spark, "bars-1m")
    upsert_bars(store, "bars_1m", bars_1m(stored_ticks(read_table(spark, root, "quotes"))))
    return store.read("bars_1m").drop("created_at", DATE_COL)


def bars_15m_job(spark, root):
    """Upsert the feed's 15-minute bars into a table partitioned by UTC date; returns the table."""
    store = fresh_store(spark, "bars-15m")
    upsert_bars(store, "bars_15m", bars_15m(bars_1m(stored_ticks(read_table(spark, root, "quotes")))))
    return store.read("bars_15m").drop("created_at", DATE_COL)


def upsert_bars_15m_job(spark, root):
    """The stored 15-minute table after merging the 15-minute bars built from the feed."""
    new = bars_15m(bars_1m(stored_ticks(read_table(spark, root, "quotes"))))
    return _upsert_into_stored(spark, root, "quarter_bars", "bars_15m", new)


def written_bars_1m_job(spark, root):
    """The rows a 1-minute upsert writes, each marked insert or update."""
    new = bars_1m(stored_ticks(read_table(spark, root, "quotes")))
    return written_bars(new, read_table(spark, root, "minute_bars"))


def written_bars_15m_job(spark, root):
    """The rows a 15-minute upsert writes, each marked insert or update."""
    new = bars_15m(bars_1m(stored_ticks(read_table(spark, root, "quotes"))))
    return written_bars(new, read_table(spark, root, "quarter_bars"))


def build_bars_job(spark, root):
    """Refresh the stored 1-minute table from the feed, then the 15-minute table
    from the stored 1-minute table; returns the 15-minute table."""
    store = fresh_store(spark, "build")
    import_bars(store, "bars_1m", read_table(spark, root, "minute_bars"))
    import_bars(store, "bars_15m", read_table(spark, root, "quarter_bars"))
    outcome = ingest_quotes(store, read_table(spark, root, "quotes"))
    build_bars(store, dates=outcome.touched_dates)
    return store.read("bars_15m").drop(DATE_COL)


def refresh_touched_dates_job(spark, root, cutoff: datetime = INCREMENT_CUTOFF):
    """Build bars from quotes received before ``cutoff``, then rebuild only the
    UTC dates that later quotes add ticks to; returns the 1-minute table."""
    store = fresh_store(spark, "refresh")
    quotes = read_table(spark, root, "quotes")
    first = ingest_quotes(store, _received_before(quotes, cutoff))
    build_bars(store, dates=first.touched_dates)
    later = ingest_quotes(store, _received_from(quotes, cutoff))
    if later.touched_dates:
        build_bars(store, dates=later.touched_dates)
    return store.read("bars_1m").select(*BAR_1M_COLUMNS)


def gated_bars_job(spark, root):
    """Audit the feed, build 1-minute bars for symbols within their quality limits,
    check the built bars and store those that pass."""
    store = fresh_store(spark, "gated")
    quotes = read_table(spark, root, "quotes")
    gate = Q.quality_gate(Q.quality_figures(conformed_rows(quotes)),
                          read_table(spark, root, "quality_limits"))
    passing = store.stage(gate.where("passed").select("symbol"), "passing")
    ticks = stored_ticks(quotes).join(passing, "symbol", "left_semi")
    built = bars_1m(ticks).withColumn("created_at", F.current_timestamp())
    good = quarantine_bars(store, "bars_1m", built)
    store.append("bars_1m", good.withColumn(DATE_COL, utc_date("bucket_ts")))
    return store.read("bars_1m").select(*BAR_1M_COLUMNS)


def _validate_stored(spark, root, table: str, name: str):
    store = fresh_store(spark, f"validate-{name}")
    bars = read_table(spark, root, table)
    quarantine_bars(store, name, bars)
    return validate_bars(store.read(f"quarantine_{name}"))


def validate_minute_bars_job(spark, root):
    """Stored 1-minute bars breaking a bar rule, after moving them to quarantine."""
    return _validate_stored(spark, root, "minute_bars", "bars_1m")


def validate_quarter_bars_job(spark, root):
    """Stored 15-minute bars breaking a bar rule, after moving them to quarantine."""
    return _validate_stored(spark, root, "quarter_bars", "bars_15m")


# --- loads and the ledger -----------------------------------------------------------

def _store_with_ledger(spark, root, label):
    store = fresh_store(spark, label)
    store.append("ingestion_runs", read_table(spark, root, "feed_runs"))
    return store


def open_runs(store: QuoteStore, quotes: DataFrame, source_name: str = "quote_feed") -> DataFrame:
    """Append an opening ledger row for every load of ``quotes`` the ledger lacks."""
    entries = store.stage(R.new_run_entries(quotes, store.read("ingestion_runs"),
                                            F.current_timestamp(), source_name), "open")
    store.append("ingestion_runs", entries)
    return entries


def close_runs(store: QuoteStore, counts: DataFrame) -> DataFrame:
    """Append a finished version for every load in ``counts``; returns those versions."""
    ledger = store.read("ingestion_runs")
    now = F.current_timestamp()
    finished = R.finished_versions(counts, ledger, now)
    carried = R.current_runs(ledger).select("run_id", "source_name", "symbol", "started_at",
                                            "notes")
    rows = store.stage(finished.join(carried, "run_id", "left")
                       .withColumn("logged_at", F.col("finished_at")), "close")
    store.append("ingestion_runs", rows)
    return rows


def start_runs_job(spark, root):
    """Ledger entries opened for loads in the feed that the ledger does not know."""
    store = _store_with_ledger(spark, root, "start-runs")
    entries = open_runs(store, read_table(spark, root, "quotes"))
    return entries.select("run_id", "version", "source_name", "symbol", "started_at",
                          "finished_at", "status", "rows_received", "rows_inserted",
                          "rows_rejected")


def finish_runs_job(spark, root):
    """Finished ledger versions, with counters from ingesting the feed."""
    store = _store_with_ledger(spark, root, "finish-runs")
    outcome = ingest_quotes(store, read_table(spark, root, "quotes"))
    rows = close_runs(store, outcome.counts)
    return rows.select("run_id", "version", "status", "rows_received", "rows_inserted",
                       "rows_rejected", "finished_at")


def strict_load(store: QuoteStore, quotes: DataFrame) -> DataFrame:
    """Ingest every load whole or not at all.

    A load with an invalid quote is refused before anything is stored, so its quotes do not
    stand in the way of other loads that sent the same ones. Every load is closed in the ledger
    as completed or failed, and both bar widths are built from the accepted loads. Returns one
    row per load with its counters and the ``seq`` of its first invalid quote.
    """
    invalid = ~F.col("is_valid")
    loads = store.stage(tick_violations(quotes).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("received"), F.count_if(invalid).alias("invalid"),
        F.min(F.when(invalid, F.col("seq"))).alias("first_invalid_seq")), "checked-loads")
    open_runs(store, quotes)
    refused = loads.where("invalid > 0").select("run_id")
    outcome = ingest_quotes(store, quotes.join(refused, "run_id", "left_anti"))
    build_bars(store, dates=outcome.touched_dates)
    inserted = outcome.counts.select("run_id", "inserted")
    closed = close_runs(store, loads.join(inserted, "run_id", "left").withColumn(
        "inserted", F.coalesce("inserted", F.lit(0).cast("bigint"))))
    return (closed.select("run_id", "status", "rows_received", "rows_inserted", "rows_rejected")
            .join(loads.select("run_id", "first_invalid_seq"), "run_id"))


def strict_load_job(spark, root):
    """Load the feed into an empty store, refusing every load that holds an invalid quote."""
    return strict_load(fresh_store(spark, "strict"), read_table(spark, root, "quotes"))


def recover_loads(store: QuoteStore, quotes: DataFrame) -> DataFrame:
    """Load again every load that the ledger shows as failed or still running.

    Quotes that the store holds are skipped, invalid ones go to quarantine, the bars of the
    loads' minutes are rebuilt and each load is closed as completed. Returns one row per such
    load with its counters and the number of 1-minute bars it touched.
    """
    pending = store.stage(R.current_runs(store.read("ingestion_runs"))
                          .where(F.col("status").isin("failed", "running"))
                          .select("run_id", F.col("status").alias("previous_status")), "pending")
    again = quotes.join(pending, "run_id", "left_semi")
    minutes = (tick_violations(again).where("is_valid")
               .groupBy("run_id", "symbol", floor_time("ts", MICROS_PER_MINUTE).alias("_m"))
               .agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("run_id").agg(F.count(F.lit(1)).alias("bars_rebuilt")))
    outcome = ingest_quotes(store, again)
    build_bars(store, dates=outcome.touched_dates)
    # Invalid quotes are dealt with by the quarantine, so they do not fail the load again.
    counts = (pending.join(outcome.counts.select("run_id", "received", "inserted"), "run_id", "left")
              .na.fill(0, ["received", "inserted"]).withColumn("invalid", F.lit(0)))
    closed = close_runs(store, counts)
    return (closed.select("run_id", "version", "status", "rows_received", "rows_inserted", "rows_rejected")
            .join(pending, "run_id").join(minutes, "run_id", "left").na.fill(0, ["bars_rebuilt"])
            .select("run_id", "previous_status", "version", "status", "rows_received",
                    "rows_inserted", "rows_rejected", "bars_rebuilt"))


def recover_loads_job(spark, root):
    """Fill a store with the loads that the ledger does not show as pending, then recover the rest."""
    store = _store_with_ledger(spark, root, "recover")
    quotes = read_table(spark, root, "quotes")
    pending = (R.current_runs(store.read("ingestion_runs"))
               .where(F.col("status").isin("failed", "running")).select("run_id"))
    build_bars(store, dates=ingest_quotes(store, quotes.join(pending, "run_id", "left_anti")).touched_dates)
    return recover_loads(store, quotes)


def withdraw_failed_loads_job(spark, root):
    """Store the whole feed and its bars, then take the quotes of failed loads back out;
    returns the 1-minute bars that this changes."""
    store = _store_with_ledger(spark, root, "withdraw")
    outcome = ingest_quotes(store, read_table(spark, root, "quotes"), keep_deliveries=True)
    build_bars(store, dates=outcome.touched_dates)
    return withdraw_failed_loads(store)


def _store_with_bars(spark, root, label):
    """A store with the ticks of the whole feed and both bar widths."""
    store = fresh_store(spark, label)
    build_bars(store, dates=ingest_quotes(store, read_table(spark, root, "quotes")).touched_dates)
    return store


def unify_symbols_job(spark, root):
    """Store all spellings of each symbol under one name; returns the 1-minute bars that this changes."""
    return unify_symbols(_store_with_bars(spark, root, "unify"))


def backfill_gaps_job(spark, root):
    """Fill silences of the feed with plausible quotes of the backup feed; returns the changed 1-minute bars."""
    store = _store_with_bars(spark, root, "backfill")
    backup = store.stage(stored_ticks(read_table(spark, root, "backup_quotes")), "backup")
    # The store already holds the ticks of the main feed, whose prices count for the usual level.
    feeds = (store.read("ticks").select(backup.columns).withColumn("feed", F.lit("quotes"))
             .unionByName(backup.withColumn("feed", F.lit("backup_quotes"))))
    wrong = quote_outliers(feeds, store.stage).where("feed = 'backup_quotes'").select("seq")
    return backfill_gaps(store, backup.join(wrong, "seq", "left_anti"))


def store_compaction_job(spark, root, batches: int = 3):
    """Load the feed in ``batches`` of arrival, which leaves many small files, then compact the store."""
    store = fresh_store(spark, "compact")
    quotes = read_table(spark, root, "quotes")
    ends = quotes.select(F.percentile_approx("seq", [i / batches for i in range(1, batches)])).first()[0] or []
    for low, high in zip([None, *ends], [*ends, None]):
        part = quotes if low is None else quotes.where(F.col("seq") > low)
        outcome = ingest_quotes(store, part if high is None else part.where(F.col("seq") <= high))
        if outcome.touched_dates:
            build_bars(store, dates=outcome.touched_dates)
    return compact_store(store)


def end_to_end_load_job(spark, root):
    """Open runs, ingest the feed, build both bar widths and close the runs of an
    empty store; returns each table's row count."""
    store = fresh_store(spark, "end-to-end")
    quotes = read_table(spark, root, "quotes")
    open_runs(store, quotes)
    outcome = ingest_quotes(store, quotes)
    build_bars(store, dates=outcome.touched_dates)
    close_runs(store, outcome.counts)
    parts = [
        store.read("ingestion_runs").agg(F.count_distinct("run_id").alias("row_count"))
        .select(F.lit("ingestion_runs").alias("table_name"), "row_count"),
    ]
    for name in ("ticks", "bars_1m", "bars_15m"):
        parts.append(store.read(name).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- audits -------------------------------------------------------------------------

AUDIT_ORDER = ["tick_gaps", "duplicate_ticks", "bad_bid_ask"]


def record_audits(store: QuoteStore, rows: DataFrame) -> DataFrame:
    """Run the store-wide tick audits on conformed ``rows`` and append one finding each."""
    per_symbol = {
        "tick_gaps": gap_stats(rows).select("symbol", F.col("gap_count_over_60s").alias("n")),
        "duplicate_ticks": Q.duplicate_counts(rows)
        .select("symbol", F.col("duplicate_identity_groups").alias("n")),
        "bad_bid_ask": Q.bad_tick_counts(rows).select("symbol", F.col("bad_tick_count").alias("n")),
    }
    base = store.read("audits").agg(F.max("audit_id")).first()[0] or 0
    now = F.current_timestamp()
    out = None
    for i, name in enumerate(AUDIT_ORDER, start=1):
        f = (A.findings(per_symbol[name], name)
             .select(F.lit(base + i).cast("bigint").alias("audit_id"),
                     F.lit(None).cast("bigint").alias("run_id"),
                     "audit_name", "severity", "issue_count", "details",
                     now.alias("created_at")))
        out = f if out is None else out.unionByName(f)
    staged = store.stage(out, "findings")
    broken = A.validate_audits(staged)
    if broken.limit(1).count() > 0:
        raise ValueError("a new finding breaks the audit rules")
    store.append("audits", staged)
    return staged


def record_audits_job(spark, root):
    store = fresh_store(spark, "audits")
    store.append("audits", read_table(spark, root, "audit_log"))
    return record_audits(store, conformed_rows(read_table(spark, root, "quotes")))


# --- layout -------------------------------------------------------------------------

def clustered_write_job(spark, root):
    """Write the stored ticks clustered by date, symbol and time, and read them back."""
    path = new_job_dir(spark, "clustered") + "/ticks"
    clustered_write(stored_ticks(read_table(spark, root, "quotes")).select(*TICK_COLUMNS), path)
    return spark.read.parquet(path).select(*TICK_COLUMNS)


def range_scan_job(spark, root, symbols=None, start=datetime(2026, 3, 3, tzinfo=UTC),
                   end=datetime(2026, 3, 4, tzinfo=UTC), run_id=None):
    """Stored ticks for ``symbols`` (all by default) with ``start <= ts < end``."""
    path = new_job_dir(spark, "range") + "/ticks"
    clustered_write(stored_ticks(read_table(spark, root, "quotes")).select(*TICK_COLUMNS), path)
    schema = StructType([f for f in TICKS.fields if f.name in TICK_COLUMNS]
                          + [StructField(DATE_COL, DateType())])
    return range_scan(spark, path, schema, symbols, start, end, run_id).select(*TICK_COLUMNS)
