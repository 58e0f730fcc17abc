"""The quote generator, idempotent ingest, upserts and incremental refresh."""

import pytest
from pyspark.sql import functions as F

from tests.edge_fixture import LATE_ROW, EDGE_ROWS, quotes_df
from tests.synthetic import synthetic_ticks
from tickbars.operators.bars import bars_1m, bars_15m
from tickbars.operators.ticks import stored_ticks
from tickbars.plans.build import build_bars, upsert_bars
from tickbars.plans.ingest import InvalidQuotesError, ingest_quotes, stored_tick_table
from tickbars.plans.store_jobs import close_runs, fresh_store, open_runs
from tickbars.schemas import BAR_1M_COLUMNS


def test_generator_counts_rows(spark):
    assert synthetic_ticks(spark, minutes=10, ticks_per_minute=6).count() == 60


def test_generator_rows_are_ordered_valid_quotes(spark):
    rows = synthetic_ticks(spark, minutes=5, ticks_per_minute=4).orderBy("seq").collect()
    assert [r.ts for r in rows] == sorted(r.ts for r in rows)
    assert {r.symbol for r in rows} == {"SYNTH_XAUUSD"}
    assert all(r.bid > 0 and r.ask > 0 and r.ask >= r.bid for r in rows)
    assert (rows[0].bid, rows[0].ask) == (1999.98, 2000.02)


def test_generator_rejects_non_positive_minutes(spark):
    with pytest.raises(ValueError, match="minutes"):
        synthetic_ticks(spark, minutes=0)


def test_generator_spreads_many_symbols(spark):
    df = synthetic_ticks(spark, symbols=["X", "Y", "Z"], minutes=3, ticks_per_minute=2)
    assert {r.symbol: r.n for r in df.groupBy("symbol").agg(F.count("*").alias("n")).collect()} \
        == {"X": 6, "Y": 6, "Z": 6}


def test_end_to_end_counts(spark):
    store = fresh_store(spark, "test-e2e")
    quotes = synthetic_ticks(spark, minutes=30, ticks_per_minute=4)
    open_runs(store, quotes)
    outcome = ingest_quotes(store, quotes)
    close_runs(store, outcome.counts)
    build_bars(store, dates=outcome.touched_dates)
    assert store.read("ingestion_runs").select("run_id").distinct().count() == 1
    assert store.read("ticks").count() == 120
    minute = store.read("bars_1m")
    assert minute.count() == 30
    assert {r.tick_count for r in minute.collect()} == {4}
    assert {str(r.avg_spread) for r in minute.collect()} == {"0.04250000"}
    quarter = store.read("bars_15m").collect()
    assert len(quarter) == 2 and {(r.source_bar_count, r.tick_count) for r in quarter} == {(15, 60)}
    ledger = store.read("ingestion_runs").orderBy("version").collect()
    assert [r.status for r in ledger] == ["running", "completed"]
    assert (ledger[-1].rows_received, ledger[-1].rows_inserted) == (120, 120)


def test_ingest_is_idempotent(spark):
    store = fresh_store(spark, "test-replay")
    first = ingest_quotes(store, quotes_df(spark))
    before = sorted(stored_tick_table(store).collect())
    again = ingest_quotes(store, quotes_df(spark))
    assert sorted(stored_tick_table(store).collect()) == before
    assert {r.run_id: r.inserted for r in first.counts.collect()} == {1: 4, 2: 2, 3: 1}
    assert {r.run_id: r.inserted for r in again.counts.collect()} == {1: 0, 2: 0, 3: 0}
    assert store.read("quarantine_ticks").count() == 3


def test_a_load_that_stopped_before_its_bars_gets_them_when_it_runs_again(spark):
    whole, stopped = fresh_store(spark, "test-whole"), fresh_store(spark, "test-stopped")
    build_bars(whole, dates=ingest_quotes(whole, quotes_df(spark)).touched_dates)
    ingest_quotes(stopped, quotes_df(spark))
    build_bars(stopped, dates=ingest_quotes(stopped, quotes_df(spark)).touched_dates)
    for table in ("bars_1m", "bars_15m"):
        bars = [sorted(s.read(table).drop("created_at").collect()) for s in (whole, stopped)]
        assert bars[0] and bars[0] == bars[1]


def test_partitioned_writes_leave_few_files_per_date(spark):
    store = fresh_store(spark, "test-files")
    ingest_quotes(store, quotes_df(spark).repartition(40))
    ticks = store.read("ticks")
    assert ticks.select(F.input_file_name()).distinct().count() == ticks.select("utc_date").distinct().count()


def test_ingest_can_refuse_invalid_batches(spark):
    store = fresh_store(spark, "test-refuse")
    with pytest.raises(InvalidQuotesError):
        ingest_quotes(store, quotes_df(spark), on_invalid="raise")
    assert store.read("ticks").count() == 0


def test_upsert_replaces_matching_keys_and_keeps_the_rest(spark):
    store = fresh_store(spark, "test-upsert")
    ticks = stored_ticks(quotes_df(spark))
    minute = bars_1m(ticks)
    upsert_bars(store, "bars_1m", minute.where(F.col("symbol") == "A"))
    first = {(r.symbol, r.bucket_ts): r.created_at for r in store.read("bars_1m").collect()}
    report = upsert_bars(store, "bars_1m", minute, report=True)
    assert {r.action for r in report.where(F.col("symbol") == "A").collect()} == {"update"}
    assert {r.action for r in report.where(F.col("symbol") == "B").collect()} == {"insert"}
    after = store.read("bars_1m").select(*BAR_1M_COLUMNS)
    assert sorted(after.collect()) == sorted(minute.collect())
    assert set(first) <= {(r.symbol, r.bucket_ts) for r in after.collect()}


def test_store_holds_a_table_only_after_a_write(spark):
    store = fresh_store(spark, "test-holds")
    assert not store.holds("ticks")
    assert store.read("ticks").count() == 0
    ingest_quotes(store, quotes_df(spark))
    assert store.holds("ticks") and not store.holds("bars_1m")


def test_upsert_with_known_dates_equals_collected_dates(spark):
    from tickbars.functions.timebins import utc_date

    minute = bars_1m(stored_ticks(quotes_df(spark)))
    dates = sorted(r[0] for r in minute.select(utc_date("bucket_ts")).distinct().collect())
    given, collected = fresh_store(spark, "test-dates-given"), fresh_store(spark, "test-dates-found")
    for store in (given, collected):
        upsert_bars(store, "bars_1m", minute.where(F.col("symbol") == "A"))
    upsert_bars(given, "bars_1m", minute, dates=dates)
    upsert_bars(collected, "bars_1m", minute)
    assert sorted(given.read("bars_1m").select(*BAR_1M_COLUMNS).collect()) \
        == sorted(collected.read("bars_1m").select(*BAR_1M_COLUMNS).collect()) \
        == sorted(minute.collect())


def test_refresh_of_touched_dates_equals_full_rebuild(spark):
    store = fresh_store(spark, "test-refresh")
    out = ingest_quotes(store, quotes_df(spark))
    build_bars(store, dates=out.touched_dates)
    late = ingest_quotes(store, quotes_df(spark, [LATE_ROW]))
    build_bars(store, dates=late.touched_dates)
    full = bars_1m(stored_ticks(quotes_df(spark, EDGE_ROWS + [LATE_ROW])))
    assert sorted(store.read("bars_1m").select(*BAR_1M_COLUMNS).collect()) == sorted(full.collect())
    assert sorted(store.read("bars_15m").select(*bars_15m(full).columns).collect()) \
        == sorted(bars_15m(full).collect())


def test_load_and_build_matches_the_reference_counts(spark):
    from datetime import datetime, timezone

    from tickbars.plans.runs import finish_run, load_and_build, start_run

    store = fresh_store(spark, "test-load-build")
    staged = synthetic_ticks(spark, minutes=30, ticks_per_minute=4).drop("run_id", "seq")
    counts = load_and_build(store, staged, "synthetic", "SYNTH_XAUUSD")
    assert counts == {"ingestion_runs": 1, "ticks": 120, "bars_1m": 30, "bars_15m": 2}
    ledger = store.read("ingestion_runs").orderBy("version").collect()
    assert [(r.version, r.status) for r in ledger] == [(1, "running"), (2, "completed")]
    assert (ledger[-1].rows_received, ledger[-1].rows_inserted, ledger[-1].rows_rejected) \
        == (120, 120, 0)
    seqs = [r.seq for r in store.read("ticks").collect()]
    assert len(set(seqs)) == 120 and min(seqs) >= 1
    second = start_run(store, "synthetic", "SYNTH_XAUUSD")
    assert second == 2
    when = datetime(2026, 1, 2, tzinfo=timezone.utc)
    finish_run(store, second, 5, 4, 1, "failed", now=when)
    finish_run(store, second, 6, 6, 0, now=when)
    from tickbars.operators.ledger import current_runs
    cur = {r.run_id: r for r in current_runs(store.read("ingestion_runs")).collect()}
    assert (cur[2].version, cur[2].status, cur[2].rows_received) == (3, "completed", 6)
    with pytest.raises(ValueError):
        finish_run(store, second, 1, 1, status="done")


def test_ordered_gap_report(spark):
    from tickbars.operators.gaps import tick_gaps
    from tickbars.operators.ticks import conformed_rows

    rows = tick_gaps(conformed_rows(quotes_df(spark)), ordered=True).collect()
    assert [r.current_ts for r in rows] == sorted(r.current_ts for r in rows)
