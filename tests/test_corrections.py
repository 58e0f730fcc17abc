"""Corrections of a store and jobs that stop half way; all quotes are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tests.edge_fixture import quotes_df, t
from tickbars.operators.ledger import current_runs
from tickbars.operators.ticks import stored_ticks
from tickbars.plans.build import build_bars
from tickbars.plans.compaction import compact_store, compact_table, numbered_by_file, stored_files
from tickbars.plans.corrections import backfill_gaps, unify_symbols, withdraw_loads
from tickbars.plans.ingest import ingest_quotes, new_ticks
from tickbars.plans.runs import load_and_build
from tickbars.plans.store_jobs import recover_loads
from tickbars.sources.store import QuoteStore

# seq, run_id, symbol, ts, bid, ask
ROWS = [
    (1, 1, "A", t(0, 0, 0), 10.0, 10.2),
    (2, 1, "A", t(0, 0, 5), 11.0, 11.2),
    (3, 2, "A", t(0, 0, 0), 10.0, 10.2),   # load 2 delivers the first quote again
    (4, 3, "A", t(0, 0, 0), 10.0, 10.2),
    (5, 1, "A", t(0, 20, 0), 12.0, 12.2),  # the only quote of its quarter-hour
    (6, 2, "A", t(0, 40, 0), 13.0, 13.2),
    (7, 1, "B", t(0, 1, 0), 7.0, 7.2),     # the only quote of its symbol
]
TABLES = {"ticks": "received_at", "bars_1m": "created_at", "bars_15m": "created_at"}


def filled(spark, path, rows):
    store = QuoteStore(spark, str(path))
    build_bars(store, dates=ingest_quotes(store, quotes_df(spark, rows), keep_deliveries=True).touched_dates)
    return store


def contents(store):
    return {name: sorted(store.read(name).drop(stamp).collect(), key=repr) for name, stamp in TABLES.items()}


def runs(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "run_id long")


def test_a_withdrawn_load_leaves_what_others_delivered(spark, tmp_path):
    store = filled(spark, tmp_path / "a", ROWS)
    changes = {(r.symbol, r.bucket_ts.minute): (r.action, r.tick_count, r.run_id)
               for r in withdraw_loads(store, runs(spark, 1)).collect()}
    assert changes == {("A", 0): ("updated", 1, 2), ("A", 20): ("deleted", None, None), ("B", 1): ("deleted", None, None)}
    assert contents(store) == contents(filled(spark, tmp_path / "b", [r for r in ROWS if r[1] != 1]))
    assert withdraw_loads(store, runs(spark, 1)).count() == 0


def test_withdrawing_every_load_empties_the_dates(spark, tmp_path):
    store = filled(spark, tmp_path, ROWS)
    assert withdraw_loads(store, runs(spark, 1, 2, 3)).where("action != 'deleted'").count() == 0
    assert contents(store) == {name: [] for name in TABLES}


@pytest.mark.parametrize("stopped_at, stopped_table", [("merge", "ticks"), ("_replace_by_staged", "bars_1m")])
def test_a_withdrawal_that_stops_is_finished_by_a_rerun(spark, tmp_path, monkeypatch, stopped_at, stopped_table):
    store = filled(spark, tmp_path / "a", ROWS)
    usual = getattr(QuoteStore, stopped_at)

    def stopping(self, name, *args, **kwargs):
        if name == stopped_table:
            raise OSError("stopped for the test")
        return usual(self, name, *args, **kwargs)

    monkeypatch.setattr(QuoteStore, stopped_at, stopping)
    with pytest.raises(OSError):
        withdraw_loads(store, runs(spark, 1))
    monkeypatch.undo()
    withdraw_loads(store, runs(spark, 1))
    assert contents(store) == contents(filled(spark, tmp_path / "b", [r for r in ROWS if r[1] != 1]))


def test_compaction_rewrites_due_dates_once(spark, tmp_path, monkeypatch):
    store = QuoteStore(spark, str(tmp_path))
    later = [(s + 100, r, x, ts.replace(day=2), b, a) for s, r, x, ts, b, a in ROWS[:2]]
    for batch in (ROWS[:3], ROWS[3:], later):
        build_bars(store, dates=ingest_quotes(store, quotes_df(spark, batch)).touched_dates)
    held = contents(store)
    usual = QuoteStore._note
    with monkeypatch.context() as stopping:
        # The rows are staged and noted, but the old files are still in place.
        stopping.setattr(QuoteStore, "_note", lambda self, name, label, state: (usual(self, name, label, state), 1 / 0))
        with pytest.raises(ZeroDivisionError):
            compact_table(store, "ticks")
    assert contents(store) == held
    report = {(r.table_name, r.day.day): (r.row_count, r.files_before, r.files_after, r.rewritten)
              for r in compact_store(store).collect()}
    assert report["ticks", 2] == (2, 1, 1, False) and report["ticks", 1][2] == 1 and report["ticks", 1][0] == 5
    assert contents(store) == held
    assert compact_store(store).where("rewritten or files_before != files_after").count() == 0


def test_a_large_date_gets_several_files_of_even_size(spark, tmp_path):
    store = QuoteStore(spark, str(tmp_path))
    ticks = spark.range(40_000).select(
        F.col("id").alias("seq"), F.when(F.col("id") % 3 > 0, "HOT").otherwise("COLD").alias("symbol"), F.rand(1).alias("bid"),
        F.timestamp_seconds(F.lit(1767225600) + F.col("id") * 2).alias("ts"), F.lit("2026-01-01").alias("utc_date"))
    missing = [F.lit(None).alias(c) for c in ("tick_id", "run_id", "ask", "mid", "spread", "received_at")]
    for part in range(8):
        store.append("ticks", ticks.where(F.floor(F.col("seq") / 5000) == part).select("*", *missing))
    size = stored_files(store, "ticks").first()["bytes"]
    compact_table(store, "ticks", size // 3)
    sizes = [r[0] for r in store.read("ticks").select("_metadata.file_size", "_metadata.file_path").distinct().collect()]
    assert 2 <= len(sizes) <= 3 and min(sizes) > 0.8 * max(sizes)
    assert store.read("ticks").select("seq").distinct().count() == store.read("ticks").count() == 40_000


def test_loads_without_arrival_numbers_keep_all_their_invalid_quotes(spark, tmp_path):
    store = QuoteStore(spark, str(tmp_path))
    for minute in (0, 1):
        batch = quotes_df(spark, [(0, 1, "A", t(0, minute, 0), 2.0, 1.0), (0, 1, "A", t(0, minute, 5), 1.0, 2.0)])
        ingest_quotes(store, batch.drop("seq"))
    assert store.read("quarantine_ticks").count() == 2
    seqs = [r.seq for name in ("ticks", "quarantine_ticks") for r in store.read(name).select("seq").collect()]
    assert len(set(seqs)) == 4


def test_a_load_whose_bars_cannot_be_built_is_marked_failed(spark, tmp_path, monkeypatch):
    store = QuoteStore(spark, str(tmp_path))
    with monkeypatch.context() as stopping:
        stopping.setattr("tickbars.plans.runs.build_bars", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_and_build(store, quotes_df(spark, ROWS[:2]), "feed", "A")
    assert [r.status for r in current_runs(store.read("ingestion_runs")).collect()] == ["failed"]
    assert recover_loads(store, quotes_df(spark, ROWS[:2])).first().status == "completed"
    assert store.read("bars_1m").count() == 1


def test_all_spellings_of_a_symbol_become_one(spark, tmp_path):
    rows = [(1, 1, "A", t(0, 0, 0), 1.0, 2.0), (2, 1, "A", t(0, 0, 5), 1.0, 3.0), (3, 1, "a ", t(0, 0, 0), 1.0, 2.0),
            (4, 1, "a ", t(0, 3, 0), 1.0, 2.0), (5, 1, "B", t(0, 3, 0), 1.0, 2.0)]
    store = filled(spark, tmp_path / "a", rows)
    assert {(r.symbol, r.bucket_ts.minute, r.action) for r in unify_symbols(store).collect()} == {
        ("a ", 0, "deleted"), ("a ", 3, "deleted"), ("A", 3, "inserted")}
    assert contents(store) == contents(filled(spark, tmp_path / "b", [(s, r, x.strip().upper(), *rest) for s, r, x, *rest in rows]))
    assert unify_symbols(store).count() == 0


def test_only_quotes_of_several_loads_are_kept_as_deliveries(spark, tmp_path):
    store = filled(spark, tmp_path, ROWS)
    assert sorted(r.seq for r in store.read("deliveries").collect()) == [1, 3, 4]
    # Load 9 delivers a quote that load 2 brought alone.
    ingest_quotes(store, quotes_df(spark, [(9, 9, "A", t(0, 40, 0), 13.0, 13.2)]), keep_deliveries=True)
    assert sorted(r.seq for r in store.read("deliveries").collect()) == [1, 3, 4, 6, 9]
    withdraw_loads(store, runs(spark, 2))
    assert [r.run_id for r in store.read("ticks").where(F.minute("ts") == 40).collect()] == [9]


def test_new_ticks_are_found_with_one_shuffle(spark, tmp_path):
    store = filled(spark, tmp_path, ROWS[:3])
    found = new_ticks(store, quotes_df(spark, ROWS))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(r.seq for r in found.collect()) == [5, 6, 7]


def test_rows_are_numbered_by_file_without_a_shuffle(spark, tmp_path):
    store = filled(spark, tmp_path, ROWS)
    day = store.read("ticks").first().utc_date
    numbered = numbered_by_file(store.read("ticks"), spark.createDataFrame([(day, 2, 3)], "day date, wanted long, first long"))
    assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()
    # A has four of the five ticks, so B starts the second file.
    assert {(r.symbol, r.file_number) for r in numbered.collect()} == {("A", 3), ("B", 4)}


def test_backfilled_ticks_leave_the_stored_files_alone(spark, tmp_path, monkeypatch):
    store = filled(spark, tmp_path, ROWS)

    def files():
        return {r[0] for r in store.read("ticks").select("_metadata.file_path").distinct().collect()}

    held, backup = files(), stored_ticks(quotes_df(spark, [(50, 5, "A", t(0, 10, 0), 9.0, 9.2), (51, 5, "A", t(0, 50, 0), 9.0, 9.2)]))
    usual = QuoteStore.append
    with monkeypatch.context() as stopping:
        stopping.setattr(QuoteStore, "append", lambda self, name, *a, **k: 1 / 0 if name == "ticks" else usual(self, name, *a, **k))
        with pytest.raises(ZeroDivisionError):
            backfill_gaps(store, backup)
    store.finish_merges("ticks")
    assert held < files() and store.read("ticks").where("run_id = 5").count() == 1
    assert backfill_gaps(store, backup).count() == 0


def test_renaming_a_symbol_does_not_shuffle_the_other_ticks(spark, tmp_path, monkeypatch):
    store, plans, usual = filled(spark, tmp_path, [*ROWS, (8, 1, "b", t(0, 2, 0), 7.0, 7.2)]), [], QuoteStore.merge

    def merge(self, name, *args, kept=None, **kwargs):
        if name == "ticks":
            plans.append(kept._jdf.queryExecution().executedPlan().toString())
        return usual(self, name, *args, kept=kept, **kwargs)

    monkeypatch.setattr(QuoteStore, "merge", merge)
    unify_symbols(store)
    assert len(plans) == 1 and "hashpartitioning" not in plans[0]
    assert {r.symbol for r in store.read("ticks").collect()} == {"A", "B"}
