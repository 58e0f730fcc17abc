"""Queries without reference SQL, checked against brute force or exact figures."""

import json
from bisect import bisect_left, bisect_right
from datetime import timedelta

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickbars.operators.ticks import stored_ticks
from tickbars.plans import feed, logs, store_jobs
from tickbars.sources.tables import read_table
from tickbars.streaming import jobs as streams

SCALE = "sf0.01"


def test_validate_audits_matches_a_strict_json_parser(spark):
    root = data_dir(SCALE)
    got = {r.audit_id: list(r.violations) for r in logs.validate_audits_job(spark, root).collect()}
    expected = {}
    for r in read_table(spark, root, "audit_log").collect():
        v = []
        if r.severity not in ("info", "warning", "error"):
            v.append("severity")
        if r.issue_count is not None and r.issue_count < 0:
            v.append("issue_count")
        try:
            json.loads(r.details)
        except ValueError:
            v.append("details")
        if v:
            expected[r.audit_id] = v
    assert got == expected


def test_spread_quantiles_are_within_the_rank_error(spark):
    root = data_dir(SCALE)
    est = {(r.symbol, r.day): r for r in feed.spread_quantiles_job(spark, root).collect()}
    ticks = stored_ticks(read_table(spark, root, "quotes"))
    groups = {}
    for r in ticks.select("symbol", F.to_date("ts").alias("day"), "spread").collect():
        groups.setdefault((r.symbol, r.day), []).append(r.spread)
    assert set(groups) == set(est)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = est[key]
        assert row.tick_count == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (key, q, v)
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_daily_sketches_answer_for_several_dates(spark):
    root = data_dir(SCALE)
    got = {(r.symbol, r.day): r for r in store_jobs.daily_sketches_job(spark, root).collect()}
    groups = {}
    for r in stored_ticks(read_table(spark, root, "quotes")).select("symbol", F.to_date("ts").alias("day"), "bid", "ask", "spread").collect():
        groups.setdefault((r.symbol, r.day), []).append(r)
    assert set(groups) == set(got)
    for (symbol, day), row in got.items():
        ticks = [r for back in range(3) for r in groups.get((symbol, day - timedelta(days=back)), [])]
        spreads, prices = sorted(r.spread for r in ticks), {(r.bid, r.ask) for r in ticks}
        assert row.tick_count == len(ticks) and abs(row.distinct_prices - len(prices)) <= 0.05 * len(prices)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low, high = bisect_left(spreads, v) + 1, bisect_right(spreads, v)
            assert low <= high and max(low - q * len(ticks), q * len(ticks) - high) <= 0.01 * len(ticks) + 1


def test_adding_a_date_leaves_other_summaries_alone(spark):
    store = store_jobs.fresh_store(spark, "test-sketches")
    quotes = read_table(spark, data_dir("sf0.001"), "quotes")
    dates = store_jobs.ingest_quotes(store, quotes).touched_dates
    store_jobs.refresh_sketches(store, dates[:1])
    files = set(store.read("tick_sketches").inputFiles())
    store_jobs.refresh_sketches(store, dates[1:2])
    assert files < set(store.read("tick_sketches").inputFiles())


def test_distinct_identity_estimate_is_within_five_percent(spark):
    root = data_dir(SCALE)
    est = {r.symbol: r for r in feed.distinct_identity_estimate_job(spark, root).collect()}
    exact = (feed.conformed_of(spark, root).groupBy("symbol")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.count_distinct(F.struct("ts", "bid", "ask")).alias("n")).collect())
    assert len(exact) == len(est)
    for r in exact:
        assert est[r.symbol].rows == r.rows
        assert abs(est[r.symbol].identities_estimate - r.n) <= 0.05 * r.n


def test_record_audits_sums_the_per_symbol_figures(spark):
    root = data_dir(SCALE)
    found = {r.audit_name: r for r in store_jobs.record_audits_job(spark, root).collect()}
    assert set(found) == {"tick_gaps", "duplicate_ticks", "bad_bid_ask"}
    gaps = {r.symbol: r.gap_count_over_60s for r in feed.gap_stats_job(spark, root).collect()
            if r.gap_count_over_60s}
    dups = {r.symbol: r.duplicate_identity_groups for r in feed.duplicate_counts_job(spark, root).collect()}
    bad = {r.symbol: r.bad_tick_count for r in feed.bad_tick_counts_job(spark, root).collect()}
    for name, expected in (("tick_gaps", gaps), ("duplicate_ticks", dups), ("bad_bid_ask", bad)):
        row = found[name]
        assert json.loads(row.details) == expected
        assert row.issue_count == sum(expected.values())
        assert row.run_id is None and row.severity in ("info", "warning", "error")
    existing = {r.audit_id for r in read_table(spark, root, "audit_log").collect()}
    assert not ({r.audit_id for r in found.values()} & existing)


def test_start_and_finish_runs_follow_the_feed(spark):
    root = data_dir(SCALE)
    quotes = read_table(spark, root, "quotes")
    known = {r.run_id for r in read_table(spark, root, "feed_runs").select("run_id").distinct().collect()}
    in_feed = {r.run_id: r.first for r in quotes.groupBy("run_id")
               .agg(F.min("received_at").alias("first")).collect()}
    started = {r.run_id: r for r in store_jobs.start_runs_job(spark, root).collect()}
    assert set(started) == set(in_feed) - known
    for run_id, r in started.items():
        assert (r.version, r.status, r.rows_received, r.finished_at) == (1, "running", 0, None)
        assert r.started_at == in_feed[run_id]
    counts = {r.run_id: r for r in feed.ingest_run_counts_job(spark, root).collect()}
    finished = {r.run_id: r for r in store_jobs.finish_runs_job(spark, root).collect()}
    top = {r.run_id: r.v for r in read_table(spark, root, "feed_runs").groupBy("run_id")
           .agg(F.max("version").alias("v")).collect()}
    assert set(finished) == set(counts)
    for run_id, r in finished.items():
        c = counts[run_id]
        assert (r.rows_received, r.rows_inserted, r.rows_rejected) == (
            c.received, c.inserted, c.received - c.inserted)
        assert r.status == ("failed" if c.invalid else "completed")
        assert r.version == top.get(run_id, 0) + 1


def test_build_bars_rolls_up_the_stored_minutes(spark):
    root = data_dir(SCALE)
    built = store_jobs.build_bars_job(spark, root)
    cols = [c for c in built.columns if c != "created_at"]
    minute = store_jobs.upsert_bars_1m_job(spark, root)
    from tickbars.operators.bars import bars_15m
    expected = bars_15m(minute)
    fresh = built.join(expected.select("symbol", "bucket_ts"), ["symbol", "bucket_ts"], "left_semi")
    assert sorted(fresh.select(*cols).collect()) == sorted(expected.select(*cols).collect())


def test_windowed_stream_bars_agree_with_batch_bars(spark):
    root = data_dir(SCALE)
    out = streams.stream_windowed_bars_job(spark, root)
    batch = feed.bars_1m_of(spark, root)
    one = out.where("bar_minutes = 1").drop("bar_minutes", "source_bar_count")
    assert one.count() > 0
    assert one.join(batch, list(batch.columns), "left_anti").count() == 0
