"""Streams resume on their store folder, and merges that stopped half way are finished."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.edge_fixture import quotes_df
from tests.synthetic import synthetic_ticks
from tickbars.operators.bars import bars_1m
from tickbars.operators.gaps import tick_gaps
from tickbars.operators.quality import QUALITY_COLUMNS, quality_figures
from tickbars.operators.ticks import conformed_rows, stored_ticks
from tickbars.plans.build import upsert_bars
from tickbars.plans.store_jobs import fresh_store
from tickbars.schemas import BAR_1M_COLUMNS, QUOTES, TICK_COLUMNS
from tickbars.streaming import jobs


def feed(spark):
    """Three hours of quotes in two parts: silences of the first are split by late quotes of the second."""
    quotes = (synthetic_ticks(spark, symbols=["X", "Y"], minutes=180, ticks_per_minute=1)
              .select(*[f.name for f in QUOTES.fields if f.name != "received_at"])
              .withColumn("received_at", F.col("ts")))
    minute = F.minute("ts")
    first = quotes.where((minute < 20) | (minute > 50)).unionByName(quotes.where(minute == 3))
    second = quotes.where(minute.isin(30, 31, 3))
    return first, second


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


EXPECTED = {
    jobs.stream_ingest_quotes_job: lambda q: stored_ticks(q).select(*TICK_COLUMNS),
    jobs.stream_bars_1m_job: lambda q: bars_1m(stored_ticks(q)).select(*BAR_1M_COLUMNS),
    jobs.stream_tick_gaps_job: lambda q: tick_gaps(conformed_rows(q)),
    jobs.stream_quality_summary_job: lambda q: quality_figures(conformed_rows(q)).select(*QUALITY_COLUMNS),
}


@pytest.mark.parametrize("job", list(EXPECTED), ids=lambda j: j.__name__)
def test_a_second_call_goes_on_where_the_first_stopped(spark, job):
    root = fresh_store(spark, "test-feed").root
    store_root = fresh_store(spark, "test-resumed").root
    for part in feed(spark):
        part.coalesce(1).write.mode("append").parquet(f"{root}/quotes.parquet")
        got = job(spark, root, store_root=store_root)
    want = EXPECTED[job](spark.read.schema(QUOTES).parquet(f"{root}/quotes.parquet"))
    assert rows(got) == rows(want) != []


def test_a_merge_that_stopped_while_replacing_files_is_finished(spark, monkeypatch):
    store = fresh_store(spark, "test-half-merge")
    minute = bars_1m(stored_ticks(quotes_df(spark)))
    upsert_bars(store, "bars_1m", minute)

    def stop(*_):
        raise RuntimeError("stopped")

    later = minute.withColumn("bucket_ts", F.col("bucket_ts") + F.expr("INTERVAL 1 SECOND"))
    with monkeypatch.context() as broken:
        broken.setattr(store, "overwrite_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            upsert_bars(store, "bars_1m", later)
    assert store.read("bars_1m").count() == minute.count()
    store.finish_merges("bars_1m")
    assert store.read("bars_1m").count() == 2 * minute.count()


def test_alarms_are_raised_while_the_silence_lasts_and_once(spark):
    root, store_root = (fresh_store(spark, f"test-{name}").root for name in ("arrivals", "alarms"))

    def at(seconds):
        return datetime(2026, 3, 2, tzinfo=timezone.utc) + timedelta(seconds=seconds)

    parts = [[("A", 0), ("B", 0), ("A", 60), ("B", 120)], [("B", 130), ("B", 130)], [("A", 300), (None, 900)]]
    # B is silent from 0 on, A from 60 on; both are known before either is heard again.
    expected = [{("A", 60): False, ("B", 0): True}, {("A", 60): True, ("B", 0): True},
                {("A", 60): True, ("B", 0): True, ("B", 130): True}]
    for part, alarms in zip(parts, expected):
        rows = [(None, None, symbol, at(s - 1), None, None, at(s)) for symbol, s in part]
        names = "seq long, run_id long, symbol string, ts timestamp, bid double, ask double, received_at timestamp"
        spark.createDataFrame(rows, names).coalesce(1).write.mode("append").parquet(f"{root}/quotes.parquet")
        got = jobs.silence_alarms_job(spark, root, store_root=store_root).select(
            "symbol", F.unix_seconds("silent_since") - int(at(0).timestamp()), F.unix_seconds("last_ts") - int(at(0).timestamp())).collect()
        assert sorted(map(tuple, got)) == sorted((symbol, s, s - 1) for (symbol, s), raised in alarms.items() if raised)


def test_windowed_bars_keep_the_first_arrival_and_drop_late_quotes(spark):
    root, store_root = (fresh_store(spark, f"test-{name}").root for name in ("windows", "windowed"))

    def quote(seq, run_id, minute, bid):
        at = datetime(2026, 3, 2, 10, tzinfo=timezone.utc) + timedelta(minutes=minute)
        return seq, run_id, "A", at, bid, bid + 2.0, at

    # Quote 2 repeats quote 1. Quote 5 comes after its minute was closed.
    parts = [[quote(2, 9, 0, 10.0), quote(1, 4, 0, 10.0), quote(3, 4, 0.5, 20.0), quote(4, 4, 30, 30.0)], [quote(5, 4, 0.7, 99.0), quote(6, 4, 60, 40.0)]]
    for part in parts:
        names = "seq long, run_id long, symbol string, ts timestamp, bid double, ask double, received_at timestamp"
        spark.createDataFrame(part, names).coalesce(1).write.mode("append").parquet(f"{root}/quotes.parquet")
        got = jobs.stream_windowed_bars_job(spark, root, store_root=store_root)
    minutes = got.where("bar_minutes = 1").orderBy("bucket_ts").select("open", "high", "close", "tick_count", "run_id").collect()
    assert [tuple(map(int, r)) for r in minutes] == [(11, 21, 21, 2, 4), (31, 31, 31, 1, 4)]


def test_only_ticks_of_open_windows_are_kept_for_the_next_batch(spark):
    store = fresh_store(spark, "test-open-ticks")
    quotes = (synthetic_ticks(spark, symbols=["X", "Y"], minutes=180, ticks_per_minute=1)
              .select(*[f.name for f in QUOTES.fields if f.name != "received_at"]).withColumn("received_at", F.col("ts")))
    quotes.coalesce(1).write.parquet(f"{store.root}/feed/quotes.parquet")
    jobs.stream_windowed_bars_job(spark, f"{store.root}/feed", store_root=store.root)
    # The last quote comes in minute 179, so windows from minute 165 on are open.
    kept = store.read("open_ticks").groupBy("symbol").count().collect()
    assert sorted(map(tuple, kept)) == [("X", 15), ("Y", 15)]
