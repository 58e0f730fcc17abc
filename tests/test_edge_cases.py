"""Exact values on the hand-worked edge feed."""

import datetime as dt

import pytest

from tests.edge_fixture import (
    EXPECTED_BARS_15M,
    EXPECTED_BARS_1M,
    EXPECTED_GAPS,
    LATE_ROW,
    EDGE_ROWS,
    quotes_df,
    t,
)
from tickbars.operators.bars import bars_1m, bars_15m, rollup_bars, validate_bars
from tickbars.operators.gaps import gap_stats, previous_tick, tick_gaps
from tickbars.operators.loads import ingest_run_counts
from tickbars.operators.quality import bad_tick_counts, duplicate_counts
from tickbars.operators.ticks import (
    RunConflictError,
    conformed_rows,
    quarantine_ticks,
    run_conflicts,
    stored_ticks,
)


def utc(v):
    return v.replace(tzinfo=dt.timezone.utc) if v.tzinfo is None else v


def keyed(df, n_key=2):
    out = {}
    for r in df.collect():
        vals = tuple(r)
        out[(vals[0], utc(vals[1]))] = vals[n_key:]
    return out


def test_one_minute_bars(spark):
    got = keyed(bars_1m(stored_ticks(quotes_df(spark))))
    assert got == EXPECTED_BARS_1M


def test_fifteen_minute_bars_are_unweighted_rollups(spark):
    got = keyed(bars_15m(bars_1m(stored_ticks(quotes_df(spark)))))
    assert got == EXPECTED_BARS_15M


def test_rollup_at_fifteen_equals_bars_15m(spark):
    minute = bars_1m(stored_ticks(quotes_df(spark)))
    assert sorted(rollup_bars(minute, 15).collect()) == sorted(bars_15m(minute).collect())


def test_rollup_width_must_divide_a_day(spark):
    minute = bars_1m(stored_ticks(quotes_df(spark)))
    with pytest.raises(ValueError):
        rollup_bars(minute, 7)


def test_gaps_measured_in_microseconds(spark):
    rows = conformed_rows(quotes_df(spark))
    got = {(r.symbol, utc(r.previous_ts), utc(r.current_ts), r.gap_seconds)
           for r in tick_gaps(rows).collect()}
    assert got == EXPECTED_GAPS
    stats = {r.symbol: (r.gap_count_over_60s, r.max_gap_seconds) for r in gap_stats(rows).collect()}
    assert stats["A"][0] == 2 and str(stats["A"][1]) == "749.999999"
    assert stats["B"][0] == 0 and stats["B"][1] == 0


def test_gaps_do_not_depend_on_slice_width(spark):
    rows = conformed_rows(quotes_df(spark))
    base = sorted(tick_gaps(rows).collect())
    for width in (1, 5, 1440):
        assert sorted(tick_gaps(rows, slice_minutes=width).collect()) == base


def test_previous_tick_orders_ties_by_seq(spark):
    rows = conformed_rows(quotes_df(spark)).select("seq", "symbol", "ts")
    got = {r.seq: r.previous_ts for r in previous_tick(rows, slice_minutes=1).collect()}
    assert got[1] is None and utc(got[2]) == t(0, 0, 0)
    assert utc(got[6]) == t(0, 1, 30) and utc(got[7]) == t(0, 2, 30, 1)
    assert got[8] is None


def test_ingest_counters(spark):
    got = {r.run_id: (r.received, r.inserted, r.duplicate, r.invalid, r.rejected)
           for r in ingest_run_counts(quotes_df(spark)).collect()}
    assert got == {1: (5, 4, 1, 0, 1), 2: (2, 2, 0, 0, 0), 3: (4, 1, 0, 3, 3)}


def test_audits_before_ingest_see_faults(spark):
    rows = conformed_rows(quotes_df(spark))
    assert {r.symbol: r.duplicate_identity_groups for r in duplicate_counts(rows).collect()} == {"A": 1}
    assert {r.symbol: r.bad_tick_count for r in bad_tick_counts(rows).collect()} == {"B": 2}


def test_audits_after_ingest_see_none(spark):
    ticks = stored_ticks(quotes_df(spark))
    assert duplicate_counts(ticks).count() == 0
    assert bad_tick_counts(ticks).count() == 0


def test_quarantine_lists_reasons_in_rule_order(spark):
    got = {r.seq: list(r.violations) for r in quarantine_ticks(quotes_df(spark)).collect()}
    assert got == {9: ["bid_not_positive"], 10: ["ask_below_bid"], 11: ["missing_bid"]}


def test_late_tick_joins_its_bar_and_strict_mode_refuses(spark):
    ticks = stored_ticks(quotes_df(spark, EDGE_ROWS + [LATE_ROW]))
    got = keyed(bars_1m(ticks))[("A", t(0, 0, 0))]
    d = EXPECTED_BARS_1M[("A", t(0, 0, 0))][0].__class__
    assert got == (d("10.1"), d("13.1"), d("9.1"), d("13.1"), 4, d("0.2"), 4)
    assert run_conflicts(ticks).count() == 1
    with pytest.raises(RunConflictError):
        bars_1m(ticks, strict=True)


def test_built_bars_pass_the_bar_rules(spark):
    minute = bars_1m(stored_ticks(quotes_df(spark)))
    assert validate_bars(minute).count() == 0
    assert validate_bars(bars_15m(minute)).count() == 0


def test_raw_validity_equals_rules_on_rounded_prices(spark):
    from pyspark.sql import functions as F

    from tickbars.functions.prices import to_price
    from tickbars.operators.ticks import valid_tick

    values = [None, float("nan"), float("inf"), -float("inf"), 0.0, 4.9999999999999996e-9, 5e-9,
              1e-8, -1.0, 1.000000025, 2.675, 2.6749999999999998, 9999999999.99999,
              9999999999.999999, 1e10, 1e20]
    df = (spark.createDataFrame([(b, a) for b in values for a in values], "bid double, ask double")
          .withColumn("symbol", F.lit("X")).withColumn("ts", F.current_timestamp()))
    rb, ra = to_price("bid"), to_price("ask")
    rounded = F.coalesce(rb.isNotNull() & ra.isNotNull() & (rb > 0) & (ra > 0) & (ra >= rb),
                         F.lit(False))
    assert df.where(rounded != valid_tick()).count() == 0
