"""Rules worked out by hand: exact spread tests, JSON details, severities, published bars."""

from datetime import datetime
from decimal import Decimal

from tickbars.operators.audits import audit_search, validate_audits
from tickbars.operators.bar_audits import bar_reconciliation, incomplete_windows
from tickbars.operators.quality import spread_spikes

AT = datetime(2026, 3, 2, 10, 0)


def test_spread_spikes_compare_the_eighth_decimal(spark):
    spreads = ["0.00000006", "0.00000001", "0", "0", "0", "0"]
    rows = [(i, "A", AT, Decimal(s)) for i, s in enumerate(spreads)]
    ticks = spark.createDataFrame(rows, "seq long, symbol string, ts timestamp, spread decimal(18,8)")
    assert [r.seq for r in spread_spikes(ticks).collect()] == [0]


def _audits(spark, rows):
    return spark.createDataFrame(
        [(i, 1, "tick_gaps", severity, 0, details, AT) for i, (severity, details) in enumerate(rows)],
        "audit_id long, run_id long, audit_name string, severity string, issue_count long, details string, created_at timestamp")


def test_details_must_be_one_whole_json_value(spark):
    details = ['{"a":1}', '{"a":1} x', '{"a":1}}', '{"a":1,"a":2}', "{'a':1}", '{"a":', ' {} ', '1, 2', ""]
    broken = validate_audits(_audits(spark, [("info", d) for d in details])).collect()
    assert sorted(r.audit_id for r in broken) == [1, 2, 4, 5, 7, 8]


def test_audit_search_ignores_all_white_space_around_a_severity(spark):
    audits = _audits(spark, [("error\t", "{}"), (" ERROR", "{}"), ("err or", "{}"), ("info", "{}")])
    assert sorted(r.audit_id for r in audit_search(audits, "error").collect()) == [0, 1]


def test_reconciliation_names_the_columns_that_differ(spark):
    schema = ("symbol string, bucket_ts timestamp, open decimal(18,8), high decimal(18,8), low decimal(18,8), "
              "close decimal(18,8), tick_count int, avg_spread decimal(18,8), run_id long, created_at timestamp")
    one, two = Decimal(1), Decimal(2)
    rebuilt = spark.createDataFrame([("A", AT, one, two, one, two, 3, None, 1, AT)], schema).drop("created_at")
    published = spark.createDataFrame([
        ("A", AT, one, two, one, two, 3, None, 1, AT),
        ("A", AT, None, two, one, two, 4, None, 1, AT),
        ("a", AT, one, two, one, two, 3, None, 1, AT)], schema)
    found = {r.symbol: (r.has_rebuilt_bar, r.differing_columns) for r in bar_reconciliation(published, rebuilt).collect()}
    assert found == {"A": (True, ["open", "tick_count"]), "a": (False, [])}


def test_windows_of_a_silence_over_several_days_are_all_listed(spark):
    bars = spark.createDataFrame([("A", datetime(2026, 3, 2, 23, 45)), ("A", datetime(2026, 3, 5, 0, 15))],
                                 "symbol string, bucket_ts timestamp")
    empty = incomplete_windows(bars, 15).where("bar_count = 0").select("bucket_ts").distinct()
    assert empty.count() == 2 * 96 + 1
