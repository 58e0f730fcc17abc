"""Plan shapes: no Python in batch plans, sliced gap windows, pruned scans."""

from tests.conftest import data_dir
from tickbars.operators.bars import bars_1m
from tickbars.operators.gaps import tick_gaps
from tickbars.operators.quality import quality_figures
from tickbars.operators.ticks import conformed_rows, stored_ticks
from tickbars.plans import feed
from tickbars.sources.tables import read_table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_reports_stay_in_the_jvm(spark):
    root = data_dir("sf0.001")
    for job in (feed.quality_summary_job, feed.bars_at_width_job, feed.tuned_gaps_job,
                feed.daily_quality_summary_job, feed.load_bar_effects_job):
        plan = plan_of(job(spark, root))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_bar_build_uses_hash_aggregation(spark):
    plan = plan_of(bars_1m(stored_ticks(read_table(spark, data_dir("sf0.001"), "quotes"))))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_gap_window_is_partitioned_by_symbol_and_slice(spark):
    rows = conformed_rows(read_table(spark, data_dir("sf0.001"), "quotes"))
    for df in (tick_gaps(rows), quality_figures(rows)):
        plan = plan_of(df)
        assert "Window" in plan
        for line in plan.splitlines():
            if "Window [" in line:
                assert "_slice" in line


def test_scans_read_only_needed_columns(spark):
    df = feed.bad_tick_counts_job(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "received_at" not in plan
