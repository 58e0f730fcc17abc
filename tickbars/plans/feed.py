"""Reports over a quote feed: each job reads the tables below ``root`` and returns a DataFrame.

``root`` is a folder holding ``<table>.parquet`` for each input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.operators import bars as B
from tickbars.operators import gaps as G
from tickbars.operators import loads as L
from tickbars.operators import quality as Q
from tickbars.operators import ticks as T
from tickbars.operators.ledger import current_runs
from tickbars.sources.tables import read_table


def quotes_of(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quotes")


def conformed_of(spark: SparkSession, root: str) -> DataFrame:
    return T.conformed_rows(quotes_of(spark, root))


def stored_ticks_of(spark: SparkSession, root: str) -> DataFrame:
    """The ticks a full idempotent load of the feed stores."""
    return T.stored_ticks(quotes_of(spark, root))


def bars_1m_of(spark: SparkSession, root: str) -> DataFrame:
    return B.bars_1m(stored_ticks_of(spark, root))


# --- conforming, rules and deduplication -------------------------------------------

def conform_ticks_job(spark, root):
    """Every quote with exact prices, mid and spread."""
    return T.conform_ticks(quotes_of(spark, root))


def validate_ticks_job(spark, root):
    """Every quote row with its broken tick rules."""
    return T.validate_ticks(quotes_of(spark, root))


def dedup_ticks_job(spark, root):
    """First arrival of each valid identity within each load."""
    return T.dedup_ticks(quotes_of(spark, root))


def ingest_run_counts_job(spark, root):
    """Ingest counters per load for a full load of the feed."""
    return L.ingest_run_counts(quotes_of(spark, root))


def run_conflicts_job(spark, root):
    return T.run_conflicts(stored_ticks_of(spark, root))


def late_ticks_job(spark, root):
    return T.late_ticks(stored_ticks_of(spark, root))


# --- bars ---------------------------------------------------------------------------

def bars_at_width_job(spark, root, width_minutes: int = 5):
    """Bars of any width dividing a day, rolled up from the 1-minute bars."""
    return B.rollup_bars(bars_1m_of(spark, root), width_minutes)


def incomplete_windows_job(spark, root, width_minutes: int = 15):
    from tickbars.operators.bar_audits import incomplete_windows
    return incomplete_windows(bars_1m_of(spark, root), width_minutes)


def bar_mismatches_job(spark, root):
    from tickbars.operators.bar_audits import bar_mismatches
    return bar_mismatches(read_table(spark, root, "minute_bars"), bars_1m_of(spark, root))


def bar_reconciliation_job(spark, root):
    """Published 1-minute bars that differ from the bars rebuilt from all ticks."""
    from tickbars.operators.bar_audits import bar_reconciliation
    return bar_reconciliation(read_table(spark, root, "published_bars"), bars_1m_of(spark, root))


# --- feed audits --------------------------------------------------------------------

def tick_stats_job(spark, root):
    return Q.tick_stats(conformed_of(spark, root))


def duplicate_tick_groups_job(spark, root):
    return Q.duplicate_tick_groups(conformed_of(spark, root))


def duplicate_counts_job(spark, root):
    return Q.duplicate_counts(conformed_of(spark, root))


def bad_ticks_job(spark, root):
    return Q.bad_ticks(conformed_of(spark, root))


def bad_tick_counts_job(spark, root):
    return Q.bad_tick_counts(conformed_of(spark, root))


def previous_tick_job(spark, root):
    return G.previous_tick(conformed_of(spark, root).select("seq", "symbol", "ts"))


def tick_gaps_job(spark, root, threshold_seconds: float = 60.0):
    return G.tick_gaps(conformed_of(spark, root), threshold_seconds)


def gap_stats_job(spark, root, threshold_seconds: float = 60.0):
    return G.gap_stats(conformed_of(spark, root), threshold_seconds)


def quality_summary_job(spark, root):
    """Per-symbol quality row, with counts of the bars built from the feed."""
    rows = conformed_of(spark, root)
    return Q.quality_summary(rows, Q.built_bar_counts(rows))


def daily_quality_summary_job(spark, root):
    return Q.daily_quality_summary(conformed_of(spark, root))


def duplicate_timestamps_job(spark, root):
    return Q.duplicate_timestamps(conformed_of(spark, root))


def missing_quotes_job(spark, root):
    return Q.missing_quotes(quotes_of(spark, root))


def spread_spikes_job(spark, root, factor=5):
    return Q.spread_spikes(stored_ticks_of(spark, root), factor)


def symbol_variants_job(spark, root):
    return Q.symbol_variants(quotes_of(spark, root))


def distinct_identity_estimate_job(spark, root):
    return Q.distinct_identity_estimate(conformed_of(spark, root))


def spread_quantiles_job(spark, root):
    return Q.spread_quantiles(stored_ticks_of(spark, root))


def arrival_delays_job(spark, root):
    return Q.arrival_delays(quotes_of(spark, root))


def quality_by_run_job(spark, root):
    current = current_runs(read_table(spark, root, "feed_runs"))
    return Q.quality_by_run(quotes_of(spark, root), current)


def tuned_gaps_job(spark, root):
    """Gaps against thresholds looked up by symbol, feed source and time of day."""
    current = current_runs(read_table(spark, root, "feed_runs"))
    return G.tuned_gaps(conformed_of(spark, root), read_table(spark, root, "gap_rules"),
                        current.select("run_id", "source_name"))


def quality_gate_job(spark, root):
    figures = Q.quality_figures(conformed_of(spark, root))
    return Q.quality_gate(figures, read_table(spark, root, "quality_limits"))


def redundant_loads_job(spark, root):
    return L.redundant_loads(quotes_of(spark, root))


def load_bar_effects_job(spark, root):
    return L.load_bar_effects(quotes_of(spark, root))


def bar_coverage_job(spark, root):
    """How much of each symbol's active day has 1-minute bars."""
    from tickbars.operators.bar_audits import bar_coverage
    return bar_coverage(bars_1m_of(spark, root))


def source_quality_job(spark, root):
    """Quality figures per feed source, over all its loads."""
    return Q.source_quality(quality_by_run_job(spark, root))
