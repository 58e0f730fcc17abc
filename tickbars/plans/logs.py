"""Reports over the ledger, the stored bar tables, the audit log and the component log."""

from __future__ import annotations

from tickbars.operators import audits as A
from tickbars.operators import ledger as R
from tickbars.operators.bar_audits import duplicate_bars
from tickbars.operators.quality import bar_counts
from tickbars.sources.tables import read_table, row_counts


def current_runs_job(spark, root):
    return R.current_runs(read_table(spark, root, "feed_runs"))


def validate_runs_job(spark, root):
    return R.validate_runs(current_runs_job(spark, root))


def unfinished_runs_job(spark, root):
    return R.unfinished_runs(current_runs_job(spark, root))


def run_reconciliation_job(spark, root):
    return R.run_reconciliation(current_runs_job(spark, root), read_table(spark, root, "quotes"))


def orphan_rows_job(spark, root):
    tables = {name: read_table(spark, root, name)
              for name in ("quotes", "minute_bars", "quarter_bars", "audit_log")}
    return R.orphan_rows(tables, read_table(spark, root, "feed_runs"))


def component_state_job(spark, root):
    return R.component_state(read_table(spark, root, "component_log"))


def validate_component_log_job(spark, root):
    return R.validate_component_log(read_table(spark, root, "component_log"))


def row_counts_job(spark, root):
    return row_counts(spark, root)


def audit_search_job(spark, root, severity="error", run_id=None, symbol=None):
    return A.audit_search(read_table(spark, root, "audit_log"), severity, run_id, symbol)


def validate_audits_job(spark, root):
    return A.validate_audits(read_table(spark, root, "audit_log"))


def bar_counts_job(spark, root):
    return bar_counts(read_table(spark, root, "minute_bars"), read_table(spark, root, "quarter_bars"))


def duplicate_bars_job(spark, root):
    return duplicate_bars({"minute_bars": read_table(spark, root, "minute_bars"),
                           "quarter_bars": read_table(spark, root, "quarter_bars")})


def run_durations_job(spark, root):
    return R.run_durations(R.trusted_runs(current_runs_job(spark, root)))
