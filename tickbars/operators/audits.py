"""Recorded audit findings: their rules, searches over them and new findings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.rules import broken_rules
from tickbars.operators.quality import normalized_symbol

SEVERITIES = ["info", "warning", "error"]


def _parsed(details: Column) -> Column:
    """The JSON value of a text, or null if anything but white space surrounds one value.

    The parser stops after the first value, so the text is also parsed inside a list and an
    object: what follows the value then breaks one of them.
    """
    whole = (F.try_parse_json(F.concat(F.lit("["), details, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), details, F.lit("}"))).isNotNull())
    return F.when(whole, F.try_parse_json(details))


def _allow_repeated_keys(df: DataFrame) -> None:
    """Repeated keys are valid JSON; the session's parser refuses them by default."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def audit_violations(audits: DataFrame) -> DataFrame:
    """Audit rows with the rules they break: severity, issue_count, details."""
    _allow_repeated_keys(audits)
    rules = [
        ("severity", ~F.coalesce(F.col("severity").isin(SEVERITIES), F.lit(False))),
        ("issue_count", F.col("issue_count") < 0),
        ("details", _parsed(F.col("details")).isNull()),
    ]
    return audits.withColumn("violations", broken_rules(rules))


def validate_audits(audits: DataFrame) -> DataFrame:
    """``audit_id, violations`` for each finding that breaks an audit rule."""
    return (audit_violations(audits).where(F.size("violations") > 0)
            .select("audit_id", "violations"))


def audit_search(audits: DataFrame, severity: str | None = "error", run_id: int | None = None,
                 symbol: str | None = None) -> DataFrame:
    """Findings by trimmed, lower-cased severity, load and the symbol in their details.

    A symbol search matches only details that parse as a JSON object whose
    ``symbol`` key holds exactly that string.
    """
    _allow_repeated_keys(audits)
    out = audits
    if severity is not None:
        out = out.where(normalized_symbol("severity") == F.lit(severity.strip().lower()))
    if run_id is not None:
        out = out.where(F.col("run_id") == F.lit(run_id))
    if symbol is not None:
        v = F.variant_get(_parsed(F.col("details")), "$.symbol", "variant")
        is_string = F.schema_of_variant(v) == F.lit("STRING")
        out = out.where(is_string & (F.variant_get(v, "$", "string") == F.lit(symbol)))
    return out.select("audit_id", "run_id", "audit_name", "severity", "issue_count",
                      "created_at")


def findings(per_symbol: DataFrame, audit_name: str) -> DataFrame:
    """One finding from per-symbol issue counts (``symbol, n``).

    ``details`` maps each symbol with a non-zero count to its count, ``'{}'``
    when none. The per-symbol counts are already aggregated, so the map holds
    one entry per symbol, not per row.
    """
    nz = per_symbol.where(F.col("n") > 0)
    agg = nz.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("issue_count"),
                 F.map_from_entries(F.collect_list(F.struct("symbol", "n"))).alias("_m"))
    return agg.select(
        F.lit(audit_name).alias("audit_name"),
        F.when(F.col("issue_count") > 0, "warning").otherwise("info").alias("severity"),
        "issue_count",
        F.coalesce(F.to_json("_m"), F.lit("{}")).alias("details"))
