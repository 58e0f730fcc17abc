"""Read the input tables of a quote store with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.schemas import INPUT_TABLES
from tickbars.session import ensure_utc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, ``<root>/<name>.parquet``, read with its declared schema.

    A declared schema skips inference and lets the scan prune columns and push
    filters into the Parquet reader.
    """
    if name not in INPUT_TABLES:
        raise ValueError(f"unknown table {name!r}; known: {sorted(INPUT_TABLES)}")
    ensure_utc(spark)
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


# Tables whose rows an operator may count for a health check.
COUNTABLE_TABLES = ["quotes", "feed_runs", "minute_bars", "quarter_bars", "audit_log",
                    "component_log"]


def row_counts(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """``table_name, row_count`` for each named table; every row counts.

    Each count is a metadata-friendly ``count(*)`` over one scan; the per-table
    results are unioned, so no table is read twice.
    """
    tables = COUNTABLE_TABLES if tables is None else list(tables)
    unknown = [t for t in tables if t not in COUNTABLE_TABLES]
    if unknown:
        raise ValueError(f"cannot count {unknown}; countable tables: {COUNTABLE_TABLES}")
    parts = [
        read_table(spark, root, t).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count")
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
