"""Clustered tick layout and the range lookups it serves."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.timebins import utc_date
from tickbars.schemas import DATE_COL


# Rows of one file at most; a quote row takes about 40 bytes in Parquet.
MAX_FILE_ROWS = 10_000_000


def clustered_write(df: DataFrame, path: str, time_col: str = "ts",
                    max_file_rows: int = MAX_FILE_ROWS) -> None:
    """Write ``df`` partitioned by UTC date, each file holding a range of (symbol, time).

    Range partitioning on ``(date, symbol, time)`` samples the keys, so a symbol
    that holds a large share of rows is spread over several files of its date
    rather than one, and every file's min/max statistics cover a narrow range
    that Parquet row-group skipping can use.
    """
    out = df.withColumn(DATE_COL, utc_date(time_col)) if DATE_COL not in df.columns else df
    (out.repartitionByRange(DATE_COL, "symbol", time_col)
     .sortWithinPartitions(DATE_COL, "symbol", time_col)
     .write.option("maxRecordsPerFile", max_file_rows).mode("overwrite").partitionBy(DATE_COL).parquet(path))


def _dates_between(start: datetime, end: datetime) -> list:
    first, last = start.date(), (end - timedelta(microseconds=1)).date()
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def range_scan(spark: SparkSession, path: str, schema, symbols: list[str] | None = None,
               start: datetime | None = None, end: datetime | None = None,
               run_id: int | None = None) -> DataFrame:
    """Rows of a date-partitioned table with ``symbol`` in ``symbols``,
    ``start <= ts < end`` and, if given, that ``run_id``.

    The UTC dates of the range become a partition filter, so dates outside it
    are never listed; symbol and time filters are pushed into the Parquet scan.
    """
    df = spark.read.schema(schema).parquet(path)
    if start is not None and end is not None:
        df = df.where(F.col(DATE_COL).isin(_dates_between(start, end)))
    if symbols is not None:
        df = df.where(F.col("symbol").isin(list(symbols)))
    if start is not None:
        df = df.where(F.col("ts") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("ts") < F.lit(end))
    if run_id is not None:
        df = df.where(F.col("run_id") == F.lit(run_id))
    return df
