"""Rewriting the dates of stored tables whose files are many and small."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.timebins import MICROS_PER_MINUTE, floor_time
from tickbars.schemas import DATE_COL
from tickbars.sources.store import QuoteStore

TARGET_BYTES = 128 << 20
COMPACTED_TABLES = ["ticks", "bars_1m", "bars_15m"]


def stored_files(store: QuoteStore, name: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Per date of a table: ``row_count``, ``files``, ``bytes``, and whether the date is ``due``.

    A date is due when more than one of its files is smaller than half of ``target_bytes``.
    No column is read, only the files' own row counts.
    """
    files = store.read(name).groupBy(DATE_COL, F.col("_metadata.file_path").alias("path")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("size"))
    return files.groupBy(F.col(DATE_COL).alias("day")).agg(
        F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"),
        (F.count_if(F.col("size") * 2 < target_bytes) > 1).alias("due"))


def numbered_by_file(rows: DataFrame, files: DataFrame) -> DataFrame:
    """``rows`` with ``file_number``, counted on from date to date.

    ``files`` (``day, wanted, first``) says how many files each date gets and the number of its
    first one. The files of a date hold runs of symbols and hours with about the same number of
    rows each, so a symbol that holds most of the date is spread over several files.

    Only where each file begins is sent to the rows, which are not shuffled for it.
    """
    hour = floor_time("ts" if "ts" in rows.columns else "bucket_ts", 60 * MICROS_PER_MINUTE)
    rows = rows.withColumn("_hour", hour).join(F.broadcast(files.withColumnRenamed("day", DATE_COL)), DATE_COL)
    so_far = Window.partitionBy(DATE_COL).orderBy("symbol", "_hour")
    groups = (rows.where("wanted > 1").groupBy(DATE_COL, "symbol", "_hour", "wanted").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("_before", F.sum("n").over(so_far) - F.col("n"))
              .withColumn("_all", F.sum("n").over(Window.partitionBy(DATE_COL)))
              .groupBy(DATE_COL, F.floor(F.col("_before") * F.col("wanted") / F.col("_all")).alias("_run"))
              .agg(F.min(F.struct("symbol", "_hour")).alias("_start")))
    starts = groups.groupBy(DATE_COL).agg(F.collect_list("_start").alias("_starts"))
    begun = F.size(F.filter("_starts", lambda start: start <= F.struct("symbol", "_hour")))
    run = F.when(F.col("_starts").isNull(), 0).otherwise(F.greatest(begun - 1, F.lit(0)))
    return (rows.join(F.broadcast(starts), DATE_COL, "left")
            .withColumn("file_number", (F.col("first") + run).cast("int"))
            .drop("_hour", "_starts", "wanted", "first"))


def compact_table(store: QuoteStore, name: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite the due dates of a table into files of about ``target_bytes``; other dates keep their files.

    Returns one row per date: ``table_name, day, row_count, files_before, files_after,
    rewritten``. The rows of the due dates are staged before they replace the old files, so a
    job that stops part way loses none: the next job on the table completes the exchange.
    """
    store.finish_merges(name)
    before = store.stage(stored_files(store, name, target_bytes), "files-before")
    after = before
    while due := after.where("due").select("day", "bytes").collect():
        wanted = [max(1, r["bytes"] // target_bytes) for r in due]
        firsts = accumulate(wanted, initial=0)
        files = store.spark.createDataFrame([(r["day"], n, first) for r, n, first in zip(due, wanted, firsts)],
                                            "day date, wanted long, first long")
        rows = store.read(name, dates=[r["day"] for r in due])
        store.rewrite(name, numbered_by_file(rows, files), "file_number", sum(wanted))
        # Rows that now lie in order may take so little room that a date needs fewer files still.
        after = store.stage(stored_files(store, name, target_bytes), "files-after")
    return (before.withColumnsRenamed({"files": "files_before", "due": "rewritten"})
            .join(after.select("day", F.col("files").alias("files_after")), "day")
            .select(F.lit(name).alias("table_name"), "day", "row_count", "files_before", "files_after", "rewritten"))


def compact_store(store: QuoteStore, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """:func:`compact_table` for the ticks and both bar tables."""
    first, *others = [compact_table(store, name, target_bytes) for name in COMPACTED_TABLES]
    for other in others:
        first = first.unionByName(other)
    return first
