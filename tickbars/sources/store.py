"""A quote store: Parquet tables below one root folder.

Ticks and bars are partitioned by the UTC date of their time (``utc_date``),
so incremental jobs read and rewrite only the dates they touch. The ledger
and the audit log are append-only. Every intermediate that a later write
would invalidate is first *staged*: written below ``_staging`` and read back,
so counts and merges never re-evaluate against a table they have changed,
and a failed job can be rerun from its inputs.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickbars.schemas import (
    AUDIT_LOG,
    BARS_15M,
    BARS_1M,
    DATE_COL,
    FEED_RUNS,
    GIVEN_NUMBERS,
    HEARD_SYMBOLS,
    OPEN_TICKS,
    QUOTE_SLICES,
    QUOTES,
    SILENCE_ALARMS,
    STREAMED_QUOTES,
    TICK_SKETCHES,
    TICKS,
    WINDOWED_BARS,
)
from tickbars.session import ensure_utc


def _with_date(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(DATE_COL, T.DateType())])


def _with_violations(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("violations", T.ArrayType(T.StringType()))])


# Stored tables: schema and partition columns.
STORE_TABLES: dict[str, tuple[T.StructType, list[str]]] = {
    "ticks": (_with_date(TICKS), [DATE_COL]),
    "bars_1m": (_with_date(BARS_1M), [DATE_COL]),
    "bars_15m": (_with_date(BARS_15M), [DATE_COL]),
    "ingestion_runs": (FEED_RUNS, []),
    "audits": (AUDIT_LOG, []),
    "deliveries": (_with_date(TICKS), [DATE_COL]),
    "given_numbers": (GIVEN_NUMBERS, []),
    "quarantine_ticks": (_with_date(_with_violations(QUOTES)), [DATE_COL]),
    "quarantine_bars_1m": (_with_date(_with_violations(BARS_1M)), [DATE_COL]),
    "quarantine_bars_15m": (_with_date(_with_violations(BARS_15M)), [DATE_COL]),
    "streamed_quotes": (_with_date(STREAMED_QUOTES), [DATE_COL, "batch_id"]),
    "quote_slices": (_with_date(QUOTE_SLICES), [DATE_COL]),
    "tick_sketches": (_with_date(TICK_SKETCHES), [DATE_COL]),
    "heard_symbols": (HEARD_SYMBOLS, ["batch_id"]),
    "silence_alarms": (SILENCE_ALARMS, ["batch_id"]),
    "open_ticks": (OPEN_TICKS, ["batch_id"]),
    "windowed_bars": (WINDOWED_BARS, ["batch_id"]),
}


class QuoteStore:
    """Tables of one quote store below ``root``, a folder every executor can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = ensure_utc(spark)
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        if name not in STORE_TABLES:
            raise ValueError(f"unknown store table {name!r}")
        return f"{self.root}/{name}"

    def schema(self, name: str) -> T.StructType:
        return STORE_TABLES[name][0]

    def read(self, name: str, dates: list | None = None) -> DataFrame:
        """A stored table; empty with its schema when nothing was written yet.

        With ``dates``, only those UTC-date partitions are listed and read.
        """
        schema, partitioned = STORE_TABLES[name]
        df = self._load(name)
        if df is None:
            df = self.spark.createDataFrame([], schema)
        if dates is not None:
            if not partitioned:
                raise ValueError(f"{name} is not partitioned by date")
            df = df.where(F.col(DATE_COL).isin(list(dates)))
        return df

    def holds(self, name: str) -> bool:
        """Whether ``name`` has been written to at least once (a file listing, no scan)."""
        return self._load(name) is not None

    def _load(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(self.schema(name)).parquet(self.path(name))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return None

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        schema = self.schema(name)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def append(self, name: str, df: DataFrame, laid_out: bool = False) -> None:
        """Append rows; partitioned tables get few new files in the dates they touch.

        With ``laid_out``, each task of ``df`` already holds few dates, so its rows are written
        where they are instead of being shuffled by date first.
        """
        self._writer(name, df, "append", laid_out).parquet(self.path(name))

    def _writer(self, name: str, df: DataFrame, mode: str, laid_out: bool = False):
        rows, keys = self._conform(name, df), STORE_TABLES[name][1]
        if keys and not laid_out:
            rows = rows.hint("rebalance", *[F.col(k) for k in keys])
        return rows.write.mode(mode).partitionBy(*keys).option("compression", "zstd")

    def overwrite_partitions(self, name: str, df: DataFrame, laid_out: bool = False) -> None:
        """Replace exactly the partitions present in ``df``; others keep their files.

        ``df`` must not be computed from this table; see ``merge``. ``laid_out`` is that of ``append``.
        """
        if not STORE_TABLES[name][1]:
            raise ValueError(f"{name} is not partitioned")
        (self._writer(name, df, "overwrite", laid_out).option("partitionOverwriteMode", "dynamic")
         .parquet(self.path(name)))

    def merge(self, name: str, new: DataFrame, keys: list[str], dates: list,
              replaced: DataFrame | None = None, kept: DataFrame | None = None) -> None:
        """Replace the stored rows that share ``keys`` with ``replaced`` by ``new``.

        By default the rows of ``new`` replace those with their own keys. Keys that only
        ``replaced`` holds lose their rows. ``dates`` holds every UTC date of both. The merged
        dates are staged and noted as pending before they replace the stored ones, so
        ``finish_merges`` can complete a merge that stopped while files were being replaced.

        A caller that can tell the stored rows of ``dates`` that stay, read from this table, gives
        them as ``kept``. Nothing is looked up by key then, and rows are not shuffled.
        """
        self.finish_merges(name)
        laid_out, may_empty = kept is not None, kept is not None or replaced is not None
        if kept is None:
            gone = new if replaced is None else replaced
            kept = self.read(name, dates=dates).join(gone.select(*keys), keys, "left_anti")
        label = self._staged_swap(name, self._conform(name, kept.unionByName(new)))
        if may_empty:
            left = {r[0] for r in self._staged_rows(name, label).select(DATE_COL).distinct().collect()}
            for date in set(dates) - left:
                self._note(name, f"{label}.{date}", "emptied")
        self._note(name, label, "pending")
        self._replace_by_staged(name, label, laid_out)

    def add(self, name: str, new: DataFrame, keys: list[str]) -> None:
        """Append ``new``, rows whose ``keys`` no stored row has; no stored file is read or replaced.

        If the job stops while files are being added, ``finish_merges`` adds the missing rows.
        """
        self.finish_merges(name)
        label = self._staged_swap(name, self._conform(name, new))
        self._note(name, f"{label}.{'+'.join(keys)}", "adding")
        self.append(name, self._staged_rows(name, label))
        self._note(name, label, "done")

    def rewrite(self, name: str, rows: DataFrame, file_number: str, files: int) -> None:
        """Replace the dates of ``rows`` by ``rows``, in one file per ``file_number``, from 0 to ``files - 1``.

        ``rows`` may come from this table. A rewrite that stopped is completed by
        ``finish_merges``, with all rows but perhaps other files.
        """
        self.finish_merges(name)
        label = self._staged_swap(name, rows)
        self._note(name, label, "pending")
        staged = self.spark.read.schema(rows.schema).parquet(f"{self.root}/_staging/{label}")
        order = [c for c in ("symbol", "ts", "bucket_ts") if c in staged.columns]
        (staged.repartitionById(files, F.col(file_number)).sortWithinPartitions(DATE_COL, *order)
         .drop(file_number).write.mode("overwrite").partitionBy(DATE_COL)
         .option("partitionOverwriteMode", "dynamic").parquet(self.path(name)))
        self._note(name, label, "done")

    def _staged_swap(self, name: str, rows: DataFrame) -> str:
        label = f"merged-{uuid.uuid4().hex[:12]}"
        rows.write.option("compression", "zstd").parquet(f"{self.root}/_staging/{label}")
        return label

    def _staged_rows(self, name: str, label: str) -> DataFrame:
        return self.spark.read.schema(self.schema(name)).parquet(f"{self.root}/_staging/{label}")

    def finish_merges(self, name: str) -> None:
        """Complete the merge into ``name`` that an earlier job left half written, if any."""
        notes = self._notes(name)
        for label, keys in sorted(x.split(".")[:2] for x in notes if x.endswith(".adding")):
            if f"{label}.done" not in notes:
                staged, keys = self._staged_rows(name, label), keys.split("+")
                held = self.read(name, dates=[r[0] for r in staged.select(DATE_COL).distinct().collect()])
                self.append(name, staged.join(held.select(*keys), keys, "left_anti"))
                self._note(name, label, "done")
        for label in sorted(x[:-len(".pending")] for x in notes if x.endswith(".pending")):
            if f"{label}.done" not in notes:
                self._replace_by_staged(name, label)

    def _replace_by_staged(self, name: str, label: str, laid_out: bool = False) -> None:
        staged = self._staged_rows(name, label)
        self.overwrite_partitions(name, staged, laid_out)
        for note in self._notes(name):
            if note.startswith(f"{label}.") and note.endswith(".emptied"):
                # A date that keeps no row is not among the partitions that the rows overwrite.
                date = note[len(label) + 1:-len(".emptied")]
                (staged.drop(DATE_COL).limit(0).write.mode("overwrite")
                 .parquet(f"{self.path(name)}/{DATE_COL}={date}"))
        self._note(name, label, "done")

    def _merge_folder(self, name: str):
        """The Hadoop file system and folder of the notes on merges into ``name``."""
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_merges/{name}")
        return folder.getFileSystem(context._jsc.hadoopConfiguration()), folder

    def _notes(self, name: str) -> set[str]:
        fs, folder = self._merge_folder(name)
        return {f.getPath().getName() for f in fs.listStatus(folder)} if fs.exists(folder) else set()

    def _note(self, name: str, label: str, state: str) -> None:
        fs, folder = self._merge_folder(name)
        fs.create(folder.suffix(f"/{label}.{state}")).close()

    def stage(self, df: DataFrame, label: str = "stage") -> DataFrame:
        """Write ``df`` below ``_staging`` and read it back, fixing its rows."""
        path = f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def touched_dates(self, df: DataFrame, time_col: str) -> list:
        """The distinct UTC dates of ``time_col``: a short list, one entry per day."""
        from tickbars.functions.timebins import utc_date
        return sorted(r[0] for r in df.select(utc_date(time_col).alias("d")).distinct().collect()
                      if r[0] is not None)


def import_bars(store: QuoteStore, name: str, bars: DataFrame) -> None:
    """Load an existing bar table into the store, partitioned by the date of ``bucket_ts``."""
    from tickbars.functions.timebins import utc_date
    store.append(name, bars.withColumn(DATE_COL, utc_date("bucket_ts")))
