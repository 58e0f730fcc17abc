"""Reports that compare symbols, feeds or loads with each other.

Each reads its staged intermediate tables several times. They are written below the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators.feeds import feed_disagreement, trading_calendar
from tickbars.operators.outliers import quote_outliers
from tickbars.operators.replays import identities_by_load, shifted_replays
from tickbars.operators.silences import shared_silences, silence_changes
from tickbars.operators.ticks import conformed_rows, stored_ticks, valid_quotes
from tickbars.session import new_job_dir
from tickbars.sources.store import QuoteStore
from tickbars.sources.tables import read_table


def _workspace(spark: SparkSession, label: str) -> QuoteStore:
    return QuoteStore(spark, new_job_dir(spark, label))


def shared_silences_job(spark: SparkSession, root: str, share: int = 95) -> DataFrame:
    """Periods in which at least ``share`` percent of the present symbols are silent together."""
    rows = conformed_rows(read_table(spark, root, "quotes"))
    return shared_silences(_workspace(spark, "silences").stage(silence_changes(rows), "changes"), share)


def _both_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The stored ticks of the main and the backup feed, each with ``feed``, the name of its table."""
    main, backup = (stored_ticks(read_table(spark, root, name)).withColumn("feed", F.lit(name))
                    for name in ("quotes", "backup_quotes"))
    return main.unionByName(backup)


def quote_outliers_job(spark: SparkSession, root: str, factor: float = 10) -> DataFrame:
    """Ticks of both feeds that lie far from the usual price of their symbol and day."""
    store = _workspace(spark, "outliers")
    return quote_outliers(store.stage(_both_feeds(spark, root), "ticks"), store.stage, factor)


def shifted_replays_job(spark: SparkSession, root: str) -> DataFrame:
    """Resent loads whose times are all off by the same amount, so that they pass as new quotes."""
    store = _workspace(spark, "replays")
    resent = identities_by_load(valid_quotes(read_table(spark, root, "resent_quotes")))
    return shifted_replays(store.stage(resent, "resent"), store.stage(stored_ticks(read_table(spark, root, "quotes")), "ticks"))


def feed_disagreement_job(spark: SparkSession, root: str, max_age_seconds: float = 60) -> DataFrame:
    """Ticks that contradict the backup feed's latest quote of their symbol."""
    main, backup = (stored_ticks(read_table(spark, root, name)) for name in ("quotes", "backup_quotes"))
    return feed_disagreement(main, backup, max_age_seconds)


def trading_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    """The regular breaks and the interruptions of the backup feed, per symbol."""
    return trading_calendar(stored_ticks(read_table(spark, root, "backup_quotes")))
