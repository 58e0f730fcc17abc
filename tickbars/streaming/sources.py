"""Quote streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.schemas import QUOTES
from tickbars.session import ensure_utc

# Files of one micro-batch at most, which bounds the batch when a large backlog waits.
MAX_FILES_PER_BATCH = 1000


def quote_stream(spark: SparkSession, path: str,
                 max_files_per_batch: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """Quotes of the Parquet file or folder ``path`` as a stream, oldest file first.

    Files should arrive in ``seq`` order: the first arrival of an identity is
    decided by ``seq`` within a micro-batch and by arrival across batches.
    """
    ensure_utc(spark)
    # As a pattern, the path may name a single file; a plain path must be a folder.
    folder, _, name = path.rpartition("/")
    return (spark.readStream.schema(QUOTES).option("latestFirst", "false")
            .option("maxFilesPerTrigger", max_files_per_batch).parquet(f"{folder}/{{{name}}}"))
