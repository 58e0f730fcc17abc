"""Reading corpus tables, bounded Arrow batches and results written to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.session import new_job_dir

# Python workers receive at most this many bytes of rows at once, however long the texts are.
ARROW_BATCH_BYTES = 16 << 20


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet``, read through Spark."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def bound_batches(spark: SparkSession) -> None:
    """Limit the bytes of an Arrow batch, so a batch of long texts fits a worker's memory."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(key, None) or 1 << 30) > ARROW_BATCH_BYTES:
        spark.conf.set(key, str(ARROW_BATCH_BYTES))


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table below the shared checkpoint folder.

    Later steps read the table instead of running the plan again, and a lost executor
    loses nothing that the table holds.
    """
    spark = df.sparkSession
    path = f"{new_job_dir(spark, label)}/rows.parquet"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
