"""Connected components of a link table, by joins on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.tables import written


def connected_classes(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, class_id`` for every node of ``links``; the class is its smallest node.

    Each round links all larger neighbours of a node to its smallest neighbour, then all
    smaller neighbours likewise. A component of any shape becomes a star in a number of
    rounds that grows with the logarithm of its size. Links stay distributed; only two
    sums per round reach the driver.

    Null ends and self-links are ignored; repeated links count once; no links give no rows.
    """
    edges = written(
        links.select(F.greatest(left, right).alias("big"), F.least(left, right).alias("small"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("big") != F.col("small")))
        .distinct(), "links")
    state = None
    while True:
        both = edges.select(F.col("big").alias("n"), F.col("small").alias("m")).unionByName(
            edges.select(F.col("small").alias("n"), F.col("big").alias("m")))
        lowest = both.groupBy("n").agg(F.least(F.min("m"), F.col("n")).alias("low"))
        grown = (both.where("m > n").join(lowest, "n")
                 .select(F.col("m").alias("big"), F.col("low").alias("small")).distinct())
        floor = grown.groupBy("big").agg(F.min("small").alias("low"))
        edges = written(
            grown.join(floor, "big")
            .select(F.explode(F.array(
                F.struct("big", F.col("low").alias("small")),
                F.struct(F.col("small").alias("big"), F.col("low").alias("small")))).alias("e"))
            .select("e.*").where("big != small").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("big", "small").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("big").alias("node"), F.col("small").alias("class_id"))
    return stars.unionByName(stars.select(F.col("class_id").alias("node"), "class_id").distinct())
