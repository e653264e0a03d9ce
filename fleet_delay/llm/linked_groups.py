"""Groups of linked ids, found by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def written(frame: DataFrame, folder: str) -> DataFrame:
    """``frame`` stored in a shared folder and read back, which cuts its lineage."""
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def group_ids(links: DataFrame, folder: str) -> DataFrame:
    """For each id in ``links`` (a, b) the smallest id that it is connected to.

    Returns (id, group_id) for ids whose group has a smaller one.  Each step
    hangs every id and its larger neighbours on their smallest neighbour, then
    every id's smaller neighbours likewise, until all point at the smallest id.
    Only per-key minima are formed, so a hub of many links is no burden.
    """
    links = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        f"{folder}/0",
    )
    step = 0
    while True:
        step += 1
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(lowest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
            .select("l.*")
            .where("a <> b")
            .distinct()
        )
        following = written(small, f"{folder}/{step}")
        # Done once every id hangs on one other that hangs on none.
        ends = following.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("hangs")), F.struct(F.col("b").alias("id"), F.lit(0).alias("hangs")))).alias("e"))
        hanging = ends.groupBy("e.id").agg(F.sum("e.hangs").alias("up"), F.min("e.hangs").alias("low"))
        if hanging.where("up > 1 or up = 1 and low = 0").isEmpty():
            return following.select(F.col("a").alias("id"), F.col("b").alias("group_id"))
        links = following
