"""Idempotent upsert of ping batches into a stored table keyed by id.

The store is a parquet table split by a hash of the id, and within each part by
the batch that first inserted a row.  Blocks of neighbouring ids share a part, so a
batch of recent rows touches few parts and reads no other.  Applying batch k inserts
the ids that no *other* batch holds and rewrites its own folders, so applying a batch
twice leaves the store unchanged.  A commit marker per batch lets a stopped run resume
at the first batch not yet applied.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_delay.sources.tables import path_exists

BATCH_COLUMN = "batch"
PART_COLUMN = "part"
PARTS = 256
# Ids in a row that share a part.
ID_BLOCK = 1 << 16


def _part() -> Column:
    return F.pmod(F.xxhash64(F.floor(F.col("id") / ID_BLOCK)), F.lit(PARTS)).cast("int")


def _committed(spark: SparkSession, store_dir: str, k: int) -> bool:
    return path_exists(spark, f"{store_dir}/_commits/{k:08d}")


def _mark(spark: SparkSession, store_dir: str, k: int) -> None:
    spark.createDataFrame([(k,)], "batch int").coalesce(1).write.mode("overwrite").json(
        f"{store_dir}/_commits/{k:08d}"
    )


def apply_batch(spark: SparkSession, batch: DataFrame, store_dir: str, k: int) -> None:
    """Merge batch ``k`` by id: new ids are inserted, known ids left as stored."""
    rows = batch.dropDuplicates(["id"]).withColumn(PART_COLUMN, _part())
    data = f"{store_dir}/data"
    if path_exists(spark, data):
        rows = rows.join(stored_ids(spark, batch, store_dir, k), "id", "left_anti")
    # Only folders of batch k are rewritten; every other batch's rows stay in place.
    (
        rows.withColumn(BATCH_COLUMN, F.lit(k))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PART_COLUMN, BATCH_COLUMN)
        .parquet(data)
    )
    _mark(spark, store_dir, k)


def stored_ids(spark: SparkSession, batch: DataFrame, store_dir: str, k: int) -> DataFrame:
    """Ids that other batches than ``k`` hold in the parts that ``batch`` touches."""
    touched = [row["part"] for row in batch.select(_part().alias("part")).distinct().collect()]
    stored = spark.read.parquet(f"{store_dir}/data").where(F.col(PART_COLUMN).isin(touched))
    return stored.where(F.col(BATCH_COLUMN) != k).select("id")


def merge_batches(spark: SparkSession, batches: Iterable[DataFrame], store_dir: str, resume: bool = True) -> DataFrame:
    """Apply batches in order, skipping committed ones; return the store."""
    store_dir = store_dir.rstrip("/")
    for k, batch in enumerate(batches):
        if resume and _committed(spark, store_dir, k):
            continue
        apply_batch(spark, batch, store_dir, k)
    return read_store(spark, store_dir)


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored pings, one row per id, without the columns that split the store."""
    return spark.read.parquet(f"{store_dir.rstrip('/')}/data").drop(PART_COLUMN, BATCH_COLUMN)
