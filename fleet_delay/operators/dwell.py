"""How long vehicles stand at stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_delay.operators.joins import all_not_null


def dwell_times(pings: DataFrame) -> DataFrame:
    """Per stop: stays of vehicles, and mean, median and longest dwell in seconds.

    A stay is an unbroken run of a vehicle's reports with status STOPPED_AT at
    one stop; its dwell is the time from the first report to the last.  A stay
    of a single instant counts, but has no dwell.  Repeated pings count once.
    """
    reports = pings.where(all_not_null("vehicle_id", "timestamp", "stop_id", "current_status")).dropDuplicates(["id"])
    in_time = Window.partitionBy("vehicle_id").orderBy("timestamp", "id")
    stands_at = F.when(F.col("current_status") == "STOPPED_AT", F.col("stop_id"))
    stays = (
        reports.select("vehicle_id", "timestamp", "id", stands_at.alias("stop_id"))
        .withColumn("moved", ~F.col("stop_id").eqNullSafe(F.lag("stop_id").over(in_time)))
        .withColumn("stay", F.sum(F.col("moved").cast("bigint")).over(in_time))
        .where(F.col("stop_id").isNotNull())
        .groupBy("vehicle_id", "stay", "stop_id")
        .agg(F.nullif(F.max("timestamp") - F.min("timestamp"), F.lit(0)).alias("dwell"))
    )
    return stays.groupBy("stop_id").agg(
        F.count("*").alias("stays"),
        F.count("dwell").alias("timed_stays"),
        F.avg("dwell").alias("mean_dwell_seconds"),
        F.median("dwell").alias("median_dwell_seconds"),
        F.max("dwell").alias("max_dwell_seconds"),
    )
