"""Travel times between neighbouring stops, observed and scheduled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_delay.operators.headways import timed_passings


def segment_travel_times(matches: DataFrame, calls: DataFrame) -> DataFrame:
    """Per route and pair of neighbouring stops: runs, their travel times and the timetable's.

    Calls are neighbours if the trip has none between them in ``calls``, so a trip
    that was not seen at a stop gives no run past it.  The matcher runs once:
    each trip's passings are numbered by call and set against those before.
    """
    in_trip = Window.partitionBy("trip_id").orderBy("stop_sequence")
    numbered = (
        calls.where("trip_id is not null and stop_sequence is not null")
        .select("trip_id", F.col("stop_sequence").cast("bigint").alias("stop_sequence"))
        .distinct()
        .withColumn("number", F.row_number().over(in_trip))
    )
    trip = ["route_id", "trip_id", "service_date"]
    passings = (
        timed_passings(matches)
        .join(numbered, ["trip_id", "stop_sequence"])
        .groupBy(*trip, "number")
        .agg(F.collect_list(F.struct("stop_id", "passed_at", "scheduled_at")).alias("here"))
    )
    along = Window.partitionBy(*trip).orderBy("number")
    runs = (
        passings.withColumn("before", F.lag(F.struct("number", "here")).over(along))
        .where(F.col("before.number") == F.col("number") - 1)
        .select("route_id", F.explode("before.here").alias("a"), "here")
        .select("route_id", "a", F.explode("here").alias("b"))
        .select(
            "route_id",
            F.col("a.stop_id").alias("from_stop_id"),
            F.col("b.stop_id").alias("to_stop_id"),
            (F.col("b.passed_at") - F.col("a.passed_at")).alias("travel"),
            (F.col("b.scheduled_at") - F.col("a.scheduled_at")).alias("scheduled"),
        )
    )
    return runs.groupBy("route_id", "from_stop_id", "to_stop_id").agg(
        F.count("*").alias("runs"),
        F.avg("travel").alias("mean_travel_seconds"),
        F.median("travel").alias("median_travel_seconds"),
        F.avg("scheduled").alias("mean_scheduled_seconds"),
    )
