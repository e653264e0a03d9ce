"""Headways between consecutive vehicles at a stop, and their regularity.

A passage is one trip at one stop on one service day, timed by its first
ping there; passages are a grouped aggregate, combined map-side, so a trip
pinging many times at a stop shrinks to one row before any shuffle.  The
headway of a passage is the time since the previous passage of the same
route at the same stop that day: a window per (route, stop, service day),
whose size is the number of trips of that route on one day, however many
pings the network sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_delay.operators.delays import nearest_call_of_each_ping
from fleet_delay.operators.joins import all_not_null

# A headway under this share of the stop's mean headway counts as bunched.
BUNCHING_SHARE = 0.5


def passages(pings: DataFrame) -> DataFrame:
    """First local time of each (route, stop, service day, trip)."""
    keys = ["route_id", "stop_id", "start_date", "trip_id"]
    return (
        pings.where(all_not_null(*keys, "datetime"))
        .groupBy(*keys)
        .agg(F.min("datetime").alias("passed_at"))
    )


def headways(passed: DataFrame) -> DataFrame:
    """Seconds since the previous passage at the same route, stop and day."""
    w = Window.partitionBy("route_id", "stop_id", "start_date").orderBy("passed_at", "trip_id")
    gap = F.timestamp_diff("SECOND", F.lag("passed_at").over(w), F.col("passed_at"))
    return passed.withColumn("headway_seconds", gap)


def headway_regularity(pings: DataFrame, bunching_share: float = BUNCHING_SHARE) -> DataFrame:
    """Per route and stop: passages, headways, their mean, deviation and bunching.

    ``cv`` is the deviation over the mean; ``bunched_pct`` is the share of
    headways under ``bunching_share`` of the stop's mean headway.
    """
    h = headways(passages(pings))
    m = F.col("headway_seconds") / F.lit(60.0)
    stats = h.groupBy("route_id", "stop_id").agg(
        F.count("*").alias("passages"),
        F.count("headway_seconds").alias("headways"),
        F.avg(m).alias("mean_headway_minutes"),
        F.stddev_samp(m).alias("std_headway_minutes"),
    )
    with_mean = h.join(stats.select("route_id", "stop_id", "mean_headway_minutes"), ["route_id", "stop_id"])
    bunched = with_mean.groupBy("route_id", "stop_id").agg(
        F.count_if(m < F.col("mean_headway_minutes") * F.lit(bunching_share)).alias("_bunched")
    )
    return (
        stats.join(bunched, ["route_id", "stop_id"])
        .withColumn("cv", F.try_divide(F.col("std_headway_minutes"), F.col("mean_headway_minutes")))
        .withColumn("bunched_pct", F.try_divide(F.col("_bunched") * F.lit(100.0), F.col("headways")))
        .select(
            "route_id",
            "stop_id",
            "passages",
            "headways",
            "mean_headway_minutes",
            "std_headway_minutes",
            "cv",
            "bunched_pct",
        )
    )


def timed_passings(matches: DataFrame) -> DataFrame:
    """When each trip passed each of its calls on a service day, and the timetable's second of it.

    A trip passes a call at its first ping there.
    """
    return (
        nearest_call_of_each_ping(matches)
        .where(all_not_null("route_id"))
        .groupBy("route_id", "stop_id", "service_date", "trip_id", "stop_sequence")
        .agg(F.min("timestamp").alias("passed_at"), F.min("arrival_time_seconds").alias("scheduled_at"))
    )


def headways_against_timetable(matches: DataFrame) -> DataFrame:
    """Per route and stop: mean headway of consecutive vehicles, that of the same trips in the timetable, and the mean gap.

    Trips that were never seen at the stop count in neither spacing.
    """
    passed = timed_passings(matches)
    in_time = Window.partitionBy("route_id", "stop_id", "service_date").orderBy("passed_at", "scheduled_at", "trip_id", "stop_sequence")
    headway, scheduled = ((F.col(c) - F.lag(c).over(in_time)) for c in ("passed_at", "scheduled_at"))
    return (
        passed.select("route_id", "stop_id", headway.alias("headway"), scheduled.alias("scheduled"))
        .where("headway is not null")
        .groupBy("route_id", "stop_id")
        .agg(
            F.count("*").alias("headways"),
            (F.avg("headway") / 60).alias("mean_headway_minutes"),
            (F.avg("scheduled") / 60).alias("mean_scheduled_headway_minutes"),
            (F.avg(F.abs(F.col("headway") - F.col("scheduled"))) / 60).alias("mean_abs_deviation_minutes"),
        )
    )
