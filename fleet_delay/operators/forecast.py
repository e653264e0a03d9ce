"""Arrival forecasts: the last known delay of each running trip, carried on to its later calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_delay.functions.timestamps import add_seconds, date_midnight
from fleet_delay.operators.delays import nearest_call_of_each_ping


def reports_until(pings: DataFrame, calls: DataFrame, current_time: str) -> DataFrame:
    """Pings up to ``current_time`` that can still matter to a forecast made then.

    A trip's later call is expected as long after its last ping as the timetable
    has it after the ping's call.  So a last ping that is older than the longest
    such time forecasts nothing, and the scan may skip it.
    """
    clock = F.col("arrival_time_seconds")
    span = calls.agg((F.max(clock) - F.min(clock)).alias("span")).first()["span"] or 0
    now = F.lit(current_time).cast("timestamp_ntz")
    # Clocks and epoch seconds differ by less than a day in every time zone.
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), now)
    recent = F.col("timestamp").between(seconds - span - 86_400, seconds + 86_400)
    return pings.where(recent & (F.col("datetime") <= now))


def forecast_arrivals(matches: DataFrame, deduped: DataFrame, current_time: str | Column) -> DataFrame:
    """Expected arrival of every trip at each call after its latest ping, if after ``current_time``.

    ``matches`` are pings up to that time with the calls they match.
    """
    latest = (
        nearest_call_of_each_ping(matches, more=("vehicle_id", "datetime"))
        .groupBy("trip_id", "service_date")
        .agg(
            F.max_by(
                F.struct("stop_sequence", "route_id", "vehicle_id", "datetime", "delay_seconds"),
                F.struct("timestamp", "id"),
            ).alias("last")
        )
    )
    later = deduped.where("arrival_time_seconds is not null").select(
        "trip_id", F.col("stop_sequence").cast("bigint").alias("stop_sequence"), "stop_id", "arrival_time_seconds"
    )
    scheduled = add_seconds(date_midnight("service_date"), F.col("arrival_time_seconds"))
    now = F.lit(current_time).cast("timestamp_ntz") if isinstance(current_time, str) else current_time
    return (
        latest.join(later, "trip_id")
        .where(F.col("stop_sequence") > F.col("last.stop_sequence"))
        .withColumn("scheduled_arrival", scheduled)
        .withColumn("expected_arrival", add_seconds(F.col("scheduled_arrival"), F.col("last.delay_seconds")))
        .where(F.col("expected_arrival") > now)
        .select(
            "trip_id",
            "service_date",
            "stop_sequence",
            "stop_id",
            "last.route_id",
            "last.vehicle_id",
            F.col("last.datetime").alias("last_report"),
            (F.col("last.delay_seconds") / 60).alias("delay_minutes"),
            "scheduled_arrival",
            "expected_arrival",
        )
    )
