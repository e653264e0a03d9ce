"""Service delivery: which of the trips that the calendar schedules were seen running."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_delay.functions.values import valid_yyyymmdd

WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def service_days(calendar: DataFrame) -> DataFrame:
    """Every (service_id, service_date) on which a service runs."""
    first, last = valid_yyyymmdd("start_date"), valid_yyyymmdd("end_date")
    days = F.when(first <= last, F.sequence(first, last))
    runs = F.get(F.array(*WEEKDAYS), F.weekday("service_date"))
    return (
        calendar.select("service_id", *WEEKDAYS, F.explode(days).alias("service_date"))
        .where(runs == 1)
        .select("service_id", "service_date")
        .distinct()
    )


def service_delivery(trips: DataFrame, calendar: DataFrame, pings: DataFrame) -> DataFrame:
    """Per route and service day: scheduled trips, those seen in a ping, and their share.

    Only days on which any ping was made count.  Pings shrink to one row per trip
    and day before anything is joined.
    """
    seen = (
        pings.select("trip_id", valid_yyyymmdd("start_date").alias("service_date"))
        .where("service_date is not null")
        .distinct()
    )
    running = service_days(calendar).join(seen.select("service_date").distinct(), "service_date")
    scheduled = trips.select("route_id", "trip_id", "service_id").join(running, "service_id")
    scheduled = scheduled.select("route_id", "trip_id", "service_date").distinct()
    observed = seen.where("trip_id is not null").withColumn("observed", F.lit(1))
    return (
        scheduled.join(observed, ["trip_id", "service_date"], "left")
        .groupBy("route_id", "service_date")
        .agg(F.count("*").alias("scheduled_trips"), F.count("observed").alias("observed_trips"))
        .withColumn("delivered_pct", 100 * F.col("observed_trips") / F.col("scheduled_trips"))
    )
