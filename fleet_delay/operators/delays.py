"""Delay measures of matched rows.

The model's delay is drift along a trip: time elapsed since the trip's first
observation minus scheduled time since its earliest call.  The two baselines
are per-trip minima; they are computed as a grouped aggregate (combined
map-side, so a hot trip is pre-aggregated before the shuffle) and joined
back, which adaptive execution broadcasts when the per-trip table is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_delay.functions.timestamps import add_minutes_exact, add_seconds, date_midnight
from fleet_delay.functions.values import null_safe_true, valid_yyyymmdd
from fleet_delay.operators.joins import all_not_null, left_join_on_keys

# A delay within this many seconds either way is on time.
ON_TIME_SECONDS = 60
SECONDS_PER_DAY = 86400


def trip_baselines(rows: DataFrame, trip_keys: tuple[str, ...] = ("trip_id",)) -> DataFrame:
    """Per trip: earliest scheduled arrival second and earliest observed second."""
    return (
        rows.where(all_not_null(*trip_keys))
        .groupBy(*trip_keys)
        .agg(
            F.min("arrival_time_seconds").alias("trip_start_scheduled_seconds"),
            F.min(F.col("actual_time_seconds").cast("bigint")).alias("trip_start_actual_seconds"),
        )
    )


def arrival_delay(rows: DataFrame, trip_keys: tuple[str, ...] = ("trip_id",)) -> DataFrame:
    """Add trip baselines, elapsed times and the arrival delay.

    Adds trip_start_scheduled_seconds, scheduled_elapsed_seconds,
    trip_start_actual_seconds, actual_elapsed_seconds, arrival_delay_seconds
    and arrival_delay_minutes.  Minima pool every row of the trip, unmatched
    rows included; a null trip key nulls all six.  ``trip_keys`` may add the
    route (reports per route) or the service day.
    """
    keys = list(trip_keys)
    spread = ["id", "timestamp"] if "id" in rows.columns else None
    joined = left_join_on_keys(rows, trip_baselines(rows, trip_keys), keys, spread_by=spread)
    sched = F.col("arrival_time_seconds") - F.col("trip_start_scheduled_seconds")
    actual = F.col("actual_time_seconds").cast("bigint") - F.col("trip_start_actual_seconds")
    ordered = [c for c in joined.columns if c not in ("trip_start_scheduled_seconds", "trip_start_actual_seconds")]
    return (
        joined.select(*ordered, "trip_start_scheduled_seconds", "trip_start_actual_seconds")
        .withColumn("scheduled_elapsed_seconds", sched)
        .withColumn("actual_elapsed_seconds", actual)
        .withColumn(
            "arrival_delay_seconds",
            F.col("actual_elapsed_seconds") - F.col("scheduled_elapsed_seconds"),
        )
        .withColumn("arrival_delay_minutes", F.col("arrival_delay_seconds") / F.lit(60.0))
    )


def delay_flags(rows: DataFrame, delay_col: str = "arrival_delay_seconds") -> DataFrame:
    """``is_delayed`` (> 0), ``is_early`` (< 0), ``is_on_time`` (within ±60 s).

    The flags overlap, and all are false for a null delay.
    """
    d = F.col(delay_col)
    return rows.withColumns(
        {
            "is_delayed": null_safe_true(d > 0),
            "is_early": null_safe_true(d < 0),
            "is_on_time": null_safe_true((d >= -ON_TIME_SECONDS) & (d <= ON_TIME_SECONDS)),
        }
    )


def departure_delay(rows: DataFrame) -> DataFrame:
    """Departure delay against the trip's earliest scheduled *arrival*."""
    dep_sched = F.col("departure_time_seconds") - F.col("trip_start_scheduled_seconds")
    return (
        rows.withColumn("departure_scheduled_elapsed_seconds", dep_sched)
        .withColumn(
            "departure_delay_seconds",
            F.col("actual_elapsed_seconds") - F.col("departure_scheduled_elapsed_seconds"),
        )
        .withColumn("departure_delay_minutes", F.col("departure_delay_seconds") / F.lit(60.0))
    )


def absolute_delay(rows: DataFrame) -> DataFrame:
    """Observed clock minus scheduled clock, without day wrap or baseline."""
    t = F.col("actual_time_seconds").cast("bigint")
    return rows.withColumns(
        {
            "absolute_arrival_delay_seconds": t - F.col("arrival_time_seconds"),
            "absolute_departure_delay_seconds": t - F.col("departure_time_seconds"),
        }
    )


def predicted_delay_fallback(rows: DataFrame) -> DataFrame:
    """``predicted_delay_minutes`` when no model is given: the observed delay."""
    return rows.withColumn("predicted_delay_minutes", F.col("arrival_delay_minutes"))


def _scheduled_on(day_midnight: Column) -> Column:
    return add_seconds(day_midnight, F.col("arrival_time_seconds"))


def expected_arrival(rows: DataFrame, rollover: bool = False) -> DataFrame:
    """Add ``scheduled_arrival`` and ``expected_arrival`` (wall clocks).

    By default the call's clock is placed on the ping's local date and only
    clocks from 0 to 23:59:59 count.  With ``rollover`` the call goes on the
    day before, the same day or the day after, whichever puts it nearest the
    ping (the earlier on a tie), so calls past midnight get times too.
    ``expected_arrival`` adds ``predicted_delay_minutes`` to the microsecond.
    """
    midnight = date_midnight("datetime")
    secs = F.col("arrival_time_seconds")
    if not rollover:
        in_day = (secs >= 0) & (secs < SECONDS_PER_DAY)
        scheduled = F.when(in_day, _scheduled_on(midnight))
    else:
        # Offsets in seconds of each candidate from the ping, by wall clock:
        # candidate(k) - datetime = k * 86400 + arrival - actual_time_seconds.
        base = secs - F.col("actual_time_seconds").cast("bigint")
        dists = [(k, F.abs(base + k * SECONDS_PER_DAY)) for k in (-1, 0, 1)]
        best = None
        for k, dist in dists:
            others_ok = None
            for k2, d2 in dists:
                if k2 == k:
                    continue
                # Earlier candidates win ties.
                cmp = dist <= d2 if k2 > k else dist < d2
                others_ok = cmp if others_ok is None else (others_ok & cmp)
            choice = add_seconds(F.date_add(F.to_date("datetime"), k).cast("timestamp_ntz"), secs)
            best = F.when(others_ok, choice) if best is None else best.when(others_ok, choice)
        scheduled = F.when(F.col("datetime").isNotNull() & secs.isNotNull(), best)
    return rows.withColumn("scheduled_arrival", scheduled).withColumn(
        "expected_arrival",
        F.when(
            F.col("predicted_delay_minutes").isNotNull(),
            add_minutes_exact(F.col("scheduled_arrival"), F.col("predicted_delay_minutes")),
        ),
    )


def service_day_delay(rows: DataFrame, required: str = "route_id") -> DataFrame:
    """Schedule delay against the call's clock on the ping's service day.

    Keeps rows with a value in ``required``, a wall clock, an arrival second and
    a valid ``start_date``; ``delay_seconds`` is the wall-clock difference between the
    ping and service-day midnight plus the arrival second, so 24:10:00 falls
    on the next calendar day.
    """
    service_date = valid_yyyymmdd("start_date")
    days = F.datediff(F.to_date("datetime"), F.col("service_date")).cast("bigint")
    delay = days * SECONDS_PER_DAY + F.col("actual_time_seconds").cast("bigint") - F.col("arrival_time_seconds")
    return (
        rows.withColumn("service_date", service_date)
        .where(all_not_null(required, "datetime", "arrival_time_seconds", "service_date"))
        .withColumn("delay_seconds", delay)
    )


def nearest_call_of_each_ping(matches: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """One row per ping id: of the calls it matches, the one with the smallest delay either way.

    ``more`` names further columns of the ping to keep.
    """
    timed = service_day_delay(matches, required="stop_sequence")
    nearest = F.min(
        F.struct(
            F.abs("delay_seconds").alias("off_schedule"),
            "arrival_time_seconds",
            F.col("stop_sequence").cast("bigint").alias("stop_sequence"),
            "delay_seconds",
            "service_date",
            "timestamp",
            "route_id",
            "trip_id",
            "stop_id",
            *more,
        )
    )
    return timed.groupBy("id").agg(nearest.alias("call")).select("id", "call.*")


def trip_delay_profile(matches: DataFrame) -> DataFrame:
    """Per trip, service day and stop sequence: the mean delay and its change since the previous stop seen."""
    along_trip = Window.partitionBy("trip_id", "service_date").orderBy("stop_sequence")
    return (
        nearest_call_of_each_ping(matches)
        .groupBy("trip_id", "service_date", "stop_sequence")
        .agg(
            F.min("stop_id").alias("stop_id"),
            F.count("*").alias("pings"),
            (F.avg("delay_seconds") / 60).alias("delay_minutes"),
        )
        .withColumn("previous_stop_sequence", F.lag("stop_sequence").over(along_trip))
        .withColumn("delay_change_minutes", F.col("delay_minutes") - F.lag("delay_minutes").over(along_trip))
    )
