"""Feature blocks of the feature table, each one ``withColumns`` projection.

Blocks whose input column is absent are skipped, which is a schema check and
runs no job.  The full table (``all_features``) applies time, route, traffic
and delay features in that order; the order matters because the traffic
block overwrites ``stop_sequence`` before the sequence comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_delay.functions.timestamps import utc_wall_clock
from fleet_delay.functions.values import (
    bearing_direction,
    filled,
    is_present,
    null_safe_true,
    speed_category,
)
from fleet_delay.operators.delays import arrival_delay, delay_flags, departure_delay
from fleet_delay.operators.joins import left_join_on_keys
from fleet_delay.schema import STATUS_SHORT_NAMES, STATUS_VALUES

MORNING_RUSH_HOURS = (7, 8, 9)
EVENING_RUSH_HOURS = (17, 18, 19)


def time_features(df: DataFrame, time_col: str = "datetime") -> DataFrame:
    """Calendar and rush-hour features from a wall clock.

    Without ``time_col`` the epoch ``timestamp`` is read as UTC; with neither
    the frame is returned unchanged.  Monday is day 0.
    """
    if time_col not in df.columns:
        if "timestamp" not in df.columns:
            return df
        df = df.withColumn(time_col, utc_wall_clock("timestamp"))
    t = F.col(time_col)
    hour = F.hour(t)
    dow = F.weekday(t)
    morning = null_safe_true(hour.isin(*MORNING_RUSH_HOURS))
    evening = null_safe_true(hour.isin(*EVENING_RUSH_HOURS))
    return df.withColumns(
        {
            "hour": hour,
            "day_of_week": dow,
            "day_of_month": F.dayofmonth(t),
            "month": F.month(t),
            "is_weekend": null_safe_true(dow >= 5),
            "is_rush_hour": morning | evening,
            "is_morning_rush": morning,
            "is_evening_rush": evening,
            "time_of_day": hour + F.minute(t) / F.lit(60.0),
        }
    )


def id_parts(df: DataFrame) -> DataFrame:
    """First two dash-separated parts of the route and trip ids, as text."""
    out = df
    if "route_id" in df.columns:
        parts = F.split(F.col("route_id"), "-", -1)
        out = out.withColumns({"route_prefix": F.get(parts, 0), "route_suffix": F.get(parts, 1)})
    if "trip_id" in df.columns:
        parts = F.split(F.col("trip_id"), "-", -1)
        out = out.withColumns({"trip_id_numeric": F.get(parts, 0), "trip_date_suffix": F.get(parts, 1)})
    return out


def key_frequencies(df: DataFrame, key: str, partition: tuple[str, ...] = ()) -> DataFrame:
    """Rows per non-null ``key`` (within ``partition``): a pre-aggregated count."""
    keys = [*partition, key]
    return df.where(F.col(key).isNotNull()).groupBy(*keys).agg(F.count("*").alias("frequency"))


def frequency_features(df: DataFrame, partition: tuple[str, ...] = ()) -> DataFrame:
    """Add ``route_frequency`` and ``vehicle_frequency``; null for a null id.

    Each count is a grouped aggregate joined back on its key; routes and
    vehicles are few, so adaptive execution broadcasts the counts.
    """
    out = df
    spread = ["id", "timestamp"] if "id" in df.columns else None
    for key, name in (("route_id", "route_frequency"), ("vehicle_id", "vehicle_frequency")):
        if key not in df.columns:
            continue
        counts = key_frequencies(df, key, partition).withColumnRenamed("frequency", name)
        out = left_join_on_keys(out, counts, [*partition, key], spread_by=spread)
    return out


def route_features(df: DataFrame, partition: tuple[str, ...] = ()) -> DataFrame:
    """Id parts and frequencies, in the feature table's column order."""
    out = id_parts(df)
    out = frequency_features(out, partition)
    cols = [c for c in df.columns]
    order = ["route_prefix", "route_suffix", "route_frequency", "trip_id_numeric", "trip_date_suffix", "vehicle_frequency"]
    return out.select(*cols, *[c for c in order if c in out.columns])


def speed_features(df: DataFrame) -> DataFrame:
    """``has_speed``, zero-filled ``speed``, ``is_moving`` and ``speed_category``."""
    if "speed" not in df.columns:
        return df
    return (
        df.withColumn("has_speed", is_present("speed"))
        .withColumn("speed", filled("speed"))
        .withColumn("is_moving", F.col("speed") > 0)
        .withColumn("speed_category", speed_category("speed"))
    )


def bearing_features(df: DataFrame) -> DataFrame:
    """``has_bearing``, zero-filled ``bearing`` and the compass ``bearing_direction``."""
    if "bearing" not in df.columns:
        return df
    return (
        df.withColumn("has_bearing", is_present("bearing"))
        .withColumn("bearing", filled("bearing"))
        .withColumn("bearing_direction", bearing_direction("bearing"))
    )


def location_features(df: DataFrame) -> DataFrame:
    """``has_location`` when both coordinates are present; then zero-fill each."""
    if "latitude" not in df.columns or "longitude" not in df.columns:
        return df
    return df.withColumn("has_location", is_present("latitude") & is_present("longitude")).withColumns(
        {"latitude": filled("latitude"), "longitude": filled("longitude")}
    )


def status_features(df: DataFrame, values: tuple[str, ...] = STATUS_VALUES) -> DataFrame:
    """Short-named flags for the three statuses and one ``status_<VALUE>`` per value.

    The value list is fixed, so the columns never depend on the data; the
    value-named flags come in sorted order.
    """
    if "current_status" not in df.columns:
        return df
    s = F.col("current_status")
    short = {name: null_safe_true(s == value) for name, value in zip(STATUS_SHORT_NAMES, STATUS_VALUES)}
    named = {f"status_{v}": null_safe_true(s == v) for v in sorted(values)}
    return df.withColumns(short).withColumns(named)


def stop_sequence_features(df: DataFrame) -> DataFrame:
    """Overwrite ``stop_sequence`` with the ping's own sequence (or 0); add ``is_at_stop``."""
    if "current_stop_sequence" not in df.columns:
        return df
    return df.withColumn(
        "stop_sequence", F.coalesce(F.col("current_stop_sequence"), F.lit(0).cast("bigint"))
    ).withColumn("is_at_stop", F.col("current_stop_sequence").isNotNull())


def traffic_features(df: DataFrame) -> DataFrame:
    """Speed, bearing, location, status and stop-sequence blocks."""
    out = speed_features(df)
    out = bearing_features(out)
    out = location_features(out)
    out = status_features(out)
    return stop_sequence_features(out)


def sequence_comparison(df: DataFrame) -> DataFrame:
    """``sequence_match`` (equal, false on null) and ``sequence_diff``."""
    if "current_stop_sequence" not in df.columns or "stop_sequence" not in df.columns:
        return df
    cur, seq = F.col("current_stop_sequence"), F.col("stop_sequence")
    return df.withColumns({"sequence_match": null_safe_true(cur == seq), "sequence_diff": cur - seq})


def delay_features(df: DataFrame, trip_keys: tuple[str, ...] = ("trip_id",)) -> DataFrame:
    """Arrival and departure delays, delay flags and the sequence comparison."""
    out = arrival_delay(df, trip_keys)
    out = delay_flags(out)
    out = departure_delay(out)
    return sequence_comparison(out)


# Order of the leading ping and call columns of the feature table; the
# numeric ones lead the model's feature list in this order.
FEATURE_TABLE_PING_ORDER = (
    "id",
    "vehicle_id",
    "vehicle_label",
    "trip_id",
    "route_id",
    "start_date",
    "schedule_relationship",
    "stop_id",
    "current_status",
    "timestamp",
    "ingested_at",
    "latitude",
    "longitude",
    "bearing",
    "speed",
    "current_stop_sequence",
    "datetime",
    "actual_time_seconds",
    "stop_sequence",
    "stop_sequence_direct",
    "arrival_time",
    "departure_time",
    "stop_headsign",
    "pickup_type",
    "drop_off_type",
    "shape_dist_traveled",
    "route_code",
    "timepoint",
    "arrival_time_seconds",
    "departure_time_seconds",
)


def all_features(
    matched: DataFrame,
    trip_keys: tuple[str, ...] = ("trip_id",),
    frequency_partition: tuple[str, ...] = (),
) -> DataFrame:
    """The full feature table over matched rows.

    Time, route, traffic and then delay features.  The delay block runs only
    when the frame has scheduled clocks.  ``trip_keys`` and
    ``frequency_partition`` scope the frame-dependent features, for example
    to a route when reports cover all routes at once.
    """
    lead = [c for c in FEATURE_TABLE_PING_ORDER if c in matched.columns]
    rest = [c for c in matched.columns if c not in lead]
    out = matched.select(*lead, *rest)
    out = time_features(out)
    out = route_features(out, frequency_partition)
    out = traffic_features(out)
    if "arrival_time" in out.columns or "departure_time" in out.columns:
        out = delay_features(out, trip_keys)
    return out
