"""Data-quality counts of the ping table and the timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_delay.functions.values import is_present
from fleet_delay.operators.aggregates import combine_scalars
from fleet_delay.schema import STATUS_VALUES

# Seconds after its own timestamp beyond which a ping counts as stored late.
LATE_STORAGE_SECONDS = 600


def validate_positions(pings: DataFrame) -> DataFrame:
    """Missing and out-of-range values, repeated ids, re-fetches, late storage.

    One row from one aggregate over one scan.  ``refetched_reports`` counts
    distinct ids with a vehicle and a timestamp beyond the distinct (vehicle,
    timestamp) pairs they report; the other counts include repeats.
    """
    lat, lon, bearing, speed = (F.col(c) for c in ("latitude", "longitude", "bearing", "speed"))
    stored_after = F.unix_micros("ingested_at") - F.col("timestamp") * F.lit(1_000_000)
    reported = F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull()
    out = pings.agg(
        F.count("*").alias("rows"),
        F.count_distinct("id").alias("_ids"),
        F.count_if(F.col("trip_id").isNull()).alias("null_trip"),
        F.count_if(F.col("stop_id").isNull()).alias("null_stop"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamp"),
        F.count_if(F.col("current_status").isNull()).alias("null_status"),
        F.count_if(~is_present(lat) | ~is_present(lon) | ((lat == 0) & (lon == 0))).alias("bad_location"),
        F.count_if(is_present(bearing) & ((bearing < 0) | (bearing > 360))).alias("bad_bearing"),
        F.count_if(F.isnan(speed) | (speed < 0)).alias("bad_speed"),
        F.count_if(F.col("current_status").isNotNull() & ~F.col("current_status").isin(*STATUS_VALUES)).alias(
            "unknown_status"
        ),
        F.count_distinct(F.when(reported, F.col("id"))).alias("_reported_ids"),
        F.count_distinct(F.when(reported, F.struct("vehicle_id", "timestamp"))).alias("_reports"),
        F.count_if(stored_after > LATE_STORAGE_SECONDS * 1_000_000).alias("late_rows"),
        F.count_if(stored_after < 0).alias("early_rows"),
    )
    return out.select(
        "rows",
        (F.col("rows") - F.col("_ids")).alias("repeated_id_rows"),
        "null_trip",
        "null_stop",
        "null_timestamp",
        "null_status",
        "bad_location",
        "bad_bearing",
        "bad_speed",
        "unknown_status",
        (F.col("_reported_ids") - F.col("_reports")).alias("refetched_reports"),
        "late_rows",
        "early_rows",
    )


def validate_timetable(stop_times: DataFrame) -> DataFrame:
    """Blank and unreadable clocks, late-night clocks, repeats and loop trips.

    ``stop_times`` carries the clock seconds of ``load_timetable``.  One row;
    repeats count in every row count.
    """
    arr, secs = F.col("arrival_time"), F.col("arrival_time_seconds")
    keyed = F.col("trip_id").isNotNull() & F.col("stop_sequence").isNotNull()
    raw_cols = [c for c in stop_times.columns if not c.endswith("_seconds")]
    base = stop_times.agg(
        F.count("*").alias("rows"),
        F.count_distinct("trip_id").alias("trips"),
        F.count_distinct(F.struct(*raw_cols)).alias("_distinct_rows"),
        F.count_if(keyed).alias("_keyed"),
        F.count_distinct(F.when(keyed, F.struct("trip_id", "stop_sequence"))).alias("_distinct_keys"),
        F.count_if(F.col("stop_sequence").isNull()).alias("null_stop_sequence"),
        F.count_if(arr.isNull()).alias("blank_arrival"),
        F.count_if(arr.isNotNull() & secs.isNull()).alias("bad_arrival_clock"),
        F.count_if(secs >= 86400).alias("past_midnight"),
    )
    loops = (
        stop_times.where(F.col("trip_id").isNotNull() & F.col("stop_id").isNotNull())
        .groupBy("trip_id", "stop_id")
        .agg(F.count_distinct("stop_sequence").alias("_seqs"))
        .where(F.col("_seqs") >= 2)
        .agg(F.count_distinct("trip_id").alias("loop_trips"))
    )
    combined = combine_scalars(
        [
            (
                base,
                [
                    "rows",
                    "trips",
                    "_distinct_rows",
                    "_keyed",
                    "_distinct_keys",
                    "null_stop_sequence",
                    "blank_arrival",
                    "bad_arrival_clock",
                    "past_midnight",
                ],
            ),
            (loops, ["loop_trips"]),
        ]
    )
    return combined.select(
        "rows",
        "trips",
        (F.col("rows") - F.col("_distinct_rows")).alias("exact_repeat_rows"),
        (F.col("_keyed") - F.col("_distinct_keys")).alias("repeated_keys"),
        "null_stop_sequence",
        "blank_arrival",
        "bad_arrival_clock",
        "past_midnight",
        "loop_trips",
    )
