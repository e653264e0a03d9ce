"""Declared schemas and fixed vocabularies of the data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Default local clock of the network.
DEFAULT_TZ = "US/Eastern"

# Vehicle stop statuses of the real-time feed, in the feed's own spelling.
STATUS_VALUES = ("STOPPED_AT", "IN_TRANSIT_TO", "INCOMING_AT")

# Short flag names for the three statuses, in the same order as STATUS_VALUES.
STATUS_SHORT_NAMES = ("status_stopped", "status_in_transit", "status_incoming")

# Speed bands, right-closed upper bounds, in band order; above the last is "fast".
SPEED_BANDS = (("stopped", 0.0), ("very_slow", 5.0), ("slow", 15.0), ("moderate", 30.0))
SPEED_TOP_BAND = "fast"
# Ordinal codes of the speed bands, in band order.
SPEED_CODES = {"stopped": 0, "very_slow": 1, "slow": 2, "moderate": 3, "fast": 4}

# Compass bands of the bearing: right-closed upper bounds from a lower edge of -1.
BEARING_LOWER_EDGE = -1.0
BEARING_BANDS = (
    ("N", 22.5),
    ("NE", 67.5),
    ("E", 112.5),
    ("SE", 157.5),
    ("S", 202.5),
    ("SW", 247.5),
    ("W", 292.5),
    ("NW", 337.5),
    ("N", 360.0),
)
# Ordinal codes of the compass directions: alphabetical order of the labels.
BEARING_CODES = {"E": 0, "N": 1, "NE": 2, "NW": 3, "S": 4, "SE": 5, "SW": 6, "W": 7}

POSITION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("vehicle_label", T.StringType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("schedule_relationship", T.StringType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("current_stop_sequence", T.LongType()),
        T.StructField("current_status", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("bearing", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
POSITION_COLUMNS = tuple(f.name for f in POSITION_SCHEMA.fields)

STOP_TIMES_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("arrival_time", T.StringType()),
        T.StructField("departure_time", T.StringType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("stop_sequence", T.LongType()),
        T.StructField("stop_headsign", T.StringType()),
        T.StructField("pickup_type", T.IntegerType()),
        T.StructField("drop_off_type", T.IntegerType()),
        T.StructField("shape_dist_traveled", T.DoubleType()),
        T.StructField("timepoint", T.IntegerType()),
        T.StructField("route_code", T.LongType()),
    ]
)
STOP_TIMES_COLUMNS = tuple(f.name for f in STOP_TIMES_SCHEMA.fields)

# Timetable tables of a static feed; only stop_times is required.
TIMETABLE_TABLES = ("stop_times", "trips", "routes", "stops", "calendar")

# Call columns a ping takes from its matched timetable row.
CALL_COLUMNS = (
    "stop_sequence",
    "arrival_time",
    "departure_time",
    "arrival_time_seconds",
    "departure_time_seconds",
    "stop_headsign",
    "pickup_type",
    "drop_off_type",
    "shape_dist_traveled",
    "timepoint",
    "route_code",
)

# Columns of a call that the sequence fallback copies into "_seq" columns.
SEQUENCE_FALLBACK_COLUMNS = (
    "stop_id",
    "stop_sequence",
    "arrival_time",
    "departure_time",
    "arrival_time_seconds",
    "departure_time_seconds",
)

# Columns the nearest-time repair replaces on a re-timed row.
REPAIR_COLUMNS = (
    "stop_sequence",
    "arrival_time",
    "departure_time",
    "arrival_time_seconds",
    "departure_time_seconds",
)

# Model features, in the order the forest sees them.
MODEL_FEATURES = (
    "latitude",
    "longitude",
    "bearing",
    "speed",
    "current_stop_sequence",
    "stop_sequence",
    "route_code",
    "timepoint",
    "arrival_time_seconds",
    "departure_time_seconds",
    "is_weekend",
    "is_rush_hour",
    "is_morning_rush",
    "is_evening_rush",
    "time_of_day",
    "route_frequency",
    "vehicle_frequency",
    "has_speed",
    "is_moving",
    "speed_category",
    "has_bearing",
    "bearing_direction",
    "has_location",
    "status_stopped",
    "status_in_transit",
    "status_incoming",
    "status_INCOMING_AT",
    "status_IN_TRANSIT_TO",
    "status_STOPPED_AT",
    "is_at_stop",
    "trip_start_scheduled_seconds",
    "scheduled_elapsed_seconds",
    "is_delayed",
    "is_early",
    "is_on_time",
    "departure_scheduled_elapsed_seconds",
    "sequence_match",
    "sequence_diff",
)

# The three features computed from the label itself.
LABEL_DERIVED_FEATURES = ("is_delayed", "is_early", "is_on_time")

LABEL = "arrival_delay_minutes"

# The 25 columns never offered to the model: targets and predictions, ids,
# timestamps and dates, the status text and other non-predictive columns.
EXCLUDED_FROM_FEATURES = (
    "arrival_delay_minutes",
    "arrival_delay_seconds",
    "departure_delay_minutes",
    "departure_delay_seconds",
    "predicted_delay_minutes",
    "id",
    "trip_id",
    "route_id",
    "vehicle_id",
    "vehicle_label",
    "stop_id",
    "trip_id_numeric",
    "trip_date_suffix",
    "timestamp",
    "datetime",
    "start_date",
    "scheduled_arrival",
    "expected_arrival",
    "arrival_time",
    "departure_time",
    "current_status",
    "schedule_relationship",
    "stop_headsign",
    "pickup_type",
    "drop_off_type",
)

# Further columns kept out of the model: calendar integers and actual-time
# columns (they would reveal the label exactly), and the matcher's own
# bookkeeping and distance columns.
EXCLUDED_DERIVED = (
    "hour",
    "day_of_week",
    "day_of_month",
    "month",
    "actual_time_seconds",
    "trip_start_actual_seconds",
    "actual_elapsed_seconds",
    "stop_sequence_direct",
    "shape_dist_traveled",
    "ingested_at",
    "suspect",
    "repaired",
    "filled",
)
