"""Batch jobs over a data directory, one function per report or table.

Every job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame.  Jobs whose purpose is to write
tables (ingest, timetable load, exploration report) write below the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_delay.operators import aggregates as agg
from fleet_delay.operators import features as feat
from fleet_delay.operators import matching as match
from fleet_delay.operators import quality, ranking
from fleet_delay.operators.delays import (
    absolute_delay as add_absolute_delay,
)
from fleet_delay.operators.delays import (
    delay_flags as add_delay_flags,
)
from fleet_delay.operators.delays import (
    departure_delay as add_departure_delay,
)
from fleet_delay.operators.delays import (
    expected_arrival as add_expected_arrival,
)
from fleet_delay.operators.delays import (
    predicted_delay_fallback as add_fallback,
)
from fleet_delay.operators.delays import service_day_delay
from fleet_delay.operators.delays import (
    trip_delay_profile as delay_profile,
)
from fleet_delay.operators.delivery import service_delivery as trips_delivered
from fleet_delay.operators.dwell import dwell_times
from fleet_delay.operators.forecast import forecast_arrivals, reports_until
from fleet_delay.operators.headways import headway_regularity, headways_against_timetable
from fleet_delay.operators.sampling import sample_distinct
from fleet_delay.operators.segments import segment_travel_times as travel_times
from fleet_delay.plans import inputs
from fleet_delay.schema import POSITION_COLUMNS, STOP_TIMES_COLUMNS
from fleet_delay.session import run_folder
from fleet_delay.sources.dumps import ingest_dumps, read_dump_lines
from fleet_delay.sources.feed_documents import ingest_feed_documents as ingest_documents
from fleet_delay.sources.positions import read_positions
from fleet_delay.sources.snapshots import unnest_snapshots
from fleet_delay.sources.tables import read_table
from fleet_delay.sources.timetable import load_timetable as read_timetable
from fleet_delay.sources.timetable import write_timetable

# Local wall clock at which the "next arrivals" reports are taken by default.
DEFAULT_CURRENT_TIME = "2026-03-09 12:00:00"
# Local wall clock at which arrivals are forecast by default.
DEFAULT_FORECAST_TIME = "2026-03-11 08:30:00"


# --- sources -----------------------------------------------------------------


def load_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the timetable, add clock seconds, write every table; return stop_times."""
    tables = read_timetable(spark, data_dir)
    out = run_folder(spark, "timetable")
    write_timetable(tables, out)
    return spark.read.parquet(f"{out}/stop_times").select(
        *STOP_TIMES_COLUMNS, "arrival_time_seconds", "departure_time_seconds"
    )


def localize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct ping's US/Eastern wall clock and seconds after midnight."""
    return inputs.distinct_pings(spark, data_dir).select("id", "timestamp", "datetime", "actual_time_seconds")


def ingest_position_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV dump lines into ping rows; write pings and quarantined lines."""
    pings, _ = ingest_dumps(read_dump_lines(spark, data_dir), run_folder(spark, "position_dumps"))
    return pings


def ingest_feed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest feed documents into one ping row per entity; write them as a table."""
    out = run_folder(spark, "feed_pings")
    unnest_snapshots(read_table(spark, data_dir, "feed_snapshots")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def ingest_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON feed documents into one ping row per vehicle; write pings and unreadable files."""
    files = read_table(spark, data_dir, "feed_documents").select("file_name", "text")
    pings, _ = ingest_documents(files, run_folder(spark, "feed_documents"))
    return pings.drop("place")


# --- matching ----------------------------------------------------------------


def dedupe_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """One timetable row per (trip_id, stop_sequence), first non-null per column."""
    cols = [
        "trip_id",
        "stop_sequence",
        "arrival_time",
        "departure_time",
        "stop_id",
        "arrival_time_seconds",
        "departure_time_seconds",
        "stop_headsign",
        "pickup_type",
        "drop_off_type",
        "shape_dist_traveled",
        "timepoint",
        "route_code",
    ]
    return inputs.deduped_calls(spark, data_dir).select(*cols)


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ping trip and stop ids, and how many the timetable knows."""
    overlap = match.key_overlap(read_table(spark, data_dir, "vehicle_positions"), inputs.calls(spark, data_dir))
    match.warn_if_no_overlap(overlap)
    return overlap


_DIRECT_COLS = (
    "id",
    "trip_id",
    "stop_id",
    "current_stop_sequence",
    "datetime",
    "actual_time_seconds",
    "stop_sequence",
    "arrival_time",
    "departure_time",
    "arrival_time_seconds",
    "departure_time_seconds",
)


def _direct(spark: SparkSession, data_dir: str) -> DataFrame:
    return match.direct_matches(inputs.pings(spark, data_dir), inputs.calls(spark, data_dir))


def direct_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ping left-joined to the calls sharing its trip_id and stop_id."""
    return _direct(spark, data_dir).select(*_DIRECT_COLS)


def sequence_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct matches with the ``_seq`` columns of the trip-and-sequence lookup."""
    rows = match.sequence_fallback(_direct(spark, data_dir), inputs.deduped_calls(spark, data_dir))
    seq_cols = [c + match.SEQ_SUFFIX for c in ("stop_id", "stop_sequence", "arrival_time", "departure_time")]
    seq_cols += ["arrival_time_seconds_seq", "departure_time_seconds_seq"]
    return rows.select(*_DIRECT_COLS, *seq_cols)


def suspect_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct matches with their clock gap and the suspect flag."""
    return match.flag_suspect(_direct(spark, data_dir)).select(
        "id", "trip_id", "stop_id", "stop_sequence", "actual_time_seconds", "arrival_time_seconds", "gap_seconds", "suspect"
    )


def nearest_time_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspect rows re-timed to the nearest call at their stop, when nearer."""
    flagged = match.flag_suspect(_direct(spark, data_dir)).where(F.col("suspect"))
    repaired = match.repair_nearest_time(flagged, inputs.calls(spark, data_dir))
    return repaired.select(
        "id",
        "trip_id",
        "stop_id",
        "actual_time_seconds",
        "stop_sequence",
        "arrival_time",
        "departure_time",
        "arrival_time_seconds",
        "departure_time_seconds",
        "repaired",
    )


def match_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ping matched to its call; warns on no shared ids; writes the table."""
    key_overlap(spark, data_dir)
    out = run_folder(spark, "matched")
    inputs.matched(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def match_schedule_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matcher with sequence-fallback calls filled in before the repair."""
    return inputs.matched(spark, data_dir, fill=True)


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of matched rows that carry a scheduled arrival."""
    return match.match_rate(inputs.matched(spark, data_dir))


# --- delays ------------------------------------------------------------------


def arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched row: trip baselines, elapsed times and arrival delay."""
    return inputs.delays(spark, data_dir).select(
        "id",
        "trip_id",
        "actual_time_seconds",
        "arrival_time_seconds",
        "trip_start_scheduled_seconds",
        "trip_start_actual_seconds",
        "scheduled_elapsed_seconds",
        "actual_elapsed_seconds",
        "arrival_delay_seconds",
        "arrival_delay_minutes",
    )


def departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched row: departure delay against the trip's arrival baseline."""
    return add_departure_delay(inputs.delays(spark, data_dir)).select(
        "id",
        "trip_id",
        "departure_time_seconds",
        "departure_scheduled_elapsed_seconds",
        "departure_delay_seconds",
        "departure_delay_minutes",
    )


def delay_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late, early and on-time flags of each matched row."""
    return add_delay_flags(inputs.delays(spark, data_dir)).select(
        "id", "arrival_delay_seconds", "is_delayed", "is_early", "is_on_time"
    )


def absolute_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed clock minus scheduled clock per matched row."""
    return add_absolute_delay(inputs.matched(spark, data_dir)).select(
        "id", "trip_id", "stop_id", "absolute_arrival_delay_seconds", "absolute_departure_delay_seconds"
    )


def predicted_delay_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted delay without a model: the observed arrival delay."""
    return add_fallback(inputs.delays(spark, data_dir)).select(
        "id", "route_id", "trip_id", "stop_id", "predicted_delay_minutes"
    )


_ARRIVAL_COLS = ("id", "datetime", "arrival_time_seconds", "predicted_delay_minutes", "scheduled_arrival", "expected_arrival")


def expected_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled and expected arrival on the ping's local date."""
    return add_expected_arrival(add_fallback(inputs.delays(spark, data_dir))).select(*_ARRIVAL_COLS)


def expected_arrival_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled and expected arrival on the service day nearest the ping."""
    rows = add_fallback(inputs.delays(spark, data_dir))
    return add_expected_arrival(rows, rollover=True).select(*_ARRIVAL_COLS)


def delay_by_service_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay with trip baselines per trip and service day."""
    return inputs.delays(spark, data_dir, ("trip_id", "start_date")).select(
        "id",
        "trip_id",
        "start_date",
        "trip_start_scheduled_seconds",
        "trip_start_actual_seconds",
        "arrival_delay_seconds",
        "arrival_delay_minutes",
    )


def daily_route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and service date: delay against the call's clock that day."""
    return agg.daily_route_delay(service_day_delay(inputs.matched(spark, data_dir)))


# --- features ----------------------------------------------------------------


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar and rush-hour features per distinct ping."""
    return feat.time_features(inputs.distinct_pings(spark, data_dir)).select(
        "id",
        "hour",
        "day_of_week",
        "day_of_month",
        "month",
        "is_weekend",
        "is_morning_rush",
        "is_evening_rush",
        "is_rush_hour",
        "time_of_day",
    )


def route_trip_id_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two dash-separated parts of route and trip ids per distinct ping."""
    return feat.id_parts(inputs.distinct_pings(spark, data_dir)).select(
        "id", "route_prefix", "route_suffix", "trip_id_numeric", "trip_date_suffix"
    )


def frequency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched rows per route id and per vehicle id."""
    keys = [F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("key_value")) for kind in ("route", "vehicle")]
    named = inputs.matched(spark, data_dir).select(F.explode(F.array(*keys)).alias("key")).select("key.*")
    return feat.key_frequencies(named, "key_value", ("kind",)).select("kind", "key_value", "frequency")


def speed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed presence, zero-filled speed, motion flag and band per distinct ping."""
    rows = read_table(spark, data_dir, "vehicle_positions").dropDuplicates(["id"])
    return feat.speed_features(rows).select(
        "id", "has_speed", F.col("speed").alias("speed_filled"), "is_moving", "speed_category"
    )


def bearing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bearing presence, zero-filled bearing and compass direction per distinct ping."""
    rows = read_table(spark, data_dir, "vehicle_positions").dropDuplicates(["id"])
    return feat.bearing_features(rows).select(
        "id", "has_bearing", F.col("bearing").alias("bearing_filled"), "bearing_direction"
    )


def location_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location presence and zero-filled coordinates per distinct ping."""
    rows = read_table(spark, data_dir, "vehicle_positions").dropDuplicates(["id"])
    return feat.location_features(rows).select(
        "id",
        "has_location",
        F.col("latitude").alias("latitude_filled"),
        F.col("longitude").alias("longitude_filled"),
    )


def status_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status flags under short and value-named columns per distinct ping."""
    rows = read_table(spark, data_dir, "vehicle_positions").dropDuplicates(["id"])
    return feat.status_features(rows).select(
        "id",
        "status_stopped",
        "status_in_transit",
        "status_incoming",
        "status_STOPPED_AT",
        "status_IN_TRANSIT_TO",
        "status_INCOMING_AT",
    )


def stop_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-table stop_sequence and the at-stop flag per distinct ping."""
    rows = read_table(spark, data_dir, "vehicle_positions").dropDuplicates(["id"])
    return feat.stop_sequence_features(rows).select("id", "stop_sequence", "is_at_stop")


def sequence_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported versus matched stop sequence per matched row."""
    return feat.sequence_comparison(inputs.matched(spark, data_dir)).select(
        "id", "current_stop_sequence", "stop_sequence", "sequence_match", "sequence_diff"
    )


def all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full feature table over every matched row."""
    return inputs.feature_table(spark, data_dir)


# --- profiles and quality ----------------------------------------------------


def profile_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the ping table."""
    return agg.profile_positions(inputs.pings(spark, data_dir))


def profile_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the timetable."""
    return agg.profile_schedule(read_table(spark, data_dir, "stop_times"))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten routes with most pings."""
    return ranking.top_routes(read_table(spark, data_dir, "vehicle_positions"))


def validate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts of the ping table."""
    return quality.validate_positions(read_table(spark, data_dir, "vehicle_positions"))


def validate_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts of stop_times."""
    return quality.validate_timetable(inputs.calls(spark, data_dir))


def sample_pings(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` distinct pings."""
    rows = read_table(spark, data_dir, "vehicle_positions").select(*POSITION_COLUMNS)
    return sample_distinct(rows, n, seed)


# --- network delay statistics ------------------------------------------------


def delay_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-wide statistics of the observed arrival delay."""
    return agg.delay_statistics(inputs.delays(spark, data_dir))


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of the observed arrival delay."""
    rows = inputs.delays(spark, data_dir).select("arrival_delay_minutes")
    return agg.histogram(rows, "arrival_delay_minutes")


def approx_route_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: approximate 10th, 50th and 90th percentiles of the delay."""
    return agg.approx_route_delay_quantiles(inputs.route_rows(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and service day: approximate distinct vehicles, trips and stops."""
    return agg.approx_distinct_counts(read_table(spark, data_dir, "vehicle_positions"))


# --- route and stop reports --------------------------------------------------


def route_delay_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: observations, distinct trips and stops, delay statistics."""
    return agg.route_delay_statistics(inputs.route_rows(spark, data_dir))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per route and reported vehicle status."""
    return agg.status_breakdown(inputs.route_rows(spark, data_dir))


def hourly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay per route and local hour."""
    return agg.hourly_delay(inputs.route_rows(spark, data_dir))


def peak_delay_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, the three hours with the highest mean delay."""
    return ranking.peak_delay_hours(agg.hourly_delay(inputs.route_rows(spark, data_dir)))


def stop_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay and delay count per route and stop."""
    return agg.stop_delay(inputs.route_rows(spark, data_dir))


def worst_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, the five stops with the highest mean delay."""
    return ranking.worst_stops(agg.stop_delay(inputs.route_rows(spark, data_dir)))


def best_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, the last five stops of the worst-first order."""
    return ranking.best_stops(agg.stop_delay(inputs.route_rows(spark, data_dir)))


def route_stop_hourly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, delay count and mean delay per route, stop and local hour."""
    return agg.route_stop_hourly_delay(inputs.route_rows(spark, data_dir))


def next_arrivals(spark: SparkSession, data_dir: str, current_time: str = DEFAULT_CURRENT_TIME) -> DataFrame:
    """Per route and stop, the three most recently observed future arrivals."""
    return ranking.next_arrivals(inputs.route_arrivals(spark, data_dir), current_time)


def scheduled_arrival_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and stop, the first five distinct arrival clocks in text order."""
    return ranking.scheduled_arrival_times(inputs.matched(spark, data_dir))


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and stop: spacing of consecutive trips and how often they bunch."""
    return headway_regularity(inputs.distinct_pings(spark, data_dir))


def stop_headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and stop: spacing of consecutive vehicles against the timetable's spacing of the same trips."""
    return headways_against_timetable(_direct(spark, data_dir))


def trip_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip and service day: delay at each stop and its change from the previous one."""
    return delay_profile(_direct(spark, data_dir))


def vehicle_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stop: how long vehicles stand there."""
    return dwell_times(read_positions(spark, data_dir))


def forecast_trip_arrivals(
    spark: SparkSession, data_dir: str, current_time: str = DEFAULT_FORECAST_TIME
) -> DataFrame:
    """Expected arrival of every running trip at each stop still ahead of it, as known at ``current_time``."""
    calls = inputs.calls(spark, data_dir)
    reports = reports_until(inputs.pings(spark, data_dir), calls, current_time)
    return forecast_arrivals(match.direct_matches(reports, calls), inputs.deduped_calls(spark, data_dir), current_time)


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and pair of neighbouring stops: observed travel time against the timetable's."""
    return travel_times(_direct(spark, data_dir), inputs.calls(spark, data_dir))


def service_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and service day: how many of the scheduled trips were seen running."""
    return trips_delivered(*[read_table(spark, data_dir, t) for t in ("trips", "calendar", "vehicle_positions")])
