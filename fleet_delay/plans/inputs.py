"""Shared lazy inputs of the jobs: pings, timetable, matched rows, features.

Each builder returns a lazy DataFrame over the tables of ``data_dir``; jobs
compose them, so a report is a single plan from the parquet scans up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_delay.operators.delays import arrival_delay, expected_arrival, predicted_delay_fallback
from fleet_delay.operators.features import all_features
from fleet_delay.operators.matching import dedupe_schedule, match_schedule
from fleet_delay.schema import DEFAULT_TZ
from fleet_delay.session import run_folder
from fleet_delay.sources.positions import localize_timestamps, read_positions
from fleet_delay.sources.timetable import read_stop_times

# Trip baselines of reports that cover every route at once: a trip's rows on
# one route, which equals running each route on its own pings.
ROUTE_TRIP_KEYS = ("route_id", "trip_id")


def pings(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every ping row, repeats kept, with local wall clock and clock seconds."""
    return localize_timestamps(read_positions(spark, data_dir), tz)


def distinct_pings(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per ping id; rows sharing an id are copies of each other."""
    return localize_timestamps(read_positions(spark, data_dir).dropDuplicates(["id"]), tz)


def calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stop_times row with clock seconds."""
    return read_stop_times(spark, data_dir)


def deduped_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One call per (trip_id, stop_sequence), first non-null per column."""
    return dedupe_schedule(read_stop_times(spark, data_dir, keep_order=True))


def matched(spark: SparkSession, data_dir: str, fill: bool = False, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every ping matched to its scheduled call."""
    return match_schedule(pings(spark, data_dir, tz), calls(spark, data_dir), deduped_calls(spark, data_dir), fill)


# Matched columns that the trip baselines and the delays read.
DELAY_COLUMNS = [
    "id",
    "timestamp",
    "route_id",
    "trip_id",
    "stop_id",
    "start_date",
    "datetime",
    "actual_time_seconds",
    "arrival_time_seconds",
    "departure_time_seconds",
]


def delays(
    spark: SparkSession, data_dir: str, trip_keys: tuple[str, ...] = ("trip_id",), tz: str = DEFAULT_TZ
) -> DataFrame:
    """Matched rows, their delay columns only, with trip baselines and arrival delay, all routes pooled.

    The matcher runs once: its rows are written, and the baselines and the rows
    that they are joined back to read that copy.
    """
    return arrival_delay(materialize(matched(spark, data_dir, tz=tz), "delay_matched", DELAY_COLUMNS), trip_keys)


def feature_table(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ, stored: bool = True) -> DataFrame:
    """The full feature table over all matched rows.

    Matched rows are written once, since the trip baselines and both frequencies
    aggregate them.  ``stored=False`` leaves that out, for callers that only ask for
    the columns.
    """
    rows = matched(spark, data_dir, tz=tz)
    return all_features(materialize(rows, "matched") if stored else rows)


# Matched columns the route and stop reports read before delays are added.
ROUTE_REPORT_COLUMNS = [
    "id",
    "timestamp",
    "route_id",
    "trip_id",
    "stop_id",
    "current_status",
    "datetime",
    "actual_time_seconds",
    "arrival_time",
    "arrival_time_seconds",
]


def route_matched(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Matched rows with a route, the report columns only, written once.

    The trip baselines aggregate these rows and are joined back to them; the
    written copy lets both read it instead of running the matcher twice.
    """
    rows = matched(spark, data_dir, tz=tz).where(F.col("route_id").isNotNull())
    return materialize(rows, "route_matched", ROUTE_REPORT_COLUMNS)


def route_rows(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Matched rows of every route, trip baselines within the route, fallback delay."""
    return predicted_delay_fallback(arrival_delay(route_matched(spark, data_dir, tz), ROUTE_TRIP_KEYS))


def route_arrivals(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Route rows with scheduled and expected arrival instants."""
    return expected_arrival(route_rows(spark, data_dir, tz))


def materialize(df: DataFrame, job: str, columns: list[str] | None = None) -> DataFrame:
    """Write ``df`` (optionally only ``columns``) below the checkpoint folder and read it back.

    Reports that aggregate one input several ways read the written copy, so
    the matcher behind it runs once instead of once per aggregate, and the
    lineage of the later jobs starts at the written table.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    (df.select(*columns) if columns else df).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
