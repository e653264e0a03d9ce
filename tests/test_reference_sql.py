"""Each job with reference SQL returns the same multiset of rows as DuckDB."""

from __future__ import annotations

import pytest

from fleet_delay.plans import jobs
from fleet_delay.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, duckdb_over


ON_ODD_ROWS = [
    "match_schedule",
    "arrival_delay",
    "validate_positions",
    "validate_timetable",
    "dedupe_schedule",
    "stop_headway_regularity",
    "trip_delay_profile",
    "vehicle_dwell_times",
    "forecast_trip_arrivals",
    "segment_travel_times",
    "service_delivery",
]


@pytest.mark.parametrize("name", ON_ODD_ROWS)
def test_odd_rows_match_reference_sql(spark, odd_dir, name):
    job = getattr(jobs, name)
    assert_same_rows(job(spark, odd_dir), duckdb_over(odd_dir), REFERENCE_SQL[name])


@pytest.mark.parametrize("name", ["localize_timestamps", "expected_arrival_rollover", "daily_route_delay"])
def test_wall_clock_results_do_not_depend_on_session_zone(spark, medium_dir, name):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert_same_rows(getattr(jobs, name)(spark, medium_dir), duckdb_over(medium_dir), REFERENCE_SQL[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("name", ["match_schedule", "arrival_delay", "stop_headways"])
def test_results_do_not_depend_on_partitioning(spark, medium_dir, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert_same_rows(getattr(jobs, name)(spark, medium_dir), duckdb_over(medium_dir), REFERENCE_SQL[name])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
