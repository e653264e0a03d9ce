"""Edge cases of the column functions and feature blocks."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleet_delay.functions.clocks import clock_seconds
from fleet_delay.functions.timestamps import local_wall_clock, seconds_of_day
from fleet_delay.functions.values import bearing_direction, speed_category
from fleet_delay.operators.delays import delay_flags
from fleet_delay.operators.features import id_parts, speed_features, time_features
from fleet_delay.operators.matching import flag_suspect


def test_clock_seconds(spark):
    rows = [("25:10:00",), ("8:05:00",), ("08:30",), ("0800",), (None,), ("07:x5:00",), ("1:2:3:4",), ("24:00:00",)]
    df = spark.createDataFrame(rows, "t string").select(clock_seconds("t").alias("s"))
    assert [r.s for r in df.collect()] == [90600, 29100, 30600, None, None, None, None, 86400]


def test_local_wall_clock_across_spring_forward_and_fall_back(spark):
    df = spark.createDataFrame([(1772953199,), (1772953200,), (1762061400,), (1762065000,), (None,)], "ts long")
    out = df.select(local_wall_clock("ts").cast("string").alias("t"), seconds_of_day(local_wall_clock("ts")).alias("s"))
    got = [(r.t, r.s) for r in out.collect()]
    assert got == [
        ("2026-03-08 01:59:59", 7199),
        ("2026-03-08 03:00:00", 10800),
        ("2025-11-02 01:30:00", 5400),
        ("2025-11-02 01:30:00", 5400),
        (None, None),
    ]


def test_wall_clock_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(1772953200,)], "ts long").select(local_wall_clock("ts").cast("string").alias("t"))
    before = df.first().t
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = df.first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == "2026-03-08 03:00:00"


def test_rush_hours(spark):
    df = spark.createDataFrame([(h,) for h in (6, 7, 9, 10, 19, 20)], "h int").select(
        F.make_timestamp_ntz(F.lit(2026), F.lit(3), F.lit(9), F.col("h"), F.lit(0), F.lit(0)).alias("datetime")
    )
    got = [r.is_rush_hour for r in time_features(df).collect()]
    assert got == [False, True, True, False, True, False]


def test_weekday_starts_monday_zero(spark):
    df = spark.createDataFrame([("2026-03-09 10:00:00",), ("2026-03-15 10:00:00",)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("datetime")
    )
    got = [(r.day_of_week, r.is_weekend) for r in time_features(df).collect()]
    assert got == [(0, False), (6, True)]


def test_id_parts(spark):
    df = spark.createDataFrame([("910", "a-b-c"), ("a-", None)], "route_id string, trip_id string")
    got = [(r.route_prefix, r.route_suffix, r.trip_id_numeric, r.trip_date_suffix) for r in id_parts(df).collect()]
    assert got == [("910", None, "a", "b"), ("a", "", None, None)]


def test_speed_bands(spark):
    df = spark.createDataFrame([(None,), (0.0,), (5.0,), (15.0,), (30.0,), (30.1,), (float("nan"),), (-1.0,)], "speed double")
    got = [(r.has_speed, r.speed_category) for r in speed_features(df).collect()]
    assert [c for _, c in got] == ["stopped", "stopped", "very_slow", "slow", "moderate", "fast", "stopped", "stopped"]
    assert [h for h, _ in got] == [False, True, True, True, True, True, False, True]


def test_bearing_bands(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (22.5,), (337.5,), (360.0,), (361.0,), (22.6,)], "b double")
    got = [r.d for r in df.select(bearing_direction("b").alias("d")).collect()]
    assert got == ["N", None, "N", "NW", "N", None, "NE"]


def test_speed_category_function_is_right_closed(spark):
    df = spark.createDataFrame([(5.0,), (5.000001,)], "s double")
    assert [r.c for r in df.select(speed_category("s").alias("c")).collect()] == ["very_slow", "slow"]


def test_delay_flags_overlap(spark):
    df = spark.createDataFrame([(60,), (61,), (0,), (None,), (-60,)], "arrival_delay_seconds long")
    got = [(r.is_delayed, r.is_early, r.is_on_time) for r in delay_flags(df).collect()]
    assert got == [(True, False, True), (True, False, False), (False, False, True), (False, False, False), (False, True, True)]


def test_gap_of_exactly_an_hour_is_not_suspect(spark):
    df = spark.createDataFrame([(3600, 0), (3601, 0), (None, 5)], "actual_time_seconds int, arrival_time_seconds long")
    assert [r.suspect for r in flag_suspect(df).collect()] == [False, True, False]
