"""A small worked matching case, built in the test, with the expected delays."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleet_delay.operators.delays import arrival_delay, departure_delay
from fleet_delay.operators.matching import dedupe_schedule, match_schedule
from fleet_delay.schema import POSITION_SCHEMA, STOP_TIMES_SCHEMA
from fleet_delay.sources.positions import localize_timestamps
from fleet_delay.sources.tables import conform
from fleet_delay.sources.timetable import STORED_ORDER, with_clock_seconds

CALLS = [
    ("A-X", "08:00:00", "08:00:00", "1", 1),
    ("A-X", "08:10:00", "08:10:30", "2", 2),
    ("A-X", "08:20:00", "08:20:00", "3", 3),
    ("B-X", "10:05:00", "10:05:00", "2", 5),
    ("C-X", "24:10:00", "24:10:00", "9", 1),
]
# Pings on 2025-11-13 US/Eastern: id, trip, stop, sequence, epoch seconds.
PINGS = [
    (1, "A-X", "1", 1, 1763038860),
    (2, "A-X", "2", 2, 1763039640),
    (3, "A-X", "99", 3, 1763040300),
    (4, "A-X", "2", 2, 1763046000),
    (5, "C-X", "9", 1, 1763096340),
]


def _inputs(spark):
    calls = spark.createDataFrame(CALLS, "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence long")
    calls = with_clock_seconds(conform(calls, STOP_TIMES_SCHEMA))
    ordered = calls.withColumn(STORED_ORDER, F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row")))
    pings = spark.createDataFrame(PINGS, "id long, trip_id string, stop_id string, current_stop_sequence long, timestamp long")
    pings = conform(pings.withColumn("route_id", F.lit("7-1")), POSITION_SCHEMA)
    return localize_timestamps(pings), calls, dedupe_schedule(ordered)


def test_worked_case(spark):
    pings, calls, deduped = _inputs(spark)
    matched = match_schedule(pings, calls, deduped)
    rows = departure_delay(arrival_delay(matched)).orderBy("id").collect()
    assert [r.id for r in rows] == [1, 2, 3, 4, 5]
    assert [r.arrival_delay_minutes for r in rows] == [0.0, 3.0, None, -6.0, 0.0]
    assert [r.departure_delay_minutes for r in rows] == [0.0, 2.5, None, -6.0, 0.0]
    assert rows[2].arrival_time_seq == "08:20:00" and rows[2].arrival_time is None
    assert rows[3].repaired and rows[3].arrival_time == "10:05:00" and rows[3].trip_id == "A-X"
    assert [r.suspect for r in rows] == [False, False, False, True, False]


def test_no_ping_is_lost_and_repair_never_widens_a_gap(spark, medium_dir):
    from fleet_delay.plans import inputs

    pings = inputs.pings(spark, medium_dir)
    matched = inputs.matched(spark, medium_dir)
    assert matched.select("id").distinct().count() == pings.select("id").distinct().count()
    repaired = matched.where("repaired").select(
        "suspect", F.abs(F.col("actual_time_seconds") - F.col("arrival_time_seconds")).alias("gap")
    )
    assert repaired.where("NOT suspect OR gap >= 7200").count() == 0


def test_plans_hold_no_python_udf_or_cartesian_product(spark, medium_dir):
    from fleet_delay.plans import jobs

    for job in (jobs.match_schedule_filled, jobs.arrival_delay, jobs.route_delay_statistics, jobs.key_overlap):
        plan = job(spark, medium_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_matching_scans_the_pings_once(spark, medium_dir):
    from fleet_delay.plans import inputs, jobs

    def scans(df) -> int:
        # The optimized plan comes before Spark lets equal parts share one result.
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        return len([line for line in plan.splitlines() if "Relation" in line and "ingested_at" in line])

    assert scans(inputs.matched(spark, medium_dir)) == 1
    assert scans(inputs.matched(spark, medium_dir, fill=True)) == 1
    assert scans(jobs.frequency_features(spark, medium_dir)) == 1
    # These aggregate a written copy of the matched rows.
    for job in (jobs.arrival_delay, jobs.all_features):
        assert not [name for name in job(spark, medium_dir).inputFiles() if "vehicle_positions" in name]
