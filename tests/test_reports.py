"""Route reports: one route alone equals the network-wide run for that route."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleet_delay.plans import reports

COLS = ["id", "route_id", "trip_id", "stop_id", "predicted_delay_minutes", "expected_arrival"]


def test_single_route_equals_network_run(spark, small_dir):
    everything = reports.route_predictions_for(spark, small_dir).select(*COLS)
    route = everything.where(F.col("route_id").isNotNull()).select("route_id").first().route_id
    alone = reports.route_predictions_for(spark, small_dir, route_id=route).select(*COLS)
    part = everything.where(F.col("route_id") == route)
    assert alone.count() == part.count() > 0
    assert alone.exceptAll(part).count() == 0


def test_missing_route_and_stop_raise(spark, small_dir):
    with pytest.raises(ValueError):
        reports.route_predictions_for(spark, small_dir, route_id="no-such-route")
    with pytest.raises(ValueError):
        reports.stop_arrivals_for(spark, small_dir, stop_id="no-such-stop")


def test_stop_report_lists_in_rank_order(spark, small_dir):
    rows = reports.stop_arrivals(spark, small_dir).collect()
    assert rows
    for r in rows:
        if r.scheduled_arrival_times:
            assert r.scheduled_arrival_times == sorted(r.scheduled_arrival_times)
            assert len(r.scheduled_arrival_times) <= 5
        if r.next_expected_arrivals:
            assert len(r.next_expected_arrivals) <= 3
        if r.avg_delay_minutes is None:
            assert r.avg_delay_formatted is None
        else:
            assert r.avg_delay_formatted.endswith(" minutes")
            assert abs(float(r.avg_delay_formatted.split()[0]) - r.avg_delay_minutes) <= 0.05 + 1e-9


def test_summary_statistics_equal_route_statistics(spark, medium_dir):
    from fleet_delay.plans import jobs

    stats = jobs.route_delay_statistics(spark, medium_dir)
    summary = reports.route_summary(spark, medium_dir).select(*stats.columns)
    key = ["route_id"]
    joined = summary.alias("a").join(stats.alias("b"), key)
    assert joined.count() == stats.count() == summary.count()
    for c in stats.columns:
        if c in key:
            continue
        off = joined.where(
            ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
            & ~(F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) <= F.lit(1e-9) * (F.abs(F.col(f"b.{c}")) + 1))
        )
        assert off.count() == 0, c


def test_stop_report_counts_equal_route_rows(spark, medium_dir):
    from fleet_delay.plans import inputs

    rows = inputs.route_rows(spark, medium_dir).where(F.col("stop_id").isNotNull())
    want = {(r.route_id, r.stop_id): r["count"] for r in rows.groupBy("route_id", "stop_id").count().collect()}
    got = {(r.route_id, r.stop_id): r.observations for r in reports.stop_arrivals(spark, medium_dir).collect()}
    assert got == want


def test_route_predictions_add_features_and_arrivals_to_every_matched_row(spark, small_dir):
    table = reports.route_predictions(spark, small_dir)
    plain = reports.route_predictions_for(spark, small_dir).select(*COLS)
    assert {"hour", "speed_category", "route_frequency", "is_delayed", "expected_arrival"} <= set(table.columns)
    assert table.select(*COLS).exceptAll(plain).count() == 0 and table.count() == plain.count()
    # A route's frequency is the number of its own rows.
    counts = table.groupBy("route_id").agg(F.count("*").alias("n"), F.min("route_frequency"), F.max("route_frequency"))
    assert all(row[1] == row[2] == row[3] for row in counts.collect())


def test_exploration_report_writes_every_table(spark, small_dir):
    written = {row["table"]: row for row in reports.exploration_report(spark, small_dir).collect()}
    assert set(written) == {
        "features", "ping_profile", "schedule_profile", "top_routes", "match_rate", "delay_statistics",
        "delay_histogram", "hourly_delay", "status_counts",
    }
    tables = {name: spark.read.parquet(row["path"]) for name, row in written.items()}
    assert all(tables[name].count() == row["rows"] > 0 for name, row in written.items())
    rows = written["features"]["rows"]
    assert tables["match_rate"].first()["rows"] == rows
    assert tables["status_counts"].agg(F.sum("rows")).first()[0] == tables["features"].where("current_status is not null").count()
    assert written["delay_histogram"]["rows"] == 50 and written["hourly_delay"]["rows"] <= 24


def test_predicted_summary_covers_the_routes_of_the_observed_one(spark, small_dir):
    observed = {row["route_id"]: row for row in reports.route_summary(spark, small_dir).collect()}
    predicted = {row["route_id"]: row for row in reports.predicted_route_summary(spark, small_dir).collect()}
    assert set(predicted) == set(observed)
    # Predictions change delays, not what was observed.
    assert all(predicted[route]["status_breakdown"] == row["status_breakdown"] for route, row in observed.items())
