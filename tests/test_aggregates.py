"""Quantiles and sketches against brute-force answers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from fleet_delay.operators.aggregates import approx_distinct_counts
from fleet_delay.plans import inputs, jobs
from fleet_delay.sources.tables import read_table


def test_approx_quantiles_within_rank_bounds(spark, medium_dir):
    got = jobs.approx_route_delay_quantiles(spark, medium_dir).collect()
    rows = inputs.route_rows(spark, medium_dir).where(F.col("predicted_delay_minutes").isNotNull())
    values = {}
    for r in rows.select("route_id", "predicted_delay_minutes").collect():
        values.setdefault(r.route_id, []).append(r.predicted_delay_minutes)
    assert {r.route_id for r in got} == set(values)
    for r in got:
        v = np.array(values[r.route_id])
        n = len(v)
        assert r.n == n
        for q, x in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert x in set(v)
            assert (v < x).sum() <= q * n + 0.01 * n
            assert (v <= x).sum() >= q * n - 0.01 * n


def test_distinct_counts_exact_when_small(spark, medium_dir):
    got = jobs.approx_distinct_counts(spark, medium_dir)
    exact = (
        read_table(spark, medium_dir, "vehicle_positions")
        .where("route_id IS NOT NULL AND start_date IS NOT NULL")
        .groupBy("route_id", "start_date")
        .agg(
            F.count_distinct("vehicle_id").alias("v"),
            F.count_distinct("trip_id").alias("t"),
            F.count_distinct("stop_id").alias("s"),
        )
    )
    joined = got.join(exact, ["route_id", "start_date"])
    assert joined.count() == exact.count() == got.count()
    assert joined.where("vehicles != v OR trips != t OR stops != s").count() == 0


def test_sample_is_exact_size_and_repeatable(spark, medium_dir):
    a = jobs.sample_pings(spark, medium_dir, n=500)
    b = jobs.sample_pings(spark, medium_dir, n=500)
    ids_a = sorted(r.id for r in a.select("id").collect())
    assert len(ids_a) == 500 == len(set(ids_a))
    assert ids_a == sorted(r.id for r in b.select("id").collect())
    everything = jobs.sample_pings(spark, medium_dir, n=10**9).count()
    assert everything == read_table(spark, medium_dir, "vehicle_positions").select("id").distinct().count()


def test_distinct_counts_include_empty_text(spark):
    rows = [("r", "d", "", "t", None), ("r", "d", "v", "t", None)]
    pings = spark.createDataFrame(rows, "route_id string, start_date string, vehicle_id string, trip_id string, stop_id string")
    row = approx_distinct_counts(pings).first()
    assert (row["vehicles"], row["trips"], row["stops"]) == (2, 1, 0)
