"""Route and stop reports for one route or the whole network at once.

A report over all routes scopes every frame-dependent value to its route:
trip baselines are per (route, trip) and frequencies per route, so the
network-wide run equals running each route on its own pings.  The per-route
pieces are small grouped aggregates joined on ``route_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_delay.modeling.encoding import encoded_column
from fleet_delay.modeling.forest import load_bundle, score
from fleet_delay.operators import aggregates as agg
from fleet_delay.operators import ranking
from fleet_delay.operators.delays import arrival_delay, expected_arrival
from fleet_delay.operators.features import all_features
from fleet_delay.plans import inputs
from fleet_delay.plans.jobs import DEFAULT_CURRENT_TIME, key_overlap
from fleet_delay.schema import POSITION_COLUMNS
from fleet_delay.session import run_folder
from fleet_delay.sources.tables import write_table

ROUTE_PARTITION = ("route_id",)

def route_predictions_for(
    spark: SparkSession,
    data_dir: str,
    route_id: str | None = None,
    model_path: str | None = None,
    narrow: bool = False,
) -> DataFrame:
    """Matched, featured and scored rows of one route or of every route.

    With a model bundle every row (unmatched ones too) is scored; without
    one the predicted delay is the observed delay.  With ``narrow`` (and no
    model) only the columns the route and stop reports read are kept.
    Raises ``ValueError`` when a requested route has no pings.
    """
    rows = inputs.matched(spark, data_dir).where(F.col("route_id").isNotNull())
    if route_id is not None:
        if inputs.pings(spark, data_dir).where(F.col("route_id") == route_id).isEmpty():
            raise ValueError(f"no pings for route {route_id}")
        rows = rows.where(F.col("route_id") == route_id)
    # The rows are written once: baselines and frequencies read that copy, not the matcher.
    rows = inputs.materialize(rows, "route_matched", inputs.ROUTE_REPORT_COLUMNS if narrow and not model_path else None)
    if not model_path:
        # Without a model only the delay features are needed.
        delayed = arrival_delay(rows, inputs.ROUTE_TRIP_KEYS)
        return expected_arrival(delayed.withColumn("predicted_delay_minutes", F.col("arrival_delay_minutes")))
    table = all_features(rows, trip_keys=inputs.ROUTE_TRIP_KEYS, frequency_partition=ROUTE_PARTITION)
    model, features, _ = load_bundle(spark, model_path)
    return expected_arrival(score_in_place(table, model, features))


def score_in_place(table: DataFrame, model, features: list[str]) -> DataFrame:
    """Add the forest's ``predicted_delay_minutes`` to every row of a feature table.

    The assembler reads the feature names, so each feature is swapped for its
    encoded double while scoring and restored afterwards; no join is needed.
    """
    missing = [f for f in features if f not in table.columns]
    if missing:
        raise ValueError(f"feature columns missing for scoring: {', '.join(missing)}")
    types = {f.name: f.dataType for f in table.schema.fields}
    saved = table.withColumns({f"_raw_{f}": F.col(f) for f in features})
    encoded = saved.withColumns({f: encoded_column(f, types[f]) for f in features})
    scored = score(model, features, encoded, output="predicted_delay_minutes")
    restored = scored.withColumns({f: F.col(f"_raw_{f}") for f in features})
    return restored.drop(*[f"_raw_{f}" for f in features])


def route_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full feature table, fallback predictions and expected arrivals of every route."""
    rows = inputs.materialize(inputs.matched(spark, data_dir).where(F.col("route_id").isNotNull()), "route_matched")
    table = all_features(rows, trip_keys=inputs.ROUTE_TRIP_KEYS, frequency_partition=ROUTE_PARTITION)
    return expected_arrival(table.withColumn("predicted_delay_minutes", F.col("arrival_delay_minutes")))


def _summary_from(rows: DataFrame) -> DataFrame:
    stats = agg.route_delay_statistics(rows)
    statuses = (
        agg.status_breakdown(rows)
        .groupBy("route_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("current_status", "rows"))).alias("status_breakdown"))
    )
    hourly = agg.hourly_delay(rows)
    peaks = _nested(ranking.peak_delay_hours(hourly), "peak_delay_hours", ["hour", "mean_delay_minutes"])
    stops = agg.stop_delay(rows)
    worst = _nested(ranking.worst_stops(stops), "worst_stops", ["stop_id", "mean_delay_minutes", "delay_count"])
    best = _nested(ranking.best_stops(stops), "best_stops", ["stop_id", "mean_delay_minutes", "delay_count"])
    out = stats
    for part in (statuses, peaks, worst, best):
        out = out.join(part, "route_id", "left")
    return out


def _nested(ranked: DataFrame, name: str, fields: list[str]) -> DataFrame:
    """Per route, the ranked rows as an array of structs in rank order."""
    entries = F.array_sort(F.collect_list(F.struct("rank", *fields)))
    return ranked.groupBy("route_id").agg(entries.alias(name))


# Columns the route and stop reports read from the scored route rows.
REPORT_COLUMNS = [
    "id",
    "route_id",
    "trip_id",
    "stop_id",
    "current_status",
    "datetime",
    "arrival_time",
    "predicted_delay_minutes",
    "expected_arrival",
]


def route_summary_for(
    spark: SparkSession,
    data_dir: str,
    route_id: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """The route report: statistics, status counts, peak hours, worst and best stops.

    The scored route rows are written once (only the report columns) and
    every part of the report reads that copy.
    """
    rows = route_predictions_for(spark, data_dir, route_id, model_path, narrow=True)
    return _summary_from(inputs.materialize(rows, "route_rows", REPORT_COLUMNS))


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route report for every route, over observed delays."""
    return route_summary_for(spark, data_dir)


def predicted_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route report over the trained forest's predictions."""
    from fleet_delay.plans.training import model_bundle

    return route_summary_for(spark, data_dir, model_path=model_bundle(spark, data_dir))


def stop_arrivals_for(
    spark: SparkSession,
    data_dir: str,
    current_time: str = DEFAULT_CURRENT_TIME,
    route_id: str | None = None,
    stop_id: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Per route and stop: observations, mean delay, next arrivals, timetable clocks.

    Raises ``ValueError`` when a requested stop has no rows.
    """
    rows = route_predictions_for(spark, data_dir, route_id, model_path, narrow=True)
    rows = rows.where(F.col("stop_id").isNotNull())
    rows = inputs.materialize(rows, "stop_rows", REPORT_COLUMNS)
    if stop_id is not None:
        rows = rows.where(F.col("stop_id") == str(stop_id))
        if rows.isEmpty():
            raise ValueError(f"no rows for stop {stop_id}")
    d = F.col("predicted_delay_minutes")
    base = rows.groupBy("route_id", "stop_id").agg(
        F.count("*").alias("observations"),
        F.avg(d).alias("avg_delay_minutes"),
    )
    base = base.withColumn(
        "avg_delay_formatted",
        F.when(
            F.col("avg_delay_minutes").isNotNull(),
            F.format_string("%.1f minutes", F.col("avg_delay_minutes")),
        ),
    )
    keys = ["route_id", "stop_id"]
    nxt = ranking.next_arrivals(rows, current_time).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("rank", "expected_arrival_text"))).alias("_next")
    )
    sched = ranking.scheduled_arrival_times(rows).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("rank", "arrival_time"))).alias("_sched")
    )
    out = base.join(nxt, keys, "left").join(sched, keys, "left")
    return out.select(
        "route_id",
        "stop_id",
        F.lit(current_time).cast("timestamp_ntz").alias("current_time"),
        "observations",
        "avg_delay_minutes",
        "avg_delay_formatted",
        F.transform("_next", lambda e: e["expected_arrival_text"]).alias("next_expected_arrivals"),
        F.transform("_sched", lambda e: e["arrival_time"]).alias("scheduled_arrival_times"),
    )


def stop_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and stop arrivals report at the default current time."""
    return stop_arrivals_for(spark, data_dir)


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploration tables; return one row per table written.

    Profiles of pings and timetable, top routes, match rate, the feature
    table, delay statistics, the delay histogram, hourly delay and status
    counts.  The feature table is written first and the later tables read
    it back, so the matcher runs once.
    """
    from fleet_delay.operators.matching import match_rate

    key_overlap(spark, data_dir)
    out = run_folder(spark, "exploration")
    pings = inputs.pings(spark, data_dir)
    features = inputs.feature_table(spark, data_dir)
    write_table(features, f"{out}/features")
    table = spark.read.parquet(f"{out}/features")
    pieces = {
        "ping_profile": agg.profile_positions(pings),
        "schedule_profile": agg.profile_schedule(inputs.calls(spark, data_dir)),
        "top_routes": ranking.top_routes(pings.select(*POSITION_COLUMNS)),
        "match_rate": match_rate(table),
        "delay_statistics": agg.delay_statistics(table),
        "delay_histogram": agg.histogram(table.select("arrival_delay_minutes"), "arrival_delay_minutes"),
        "hourly_delay": table.groupBy("hour").agg(F.avg("arrival_delay_minutes").alias("mean_delay_minutes")),
        "status_counts": table.where(F.col("current_status").isNotNull())
        .groupBy("current_status")
        .agg(F.count("*").alias("rows")),
    }
    for name, df in pieces.items():
        write_table(df, f"{out}/{name}")
    written = [("features", f"{out}/features")] + [(n, f"{out}/{n}") for n in pieces]
    counted = [(n, p, spark.read.parquet(p).count()) for n, p in written]
    return spark.createDataFrame(counted, "table string, path string, rows bigint")
