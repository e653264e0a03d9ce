"""Grouped and global aggregates: profiles, delay statistics, histograms.

All aggregates here are built-in Spark aggregates with partial (map-side)
aggregation.  Exact medians use ``median``/``percentile``, whose buffer is a
map of distinct values to counts: delays are whole seconds over 60, so the
map is bounded by the clock range whatever the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_delay.operators.quantiles import exact_quantiles
from fleet_delay.session import run_folder

# On-time band of the reports, in minutes either side of zero.
ON_TIME_MINUTES = 1.0
HISTOGRAM_BINS = 50


def combine_scalars(parts: list[tuple[DataFrame, list[str]]], types: dict[str, str] | None = None) -> DataFrame:
    """One row from several one-row aggregates, without a cross join.

    ``parts`` pairs each one-row DataFrame with the columns taken from it.
    Each DataFrame is unpivoted once into (metric, value) rows, the pieces
    are unioned, and one aggregate pivots them back, so every input plan
    appears once.
    """
    tagged = None
    names: list[str] = []
    for df, cols in parts:
        entries = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in cols])
        piece = df.select(F.explode(entries).alias("e")).select("e.metric", "e.value")
        tagged = piece if tagged is None else tagged.unionByName(piece)
        names.extend(cols)
    types = types or {}
    return tagged.agg(
        *[
            F.max(F.when(F.col("metric") == name, F.col("value"))).cast(types.get(name, "bigint")).alias(name)
            for name in names
        ]
    )


def on_time(delay: Column) -> Column:
    return (delay >= -ON_TIME_MINUTES) & (delay <= ON_TIME_MINUTES)


def profile_positions(pings: DataFrame) -> DataFrame:
    """Rows, distinct routes, trips, vehicles and stops, first and last local time."""
    return pings.agg(
        F.count("*").alias("rows"),
        F.count_distinct("route_id").alias("routes"),
        F.count_distinct("trip_id").alias("trips"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count_distinct("stop_id").alias("stops"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
    )


def profile_schedule(stop_times: DataFrame) -> DataFrame:
    """Rows, distinct trips and distinct stops of the timetable."""
    return stop_times.agg(
        F.count("*").alias("rows"),
        F.count_distinct("trip_id").alias("trips"),
        F.count_distinct("stop_id").alias("stops"),
    )


def delay_statistics(rows: DataFrame, delay_col: str = "arrival_delay_minutes") -> DataFrame:
    """Count, mean, exact median, sample deviation, range and on-time share.

    Null delays are left out, the on-time share included.
    """
    d = F.col(delay_col)
    n = F.count(d)
    return rows.agg(
        n.alias("delay_count"),
        F.avg(d).alias("mean_delay_minutes"),
        F.median(d).alias("median_delay_minutes"),
        F.stddev_samp(d).alias("std_delay_minutes"),
        F.min(d).alias("min_delay_minutes"),
        F.max(d).alias("max_delay_minutes"),
        F.try_divide(F.count_if(on_time(d)) * F.lit(100.0), n).alias("on_time_pct"),
    )


def route_delay_statistics(route_rows: DataFrame, delay_col: str = "predicted_delay_minutes") -> DataFrame:
    """Per route: observations, distinct trips and stops, delay statistics.

    The on-time share divides by all rows of the route, so rows with a null
    delay count as not on time.
    """
    d = F.col(delay_col)
    return route_rows.groupBy("route_id").agg(
        F.count("*").alias("total_observations"),
        F.count_distinct("trip_id").alias("unique_trips"),
        F.count_distinct("stop_id").alias("unique_stops"),
        F.avg(d).alias("avg_delay_minutes"),
        F.median(d).alias("median_delay_minutes"),
        F.stddev_samp(d).alias("std_delay_minutes"),
        F.min(d).alias("min_delay_minutes"),
        F.max(d).alias("max_delay_minutes"),
        (F.count_if(on_time(d)) * F.lit(100.0) / F.count("*")).alias("on_time_percentage"),
    )


def status_breakdown(route_rows: DataFrame) -> DataFrame:
    """Rows per route and non-null status, exact text."""
    return (
        route_rows.where(F.col("current_status").isNotNull())
        .groupBy("route_id", "current_status")
        .agg(F.count("*").alias("rows"))
    )


def hourly_delay(route_rows: DataFrame, delay_col: str = "predicted_delay_minutes") -> DataFrame:
    """Mean delay and delay count per route and local hour, days pooled."""
    d = F.col(delay_col)
    return (
        route_rows.withColumn("hour", F.hour("datetime"))
        .where(F.col("hour").isNotNull())
        .groupBy("route_id", "hour")
        .agg(F.avg(d).alias("mean_delay_minutes"), F.count(d).alias("delay_count"))
    )


def stop_delay(route_rows: DataFrame, delay_col: str = "predicted_delay_minutes") -> DataFrame:
    """Mean delay and delay count per route and non-null stop."""
    d = F.col(delay_col)
    return (
        route_rows.where(F.col("stop_id").isNotNull())
        .groupBy("route_id", "stop_id")
        .agg(F.avg(d).alias("mean_delay_minutes"), F.count(d).alias("delay_count"))
    )


def route_stop_hourly_delay(route_rows: DataFrame, delay_col: str = "predicted_delay_minutes") -> DataFrame:
    """Rows, delay count and mean delay per route, stop and local hour."""
    d = F.col(delay_col)
    return (
        route_rows.withColumn("hour", F.hour("datetime"))
        .where(F.col("stop_id").isNotNull() & F.col("hour").isNotNull())
        .groupBy("route_id", "stop_id", "hour")
        .agg(
            F.count("*").alias("rows"),
            F.count(d).alias("delay_count"),
            F.avg(d).alias("mean_delay_minutes"),
        )
    )


def daily_route_delay(service_rows: DataFrame) -> DataFrame:
    """Per route and service date: schedule delay statistics in minutes."""
    m = F.col("delay_seconds") / F.lit(60.0)
    return service_rows.groupBy("route_id", "service_date").agg(
        F.count("*").alias("rows"),
        F.avg(m).alias("mean_delay_minutes"),
        F.median(m).alias("median_delay_minutes"),
        F.min(m).alias("min_delay_minutes"),
        F.max(m).alias("max_delay_minutes"),
        (F.count_if(F.abs(F.col("delay_seconds")) <= 60) * F.lit(100.0) / F.count("*")).alias("on_time_pct"),
    )


def approx_route_delay_quantiles(
    route_rows: DataFrame,
    delay_col: str = "predicted_delay_minutes",
    accuracy: int = 10_000,
) -> DataFrame:
    """Per route: count and approximate 10th, 50th and 90th percentiles.

    ``percentile_approx`` keeps a fixed-size sketch per group, so memory is
    bounded however many delays a route has; ``accuracy`` 10,000 gives a rank
    error of at most 1/10,000 of the count.
    """
    d = F.col(delay_col)
    q = F.percentile_approx(d, [0.1, 0.5, 0.9], accuracy)
    return (
        route_rows.where(d.isNotNull())
        .groupBy("route_id")
        .agg(F.count(d).alias("n"), q.alias("_q"))
        .select(
            "route_id",
            "n",
            F.col("_q")[0].alias("p10"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
    )


def approx_distinct_counts(pings: DataFrame, lg_nominal_entries: int = 14) -> DataFrame:
    """Per route and service day: rows and approximate distinct vehicles, trips, stops.

    Theta sketches keep at most 2**``lg_nominal_entries`` hashes per group and
    merge map-side, so memory is fixed whatever the data size; below that
    many distinct values the count is exact, above it the relative error is
    about 1/sqrt(2**lg_nominal_entries), under 1% for the default.
    """

    def distinct(col: str):
        # Sketches pass over empty text, so every value gets a character before it.
        kept = F.concat(F.lit("="), F.col(col).cast("string"))
        return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(kept, lg_nominal_entries)), F.lit(0))

    return (
        pings.where(F.col("route_id").isNotNull() & F.col("start_date").isNotNull())
        .groupBy("route_id", "start_date")
        .agg(
            F.count("*").alias("rows"),
            distinct("vehicle_id").cast("bigint").alias("vehicles"),
            distinct("trip_id").cast("bigint").alias("trips"),
            distinct("stop_id").cast("bigint").alias("stops"),
        )
    )


def value_range(rows: DataFrame, col: str) -> tuple[float, float] | None:
    """Minimum and maximum of a column, collected as one small row."""
    r = rows.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if r is None or r["lo"] is None:
        return None
    return float(r["lo"]), float(r["hi"])


def histogram(rows: DataFrame, col: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins from the column's minimum to its maximum.

    Bin b covers [lo + (b-1)w, lo + bw), the last bin also holding the
    maximum; an empty range is widened by 0.5 each way.  Always ``bins`` rows,
    empty bins counting 0; no rows when the column has no value.  Each distinct
    value is counted once and stored; range and bins both follow from that.
    """
    spark = rows.sparkSession
    path = run_folder(spark, "histogram")
    rows.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("_copies")).write.parquet(path)
    values = spark.read.parquet(path)
    schema = "bin int, lower double, upper double, count bigint"
    rng = value_range(values, col)
    if rng is None:
        return spark.createDataFrame([], schema)
    lo, hi = rng
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    x = F.col(col)
    b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = values.groupBy(b.alias("bin")).agg(F.sum("_copies").alias("count"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).withColumns(
        {
            "lower": F.lit(lo) + (F.col("bin") - 1) * F.lit(width),
            "upper": F.lit(lo) + F.col("bin") * F.lit(width),
        }
    )
    return (
        edges.join(F.broadcast(counts), "bin", "left")
        .select("bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0).cast("bigint")).alias("count"))
    )


def label_statistics(rows: DataFrame, label: str = "arrival_delay_minutes") -> DataFrame:
    """Count, mean, exact median, population deviation and range of the label."""
    y = F.col(label)
    return rows.where(y.isNotNull()).agg(
        F.count(y).alias("label_count"),
        F.avg(y).alias("mean"),
        F.median(y).alias("median"),
        F.stddev_pop(y).alias("std_pop"),
        F.min(y).alias("min"),
        F.max(y).alias("max"),
    )


def describe_columns(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, range and interpolated quartiles per column.

    The table is unpivoted to (feature, value) so one grouped aggregate covers
    every column.  The distinct values are written once with their counts, in
    range partitions; quartiles are exact order statistics read from that copy,
    so no task holds all values of a feature, and the moments come from the
    same copy.
    """
    stacked = rows.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
        ).alias("kv")
    ).select("kv.feature", "kv.value")
    described = exact_quantiles(stacked, "feature", "value", [0.25, 0.5, 0.75], with_moments=True)
    # Every column gets a row, with count 0 when it holds no value.
    names = rows.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    return names.join(F.broadcast(described), "feature", "left").select(
        "feature",
        F.coalesce(F.col("count"), F.lit(0).cast("bigint")).alias("count"),
        "mean",
        "std",
        "min",
        F.col("quantiles")[0].alias("p25"),
        F.col("quantiles")[1].alias("p50"),
        F.col("quantiles")[2].alias("p75"),
        "max",
    )
