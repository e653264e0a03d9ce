"""Matching pings to scheduled calls.

The matcher runs four steps, none of which drops a ping:

1. ``direct_matches``: left join on (trip_id, stop_id).  A trip that calls
   twice at a stop (a loop) or a repeated timetable row doubles the ping.
2. ``sequence_fallback``: rows without a scheduled arrival look their call up
   by (trip_id, current_stop_sequence) in the deduplicated timetable; the
   found values go to separate ``_seq`` columns.
3. ``flag_suspect``: rows whose observed clock is more than an hour from the
   scheduled arrival are suspect.
4. ``repair_nearest_time``: suspect rows are re-timed to the nearest
   scheduled call at the same stop, on any trip, when that call is under two
   hours away and strictly nearer than the current match.

The nearest-call search is an as-of join over lists.  From the timetable alone,
each stop gets one short list of calls per hour of the day: those within the hour
and the closest ones before and after it.  A suspect row looks up its stop and hour
and takes the nearest call of that list, so the pings are scanned once, no pairs are
formed, and a list is bounded by the seconds of an hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_delay.operators.joins import all_not_null, left_join_on_keys
from fleet_delay.schema import CALL_COLUMNS, REPAIR_COLUMNS, SEQUENCE_FALLBACK_COLUMNS
from fleet_delay.sources.timetable import STORED_ORDER

# A suspect match is more than this far from its scheduled arrival.
SUSPECT_GAP_SECONDS = 3600
# The nearest-time repair only takes calls strictly closer than this.
MAX_REPAIR_SECONDS = 7200
SECONDS_PER_HOUR = 3600

SEQ_SUFFIX = "_seq"


def direct_matches(pings: DataFrame, calls: DataFrame) -> DataFrame:
    """Left-join every ping to the calls sharing its trip_id and stop_id.

    ``pings`` carry ``datetime`` and ``actual_time_seconds``; ``calls`` are
    stop_times with clock seconds.  Null ids never match.
    """
    call_side = calls.select("trip_id", "stop_id", *CALL_COLUMNS)
    return left_join_on_keys(pings, call_side, ["trip_id", "stop_id"], spread_by=["id", "timestamp"])


def dedupe_schedule(calls: DataFrame) -> DataFrame:
    """One call per (trip_id, stop_sequence), each column its first non-null.

    ``calls`` must carry the ``_stored_order`` column of
    ``read_stop_times(keep_order=True)``.  Each value column independently
    takes the value of the earliest stored row where it is non-null, so an
    output row may mix input rows.  Rows with a null key are dropped.  The
    aggregate is ``min_by``, which Spark combines map-side before the shuffle.
    """
    value_cols = [c for c in calls.columns if c not in ("trip_id", "stop_sequence", STORED_ORDER)]
    order = F.col(STORED_ORDER)
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in value_cols]
    return (
        calls.where(all_not_null("trip_id", "stop_sequence"))
        .groupBy("trip_id", "stop_sequence")
        .agg(*aggs)
    )


def sequence_fallback(joined: DataFrame, deduped: DataFrame) -> DataFrame:
    """Add the ``_seq`` columns: the call found by trip and current sequence.

    Only rows whose ``arrival_time`` is null look up; every other row, and
    every row without a found call, gets null ``_seq`` columns.  The main
    columns are unchanged, and the row multiset is that of ``joined``.
    """
    lookup = deduped.select(
        "trip_id",
        F.col("stop_sequence").alias("_lookup_sequence"),
        *[F.col(c).alias(c + SEQ_SUFFIX) for c in SEQUENCE_FALLBACK_COLUMNS],
    )
    # Rows that need no lookup get a null key, which never matches.
    keyed = joined.withColumn(
        "_lookup_sequence",
        F.when(F.col("arrival_time").isNull(), F.col("current_stop_sequence")),
    )
    spread = ["id", "timestamp"] if "id" in joined.columns else None
    out = left_join_on_keys(keyed, lookup, ["trip_id", "_lookup_sequence"], spread_by=spread)
    return out.drop("_lookup_sequence")


def fill_from_sequence(rows: DataFrame) -> DataFrame:
    """Copy found ``_seq`` calls into the main timetable columns.

    Applies to rows with a null ``arrival_time`` whose fallback found a call;
    ``filled`` marks them.  The ping's stop_id and other call columns stay.
    """
    found = F.col("arrival_time").isNull() & F.col("stop_sequence_seq").isNotNull()
    flagged = rows.withColumn("filled", found)
    replaced = {c: F.when(F.col("filled"), F.col(c + SEQ_SUFFIX)).otherwise(F.col(c)) for c in REPAIR_COLUMNS}
    return flagged.withColumns(replaced)


def flag_suspect(rows: DataFrame, max_gap: int = SUSPECT_GAP_SECONDS) -> DataFrame:
    """Add ``gap_seconds`` and ``suspect`` (gap strictly over ``max_gap``).

    Clocks are compared as seconds after midnight with no day wrap; a null
    gap is not suspect.
    """
    gap = F.abs(F.col("actual_time_seconds").cast("bigint") - F.col("arrival_time_seconds"))
    return rows.withColumn("gap_seconds", gap).withColumn(
        "suspect", F.coalesce(F.col("gap_seconds") > max_gap, F.lit(False))
    )


def _call_struct(seconds: str = "arrival_time_seconds"):
    return F.struct(
        F.col(seconds).alias("seconds"),
        F.col("stop_sequence"),
        F.col("arrival_time"),
        F.col("departure_time"),
        F.col("departure_time_seconds"),
    )


def hourly_calls(calls: DataFrame, max_distance: int = MAX_REPAIR_SECONDS) -> DataFrame:
    """Calls that can be nearest to a clock time, as a list per stop and hour of the day.

    Columns: ``stop_id``, ``hour`` and ``hour_calls``, an array of call structs.  Calls count
    from any trip that has an arrival second; of several in one second the smallest
    trip_id, then the smallest stop_sequence stands for all.
    """
    timed = calls.where(all_not_null("stop_id", "arrival_time_seconds"))
    tie_order = F.struct(
        F.col("trip_id"),
        F.col("stop_sequence").isNull(),
        F.col("stop_sequence"),
        F.col("departure_time").isNull(),
        F.col("departure_time"),
        F.col("arrival_time"),
    )
    one_per_second = timed.groupBy("stop_id", F.col("arrival_time_seconds").alias("_t")).agg(
        F.min_by(_call_struct(), tie_order).alias("call")
    )
    t = F.col("_t")
    first = F.greatest(F.floor((t - max_distance) / SECONDS_PER_HOUR), F.lit(0))
    last = F.least(F.floor((t + max_distance) / SECONDS_PER_HOUR), F.lit(23))
    reached = one_per_second.select("stop_id", "_t", "call", F.explode(F.when(first <= last, F.sequence(first, last))).alias("hour"))
    starts = F.col("hour") * SECONDS_PER_HOUR
    before, after = t < starts, t >= starts + SECONDS_PER_HOUR
    return (
        reached.groupBy("stop_id", "hour")
        .agg(
            F.max_by("call", F.when(before, t)).alias("before"),
            F.min_by("call", F.when(after, t)).alias("after"),
            F.collect_list(F.when(~before & ~after, F.col("call"))).alias("within"),
        )
        .select("stop_id", "hour", F.array_compact(F.concat(F.array("before", "after"), "within")).alias("hour_calls"))
    )


def repair_nearest_time(rows: DataFrame, calls: DataFrame, max_distance: int = MAX_REPAIR_SECONDS) -> DataFrame:
    """Re-time suspect rows to the nearest call at their stop; add ``repaired``.

    ``rows`` carry ``suspect`` and ``gap_seconds``.  A suspect row takes the
    nearest call's stop_sequence, clocks and seconds when that call is
    strictly under ``max_distance`` and strictly nearer than ``gap_seconds``;
    trip_id and stop_id never change.  Other rows pass through unchanged.
    """
    t = F.col("actual_time_seconds").cast("bigint")
    # Only suspect rows carry a lookup key; the others skip the match.
    keyed = rows.withColumn("_hour", F.when(F.col("suspect"), F.floor(t / SECONDS_PER_HOUR))).withColumn(
        "_probe_stop", F.when(F.col("suspect"), F.col("stop_id"))
    )
    spread = ["id", "timestamp"] if "id" in rows.columns else None
    lookup = hourly_calls(calls, max_distance).withColumnsRenamed({"stop_id": "_probe_stop", "hour": "_hour"})
    joined = left_join_on_keys(keyed, lookup, ["_probe_stop", "_hour"], spread_by=spread)
    # Ties go to the earlier arrival second.
    ranked = F.transform("hour_calls", lambda c: F.struct(F.abs(c["seconds"] - t).alias("distance"), c["seconds"], c.alias("call")))
    joined = joined.withColumn("_nearest", F.array_min(ranked)).withColumn("near", F.col("_nearest.call"))
    distance = F.col("_nearest.distance")
    take = F.coalesce(
        F.col("suspect") & (distance < max_distance) & (distance < F.col("gap_seconds")), F.lit(False)
    )
    replaced = {
        "stop_sequence": F.col("near.stop_sequence"),
        "arrival_time": F.col("near.arrival_time"),
        "departure_time": F.col("near.departure_time"),
        "arrival_time_seconds": F.col("near.seconds"),
        "departure_time_seconds": F.col("near.departure_time_seconds"),
    }
    return (
        joined.withColumn("repaired", take)
        .withColumns({c: F.when(F.col("repaired"), v).otherwise(F.col(c)) for c, v in replaced.items()})
        .drop("_hour", "_probe_stop", "hour_calls", "_nearest", "near")
    )


# Column order of a matched table.
MATCHED_TAIL = (
    "datetime",
    "actual_time_seconds",
    "stop_sequence",
    "stop_sequence_direct",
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
    *[c + SEQ_SUFFIX for c in SEQUENCE_FALLBACK_COLUMNS],
    "suspect",
    "repaired",
)


def match_schedule(
    pings: DataFrame,
    calls: DataFrame,
    deduped: DataFrame,
    fill: bool = False,
) -> DataFrame:
    """Match every ping to its scheduled call, losing no ping.

    ``pings`` are localized vehicle positions, ``calls`` stop_times with clock
    seconds and ``deduped`` the output of ``dedupe_schedule``.  With ``fill``
    the calls found by trip and sequence replace the main timetable columns
    before the suspect check, and a ``filled`` column is added.
    """
    ping_cols = [c for c in pings.columns if c not in ("datetime", "actual_time_seconds")]
    direct = direct_matches(pings, calls).withColumn("stop_sequence_direct", F.col("stop_sequence"))
    with_seq = sequence_fallback(direct, deduped)
    if fill:
        with_seq = fill_from_sequence(with_seq)
    repaired = repair_nearest_time(flag_suspect(with_seq), calls)
    tail = list(MATCHED_TAIL) + (["filled"] if fill else [])
    return repaired.select(*ping_cols, *tail)


def key_overlap(pings: DataFrame, calls: DataFrame) -> DataFrame:
    """Distinct ping trip and stop ids, and how many the timetable knows.

    One row: ping_trips, shared_trips, ping_stops, shared_stops, no_overlap.
    Ids compare as exact text.  Each side is reduced to distinct ids first
    (combined map-side), the timetable ids are attached by a left join, and
    a single aggregate over the tagged union counts both kinds.
    """

    def tagged(col: str) -> DataFrame:
        ping_ids = pings.select(F.col(col).alias("key")).where(F.col("key").isNotNull()).distinct()
        known = calls.select(F.col(col).alias("key")).where(F.col("key").isNotNull()).distinct()
        known = known.withColumn("known", F.lit(True))
        return ping_ids.join(known, "key", "left").select(
            F.lit(col).alias("kind"), F.coalesce(F.col("known"), F.lit(False)).alias("known")
        )

    ids = tagged("trip_id").unionByName(tagged("stop_id"))
    is_trip = F.col("kind") == "trip_id"
    is_stop = F.col("kind") == "stop_id"
    out = ids.agg(
        F.count_if(is_trip).alias("ping_trips"),
        F.count_if(is_trip & F.col("known")).alias("shared_trips"),
        F.count_if(is_stop).alias("ping_stops"),
        F.count_if(is_stop & F.col("known")).alias("shared_stops"),
    )
    return out.withColumn("no_overlap", (F.col("shared_trips") == 0) | (F.col("shared_stops") == 0))


def warn_if_no_overlap(overlap: DataFrame) -> bool:
    """Warn when the ping ids share no trip or no stop with the timetable.

    Collects the one-row result of ``key_overlap``; returns the flag.
    """
    import warnings

    row = overlap.first()
    if row is not None and row["no_overlap"]:
        warnings.warn(
            "pings and timetable share no "
            + ("trip ids" if row["shared_trips"] == 0 else "stop ids")
            + "; every ping will be unmatched",
            stacklevel=2,
        )
        return True
    return False


def match_rate(matched: DataFrame) -> DataFrame:
    """Rows, rows with a scheduled arrival, and their percentage."""
    return matched.agg(
        F.count("*").alias("rows"),
        F.count("arrival_time").alias("matched_rows"),
    ).withColumn(
        "match_rate_pct",
        F.try_divide(F.col("matched_rows") * F.lit(100.0), F.col("rows")),
    )
