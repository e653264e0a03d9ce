"""Reference SQL of the deterministic queries, for DuckDB over the raw tables.

Each constant states in plain SQL what one job returns, written
independently of the Spark plan: the nearest-time repair, for example, is a
range join ranked per row instead of the window as-of join.  The tests run
these in DuckDB over views named after the tables and compare multisets.
"""

from __future__ import annotations

# Seconds after midnight of a timetable clock: parts weigh 3600, 60 and 1;
# null without a colon, with more than three parts or a non-integer part.
_CLOCK = """
CASE WHEN {c} IS NULL OR strpos({c}, ':') = 0 OR len(string_split({c}, ':')) > 3 THEN NULL
     ELSE (CASE WHEN regexp_full_match(string_split({c}, ':')[1], '\\s*[+-]?[0-9]+\\s*')
                THEN CAST(string_split({c}, ':')[1] AS BIGINT) END) * 3600
        + (CASE WHEN len(string_split({c}, ':')) < 2 THEN 0
                WHEN regexp_full_match(string_split({c}, ':')[2], '\\s*[+-]?[0-9]+\\s*')
                THEN CAST(string_split({c}, ':')[2] AS BIGINT) END) * 60
        + (CASE WHEN len(string_split({c}, ':')) < 3 THEN 0
                WHEN regexp_full_match(string_split({c}, ':')[3], '\\s*[+-]?[0-9]+\\s*')
                THEN CAST(string_split({c}, ':')[3] AS BIGINT) END)
END
"""


def _clock(col: str) -> str:
    return _CLOCK.format(c=col)


# Pings with local wall clock and clock seconds, and calls with clock seconds.
BASE_CTES = f"""
pings AS (
  SELECT *,
         timezone('US/Eastern', to_timestamp("timestamp")) AS datetime,
         CAST(hour(timezone('US/Eastern', to_timestamp("timestamp"))) * 3600
            + minute(timezone('US/Eastern', to_timestamp("timestamp"))) * 60
            + second(timezone('US/Eastern', to_timestamp("timestamp"))) AS INTEGER) AS actual_time_seconds
  FROM vehicle_positions
),
calls AS (
  SELECT *, row_number() OVER () AS stored_row,
         {_clock('arrival_time')} AS arrival_time_seconds,
         {_clock('departure_time')} AS departure_time_seconds
  FROM stop_times
)
"""

# One call per (trip_id, stop_sequence), each column its first non-null.
DEDUPED_CTE = """
deduped AS (
  SELECT trip_id, stop_sequence,
    arg_min(arrival_time, CASE WHEN arrival_time IS NOT NULL THEN stored_row END) AS arrival_time,
    arg_min(departure_time, CASE WHEN departure_time IS NOT NULL THEN stored_row END) AS departure_time,
    arg_min(stop_id, CASE WHEN stop_id IS NOT NULL THEN stored_row END) AS stop_id,
    arg_min(arrival_time_seconds, CASE WHEN arrival_time_seconds IS NOT NULL THEN stored_row END)
      AS arrival_time_seconds,
    arg_min(departure_time_seconds, CASE WHEN departure_time_seconds IS NOT NULL THEN stored_row END)
      AS departure_time_seconds,
    arg_min(stop_headsign, CASE WHEN stop_headsign IS NOT NULL THEN stored_row END) AS stop_headsign,
    arg_min(pickup_type, CASE WHEN pickup_type IS NOT NULL THEN stored_row END) AS pickup_type,
    arg_min(drop_off_type, CASE WHEN drop_off_type IS NOT NULL THEN stored_row END) AS drop_off_type,
    arg_min(shape_dist_traveled, CASE WHEN shape_dist_traveled IS NOT NULL THEN stored_row END)
      AS shape_dist_traveled,
    arg_min(timepoint, CASE WHEN timepoint IS NOT NULL THEN stored_row END) AS timepoint,
    arg_min(route_code, CASE WHEN route_code IS NOT NULL THEN stored_row END) AS route_code
  FROM calls
  WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL
  GROUP BY trip_id, stop_sequence
)
"""

def _matched_ctes(fill: bool) -> str:
    """Direct join, sequence fallback, suspect flag and nearest-time repair.

    With ``fill`` the calls found by trip and sequence replace the main
    timetable columns of rows without an arrival time before the suspect
    check, and a ``filled`` column marks them.
    """
    replaced = ", ".join(
        f"CASE WHEN found THEN {c}_seq ELSE {c} END AS {c}"
        for c in ("stop_sequence", "arrival_time", "departure_time", "arrival_time_seconds", "departure_time_seconds")
    )
    filled = (
        f"SELECT * REPLACE ({replaced}), found AS filled FROM "
        "(SELECT *, arrival_time IS NULL AND stop_sequence_seq IS NOT NULL AS found FROM looked)"
        if fill
        else "SELECT * FROM looked"
    )
    return (
        BASE_CTES
        + ","
        + DEDUPED_CTE
        + f""",
direct AS (
  SELECT p.*, c.stop_sequence, c.arrival_time, c.departure_time, c.arrival_time_seconds,
         c.departure_time_seconds, c.stop_headsign, c.pickup_type, c.drop_off_type,
         c.shape_dist_traveled, c.timepoint, c.route_code,
         row_number() OVER () AS row_key
  FROM pings p LEFT JOIN calls c ON p.trip_id = c.trip_id AND p.stop_id = c.stop_id
),
looked AS (
  SELECT d.*, d.stop_sequence AS direct_stop_sequence,
         s.stop_id AS stop_id_seq, s.stop_sequence AS stop_sequence_seq,
         s.arrival_time AS arrival_time_seq, s.departure_time AS departure_time_seq,
         s.arrival_time_seconds AS arrival_time_seconds_seq,
         s.departure_time_seconds AS departure_time_seconds_seq
  FROM direct d
  LEFT JOIN deduped s
    ON d.arrival_time IS NULL AND d.trip_id = s.trip_id AND d.current_stop_sequence = s.stop_sequence
),
prepared AS ({filled}),
with_seq AS (
  SELECT *,
         abs(actual_time_seconds - arrival_time_seconds) AS gap_seconds,
         coalesce(abs(actual_time_seconds - arrival_time_seconds) > 3600, false) AS suspect
  FROM prepared
),
candidates AS (
  SELECT w.row_key, c.stop_sequence, c.arrival_time, c.departure_time, c.arrival_time_seconds,
         c.departure_time_seconds,
         abs(c.arrival_time_seconds - w.actual_time_seconds) AS dist,
         row_number() OVER (PARTITION BY w.row_key
                            ORDER BY abs(c.arrival_time_seconds - w.actual_time_seconds),
                                     c.arrival_time_seconds, c.trip_id,
                                     c.stop_sequence NULLS LAST, c.departure_time NULLS LAST,
                                     c.arrival_time) AS rn
  FROM with_seq w
  JOIN calls c ON c.stop_id = w.stop_id AND c.arrival_time_seconds IS NOT NULL
   AND abs(c.arrival_time_seconds - w.actual_time_seconds) < 7200
  WHERE w.suspect
),
fixed AS (
  SELECT w.*, b.stop_sequence AS r_stop_sequence, b.arrival_time AS r_arrival_time,
         b.departure_time AS r_departure_time, b.arrival_time_seconds AS r_arrival_time_seconds,
         b.departure_time_seconds AS r_departure_time_seconds,
         coalesce(w.suspect AND b.dist < w.gap_seconds, false) AS fix
  FROM with_seq w LEFT JOIN candidates b ON b.row_key = w.row_key AND b.rn = 1
),
matched AS (
  SELECT id, vehicle_id, vehicle_label, trip_id, route_id, start_date, schedule_relationship,
         stop_id, current_stop_sequence, current_status, "timestamp", latitude, longitude, bearing,
         speed, ingested_at, datetime, actual_time_seconds,
         CASE WHEN fix THEN r_stop_sequence ELSE stop_sequence END AS stop_sequence,
         direct_stop_sequence AS stop_sequence_direct,
         CASE WHEN fix THEN r_arrival_time ELSE arrival_time END AS arrival_time,
         CASE WHEN fix THEN r_departure_time ELSE departure_time END AS departure_time,
         CASE WHEN fix THEN r_arrival_time_seconds ELSE arrival_time_seconds END AS arrival_time_seconds,
         CASE WHEN fix THEN r_departure_time_seconds ELSE departure_time_seconds END
           AS departure_time_seconds,
         stop_headsign, pickup_type, drop_off_type, shape_dist_traveled, timepoint, route_code,
         stop_id_seq, stop_sequence_seq, arrival_time_seq, departure_time_seq,
         arrival_time_seconds_seq, departure_time_seconds_seq, suspect, fix AS repaired{", filled" if fill else ""}
  FROM fixed
)
"""
    )


MATCHED_CTES = _matched_ctes(fill=False)
FILLED_MATCHED_CTES = _matched_ctes(fill=True)

# Matched rows with trip baselines and arrival delay, all routes pooled.
DELAYS_CTE = """
delays AS (
  SELECT m.*,
         CASE WHEN trip_id IS NOT NULL THEN min(arrival_time_seconds) OVER (PARTITION BY trip_id) END
           AS trip_start_scheduled_seconds,
         CASE WHEN trip_id IS NOT NULL THEN min(actual_time_seconds) OVER (PARTITION BY trip_id) END
           AS trip_start_actual_seconds
  FROM matched m
),
delayed AS (
  SELECT *,
         arrival_time_seconds - trip_start_scheduled_seconds AS scheduled_elapsed_seconds,
         actual_time_seconds - trip_start_actual_seconds AS actual_elapsed_seconds,
         (actual_time_seconds - trip_start_actual_seconds)
           - (arrival_time_seconds - trip_start_scheduled_seconds) AS arrival_delay_seconds,
         ((actual_time_seconds - trip_start_actual_seconds)
           - (arrival_time_seconds - trip_start_scheduled_seconds)) / 60.0 AS arrival_delay_minutes
  FROM delays
)
"""

# Route rows: matched rows with a route, trip baselines within the route.
ROUTE_ROWS_CTE = """
route_base AS (
  SELECT m.*,
         CASE WHEN trip_id IS NOT NULL
              THEN min(arrival_time_seconds) OVER (PARTITION BY route_id, trip_id) END AS tss,
         CASE WHEN trip_id IS NOT NULL
              THEN min(actual_time_seconds) OVER (PARTITION BY route_id, trip_id) END AS tsa
  FROM matched m WHERE route_id IS NOT NULL
),
route_rows AS (
  SELECT *, ((actual_time_seconds - tsa) - (arrival_time_seconds - tss)) / 60.0 AS predicted_delay_minutes
  FROM route_base
)
"""

LOCALIZED_TIMESTAMPS_SQL = f"""
WITH {BASE_CTES}
SELECT DISTINCT id, "timestamp", datetime, actual_time_seconds FROM pings
"""

TIMETABLE_SECONDS_SQL = f"""
WITH {BASE_CTES}
SELECT trip_id, arrival_time, departure_time, stop_id, stop_sequence, stop_headsign, pickup_type,
       drop_off_type, shape_dist_traveled, timepoint, route_code, arrival_time_seconds,
       departure_time_seconds
FROM calls
"""

FIRST_NON_NULL_SCHEDULE_SQL = f"""
WITH {BASE_CTES}, {DEDUPED_CTE}
SELECT trip_id, stop_sequence, arrival_time, departure_time, stop_id, arrival_time_seconds,
       departure_time_seconds, stop_headsign, pickup_type, drop_off_type, shape_dist_traveled,
       timepoint, route_code
FROM deduped
"""

DIRECT_MATCHES_SQL = f"""
WITH {BASE_CTES}
SELECT p.id, p.trip_id, p.stop_id, p.current_stop_sequence, p.datetime, p.actual_time_seconds,
       c.stop_sequence, c.arrival_time, c.departure_time, c.arrival_time_seconds,
       c.departure_time_seconds
FROM pings p LEFT JOIN calls c ON p.trip_id = c.trip_id AND p.stop_id = c.stop_id
"""

MATCHED_ROWS_SQL = f"""
WITH {MATCHED_CTES}
SELECT * FROM matched
"""

MATCH_RATE_SQL = f"""
WITH {MATCHED_CTES}
SELECT count(*) AS rows, count(arrival_time) AS matched_rows,
       CASE WHEN count(*) > 0 THEN 100.0 * count(arrival_time) / count(*) END AS match_rate_pct
FROM matched
"""

TRIP_DRIFT_DELAY_SQL = f"""
WITH {MATCHED_CTES}, {DELAYS_CTE}
SELECT id, trip_id, actual_time_seconds, arrival_time_seconds, trip_start_scheduled_seconds,
       trip_start_actual_seconds, scheduled_elapsed_seconds, actual_elapsed_seconds,
       arrival_delay_seconds, arrival_delay_minutes
FROM delayed
"""

NETWORK_DELAY_STATISTICS_SQL = f"""
WITH {MATCHED_CTES}, {DELAYS_CTE}
SELECT count(arrival_delay_minutes) AS delay_count,
       avg(arrival_delay_minutes) AS mean_delay_minutes,
       median(arrival_delay_minutes) AS median_delay_minutes,
       stddev_samp(arrival_delay_minutes) AS std_delay_minutes,
       min(arrival_delay_minutes) AS min_delay_minutes,
       max(arrival_delay_minutes) AS max_delay_minutes,
       100.0 * count(*) FILTER (WHERE arrival_delay_minutes BETWEEN -1 AND 1)
         / nullif(count(arrival_delay_minutes), 0) AS on_time_pct
FROM delayed
"""

ROUTE_DELAY_STATISTICS_SQL = f"""
WITH {MATCHED_CTES}, {ROUTE_ROWS_CTE}
SELECT route_id, count(*) AS total_observations, count(DISTINCT trip_id) AS unique_trips,
       count(DISTINCT stop_id) AS unique_stops,
       avg(predicted_delay_minutes) AS avg_delay_minutes,
       median(predicted_delay_minutes) AS median_delay_minutes,
       stddev_samp(predicted_delay_minutes) AS std_delay_minutes,
       min(predicted_delay_minutes) AS min_delay_minutes,
       max(predicted_delay_minutes) AS max_delay_minutes,
       100.0 * count(*) FILTER (WHERE predicted_delay_minutes BETWEEN -1 AND 1) / count(*)
         AS on_time_percentage
FROM route_rows GROUP BY route_id
"""

STOP_MEAN_DELAY_SQL = f"""
WITH {MATCHED_CTES}, {ROUTE_ROWS_CTE}
SELECT route_id, stop_id, avg(predicted_delay_minutes) AS mean_delay_minutes,
       count(predicted_delay_minutes) AS delay_count
FROM route_rows WHERE stop_id IS NOT NULL GROUP BY route_id, stop_id
"""

WORST_STOPS_SQL = f"""
WITH {MATCHED_CTES}, {ROUTE_ROWS_CTE},
stops AS (
  SELECT route_id, stop_id, avg(predicted_delay_minutes) AS mean_delay_minutes,
         count(predicted_delay_minutes) AS delay_count
  FROM route_rows WHERE stop_id IS NOT NULL GROUP BY route_id, stop_id
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY route_id
                ORDER BY mean_delay_minutes DESC NULLS LAST, stop_id) AS INTEGER) AS rank
  FROM stops
)
SELECT route_id, rank, stop_id, mean_delay_minutes, delay_count FROM ranked WHERE rank <= 5
"""

HOURLY_MEAN_DELAY_SQL = f"""
WITH {MATCHED_CTES}, {ROUTE_ROWS_CTE}
SELECT route_id, CAST(hour(datetime) AS INTEGER) AS hour,
       avg(predicted_delay_minutes) AS mean_delay_minutes,
       count(predicted_delay_minutes) AS delay_count
FROM route_rows WHERE datetime IS NOT NULL GROUP BY route_id, hour(datetime)
"""

PING_PROFILE_SQL = f"""
WITH {BASE_CTES}
SELECT count(*) AS rows, count(DISTINCT route_id) AS routes, count(DISTINCT trip_id) AS trips,
       count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT stop_id) AS stops,
       min(datetime) AS first_seen, max(datetime) AS last_seen
FROM pings
"""

SCHEDULE_PROFILE_SQL = """
SELECT count(*) AS rows, count(DISTINCT trip_id) AS trips, count(DISTINCT stop_id) AS stops
FROM stop_times
"""

TOP_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, route_id) AS INTEGER) AS rank,
       route_id, count(*) AS pings
FROM vehicle_positions WHERE route_id IS NOT NULL
GROUP BY route_id ORDER BY pings DESC, route_id LIMIT 10
"""

KEY_OVERLAP_SQL = """
WITH pt AS (SELECT DISTINCT trip_id FROM vehicle_positions WHERE trip_id IS NOT NULL),
     ps AS (SELECT DISTINCT stop_id FROM vehicle_positions WHERE stop_id IS NOT NULL),
     c AS (
       SELECT (SELECT count(*) FROM pt) AS ping_trips,
              (SELECT count(*) FROM pt WHERE trip_id IN (SELECT trip_id FROM stop_times)) AS shared_trips,
              (SELECT count(*) FROM ps) AS ping_stops,
              (SELECT count(*) FROM ps WHERE stop_id IN (SELECT stop_id FROM stop_times)) AS shared_stops)
SELECT *, shared_trips = 0 OR shared_stops = 0 AS no_overlap FROM c
"""

POSITION_QUALITY_SQL = """
SELECT count(*) AS rows,
       count(*) - count(DISTINCT id) AS repeated_id_rows,
       count(*) FILTER (WHERE trip_id IS NULL) AS null_trip,
       count(*) FILTER (WHERE stop_id IS NULL) AS null_stop,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE current_status IS NULL) AS null_status,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL OR isnan(latitude)
                        OR isnan(longitude) OR (latitude = 0 AND longitude = 0)) AS bad_location,
       count(*) FILTER (WHERE bearing IS NOT NULL AND NOT isnan(bearing)
                        AND (bearing < 0 OR bearing > 360)) AS bad_bearing,
       count(*) FILTER (WHERE isnan(speed) OR speed < 0) AS bad_speed,
       count(*) FILTER (WHERE current_status IS NOT NULL
                        AND current_status NOT IN ('STOPPED_AT', 'IN_TRANSIT_TO', 'INCOMING_AT'))
         AS unknown_status,
       (SELECT count(DISTINCT id) - count(DISTINCT (vehicle_id, "timestamp")) FROM vehicle_positions
         WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL) AS refetched_reports,
       count(*) FILTER (WHERE epoch_us(ingested_at) - "timestamp" * 1000000 > 600000000) AS late_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) < "timestamp" * 1000000) AS early_rows
FROM vehicle_positions
"""

TIMETABLE_QUALITY_SQL = f"""
WITH {BASE_CTES}
SELECT count(*) AS rows, count(DISTINCT trip_id) AS trips,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stop_times)) AS exact_repeat_rows,
       count(*) FILTER (WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL)
         - (SELECT count(*) FROM (SELECT DISTINCT trip_id, stop_sequence FROM stop_times
                                  WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL))
         AS repeated_keys,
       count(*) FILTER (WHERE stop_sequence IS NULL) AS null_stop_sequence,
       count(*) FILTER (WHERE arrival_time IS NULL) AS blank_arrival,
       count(*) FILTER (WHERE arrival_time IS NOT NULL AND arrival_time_seconds IS NULL)
         AS bad_arrival_clock,
       count(*) FILTER (WHERE arrival_time_seconds >= 86400) AS past_midnight,
       (SELECT count(DISTINCT trip_id) FROM (
          SELECT trip_id FROM stop_times WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL
          GROUP BY trip_id, stop_id HAVING count(DISTINCT stop_sequence) >= 2)) AS loop_trips
FROM calls
"""

# Distinct pings with the feature-block inputs.
_DISTINCT_PINGS = f"""
WITH {BASE_CTES}
SELECT DISTINCT * FROM pings
"""

DEPARTURE_DELAY_SQL = f"""
WITH {MATCHED_CTES}, {DELAYS_CTE}
SELECT id, trip_id, departure_time_seconds,
       departure_time_seconds - trip_start_scheduled_seconds AS departure_scheduled_elapsed_seconds,
       actual_elapsed_seconds - (departure_time_seconds - trip_start_scheduled_seconds)
         AS departure_delay_seconds,
       (actual_elapsed_seconds - (departure_time_seconds - trip_start_scheduled_seconds)) / 60.0
         AS departure_delay_minutes
FROM delayed
"""

DELAY_FLAGS_SQL = f"""
WITH {MATCHED_CTES}, {DELAYS_CTE}
SELECT id, arrival_delay_seconds,
       coalesce(arrival_delay_seconds > 0, false) AS is_delayed,
       coalesce(arrival_delay_seconds < 0, false) AS is_early,
       coalesce(arrival_delay_seconds BETWEEN -60 AND 60, false) AS is_on_time
FROM delayed
"""

ABSOLUTE_DELAY_SQL = f"""
WITH {MATCHED_CTES}
SELECT id, trip_id, stop_id,
       actual_time_seconds - arrival_time_seconds AS absolute_arrival_delay_seconds,
       actual_time_seconds - departure_time_seconds AS absolute_departure_delay_seconds
FROM matched
"""

FALLBACK_DELAY_SQL = f"""
WITH {MATCHED_CTES}, {DELAYS_CTE}
SELECT id, route_id, trip_id, stop_id, arrival_delay_minutes AS predicted_delay_minutes FROM delayed
"""

EXPECTED_ARRIVAL_SQL = f"""
WITH {MATCHED_CTES}, {DELAYS_CTE},
sched AS (
  SELECT id, datetime, arrival_time_seconds, arrival_delay_minutes AS predicted_delay_minutes,
         CASE WHEN arrival_time_seconds >= 0 AND arrival_time_seconds < 86400
              THEN CAST(CAST(datetime AS DATE) AS TIMESTAMP) + to_seconds(arrival_time_seconds) END
           AS scheduled_arrival
  FROM delayed
)
SELECT *, scheduled_arrival
          + to_microseconds(CAST(round(predicted_delay_minutes * 60000000.0) AS BIGINT)) AS expected_arrival
FROM sched
"""

ROLLOVER_ARRIVAL_SQL = f"""
WITH {MATCHED_CTES}, {DELAYS_CTE},
offsets AS (
  SELECT *, CASE
      WHEN abs(arrival_time_seconds - actual_time_seconds - 86400)
           <= least(abs(arrival_time_seconds - actual_time_seconds),
                    abs(arrival_time_seconds - actual_time_seconds + 86400)) THEN -1
      WHEN abs(arrival_time_seconds - actual_time_seconds)
           <= abs(arrival_time_seconds - actual_time_seconds + 86400) THEN 0
      ELSE 1 END AS day_shift
  FROM delayed
),
sched AS (
  SELECT id, datetime, arrival_time_seconds, arrival_delay_minutes AS predicted_delay_minutes,
         CASE WHEN datetime IS NOT NULL AND arrival_time_seconds IS NOT NULL
              THEN CAST(CAST(datetime AS DATE) + day_shift AS TIMESTAMP) + to_seconds(arrival_time_seconds)
         END AS scheduled_arrival
  FROM offsets
)
SELECT *, scheduled_arrival
          + to_microseconds(CAST(round(predicted_delay_minutes * 60000000.0) AS BIGINT)) AS expected_arrival
FROM sched
"""

SERVICE_DAY_DRIFT_SQL = f"""
WITH {MATCHED_CTES},
b AS (
  SELECT m.*,
    CASE WHEN trip_id IS NOT NULL AND start_date IS NOT NULL
         THEN min(arrival_time_seconds) OVER (PARTITION BY trip_id, start_date) END AS tss,
    CASE WHEN trip_id IS NOT NULL AND start_date IS NOT NULL
         THEN min(actual_time_seconds) OVER (PARTITION BY trip_id, start_date) END AS tsa
  FROM matched m
)
SELECT id, trip_id, start_date, tss AS trip_start_scheduled_seconds, tsa AS trip_start_actual_seconds,
       (actual_time_seconds - tsa) - (arrival_time_seconds - tss) AS arrival_delay_seconds,
       ((actual_time_seconds - tsa) - (arrival_time_seconds - tss)) / 60.0 AS arrival_delay_minutes
FROM b
"""

DAILY_ROUTE_DELAY_SQL = f"""
WITH {MATCHED_CTES},
d AS (
  SELECT route_id, CAST(try_strptime(start_date, '%Y%m%d') AS DATE) AS service_date, datetime,
         actual_time_seconds, arrival_time_seconds
  FROM matched WHERE regexp_full_match(start_date, '[0-9]{{8}}')
),
e AS (
  SELECT route_id, service_date,
         (CAST(datetime AS DATE) - service_date) * 86400 + actual_time_seconds - arrival_time_seconds
           AS delay_seconds
  FROM d
  WHERE route_id IS NOT NULL AND datetime IS NOT NULL AND arrival_time_seconds IS NOT NULL
    AND service_date IS NOT NULL
)
SELECT route_id, service_date, count(*) AS rows, avg(delay_seconds / 60.0) AS mean_delay_minutes,
       median(delay_seconds / 60.0) AS median_delay_minutes, min(delay_seconds / 60.0) AS min_delay_minutes,
       max(delay_seconds / 60.0) AS max_delay_minutes,
       100.0 * count(*) FILTER (WHERE abs(delay_seconds) <= 60) / count(*) AS on_time_pct
FROM e GROUP BY route_id, service_date
"""

TIME_FEATURES_SQL = f"""
WITH p AS ({_DISTINCT_PINGS})
SELECT id, CAST(hour(datetime) AS INTEGER) AS hour, CAST(isodow(datetime) - 1 AS INTEGER) AS day_of_week,
       CAST(day(datetime) AS INTEGER) AS day_of_month, CAST(month(datetime) AS INTEGER) AS month,
       coalesce(isodow(datetime) >= 6, false) AS is_weekend,
       coalesce(hour(datetime) IN (7, 8, 9), false) AS is_morning_rush,
       coalesce(hour(datetime) IN (17, 18, 19), false) AS is_evening_rush,
       coalesce(hour(datetime) IN (7, 8, 9, 17, 18, 19), false) AS is_rush_hour,
       hour(datetime) + minute(datetime) / 60.0 AS time_of_day
FROM p
"""

ID_PARTS_SQL = """
SELECT DISTINCT id, string_split(route_id, '-')[1] AS route_prefix, string_split(route_id, '-')[2] AS route_suffix,
       string_split(trip_id, '-')[1] AS trip_id_numeric, string_split(trip_id, '-')[2] AS trip_date_suffix
FROM vehicle_positions
"""

SPEED_FEATURES_SQL = """
WITH p AS (
  SELECT DISTINCT id, speed IS NOT NULL AND NOT isnan(speed) AS has_speed,
         CASE WHEN speed IS NULL OR isnan(speed) THEN 0.0 ELSE speed END AS speed_filled
  FROM vehicle_positions
)
SELECT id, has_speed, speed_filled, speed_filled > 0 AS is_moving,
       CASE WHEN speed_filled <= 0 THEN 'stopped' WHEN speed_filled <= 5 THEN 'very_slow'
            WHEN speed_filled <= 15 THEN 'slow' WHEN speed_filled <= 30 THEN 'moderate' ELSE 'fast' END
         AS speed_category
FROM p
"""

BEARING_FEATURES_SQL = """
WITH p AS (
  SELECT DISTINCT id, bearing IS NOT NULL AND NOT isnan(bearing) AS has_bearing,
         CASE WHEN bearing IS NULL OR isnan(bearing) THEN 0.0 ELSE bearing END AS bearing_filled
  FROM vehicle_positions
)
SELECT id, has_bearing, bearing_filled,
       CASE WHEN bearing_filled <= -1 THEN NULL
            WHEN bearing_filled <= 22.5 THEN 'N' WHEN bearing_filled <= 67.5 THEN 'NE'
            WHEN bearing_filled <= 112.5 THEN 'E' WHEN bearing_filled <= 157.5 THEN 'SE'
            WHEN bearing_filled <= 202.5 THEN 'S' WHEN bearing_filled <= 247.5 THEN 'SW'
            WHEN bearing_filled <= 292.5 THEN 'W' WHEN bearing_filled <= 337.5 THEN 'NW'
            WHEN bearing_filled <= 360 THEN 'N' END AS bearing_direction
FROM p
"""

LOCATION_FEATURES_SQL = """
SELECT DISTINCT id,
       latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
         AS has_location,
       CASE WHEN latitude IS NULL OR isnan(latitude) THEN 0.0 ELSE latitude END AS latitude_filled,
       CASE WHEN longitude IS NULL OR isnan(longitude) THEN 0.0 ELSE longitude END AS longitude_filled
FROM vehicle_positions
"""

STATUS_FEATURES_SQL = """
SELECT DISTINCT id,
       coalesce(current_status = 'STOPPED_AT', false) AS status_stopped,
       coalesce(current_status = 'IN_TRANSIT_TO', false) AS status_in_transit,
       coalesce(current_status = 'INCOMING_AT', false) AS status_incoming,
       coalesce(current_status = 'STOPPED_AT', false) AS "status_STOPPED_AT",
       coalesce(current_status = 'IN_TRANSIT_TO', false) AS "status_IN_TRANSIT_TO",
       coalesce(current_status = 'INCOMING_AT', false) AS "status_INCOMING_AT"
FROM vehicle_positions
"""

STOP_SEQUENCE_FEATURES_SQL = """
SELECT DISTINCT id, coalesce(current_stop_sequence, 0) AS stop_sequence,
       current_stop_sequence IS NOT NULL AS is_at_stop
FROM vehicle_positions
"""

SEQUENCE_COMPARISON_SQL = f"""
WITH {MATCHED_CTES}
SELECT id, current_stop_sequence, stop_sequence,
       coalesce(current_stop_sequence = stop_sequence, false) AS sequence_match,
       current_stop_sequence - stop_sequence AS sequence_diff
FROM matched
"""

FREQUENCIES_SQL = f"""
WITH {MATCHED_CTES}
SELECT 'route' AS kind, route_id AS key_value, count(*) AS frequency FROM matched
WHERE route_id IS NOT NULL GROUP BY route_id
UNION ALL
SELECT 'vehicle', vehicle_id, count(*) FROM matched WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
"""

SUSPECT_MATCHES_SQL = f"""
WITH {BASE_CTES}
SELECT p.id, p.trip_id, p.stop_id, c.stop_sequence, p.actual_time_seconds, c.arrival_time_seconds,
       abs(p.actual_time_seconds - c.arrival_time_seconds) AS gap_seconds,
       coalesce(abs(p.actual_time_seconds - c.arrival_time_seconds) > 3600, false) AS suspect
FROM pings p LEFT JOIN calls c ON p.trip_id = c.trip_id AND p.stop_id = c.stop_id
"""

SEQUENCE_FALLBACK_SQL = f"""
WITH {MATCHED_CTES}
SELECT id, trip_id, stop_id, current_stop_sequence, datetime, actual_time_seconds, stop_sequence,
       arrival_time, departure_time, arrival_time_seconds, departure_time_seconds, stop_id_seq,
       stop_sequence_seq, arrival_time_seq, departure_time_seq, arrival_time_seconds_seq,
       departure_time_seconds_seq
FROM with_seq
"""

NEAREST_TIME_REPAIR_SQL = f"""
WITH {MATCHED_CTES}
SELECT id, trip_id, stop_id, actual_time_seconds,
       CASE WHEN fix THEN r_stop_sequence ELSE stop_sequence END AS stop_sequence,
       CASE WHEN fix THEN r_arrival_time ELSE arrival_time END AS arrival_time,
       CASE WHEN fix THEN r_departure_time ELSE departure_time END AS departure_time,
       CASE WHEN fix THEN r_arrival_time_seconds ELSE arrival_time_seconds END AS arrival_time_seconds,
       CASE WHEN fix THEN r_departure_time_seconds ELSE departure_time_seconds END AS departure_time_seconds,
       fix AS repaired
FROM fixed WHERE suspect
"""

STATUS_BREAKDOWN_SQL = f"""
WITH {MATCHED_CTES}
SELECT route_id, current_status, count(*) AS rows FROM matched
WHERE route_id IS NOT NULL AND current_status IS NOT NULL GROUP BY route_id, current_status
"""

PEAK_DELAY_HOURS_SQL = f"""
WITH {MATCHED_CTES}, {ROUTE_ROWS_CTE},
h AS (
  SELECT route_id, CAST(hour(datetime) AS INTEGER) AS hour, avg(predicted_delay_minutes) AS mean_delay_minutes
  FROM route_rows WHERE datetime IS NOT NULL GROUP BY route_id, hour(datetime)
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY route_id ORDER BY mean_delay_minutes DESC NULLS LAST, hour)
                 AS INTEGER) AS rank
  FROM h
)
SELECT route_id, rank, hour, mean_delay_minutes FROM r WHERE rank <= 3
"""

BEST_STOPS_SQL = f"""
WITH {MATCHED_CTES}, {ROUTE_ROWS_CTE},
stops AS (
  SELECT route_id, stop_id, avg(predicted_delay_minutes) AS mean_delay_minutes,
         count(predicted_delay_minutes) AS delay_count
  FROM route_rows WHERE stop_id IS NOT NULL GROUP BY route_id, stop_id
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY route_id
                ORDER BY mean_delay_minutes DESC NULLS LAST, stop_id) AS INTEGER) AS rank,
         count(*) OVER (PARTITION BY route_id) AS n
  FROM stops
)
SELECT route_id, rank, stop_id, mean_delay_minutes, delay_count FROM ranked WHERE rank > n - 5
"""

ROUTE_STOP_HOURLY_SQL = f"""
WITH {MATCHED_CTES}, {ROUTE_ROWS_CTE}
SELECT route_id, stop_id, CAST(hour(datetime) AS INTEGER) AS hour, count(*) AS rows,
       count(predicted_delay_minutes) AS delay_count, avg(predicted_delay_minutes) AS mean_delay_minutes
FROM route_rows WHERE stop_id IS NOT NULL AND datetime IS NOT NULL
GROUP BY route_id, stop_id, hour(datetime)
"""

NEXT_ARRIVALS_SQL = f"""
WITH {MATCHED_CTES}, {ROUTE_ROWS_CTE},
e AS (
  SELECT route_id, stop_id, id, datetime,
         CASE WHEN arrival_time_seconds >= 0 AND arrival_time_seconds < 86400
              THEN CAST(CAST(datetime AS DATE) AS TIMESTAMP) + to_seconds(arrival_time_seconds)
                   + to_microseconds(CAST(round(predicted_delay_minutes * 60000000.0) AS BIGINT)) END
           AS expected_arrival
  FROM route_rows WHERE stop_id IS NOT NULL
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY route_id, stop_id
                 ORDER BY datetime DESC, id, expected_arrival) AS INTEGER) AS rank
  FROM e WHERE expected_arrival > TIMESTAMP '2026-03-09 12:00:00'
)
SELECT route_id, stop_id, rank, strftime(expected_arrival, '%Y-%m-%d %H:%M:%S') AS expected_arrival_text
FROM r WHERE rank <= 3
"""

SCHEDULED_CLOCKS_SQL = f"""
WITH {MATCHED_CTES},
d AS (
  SELECT DISTINCT route_id, stop_id, arrival_time FROM matched
  WHERE route_id IS NOT NULL AND stop_id IS NOT NULL AND arrival_time IS NOT NULL
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY route_id, stop_id ORDER BY arrival_time COLLATE "C")
                 AS INTEGER) AS rank
  FROM d
)
SELECT route_id, stop_id, rank, arrival_time FROM r WHERE rank <= 5
"""

LABEL_STATISTICS_SQL = f"""
WITH {MATCHED_CTES}, {DELAYS_CTE}
SELECT count(arrival_delay_minutes) AS label_count, avg(arrival_delay_minutes) AS mean,
       median(arrival_delay_minutes) AS median, stddev_pop(arrival_delay_minutes) AS std_pop,
       min(arrival_delay_minutes) AS min, max(arrival_delay_minutes) AS max
FROM delayed WHERE arrival_delay_minutes IS NOT NULL
"""

DELAY_HISTOGRAM_SQL = f"""
WITH {MATCHED_CTES}, {DELAYS_CTE},
v AS (SELECT arrival_delay_minutes AS x FROM delayed WHERE arrival_delay_minutes IS NOT NULL),
r AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v HAVING count(*) > 0
),
bins AS (SELECT CAST(b AS INTEGER) AS bin FROM range(1, 51) t(b)),
counted AS (
  SELECT least(CAST(floor((x - lo) / ((hi - lo) / 50)) AS INTEGER) + 1, 50) AS bin, count(*) AS n
  FROM v, r GROUP BY 1
)
SELECT bins.bin, lo + (bins.bin - 1) * ((hi - lo) / 50) AS lower, lo + bins.bin * ((hi - lo) / 50) AS upper,
       coalesce(n, 0) AS count
FROM bins CROSS JOIN r LEFT JOIN counted USING (bin)
"""

# Feature table values of the described features: coordinates, bearing and
# speed zero-filled, stop_sequence overwritten, frequencies over all rows.
FEATURE_DESCRIPTION_SQL = f"""
WITH {MATCHED_CTES}, {DELAYS_CTE},
f AS (
  SELECT CASE WHEN latitude IS NULL OR isnan(latitude) THEN 0.0 ELSE latitude END AS latitude,
         CASE WHEN longitude IS NULL OR isnan(longitude) THEN 0.0 ELSE longitude END AS longitude,
         CASE WHEN bearing IS NULL OR isnan(bearing) THEN 0.0 ELSE bearing END AS bearing,
         CASE WHEN speed IS NULL OR isnan(speed) THEN 0.0 ELSE speed END AS speed,
         current_stop_sequence, coalesce(current_stop_sequence, 0) AS stop_sequence, route_code, timepoint,
         arrival_time_seconds, departure_time_seconds,
         hour(datetime) + minute(datetime) / 60.0 AS time_of_day,
         CASE WHEN route_id IS NOT NULL THEN count(*) OVER (PARTITION BY route_id) END AS route_frequency,
         CASE WHEN vehicle_id IS NOT NULL THEN count(*) OVER (PARTITION BY vehicle_id) END AS vehicle_frequency,
         trip_start_scheduled_seconds, scheduled_elapsed_seconds,
         departure_time_seconds - trip_start_scheduled_seconds AS departure_scheduled_elapsed_seconds,
         current_stop_sequence - coalesce(current_stop_sequence, 0) AS sequence_diff
  FROM delayed
),
long AS (
  UNPIVOT (SELECT CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude, CAST(bearing AS DOUBLE) AS bearing, CAST(speed AS DOUBLE) AS speed, CAST(current_stop_sequence AS DOUBLE) AS current_stop_sequence, CAST(stop_sequence AS DOUBLE) AS stop_sequence, CAST(route_code AS DOUBLE) AS route_code, CAST(timepoint AS DOUBLE) AS timepoint, CAST(arrival_time_seconds AS DOUBLE) AS arrival_time_seconds, CAST(departure_time_seconds AS DOUBLE) AS departure_time_seconds, CAST(time_of_day AS DOUBLE) AS time_of_day, CAST(route_frequency AS DOUBLE) AS route_frequency, CAST(vehicle_frequency AS DOUBLE) AS vehicle_frequency, CAST(trip_start_scheduled_seconds AS DOUBLE) AS trip_start_scheduled_seconds, CAST(scheduled_elapsed_seconds AS DOUBLE) AS scheduled_elapsed_seconds, CAST(departure_scheduled_elapsed_seconds AS DOUBLE) AS departure_scheduled_elapsed_seconds, CAST(sequence_diff AS DOUBLE) AS sequence_diff FROM f)
  ON latitude, longitude, bearing, speed, current_stop_sequence, stop_sequence, route_code, timepoint, arrival_time_seconds, departure_time_seconds, time_of_day, route_frequency, vehicle_frequency, trip_start_scheduled_seconds, scheduled_elapsed_seconds, departure_scheduled_elapsed_seconds, sequence_diff
  INTO NAME feature VALUE value
)
SELECT feature, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM long GROUP BY feature
"""

FILLED_MATCHED_ROWS_SQL = f"""
WITH {FILLED_MATCHED_CTES}
SELECT * FROM matched
"""

# Encoded features of every labelled row: booleans 1 or 0, speed bands 0 to
# 4, compass labels E, N, NE, NW, S, SE, SW, W as 0 to 7 and missing as -1,
# other nulls 0; frequencies and trip baselines over all matched rows.
ENCODED_FEATURES_SQL = f"""
WITH {MATCHED_CTES}, {DELAYS_CTE},
f AS (
  SELECT *,
         CASE WHEN speed IS NULL OR isnan(speed) THEN 0.0 ELSE speed END AS speed_f,
         CASE WHEN bearing IS NULL OR isnan(bearing) THEN 0.0 ELSE bearing END AS bearing_f,
         CASE WHEN route_id IS NOT NULL THEN count(*) OVER (PARTITION BY route_id) END AS rf,
         CASE WHEN vehicle_id IS NOT NULL THEN count(*) OVER (PARTITION BY vehicle_id) END AS vf
  FROM delayed
)
SELECT id,
       CASE WHEN latitude IS NULL OR isnan(latitude) THEN 0.0 ELSE latitude END AS latitude,
       CASE WHEN longitude IS NULL OR isnan(longitude) THEN 0.0 ELSE longitude END AS longitude,
       bearing_f AS bearing,
       speed_f AS speed,
       coalesce(CAST(current_stop_sequence AS DOUBLE), 0.0) AS current_stop_sequence,
       coalesce(CAST(coalesce(current_stop_sequence, 0) AS DOUBLE), 0.0) AS stop_sequence,
       coalesce(CAST(route_code AS DOUBLE), 0.0) AS route_code,
       coalesce(CAST(timepoint AS DOUBLE), 0.0) AS timepoint,
       coalesce(CAST(arrival_time_seconds AS DOUBLE), 0.0) AS arrival_time_seconds,
       coalesce(CAST(departure_time_seconds AS DOUBLE), 0.0) AS departure_time_seconds,
       CASE WHEN isodow(datetime) >= 6 THEN 1.0 ELSE 0.0 END AS is_weekend,
       CASE WHEN hour(datetime) IN (7, 8, 9, 17, 18, 19) THEN 1.0 ELSE 0.0 END AS is_rush_hour,
       CASE WHEN hour(datetime) IN (7, 8, 9) THEN 1.0 ELSE 0.0 END AS is_morning_rush,
       CASE WHEN hour(datetime) IN (17, 18, 19) THEN 1.0 ELSE 0.0 END AS is_evening_rush,
       coalesce(CAST(hour(datetime) + minute(datetime) / 60.0 AS DOUBLE), 0.0) AS time_of_day,
       coalesce(CAST(rf AS DOUBLE), 0.0) AS route_frequency,
       coalesce(CAST(vf AS DOUBLE), 0.0) AS vehicle_frequency,
       CASE WHEN speed IS NOT NULL AND NOT isnan(speed) THEN 1.0 ELSE 0.0 END AS has_speed,
       CASE WHEN speed_f > 0 THEN 1.0 ELSE 0.0 END AS is_moving,
       CASE WHEN speed_f <= 0 THEN 0.0 WHEN speed_f <= 5 THEN 1.0 WHEN speed_f <= 15 THEN 2.0 WHEN speed_f <= 30 THEN 3.0 ELSE 4.0 END AS speed_category,
       CASE WHEN bearing IS NOT NULL AND NOT isnan(bearing) THEN 1.0 ELSE 0.0 END AS has_bearing,
       CASE WHEN bearing_f <= -1 THEN -1.0 WHEN bearing_f <= 22.5 THEN 1.0 WHEN bearing_f <= 67.5 THEN 2.0 WHEN bearing_f <= 112.5 THEN 0.0 WHEN bearing_f <= 157.5 THEN 5.0 WHEN bearing_f <= 202.5 THEN 4.0 WHEN bearing_f <= 247.5 THEN 6.0 WHEN bearing_f <= 292.5 THEN 7.0 WHEN bearing_f <= 337.5 THEN 3.0 WHEN bearing_f <= 360 THEN 1.0 ELSE -1.0 END AS bearing_direction,
       CASE WHEN latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude) THEN 1.0 ELSE 0.0 END AS has_location,
       CASE WHEN current_status = 'STOPPED_AT' THEN 1.0 ELSE 0.0 END AS status_stopped,
       CASE WHEN current_status = 'IN_TRANSIT_TO' THEN 1.0 ELSE 0.0 END AS status_in_transit,
       CASE WHEN current_status = 'INCOMING_AT' THEN 1.0 ELSE 0.0 END AS status_incoming,
       CASE WHEN current_status = 'INCOMING_AT' THEN 1.0 ELSE 0.0 END AS "status_INCOMING_AT",
       CASE WHEN current_status = 'IN_TRANSIT_TO' THEN 1.0 ELSE 0.0 END AS "status_IN_TRANSIT_TO",
       CASE WHEN current_status = 'STOPPED_AT' THEN 1.0 ELSE 0.0 END AS "status_STOPPED_AT",
       CASE WHEN current_stop_sequence IS NOT NULL THEN 1.0 ELSE 0.0 END AS is_at_stop,
       coalesce(CAST(trip_start_scheduled_seconds AS DOUBLE), 0.0) AS trip_start_scheduled_seconds,
       coalesce(CAST(scheduled_elapsed_seconds AS DOUBLE), 0.0) AS scheduled_elapsed_seconds,
       CASE WHEN arrival_delay_seconds > 0 THEN 1.0 ELSE 0.0 END AS is_delayed,
       CASE WHEN arrival_delay_seconds < 0 THEN 1.0 ELSE 0.0 END AS is_early,
       CASE WHEN arrival_delay_seconds BETWEEN -60 AND 60 THEN 1.0 ELSE 0.0 END AS is_on_time,
       coalesce(CAST(departure_time_seconds - trip_start_scheduled_seconds AS DOUBLE), 0.0) AS departure_scheduled_elapsed_seconds,
       CASE WHEN current_stop_sequence IS NOT NULL THEN 1.0 ELSE 0.0 END AS sequence_match,
       coalesce(CAST(current_stop_sequence - coalesce(current_stop_sequence, 0) AS DOUBLE), 0.0) AS sequence_diff,
       arrival_delay_minutes
FROM f WHERE arrival_delay_minutes IS NOT NULL
"""

STOP_HEADWAYS_SQL = f"""
WITH {BASE_CTES},
d AS (SELECT DISTINCT * FROM pings),
p AS (
  SELECT route_id, stop_id, start_date, trip_id, min(datetime) AS passed_at FROM d
  WHERE route_id IS NOT NULL AND stop_id IS NOT NULL AND start_date IS NOT NULL AND trip_id IS NOT NULL
    AND datetime IS NOT NULL
  GROUP BY ALL
),
h AS (
  SELECT *, date_diff('second', lag(passed_at) OVER (PARTITION BY route_id, stop_id, start_date
                                                     ORDER BY passed_at, trip_id), passed_at) / 60.0 AS m
  FROM p
),
s AS (
  SELECT route_id, stop_id, count(*) AS passages, count(m) AS headways, avg(m) AS mean_headway_minutes,
         stddev_samp(m) AS std_headway_minutes
  FROM h GROUP BY ALL
)
SELECT s.route_id, s.stop_id, passages, headways, mean_headway_minutes, std_headway_minutes,
       std_headway_minutes / nullif(mean_headway_minutes, 0) AS cv,
       100.0 * count(*) FILTER (WHERE h.m < 0.5 * mean_headway_minutes) / nullif(headways, 0) AS bunched_pct
FROM s JOIN h USING (route_id, stop_id)
GROUP BY s.route_id, s.stop_id, passages, headways, mean_headway_minutes, std_headway_minutes
"""

# Each distinct ping with the matching call that is nearest in time.
_NEAREST_CALLS = f"""{BASE_CTES},
timed AS (
  SELECT p.id, p.route_id, p.trip_id, p.stop_id, p."timestamp" AS seen_at, c.stop_sequence, c.arrival_time_seconds,
         CAST(try_strptime(p.start_date, '%Y%m%d') AS DATE) AS service_date, p.datetime, p.actual_time_seconds
  FROM pings p JOIN calls c ON p.trip_id = c.trip_id AND p.stop_id = c.stop_id
  WHERE regexp_full_match(p.start_date, '[0-9]{{8}}')
),
delayed AS (
  SELECT *, (CAST(datetime AS DATE) - service_date) * 86400 + actual_time_seconds - arrival_time_seconds
              AS delay_seconds
  FROM timed
  WHERE datetime IS NOT NULL AND stop_sequence IS NOT NULL AND arrival_time_seconds IS NOT NULL
    AND service_date IS NOT NULL
),
nearest AS (
  SELECT * FROM delayed
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY abs(delay_seconds), arrival_time_seconds, stop_sequence) = 1
)"""

TRIP_DELAY_PROFILE_SQL = f"""
WITH {_NEAREST_CALLS},
s AS (
  SELECT trip_id, service_date, CAST(stop_sequence AS BIGINT) AS stop_sequence, min(stop_id) AS stop_id,
         count(*) AS pings, avg(delay_seconds) / 60 AS delay_minutes
  FROM nearest GROUP BY ALL
)
SELECT *, lag(stop_sequence) OVER w AS previous_stop_sequence,
       delay_minutes - lag(delay_minutes) OVER w AS delay_change_minutes
FROM s WINDOW w AS (PARTITION BY trip_id, service_date ORDER BY stop_sequence)
"""

TIMETABLE_HEADWAYS_SQL = f"""
WITH {_NEAREST_CALLS},
p AS (
  SELECT route_id, stop_id, service_date, trip_id, stop_sequence, min(seen_at) AS t, min(arrival_time_seconds) AS s
  FROM nearest WHERE route_id IS NOT NULL GROUP BY ALL
),
h AS (
  SELECT route_id, stop_id, t - lag(t) OVER w AS headway, s - lag(s) OVER w AS scheduled
  FROM p WINDOW w AS (PARTITION BY route_id, stop_id, service_date ORDER BY t, s, trip_id, stop_sequence)
)
SELECT route_id, stop_id, count(*) AS headways, avg(headway) / 60 AS mean_headway_minutes,
       avg(scheduled) / 60 AS mean_scheduled_headway_minutes,
       avg(abs(headway - scheduled)) / 60 AS mean_abs_deviation_minutes
FROM h WHERE headway IS NOT NULL GROUP BY ALL
"""

# A stay's reports keep the same distance between their place among all of the
# vehicle's reports and their place among those of the same stop and status.
STOP_DWELL_SQL = """
WITH d AS (
  SELECT DISTINCT id, vehicle_id, "timestamp" AS t, stop_id, current_status FROM vehicle_positions
  WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL AND stop_id IS NOT NULL AND current_status IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY t, id)
          - row_number() OVER (PARTITION BY vehicle_id, stop_id, current_status ORDER BY t, id) AS stay
  FROM d
),
s AS (
  SELECT stop_id, nullif(max(t) - min(t), 0) AS dwell FROM r
  WHERE current_status = 'STOPPED_AT' GROUP BY vehicle_id, stop_id, stay
)
SELECT stop_id, count(*) AS stays, count(dwell) AS timed_stays, avg(dwell) AS mean_dwell_seconds,
       median(dwell) AS median_dwell_seconds, max(dwell) AS max_dwell_seconds
FROM s GROUP BY stop_id
"""

FEED_ENTITY_ROWS_SQL = """
SELECT snapshot_id, fetched_at, header."timestamp" AS header_timestamp, e.id AS entity_id,
       e.trip.trip_id AS trip_id, e.trip.route_id AS route_id, e.trip.start_date AS start_date,
       e.trip.schedule_relationship AS schedule_relationship, e.vehicle.id AS vehicle_id,
       e.vehicle."label" AS vehicle_label, e."position".latitude AS latitude,
       e."position".longitude AS longitude, e."position".bearing AS bearing, e."position".speed AS speed,
       e.current_stop_sequence AS current_stop_sequence, e.stop_id AS stop_id,
       e.current_status AS current_status, e."timestamp" AS "timestamp",
       timezone('US/Eastern', to_timestamp(e."timestamp")) AS datetime
FROM (SELECT snapshot_id, fetched_at, header, unnest(entity) AS e FROM feed_snapshots)
WHERE NOT coalesce(e.is_deleted, false)
"""

# Expected arrivals after a given time, from the last ping that each trip had sent by then.
ARRIVAL_FORECAST_SQL = f"""
WITH {_NEAREST_CALLS}, {DEDUPED_CTE},
last AS (
  SELECT n.*, v.vehicle_id FROM nearest n JOIN (SELECT DISTINCT id, vehicle_id FROM vehicle_positions) v USING (id)
  WHERE n.datetime <= TIMESTAMP '2026-03-11 08:30:00'
  QUALIFY row_number() OVER (PARTITION BY trip_id, service_date ORDER BY seen_at DESC, id DESC) = 1
)
SELECT l.trip_id, l.service_date, CAST(d.stop_sequence AS BIGINT) AS stop_sequence, d.stop_id, l.route_id,
       l.vehicle_id, l.datetime AS last_report, l.delay_seconds / 60 AS delay_minutes,
       l.service_date + to_seconds(d.arrival_time_seconds) AS scheduled_arrival,
       l.service_date + to_seconds(d.arrival_time_seconds + l.delay_seconds) AS expected_arrival
FROM last l JOIN deduped d ON d.trip_id = l.trip_id AND d.stop_sequence > l.stop_sequence
WHERE d.arrival_time_seconds IS NOT NULL
  AND l.service_date + to_seconds(d.arrival_time_seconds + l.delay_seconds) > TIMESTAMP '2026-03-11 08:30:00'
"""

# Travel times between calls that follow each other in the timetable.
SEGMENT_TRAVEL_SQL = f"""
WITH {_NEAREST_CALLS}, {DEDUPED_CTE},
p AS (
  SELECT route_id, stop_id, service_date, trip_id, stop_sequence, min(seen_at) AS t, min(arrival_time_seconds) AS s
  FROM nearest WHERE route_id IS NOT NULL GROUP BY ALL
),
n AS (
  SELECT trip_id, stop_sequence, lead(stop_sequence) OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS following
  FROM deduped
)
SELECT a.route_id, a.stop_id AS from_stop_id, b.stop_id AS to_stop_id, count(*) AS runs,
       avg(b.t - a.t) AS mean_travel_seconds, median(b.t - a.t) AS median_travel_seconds,
       avg(b.s - a.s) AS mean_scheduled_seconds
FROM p a JOIN n ON a.trip_id = n.trip_id AND a.stop_sequence = n.stop_sequence
JOIN p b ON b.route_id = a.route_id AND b.trip_id = a.trip_id AND b.service_date = a.service_date
        AND b.stop_sequence = n.following
GROUP BY ALL
"""

# Scheduled trips of each service day, and those that any ping names on that day.
SERVICE_DELIVERY_SQL = """
WITH seen AS (
  SELECT DISTINCT trip_id, CAST(try_strptime(start_date, '%Y%m%d') AS DATE) AS d
  FROM vehicle_positions WHERE regexp_full_match(start_date, '[0-9]{8}')
),
days AS (SELECT DISTINCT d FROM seen WHERE d IS NOT NULL),
scheduled AS (
  SELECT DISTINCT t.route_id, t.trip_id, days.d
  FROM trips t JOIN calendar c USING (service_id)
  JOIN days ON strftime(days.d, '%Y%m%d') BETWEEN c.start_date AND c.end_date
  WHERE CASE isodow(days.d) WHEN 1 THEN monday WHEN 2 THEN tuesday WHEN 3 THEN wednesday WHEN 4 THEN thursday
        WHEN 5 THEN friday WHEN 6 THEN saturday ELSE sunday END = 1
)
SELECT s.route_id, s.d AS service_date, count(*) AS scheduled_trips, count(seen.trip_id) AS observed_trips,
       100 * count(seen.trip_id) / count(*) AS delivered_pct
FROM scheduled s LEFT JOIN seen ON seen.trip_id = s.trip_id AND seen.d = s.d
GROUP BY ALL
"""

# Query name -> reference SQL, for the queries that have one.
REFERENCE_SQL = {
    "localize_timestamps": LOCALIZED_TIMESTAMPS_SQL,
    "load_timetable": TIMETABLE_SECONDS_SQL,
    "dedupe_schedule": FIRST_NON_NULL_SCHEDULE_SQL,
    "direct_matches": DIRECT_MATCHES_SQL,
    "match_schedule": MATCHED_ROWS_SQL,
    "match_rate": MATCH_RATE_SQL,
    "arrival_delay": TRIP_DRIFT_DELAY_SQL,
    "delay_statistics": NETWORK_DELAY_STATISTICS_SQL,
    "route_delay_statistics": ROUTE_DELAY_STATISTICS_SQL,
    "stop_delay": STOP_MEAN_DELAY_SQL,
    "worst_stops": WORST_STOPS_SQL,
    "hourly_delay": HOURLY_MEAN_DELAY_SQL,
    "profile_positions": PING_PROFILE_SQL,
    "profile_schedule": SCHEDULE_PROFILE_SQL,
    "top_routes": TOP_ROUTES_SQL,
    "key_overlap": KEY_OVERLAP_SQL,
    "validate_positions": POSITION_QUALITY_SQL,
    "validate_timetable": TIMETABLE_QUALITY_SQL,
    "departure_delay": DEPARTURE_DELAY_SQL,
    "delay_flags": DELAY_FLAGS_SQL,
    "absolute_delay": ABSOLUTE_DELAY_SQL,
    "predicted_delay_fallback": FALLBACK_DELAY_SQL,
    "expected_arrival": EXPECTED_ARRIVAL_SQL,
    "expected_arrival_rollover": ROLLOVER_ARRIVAL_SQL,
    "delay_by_service_day": SERVICE_DAY_DRIFT_SQL,
    "daily_route_delay": DAILY_ROUTE_DELAY_SQL,
    "time_features": TIME_FEATURES_SQL,
    "route_trip_id_parts": ID_PARTS_SQL,
    "speed_features": SPEED_FEATURES_SQL,
    "bearing_features": BEARING_FEATURES_SQL,
    "location_features": LOCATION_FEATURES_SQL,
    "status_features": STATUS_FEATURES_SQL,
    "stop_sequence_features": STOP_SEQUENCE_FEATURES_SQL,
    "sequence_comparison": SEQUENCE_COMPARISON_SQL,
    "frequency_features": FREQUENCIES_SQL,
    "suspect_matches": SUSPECT_MATCHES_SQL,
    "sequence_fallback": SEQUENCE_FALLBACK_SQL,
    "nearest_time_repair": NEAREST_TIME_REPAIR_SQL,
    "status_breakdown": STATUS_BREAKDOWN_SQL,
    "peak_delay_hours": PEAK_DELAY_HOURS_SQL,
    "best_stops": BEST_STOPS_SQL,
    "route_stop_hourly_delay": ROUTE_STOP_HOURLY_SQL,
    "next_arrivals": NEXT_ARRIVALS_SQL,
    "scheduled_arrival_times": SCHEDULED_CLOCKS_SQL,
    "delay_histogram": DELAY_HISTOGRAM_SQL,
    "match_schedule_filled": FILLED_MATCHED_ROWS_SQL,
    "stop_headways": STOP_HEADWAYS_SQL,
    "stop_headway_regularity": TIMETABLE_HEADWAYS_SQL,
    "trip_delay_profile": TRIP_DELAY_PROFILE_SQL,
    "vehicle_dwell_times": STOP_DWELL_SQL,
    "ingest_feed_snapshots": FEED_ENTITY_ROWS_SQL,
    "forecast_trip_arrivals": ARRIVAL_FORECAST_SQL,
    "segment_travel_times": SEGMENT_TRAVEL_SQL,
    "service_delivery": SERVICE_DELIVERY_SQL,
}
