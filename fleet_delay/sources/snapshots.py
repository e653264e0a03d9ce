"""Fetched real-time feed documents, one row per document.

Each document has a header and a list of vehicle entities; unnesting gives
one ping row per entity.  ``explode`` runs inside the scan's stage, so the
documents are never regrouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_delay.functions.timestamps import local_wall_clock
from fleet_delay.schema import DEFAULT_TZ

# Columns of an unnested feed entity, in output order.
SNAPSHOT_PING_COLUMNS = (
    "snapshot_id",
    "fetched_at",
    "header_timestamp",
    "entity_id",
    "trip_id",
    "route_id",
    "start_date",
    "schedule_relationship",
    "vehicle_id",
    "vehicle_label",
    "latitude",
    "longitude",
    "bearing",
    "speed",
    "current_stop_sequence",
    "stop_id",
    "current_status",
    "timestamp",
    "datetime",
)


def unnest_snapshots(snapshots: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One ping row per entity that is not deleted; null structs give nulls.

    Empty documents give no rows; repeated entities, within a document or
    across documents, are kept.
    """
    e = F.col("e")
    rows = snapshots.select(
        "snapshot_id",
        "fetched_at",
        F.col("header.timestamp").alias("header_timestamp"),
        F.explode("entity").alias("e"),
    ).where(~F.coalesce(e["is_deleted"], F.lit(False)))
    return rows.select(
        "snapshot_id",
        "fetched_at",
        "header_timestamp",
        e["id"].alias("entity_id"),
        e["trip"]["trip_id"].alias("trip_id"),
        e["trip"]["route_id"].alias("route_id"),
        e["trip"]["start_date"].alias("start_date"),
        e["trip"]["schedule_relationship"].alias("schedule_relationship"),
        e["vehicle"]["id"].alias("vehicle_id"),
        e["vehicle"]["label"].alias("vehicle_label"),
        e["position"]["latitude"].alias("latitude"),
        e["position"]["longitude"].alias("longitude"),
        e["position"]["bearing"].alias("bearing"),
        e["position"]["speed"].alias("speed"),
        e["current_stop_sequence"].alias("current_stop_sequence"),
        e["stop_id"].alias("stop_id"),
        e["current_status"].alias("current_status"),
        e["timestamp"].alias("timestamp"),
        local_wall_clock(e["timestamp"], tz).alias("datetime"),
    )
