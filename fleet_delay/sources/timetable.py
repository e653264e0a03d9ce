"""The static timetable: stop_times plus trips, routes, stops and calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_delay.functions.clocks import clock_seconds
from fleet_delay.schema import STOP_TIMES_SCHEMA, TIMETABLE_TABLES
from fleet_delay.sources.tables import conform, read_table, table_exists, table_path, write_table

# Hidden column holding a row's place in stored (file) order.
STORED_ORDER = "_stored_order"


def with_clock_seconds(stop_times: DataFrame) -> DataFrame:
    """Add ``arrival_time_seconds`` and ``departure_time_seconds``."""
    return stop_times.withColumns(
        {
            "arrival_time_seconds": clock_seconds("arrival_time"),
            "departure_time_seconds": clock_seconds("departure_time"),
        }
    )


def read_stop_times(
    spark: SparkSession,
    data_dir: str,
    fmt: str = "parquet",
    keep_order: bool = False,
) -> DataFrame:
    """stop_times with declared types and clock seconds.

    With ``keep_order`` a ``_stored_order`` struct of (file, row) records each
    row's stored position, which the schedule dedupe needs to take the first
    non-null value of each column.  Parquet gives the row index within its
    file; other formats fall back to the scan's increasing row id.
    """
    path = table_path(data_dir, "stop_times", fmt)
    if fmt == "parquet":
        raw = spark.read.parquet(path)
        order = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        )
    else:
        raw = read_table(spark, data_dir, "stop_times", fmt)
        order = F.struct(
            F.input_file_name().alias("file"),
            F.monotonically_increasing_id().alias("row"),
        )
    keep: tuple[str, ...] = ()
    if keep_order:
        raw = raw.withColumn(STORED_ORDER, order)
        keep = (STORED_ORDER,)
    return with_clock_seconds(conform(raw, STOP_TIMES_SCHEMA, keep=keep))


def load_timetable(
    spark: SparkSession,
    data_dir: str,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Read the timetable tables of a directory, skipping absent ones.

    stop_times is required and gains clock-second columns; the other tables
    are read as they are.  Raises ``FileNotFoundError`` without stop_times.
    """
    if not table_exists(spark, data_dir, "stop_times", fmt):
        raise FileNotFoundError(f"stop_times not found in {data_dir}")
    tables = {"stop_times": read_stop_times(spark, data_dir, fmt)}
    for name in TIMETABLE_TABLES:
        if name != "stop_times" and table_exists(spark, data_dir, name, fmt):
            tables[name] = read_table(spark, data_dir, name, fmt)
    return tables


def write_timetable(tables: dict[str, DataFrame], out_dir: str, fmt: str = "parquet") -> None:
    """Write each timetable table, stop_times with its added columns."""
    for name, df in tables.items():
        write_table(df, f"{out_dir.rstrip('/')}/{name}", fmt=fmt)
