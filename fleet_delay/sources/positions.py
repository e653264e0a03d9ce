"""Vehicle position reports ("pings")."""

from __future__ import annotations

import csv
import fnmatch
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from fleet_delay.functions.timestamps import local_wall_clock, seconds_of_day
from fleet_delay.schema import DEFAULT_TZ, POSITION_SCHEMA
from fleet_delay.sources.tables import conform, names_with_colons, read_table


def read_positions(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The ping table with its declared column types.

    A misspelt ``spped`` header is read as ``speed``.  Values are kept as
    stored, NaN included; features decide what counts as missing.
    """
    raw = read_table(spark, data_dir, "vehicle_positions", fmt)
    if "spped" in raw.columns and "speed" not in raw.columns:
        raw = raw.withColumnRenamed("spped", "speed")
    return conform(raw, POSITION_SCHEMA)


def file_headers(spark: SparkSession, directory: str, pattern: str) -> dict[str, str]:
    """First line of every file in ``directory`` whose name matches a glob ``pattern``, by file name.

    Only names and first lines travel to the driver; files are opened several at a time.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(directory)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    if fs.getUri().getScheme() == "file":
        fs = fs.getRaw()
    files = [status.getPath() for status in fs.listStatus(root) if status.isFile()]
    files = {path.getName(): path for path in files if fnmatch.fnmatchcase(path.getName(), pattern)}

    def first_line(path) -> str:
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
        try:
            return lines.readLine() or ""
        finally:
            lines.close()

    with ThreadPoolExecutor(16) as pool:
        return dict(zip(files, pool.map(first_line, files.values()), strict=True))


def read_position_files(
    spark: SparkSession,
    directory: str,
    pattern: str = "vehicle_positions*.csv",
    file_name: str | None = None,
) -> DataFrame:
    """Ping CSV files of a directory, aligned by their headers, unioned.

    Files are grouped by header and each group is one scan, so the plan grows with
    the number of layouts, not of files.  ``spped`` is read as ``speed`` and absent
    columns are null; empty files give no rows.  ``file_name`` reads only that
    file.  Raises ``FileNotFoundError`` when nothing matches.
    """
    headers = file_headers(spark, directory, _escape_fnmatch(file_name) if file_name else pattern)
    if not headers:
        raise FileNotFoundError(f"no file matching {file_name or pattern} in {directory}")
    layouts: dict[str, list[str]] = {}
    for name, header in sorted(headers.items()):
        layouts.setdefault(header, []).append(name)
    scans = []
    for header, names in layouts.items():
        columns = next(csv.reader([header]), [])
        # Only the names are told here: Spark then need not open a file to learn them.
        schema = StructType([StructField(column, StringType()) for column in columns])
        if not columns:
            scans.append(spark.createDataFrame([], POSITION_SCHEMA))
            continue
        # A colon in a local file name cannot be written as a path, but as a filter.
        reader = names_with_colons(spark.read.schema(schema).option("header", True), directory)
        raw = reader.option("pathGlobFilter", "{" + ",".join(map(_escape_glob, names)) + "}").csv(directory)
        if "spped" in columns and "speed" not in columns:
            raw = raw.withColumnRenamed("spped", "speed")
        scans.append(conform(raw, POSITION_SCHEMA))
    return reduce(DataFrame.unionByName, scans)


def _escape_fnmatch(name: str) -> str:
    return "".join(f"[{c}]" if c in "*?[" else c for c in name)


def _escape_glob(name: str) -> str:
    return "".join(f"\\{c}" if c in "*?[]{},\\" else c for c in name)


def localize_timestamps(pings: DataFrame, tz: str = DEFAULT_TZ, ts_col: str = "timestamp") -> DataFrame:
    """Add ``datetime`` (local wall clock) and ``actual_time_seconds``."""
    return pings.withColumn("datetime", local_wall_clock(ts_col, tz)).withColumn(
        "actual_time_seconds", seconds_of_day("datetime")
    )
