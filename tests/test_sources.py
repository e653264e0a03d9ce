"""Ping CSV files with different layouts, read by name and unioned."""

from __future__ import annotations

import os
import tempfile

import pytest

from fleet_delay.sources.positions import read_position_files


def _write(directory: str, name: str, text: str) -> None:
    with open(os.path.join(directory, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_files_with_different_layouts_align_by_name(spark):
    # Made-up ping files: two column orders, a misspelt speed header and a
    # colon in one file name.
    folder = tempfile.mkdtemp(prefix="ping-files-")
    _write(folder, "vehicle_positions_a.csv", "id,trip_id,stop_id,timestamp,spped\n1,T-1,100,1772742900,4.5\n")
    _write(folder, "vehicle_positions_fri_11:14.csv", "timestamp,speed,id,trip_id\n1772742960.0,2.5,2,T-2\n")
    _write(folder, "other.csv", "id\n99\n")
    rows = {r.id: r for r in read_position_files(spark, folder).collect()}
    assert sorted(rows) == [1, 2]
    assert (rows[1].speed, rows[1].stop_id, rows[1].timestamp) == (4.5, "100", 1772742900)
    assert (rows[2].speed, rows[2].stop_id, rows[2].timestamp, rows[2].trip_id) == (2.5, None, 1772742960, "T-2")
    one = read_position_files(spark, folder, file_name="vehicle_positions_fri_11:14.csv").collect()
    assert [r.id for r in one] == [2]
    with pytest.raises(FileNotFoundError):
        read_position_files(spark, folder, pattern="nothing*.csv")


def test_each_layout_is_one_scan(spark, tmp_path):
    # Made-up ping files of two layouts, some with signs that a name filter must escape.
    for k in range(60):
        header, row = ("id,speed", f"{k},1.5") if k % 2 else ("spped,id", f"2.5,{k}")
        _write(str(tmp_path), f"vehicle_positions {{{k},+}} [11:{k}].csv", f"{header}\n{row}\n")
    _write(str(tmp_path), "vehicle_positions_empty.csv", "")
    pings = read_position_files(spark, str(tmp_path))
    assert sorted((row.id, row.speed) for row in pings.collect()) == [(k, 1.5 if k % 2 else 2.5) for k in range(60)]
    plan = pings._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan csv") == 2


def test_timetable_csv_round_trip(spark, small_dir):
    from fleet_delay.sources.tables import write_table
    from fleet_delay.sources.timetable import load_timetable

    parquet = load_timetable(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="timetable-csv-")
    for name, df in parquet.items():
        cols = [c for c in df.columns if not c.endswith("_seconds")]
        write_table(df.select(*cols), os.path.join(folder, f"{name}.txt"), fmt="csv")
    back = load_timetable(spark, folder, fmt="csv")
    assert set(back) == set(parquet)
    a, b = parquet["stop_times"], back["stop_times"]
    assert a.schema == b.schema
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    with pytest.raises(FileNotFoundError):
        load_timetable(spark, tempfile.mkdtemp(prefix="empty-"), fmt="csv")
