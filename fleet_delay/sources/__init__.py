"""Readers and writers of the timetable, ping, dump and feed tables."""

from fleet_delay.sources.positions import localize_timestamps, read_positions
from fleet_delay.sources.tables import read_table, table_exists, write_table
from fleet_delay.sources.timetable import load_timetable, read_stop_times

__all__ = [
    "load_timetable",
    "localize_timestamps",
    "read_positions",
    "read_stop_times",
    "read_table",
    "table_exists",
    "write_table",
]
