"""Names for columns that operators add next to those of their input."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(frame: DataFrame, stem: str) -> str:
    """``stem``, lengthened until ``frame`` has no column of that name in any letter case."""
    taken = {column.lower() for column in frame.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem
