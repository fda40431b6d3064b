"""Timestamp parsing that tolerates bad text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_instant(col: Column | str) -> Column:
    """An ISO-8601 string (with offset) as a UTC timestamp; null if unparseable."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c)
