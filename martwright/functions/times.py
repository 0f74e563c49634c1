"""Literals of wall-clock times."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_time(value: datetime) -> Column:
    """A zone-less timestamp literal.

    ``F.lit`` reads a datetime in the zone of the machine that runs Python, which shifts it there; text has no zone.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
