"""Surrogate keys and text forms of values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

TS_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def as_text(col: Column, data_type) -> Column:
    """A value written as text: timestamps with microseconds, everything else cast."""
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return F.date_format(col, TS_TEXT)
    return col.cast("string")


def surrogate_key(*cols: Column, types=None) -> Column:
    """Lower-case hex MD5 of the values joined by '-', a NULL value contributing ''.

    Timestamps are formatted explicitly (``yyyy-MM-dd HH:mm:ss.SSSSSS``) so the key does
    not depend on an engine's default timestamp text.
    """
    types = types or [None] * len(cols)
    parts = [F.coalesce(as_text(c, t) if t is not None else c.cast("string"), F.lit(""))
             for c, t in zip(cols, types)]
    return F.md5(F.concat_ws("-", *parts))
