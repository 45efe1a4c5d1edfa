"""Run stamps as column literals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_lit(value: dt.datetime | Column) -> Column:
    """A timestamp column; naive datetimes are read as UTC."""
    if isinstance(value, Column):
        return value.cast("timestamp")
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.UTC)
    return F.lit(value).cast("timestamp")


def string_lit(value: str | Column) -> Column:
    """A string column from a literal or a column."""
    return value if isinstance(value, Column) else F.lit(value).cast("string")
