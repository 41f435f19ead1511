"""Time expressions that do not depend on the session time zone.

Message timestamps are XSD ``dateTime`` texts; a text without a zone is read as
UTC.  Dates and hours are derived from epoch seconds, so a session running in
another zone still gets UTC days and hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxingest.functions.payload import trim_space

_HAS_ZONE = r"(Z|[+-]\d\d:\d\d)$"


def utc_timestamp(text: Column) -> Column:
    """Read an ISO-8601 date-time text as an instant; zone-less text counts as UTC."""
    t = trim_space(text)
    zoned = F.when(t.rlike(_HAS_ZONE), t).otherwise(F.concat(t, F.lit("Z")))
    return zoned.try_cast("timestamp")


def utc_instant(ts: Column, kind: T.DataType) -> Column:
    """A landing time as an instant; one stored without a zone counts as UTC."""
    return utc_timestamp(ts.cast("string")) if isinstance(kind, T.TimestampNTZType) else ts


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
