"""UTC instants and calendar fields that do not depend on the session or host time zone.

Spark renders timestamps and extracts years and months in the session time zone, and PySpark
turns naive ``datetime`` literals into instants with the host's zone.  Jobs that speak of UTC
moments and UTC months use these helpers instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargeatlas.functions import _col

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
_MICROS_PER_DAY = 86_400_000_000


def utc_micros(value) -> int:
    """Microseconds since the epoch of a moment; naive datetimes and dates are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_instant(value) -> Column:
    """A timestamp literal for a UTC moment."""
    return F.timestamp_micros(F.lit(utc_micros(value)))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
