"""ISO-8601 text <-> UTC instants.

Screened records carry times such as ``2025-03-04T10:00:07.179575+00:00Z``: an
explicit offset followed by a stray ``Z``. We drop one such trailing ``Z``,
accept an optional fraction, read text without an offset as UTC, and yield
null for anything else (``"soon"``, empty text, hour 25).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?([+-][0-9]{2}:[0-9]{2}|Z)?$"
_HAS_ZONE = r"([+-][0-9]{2}:[0-9]{2}|Z)$"

ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def parse_iso(text: Column) -> Column:
    """Instant of ISO text, or null when the text is not a valid time."""
    s = F.regexp_replace(text, r"([+-][0-9]{2}:[0-9]{2})Z$", "$1")
    zoned = F.when(s.rlike(_HAS_ZONE), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(_ISO), zoned.try_cast("timestamp"))


def to_iso_utc(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffffZ`` in UTC, whatever the session time zone."""
    utc_wall = F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(utc_wall, ISO_UTC_FORMAT)


def epoch_us(ts: Column) -> Column:
    return F.unix_micros(ts)


def from_epoch_us(us: Column) -> Column:
    return F.timestamp_micros(us)
