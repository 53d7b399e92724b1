"""Event-time parsing for sensor payloads.

Devices send time in three shapes: a JSON number of epoch seconds (fractions
kept to the microsecond), a string of digits holding epoch milliseconds, or an
ISO-8601 string with ``Z`` or a numeric offset.  Anything else is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from canopy.functions import jsonvals as J

DIGITS = r"^[0-9]+$"
# Epoch seconds of the years 1 to 9999; other instants are invalid.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799
# An ISO date, optionally followed by a time part; guards against Spark's
# special strings such as 'yesterday' or 'now' that a plain cast accepts.
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}.*)?$"


def iso_instant(text: Column) -> Column:
    """ISO-8601 text to a timestamp; null unless the text has an ISO shape."""
    s = F.trim(text)
    return F.when(s.rlike(ISO_SHAPE), F.try_to_timestamp(s))


def event_time(v: Column, key: str = "timestamp") -> Column:
    """Timestamp of the value at ``key`` of a variant, by its JSON type."""
    t = J.type_of(v, key)
    seconds = F.try_variant_get(v, J.path_of(key), "decimal(24,6)")
    text = J.string(v, key)
    millis = text.try_cast("bigint")
    from_seconds = F.when(seconds.between(FIRST_SECOND, LAST_SECOND),
                          F.timestamp_micros(F.try_multiply(seconds, F.lit(1000000)).try_cast("bigint")))
    from_millis = F.when(millis.between(1000 * FIRST_SECOND, 1000 * LAST_SECOND), F.timestamp_millis(millis))
    return (F.when(t.rlike(J.NUMERIC_TYPES), from_seconds)
            .when((t == "STRING") & text.rlike(DIGITS), from_millis)
            .when(t == "STRING", iso_instant(text)))
