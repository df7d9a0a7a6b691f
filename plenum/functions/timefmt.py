"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "Europe/Berlin"

# Fixed offsets of the zone-suffix rule: exactly 'CET' is winter time, any other
# suffix (CEST, UTC, lower case, none) is read as summer time.
CET_OFFSET = "+01:00"
OTHER_OFFSET = "+02:00"


def fixed_offset_instant(raw: Column) -> Column:
    """Instant named by a ``yyyy-MM-dd HH:mm:ss <suffix>`` string.

    Characters 1 to 19 are the wall clock, character 20 must be a space and the
    rest is the suffix: ``CET`` means UTC+01:00, anything else UTC+02:00,
    whatever the date. NULL when the string is shorter than 20 characters, the
    20th is not a space, or the wall clock is not a real date-time. The offset
    is written into the parsed text, so the session zone plays no part.
    """
    shaped = (F.length(raw) >= 20) & (F.substring(raw, 20, 1) == F.lit(" "))
    suffix = raw.substr(F.lit(21), F.length(raw))
    offset = F.when(suffix == F.lit("CET"), F.lit(CET_OFFSET)).otherwise(F.lit(OTHER_OFFSET))
    parsed = F.try_to_timestamp(F.concat(F.substring(raw, 1, 19), offset),
                                F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.when(shaped, parsed)


def local_wall_clock(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Local wall clock of an instant in ``tz`` as ``TIMESTAMP_NTZ``.

    The instant is first turned into its UTC wall clock from epoch
    microseconds, then converted with the zone's daylight-saving rules; neither
    step reads the session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz)


def local_day(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Local calendar day of an instant in ``tz`` as ``yyyy-MM-dd``."""
    return F.to_date(local_wall_clock(ts, tz)).cast("string")


def local_hour(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Local hour of day, 0 to 23, of an instant in ``tz``."""
    return F.hour(local_wall_clock(ts, tz)).cast("int")


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant as ``yyyy-MM-dd``."""
    return local_day(ts, "UTC")
