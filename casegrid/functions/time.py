"""Day arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def local_date(ts: Column, utc_offset_hours: int = 8) -> Column:
    """The calendar date of an instant at a fixed UTC offset (DATE)."""
    micros = F.unix_micros(ts) + F.lit(utc_offset_hours * MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def local_day(ts: Column, utc_offset_hours: int = 8) -> Column:
    """The calendar day of an instant at a fixed UTC offset, as yyyy-MM-dd."""
    return F.date_format(local_date(ts, utc_offset_hours), "yyyy-MM-dd")


def parse_day(text: Column, pattern: str = "yyyy-MM-dd") -> Column:
    """A day string -> DATE, null unless it is a valid date in exactly that form."""
    parsed = F.try_to_date(text, pattern)
    return F.when(F.date_format(parsed, pattern) == text, parsed)
