"""Time expressions: text parsing, epoch conversion, months and tumbling windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"
# Text form of lead creation times.
CREATED_AT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
_CREATED_AT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"

# ISO-8601 date, optional time (minutes, seconds, fraction) and optional zone.
_ISO = (r"^\s*([0-9]{4})-([0-9]{2})-([0-9]{2})"
        r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-5][0-9])(\.[0-9]+)?)?)?"
        r"(Z|[+-][0-9]{2}:[0-9]{2})?\s*$")

# Smallest and largest instants a Spark timestamp holds (years 1 to 9999), in µs.
_MIN_MICROS = -62135596800 * 1_000_000
_MAX_MICROS = 253402300799 * 1_000_000 + 999_999


def parse_timestamp(c: Column, default: str | None = EPOCH) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss.SSS`` text as UTC; other text gives ``default``."""
    parsed = F.when(c.rlike(_CREATED_AT_SHAPE), F.try_to_timestamp(c, F.lit(CREATED_AT_FORMAT)))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(default).cast("timestamp"))


def epoch_millis(c: Column) -> Column:
    """Timestamp to epoch milliseconds."""
    return F.unix_millis(c)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (fraction allowed) to a timestamp; null when out of range."""
    micros = F.floor(seconds * F.lit(1_000_000.0))
    return F.when(micros.between(_MIN_MICROS, _MAX_MICROS), F.timestamp_micros(micros.cast("bigint")))


def iso_to_timestamp(text: Column) -> Column:
    """ISO-8601 text to a UTC instant.

    Accepts ``yyyy-MM-dd``, optionally followed by ``T`` or a space and
    ``HH:mm``, ``HH:mm:ss`` or ``HH:mm:ss.fff``, then optionally ``Z`` or an
    offset ``±HH:MM``.  No zone means UTC.  Surrounding white space is ignored.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, _ISO, i)

    hour = F.when(part(4) != "", part(4)).otherwise(F.lit("0"))
    minute = F.when(part(5) != "", part(5)).otherwise(F.lit("0"))
    second = F.concat(F.when(part(6) != "", part(6)).otherwise(F.lit("0")),
                      F.substring(part(7), 1, 7))
    zone = F.when(part(8) == "", F.lit("UTC")).otherwise(part(8))
    made = F.try_make_timestamp(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        hour.cast("int"), minute.cast("int"), second.try_cast("decimal(16,6)"), zone)
    return F.when(text.rlike(_ISO), made)


def utc_month(c: Column) -> Column:
    """``yyyy-MM`` of a timestamp in UTC."""
    return F.date_format(c, "yyyy-MM")


def window_bounds(ts: Column, size: str = "4 hours") -> tuple[Column, Column]:
    """Start and end of the tumbling window holding ``ts``, aligned to the epoch."""
    w = F.window(ts, size)
    return w["start"], w["end"]
