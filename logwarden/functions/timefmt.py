"""Time parsing and bucketing on zone-less (TIMESTAMP_NTZ) values.

Parsing never depends on the session time zone, and an impossible date
(30 Feb, 29 Feb of a common year) gives null instead of an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_wall_clock(text: Column, pattern: str) -> Column:
    """Zone-less timestamp from text in a datetime pattern; null when the text is not a valid time.

    The text is parsed as an instant at a fixed +0000 offset and turned back
    into wall-clock microseconds, so the session time zone (and its daylight
    saving gaps) never shifts the result. Month names match in any letter
    case; impossible dates such as 30 Feb give null.
    """
    instant = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))
    return from_epoch_micros(F.unix_micros(instant))


def parse_with_offset(text: Column, pattern: str) -> Column:
    """UTC wall-clock time from text ending in a '+hhmm' / '-hhmm' offset; null when invalid."""
    instant = F.try_to_timestamp(text, F.lit(pattern + " Z"))
    return from_epoch_micros(F.unix_micros(instant))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), ts)


def from_epoch_micros(micros: Column) -> Column:
    """Inverse of epoch_micros."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH_NTZ))


def bucket_start(ts: Column, minutes: int) -> Column:
    """Start of the tumbling bucket of `minutes` holding ts, aligned to 1970-01-01 00:00."""
    width = int(minutes) * 60 * 1_000_000
    m = epoch_micros(ts)
    return from_epoch_micros(F.floor(m / F.lit(width)) * F.lit(width))
