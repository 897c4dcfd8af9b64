"""Event times: strict ISO-8601 text to a UTC instant, and UTC formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full date and time, an optional fraction of up to six digits, then nothing
# (meaning UTC), Z, or an offset +HH:MM / -HH:MM.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"

DISPLAY_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def parse_instant(text: Column) -> Column:
    """UTC instant of ``text``, or null when it is not a full ISO-8601 date-time.

    A value missing its date is never completed: ``10:00:00`` gives null, and
    so do impossible dates such as February 30.  A zoneless value means UTC,
    so the result does not depend on the session time zone.
    """
    zoned = F.when(text.rlike(ZONE_SUFFIX_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), zoned.try_cast("timestamp"))


def display_time(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp, fraction dropped (session zone)."""
    return F.date_format(ts, DISPLAY_FORMAT)


def bucket_start(ts: Column, minutes: int = 5) -> Column:
    """Start of the tumbling bucket of ``minutes`` holding ``ts`` (aligned to the epoch)."""
    return F.window(ts, f"{minutes} minutes").start
