"""Time parsing and rendering.

Raw times are ISO-like text: ``YYYY-MM-DD``, ``T`` or a space, ``HH:MM:SS``, an
optional fraction of 1 to 9 digits, and an optional ``Z`` or ``+HH:MM`` /
``-HH:MM`` offset; no zone means UTC.  Local time is UTC plus a fixed
5 h 30 min (no daylight rules), rendered as ``YYYY-MM-DDTHH:MM:SS``.

Instants are handled as epoch seconds / microseconds.  The expressions
assume a UTC session time zone, which ``sensorlake.session.configure`` sets.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.numeric import strip_text

# The fixed local offset of the farm sites, in minutes east of UTC.
LOCAL_OFFSET_MINUTES = 330

_RAW_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(?:\.[0-9]{1,9})?(?:Z|[+-][0-9]{2}:[0-9]{2})?$"
)
_WALLCLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def _wall_seconds(date_part: Column, time_part: Column) -> Column:
    """Epoch seconds of a validated date and time read as UTC wall clock.

    ``try_to_timestamp`` with a strict pattern rejects impossible dates and
    times (Feb 30, hour 24, month 00) by returning null.
    """
    ts = F.try_to_timestamp(F.concat_ws(" ", date_part, time_part), F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.unix_seconds(ts)


def parse_timestamp_micros(col) -> Column:
    """Raw time text to epoch microseconds (UTC), or null when it does not parse.

    Once the whole text matches the accepted form, an offset can only be its
    last six characters, and what is left without it is a time that Spark's own
    cast reads (impossible dates and times give null, digits after the sixth of
    a fraction are dropped).  So one pattern is matched per text.
    """
    col = F.col(col) if isinstance(col, str) else col
    text = strip_text(col.cast("string"))
    sign = F.substring(text, -6, 1)
    zoned = sign.isin("+", "-")
    wall = F.when(zoned, F.substring(text, F.lit(1), F.length(text) - 6)).otherwise(F.rtrim(text, F.lit("Z")))
    offset_s = F.substring(text, -5, 2).cast("long") * 3600 + F.substring(text, -2, 2).cast("long") * 60
    east = F.when(~zoned, F.lit(0)).when(sign == "-", -offset_s).otherwise(offset_s)
    return F.when(text.rlike(_RAW_TIME), F.unix_micros(wall.try_cast("timestamp")) - east * 1_000_000)


def parse_timestamp(col) -> Column:
    """Raw time text to a UTC instant (``TimestampType``), null when unparseable."""
    return F.timestamp_micros(parse_timestamp_micros(col))


def local_seconds(col, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """Raw time text to local wall-clock epoch seconds, fraction dropped."""
    return micros_to_local_seconds(parse_timestamp_micros(col), offset_minutes)


def micros_to_local_seconds(micros: Column, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """UTC epoch microseconds to local wall-clock epoch seconds, fraction dropped."""
    # Whole-number arithmetic: a quotient of doubles would round far dates up.
    return F.unix_seconds(F.timestamp_micros(micros)) + F.lit(offset_minutes * 60)


def seconds_to_date(seconds: Column) -> Column:
    """Calendar date of wall-clock epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def format_seconds(seconds: Column) -> Column:
    """Wall-clock epoch seconds as ``YYYY-MM-DDTHH:MM:SS`` text."""
    return F.date_format(F.timestamp_seconds(seconds), _TEXT_FORMAT)


def local_text(col, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """Raw time text to local wall-clock text ``YYYY-MM-DDTHH:MM:SS``."""
    return format_seconds(local_seconds(col, offset_minutes))


def local_date(col, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """Local calendar date of a raw time (days turn at 18:30 UTC)."""
    return seconds_to_date(local_seconds(col, offset_minutes))


def parse_wallclock_seconds(col) -> Column:
    """Stored local text ``YYYY-MM-DDTHH:MM:SS`` to wall-clock epoch seconds.

    Any other form, and impossible dates or times, give null.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.when(
        col.rlike(_WALLCLOCK), _wall_seconds(F.substring(col, 1, 10), F.substring(col, 12, 8))
    )


def floor_hour_seconds(seconds: Column) -> Column:
    """Truncate epoch seconds to the hour."""
    return seconds - F.pmod(seconds, F.lit(3600))
