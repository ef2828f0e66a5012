"""Column expressions used across the library (all JVM-side built-ins)."""

from sensorlake.functions.numeric import coerce_numeric, percent_round
from sensorlake.functions.timeparse import (
    LOCAL_OFFSET_MINUTES,
    floor_hour_seconds,
    format_seconds,
    local_date,
    local_text,
    parse_timestamp,
    parse_wallclock_seconds,
)
from sensorlake.functions.names import output_name, is_listed_parquet

__all__ = [
    "coerce_numeric",
    "percent_round",
    "LOCAL_OFFSET_MINUTES",
    "floor_hour_seconds",
    "format_seconds",
    "local_date",
    "local_text",
    "parse_timestamp",
    "parse_wallclock_seconds",
    "output_name",
    "is_listed_parquet",
]
