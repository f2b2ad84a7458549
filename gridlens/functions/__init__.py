"""Column expressions shared by the operators."""

from gridlens.functions.numbers import parse_number
from gridlens.functions.timecols import (
    add_seconds,
    floor_time,
    hour_bucket,
    local_date,
    local_time,
    resolution_hours,
    seconds_between,
    slot,
    wall_to_utc,
)

__all__ = [
    "add_seconds",
    "floor_time",
    "hour_bucket",
    "local_date",
    "local_time",
    "parse_number",
    "resolution_hours",
    "seconds_between",
    "slot",
    "wall_to_utc",
]
