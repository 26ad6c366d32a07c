"""Column expressions shared by the jobs: text cleanup, time zones and measures."""

from tunelake.functions.measures import minutes_from_seconds, seconds_from_ms
from tunelake.functions.text import genre_or_unknown, strip_whitespace, trim_spaces
from tunelake.functions.time import (
    epoch_ms_to_utc,
    instant_to_utc,
    iso_instant_to_utc,
    local_time_text,
    utc_to_local,
)

__all__ = [
    "epoch_ms_to_utc",
    "genre_or_unknown",
    "instant_to_utc",
    "iso_instant_to_utc",
    "local_time_text",
    "minutes_from_seconds",
    "seconds_from_ms",
    "strip_whitespace",
    "trim_spaces",
    "utc_to_local",
]
