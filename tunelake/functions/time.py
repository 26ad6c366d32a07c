"""Time expressions.

Stored times are TIMESTAMP_NTZ holding UTC wall-clock time. Local columns are derived
from them for a named zone; the result never depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


# ISO-8601 instant at UTC as the web API writes it: date, 'T', time with an optional
# fraction, then 'Z' or '+00:00'.
ISO_UTC_INSTANT = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|\+00:00)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock literal. Built from text: a Python datetime literal would become a
    zoned timestamp, and comparing it with wall-clock columns would depend on the
    session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_ntz() -> Column:
    return ntz_literal(dt.datetime(1970, 1, 1))


def iso_instant_to_utc(text: Column | str) -> Column:
    """Parse ISO-8601 UTC text to its UTC wall-clock time; NULL when it is not one."""
    wall = F.regexp_extract(_col(text), ISO_UTC_INSTANT, 1)
    return F.when(wall != "", wall).try_cast("timestamp_ntz")


def instant_to_utc(ts: Column | str) -> Column:
    """A zoned instant (TIMESTAMP) as UTC wall-clock time (TIMESTAMP_NTZ)."""
    seconds = F.unix_micros(_col(ts)).cast("decimal(20,0)") / F.lit(1_000_000)
    return epoch_ntz() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))


def epoch_ms_to_utc(ms: Column | str) -> Column:
    """Epoch milliseconds as UTC wall-clock time (TIMESTAMP_NTZ)."""
    seconds = _col(ms).cast("decimal(20,0)") / F.lit(1000)
    return epoch_ntz() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))


_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "UTC+00:00", "Zulu", "Etc/Zulu",
              "Universal", "Etc/Universal", "UCT", "Etc/UCT"}


def _session_is_utc() -> bool:
    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone") in _UTC_NAMES


def utc_to_local(ts: Column | str, tz: str) -> Column:
    """UTC wall-clock time shown as wall-clock time in ``tz``.

    In a UTC session a wall-clock value and its instant have the same microseconds, so
    the conversion can use ``from_utc_timestamp``, which looks up one offset per row and
    runs several times faster than ``convert_timezone``. In any other session zone it uses
    ``convert_timezone``, which does not depend on the session at all.
    """
    if _session_is_utc():
        return F.from_utc_timestamp(_col(ts).cast("timestamp"), tz).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(ts))


def local_time_text(ts: Column | str) -> Column:
    """24-hour time of day as HH:mm:ss, fraction dropped.

    Built from the fields rather than ``date_format``, which reads a wall-clock value
    through the session time zone and would move a time inside that zone's
    daylight-saving gap.
    """
    c = _col(ts)
    return F.when(c.isNotNull(), F.format_string("%02d:%02d:%02d", F.hour(c), F.minute(c), F.second(c)))


def descending(ts: Column | str) -> Column:
    """An orderable key that sorts a wall-clock timestamp (TIMESTAMP_NTZ) from latest to
    earliest."""
    return epoch_ntz() - _col(ts).cast("timestamp_ntz")
