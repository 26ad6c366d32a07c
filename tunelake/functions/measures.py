"""Listening measures with exact decimal rounding.

Each track length is rounded once, to hundredths of a second; each group's summed seconds
are rounded once, to hundredths of a minute. Rounding is half up and stays in decimals, so
no total is ever built by adding rounded minutes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_from_ms(ms: Column | str) -> Column:
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.round(c.cast("decimal(12,0)") / F.lit(1000), 2).cast("decimal(12,2)")


def minutes_from_seconds(total_seconds: Column) -> Column:
    return F.round(total_seconds / F.lit(60), 2).cast("decimal(20,2)")
