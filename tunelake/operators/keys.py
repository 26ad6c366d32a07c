"""Keep-first-per-key, the one deduplication rule every layer uses.

``keep_first`` groups by the key and takes the minimum of a struct whose leading fields
are the order keys. It is an ordinary aggregate, so Spark combines partial minima on the
map side before the shuffle: a hot key (one track played by millions) never sends all its
rows to one task, unlike a ``row_number`` window partitioned by that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.time import descending


def desc_time(c: Column | str, nulls_last: bool = True) -> list[Column]:
    col = F.col(c) if isinstance(c, str) else c
    return ([col.isNull()] if nulls_last else []) + [descending(col)]


def desc_instant(c: Column | str, nulls_last: bool = True) -> list[Column]:
    """Latest first for a zoned instant (TIMESTAMP), independent of the session zone."""
    col = F.col(c) if isinstance(c, str) else c
    return ([col.isNull()] if nulls_last else []) + [-F.unix_micros(col)]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               carry: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the first under ``order`` (ascending, NULLs first).

    ``carry`` names the columns to keep besides the key (default: all others). ``order``
    must make the choice total within a key, otherwise the carried columns break the tie.
    """
    others = [c for c in df.columns if c not in keys] if carry is None else list(carry)
    fields = [o.alias(f"__o{i}") for i, o in enumerate(order)] + [F.col(f"`{c}`") for c in others]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("__first"))
    return picked.select(*keys, *[F.col("__first")[c].alias(c) for c in others])
