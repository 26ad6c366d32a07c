"""Key and not-null rules on the stored tables, as a violation report that gates writes."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.text import trim_spaces

# (table, rule, columns). A rule is "pk" (no NULL key column, no repeated key value),
# "not_null:<column>", "trimmed_unique" (no repeated space-trimmed artist id) or
# "unique:<columns>" (no repeated value, NULLs aside). "rows" counts rows, as a statistic.
STORED_TABLE_RULES = [
    ("play_log", "pk", ["user_id", "played_at_utc"]),
    ("play_log", "not_null:played_date_utc", ["played_date_utc"]),
    ("play_log", "not_null:song_name", ["song_name"]),
    ("play_log", "not_null:artist_name", ["artist_name"]),
    ("genre_store", "pk", ["artist_id"]),
    ("genre_store", "not_null:artist_name", ["artist_name"]),
    ("genre_store", "trimmed_unique", ["artist_id"]),
    ("saved_genre_store", "pk", ["artist_id"]),
    ("saved_genre_store", "not_null:artist_name", ["artist_name"]),
    ("saved_genre_store", "trimmed_unique", ["artist_id"]),
    ("image_store", "pk", ["artist_id"]),
    ("image_store", "trimmed_unique", ["artist_id"]),
    ("preview_hits", "pk", ["track_id"]),
]

ARTIST_PREVIEW_RULES = [
    ("artist_previews", "pk", ["user_id", "artist_rank"]),
    ("artist_previews", "not_null:track_id", ["track_id"]),
    ("artist_previews", "unique:user_id,track_id", ["user_id", "track_id"]),
]


def _breaks_alone(rule: str, cols: list[str]) -> Column:
    """Whether a row breaks the rule by itself; for ``rows``, every row counts."""
    if rule == "pk" or rule.startswith("not_null:"):
        return functools.reduce(Column.__or__, [F.col(c).isNull() for c in cols])
    return F.lit(rule == "rows")


def _repeated(df: DataFrame, rule: str, cols: list[str]) -> DataFrame:
    """Number of rows whose key value occurs more than once."""
    present = cols if rule == "pk" else cols[:1]
    keys = [trim_spaces(c).alias(c) for c in cols] if rule == "trimmed_unique" else cols
    counts = df.dropna(subset=present).select(*keys).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return counts.where(F.col("__n") > 1).agg(F.lit(rule).alias("rule"), F.coalesce(F.sum("__n"), F.lit(0)).alias("n"))


def _violations(df: DataFrame, rules: list[tuple[str, list[str]]]) -> DataFrame:
    """All rules of one table: a single pass for rows on their own, and one for each key."""
    alone = df.agg(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.count_if(_breaks_alone(rule, cols)).alias("n")) for rule, cols in rules
    ]).alias("__found")).select(F.inline("__found"))
    keyed = [_repeated(df, rule, cols) for rule, cols in rules
             if rule in ("pk", "trimmed_unique") or rule.startswith("unique:")]
    return functools.reduce(DataFrame.unionByName, keyed, alone).groupBy("rule").agg(F.sum("n").alias("violations"))


def check_constraints(tables: Mapping[str, DataFrame], rules=STORED_TABLE_RULES) -> DataFrame:
    """One row per (table_name, rule) with its violation count, zero included."""
    parts = [
        _violations(tables[name], [(rule, cols) for t, rule, cols in rules if t == name])
        .select(F.lit(name).alias("table_name"), "rule", F.col("violations").cast("long").alias("violations"))
        for name in dict.fromkeys(t for t, _, _ in rules)
    ]
    return functools.reduce(DataFrame.unionByName, parts)


class ConstraintViolation(RuntimeError):
    pass


def gate(report, table: str | None = None) -> None:
    """Raise before a write when a key or not-null rule of the table is violated.

    ``report`` is a report DataFrame or its collected rows.
    """
    rows = report.collect() if isinstance(report, DataFrame) else list(report)
    found = [r for r in rows
             if r.violations > 0 and (r.rule == "pk" or r.rule.startswith("not_null:"))
             and (table is None or r.table_name == table)]
    if found:
        detail = ", ".join(f"{r.table_name} {r.rule}: {r.violations}" for r in found)
        raise ConstraintViolation(f"write refused, rules violated: {detail}")
