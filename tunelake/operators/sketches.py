"""Approximate listening statistics for very many listeners.

Both are mergeable sketches that Spark builds per task: only sketches cross the shuffle, so a
listener or track holding a third of all plays costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.text import trim_spaces


def approx_unique_songs(plays: DataFrame, precision: int = 14) -> DataFrame:
    """Per listener, a HyperLogLog estimate of distinct space-trimmed track ids.

    A sketch has 2^``precision`` registers at most and starts small, so listeners with few
    plays cost little. At 14 the relative standard error is below 1%, and small counts are
    nearly exact. A listener whose plays all lack a track id gets 0.
    """
    return plays.groupBy("user_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(trim_spaces("track_id"), precision)).alias("approx_unique_tracks"))


def approx_top_tracks(plays: DataFrame, support: float = 1 / 1000) -> DataFrame:
    """Heavy hitters: tracks played more than ``support`` of all plays with a track id.

    A frequent-items sketch tracks enough ids to miss a count by less than a quarter of the
    support. Tracks estimated above three quarters of it are reported: all those above the
    support, and none below half of it.
    """
    tracked, most = int(12 / support), int(2 / support)
    ids = plays.select(trim_spaces("track_id").alias("track_id")).where(F.col("track_id").isNotNull())
    found = ids.agg(F.count("track_id").alias("plays"),
                    F.expr(f"approx_top_k(track_id, {most}, {tracked})").alias("top"))
    return (found.select("plays", F.inline("top")).where(F.col("count") > F.col("plays") * (0.75 * support))
            .select(F.col("item").alias("track_id"), F.col("count").alias("est_plays")))
