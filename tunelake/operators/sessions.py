"""Listening sessions: runs of plays with no gap longer than a threshold.

The usual formulation, ``lag`` over a window of each listener's plays, sorts all of a
listener's plays in one task, which for a listener with a third of all plays is one task
doing a third of the work. Here plays are bucketed by (listener, UTC hour). Windows run
only inside a bucket (a handful of plays) or over a listener's buckets (at most one row
per active hour), and a bucket's first play takes its predecessor from the previous
bucket's last play. Each play's session is named by its start instant: the latest
session start at or before it, found inside the bucket or carried from earlier buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake import DEFAULT_TZ
from tunelake.functions.measures import minutes_from_seconds
from tunelake.functions.text import trim_spaces
from tunelake.functions.time import utc_to_local

BUCKET = ["user_id", "__day", "__hour"]


def listening_sessions(play_log: DataFrame, tracks: DataFrame, gap_minutes: int = 30,
                       tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per listener session: local start and last-play time, plays and minutes.

    A play starts a new session when more than ``gap_minutes`` passed since the
    listener's previous play. Minutes are the summed lengths of the session's tracks
    (track dimension, left join), rounded once.
    """
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    plays = play_log.select("user_id", F.col("played_at_utc").alias("__t"),
                            trim_spaces("track_id").alias("track_id"),
                            F.to_date("played_at_utc").alias("__day"), F.hour("played_at_utc").alias("__hour"))
    in_bucket = Window.partitionBy(*BUCKET).orderBy("__t")
    over_buckets = Window.partitionBy("user_id").orderBy("__day", "__hour")
    buckets = (plays.groupBy(*BUCKET).agg(F.max("__t").alias("__last"))
               .withColumn("__before", F.lag("__last").over(over_buckets)))
    prev = F.coalesce(F.lag("__t").over(in_bucket), F.col("__before"))
    marked = (plays.join(buckets, BUCKET, "inner")
              .withColumn("__start", F.when(prev.isNull() | (F.col("__t") > prev + gap), F.col("__t"))))
    carried = (marked.groupBy(*BUCKET).agg(F.max("__start").alias("__bucket_start"))
               .withColumn("__carried", F.max("__bucket_start").over(
                   over_buckets.rowsBetween(Window.unboundedPreceding, -1))))
    running = F.max("__start").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sessioned = (marked.join(carried, BUCKET, "inner")
                 .withColumn("__session", F.coalesce(running, F.col("__carried"))))
    per_track = sessioned.groupBy("user_id", "__session", "track_id").agg(
        F.count(F.lit(1)).alias("__plays"), F.max("__t").alias("__end"))
    t = tracks.select(F.col("track_id").alias("__track"), "song_duration_sec")
    joined = per_track.join(t, per_track["track_id"] == t["__track"], "left")
    return joined.groupBy("user_id", "__session").agg(
        F.max("__end").alias("__end"),
        F.sum("__plays").alias("plays"),
        minutes_from_seconds(F.sum(F.col("__plays").cast("decimal(18,0)") * F.col("song_duration_sec")))
        .alias("total_minutes_listened"),
    ).select("user_id", utc_to_local("__session", tz).alias("session_start"),
             utc_to_local("__end", tz).alias("session_end"), "plays", "total_minutes_listened")
