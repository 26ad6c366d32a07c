"""Per-listener local-day totals kept current as new plays stream in.

Each micro-batch loads its polls into the play log (as the ingest stream does) and adds
the inserted plays to the totals table. Totals keep counts and unrounded summed seconds,
so a day's minutes are rounded once, from its exact total, whatever the batch split.
Plays and totals of a batch count together or not at all, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake import DEFAULT_TZ
from tunelake.functions.measures import minutes_from_seconds
from tunelake.functions.text import trim_spaces
from tunelake.functions.time import utc_to_local
from tunelake.operators import clean, star
from tunelake.plans.listening import ingest_plays
from tunelake.plans.store import TableStore
from tunelake.schemas import PLAY_POLLS
from tunelake.streaming.common import finished, landed_stream, run_available

JOB = "stream_daily_totals"

KEY = ["user_id", "played_date_local"]


def day_deltas(plays: DataFrame, tracks: DataFrame, tz: str) -> DataFrame:
    """Plays and summed matched seconds per listener and local day.

    Plays are counted per track before the join, so a hot track sends few rows to it.
    """
    t = tracks.select(F.col("track_id").alias("__t"), "song_duration_sec")
    keyed = plays.select("user_id", F.to_date(utc_to_local("played_at_utc", tz)).alias("played_date_local"),
                         trim_spaces("track_id").alias("__t"))
    counts = keyed.groupBy(*KEY, "__t").agg(F.count(F.lit(1)).alias("__plays"))
    return (counts.join(t, "__t", "left").groupBy(*KEY)
            .agg(F.sum("__plays").alias("total_plays"),
                 F.sum(F.col("__plays").cast("decimal(18,0)") * F.col("song_duration_sec")).alias("seconds")))


def _add(a: str, b: str):
    return F.when(F.col(a).isNull() & F.col(b).isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0)))


def merge_totals(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    t = totals.select(*KEY, F.col("total_plays").alias("p0"), F.col("seconds").alias("s0"))
    d = deltas.select(*KEY, F.col("total_plays").alias("p1"), F.col("seconds").alias("s1"))
    merged = t.join(d, KEY, "full_outer")
    return merged.select(*KEY, _add("p0", "p1").cast("long").alias("total_plays"),
                         _add("s0", "s1").cast("decimal(30,2)").alias("seconds"))


def daily_totals_view(totals: DataFrame) -> DataFrame:
    return totals.select(*KEY, "total_plays",
                         minutes_from_seconds(F.col("seconds")).alias("total_minutes_listened"))


def totals_batch(store: TableStore, polls: DataFrame, batch_id: int, tz: str) -> None:
    """Load a micro-batch and add its new plays to the totals of their days; other days stay as they are."""
    if finished(store, JOB, batch_id):
        return
    polls = polls.persist()
    try:
        with store.together(**{JOB: batch_id}):
            deltas = day_deltas(ingest_plays(store, polls).inserted, store.read("stream_dim_tracks"), tz)
            store.update("daily_totals", deltas, merge_totals)
        store.compact("play_log")
    finally:
        polls.unpersist()


def stream_daily_totals(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                        tz: str = DEFAULT_TZ, max_files_per_trigger: int | None = None,
                        fmt: str = "parquet") -> DataFrame:
    """Stream polls into the play log and the per-day totals; return the final totals.

    The track dimension is built once from the play log as stored before the stream and
    kept static, so each day's minutes use the same track lengths throughout.
    """
    if not store.exists("stream_dim_tracks"):
        store.replace("stream_dim_tracks", star.dim_tracks(clean.clean_plays(store.read("play_log"), tz)))
    if not store.exists("daily_totals"):
        empty = spark.createDataFrame([], "user_id bigint, played_date_local date, total_plays bigint, "
                                          "seconds decimal(30,2)")
        store.replace("daily_totals", empty)
    stream = landed_stream(spark, landing, PLAY_POLLS, fmt, max_files_per_trigger)
    run_available(stream, lambda df, batch_id: totals_batch(store, df, batch_id, tz), checkpoint)
    return daily_totals_view(store.read("daily_totals"))


def running_daily_totals(plays: DataFrame, tracks: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Stateful per-listener local-day totals over a stream of already deduplicated plays.

    A stream-static left join to the track dimension, then a streaming aggregation keyed
    by (listener, local day) with counts and unrounded summed seconds in its state; run
    it in ``update`` or ``complete`` mode. No watermark: state is one row per
    listener-day, and a late play still updates its own day. Use it where plays arrive
    already deduplicated (for example, the rows the ingest stream appends).
    """
    t = tracks.select(F.col("track_id").alias("__t"), "song_duration_sec")
    keyed = plays.select("user_id", F.to_date(utc_to_local("played_at_utc", tz)).alias("played_date_local"),
                         trim_spaces("track_id").alias("__t"))
    totals = (keyed.join(t, "__t", "left").groupBy(*KEY)
              .agg(F.count(F.lit(1)).alias("total_plays"), F.sum("song_duration_sec").alias("seconds")))
    return daily_totals_view(totals)
