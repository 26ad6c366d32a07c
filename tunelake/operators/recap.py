"""Listener recaps: the small answers a recap screen shows, for all listeners at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.operators.keys import keep_first
from tunelake.operators.reports import MINUTES
from tunelake.sources.cursor import check_limit


def recap_unique_songs(songs: DataFrame) -> DataFrame:
    """Rows of each listener's top songs, counting the group of plays without a track."""
    return songs.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_unique_songs"))


def recap_top_songs(songs_with_previews: DataFrame, limit: int = 5) -> DataFrame:
    """The first ``limit`` top songs with a preview row, by plays then track id."""
    check_limit(limit)
    order = Window.partitionBy("user_id").orderBy(F.desc("play_count"), F.asc("track_id"))
    return (songs_with_previews.withColumn("__n", F.row_number().over(order))
            .where(F.col("__n") <= limit)
            .select("user_id", "track_id", "song_name", "artist_name", "play_count",
                    "audio_preview_url", "album_art_link"))


def recap_top_artists(artists_with_previews: DataFrame, limit: int = 5) -> DataFrame:
    """The first ``limit`` of the five ranked top artists."""
    check_limit(limit)
    return (artists_with_previews.where(F.col("artist_rank") <= limit)
            .select("user_id", "artist_rank", "artist_name", MINUTES, "artist_image_link",
                    "audio_preview_url"))


def recap_daily_series(by_day: DataFrame) -> DataFrame:
    """The daily series with the date as text and minutes as a double."""
    return by_day.select(
        "user_id",
        F.date_format("played_date_local", "yyyy-MM-dd").alias("played_date"),
        "total_plays",
        F.col(MINUTES).cast("double").alias(MINUTES),
    )


def recap_daily_series_ordered(df: DataFrame) -> DataFrame:
    return df.orderBy("user_id", F.desc_nulls_last(MINUTES), "played_date")


def recap_peak_day(by_day: DataFrame) -> DataFrame:
    """The local day with the most minutes; earliest on a tie; NULL minutes never win."""
    days = by_day.where(F.col(MINUTES).isNotNull())
    best = keep_first(days.select("user_id", "played_date_local", MINUTES), ["user_id"],
                      [-F.col(MINUTES), F.col("played_date_local")])
    return best.select(
        "user_id",
        F.date_format("played_date_local", "yyyy-MM-dd").alias("day"),
        F.col(MINUTES).cast("double").alias(MINUTES),
    )


def recap_total_minutes(overall: DataFrame) -> DataFrame:
    """Ceiling of the already rounded total, as a whole number; NULL stays NULL."""
    return overall.select("user_id", F.ceil(MINUTES).cast("long").alias(MINUTES))


def recap_all_listeners(listeners: DataFrame, songs: DataFrame, overall: DataFrame,
                        by_day: DataFrame, top_artists: DataFrame) -> DataFrame:
    """One recap row per listener: unique songs, minutes, peak day, top artist and song."""
    unique = recap_unique_songs(songs)
    total = recap_total_minutes(overall).select("user_id", F.col(MINUTES).alias("total_minutes"))
    peak = recap_peak_day(by_day).select("user_id", F.col("day").alias("peak_day"),
                                         F.col(MINUTES).alias("peak_day_minutes"))
    artist = keep_first(top_artists.select("user_id", "artist_id", "artist_name", MINUTES), ["user_id"],
                        [F.col(MINUTES).isNull(), -F.col(MINUTES), F.col("artist_id")]).select(
        "user_id", F.col("artist_id").alias("top_artist_id"), F.col("artist_name").alias("top_artist_name"))
    song = keep_first(songs.where(F.col("track_id").isNotNull())
                      .select("user_id", "track_id", "song_name", "play_count"), ["user_id"],
                      [-F.col("play_count"), F.col("track_id")]).select(
        "user_id", F.col("track_id").alias("top_track_id"), F.col("song_name").alias("top_song_name"))
    out = listeners.select("user_id").distinct()
    for part in (unique, total, peak, artist, song):
        out = out.join(part, "user_id", "left")
    return out.select("user_id", "total_unique_songs", "total_minutes", "peak_day", "peak_day_minutes",
                      "top_artist_id", "top_artist_name", "top_track_id", "top_song_name")
