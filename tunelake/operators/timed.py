"""Listening reports over plays that carry the length of their track.

They give the rows of the reports of the same names in :mod:`tunelake.operators.reports` for a
star whose track dimension holds every played track, as a rebuilt one does. Plays are added up
before anything is joined to them, so what is shuffled is as narrow as the key of a report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.measures import minutes_from_seconds
from tunelake.operators.reports import MINUTES

LENGTH = "song_duration_sec"


def mixed_lengths(silver_plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """The tracks whose plays don't all have one length, with that of the dimension.

    Instead of plays, one row for each set of a track's attributes will do.
    """
    missing = F.count_if(F.col(LENGTH).isNull())
    mixed = (silver_plays.where(F.col("track_id").isNotNull()).groupBy("track_id")
             .agg(F.min(LENGTH).alias("least"), F.max(LENGTH).alias("most"), missing.alias("missing"), F.count("*").alias("n"))
             .where("least < most OR (missing > 0 AND missing < n)"))
    return tracks.join(mixed, "track_id", "left_semi").select("track_id", LENGTH)


def timed_plays(silver_plays: DataFrame, mixed: DataFrame) -> DataFrame:
    """Every play with the length that the dimension gives its track; NULL without a track.

    A play has that length itself unless its track is among the few of :func:`mixed_lengths`.
    """
    m = mixed.select(F.col("track_id").alias("__mixed"), F.col(LENGTH).alias("__length"))
    own = F.when(F.col("track_id").isNotNull(), F.col(LENGTH))
    return (silver_plays.join(m, F.col("track_id") == F.col("__mixed"), "left")
            .select("user_id", "played_date_local", "track_id", "artist_id",
                    F.when(F.col("__mixed").isNotNull(), F.col("__length")).otherwise(own).alias(LENGTH)))


def _minutes(seconds: str) -> Column:
    return minutes_from_seconds(F.sum(seconds)).alias(MINUTES)


def top_songs(plays: DataFrame, tracks: DataFrame, artists: DataFrame, albums: DataFrame) -> DataFrame:
    t, a, b = tracks.alias("t"), artists.alias("a"), albums.alias("b")
    known = (t.join(a, F.col("t.artist_id") == F.col("a.artist_id"), "left")
             .join(b, F.col("t.album_id") == F.col("b.album_id"), "left")
             .select("t.track_id", "t.song_name", "a.artist_name", "t.album_id", "b.album_art_link", "a.artist_image_link"))
    counts = plays.groupBy("user_id", "track_id").agg(F.count("*").alias("play_count"), _minutes(LENGTH))
    return counts.join(known, "track_id", "left").select(
        "user_id", "track_id", "song_name", "artist_name", "album_id", "album_art_link", "play_count", MINUTES,
        "artist_image_link")


def listening_by_day(plays: DataFrame) -> DataFrame:
    return plays.groupBy("user_id", "played_date_local").agg(F.count("*").alias("total_plays"), _minutes(LENGTH))


def listening_overall(plays: DataFrame) -> DataFrame:
    return plays.groupBy("user_id").agg(_minutes(LENGTH))


def artist_months(plays: DataFrame) -> DataFrame:
    """Plays, those with a track, and seconds by listener, artist and local month.

    Rows lie together by listener and artist, which the reports by artist can use as they are.
    """
    return (plays.where(F.col("artist_id").isNotNull())
            .select("user_id", "artist_id", F.trunc("played_date_local", "month").alias("month"),
                    F.col("track_id").isNotNull().alias("tracked"), LENGTH)
            .repartition("user_id", "artist_id").groupBy("user_id", "artist_id", "month")
            .agg(F.count("*").alias("plays"), F.count_if("tracked").alias("tracked"), F.sum(LENGTH).alias("seconds")))


def top_artists(months: DataFrame, artists: DataFrame) -> DataFrame:
    heard = months.where("tracked > 0").groupBy("user_id", "artist_id").agg(_minutes("seconds"))
    return heard.join(artists, "artist_id").select("user_id", "artist_id", "artist_name", MINUTES, "artist_image_link")


def monthly_genres(months: DataFrame, artists: DataFrame) -> DataFrame:
    return (months.join(artists, "artist_id").groupBy("user_id", "month", "artist_genre")
            .agg(F.sum("plays").alias("plays"), _minutes("seconds")))


def monthly_genre_artists(months: DataFrame, artists: DataFrame) -> DataFrame:
    return months.where("tracked > 0").join(artists, "artist_id").select(
        "user_id", "month", "artist_genre", "artist_id", "artist_name", F.col("tracked").alias("plays"),
        minutes_from_seconds(F.col("seconds")).alias(MINUTES))
