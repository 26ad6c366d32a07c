"""Silver cleansing: local time columns, space-trimmed text, seconds, sentinel genres.

Every silver table is rebuilt in full from bronze on each run. ``dwh_create_date`` is the
bronze update stamp shown in local time, not the build time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake import DEFAULT_TZ
from tunelake.functions.measures import seconds_from_ms
from tunelake.functions.text import genre_or_unknown, trim_spaces
from tunelake.functions.time import local_time_text, utc_to_local
from tunelake.operators.keys import desc_time, keep_first


def clean_plays(play_log: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One silver row per stored play, in local time with trimmed ids and names."""
    local = utc_to_local("played_at_utc", tz)
    return (play_log
            .select("*", local.alias("played_at_local"))
            .select(
                "user_id",
                "played_at_local",
                F.to_date("played_at_local").alias("played_date_local"),
                local_time_text("played_at_local").alias("played_time_local"),
                trim_spaces("track_id").alias("track_id"),
                trim_spaces("song_name").alias("song_name"),
                seconds_from_ms("song_duration_ms").alias("song_duration_sec"),
                "song_link",
                trim_spaces("artist_id").alias("artist_id"),
                trim_spaces("artist_name").alias("artist_name"),
                trim_spaces("album_id").alias("album_id"),
                trim_spaces("album_name").alias("album_name"),
                "album_art_link",
                utc_to_local("last_updated_datetime_utc", tz).alias("dwh_create_date"),
            ))


def clean_saved(saved: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One silver row per listener and local save instant.

    When a listener saved several tracks in one second, only the smallest track id (binary
    order) stays.
    """
    local = (saved.select("*", utc_to_local("added_at", tz).alias("added_at_local")))
    one = keep_first(local, ["user_id", "added_at_local"], [F.col("track_id")])
    return one.select(
        "user_id",
        "added_at_local",
        F.to_date("added_at_local").alias("added_date_local"),
        local_time_text("added_at_local").alias("added_time_local"),
        trim_spaces("track_id").alias("track_id"),
        trim_spaces("track_name").alias("song_name"),
        seconds_from_ms("duration_ms").alias("song_duration_sec"),
        trim_spaces("artist_id").alias("artist_id"),
        trim_spaces("artist_name").alias("artist_name"),
        F.col("popularity").cast("decimal(10,0)").alias("popularity"),
        trim_spaces("album_id").alias("album_id"),
        trim_spaces("album_name").alias("album_name"),
        "album_art_link",
        utc_to_local("last_updated_datetime_utc", tz).alias("dwh_create_date"),
    )


def _one_per_trimmed_id(store: DataFrame) -> DataFrame:
    """Latest stamp wins among raw ids that trim to one id, ties to the smaller raw id."""
    keyed = store.select("*", trim_spaces("artist_id").alias("__id"))
    return keep_first(keyed, ["__id"], desc_time("last_updated_datetime_utc") + [F.col("artist_id")])


def clean_genres(store: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One silver genre row per trimmed artist id; NULL, empty and NaN become Unknown.

    Serves both the listening and the saved-library genre tables.
    """
    return _one_per_trimmed_id(store).select(
        F.col("__id").alias("artist_id"),
        trim_spaces("artist_name").alias("artist_name"),
        genre_or_unknown("artist_genre").alias("artist_genre"),
        utc_to_local("last_updated_datetime_utc", tz).alias("dwh_create_date"),
    )


def clean_images(store: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One silver image row per trimmed artist id, link trimmed, no sentinel cleanup."""
    return _one_per_trimmed_id(store).select(
        F.col("__id").alias("artist_id"),
        trim_spaces("artist_image_link").alias("artist_image_link"),
        utc_to_local("last_updated_datetime_utc", tz).alias("dwh_create_date"),
    )
