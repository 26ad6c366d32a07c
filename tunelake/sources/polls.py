"""Flattening landed "recently played" polls into bronze-shaped plays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.time import instant_to_utc, iso_instant_to_utc

PLAY_COLUMNS = [
    "user_id", "played_at_utc", "played_date_utc", "song_name", "artist_name",
    "song_duration_ms", "song_link", "album_art_link", "album_name", "album_id",
    "artist_id", "track_id", "last_updated_datetime_utc",
]

FLAT_PLAY_COLUMNS = ["poll_id", "item_pos"] + PLAY_COLUMNS


def poll_items(polls: DataFrame) -> DataFrame:
    """One row per item of each distinct poll, with the flat play columns and the raw
    fields that loading and validation need.

    Redelivered polls are identical rows, so identical item rows are collapsed after the
    explode. Items are shuffled by listener and instant for that, so loads and checks by this
    key can use the rows where they lie. An empty or NULL items list gives no rows.
    """
    exploded = polls.select(
        "poll_id", "user_id", "polled_at",
        F.posexplode("items").alias("item_pos", "item"),
    )
    track = F.col("item.track")
    first_artist = F.get(track["artists"], 0)
    flat = exploded.select(
        "poll_id",
        F.col("item_pos").cast("int").alias("item_pos"),
        "user_id",
        F.col("item.played_at").alias("played_at_text"),
        iso_instant_to_utc(F.col("item.played_at")).alias("played_at_utc"),
        track.isNull().alias("track_missing"),
        track["name"].alias("song_name"),
        first_artist["name"].alias("artist_name"),
        track["duration_ms"].alias("song_duration_ms"),
        track["external_urls"]["web"].alias("song_link"),
        F.get(track["album"]["images"], 1)["url"].alias("album_art_link"),
        track["album"]["name"].alias("album_name"),
        track["album"]["id"].alias("album_id"),
        first_artist["id"].alias("artist_id"),
        track["id"].alias("track_id"),
        F.col("polled_at"),
        instant_to_utc(F.col("polled_at")).alias("last_updated_datetime_utc"),
    ).withColumn("played_date_utc", F.to_date("played_at_utc"))
    return flat.repartition("user_id", "played_at_utc").distinct()


def flatten_plays(polls: DataFrame) -> DataFrame:
    """One bronze-shaped row per play item of each distinct poll.

    Takes the first artist and the second album image; a missing artist, image or track
    gives NULL columns. Text is copied untrimmed.
    """
    return poll_items(polls).select(*FLAT_PLAY_COLUMNS)


def loadable(items: DataFrame) -> DataFrame:
    """Items whose instant parses and whose track has a name and a named first artist."""
    return items.where(
        F.col("played_at_utc").isNotNull()
        & ~F.col("track_missing")
        & F.col("song_name").isNotNull()
        & F.col("artist_name").isNotNull()
    )
