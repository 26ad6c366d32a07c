"""Small hand-built inputs in the landed and stored shapes. All values are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tunelake.schemas import (
    ARTIST_DOCS,
    GENRE_STORE,
    IMAGE_STORE,
    LIBRARY_PAGES,
    PLAY_LOG,
    PLAY_POLLS,
    PREVIEW_HITS,
)

UTC = dt.timezone.utc


def track(track_id, name, artist_id, album_id, ms, artist_name="Artist", images=2, popularity=50):
    artists = [] if artist_id is None and artist_name is None else [(artist_id, artist_name)]
    return (track_id, name, ms, popularity, (f"https://t/{track_id}",), artists,
            (album_id, f"Album {album_id}", [(f"https://img/{album_id}/{i}", 64, 64) for i in range(images)]))


def polls(spark: SparkSession, rows):
    """rows: (poll_id, user_id, polled_at datetime, [(played_at text, track tuple or None)])."""
    data = [(pid, uid, at.replace(tzinfo=UTC), None, items) for pid, uid, at, items in rows]
    return spark.createDataFrame(data, PLAY_POLLS)


def pages(spark: SparkSession, rows):
    """rows: (user_id, snapshot_at, offset, [(added_at text, track tuple)] or None)."""
    data = [(uid, at.replace(tzinfo=UTC), off, 50, 100, items) for uid, at, off, items in rows]
    return spark.createDataFrame(data, LIBRARY_PAGES)


def docs(spark: SparkSession, rows):
    """rows: (artist_id, name, genres, image urls, fetched_at)."""
    data = [(aid, name, genres, [(u, 64, 64) for u in urls], 10, None, at.replace(tzinfo=UTC))
            for aid, name, genres, urls, at in rows]
    return spark.createDataFrame(data, ARTIST_DOCS)


def empty_log(spark: SparkSession):
    return spark.createDataFrame([], PLAY_LOG)


def genre_store(spark: SparkSession, rows):
    return spark.createDataFrame(rows, GENRE_STORE)


def image_store(spark: SparkSession, rows):
    return spark.createDataFrame(rows, IMAGE_STORE)


def hits(spark: SparkSession, rows):
    return spark.createDataFrame(rows, PREVIEW_HITS)
