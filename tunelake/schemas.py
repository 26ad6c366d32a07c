"""Explicit schemas of the landed documents and the stored bronze tables."""

from __future__ import annotations

from pyspark.sql import types as T

IMAGE = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
])

ARTIST_REF = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

TRACK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("external_urls", T.StructType([T.StructField("web", T.StringType())])),
    T.StructField("artists", T.ArrayType(ARTIST_REF)),
    T.StructField("album", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("images", T.ArrayType(IMAGE)),
    ])),
])

PLAY_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("after_ms", T.LongType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("played_at", T.StringType()),
        T.StructField("track", TRACK),
    ]))),
])

LIBRARY_PAGES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("snapshot_at", T.TimestampType()),
    T.StructField("page_offset", T.IntegerType()),
    T.StructField("page_limit", T.IntegerType()),
    T.StructField("total", T.IntegerType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("added_at", T.StringType()),
        T.StructField("track", TRACK),
    ]))),
])

ARTIST_DOCS = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("images", T.ArrayType(IMAGE)),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("followers", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

PLAY_LOG = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("played_at_utc", T.TimestampNTZType()),
    T.StructField("played_date_utc", T.DateType()),
    T.StructField("song_name", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("song_duration_ms", T.IntegerType()),
    T.StructField("song_link", T.StringType()),
    T.StructField("album_art_link", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("album_id", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("last_updated_datetime_utc", T.TimestampNTZType()),
])

# Flattened poll items: the play log's columns behind the poll id and item position.
FLAT_PLAYS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("item_pos", T.IntegerType()),
    *PLAY_LOG.fields,
])

GENRE_STORE = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("artist_genre", T.StringType()),
    T.StructField("last_updated_datetime_utc", T.TimestampNTZType()),
])

IMAGE_STORE = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_image_link", T.StringType()),
    T.StructField("last_updated_datetime_utc", T.TimestampNTZType()),
])

PREVIEW_HITS = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("song_name", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("hit_rank", T.IntegerType()),
    T.StructField("preview_urls", T.ArrayType(T.StringType())),
])

POLL_CURSORS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("after_ms", T.LongType()),
    T.StructField("set_at", T.TimestampType()),
])

SAVED_LIBRARY = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("added_at", T.TimestampNTZType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("album_id", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("album_art_link", T.StringType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("last_updated_datetime_utc", T.TimestampNTZType()),
])

SONG_PREVIEWS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("audio_preview_url", T.StringType()),
])

ARTIST_PREVIEWS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("artist_rank", T.IntegerType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("audio_preview_url", T.StringType()),
])

# Landed and stored tables by name, with their schemas.
TABLES = {
    "play_polls": PLAY_POLLS,
    "library_pages": LIBRARY_PAGES,
    "artist_docs": ARTIST_DOCS,
    "play_log": PLAY_LOG,
    "genre_store": GENRE_STORE,
    "saved_genre_store": GENRE_STORE,
    "image_store": IMAGE_STORE,
    "preview_hits": PREVIEW_HITS,
    "poll_cursors": POLL_CURSORS,
}
