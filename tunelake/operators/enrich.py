"""Preview enrichment: matching played songs to the preview search catalog.

A search is an equi-join on normalized (song, artist) names: both sides are stripped of
white space of every kind at both ends and lower-cased, with no other folding. The first
hit is the catalog row with the smallest ``hit_rank``, ties to the smaller track id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.text import empty_to_null, strip_whitespace
from tunelake.operators.keys import keep_first
from tunelake.operators.reports import rank_artists


def search_key(c: Column | str) -> Column:
    # lower() turns a capital sigma at a word's end into another letter than elsewhere.
    return F.lower(F.translate(strip_whitespace(c), "\u03a3", "\u03c3"))


def first_hits(hits: DataFrame) -> DataFrame:
    """The first catalog hit of every normalized (song, artist) key, with its first link.

    The link is NULL when the list is empty or its first element is empty.
    """
    keyed = hits.select(
        search_key("song_name").alias("__song"),
        search_key("artist_name").alias("__artist"),
        F.col("track_id").alias("hit_track_id"),
        F.col("song_name").alias("hit_song_name"),
        "hit_rank",
        empty_to_null(F.get("preview_urls", 0)).alias("preview_url"),
    ).where(F.col("__song").isNotNull() & F.col("__artist").isNotNull())
    return keep_first(keyed, ["__song", "__artist"], [F.col("hit_rank"), F.col("hit_track_id")])


def _search(rows: DataFrame, song: Column, artist: Column, hits: DataFrame) -> DataFrame:
    """Left-join each row to the first hit of its (song, artist) search."""
    return (rows.withColumn("__song", search_key(song)).withColumn("__artist", search_key(artist))
            .join(first_hits(hits), ["__song", "__artist"], "left")
            .drop("__song", "__artist"))


def match_previews(plays: DataFrame, hits: DataFrame) -> DataFrame:
    """For each distinct played (song, artist) pair, the first hit and its first link.

    On a miss the track id and link are NULL and the song name echoes the query.
    """
    queries = (plays.select(strip_whitespace("song_name").alias("query_song"),
                            strip_whitespace("artist_name").alias("query_artist"))
               .where(F.col("query_song").isNotNull() & F.col("query_artist").isNotNull())
               .distinct())
    found = _search(queries, F.col("query_song"), F.col("query_artist"), hits)
    hit = F.col("hit_track_id").isNotNull()
    return found.select(
        "query_song", "query_artist",
        F.col("hit_track_id").alias("track_id"),
        F.when(hit, F.col("hit_song_name")).otherwise(F.col("query_song")).alias("song_name"),
        F.col("preview_url"),
    )


def _same_track_link(track_id: str) -> Column:
    """The hit's link only when the search returned this very track."""
    return F.when(F.col("hit_track_id") == F.col(track_id), F.col("preview_url"))


def top_five_songs(songs: DataFrame) -> DataFrame:
    """Each listener's five most played tracks, ties to the smaller track id."""
    order = Window.partitionBy("user_id").orderBy(F.desc("play_count"), F.asc("track_id"))
    return (songs.where(F.col("track_id").isNotNull())
            .withColumn("__n", F.row_number().over(order))
            .where(F.col("__n") <= 5).drop("__n"))


def enrich_top_songs(songs: DataFrame, hits: DataFrame) -> DataFrame:
    """Preview links of each listener's five most played tracks.

    The link is attached only when the search on the track's name and artist returns that
    same track id; a hit on another release or a miss gives NULL.
    """
    top = top_five_songs(songs).select("user_id", "track_id", "song_name", "artist_name")
    found = _search(top, F.col("song_name"), F.col("artist_name"), hits)
    return found.select("user_id", "track_id", _same_track_link("track_id").alias("audio_preview_url"))


def top_song_per_artist(top_artists: DataFrame, songs: DataFrame, n: int = 5) -> DataFrame:
    """The most played song of each of a listener's top ``n`` artists, by artist name.

    Artists are ranked by minutes (NULL last, ties to the smaller id). Songs are matched on
    the exact artist name, so namesake artists get the same song. A rank with no song
    gives no row and later ranks keep their numbers.
    """
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be a positive integer, got {n!r}")
    ranked = rank_artists(top_artists, n).select("user_id", "artist_rank", "artist_name")
    candidates = songs.where(F.col("track_id").isNotNull()).select(
        "user_id", "artist_name", "track_id", "song_name", "play_count")
    joined = ranked.join(candidates, ["user_id", "artist_name"], "inner")
    best = keep_first(joined, ["user_id", "artist_rank"], [-F.col("play_count"), F.col("track_id")])
    return best.select("user_id", "artist_rank", "track_id", "song_name", "artist_name")


def enrich_top_artists(per_artist: DataFrame, hits: DataFrame) -> DataFrame:
    """Top-song-per-artist rows with the song's preview link when the search returns it."""
    found = _search(per_artist, F.col("song_name"), F.col("artist_name"), hits)
    return found.select("user_id", "artist_rank", "track_id", "song_name", "artist_name",
                        _same_track_link("track_id").alias("audio_preview_url"))
