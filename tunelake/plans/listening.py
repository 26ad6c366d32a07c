"""Scheduled listening refresh: bronze loads, silver and gold rebuilds, previews, reports.

Every step reads the state the previous step wrote (reading a written table back also
cuts the lineage). New plays and artists count as soon as they are stored; silver, gold,
previews and reports change together at the end. Replaying the same polls changes no stored
table and no report row.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake import DEFAULT_TZ
from tunelake.operators import clean, enrich, loads, reports, star, timed
from tunelake.operators.constraints import ARTIST_PREVIEW_RULES, check_constraints
from tunelake.operators.validate import validate_items
from tunelake.plans.store import TableStore
from tunelake.functions.time import ntz_literal
from tunelake.sources.polls import loadable, poll_items

GOLD = ["fact_plays", "dim_tracks", "dim_artists", "dim_albums"]


class Batch(NamedTuple):
    """What a batch of flattened poll items holds, found in one pass."""

    items: int
    loadable: int
    earliest: dt.datetime | None
    latest: dt.datetime | None
    days: list[dt.date]


def measure(items: DataFrame) -> Batch:
    found = loadable(items).agg(
        F.count(F.lit(1)), F.min("played_at_utc"), F.max("played_at_utc"), F.collect_set("played_date_utc")).first()
    return Batch(items.count(), *found)


def plays_near(store: TableStore, batch: Batch) -> DataFrame:
    """Stored plays of the days and the time range of a batch's loadable items.

    Only these can collide with the batch, so no other day of the log is opened.
    """
    log = store.read("play_log", [str(day) for day in batch.days])
    if not batch.loadable:
        return log.limit(0)
    return log.where(F.col("played_at_utc").between(ntz_literal(batch.earliest), ntz_literal(batch.latest)))


def _append_new_keys(store: TableStore, table: str, rows: DataFrame, key: list[str]) -> None:
    """Append the rows whose key the table does not hold yet; write nothing otherwise."""
    if store.exists(table):
        stored = store.read(table).select(*(F.col(k).alias(f"__{k}") for k in key))
        same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in key]
        rows = rows.join(stored, same, "left_anti")
    rows = rows.persist()
    try:
        if not rows.isEmpty():
            store.append(table, rows)
    finally:
        rows.unpersist()


class Ingest(NamedTuple):
    batch: Batch
    plays: int  # inserted
    inserted: DataFrame


def ingest_plays(store: TableStore, polls: DataFrame) -> Ingest:
    """Append the new plays of ``polls`` to the stored play log and quarantine bad items, together.

    The polls are flattened once and kept for the steps below. New rows are checked against the
    log's rules as they are written. A replayed batch finds all its plays and quarantined items
    already stored and writes nothing. Returns the inserted rows as written.
    """
    items = poll_items(polls).persist()
    try:
        batch = measure(items)
        near = plays_near(store, batch)
        new = loads.new_items(near, items).persist()
        try:
            count = new.count()
            with store.together():
                # Items that lose to another of this batch are conflicts now, as they would be in a replay.
                quarantine = validate_items(polls, items, near.unionByName(new))
                _append_new_keys(store, "play_quarantine", quarantine, ["poll_id", "item_pos", "reason"])
                return Ingest(batch, count, store.append("play_log", new) if count else near.limit(0))
        finally:
            new.unpersist()
    finally:
        items.unpersist()


def refresh_artists(store: TableStore, docs: DataFrame) -> None:
    """Upsert catalog genres and images of the artists of the stored play log."""
    log = store.read("play_log")
    with store.together():
        store.update("genre_store", loads.catalog_genre_batch(log, docs), loads.upsert_genres)
        store.update("image_store", loads.catalog_image_batch(log, docs), loads.upsert_images)


def rebuild_listening(store: TableStore, tz: str = DEFAULT_TZ) -> None:
    """Overwrite the silver tables and the listening star from bronze.

    The tracks' few sets of attributes also tell which tracks have plays of several lengths.
    """
    store.replace("silver_plays", clean.clean_plays(store.read("play_log"), tz))
    store.replace("silver_genres", clean.clean_genres(store.read("genre_store"), tz))
    store.replace("silver_images", clean.clean_images(store.read("image_store"), tz))
    silver = store.read("silver_plays")
    store.replace("fact_plays", star.fact_plays(silver))
    found = star.candidates(silver, "track_id", star.TRACK_ATTRIBUTES).persist()
    try:
        store.replace("dim_tracks", star.survivors(found, "track_id", star.TRACK_ATTRIBUTES))
        store.replace("mixed_track_lengths", timed.mixed_lengths(found, store.read("dim_tracks")))
    finally:
        found.unpersist()
    store.replace("dim_albums", star.dim_albums(silver))
    store.replace("dim_artists", star.dim_artists(store.read("silver_genres"), store.read("silver_images")))


def refresh_previews(store: TableStore, hits: DataFrame, n: int = 3) -> None:
    """Reload both preview tables from the current top songs and artists.

    The tables are emptied first, so after the refresh they hold exactly the new batch.
    A listener's artist previews that use one track twice are reported beside them. The first
    artists are stored before songs are looked up for them: Spark then knows how few they are, and
    need not shuffle every song.
    """
    songs = store.read("top_songs")
    store.replace("leading_artists", reports.rank_artists(store.read("top_artists"), n).select(
        "user_id", "artist_id", "artist_name", reports.MINUTES))
    top = store.read("leading_artists")
    song_batch = enrich.enrich_top_songs(songs, hits)
    artist_batch = enrich.enrich_top_artists(enrich.top_song_per_artist(top, songs, n), hits)
    empty_songs = song_batch.limit(0)
    empty_artists = artist_batch.select("user_id", "artist_rank", "track_id", "audio_preview_url").limit(0)
    store.replace("song_previews", loads.upsert_song_previews(empty_songs, song_batch))
    store.replace("artist_previews", loads.replace_artist_previews(empty_artists, artist_batch))
    store.replace("artist_preview_checks",
                  check_constraints({"artist_previews": store.read("artist_previews")}, ARTIST_PREVIEW_RULES))


REPORTS = ["top_songs", "top_artists", "listening_by_day", "listening_overall", "monthly_genres",
           "monthly_genre_artists", "top_songs_with_previews", "top_artists_with_previews"]
PUBLISHED = ["play_log", "genre_store", "image_store", "silver_plays", "silver_genres",
             "silver_images", *GOLD, "song_previews", "artist_previews", *REPORTS]


def refresh_reports(store: TableStore, hits: DataFrame, n: int = 3) -> None:
    """Write all reports and both preview tables from the rebuilt star.

    Plays get the length of their track once, for all reports, and are added up by artist once
    for the three reports that need it.
    """
    silver = store.read("silver_plays")
    tracks, artists, albums = (store.read(t) for t in ("dim_tracks", "dim_artists", "dim_albums"))
    plays = timed.timed_plays(silver, store.read("mixed_track_lengths"))
    store.replace("top_songs", timed.top_songs(plays, tracks, artists, albums))
    store.replace("listening_by_day", timed.listening_by_day(plays))
    store.replace("listening_overall", timed.listening_overall(plays))
    months = timed.artist_months(plays).persist()
    try:
        store.replace("top_artists", timed.top_artists(months, artists))
        store.replace("monthly_genres", timed.monthly_genres(months, artists))
        store.replace("monthly_genre_artists", timed.monthly_genre_artists(months, artists))
    finally:
        months.unpersist()
    refresh_previews(store, hits, n)
    store.replace("top_songs_with_previews",
                  reports.top_songs_with_previews(store.read("top_songs"), store.read("song_previews")))
    store.replace("top_artists_with_previews",
                  reports.top_artists_with_previews(store.read("top_artists"), store.read("artist_previews")))


def listening_refresh(store: TableStore, polls: DataFrame, docs: DataFrame, hits: DataFrame,
                      tz: str = DEFAULT_TZ, n: int = 3, database: str | None = None) -> DataFrame:
    """Run the whole refresh and return the top-artists-with-previews report.

    Tables and reports are published as views by name, in ``database`` if other sessions
    are to read them.
    """
    ingest_plays(store, polls)
    refresh_artists(store, docs)
    with store.together():
        rebuild_listening(store, tz)
        refresh_reports(store, hits, n)
    store.publish(PUBLISHED, database=database)
    return store.read("top_artists_with_previews")
