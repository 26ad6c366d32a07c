"""Keyed loads into the bronze tables, each a pure function of (stored state, batch).

Writing the result is a separate step (see ``tunelake.plans.store``), so every load can be
replayed: loading the same batch again produces the same state.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.operators.keys import keep_first
from tunelake.sources.catalog import genre_rows, image_rows, lookup_latest, played_artist_ids
from tunelake.sources.library import landed_items, latest_items
from tunelake.sources.polls import PLAY_COLUMNS, loadable, poll_items

PLAY_KEY = ["user_id", "played_at_utc"]


class PlayLoad(NamedTuple):
    state: DataFrame
    inserted: DataFrame
    quarantined: DataFrame


def new_items(play_log: DataFrame, items: DataFrame) -> DataFrame:
    """Loadable flattened poll items whose (listener, instant) is not stored, one per key.

    A stored row always wins, even when the poll shows another track. Among batch items
    that share a new key, the earliest poll wins, then the smaller poll id, then the
    earlier item position.
    """
    fresh = loadable(items).join(play_log.select(*PLAY_KEY), PLAY_KEY, "left_anti")
    first = keep_first(fresh, PLAY_KEY, [F.col("polled_at"), F.col("poll_id"), F.col("item_pos")],
                       carry=[c for c in PLAY_COLUMNS if c not in PLAY_KEY])
    return first.select(*PLAY_COLUMNS)


def new_plays(play_log: DataFrame, polls: DataFrame) -> DataFrame:
    """Plays of ``polls`` whose (listener, instant) is new to ``play_log``."""
    return new_items(play_log, poll_items(polls))


def quarantined_items(polls: DataFrame) -> DataFrame:
    """Poll items that cannot be loaded, with the fields needed to inspect them."""
    items = poll_items(polls)
    bad = items.join(loadable(items).select("poll_id", "item_pos"), ["poll_id", "item_pos"], "left_anti")
    return bad.select("poll_id", "item_pos", "user_id", "played_at_text", "track_id",
                      "song_name", "artist_name")


def load_plays(play_log: DataFrame, polls: DataFrame) -> PlayLoad:
    """Insert plays whose (listener, instant) is new; the rest of the log is unchanged."""
    inserted = new_plays(play_log, polls)
    return PlayLoad(play_log.select(*PLAY_COLUMNS).unionByName(inserted), inserted,
                    quarantined_items(polls))


SAVED_COLUMNS = [
    "user_id", "added_at", "track_id", "track_name", "artist_id", "artist_name", "album_id",
    "album_name", "album_art_link", "duration_ms", "popularity", "last_updated_datetime_utc",
]


class SavedLoad(NamedTuple):
    state: DataFrame
    quarantined: DataFrame


def load_saved(pages: DataFrame) -> SavedLoad:
    """Each listener's saved library from its latest landed snapshot, one row per track.

    The snapshot is assembled up to its first empty page. Items without a track id, track
    name or first-artist name are quarantined. A track listed twice keeps its first
    position. Tracks missing from the latest snapshot disappear.

    Items are shuffled once, by listener, and sorted only after that. Those of retried pages
    fall to the rule of one row per track.
    """
    items = landed_items(pages)
    ok = (F.col("track_id").isNotNull() & F.col("track_name").isNotNull()
          & F.col("artist_name").isNotNull())
    good = latest_items(items.where(ok).repartition("user_id"), pages)
    state = keep_first(good, ["user_id", "track_id"], [F.col("page_offset"), F.col("item_pos")],
                       carry=[c for c in SAVED_COLUMNS if c not in ("user_id", "track_id")])
    return SavedLoad(state.select(*SAVED_COLUMNS),
                     latest_items(items.where(~ok), pages).distinct().select(
                         "user_id", "snapshot_at", "page_offset", "item_pos", "track_id",
                         "track_name", "artist_name"))


def catalog_genre_batch(plays: DataFrame, docs: DataFrame) -> DataFrame:
    """Upsert batch: latest catalog genre row of each trimmed, non-empty artist id."""
    return genre_rows(lookup_latest(played_artist_ids(plays), docs))


def catalog_image_batch(plays: DataFrame, docs: DataFrame) -> DataFrame:
    """Upsert batch: latest catalog image row of each trimmed, non-empty artist id."""
    return image_rows(lookup_latest(played_artist_ids(plays), docs))


def upsert_genres(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert genre rows on the exact artist id.

    A matched row takes the batch name and stamp; its genre becomes the batch genre, or
    stays the stored one when the batch genre is NULL. New ids are inserted, stored rows
    without a batch row stay unchanged, and an empty batch changes nothing.
    """
    s, b = store.alias("s"), batch.alias("b")
    matched = F.col("b.artist_id").isNotNull()
    merged = s.join(b, F.col("s.artist_id") == F.col("b.artist_id"), "full_outer")
    return merged.select(
        F.coalesce("b.artist_id", "s.artist_id").alias("artist_id"),
        F.when(matched, F.col("b.artist_name")).otherwise(F.col("s.artist_name")).alias("artist_name"),
        F.coalesce("b.artist_genre", "s.artist_genre").alias("artist_genre"),
        F.when(matched, F.col("b.last_updated_datetime_utc"))
        .otherwise(F.col("s.last_updated_datetime_utc")).alias("last_updated_datetime_utc"),
    )


def replace_by_key(store: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Batch rows replace stored rows with the same key, whole; others are added."""
    return store.join(batch.select(*key), key, "left_anti").unionByName(batch.select(*store.columns))


def upsert_images(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert image rows on the exact artist id; a NULL batch link clears the stored one."""
    return replace_by_key(store, batch, ["artist_id"])


def upsert_song_previews(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert (user_id, track_id, audio_preview_url); a NULL batch URL also replaces."""
    cols = ["user_id", "track_id", "audio_preview_url"]
    return replace_by_key(store.select(*cols), batch.select(*cols), ["user_id", "track_id"])


def replace_artist_previews(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Each listener with batch rows gets exactly those rows; others keep theirs."""
    cols = ["user_id", "artist_rank", "track_id", "audio_preview_url"]
    listeners = batch.select("user_id").distinct()
    kept = store.select(*cols).join(listeners, "user_id", "left_anti")
    return kept.unionByName(batch.select(*cols))
