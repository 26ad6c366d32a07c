"""Metadata backfill of the three bronze artist tables from the catalog.

New rows are appended, so a backfill writes only what it adds. Gold is not rebuilt; the
next refresh picks the rows up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.operators.backfill import backfill_genres, backfill_images
from tunelake.plans.store import TableStore


def _append_new(store: TableStore, table: str, rows: DataFrame) -> DataFrame:
    return store.append(table, rows).select(F.lit(table).alias("table_name"), "artist_id")


def metadata_backfill(store: TableStore, saved_library: DataFrame, docs: DataFrame) -> DataFrame:
    """Backfill play genres, saved genres, then images; one row per inserted row."""
    plays = store.read("play_log")
    played = backfill_genres(store.read("genre_store"), plays, docs)
    a = _append_new(store, "genre_store", played.inserted)
    saved = backfill_genres(store.read("saved_genre_store"), saved_library, docs)
    b = _append_new(store, "saved_genre_store", saved.inserted)
    images = backfill_images(store.read("image_store"), plays, docs)
    c = _append_new(store, "image_store", images.inserted)
    return a.unionByName(b).unionByName(c)
