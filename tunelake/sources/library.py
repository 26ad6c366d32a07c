"""Flattening landed saved-library pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.time import instant_to_utc, iso_instant_to_utc

SNAPSHOT = ["user_id", "snapshot_at"]


def kept_pages(pages: DataFrame) -> DataFrame:
    """Pages of each snapshot that come before its first empty page.

    A snapshot is the pages of one (user_id, snapshot_at). The first page whose items list
    is empty or NULL ends it: pages at that offset or later are dropped, even when they
    hold items. A snapshot with no empty page keeps all its pages. The cut is a grouped
    minimum joined back on the snapshot key, so no snapshot is gathered into one task.
    """
    empty = (F.col("items").isNull()) | (F.size("items") == 0)
    cuts = pages.groupBy(*SNAPSHOT).agg(
        F.min(F.when(empty, F.col("page_offset"))).alias("__cut"))
    return (pages.join(cuts, SNAPSHOT, "inner")
            .where(F.col("__cut").isNull() | (F.col("page_offset") < F.col("__cut")))
            .drop("__cut"))


def landed_items(pages: DataFrame) -> DataFrame:
    """One row per item of each landed page, with flat track columns; a retried page's items come again.

    Columns keep the landed text untrimmed.
    """
    exploded = pages.select(
        "user_id", "snapshot_at", "page_offset",
        F.posexplode("items").alias("item_pos", "item"),
    )
    track = F.col("item.track")
    first_artist = F.get(track["artists"], 0)
    return exploded.select(
        "user_id", "snapshot_at", "page_offset",
        F.col("item_pos").cast("int").alias("item_pos"),
        F.col("item.added_at").alias("added_at_text"),
        iso_instant_to_utc(F.col("item.added_at")).alias("added_at"),
        track["id"].alias("track_id"),
        track["name"].alias("track_name"),
        first_artist["id"].alias("artist_id"),
        first_artist["name"].alias("artist_name"),
        track["album"]["id"].alias("album_id"),
        track["album"]["name"].alias("album_name"),
        F.get(track["album"]["images"], 0)["url"].alias("album_art_link"),
        track["duration_ms"].alias("duration_ms"),
        track["popularity"].alias("popularity"),
        instant_to_utc(F.col("snapshot_at")).alias("last_updated_datetime_utc"),
    )

def page_items(pages: DataFrame) -> DataFrame:
    """One row per item of each distinct page.

    Retried pages are identical rows, so identical item rows are collapsed after the explode.
    """
    return landed_items(pages).distinct()


FLAT_SAVED_COLUMNS = [
    "user_id", "snapshot_at", "page_offset", "item_pos", "added_at", "track_id",
    "track_name", "artist_id", "artist_name", "album_id", "album_name", "album_art_link",
    "duration_ms", "popularity", "last_updated_datetime_utc",
]


def flatten_saved(pages: DataFrame) -> DataFrame:
    """One bronze-shaped row per saved item of each distinct page.

    Takes the first artist and the first album image, NULL when absent.
    """
    return page_items(pages).select(*FLAT_SAVED_COLUMNS)


def assemble_saved_pages(pages: DataFrame) -> DataFrame:
    """Each snapshot's items in offset order, stopping at the first empty page.

    ``position`` is the page offset plus the item's index on its page.
    """
    return (page_items(kept_pages(pages))
            .select("user_id", "snapshot_at",
                    (F.col("page_offset") + F.col("item_pos")).cast("int").alias("position"),
                    F.col("added_at_text").alias("added_at"), "track_id"))


def latest_items(items: DataFrame, pages: DataFrame) -> DataFrame:
    """Those of the ``items`` of ``pages`` that stand in their listener's latest snapshot, up to its first empty page.

    What is joined to the items is one small row per listener, by the listener alone, so items
    that lie together by listener stay so.
    """
    empty = F.col("items").isNull() | (F.size("items") == 0)
    last = (pages.groupBy(*SNAPSHOT).agg(F.min(F.when(empty, F.col("page_offset"))).alias("cut"))
            .groupBy("user_id").agg(F.max(F.struct("snapshot_at", "cut")).alias("__last")))
    return (items.join(last, "user_id")
            .where((F.col("snapshot_at") >= F.col("__last.snapshot_at"))
                   & (F.col("__last.cut").isNull() | (F.col("page_offset") < F.col("__last.cut"))))
            .drop("__last"))
