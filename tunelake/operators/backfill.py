"""Backfill of artist metadata gaps in the bronze tables from the artist catalog.

Missing ids are raw (untrimmed) artist ids of plays or saves that equal no stored id
exactly; a stored row counts as present whatever its genre or link. Catalog misses give
no row, so they stay missing and are looked up again on the next run.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.sources.catalog import genre_rows, image_rows, lookup_latest


class Backfill(NamedTuple):
    state: DataFrame
    inserted: DataFrame


def missing_artist_ids(rows: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct non-NULL raw artist ids of ``rows`` with no row in ``store``."""
    ids = rows.select("artist_id").where(F.col("artist_id").isNotNull()).distinct()
    return ids.join(store.select("artist_id"), "artist_id", "left_anti")


def backfill_genres(store: DataFrame, rows: DataFrame, docs: DataFrame) -> Backfill:
    """Add genre rows for artists of ``rows`` missing from the genre ``store``."""
    found = genre_rows(lookup_latest(missing_artist_ids(rows, store), docs))
    return Backfill(store.unionByName(found), found)


def backfill_images(store: DataFrame, rows: DataFrame, docs: DataFrame) -> Backfill:
    """Add image rows for artists missing from the image ``store``, when the catalog has
    a usable (non-NULL, non-empty) first link."""
    found = image_rows(lookup_latest(missing_artist_ids(rows, store), docs))
    usable = found.where(F.col("artist_image_link").isNotNull() & (F.col("artist_image_link") != ""))
    return Backfill(store.unionByName(usable), usable)
