"""The artist catalog: latest documents and lookups of genres and images by artist id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.text import trim_spaces
from tunelake.functions.time import instant_to_utc
from tunelake.operators.keys import desc_instant, keep_first


def latest_docs(docs: DataFrame) -> DataFrame:
    """The latest fetched document of each artist id (ids compare exactly), with the
    fields the genre and image tables are built from."""
    return keep_first(docs, ["artist_id"], desc_instant("fetched_at"),
                      carry=["name", "genres", "images", "fetched_at"])


def played_artist_ids(plays: DataFrame) -> DataFrame:
    """Distinct space-trimmed artist ids of plays or saves, without NULL or empty ones."""
    ids = plays.select(trim_spaces("artist_id").alias("artist_id"))
    return ids.where(F.col("artist_id").isNotNull() & (F.col("artist_id") != "")).distinct()


def genre_rows(docs: DataFrame) -> DataFrame:
    """Genre-table rows from catalog documents: the name and only the first genre.

    An empty genre list gives a NULL genre; a blank first genre is kept as it is.
    """
    return docs.select(
        "artist_id",
        F.col("name").alias("artist_name"),
        F.get("genres", 0).alias("artist_genre"),
        instant_to_utc("fetched_at").alias("last_updated_datetime_utc"),
    )


def image_rows(docs: DataFrame) -> DataFrame:
    """Image-table rows from catalog documents: the first image link, NULL when none."""
    return docs.select(
        "artist_id",
        F.get("images", 0)["url"].alias("artist_image_link"),
        instant_to_utc("fetched_at").alias("last_updated_datetime_utc"),
    )


def lookup_latest(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """Latest documents of the given ids. Only artists that are asked for are reduced."""
    wanted = docs.join(ids, "artist_id", "left_semi")
    return latest_docs(wanted)


def lookup_artist_genres(plays: DataFrame, docs: DataFrame) -> DataFrame:
    """Name and first genre from the catalog for every distinct played artist id."""
    return genre_rows(lookup_latest(played_artist_ids(plays), docs))


def lookup_artist_images(plays: DataFrame, docs: DataFrame) -> DataFrame:
    """First image link from the catalog for every distinct played artist id."""
    return image_rows(lookup_latest(played_artist_ids(plays), docs))
