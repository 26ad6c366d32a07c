"""Gold star schemas: one for listening history, one for the saved library.

Facts keep every silver row and carry the listener; dimensions are shared by all
listeners and hold one whole row per natural key. Dimension builds drop NULL keys and
pick the surviving row with ``keep_first`` under a total order, so a rebuild always gives
the same dimension.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.operators.keys import keep_first

FACT_PLAY_COLUMNS = [
    "user_id", "track_id", "artist_id", "album_id", "played_at_local", "played_date_local",
    "played_time_local", "dwh_create_date",
]

FACT_SAVED_COLUMNS = [
    "user_id", "track_id", "artist_id", "album_id", "added_at_local", "added_date_local",
    "added_time_local", "dwh_create_date",
]


def fact_plays(silver_plays: DataFrame) -> DataFrame:
    """Every cleaned play with its ids and local time columns; nothing is filtered."""
    return silver_plays.select(*FACT_PLAY_COLUMNS)


def _play_place(time: str, listener: str) -> Column:
    """One number that orders by (wall-clock time, listener), NULLs first."""
    micros = F.expr(f"(unix_date(to_date({time})) * 86400L + hour({time}) * 3600 + minute({time}) * 60) * 1000000"
                    f" + cast(extract(SECOND FROM {time}) * 1000000 AS bigint)")
    early = F.coalesce(micros, F.lit(-9 * 10 ** 17)).cast("decimal(18,0)")
    # Listener ids, and one below them all for NULL, span 2^64 + 1 numbers.
    return early * F.lit(Decimal(2 ** 64 + 1)) + F.coalesce(F.col(listener).cast("decimal(19,0)"), F.lit(Decimal(-2 ** 63 - 1)))


def candidates(silver_plays: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The earliest ``place`` of each key with each set of attributes, ties to the smaller listener.

    A minimum of plain numbers is a hash aggregate, so the play log isn't sorted. Candidates of
    different plays can be put together: :func:`survivors` picks from all of them.
    """
    return (silver_plays.where(F.col(key).isNotNull()).groupBy(key, *columns)
            .agg(F.min(_play_place("played_at_local", "user_id")).alias("place")))


def survivors(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The attributes of each key's earliest play, whole, from its few candidates."""
    return keep_first(rows, [key], [F.col("place")], carry=columns)


def _first_played(silver_plays: DataFrame, key: str, columns: list[str]) -> DataFrame:
    return survivors(candidates(silver_plays, key, columns), key, columns)


TRACK_ATTRIBUTES = ["song_name", "artist_id", "album_id", "song_duration_sec"]
ALBUM_ATTRIBUTES = ["album_name", "album_art_link"]


def dim_tracks(silver_plays: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """One row per played track id, all attributes from its earliest play.

    ``attributes`` narrows the dimension to the columns a report reads. The survivor is
    chosen by (earliest play, smaller listener) alone, so each attribute is the same as
    in the whole dimension, while the scan below reads only the columns asked for.
    """
    return _first_played(silver_plays, "track_id", list(attributes or TRACK_ATTRIBUTES))


def dim_albums(silver_plays: DataFrame) -> DataFrame:
    """One row per played album id, name and art link from its earliest play."""
    return _first_played(silver_plays, "album_id", ALBUM_ATTRIBUTES)


def dim_artists(silver_genres: DataFrame, silver_images: DataFrame) -> DataFrame:
    """Cleaned genre rows joined to cleaned image links.

    An artist without a genre row is absent even when played; one without an image row
    gets a NULL link.
    """
    images = silver_images.select("artist_id", "artist_image_link")
    return (silver_genres.select("artist_id", "artist_name", "artist_genre")
            .join(images, "artist_id", "left"))


def fact_saved(silver_saved: DataFrame) -> DataFrame:
    """Every cleaned save; popularity is dropped."""
    return silver_saved.select(*FACT_SAVED_COLUMNS)


def dim_saved_tracks(silver_saved: DataFrame) -> DataFrame:
    """One row per saved track id, attributes from its earliest save."""
    rows = silver_saved.where(F.col("track_id").isNotNull()).select(
        "track_id", "song_name", "artist_id", "album_id", "song_duration_sec", "added_at_local", "user_id")
    return keep_first(rows, ["track_id"], [F.col("added_at_local"), F.col("user_id")],
                      carry=["song_name", "artist_id", "album_id", "song_duration_sec"])


def dim_saved_artists(silver_saved_genres: DataFrame) -> DataFrame:
    """Cleaned saved-genre rows, without images."""
    return silver_saved_genres.select("artist_id", "artist_name", "artist_genre")


def dim_saved_albums(silver_saved: DataFrame) -> DataFrame:
    """One row per saved album id, name and art link from its earliest save."""
    rows = silver_saved.where(F.col("album_id").isNotNull()).select(
        "album_id", "album_name", "album_art_link", "added_at_local", "user_id", "track_id")
    return keep_first(rows, ["album_id"], [F.col("added_at_local"), F.col("user_id"), F.col("track_id")],
                      carry=["album_name", "album_art_link"])
