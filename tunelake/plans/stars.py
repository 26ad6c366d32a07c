"""Building the two gold stars from bronze, as lazy DataFrames."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from tunelake import DEFAULT_TZ
from tunelake.operators import clean, star


class ListeningStar(NamedTuple):
    fact: DataFrame
    tracks: DataFrame
    artists: DataFrame
    albums: DataFrame


class SavedStar(NamedTuple):
    fact: DataFrame
    tracks: DataFrame
    artists: DataFrame
    albums: DataFrame


def listening_star(play_log: DataFrame, genre_store: DataFrame, image_store: DataFrame,
                   tz: str = DEFAULT_TZ, track_attributes: list[str] | None = None) -> ListeningStar:
    """The listening star as lazy DataFrames; ``track_attributes`` narrows the track
    dimension to what the caller reads."""
    silver = clean.clean_plays(play_log, tz)
    return ListeningStar(
        star.fact_plays(silver),
        star.dim_tracks(silver, track_attributes),
        star.dim_artists(clean.clean_genres(genre_store, tz), clean.clean_images(image_store, tz)),
        star.dim_albums(silver),
    )


def saved_star(saved_library: DataFrame, saved_genre_store: DataFrame, tz: str = DEFAULT_TZ) -> SavedStar:
    silver = clean.clean_saved(saved_library, tz)
    return SavedStar(
        star.fact_saved(silver),
        star.dim_saved_tracks(silver),
        star.dim_saved_artists(clean.clean_genres(saved_genre_store, tz)),
        star.dim_saved_albums(silver),
    )
