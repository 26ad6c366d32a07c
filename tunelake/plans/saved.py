"""Saved-library refresh: rebuild the saved star from the latest landed snapshot."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tunelake import DEFAULT_TZ
from tunelake.operators import clean, loads, reports, star
from tunelake.plans.store import TableStore

PUBLISHED = ["saved_library", "saved_genre_store", "silver_saved", "silver_saved_genres",
             "fact_saved", "dim_saved_tracks", "dim_saved_artists", "dim_saved_albums",
             "top_saved_artists", "album_diversity", "saved_genre_summary"]


REPORTS = ["top_saved_artists", "album_diversity", "saved_genre_summary"]


def _write(store: TableStore, load: loads.SavedLoad) -> None:
    with store.together():
        store.replace("saved_library", load.state)
        store.replace("saved_quarantine", load.quarantined)


@contextmanager
def loaded_library(store: TableStore, pages: DataFrame) -> Iterator[DataFrame]:
    """Replace the saved library and its quarantine with the latest snapshots; gives the library as stored.

    Its rows are kept as they lie, together by listener, so that the steps inside needn't shuffle them again.
    """
    load = loads.load_saved(pages)
    library = load.state.persist()
    try:
        _write(store, load)
        yield library
    finally:
        library.unpersist()


def load_library(store: TableStore, pages: DataFrame) -> None:
    """Replace the saved library and its quarantine with the latest snapshots."""
    _write(store, loads.load_saved(pages))


def rebuild_saved(store: TableStore, library: DataFrame, tz: str = DEFAULT_TZ) -> None:
    """Overwrite silver, gold and the reports of the saved ``library``, together."""
    silver = clean.clean_saved(library, tz).persist()
    try:
        with store.together():
            store.replace("silver_saved", silver)
            store.replace("silver_saved_genres", clean.clean_genres(store.read("saved_genre_store"), tz))
            fact = star.fact_saved(silver)
            store.replace("fact_saved", fact)
            store.replace("dim_saved_tracks", star.dim_saved_tracks(silver))
            store.replace("dim_saved_albums", star.dim_saved_albums(silver))
            store.replace("dim_saved_artists", star.dim_saved_artists(store.read("silver_saved_genres")))
            artists = store.read("dim_saved_artists")
            store.replace("album_diversity", reports.album_diversity(fact, artists))
            # The same counts without the albums.
            store.replace("top_saved_artists", store.read("album_diversity").drop("total_saved_albums"))
            store.replace("saved_genre_summary", reports.saved_genre_summary(fact, artists))
    finally:
        silver.unpersist()


def saved_library_refresh(store: TableStore, pages: DataFrame, docs: DataFrame,
                          tz: str = DEFAULT_TZ, database: str | None = None) -> DataFrame:
    """Reload the saved library, upsert its artists' genres, rebuild silver and gold.

    Returns album diversity over the refreshed star. Running it twice on the same pages
    gives the same state.
    """
    with store.together(), loaded_library(store, pages) as library:
        batch = loads.catalog_genre_batch(library, docs)
        store.update("saved_genre_store", batch, loads.upsert_genres)
        rebuild_saved(store, library, tz)
    store.publish(PUBLISHED, database=database)
    return store.read("album_diversity")
