"""Every job as a function of (spark, root), where ``root`` is the folder of landed and
stored tables (``<root>/<table>.parquet``).

Read-only jobs return a lazy DataFrame. Jobs that change stored state write new table
versions under the shared folder named by ``spark.checkpoint.dir`` (never into ``root``)
and return the new state read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake import DEFAULT_TZ
from tunelake.operators import (
    backfill,
    charts,
    clean,
    constraints,
    enrich,
    genre_model,
    history,
    loads,
    recap,
    reports,
    sessions,
    similar,
    sketches,
    star,
    validate,
)
from tunelake.plans import backfill as backfill_plan
from tunelake.plans import daily, listening, publish
from tunelake.plans import saved as saved_plan
from tunelake.plans.stars import ListeningStar, listening_star, saved_star
from tunelake.plans.store import TableStore
from tunelake.schemas import FLAT_PLAYS, TABLES
from tunelake.session import new_run_folder
from tunelake.sources import catalog, csv_stage, cursor, library, polls
from tunelake.sources.tables import read_table, table_path
from tunelake.streaming import artist_upserts, daily_totals, play_ingest


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# Reports that reach artists through the play and need only each track's length.
LENGTH_ONLY = ["song_duration_sec"]


def _listening(spark: SparkSession, root: str, tz: str = DEFAULT_TZ,
               track_attributes: list[str] | None = None) -> ListeningStar:
    return listening_star(_t(spark, root, "play_log"), _t(spark, root, "genre_store"),
                          _t(spark, root, "image_store"), tz, track_attributes)


def _saved_library(spark: SparkSession, root: str) -> DataFrame:
    return loads.load_saved(_t(spark, root, "library_pages")).state


def _saved(spark: SparkSession, root: str, tz: str = DEFAULT_TZ):
    return saved_star(_saved_library(spark, root), _t(spark, root, "saved_genre_store"), tz)


def _songs(s: ListeningStar) -> DataFrame:
    return reports.top_songs(s.fact, s.tracks, s.artists, s.albums)


def _artists(s: ListeningStar) -> DataFrame:
    return reports.top_artists(s.fact, s.tracks, s.artists)


def _song_previews(s: ListeningStar, hits: DataFrame) -> DataFrame:
    return enrich.enrich_top_songs(_songs(s), hits)


def _artist_previews(s: ListeningStar, hits: DataFrame, n: int) -> DataFrame:
    per_artist = enrich.top_song_per_artist(_artists(s), _songs(s), n)
    return enrich.enrich_top_artists(per_artist, hits)


# Sources -------------------------------------------------------------------------------

def flatten_plays(spark: SparkSession, root: str) -> DataFrame:
    """Landed play polls as one bronze-shaped row per play item."""
    return polls.flatten_plays(_t(spark, root, "play_polls"))


def flatten_saved(spark: SparkSession, root: str) -> DataFrame:
    """Landed library pages as one bronze-shaped row per saved item."""
    return library.flatten_saved(_t(spark, root, "library_pages"))


def assemble_saved_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each library snapshot's items in page order, up to its first empty page."""
    return library.assemble_saved_pages(_t(spark, root, "library_pages"))


def plays_after_cursor(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """Per listener, the oldest ``limit`` stored plays after the listener's cursor."""
    return cursor.plays_after_cursor(_t(spark, root, "play_log"), _t(spark, root, "poll_cursors"), limit)


def lookup_artist_genres(spark: SparkSession, root: str) -> DataFrame:
    """Catalog name and first genre of every distinct played artist id."""
    return catalog.lookup_artist_genres(_t(spark, root, "play_log"), _t(spark, root, "artist_docs"))


def lookup_artist_images(spark: SparkSession, root: str) -> DataFrame:
    """Catalog first image link of every distinct played artist id."""
    return catalog.lookup_artist_images(_t(spark, root, "play_log"), _t(spark, root, "artist_docs"))


# Silver and gold ----------------------------------------------------------------------
# Tables that are rebuilt in full are stored, in the folder ``state`` if one is given.

def _stored(spark: SparkSession, root: str, name: str, df: DataFrame, state: str | None) -> DataFrame:
    store = _store(spark, root, name, state=state)
    store.replace(name, df)
    return store.read(name)


def clean_plays(spark: SparkSession, root: str, tz: str = DEFAULT_TZ, state: str | None = None) -> DataFrame:
    """Silver plays."""
    return _stored(spark, root, "silver_plays", clean.clean_plays(_t(spark, root, "play_log"), tz), state)


def clean_saved(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Silver saves of the latest library snapshots."""
    return clean.clean_saved(_saved_library(spark, root), tz)


def clean_genres(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Silver artist genres."""
    return clean.clean_genres(_t(spark, root, "genre_store"), tz)


def clean_images(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Silver artist images."""
    return clean.clean_images(_t(spark, root, "image_store"), tz)


def fact_plays(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Gold listening fact."""
    return _stored(spark, root, "fact_plays", _listening(spark, root).fact, state)


def dim_tracks(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Gold track dimension."""
    return _stored(spark, root, "dim_tracks", _listening(spark, root).tracks, state)


def dim_artists(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Gold artist dimension."""
    return _stored(spark, root, "dim_artists", _listening(spark, root).artists, state)


def dim_albums(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Gold album dimension."""
    return _stored(spark, root, "dim_albums", _listening(spark, root).albums, state)


def fact_saved(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Gold saved-track fact."""
    return _stored(spark, root, "fact_saved", _saved(spark, root).fact, state)


def dim_saved_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Gold saved-track dimension."""
    return _saved(spark, root).tracks


def dim_saved_artists(spark: SparkSession, root: str) -> DataFrame:
    """Gold saved-artist dimension."""
    return _saved(spark, root).artists


def dim_saved_albums(spark: SparkSession, root: str) -> DataFrame:
    """Gold saved-album dimension."""
    return _saved(spark, root).albums


# Reports ------------------------------------------------------------------------------

def top_songs(spark: SparkSession, root: str) -> DataFrame:
    """Plays and minutes per listener and track."""
    return reports.top_songs_ordered(_songs(_listening(spark, root)))


def top_artists(spark: SparkSession, root: str) -> DataFrame:
    """Minutes per listener and artist, highest first."""
    return reports.top_artists_ordered(_artists(_listening(spark, root, track_attributes=LENGTH_ONLY)))


def listening_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Plays and minutes per listener and local day."""
    s = _listening(spark, root, track_attributes=LENGTH_ONLY)
    return reports.listening_by_day_ordered(reports.listening_by_day(s.fact, s.tracks))


def listening_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Plays and minutes per listener and local hour of day."""
    s = _listening(spark, root, track_attributes=LENGTH_ONLY)
    return reports.listening_by_hour_ordered(reports.listening_by_hour(s.fact, s.tracks))


def listening_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive local listening days per listener."""
    return reports.listening_streaks(_listening(spark, root).fact)


def artist_discoveries(spark: SparkSession, root: str) -> DataFrame:
    """Artists played and first played per listener and local month."""
    return reports.artist_discoveries(_listening(spark, root).fact).orderBy("user_id", "month")


def listening_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Listening sessions per listener: plays no more than 30 minutes apart."""
    log = _t(spark, root, "play_log")
    tracks = star.dim_tracks(clean.clean_plays(log), LENGTH_ONLY)
    return sessions.listening_sessions(log, tracks).orderBy("user_id", "session_start")


def listening_overall(spark: SparkSession, root: str) -> DataFrame:
    """Total minutes per listener."""
    s = _listening(spark, root, track_attributes=LENGTH_ONLY)
    return reports.listening_overall(s.fact, s.tracks)


def monthly_genres(spark: SparkSession, root: str) -> DataFrame:
    """Plays and minutes per listener, local month and genre."""
    s = _listening(spark, root, track_attributes=LENGTH_ONLY)
    return reports.monthly_genres_ordered(reports.monthly_genres(s.fact, s.tracks, s.artists))


def genre_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Genres per listener and local month, and how evenly the time is spread over them."""
    s = _listening(spark, root, track_attributes=LENGTH_ONLY)
    return reports.genre_diversity(s.fact, s.tracks, s.artists)


def artist_fan_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's place among all listeners of an artist."""
    return reports.artist_fan_ranks(_artists(_listening(spark, root, track_attributes=LENGTH_ONLY)))


def saved_track_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays of every saved track, to find forgotten favourites."""
    return reports.saved_track_plays(_saved_library(spark, root), _t(spark, root, "play_log"))


def library_changes(spark: SparkSession, root: str) -> DataFrame:
    """Tracks added to and removed from saved libraries, from snapshot to snapshot."""
    return reports.library_changes(_t(spark, root, "library_pages"))


def weekly_track_chart(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most played tracks of each week, with last week's and the best place."""
    plays = clean.clean_plays(_t(spark, root, "play_log"))
    return charts.weekly_track_chart(plays, star.dim_tracks(plays, ["song_name"])).orderBy("week", "chart_position")


def similar_artists(spark: SparkSession, root: str) -> DataFrame:
    """For every played artist, the ten artists with the most similar listeners."""
    return similar.similar_artists(_t(spark, root, "play_log"))


def recommend_artists(spark: SparkSession, root: str) -> DataFrame:
    """For every listener, ten artists they have never played."""
    log = _t(spark, root, "play_log")
    return similar.recommend_artists(log, similar.similar_artists(log), _listening(spark, root).artists)


def artist_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of an artist's name, genre and image, with the plays under each."""
    return history.artist_history(_t(spark, root, "artist_docs"), _t(spark, root, "play_log"))


def poll_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Breaks in the collected plays of each listener, and whether plays may be lost there."""
    return history.poll_gaps(_t(spark, root, "play_polls"), _t(spark, root, "play_log"))


def monthly_genre_artists(spark: SparkSession, root: str) -> DataFrame:
    """Plays and minutes per listener, local month, genre and artist."""
    s = _listening(spark, root, track_attributes=LENGTH_ONLY)
    return reports.monthly_genre_artists_ordered(reports.monthly_genre_artists(s.fact, s.tracks, s.artists))


def top_songs_with_previews(spark: SparkSession, root: str) -> DataFrame:
    """Top songs that have a song preview row, with the link."""
    s = _listening(spark, root)
    previews = _song_previews(s, _t(spark, root, "preview_hits"))
    return reports.top_songs_ordered(reports.top_songs_with_previews(_songs(s), previews))


def top_artists_with_previews(spark: SparkSession, root: str) -> DataFrame:
    """Five top artists per listener with the preview stored for each rank."""
    s = _listening(spark, root)
    previews = _artist_previews(s, _t(spark, root, "preview_hits"), 3)
    return reports.top_artists_with_previews(_artists(s), previews).orderBy("user_id", "artist_rank")


def top_saved_artists(spark: SparkSession, root: str) -> DataFrame:
    """Saved tracks per listener and artist."""
    s = _saved(spark, root)
    return reports.saved_artists_ordered(reports.top_saved_artists(s.fact, s.artists))


def album_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Saved tracks and distinct albums per listener and artist."""
    s = _saved(spark, root)
    return reports.saved_artists_ordered(reports.album_diversity(s.fact, s.artists))


def saved_genre_summary(spark: SparkSession, root: str) -> DataFrame:
    """Saves per listener and genre with the listener's genre count."""
    s = _saved(spark, root)
    return reports.saved_genre_summary_ordered(reports.saved_genre_summary(s.fact, s.artists))


# Enrichment ---------------------------------------------------------------------------

def match_previews(spark: SparkSession, root: str) -> DataFrame:
    """First catalog hit and link for every distinct played (song, artist) pair."""
    return enrich.match_previews(_t(spark, root, "play_log"), _t(spark, root, "preview_hits"))


def enrich_top_songs(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Preview links of each listener's five most played tracks, staged for their load."""
    batch = _song_previews(_listening(spark, root), _t(spark, root, "preview_hits"))
    return _stored(spark, root, "song_preview_batch", batch, state)


def top_song_per_artist(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Most played song of each of a listener's top ``n`` artists."""
    s = _listening(spark, root)
    return enrich.top_song_per_artist(_artists(s), _songs(s), n)


def enrich_top_artists(spark: SparkSession, root: str, n: int = 5, state: str | None = None) -> DataFrame:
    """Top-song-per-artist rows with preview links, staged for their load."""
    batch = _artist_previews(_listening(spark, root), _t(spark, root, "preview_hits"), n)
    return _stored(spark, root, "artist_preview_batch", batch, state)


# Recaps -------------------------------------------------------------------------------

def recap_unique_songs(spark: SparkSession, root: str) -> DataFrame:
    """Number of top-song rows per listener."""
    return recap.recap_unique_songs(_songs(_listening(spark, root)))


def recap_top_songs(spark: SparkSession, root: str, limit: int = 5) -> DataFrame:
    """First ``limit`` top songs with previews per listener."""
    s = _listening(spark, root)
    previews = _song_previews(s, _t(spark, root, "preview_hits"))
    return recap.recap_top_songs(reports.top_songs_with_previews(_songs(s), previews), limit)


def recap_top_artists(spark: SparkSession, root: str, limit: int = 5) -> DataFrame:
    """First ``limit`` of the five top artists per listener."""
    s = _listening(spark, root)
    previews = _artist_previews(s, _t(spark, root, "preview_hits"), 3)
    return recap.recap_top_artists(reports.top_artists_with_previews(_artists(s), previews), limit)


def recap_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily series per listener with text dates and double minutes."""
    s = _listening(spark, root, track_attributes=LENGTH_ONLY)
    return recap.recap_daily_series_ordered(recap.recap_daily_series(reports.listening_by_day(s.fact, s.tracks)))


def recap_peak_day(spark: SparkSession, root: str) -> DataFrame:
    """Day with the most minutes per listener."""
    s = _listening(spark, root, track_attributes=LENGTH_ONLY)
    return recap.recap_peak_day(reports.listening_by_day(s.fact, s.tracks))


def recap_total_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Ceiling of total minutes per listener."""
    s = _listening(spark, root, track_attributes=LENGTH_ONLY)
    return recap.recap_total_minutes(reports.listening_overall(s.fact, s.tracks))


def recap_all_listeners(spark: SparkSession, root: str) -> DataFrame:
    """One combined recap row per listener."""
    s = _listening(spark, root)
    return recap.recap_all_listeners(
        s.fact, _songs(s), reports.listening_overall(s.fact, s.tracks),
        reports.listening_by_day(s.fact, s.tracks), _artists(s))


# Loads, checks and backfills: these write new table versions ----------------------------
# Given a folder ``state``, they keep their tables there from one call to the next.


def _store(spark: SparkSession, root: str, label: str, *tables: str, state: str | None = None) -> TableStore:
    """The store in the lasting folder ``state``, or a fresh one for one run.

    Until it holds a table of its own, it starts from the stored table of ``root``.
    """
    return TableStore(spark, state or new_run_folder(spark, label),
                      bases={t: table_path(root, t) for t in tables}, schemas=TABLES)


def _landing(root: str, name: str) -> str:
    """A file-stream path matching exactly one landed table file."""
    return f"{root.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def load_plays(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Append new polled plays to the stored play log; return the new log state."""
    store = _store(spark, root, "load_plays", "play_log", state=state)
    listening.ingest_plays(store, _t(spark, root, "play_polls"))
    return store.read("play_log")


def daily_play_loads(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Load landed polls day by day into one lasting play log; return the ledger of the runs."""
    store = _store(spark, root, "daily_play_loads", "play_log", state=state)
    return daily.daily_loads(store, _t(spark, root, "play_polls"))


def incremental_reports(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Load polls day by day, adding each day's new plays to a summary that all listening reports
    are computed from; return the summary."""
    store = _store(spark, root, "incremental_reports", "play_log", state=state)
    daily.daily_loads(store, _t(spark, root, "play_polls"), summary=True)
    return daily.current_summary(store)


def validate_polls(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Load the polls and return the report of items that could not load or conflict with stored plays.

    The report compares them with the plays stored before this load.
    """
    store = _store(spark, root, "validate_polls", "play_log", state=state)
    landed = _t(spark, root, "play_polls")
    items = polls.poll_items(landed)
    with store.together():
        store.replace("poll_report", validate.validate_items(landed, items, listening.plays_near(store, listening.measure(items))))
        listening.ingest_plays(store, landed)
    return store.read("poll_report")


def load_saved(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Replace each listener's saved library with its latest snapshot; return it."""
    store = _store(spark, root, "load_saved", state=state)
    saved_plan.load_library(store, _t(spark, root, "library_pages"))
    return store.read("saved_library")


def upsert_genres(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Upsert the latest catalog genre of every played artist; return the genre table."""
    store = _store(spark, root, "upsert_genres", "genre_store", state=state)
    batch = loads.catalog_genre_batch(_t(spark, root, "play_log"), _t(spark, root, "artist_docs"))
    store.update("genre_store", batch, loads.upsert_genres)
    return store.read("genre_store")


def upsert_images(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Upsert the latest catalog image of every played artist; return the image table."""
    store = _store(spark, root, "upsert_images", "image_store", state=state)
    batch = loads.catalog_image_batch(_t(spark, root, "play_log"), _t(spark, root, "artist_docs"))
    store.update("image_store", batch, loads.upsert_images)
    return store.read("image_store")


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Key and not-null violation report over the stored tables."""
    names = ["play_log", "genre_store", "saved_genre_store", "image_store", "preview_hits"]
    return constraints.check_constraints({n: _t(spark, root, n) for n in names})


def backfill_play_genres(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Add catalog genre rows for played artists missing from the genre table."""
    store = _store(spark, root, "backfill_play_genres", "genre_store", state=state)
    found = backfill.backfill_genres(store.read("genre_store"), _t(spark, root, "play_log"),
                                     _t(spark, root, "artist_docs"))
    store.append("genre_store", found.inserted)
    return store.read("genre_store")


def backfill_saved_genres(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Add catalog genre rows for saved artists missing from the saved-genre table."""
    store = _store(spark, root, "backfill_saved_genres", "saved_genre_store", state=state)
    found = backfill.backfill_genres(store.read("saved_genre_store"), _saved_library(spark, root),
                                     _t(spark, root, "artist_docs"))
    store.append("saved_genre_store", found.inserted)
    return store.read("saved_genre_store")


def backfill_images(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Add usable catalog image rows for played artists missing from the image table."""
    store = _store(spark, root, "backfill_images", "image_store", state=state)
    found = backfill.backfill_images(store.read("image_store"), _t(spark, root, "play_log"),
                                     _t(spark, root, "artist_docs"))
    store.append("image_store", found.inserted)
    return store.read("image_store")


def metadata_backfill(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Backfill genres, saved genres and images; one row per inserted row."""
    store = _store(spark, root, "metadata_backfill", "play_log", "genre_store", "saved_genre_store",
                   "image_store", state=state)
    return backfill_plan.metadata_backfill(store, _saved_library(spark, root), _t(spark, root, "artist_docs"))


def stage_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Stage flattened plays as a headed CSV folder and read them back unchanged."""
    folder = new_run_folder(spark, "stage_csv")
    path = csv_stage.write_staged_csv(polls.flatten_plays(_t(spark, root, "play_polls")), f"{folder}/flat_plays")
    return csv_stage.read_staged_csv(spark, path, FLAT_PLAYS)


# End-to-end refreshes ------------------------------------------------------------------

def listening_refresh(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Scheduled listening refresh; returns top artists with previews."""
    store = _store(spark, root, "listening_refresh", "play_log", "genre_store", "image_store", state=state)
    return listening.listening_refresh(store, _t(spark, root, "play_polls"), _t(spark, root, "artist_docs"),
                                       _t(spark, root, "preview_hits"))


def saved_library_refresh(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Saved-library refresh; returns album diversity over the new saved star."""
    store = _store(spark, root, "saved_library_refresh", "saved_genre_store", state=state)
    return saved_plan.saved_library_refresh(store, _t(spark, root, "library_pages"),
                                            _t(spark, root, "artist_docs"))


def publish_reports(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Build all reports from one stored state and publish them together; returns what was published."""
    store = _store(spark, root, "publish_reports", "play_log", "genre_store", "image_store", "saved_genre_store", state=state)
    return publish.publish_reports(store, _t(spark, root, "preview_hits"), _t(spark, root, "library_pages"))


def open_reports(spark: SparkSession, state: str) -> None:
    """Let this session query the reports last published in the folder ``state`` by name."""
    TableStore(spark, state).publish(publish.REPORTS)


# Streams -------------------------------------------------------------------------------

def stream_play_ingest(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream landed polls into the play log; return the final log state."""
    store = _store(spark, root, "stream_play_ingest", "play_log", state=state)
    return play_ingest.stream_play_ingest(spark, _landing(root, "play_polls"), store,
                                          f"{store.root}/_checkpoint")


def stream_daily_totals(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream landed polls into per-listener local-day totals; return the final totals."""
    store = _store(spark, root, "stream_daily_totals", "play_log", state=state)
    return daily_totals.stream_daily_totals(spark, _landing(root, "play_polls"), store,
                                            f"{store.root}/_checkpoint")


def stream_artist_upserts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Stream catalog documents into genres and images; return the final genre table."""
    store = _store(spark, root, "stream_artist_upserts", "genre_store", "image_store", state=state)
    return artist_upserts.stream_artist_upserts(spark, _landing(root, "artist_docs"), store,
                                                f"{store.root}/_checkpoint")


# Approximate and learned --------------------------------------------------------------

def approx_unique_songs(spark: SparkSession, root: str) -> DataFrame:
    """Per listener, an approximate count of distinct tracks played."""
    return sketches.approx_unique_songs(_t(spark, root, "play_log"))


def approx_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Tracks above 1/1000 of all plays, with approximate play counts."""
    return sketches.approx_top_tracks(_t(spark, root, "play_log"))


def predict_missing_genres(spark: SparkSession, root: str) -> DataFrame:
    """Predicted genres of played artists whose stored genre is missing or Unknown."""
    play_log = _t(spark, root, "play_log")
    listed = loads.catalog_genre_batch(play_log, _t(spark, root, "artist_docs"))
    return genre_model.predict_missing_genres(play_log, clean.clean_genres(_t(spark, root, "genre_store")),
                                              clean.clean_genres(listed))
