"""Daily runs over one lasting state: a ledger of finished runs, and reports kept current.

A run takes the polls of the UTC days that aren't finished. Its new plays, its quarantined items,
what it adds to the summary and its rows in the ledger count together, so a run either happened or
didn't. A new session goes on after the last finished day, and repeating a finished day writes nothing.

The summary counts plays by listener, local day, track and artist. A run adds rows for its new plays
alone; sums over all rows are the state. The same holds for the candidates from which the
track and album dimensions pick each key's earliest play, so a late play that is the earliest
of its track changes the track's length in every report, also for days long past.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake import DEFAULT_TZ
from tunelake.functions.time import instant_to_utc
from tunelake.operators import clean, reports, star
from tunelake.plans.listening import ingest_plays
from tunelake.plans.store import TableStore
from tunelake.sources.polls import loadable, poll_items

JOB, LEDGER = "daily_play_loads", "load_runs"
SUMMARY, TRACKS, ALBUMS = "listening_summary", "track_candidates", "album_candidates"
SUMMARY_KEY = ["user_id", "played_date_local", "track_id", "artist_id"]
LEDGER_COLUMNS = ("load_date date, polls bigint, delivered_items bigint, rejected_items bigint, inserted_plays bigint, "
                  "known_items bigint, stored_plays bigint")

def _day() -> Column:
    """The UTC day of a poll."""
    return F.to_date(instant_to_utc("polled_at"))


def summarize(plays: DataFrame, tz: str = DEFAULT_TZ) -> dict[str, DataFrame]:
    """What plays add to the summary and to the candidates of both dimensions."""
    silver = clean.clean_plays(plays, tz)
    return {SUMMARY: silver.groupBy(*SUMMARY_KEY).agg(F.count(F.lit(1)).alias("plays")),
            TRACKS: star.candidates(silver, "track_id", star.TRACK_ATTRIBUTES),
            ALBUMS: star.candidates(silver, "album_id", star.ALBUM_ATTRIBUTES)}


def _add(store: TableStore, plays: DataFrame, tz: str) -> None:
    for table, rows in summarize(plays, tz).items():
        store.append(table, rows)
        store.compact(table)


def _ledger_rows(polls: DataFrame, inserted: DataFrame, before: int) -> DataFrame:
    """One row for each day of the polls; an inserted play carries the instant of the poll that brought it."""
    stamp = F.to_date("last_updated_datetime_utc").alias("load_date")
    landed = polls.dropDuplicates(["poll_id"]).groupBy(_day().alias("load_date")).agg(
        F.count(F.lit(1)).alias("polls"), F.sum(F.greatest(F.coalesce(F.size("items"), F.lit(0)), F.lit(0))).alias("delivered_items"))
    good = loadable(poll_items(polls)).groupBy(stamp).agg(F.count(F.lit(1)).alias("good"))
    new = inserted.groupBy(stamp).agg(F.count(F.lit(1)).alias("inserted_plays"))
    so_far = F.sum("inserted_plays").over(Window.orderBy("load_date"))  # over days, not plays
    return (landed.join(good, "load_date", "left").join(new, "load_date", "left").fillna(0).select(
        "load_date", "polls", "delivered_items", (F.col("delivered_items") - F.col("good")).alias("rejected_items"),
        "inserted_plays", (F.col("good") - F.col("inserted_plays")).alias("known_items"),
        (F.lit(before).cast("bigint") + so_far).alias("stored_plays")))


def daily_loads(store: TableStore, polls: DataFrame, summary: bool = False, tz: str = DEFAULT_TZ) -> DataFrame:
    """Load the days that aren't finished yet; returns the ledger, with one row for each day that had polls.

    A scheduled run finds one new day. After a pause several are loaded in one pass: as the earliest
    poll of a play wins in any case, log and ledger become what one run for each day would leave.
    With ``summary`` the listening summary is kept current too; it starts from the stored log.
    """
    finished = store.progress(JOB)
    if finished is not None:
        polls = polls.where(_day() > F.lit(finished).cast("date"))
    polls = polls.persist()
    try:
        last = polls.agg(F.max(_day())).first()[0]
        if last is not None:
            with store.together(**{JOB: str(last)}):
                if finished is None:
                    store.adopt("play_log")
                    store.note(stored_plays=store.read("play_log").count())
                    if summary:
                        _add(store, store.read("play_log"), tz)
                found, before = ingest_plays(store, polls), store.progress("stored_plays")
                if summary and found.plays:
                    _add(store, found.inserted, tz)
                store.append(LEDGER, _ledger_rows(polls, found.inserted, before).coalesce(1))
                store.note(stored_plays=before + found.plays)
            store.compact("play_log")
    finally:
        polls.unpersist()
    return store.read(LEDGER) if store.exists(LEDGER) else store.spark.createDataFrame([], LEDGER_COLUMNS)


def current_summary(store: TableStore) -> DataFrame:
    """Plays by listener, local day, track and artist of all runs so far."""
    return store.read(SUMMARY).groupBy(*SUMMARY_KEY).agg(F.sum("plays").alias("plays"))


def current_reports(store: TableStore, genre_store: DataFrame, image_store: DataFrame,
                    tz: str = DEFAULT_TZ) -> dict[str, DataFrame]:
    """The listening reports after the last run, from the summary instead of the play log."""
    counted = current_summary(store)
    tracks = star.survivors(store.read(TRACKS), "track_id", star.TRACK_ATTRIBUTES)
    albums = star.survivors(store.read(ALBUMS), "album_id", star.ALBUM_ATTRIBUTES)
    artists = star.dim_artists(clean.clean_genres(genre_store, tz), clean.clean_images(image_store, tz))
    return {
        "top_songs": reports.top_songs(counted, tracks, artists, albums),
        "top_artists": reports.top_artists(counted, tracks, artists),
        "listening_by_day": reports.listening_by_day(counted, tracks),
        "listening_overall": reports.listening_overall(counted, tracks),
        "monthly_genres": reports.monthly_genres(counted, tracks, artists),
        "monthly_genre_artists": reports.monthly_genre_artists(counted, tracks, artists),
    }
