"""Reports over plays that carry their track's length, and what a rebuild shuffles."""

import datetime as dt
import os

import pytest

from tests.compare import spark_rows
from tests.conftest import data_dir
from tunelake.operators import clean, reports, star, timed
from tunelake.operators.loads import load_saved, new_items
from tunelake.plans.stars import listening_star
from tunelake.schemas import TABLES
from tunelake.sources.polls import poll_items
from tunelake.sources.tables import read_table


def made_up_log(spark):
    """Track t1 has two lengths and t2 once none; one play has no track, one no artist, and one artist isn't stored."""
    def play(user, day, track, artist, ms):
        at = dt.datetime(2025, 1, day, 12)
        return (user, at, at.date(), f"Song {track}", "Ann", ms, None, None, "Album", "b1", artist, track, at)

    rows = [play(1, 1, "t1", "a1", 100_000), play(1, 2, "t1", "a1", 300_000), play(2, 3, "t1", "a2", 300_000),
            play(1, 4, "t2", "a1", None), play(1, 5, "t2", "a2", 60_000), play(2, 6, "t3", "a1", 90_000),
            play(2, 7, None, "a1", 50_000), play(2, 8, "t3", None, 90_000), play(3, 9, "t3", "nobody", 90_000)]
    return spark.createDataFrame(rows, TABLES["play_log"])


def made_up_artists(spark):
    at = dt.datetime(2025, 1, 1)
    return (spark.createDataFrame([("a1", "Ann", "pop", at), ("a2", "Ben", None, at)], TABLES["genre_store"]),
            spark.createDataFrame([("a1", "link", at)], TABLES["image_store"]))


@pytest.mark.parametrize("made_up", [True, False])
def test_timed_reports_equal_those_that_join_the_tracks(spark, made_up):
    root = os.path.join(data_dir(), "sf0.001")
    log = made_up_log(spark) if made_up else read_table(spark, root, "play_log")
    genres, images = made_up_artists(spark) if made_up else (read_table(spark, root, t) for t in ("genre_store", "image_store"))
    s, silver = listening_star(log, genres, images), clean.clean_plays(log)
    mixed = timed.mixed_lengths(silver, s.tracks)
    if made_up:
        assert spark_rows(mixed) == spark_rows(s.tracks.where("track_id < 't3'").select("track_id", "song_duration_sec"))
    plays = timed.timed_plays(silver, mixed)
    months = timed.artist_months(plays)
    found = {"top_songs": timed.top_songs(plays, s.tracks, s.artists, s.albums),
             "listening_by_day": timed.listening_by_day(plays), "listening_overall": timed.listening_overall(plays)} | {
        name: getattr(timed, name)(months, s.artists) for name in ("top_artists", "monthly_genres", "monthly_genre_artists")}
    for name, df in found.items():
        dims = {"top_songs": (s.tracks, s.artists, s.albums), "listening_by_day": (s.tracks,), "listening_overall": (s.tracks,)}
        expected = getattr(reports, name)(s.fact, *dims.get(name, (s.tracks, s.artists)))
        assert df.dtypes == expected.dtypes, name
        assert spark_rows(df) == spark_rows(expected), name



def test_kept_rows_are_not_shuffled_again(spark):
    root = os.path.join(data_dir(), "sf0.001")
    silver = clean.clean_plays(read_table(spark, root, "play_log"))
    plays = timed.timed_plays(silver, timed.mixed_lengths(silver, silver.limit(0)))
    months = timed.artist_months(plays).persist()
    library = load_saved(read_table(spark, root, "library_pages")).state.persist()
    try:
        assert months.count() and library.count()
        outside = [df._jdf.queryExecution().executedPlan().toString().split("InMemoryTableScan")[0]
                   for df in (months.groupBy("user_id", "artist_id").count(), clean.clean_saved(library))]
        assert not any("Exchange" in text for text in outside)
    finally:
        months.unpersist()
        library.unpersist()


def test_mixed_lengths_need_only_the_sets_of_attributes(spark):
    silver = clean.clean_plays(made_up_log(spark))
    tracks = star.dim_tracks(silver)
    found = timed.mixed_lengths(star.candidates(silver, "track_id", star.TRACK_ATTRIBUTES), tracks)
    assert [r[0] for r in spark_rows(found)] == ["t1", "t2"]
    assert spark_rows(found) == spark_rows(timed.mixed_lengths(silver, tracks))


def test_kept_poll_items_are_not_shuffled_again(spark):
    root = os.path.join(data_dir(), "sf0.001")
    items = poll_items(read_table(spark, root, "play_polls")).persist()
    try:
        assert items.count()
        none = read_table(spark, root, "play_log").limit(0)
        text = new_items(none, items)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in text.split("InMemoryTableScan")[0]
    finally:
        items.unpersist()
