"""A small listening history whose every report value was worked out by hand.

Covers the local month boundary, half-up rounding ties, space trimming, a replayed key,
a sentinel genre, an artist without a genre row, a play without ids, and saves that
collide on one instant. All values are made up.
"""

import datetime as dt
from decimal import Decimal

import pytest

from tests import builders as b
from tunelake.operators import backfill, enrich, loads, recap, reports
from tunelake.plans.stars import listening_star, saved_star

STAMP = dt.datetime(2025, 3, 1)


@pytest.fixture(scope="module")
def world(spark):
    t1 = b.track("t1", "One", "a1", "b1", 180005, "Ann")
    t1_padded = b.track(" t1 ", "One", "a1", "b1", 180005, "Ann")
    t9 = b.track("t9", "Changed", "a1", "b1", 1, "Ann")
    t2 = b.track("t2", "Two", "a2", "b2", 240000, "Bo")
    t3 = b.track("t3", "Three", "a3", "b3", 60300, "Dee")
    local = b.track(None, "Local", None, None, 100000, "Someone")
    polls = b.polls(spark, [
        (1, 7, dt.datetime(2025, 2, 1), [("2025-01-31T15:59:59.999Z", t1), ("2025-01-31T16:00:00Z", t1_padded)]),
        (2, 7, dt.datetime(2025, 2, 3), [("2025-01-31T16:00:00+00:00", t9), ("2025-02-01T01:00:00Z", t2),
                                         ("2025-02-01T02:00:00Z", t3), ("2025-02-02T03:00:00Z", local)]),
    ])
    genres = b.genre_store(spark, [("a1", "Ann", "pop", STAMP), ("a2", "Bo", "NaN", STAMP),
                                   ("a9", "Cy", "jazz", STAMP)])
    images = b.image_store(spark, [("a1", "https://img/a1", STAMP)])
    log = loads.load_plays(b.empty_log(spark), polls).state
    s = listening_star(log, genres, images)
    save = lambda day, t, a, al: (f"2025-01-0{day}T00:00:00Z", b.track(t, t.upper(), a, al, 1000, "N"))
    pages = b.pages(spark, [(7, dt.datetime(2025, 2, 1), 0, [save(1, "t1", "a1", "b1"), save(1, "t2", "a2", "b2"),
                                                              save(2, "t4", "a1", "b4"), save(3, "t5", "a1", "b4"),
                                                              save(4, "t3", "a3", "b3")]),
                            (7, dt.datetime(2025, 2, 1), 50, [])])
    saved = saved_star(loads.load_saved(pages).state, genres)
    return {"log": log, "star": s, "saved": saved, "genres": genres, "images": images}


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_load_keeps_stored_and_first_rows(world):
    log = world["log"].collect()
    assert len(log) == 5
    assert "t9" not in {r.track_id for r in log}


def test_top_songs(world):
    s = world["star"]
    got = rows(reports.top_songs(s.fact, s.tracks, s.artists, s.albums),
               "track_id", "play_count", "total_minutes_listened", "artist_name")
    assert got == sorted([("t1", 2, Decimal("6.00"), "Ann"), ("t2", 1, Decimal("4.00"), "Bo"),
                          ("t3", 1, Decimal("1.01"), None), (None, 1, None, None)], key=repr)


def test_top_artists(world):
    s = world["star"]
    got = rows(reports.top_artists(s.fact, s.tracks, s.artists), "artist_id", "total_minutes_listened")
    assert got == [("a1", Decimal("6.00")), ("a2", Decimal("4.00"))]


def test_listening_by_day_and_totals(world):
    s = world["star"]
    by_day = reports.listening_by_day(s.fact, s.tracks)
    got = [(str(r.played_date_local), r.total_plays, r.total_minutes_listened)
           for r in reports.listening_by_day_ordered(by_day).collect()]
    assert got == [("2025-02-01", 3, Decimal("8.01")), ("2025-01-31", 1, Decimal("3.00")),
                   ("2025-02-02", 1, None)]
    overall = reports.listening_overall(s.fact, s.tracks)
    assert overall.collect()[0].total_minutes_listened == Decimal("11.01")
    assert recap.recap_total_minutes(overall).collect()[0].total_minutes_listened == 12
    songs = reports.top_songs(s.fact, s.tracks, s.artists, s.albums)
    assert recap.recap_unique_songs(songs).collect()[0].total_unique_songs == 4
    assert recap.recap_peak_day(by_day).collect()[0].day == "2025-02-01"


def test_monthly_genres(world):
    s = world["star"]
    got = rows(reports.monthly_genres(s.fact, s.tracks, s.artists),
               "month", "artist_genre", "plays", "total_minutes_listened")
    assert got == sorted([(dt.date(2025, 1, 1), "pop", 1, Decimal("3.00")),
                          (dt.date(2025, 2, 1), "Unknown", 1, Decimal("4.00")),
                          (dt.date(2025, 2, 1), "pop", 1, Decimal("3.00"))], key=repr)


def test_saved_reports(world):
    s = world["saved"]
    got = rows(reports.album_diversity(s.fact, s.artists), "artist_id", "artist_name",
               "total_saved_songs", "total_saved_albums")
    assert got == [("a1", "Ann", 3, 2), ("a3", None, 1, 1)]
    summary = rows(reports.saved_genre_summary(s.fact, s.artists), "genre", "song_count", "total_genres")
    # Only a1 of the listener's saved artists has a dimension row, so one genre.
    assert summary == [("Unknown", 1, 1), ("pop", 3, 1)]


def test_backfill_missing_ids(world):
    genres = backfill.missing_artist_ids(world["log"], world["genres"])
    images = backfill.missing_artist_ids(world["log"], world["images"])
    assert {r.artist_id for r in genres.collect()} == {"a3"}
    assert {r.artist_id for r in images.collect()} == {"a2", "a3"}


def test_preview_matching(spark, world):
    s = world["star"]
    catalog = b.hits(spark, [("t1", " one\t", "ANN", 2, ["https://p/t1"]),
                             ("t1b", "One", "Ann", 1, ["", "https://p/t1b"]),
                             ("t2", "Two", "Bo", 1, [])])
    songs = reports.top_songs(s.fact, s.tracks, s.artists, s.albums)
    got = rows(enrich.enrich_top_songs(songs, catalog), "track_id", "audio_preview_url")
    # t1 first hits another release (rank 1), so no link; t2 hits itself with no link.
    assert got == [("t1", None), ("t2", None), ("t3", None)]
    matched = rows(enrich.match_previews(world["log"], catalog), "query_song", "track_id", "preview_url")
    assert ("One", "t1b", None) in matched and ("Three", None, None) in matched
