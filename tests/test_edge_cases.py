"""Edge cases: empty inputs, odd nested shapes, ties, namesakes, pages after an empty page,
and laws that must hold whatever the partitioning. All values are made up."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tests import builders as b
from tests.compare import spark_rows
from tests.conftest import data_dir
from tunelake.operators import enrich, loads, recap, reports
from tunelake.plans.stars import listening_star
from tunelake.sources import library
from tunelake.sources.polls import flatten_plays
from tunelake.sources.tables import read_table

STAMP = dt.datetime(2025, 3, 1)


def test_every_report_of_an_empty_history_is_empty(spark):
    log = b.empty_log(spark)
    s = listening_star(log, b.genre_store(spark, []), b.image_store(spark, []))
    songs = reports.top_songs(s.fact, s.tracks, s.artists, s.albums)
    top = reports.top_artists(s.fact, s.tracks, s.artists)
    by_day = reports.listening_by_day(s.fact, s.tracks)
    overall = reports.listening_overall(s.fact, s.tracks)
    for df in (songs, top, by_day, overall, reports.monthly_genres(s.fact, s.tracks, s.artists),
               recap.recap_peak_day(by_day), recap.recap_total_minutes(overall),
               recap.recap_all_listeners(s.fact, songs, overall, by_day, top),
               enrich.top_song_per_artist(top, songs, 5), reports.listening_streaks(s.fact)):
        assert df.count() == 0


def test_nested_shapes_flatten_to_null_columns(spark):
    no_artist = b.track("t0", "Zero", None, "b0", 1000, artist_name=None, images=0)
    one_image = b.track("t1", "One", "a1", "b1", 1000, images=1)
    two_artists = ("t2", "Two", 2000, 5, ("https://t/t2",), [("a2", "Bo"), ("a3", "Cy")],
                   ("b2", "Album b2", [(f"https://img/b2/{i}", 64, 64) for i in range(3)]))
    polls = b.polls(spark, [(1, 7, STAMP, [("2025-02-01T00:00:00Z", no_artist),
                                           ("2025-02-01T00:01:00Z", one_image),
                                           ("2025-02-01T00:02:00Z", two_artists),
                                           ("2025-02-01T00:03:00Z", None),
                                           ("not a time", one_image)]),
                            (1, 7, STAMP, [("2025-02-01T00:00:00Z", no_artist),
                                           ("2025-02-01T00:01:00Z", one_image),
                                           ("2025-02-01T00:02:00Z", two_artists),
                                           ("2025-02-01T00:03:00Z", None),
                                           ("not a time", one_image)]),
                            (2, 8, STAMP, []), (3, 8, STAMP, None)])
    got = {r.item_pos: r for r in flatten_plays(polls).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4]
    assert got[0].artist_id is None and got[0].album_art_link is None
    assert got[1].album_art_link is None
    assert (got[2].artist_id, got[2].album_art_link) == ("a2", "https://img/b2/1")
    assert got[3].track_id is None and got[3].song_name is None
    assert got[4].played_at_utc is None
    # Only items with a name and a named first artist load.
    loaded = loads.load_plays(b.empty_log(spark), polls).state.collect()
    assert sorted(r.track_id for r in loaded) == ["t1", "t2"]


def test_two_listeners_with_one_instant_both_load(spark):
    t = b.track("t1", "One", "a1", "b1", 1000)
    polls = b.polls(spark, [(1, 7, STAMP, [("2025-02-01T00:00:00Z", t)]),
                            (2, 8, STAMP, [("2025-02-01T00:00:00Z", t)])])
    assert loads.load_plays(b.empty_log(spark), polls).state.count() == 2


def test_page_after_an_empty_page_is_dropped(spark):
    item = lambda t: ("2025-01-01T00:00:00Z", b.track(t, t, "a1", "b1", 1000))
    at = dt.datetime(2025, 2, 1)
    pages = b.pages(spark, [(7, at, 0, [item("t1"), item("t2")]), (7, at, 2, []),
                            (7, at, 4, [item("t3")]), (8, at, 0, [item("t4")])])
    got = sorted((r.user_id, r.position, r.track_id)
                 for r in library.assemble_saved_pages(pages).collect())
    assert got == [(7, 0, "t1"), (7, 1, "t2"), (8, 0, "t4")]


def test_rank_ties_and_namesake_artists(spark):
    plays = []
    base = dt.datetime(2025, 2, 1)
    # Six artists with equal minutes; two of them share the name "Same".
    names = {"a1": "Same", "a2": "Same", "a3": "C", "a4": "D", "a5": "E", "a6": "F"}
    for i, artist in enumerate(names):
        for j in range(2):
            plays.append(("2025-02-01T%02d:%02d:00Z" % (i, j),
                          b.track(f"t{artist}", f"Song {artist}", artist, "b1", 60000, names[artist])))
    polls = b.polls(spark, [(1, 7, base, plays)])
    log = loads.load_plays(b.empty_log(spark), polls).state
    genres = b.genre_store(spark, [(a, n, "pop", STAMP) for a, n in names.items()])
    s = listening_star(log, genres, b.image_store(spark, []))
    top = reports.top_artists(s.fact, s.tracks, s.artists)
    ranked = [r.artist_id for r in reports.rank_artists(top, 5).orderBy("artist_rank").collect()]
    assert ranked == ["a1", "a2", "a3", "a4", "a5"]
    songs = reports.top_songs(s.fact, s.tracks, s.artists, s.albums)
    per_artist = {r.artist_rank: r.track_id for r in enrich.top_song_per_artist(top, songs, 3).collect()}
    # Both namesakes get the same song: the one with the smaller track id.
    assert per_artist == {1: "ta1", 2: "ta1", 3: "ta3"}


def test_repartitioning_changes_nothing(spark):
    root = os.path.join(data_dir(), "sf0.01")
    log = read_table(spark, root, "play_log")
    genres, images = read_table(spark, root, "genre_store"), read_table(spark, root, "image_store")
    one = listening_star(log.coalesce(1), genres, images)
    many = listening_star(log.repartition(13, "track_id"), genres.repartition(3), images)
    for build in (lambda s: reports.top_songs(s.fact, s.tracks, s.artists, s.albums),
                  lambda s: reports.monthly_genre_artists(s.fact, s.tracks, s.artists)):
        assert spark_rows(build(one)) == spark_rows(build(many))


def test_daily_plays_add_up_to_the_log(spark):
    root = os.path.join(data_dir(), "odd")
    log = read_table(spark, root, "play_log")
    s = listening_star(log, read_table(spark, root, "genre_store"), read_table(spark, root, "image_store"))
    by_day = reports.listening_by_day(s.fact, s.tracks).groupBy("user_id").agg(F.sum("total_plays").alias("n"))
    per_user = log.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    assert spark_rows(by_day) == spark_rows(per_user)
    minutes = [r.total_minutes_listened for r in reports.listening_overall(s.fact, s.tracks).collect()]
    assert all(m is None or isinstance(m, Decimal) for m in minutes)


def test_dimension_keys_are_unique(spark):
    from tunelake.operators import loads as load_ops
    from tunelake.plans.stars import saved_star
    root = os.path.join(data_dir(), "odd")
    s = listening_star(read_table(spark, root, "play_log"), read_table(spark, root, "genre_store"),
                       read_table(spark, root, "image_store"))
    saved = saved_star(load_ops.load_saved(read_table(spark, root, "library_pages")).state,
                       read_table(spark, root, "saved_genre_store"))
    for df, key in [(s.tracks, "track_id"), (s.artists, "artist_id"), (s.albums, "album_id"),
                    (saved.tracks, "track_id"), (saved.artists, "artist_id"), (saved.albums, "album_id")]:
        assert df.count() == df.select(key).distinct().count()
        assert df.where(F.col(key).isNull()).count() == 0


def test_sessions_span_hour_buckets(spark):
    from tunelake.operators.sessions import listening_sessions

    t = b.track("t1", "One", "a1", "b1", 60000)
    at = ["2025-02-01T10:50:00Z", "2025-02-01T11:10:00Z", "2025-02-01T11:35:00Z", "2025-02-01T12:04:59Z",
          "2025-02-01T12:40:00Z", "2025-02-01T12:41:00Z", "2025-02-01T13:11:00Z"]
    polls = b.polls(spark, [(1, 7, STAMP, [(x, t) for x in at])])
    log = loads.load_plays(b.empty_log(spark), polls).state
    s = listening_star(log, b.genre_store(spark, []), b.image_store(spark, []))
    got = sorted((r.session_start, r.session_end, r.plays, r.total_minutes_listened)
                 for r in listening_sessions(log, s.tracks).collect())
    local = lambda h, m, sec=0: dt.datetime(2025, 2, 1, h + 8, m, sec)
    assert got == [(local(10, 50), local(12, 4, 59), 4, Decimal("4.00")),
                   (local(12, 40), local(13, 11), 3, Decimal("3.00"))]
