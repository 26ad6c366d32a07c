"""Runs over lasting state: daily loads, reports kept current and published together, untouched files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from tests.compare import spark_rows
from tests.conftest import data_dir
from tunelake import jobs
from tunelake.operators import loads, reports
from tunelake.operators.constraints import ConstraintViolation
from tunelake.plans import daily, listening, publish
from tunelake.plans.stars import listening_star
from tunelake.plans.store import TableStore
from tunelake.schemas import TABLES
from tunelake.sources.tables import read_table, table_path
from tunelake.streaming import artist_upserts, play_ingest

STAMP = dt.datetime(2025, 1, 1)


def lake(spark, scratch, *bases: str) -> TableStore:
    root = os.path.join(data_dir(), "sf0.001")
    return TableStore(spark, os.path.join(scratch, "lake"), bases={t: table_path(root, t) for t in bases}, schemas=TABLES)


def made_up_polls(spark):
    """Three days of polls. On the last day an earlier play of track t1 lands late, with another length."""
    def play(at, track, ms):
        return f"2025-03-{at}Z", b.track(track, f"Song {track}", "a1", "b1", ms, "Ann")

    bad = ("2025-03-02T11:00:00Z", b.track("t9", None, "a1", "b1", 1000, "Ann"))
    second = (2, 7, dt.datetime(2025, 3, 2, 12), [play("02T10:00:00", "t1", 200_000), play("02T09:00:00", "t2", 90_000), bad])
    return b.polls(spark, [
        (1, 7, dt.datetime(2025, 3, 1, 12), [play("01T10:00:00", "t2", 90_000)]), second, second,
        (3, 8, dt.datetime(2025, 3, 2, 13), None),
        (4, 7, dt.datetime(2025, 3, 4, 12), [play("02T10:00:00", "t1", 200_000), play("01T08:00:00", "t1", 100_000)])])


def test_daily_runs_go_on_after_the_last_finished_day(spark, scratch):
    polls = made_up_polls(spark)
    store = lake(spark, scratch, "play_log")
    size = store.read("play_log").count()
    first = daily.daily_loads(store, polls.where("polled_at < '2025-03-02'"))
    assert first.count() == 1
    again = TableStore(spark, store.root, schemas=TABLES)  # as a new session finds it
    ledger = daily.daily_loads(again, polls)
    assert sorted(tuple(r) for r in ledger.collect()) == [
        (dt.date(2025, 3, 1), 1, 1, 0, 1, 0, size + 1), (dt.date(2025, 3, 2), 2, 3, 1, 2, 0, size + 3),
        (dt.date(2025, 3, 4), 1, 2, 0, 1, 1, size + 4)]
    at_once = loads.load_plays(read_table(spark, os.path.join(data_dir(), "sf0.001"), "play_log"), polls).state
    assert spark_rows(again.read("play_log")) == spark_rows(at_once)
    assert {r.reason for r in again.read("play_quarantine").collect()} == {"no_track_name", "items_missing"}
    files = {t: again.state_paths(t) for t in ("play_log", "play_quarantine", daily.LEDGER)}
    daily.daily_loads(again, polls)
    assert {t: again.state_paths(t) for t in files} == files


def test_a_load_opens_only_the_days_of_its_batch(spark, scratch):
    store = lake(spark, scratch, "play_log")
    store.adopt("play_log")
    day = store.parts("play_log")[40]
    items = store.read("play_log", [day]).select("*", F.lit(False).alias("track_missing"))
    near = listening.plays_near(store, listening.measure(items))
    assert near.count() == items.count()
    assert all(f"_part={day}/" in f for f in near.inputFiles())


@pytest.mark.parametrize("days", [1, 3])
def test_reports_from_the_summary_equal_a_full_rebuild(spark, scratch, days):
    store, root = lake(spark, scratch, "play_log"), os.path.join(data_dir(), "sf0.001")
    polls = made_up_polls(spark).where(F.col("polled_at") < F.lit(dt.datetime(2025, 3, 1 + days, 23)))
    daily.daily_loads(store, polls, summary=True)
    genres, images = read_table(spark, root, "genre_store"), read_table(spark, root, "image_store")
    s = listening_star(store.read("play_log"), genres, images)
    found = daily.current_reports(store, genres, images)
    expected = {"top_songs": reports.top_songs(s.fact, s.tracks, s.artists, s.albums)} | {
        name: getattr(reports, name)(s.fact, s.tracks) for name in ("listening_by_day", "listening_overall")} | {
        name: getattr(reports, name)(s.fact, s.tracks, s.artists) for name in ("top_artists", "monthly_genres", "monthly_genre_artists")}
    assert set(found) == set(expected)
    for name, df in expected.items():
        assert spark_rows(found[name]) == spark_rows(df), name
    assert daily.current_summary(store).agg(F.sum("plays")).first()[0] == store.read("play_log").count()
    seconds = {r.song_duration_sec for r in s.tracks.where("track_id = 't1'").collect()}
    assert [float(x) for x in seconds] == [100.0 if days == 3 else 200.0]


def test_reports_switch_together(spark, scratch):
    root, state = os.path.join(data_dir(), "sf0.001"), os.path.join(scratch, "published")
    found = jobs.publish_reports(spark, root, state=state).collect()
    assert sorted(r.report for r in found) == sorted(publish.REPORTS)
    other = spark.newSession()
    jobs.open_reports(other, state)
    for r in found:
        assert other.table(r.report).count() == r.row_count
    # A catalog that fails while it is read: nothing of the new run may be seen.
    store = TableStore(spark, state, schemas=TABLES)
    store.append("play_log", b.empty_log(spark)) if store.exists("play_log") else store.replace("play_log", b.empty_log(spark))
    for table in ("genre_store", "image_store", "saved_genre_store"):
        store.replace(table, read_table(spark, root, table))
    broken = read_table(spark, root, "preview_hits").withColumn("hit_rank", F.raise_error(F.lit("unavailable")).cast("int"))
    before = {name: store.state_paths(name) for name in publish.REPORTS}
    with pytest.raises(Exception):
        publish.publish_reports(store, broken, read_table(spark, root, "library_pages"))
    assert {name: TableStore(spark, state).state_paths(name) for name in before} == before
    for r in found:
        assert other.table(r.report).count() == r.row_count


def test_every_bronze_write_is_checked(spark, scratch):
    store = lake(spark, scratch)
    store.replace("genre_store", b.genre_store(spark, [("a1", "Ann", "pop", STAMP)]))
    nameless = b.genre_store(spark, [("a2", None, "pop", STAMP)])
    for write in (lambda: store.append("genre_store", nameless), lambda: store.replace("genre_store", nameless),
                  lambda: store.update("genre_store", nameless, loads.upsert_genres)):
        with pytest.raises(ConstraintViolation, match="not_null:artist_name: 1"):
            write()
    twice = b.image_store(spark, [("a1", "x", STAMP), ("a1", "y", STAMP)])
    with pytest.raises(ConstraintViolation, match="pk"):
        store.replace("image_store", twice)
    assert [r.artist_id for r in store.read("genre_store").collect()] == ["a1"] and not store.exists("image_store")


def test_updates_leave_other_parts_alone(spark, scratch):
    store = lake(spark, scratch)
    store.replace("genre_store", b.genre_store(spark, [(f"a{i}", "Ann", "pop", STAMP) for i in range(200)]))
    store.replace("image_store", b.image_store(spark, [("a1", "x", STAMP)]))
    store.replace(artist_upserts.FETCH_TIMES, spark.createDataFrame([], "artist_id string, doc_at timestamp_ntz, genre_at timestamp_ntz"))
    before = set(store.state_paths("genre_store"))
    for batch in range(3):
        docs = b.docs(spark, [("a5", f"Ann {batch}", ["rock"], [], STAMP + dt.timedelta(days=batch))])
        artist_upserts.upsert_batch(store, docs, batch)
        artist_upserts.upsert_batch(store, docs, batch)  # replayed
    after = set(store.state_paths("genre_store"))
    assert len(before) == 16 and len(before - after) == 1
    assert store.read("genre_store").where("artist_id = 'a5'").first().artist_name == "Ann 2"
    assert all(os.path.isdir(p) for p in after)
    store.update("genre_store", store.read("genre_store").limit(9), loads.upsert_genres)  # changes nothing
    assert set(store.state_paths("genre_store")) == after


def test_many_micro_batches_leave_old_files_alone(spark, scratch):
    store = lake(spark, scratch)
    plays = read_table(spark, os.path.join(data_dir(), "sf0.001"), "play_log")
    day = plays.agg(F.max("played_date_utc")).first()[0]
    store.replace("play_log", plays)
    old = set(store.state_paths("play_log"))
    one = plays.where(F.col("played_date_utc") == F.lit(day)).limit(1)
    for i in range(1, 8):
        store.append("play_log", one.withColumn("user_id", F.lit(-i).cast("bigint")))
        store.compact("play_log", most=2)
    assert old <= set(store.state_paths("play_log"))
    assert len(store.state_paths("play_log", [str(day)])) <= 5
    assert store.read("play_log").count() == plays.count() + 7


def test_redelivered_polls_can_be_dropped_by_watermark(spark, scratch):
    """Opt-in: after a restart a known poll is dropped, and so is one that lands too late."""
    def day(n):
        return [(n, 7, dt.datetime(2025, 3, n, 12), [(f"2025-03-{n:02d}T10:00:00Z", b.track(f"t{n}", "x", "a", "b", 1000))])]

    for within, expected in (("3 days", [10, 20, 21]), (None, [2, 10, 20, 21])):
        place = os.path.join(scratch, str(within))
        landing, store = os.path.join(place, "landing"), TableStore(spark, os.path.join(place, "lake"), schemas=TABLES)
        store.replace("play_log", b.empty_log(spark))
        for rows in (day(10), day(20), day(20) + day(21), day(2)):
            b.polls(spark, rows).coalesce(1).write.mode("append").parquet(landing)
            play_ingest.stream_play_ingest(spark, landing, store, os.path.join(place, "progress"), redelivered_within=within)
        assert sorted(r.played_at_utc.day for r in store.read("play_log").collect()) == expected
