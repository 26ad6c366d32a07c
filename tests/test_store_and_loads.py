"""Versioned store semantics, upsert rules, constraint gating and replay idempotence."""

import datetime as dt
import os

import pytest

from tests import builders as b
from tests.compare import spark_rows
from tests.conftest import data_dir
from tunelake.operators import loads
from tunelake.operators.constraints import ConstraintViolation, check_constraints, gate
from tunelake.plans import listening, saved
from tunelake.plans.store import TableStore
from tunelake.schemas import TABLES
from tunelake.sources.tables import read_table, table_path

STAMP = dt.datetime(2025, 1, 1)
LATER = dt.datetime(2025, 2, 1)


def test_store_reads_latest_full_plus_later_appends(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "s"))
    store.replace("t", spark.createDataFrame([(1,)], "x int"))
    store.append("t", spark.createDataFrame([(2,)], "x int"))
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2]
    store.replace("t", spark.createDataFrame([(3,)], "x int"))
    with store.together(job=1):
        store.append("t", spark.createDataFrame([(4,)], "x int"))
    assert sorted(r.x for r in store.read("t").collect()) == [3, 4]
    assert store.progress("job") == 1 and store.progress("other") is None
    # A write cut short is in no record and never read.
    spark.createDataFrame([(9,)], "x int").write.parquet(os.path.join(scratch, "s", "t", "unfinished"))
    assert sorted(r.x for r in store.read("t").collect()) == [3, 4]
    assert os.path.join(scratch, "s", "t", "unfinished") in store.leftovers()


def test_upsert_genres_keeps_stored_genre_over_null(spark):
    store = b.genre_store(spark, [("a1", "Ann", "pop", STAMP), ("a2", "Bo", "rock", STAMP),
                                  (" a3", "Cy", "jazz", STAMP)])
    batch = b.genre_store(spark, [("a1", "Ann B", None, LATER), ("a2", "Bo", "", LATER),
                                  ("a3", "Cy", "folk", LATER)])
    got = {r.artist_id: (r.artist_name, r.artist_genre, r.last_updated_datetime_utc)
           for r in loads.upsert_genres(store, batch).collect()}
    assert got == {"a1": ("Ann B", "pop", LATER), "a2": ("Bo", "", LATER),
                   " a3": ("Cy", "jazz", STAMP), "a3": ("Cy", "folk", LATER)}
    assert spark_rows(loads.upsert_genres(store, batch.limit(0))) == spark_rows(store)


def test_upsert_images_null_link_clears(spark):
    store = b.image_store(spark, [("a1", "https://img/a1", STAMP)])
    batch = b.image_store(spark, [("a1", None, LATER), ("a2", "https://img/a2", LATER)])
    got = {r.artist_id: r.artist_image_link for r in loads.upsert_images(store, batch).collect()}
    assert got == {"a1": None, "a2": "https://img/a2"}


def test_replace_artist_previews_per_listener(spark):
    schema = "user_id long, artist_rank int, track_id string, audio_preview_url string"
    store = spark.createDataFrame([(1, 1, "t1", "u1"), (1, 2, "t2", None), (2, 1, "t9", "u9")], schema)
    batch = spark.createDataFrame([(1, 1, "t5", None)], schema)
    got = sorted(tuple(r) for r in loads.replace_artist_previews(store, batch).collect())
    assert got == [(1, 1, "t5", None), (2, 1, "t9", "u9")]
    assert sorted(tuple(r) for r in loads.replace_artist_previews(store, batch.limit(0)).collect()) == \
        sorted(tuple(r) for r in store.collect())


def test_gate_refuses_key_violations(spark):
    genres = b.genre_store(spark, [("a1", "Ann", "pop", STAMP), ("a1", "Ann", "pop", STAMP),
                                   (" a2", "Bo", None, STAMP), ("a2", "Bo", None, STAMP)])
    report = check_constraints({"genre_store": genres}, [("genre_store", "pk", ["artist_id"]),
                                                         ("genre_store", "trimmed_unique", ["artist_id"])])
    got = {r.rule: r.violations for r in report.collect()}
    assert got == {"pk": 2, "trimmed_unique": 4}
    with pytest.raises(ConstraintViolation):
        gate(report, "genre_store")


def test_listening_refresh_replay_changes_nothing(spark, scratch):
    root = os.path.join(data_dir(), "sf0.001")
    store = TableStore(spark, os.path.join(scratch, "lake"),
                       bases={t: table_path(root, t) for t in ("play_log", "genre_store", "image_store")},
                       schemas=TABLES)
    args = [read_table(spark, root, t) for t in ("play_polls", "artist_docs", "preview_hits")]
    first = spark_rows(listening.listening_refresh(store, *args))
    states = {t: spark_rows(store.read(t)) for t in listening.PUBLISHED}
    log_versions = store.state_paths("play_log")
    second = spark_rows(listening.listening_refresh(store, *args))
    assert first == second
    assert store.state_paths("play_log") == log_versions
    for t in listening.PUBLISHED:
        assert spark_rows(store.read(t)) == states[t], t
    # The published views show the refreshed state.
    assert spark.table("fact_plays").count() == store.read("play_log").count()


def test_saved_refresh_twice_same_state(spark, scratch):
    root = os.path.join(data_dir(), "sf0.001")
    store = TableStore(spark, os.path.join(scratch, "lake"),
                       bases={"saved_genre_store": table_path(root, "saved_genre_store")}, schemas=TABLES)
    pages, docs = read_table(spark, root, "library_pages"), read_table(spark, root, "artist_docs")
    first = spark_rows(saved.saved_library_refresh(store, pages, docs))
    genres = spark_rows(store.read("saved_genre_store"))
    assert spark_rows(saved.saved_library_refresh(store, pages, docs)) == first
    assert spark_rows(store.read("saved_genre_store")) == genres


def test_publish_to_a_catalog_database(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "s"))
    store.replace("t", spark.createDataFrame([(1, "a")], "x int, y string"))
    store.append("t", spark.createDataFrame([(2, "b")], "x int, y string"))
    store.publish(["t"], database="tunelake_published")
    assert sorted(tuple(r) for r in spark.table("tunelake_published.t").collect()) == [(1, "a"), (2, "b")]
    store.replace("t", spark.createDataFrame([(3, "c")], "x int, y string"))
    store.publish(["t"], database="tunelake_published")
    assert [tuple(r) for r in spark.table("tunelake_published.t").collect()] == [(3, "c")]


def test_a_refresh_cut_short_leaves_the_published_state(spark, scratch):
    from pyspark.sql import functions as F

    root = os.path.join(data_dir(), "sf0.001")
    store = TableStore(spark, os.path.join(scratch, "lake"),
                       bases={t: table_path(root, t) for t in ("play_log", "genre_store", "image_store")},
                       schemas=TABLES)
    polls, docs, hits = (read_table(spark, root, t) for t in ("play_polls", "artist_docs", "preview_hits"))
    listening.listening_refresh(store, polls, docs, hits)
    published = spark.table("fact_plays").count()
    # Made-up new polls, and a preview catalog that fails while it is read.
    extra = b.polls(spark, [(990001, 7, dt.datetime(2025, 3, 2),
                             [("2025-03-01T10:00:00Z", b.track("tX", "New", "aX", "bX", 1000, "Nu"))])])
    broken = hits.withColumn("hit_rank", F.when(F.lit(True), F.raise_error(F.lit("catalog unavailable"))))
    with pytest.raises(Exception):
        listening.listening_refresh(store, polls.unionByName(extra), docs, broken)
    assert store.read("play_log").count() == published + 1
    assert spark.table("fact_plays").count() == published
    assert spark.table("play_log").count() == published


def test_artist_preview_report_flags_a_track_used_twice(spark):
    from tunelake.operators.constraints import ARTIST_PREVIEW_RULES

    schema = "user_id long, artist_rank int, track_id string, audio_preview_url string"
    previews = spark.createDataFrame([(1, 1, "t1", None), (1, 2, "t1", None), (1, 3, "t2", "u"),
                                      (2, 1, "t1", None)], schema)
    got = {r.rule: r.violations for r in check_constraints({"artist_previews": previews},
                                                           ARTIST_PREVIEW_RULES).collect()}
    assert got == {"pk": 0, "not_null:track_id": 0, "unique:user_id,track_id": 2}
    gate(check_constraints({"artist_previews": previews}, ARTIST_PREVIEW_RULES), "artist_previews")
