"""Stores that outlive a call, replays, and file systems other than the local one."""

import datetime as dt
import os

from tests import builders as b
from tests.compare import spark_rows
from tests.conftest import data_dir
from tunelake import jobs
from tunelake.operators.enrich import search_key
from tunelake.plans import listening, saved
from tunelake.plans.store import TableStore
from tunelake.schemas import TABLES
from tunelake.sources.tables import read_table, table_path


def test_store_sees_its_writes_on_the_default_file_system(spark, scratch):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    spark.sql("SHOW DATABASES").collect()  # the session's warehouse stays where it was
    conf.set("fs.viewfs.mounttable.lake.link./shared", f"file://{scratch}")
    conf.set("fs.defaultFS", "viewfs://lake/")
    try:
        store = TableStore(spark, "/shared/store")  # no scheme: resolved as Spark does
        store.replace("t", spark.range(3).toDF("x"))
        store.append("t", spark.range(3, 5).toDF("x"))
        assert sorted(r.x for r in store.read("t").collect()) == [0, 1, 2, 3, 4]
        assert os.path.isdir(os.path.join(scratch, "store", "t"))
    finally:
        conf.set("fs.defaultFS", before)


def test_replay_of_odd_polls_writes_nothing(spark, scratch):
    """Made-up polls: one without an items list, and one whose two items share an instant."""
    store = TableStore(spark, os.path.join(scratch, "lake"),
                       bases={"play_log": table_path(os.path.join(data_dir(), "sf0.001"), "play_log")}, schemas=TABLES)
    played = "2025-03-01T10:00:00Z"
    polls = b.polls(spark, [(1, 7, dt.datetime(2025, 3, 2), None),
                            (2, 7, dt.datetime(2025, 3, 2), [(played, b.track("tX", "New", "aX", "bX", 1000, "Nu")),
                                                             (played, b.track("tY", "Other", "aX", "bX", 1000, "Nu"))])])
    listening.ingest_plays(store, polls)
    found = sorted(r.reason for r in store.read("play_quarantine").collect())
    paths = {t: store.state_paths(t) for t in ("play_log", "play_quarantine")}
    listening.ingest_plays(store, polls)
    assert found == ["items_missing", "key_conflict"]
    assert {t: store.state_paths(t) for t in paths} == paths


def test_saved_refresh_leaves_the_same_quarantine_and_reports(spark, scratch):
    root = os.path.join(data_dir(), "sf0.001")
    store = TableStore(spark, os.path.join(scratch, "lake"),
                       bases={"saved_genre_store": table_path(root, "saved_genre_store")}, schemas=TABLES)
    args = store, read_table(spark, root, "library_pages"), read_table(spark, root, "artist_docs")
    saved.saved_library_refresh(*args)
    before = {t: spark_rows(store.read(t)) for t in ("saved_quarantine", *saved.PUBLISHED)}
    saved.saved_library_refresh(*args)
    assert {t: spark_rows(store.read(t)) for t in before} == before
    assert spark.table("saved_genre_summary").count() == len(before["saved_genre_summary"])


def test_a_second_run_goes_on_from_the_first(spark, scratch):
    root, state = os.path.join(data_dir(), "sf0.001"), os.path.join(scratch, "lasting")
    first = jobs.load_plays(spark, root, state=state)
    files = first.inputFiles()
    assert first.count() > read_table(spark, root, "play_log").count()
    assert jobs.load_plays(spark, root, state=state).inputFiles() == files


def test_search_keys_are_lowered_letter_by_letter(spark):
    names = spark.createDataFrame([("ΟΔΟΣ ",)], "name string")
    assert names.select(search_key("name")).first()[0] == "οδοσ"
