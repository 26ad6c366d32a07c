"""Physical plans stay on the JVM, prune columns at the scan and limit windows early."""

import os

import pytest

from tests.conftest import data_dir
from tunelake import jobs
from tunelake.operators import enrich, reports
from tunelake.operators.loads import load_saved
from tunelake.plans.stars import listening_star
from tunelake.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["top_songs", "top_artists", "listening_by_day", "monthly_genres",
                                  "recap_all_listeners", "top_artists_with_previews", "load_saved",
                                  "flatten_plays", "match_previews"])
def test_no_python_in_relational_jobs(spark, name):
    root = os.path.join(data_dir(), "sf0.001")
    text = plan(getattr(jobs, name)(spark, root))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_per_listener_is_limited_before_the_shuffle(spark):
    root = os.path.join(data_dir(), "sf0.001")
    text = jobs.top_artists_with_previews(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text


def test_scan_reads_only_needed_columns(spark):
    root = os.path.join(data_dir(), "sf0.001")
    df = jobs.listening_overall(spark, root)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
             if "FileScan parquet" in line and "play_log" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: ")[1]
        assert "song_name" not in schema and "album_art_link" not in schema


# The jobs of these return what they stored.
STORED = {
    "dim_tracks": lambda s, hits: s.tracks, "dim_albums": lambda s, hits: s.albums,
    "enrich_top_songs": lambda s, hits: enrich.enrich_top_songs(reports.top_songs(s.fact, s.tracks, s.artists, s.albums), hits)}


def _executed(spark, name):
    root = os.path.join(data_dir(), "sf0.001")
    if name in STORED:
        log, genres, images, hits = (read_table(spark, root, t) for t in ("play_log", "genre_store", "image_store", "preview_hits"))
        return plan(STORED[name](listening_star(log, genres, images), hits))
    return getattr(jobs, name)(spark, root)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["plays_after_cursor", "enrich_top_songs", "recap_top_songs"])
def test_per_listener_limits_run_before_the_shuffle(spark, name):
    text = _executed(spark, name)
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("name", ["dim_tracks", "dim_albums", "dim_saved_tracks"])
def test_dimension_survivors_combine_on_the_map_side(spark, name):
    text = _executed(spark, name)
    assert "partial_min" in text
    assert "Window [" not in text


@pytest.mark.parametrize(("name", "scans"), [("top_songs", 3), ("check_constraints", 2)])
def test_play_log_is_scanned_few_times(spark, name, scans):
    text = _executed(spark, name).split("== Initial Plan ==")[0]
    found = [line for line in text.splitlines() if "FileScan parquet" in line and "play_log" in line]
    assert len(found) <= scans


@pytest.mark.parametrize("name", ["dim_tracks", "dim_albums"])
def test_play_log_is_not_sorted_for_dimensions(spark, name):
    lines = _executed(spark, name).splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line)
    first = next(line for line in reversed(lines[:scan]) if "Aggregate(" in line)
    assert "HashAggregate(" in first and "ObjectHash" not in first


def test_saved_items_are_shuffled_once(spark):
    pages = read_table(spark, os.path.join(data_dir(), "sf0.001"), "library_pages")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(load_saved(pages).state)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The items by listener; the other two hold one small row for each snapshot.
    assert text.count("Exchange hashpartitioning(") == 3
