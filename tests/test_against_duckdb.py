"""Every read-only job equals an independent DuckDB formulation of it, on the regular
tables and on the odd copy (nulls, repeated rows, repeated keys)."""

import os

import pytest

from tests.compare import diff, duck, duck_rows, spark_rows
from tests.conftest import data_dir
from tunelake import jobs
from tunelake.operators import duckdb_sql as op_sql
from tunelake.plans import duckdb_sql as plan_sql
from tunelake.sources import duckdb_sql as src_sql
from tunelake.streaming import duckdb_sql as stream_sql

CASES = {
    "flatten_plays": src_sql.FLATTEN_PLAYS,
    "flatten_saved": src_sql.FLATTEN_SAVED,
    "assemble_saved_pages": src_sql.ASSEMBLE_SAVED_PAGES,
    "plays_after_cursor": src_sql.PLAYS_AFTER_CURSOR,
    "lookup_artist_genres": src_sql.LOOKUP_ARTIST_GENRES,
    "lookup_artist_images": src_sql.LOOKUP_ARTIST_IMAGES,
    "clean_plays": op_sql.CLEAN_PLAYS,
    "clean_genres": op_sql.CLEAN_GENRES,
    "clean_images": op_sql.CLEAN_IMAGES,
    "clean_saved": op_sql.CLEAN_SAVED,
    "fact_plays": op_sql.FACT_PLAYS,
    "dim_tracks": op_sql.DIM_TRACKS,
    "dim_albums": op_sql.DIM_ALBUMS,
    "dim_artists": op_sql.DIM_ARTISTS,
    "fact_saved": op_sql.FACT_SAVED,
    "dim_saved_tracks": op_sql.DIM_SAVED_TRACKS,
    "dim_saved_artists": op_sql.DIM_SAVED_ARTISTS,
    "dim_saved_albums": op_sql.DIM_SAVED_ALBUMS,
    "top_songs": op_sql.TOP_SONGS,
    "top_artists": op_sql.TOP_ARTISTS,
    "listening_by_day": op_sql.LISTENING_BY_DAY,
    "listening_overall": op_sql.LISTENING_OVERALL,
    "listening_by_hour": op_sql.LISTENING_BY_HOUR,
    "listening_streaks": op_sql.LISTENING_STREAKS,
    "artist_discoveries": op_sql.ARTIST_DISCOVERIES,
    "listening_sessions": op_sql.LISTENING_SESSIONS,
    "monthly_genres": op_sql.MONTHLY_GENRES,
    "monthly_genre_artists": op_sql.MONTHLY_GENRE_ARTISTS,
    "genre_diversity": op_sql.GENRE_DIVERSITY,
    "artist_fan_ranks": op_sql.ARTIST_FAN_RANKS,
    "saved_track_plays": src_sql.SAVED_TRACK_PLAYS,
    "library_changes": src_sql.LIBRARY_CHANGES,
    "weekly_track_chart": op_sql.WEEKLY_TRACK_CHART,
    "similar_artists": op_sql.SIMILAR_ARTISTS,
    "recommend_artists": op_sql.RECOMMEND_ARTISTS,
    "artist_history": op_sql.ARTIST_HISTORY,
    "poll_gaps": src_sql.POLL_GAPS,
    "match_previews": op_sql.MATCH_PREVIEWS,
    "enrich_top_songs": op_sql.ENRICH_TOP_SONGS,
    "top_song_per_artist": op_sql.TOP_SONG_PER_ARTIST,
    "enrich_top_artists": op_sql.ENRICH_TOP_ARTISTS,
    "top_songs_with_previews": op_sql.TOP_SONGS_WITH_PREVIEWS,
    "top_artists_with_previews": op_sql.TOP_ARTISTS_WITH_PREVIEWS,
    "recap_unique_songs": op_sql.RECAP_UNIQUE_SONGS,
    "recap_top_songs": op_sql.RECAP_TOP_SONGS,
    "recap_top_artists": op_sql.RECAP_TOP_ARTISTS,
    "recap_daily_series": op_sql.RECAP_DAILY_SERIES,
    "recap_peak_day": op_sql.RECAP_PEAK_DAY,
    "recap_total_minutes": op_sql.RECAP_TOTAL_MINUTES,
    "recap_all_listeners": op_sql.RECAP_ALL_LISTENERS,
    "top_saved_artists": op_sql.TOP_SAVED_ARTISTS,
    "album_diversity": op_sql.ALBUM_DIVERSITY,
    "saved_genre_summary": op_sql.SAVED_GENRE_SUMMARY,
}

FOLDERS = os.environ.get("TUNELAKE_TEST_FOLDERS", "sf0.01,odd").split(",")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_duckdb(spark, name, folder):
    root = os.path.join(data_dir(), folder)
    got = spark_rows(getattr(jobs, name)(spark, root))
    want = duck_rows(duck(root), CASES[name])
    assert got == want, diff(got, want)

WRITING = {
    "daily_play_loads": plan_sql.DAILY_PLAY_LOADS,
    "incremental_reports": plan_sql.INCREMENTAL_REPORTS,
    "publish_reports": plan_sql.PUBLISH_REPORTS,
    "load_plays": src_sql.LOAD_PLAYS,
    "validate_polls": src_sql.VALIDATE_POLLS,
    "load_saved": src_sql.LOAD_SAVED,
    "stage_csv_roundtrip": src_sql.FLATTEN_PLAYS,
    "check_constraints": op_sql.CHECK_CONSTRAINTS,
    "upsert_genres": op_sql.UPSERT_GENRES,
    "upsert_images": op_sql.UPSERT_IMAGES,
    "backfill_play_genres": op_sql.BACKFILL_PLAY_GENRES,
    "backfill_saved_genres": op_sql.BACKFILL_SAVED_GENRES,
    "backfill_images": op_sql.BACKFILL_IMAGES,
    "metadata_backfill": plan_sql.METADATA_BACKFILL,
    "listening_refresh": plan_sql.LISTENING_REFRESH,
    "saved_library_refresh": plan_sql.SAVED_LIBRARY_REFRESH,
    "stream_play_ingest": src_sql.LOAD_PLAYS,
    "stream_daily_totals": stream_sql.STREAM_DAILY_TOTALS,
    "stream_artist_upserts": stream_sql.STREAM_ARTIST_UPSERTS,
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(WRITING))
def test_writing_job_equals_duckdb(spark, name, folder):
    root = os.path.join(data_dir(), folder)
    got = spark_rows(getattr(jobs, name)(spark, root))
    want = duck_rows(duck(root), WRITING[name])
    assert got == want, diff(got, want)


SESSION_ZONE_SENSITIVE = ["flatten_plays", "flatten_saved", "clean_plays", "clean_saved", "lookup_artist_genres",
                          "plays_after_cursor", "listening_by_day", "listening_by_hour", "listening_sessions",
                          "validate_polls", "load_plays", "stream_artist_upserts", "upsert_images",
                          "recap_peak_day", "stage_csv_roundtrip", "artist_history", "poll_gaps", "weekly_track_chart"]


@pytest.mark.parametrize("name", SESSION_ZONE_SENSITIVE)
def test_jobs_ignore_the_session_zone(spark, name):
    root = os.path.join(data_dir(), "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark_rows(getattr(jobs, name)(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = duck_rows(duck(root), CASES.get(name) or WRITING[name])
    assert got == want, diff(got, want)
