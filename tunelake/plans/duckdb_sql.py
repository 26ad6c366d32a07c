"""DuckDB statements that compute the refresh and backfill plans independently, by
composing the statements of their steps over the tables each step refreshes."""

from tunelake.operators import duckdb_sql as op_sql
from tunelake.operators.duckdb_sql import REPORTS_CTE, SAVED_STAR_CTE, SILVER_CTE
from tunelake.sources.duckdb_sql import LATEST_DOCS_CTE, LOADED_PLAYS_CTE, SAVED_LIBRARY_CTE, retarget


def _upsert_genres_cte(store: str, ids: str, out: str) -> str:
    return f"""
{out}_batch AS (
  SELECT d.artist_id, d.name AS artist_name, d.genres[1] AS artist_genre,
         CAST(d.fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_updated_datetime_utc
  FROM latest_docs d JOIN {ids} p ON d.artist_id = p.artist_id),
{out} AS (
  SELECT coalesce(b.artist_id, s.artist_id) AS artist_id,
         CASE WHEN b.artist_id IS NOT NULL THEN b.artist_name ELSE s.artist_name END AS artist_name,
         coalesce(b.artist_genre, s.artist_genre) AS artist_genre,
         CASE WHEN b.artist_id IS NOT NULL THEN b.last_updated_datetime_utc
              ELSE s.last_updated_datetime_utc END AS last_updated_datetime_utc
  FROM {store} s FULL OUTER JOIN {out}_batch b ON s.artist_id = b.artist_id)"""


REFRESHED_LISTENING_CTE = (
    LOADED_PLAYS_CTE + ","
    + retarget(LATEST_DOCS_CTE, {"play_log": "loaded_play_log"}) + ","
    + _upsert_genres_cte("genre_store", "played_ids", "refreshed_genres") + """,
refreshed_images AS (
  SELECT * FROM image_store WHERE artist_id NOT IN (SELECT artist_id FROM played_ids
                                                    WHERE artist_id IN (SELECT artist_id FROM latest_docs))
  UNION ALL
  SELECT d.artist_id, d.images[1].url, CAST(d.fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP)
  FROM latest_docs d JOIN played_ids p ON d.artist_id = p.artist_id),"""
    + retarget(REPORTS_CTE.replace("{n}", "3"),
               {"play_log": "loaded_play_log", "genre_store": "refreshed_genres",
                "image_store": "refreshed_images"}))

LISTENING_REFRESH = "WITH " + REFRESHED_LISTENING_CTE + "\nSELECT * FROM artists_with_previews"

SAVED_LIBRARY_REFRESH = (
    "WITH " + SAVED_LIBRARY_CTE + "," + LATEST_DOCS_CTE.split("played_ids AS")[0] + """
saved_ids AS (
  SELECT DISTINCT trim(artist_id, ' ') AS artist_id FROM saved_library
  WHERE artist_id IS NOT NULL AND trim(artist_id, ' ') <> ''),"""
    + _upsert_genres_cte("saved_genre_store", "saved_ids", "refreshed_saved_genres") + ","
    + retarget(SAVED_STAR_CTE, {"saved_genre_store": "refreshed_saved_genres"})
    + "\nSELECT * FROM saved_diversity")

METADATA_BACKFILL = "WITH " + SAVED_LIBRARY_CTE + ", " + LATEST_DOCS_CTE + """
SELECT 'genre_store' AS table_name, d.artist_id FROM latest_docs d
WHERE d.artist_id IN (SELECT artist_id FROM play_log WHERE artist_id IS NOT NULL)
  AND d.artist_id NOT IN (SELECT artist_id FROM genre_store)
UNION ALL
SELECT 'saved_genre_store', d.artist_id FROM latest_docs d
WHERE d.artist_id IN (SELECT artist_id FROM saved_library WHERE artist_id IS NOT NULL)
  AND d.artist_id NOT IN (SELECT artist_id FROM saved_genre_store)
UNION ALL
SELECT 'image_store', d.artist_id FROM latest_docs d
WHERE d.artist_id IN (SELECT artist_id FROM play_log WHERE artist_id IS NOT NULL)
  AND d.artist_id NOT IN (SELECT artist_id FROM image_store)
  AND d.images[1].url IS NOT NULL AND d.images[1].url <> ''
"""

DAILY_PLAY_LOADS = "WITH " + LOADED_PLAYS_CTE + """,
days AS (SELECT DISTINCT poll_id, CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS load_date, coalesce(len(items), 0) AS n
         FROM play_polls),
landed AS (SELECT load_date, count(*) AS polls, sum(n) AS delivered FROM days GROUP BY ALL),
good AS (SELECT load_date, count(*) AS loadable FROM ok JOIN days USING (poll_id) GROUP BY ALL),
taken AS (
  SELECT load_date, count(*) AS inserted
  FROM (SELECT poll_id FROM fresh
        QUALIFY row_number() OVER (PARTITION BY user_id, played_at_utc ORDER BY polled_at, poll_id, item_pos) = 1)
  JOIN days USING (poll_id) GROUP BY ALL)
SELECT load_date, polls, CAST(delivered AS BIGINT) AS delivered_items,
       CAST(delivered - coalesce(loadable, 0) AS BIGINT) AS rejected_items, coalesce(inserted, 0) AS inserted_plays,
       coalesce(loadable, 0) - coalesce(inserted, 0) AS known_items,
       CAST((SELECT count(*) FROM play_log) + sum(coalesce(inserted, 0)) OVER (ORDER BY load_date) AS BIGINT) AS stored_plays
FROM landed LEFT JOIN good USING (load_date) LEFT JOIN taken USING (load_date)
"""

INCREMENTAL_REPORTS = "WITH " + LOADED_PLAYS_CTE + "," + retarget(SILVER_CTE, {"play_log": "loaded_play_log"}) + """
SELECT user_id, played_date_local, track_id, artist_id, count(*) AS plays FROM silver_plays GROUP BY ALL
"""

PUBLISH_REPORTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, count(DISTINCT user_id) AS listeners FROM ({sql})" for name, sql in {
        "top_songs": op_sql.TOP_SONGS, "top_artists": op_sql.TOP_ARTISTS, "listening_by_day": op_sql.LISTENING_BY_DAY,
        "listening_overall": op_sql.LISTENING_OVERALL, "monthly_genres": op_sql.MONTHLY_GENRES,
        "monthly_genre_artists": op_sql.MONTHLY_GENRE_ARTISTS, "top_songs_with_previews": op_sql.TOP_SONGS_WITH_PREVIEWS,
        "top_artists_with_previews": op_sql.TOP_ARTISTS_WITH_PREVIEWS, "top_saved_artists": op_sql.TOP_SAVED_ARTISTS,
        "album_diversity": op_sql.ALBUM_DIVERSITY, "saved_genre_summary": op_sql.SAVED_GENRE_SUMMARY}.items())
