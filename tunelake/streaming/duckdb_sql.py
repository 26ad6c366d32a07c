"""DuckDB statements for the final state of the streaming jobs, computed in one batch."""

from tunelake.operators.duckdb_sql import SILVER_CTE, local, minutes
from tunelake.sources.duckdb_sql import LOADED_PLAYS_CTE

STREAM_DAILY_TOTALS = "WITH " + LOADED_PLAYS_CTE + "," + SILVER_CTE + f"""
SELECT f.user_id, CAST({local('f.played_at_utc')} AS DATE) AS played_date_local,
       CAST(count(*) AS BIGINT) AS total_plays, {minutes('t.song_h')} AS total_minutes_listened
FROM firsts f LEFT JOIN dim_tracks t ON trim(f.track_id, ' ') = t.track_id
GROUP BY ALL
"""

STREAM_ARTIST_UPSERTS = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC) AS rn
                 FROM artist_docs) WHERE rn = 1),
latest_genre AS (
  SELECT * FROM (SELECT artist_id, genres[1] AS genre,
                        row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC) AS rn
                 FROM artist_docs WHERE genres[1] IS NOT NULL) WHERE rn = 1)
SELECT coalesce(l.artist_id, s.artist_id) AS artist_id,
       CASE WHEN l.artist_id IS NOT NULL THEN l.name ELSE s.artist_name END AS artist_name,
       CASE WHEN g.artist_id IS NOT NULL THEN g.genre ELSE s.artist_genre END AS artist_genre,
       CASE WHEN l.artist_id IS NOT NULL THEN CAST(l.fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP)
            ELSE s.last_updated_datetime_utc END AS last_updated_datetime_utc
FROM genre_store s FULL OUTER JOIN latest l ON s.artist_id = l.artist_id
LEFT JOIN latest_genre g ON g.artist_id = coalesce(l.artist_id, s.artist_id)
"""
