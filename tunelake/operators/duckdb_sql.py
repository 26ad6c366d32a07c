"""DuckDB statements that compute the cleansing, star and report jobs independently, over
tables registered as views under their names. Tests run them next to the Spark jobs.

Track lengths are kept as integer hundredths of a second, ``(ms + 5) // 10``, and minutes
as ``(sum(hundredths) + 30) // 60`` hundredths of a minute, so every rounding is exact and
half up. Dimension survivors are chosen with ``row_number`` windows.
"""

from tunelake.sources.duckdb_sql import LATEST_DOCS_CTE, SAVED_LIBRARY_CTE, WS

TZ = "Asia/Kuala_Lumpur"


def local(col: str) -> str:
    return f"CAST(({col} AT TIME ZONE 'UTC') AT TIME ZONE '{TZ}' AS TIMESTAMP)"


def minutes(hundredths: str) -> str:
    return f"((sum({hundredths}) + 30) // 60) / 100.0"


def seconds(hundredths: str) -> str:
    return f"{hundredths} / 100.0"


def strip(col: str) -> str:
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


SILVER_CTE = f"""
silver_plays AS (
  SELECT user_id, {local('played_at_utc')} AS played_at_local,
         CAST({local('played_at_utc')} AS DATE) AS played_date_local,
         strftime({local('played_at_utc')}, '%H:%M:%S') AS played_time_local,
         trim(track_id, ' ') AS track_id, trim(song_name, ' ') AS song_name,
         (song_duration_ms + 5) // 10 AS song_h, song_link,
         trim(artist_id, ' ') AS artist_id, trim(artist_name, ' ') AS artist_name,
         trim(album_id, ' ') AS album_id, trim(album_name, ' ') AS album_name, album_art_link,
         {local('last_updated_datetime_utc')} AS dwh_create_date
  FROM play_log),
silver_genres AS (
  SELECT trim(artist_id, ' ') AS artist_id, trim(artist_name, ' ') AS artist_name,
         CASE WHEN trim(artist_genre, ' ') IS NULL OR trim(artist_genre, ' ') IN ('', 'NaN')
              THEN 'Unknown' ELSE trim(artist_genre, ' ') END AS artist_genre,
         {local('last_updated_datetime_utc')} AS dwh_create_date
  FROM (SELECT *, row_number() OVER (PARTITION BY trim(artist_id, ' ')
                                     ORDER BY last_updated_datetime_utc DESC, artist_id) AS rn
        FROM genre_store) WHERE rn = 1),
silver_images AS (
  SELECT trim(artist_id, ' ') AS artist_id, trim(artist_image_link, ' ') AS artist_image_link,
         {local('last_updated_datetime_utc')} AS dwh_create_date
  FROM (SELECT *, row_number() OVER (PARTITION BY trim(artist_id, ' ')
                                     ORDER BY last_updated_datetime_utc DESC, artist_id) AS rn
        FROM image_store) WHERE rn = 1),
fact AS (SELECT user_id, track_id, artist_id, album_id, played_at_local, played_date_local,
                played_time_local, dwh_create_date FROM silver_plays),
dim_tracks AS (
  SELECT track_id, song_name, artist_id, album_id, song_h FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY played_at_local, user_id) AS rn
    FROM silver_plays WHERE track_id IS NOT NULL) WHERE rn = 1),
dim_albums AS (
  SELECT album_id, album_name, album_art_link FROM (
    SELECT *, row_number() OVER (PARTITION BY album_id ORDER BY played_at_local, user_id) AS rn
    FROM silver_plays WHERE album_id IS NOT NULL) WHERE rn = 1),
dim_artists AS (
  SELECT g.artist_id, g.artist_name, g.artist_genre, i.artist_image_link
  FROM silver_genres g LEFT JOIN silver_images i ON g.artist_id = i.artist_id)
"""

REPORTS_CTE = SILVER_CTE + f""",
top_songs AS (
  SELECT f.user_id, t.track_id, t.song_name, a.artist_name, t.album_id, b.album_art_link,
         CAST(count(*) AS BIGINT) AS play_count, {minutes('t.song_h')} AS total_minutes_listened,
         a.artist_image_link
  FROM fact f LEFT JOIN dim_tracks t ON f.track_id = t.track_id
  LEFT JOIN dim_artists a ON t.artist_id = a.artist_id
  LEFT JOIN dim_albums b ON t.album_id = b.album_id
  GROUP BY f.user_id, t.track_id, t.song_name, a.artist_name, t.album_id, b.album_art_link,
           a.artist_image_link),
top_artists AS (
  SELECT f.user_id, a.artist_id, a.artist_name, {minutes('t.song_h')} AS total_minutes_listened,
         a.artist_image_link
  FROM fact f JOIN dim_tracks t ON f.track_id = t.track_id
  JOIN dim_artists a ON f.artist_id = a.artist_id
  GROUP BY f.user_id, a.artist_id, a.artist_name, a.artist_image_link),
by_day AS (
  SELECT f.user_id, f.played_date_local, CAST(count(*) AS BIGINT) AS total_plays,
         {minutes('t.song_h')} AS total_minutes_listened
  FROM fact f LEFT JOIN dim_tracks t ON f.track_id = t.track_id
  GROUP BY f.user_id, f.played_date_local),
overall AS (
  SELECT u.user_id, m.total_minutes_listened
  FROM (SELECT DISTINCT user_id FROM fact) u
  LEFT JOIN (SELECT f.user_id, {minutes('t.song_h')} AS total_minutes_listened
             FROM fact f JOIN dim_tracks t ON f.track_id = t.track_id GROUP BY f.user_id) m
  ON u.user_id = m.user_id),
first_hits AS (
  SELECT * FROM (
    SELECT lower({strip('song_name')}) AS k_song, lower({strip('artist_name')}) AS k_artist,
           track_id AS hit_track_id, song_name AS hit_song_name,
           nullif(preview_urls[1], '') AS preview_url,
           row_number() OVER (PARTITION BY lower({strip('song_name')}), lower({strip('artist_name')})
                              ORDER BY hit_rank, track_id) AS rn
    FROM preview_hits
    WHERE song_name IS NOT NULL AND artist_name IS NOT NULL) WHERE rn = 1),
song_previews AS (
  SELECT s.user_id, s.track_id,
         CASE WHEN h.hit_track_id = s.track_id THEN h.preview_url END AS audio_preview_url
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY play_count DESC, track_id) AS rn
        FROM top_songs WHERE track_id IS NOT NULL) s
  LEFT JOIN first_hits h ON h.k_song = lower({strip('s.song_name')})
                        AND h.k_artist = lower({strip('s.artist_name')})
  WHERE s.rn <= 5),
ranked_artists AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id
                 ORDER BY total_minutes_listened DESC NULLS LAST, artist_id) AS INTEGER) AS artist_rank
  FROM top_artists),
song_per_artist AS (
  SELECT user_id, artist_rank, track_id, song_name, artist_name FROM (
    SELECT r.user_id, r.artist_rank, s.track_id, s.song_name, s.artist_name,
           row_number() OVER (PARTITION BY r.user_id, r.artist_rank
                              ORDER BY s.play_count DESC, s.track_id) AS rn
    FROM ranked_artists r JOIN top_songs s
      ON s.user_id = r.user_id AND s.artist_name = r.artist_name AND s.track_id IS NOT NULL
    WHERE r.artist_rank <= {{n}}) WHERE rn = 1),
artist_previews AS (
  SELECT p.user_id, p.artist_rank, p.track_id, p.song_name, p.artist_name,
         CASE WHEN h.hit_track_id = p.track_id THEN h.preview_url END AS audio_preview_url
  FROM song_per_artist p
  LEFT JOIN first_hits h ON h.k_song = lower({strip('p.song_name')})
                        AND h.k_artist = lower({strip('p.artist_name')})),
songs_with_previews AS (
  SELECT s.*, p.audio_preview_url FROM top_songs s JOIN song_previews p
    ON s.user_id = p.user_id AND s.track_id = p.track_id),
artists_with_previews AS (
  SELECT r.user_id, r.artist_id, r.artist_name, r.total_minutes_listened, r.artist_image_link,
         r.artist_rank, p.audio_preview_url
  FROM ranked_artists r LEFT JOIN artist_previews p
    ON r.user_id = p.user_id AND r.artist_rank = p.artist_rank
  WHERE r.artist_rank <= 5)
"""


def with_reports(body: str, n: int = 3) -> str:
    return "WITH " + REPORTS_CTE.replace("{n}", str(n)) + "\n" + body


CLEAN_PLAYS = "WITH " + SILVER_CTE + f"""
SELECT user_id, played_at_local, played_date_local, played_time_local, track_id, song_name,
       {seconds('song_h')} AS song_duration_sec, song_link, artist_id, artist_name, album_id,
       album_name, album_art_link, dwh_create_date FROM silver_plays
"""
CLEAN_GENRES = "WITH " + SILVER_CTE + "\nSELECT * FROM silver_genres"
CLEAN_IMAGES = "WITH " + SILVER_CTE + "\nSELECT * FROM silver_images"
FACT_PLAYS = "WITH " + SILVER_CTE + "\nSELECT * FROM fact"
DIM_TRACKS = "WITH " + SILVER_CTE + f"""
SELECT track_id, song_name, artist_id, album_id, {seconds('song_h')} AS song_duration_sec FROM dim_tracks
"""
DIM_ALBUMS = "WITH " + SILVER_CTE + "\nSELECT * FROM dim_albums"
DIM_ARTISTS = "WITH " + SILVER_CTE + "\nSELECT * FROM dim_artists"

TOP_SONGS = with_reports("SELECT * FROM top_songs")
TOP_ARTISTS = with_reports("SELECT * FROM top_artists")
LISTENING_BY_DAY = with_reports("SELECT * FROM by_day")
LISTENING_OVERALL = with_reports("SELECT * FROM overall")
MONTHLY_GENRES = with_reports(f"""
SELECT f.user_id, CAST(date_trunc('month', f.played_date_local) AS DATE) AS month, a.artist_genre,
       CAST(count(*) AS BIGINT) AS plays, {minutes('t.song_h')} AS total_minutes_listened
FROM fact f LEFT JOIN dim_tracks t ON f.track_id = t.track_id
LEFT JOIN dim_artists a ON f.artist_id = a.artist_id
WHERE a.artist_id IS NOT NULL
GROUP BY ALL
""")
MONTHLY_GENRE_ARTISTS = with_reports(f"""
SELECT f.user_id, CAST(date_trunc('month', f.played_date_local) AS DATE) AS month, a.artist_genre,
       a.artist_id, a.artist_name, CAST(count(*) AS BIGINT) AS plays,
       {minutes('t.song_h')} AS total_minutes_listened
FROM fact f JOIN dim_tracks t ON f.track_id = t.track_id
JOIN dim_artists a ON f.artist_id = a.artist_id
GROUP BY ALL
""")
GENRE_DIVERSITY = with_reports("""
SELECT user_id, month, count(*) AS genres, CASE WHEN sum(s) > 0 THEN
         least(log2(count(*)), abs(sum(CASE WHEN s > 0 THEN -(s / total) * log2(s / total) END))) END AS genre_entropy
FROM (SELECT *, sum(CASE WHEN s > 0 THEN s END) OVER (PARTITION BY user_id, month) AS total
      FROM (SELECT f.user_id, CAST(date_trunc('month', f.played_date_local) AS DATE) AS month, a.artist_genre,
                   CAST(sum(t.song_h) AS DOUBLE) AS s
            FROM fact f LEFT JOIN dim_tracks t ON f.track_id = t.track_id
            JOIN dim_artists a ON f.artist_id = a.artist_id GROUP BY ALL))
GROUP BY user_id, month
""")
ARTIST_FAN_RANKS = with_reports("""
SELECT user_id, artist_id, artist_name, total_minutes_listened, fan_rank, fans,
       CAST((100 * fan_rank + fans - 1) // fans AS INTEGER) AS top_percent
FROM (SELECT *, rank() OVER (PARTITION BY artist_id ORDER BY total_minutes_listened DESC) AS fan_rank,
             count(*) OVER (PARTITION BY artist_id) AS fans
      FROM top_artists WHERE total_minutes_listened IS NOT NULL)
""")
MATCH_PREVIEWS = with_reports(f"""
SELECT q.query_song, q.query_artist, h.hit_track_id AS track_id,
       CASE WHEN h.hit_track_id IS NOT NULL THEN h.hit_song_name ELSE q.query_song END AS song_name,
       h.preview_url
FROM (SELECT DISTINCT {strip('song_name')} AS query_song, {strip('artist_name')} AS query_artist
      FROM play_log WHERE song_name IS NOT NULL AND artist_name IS NOT NULL) q
LEFT JOIN first_hits h ON h.k_song = lower(q.query_song) AND h.k_artist = lower(q.query_artist)
""")
ENRICH_TOP_SONGS = with_reports("SELECT * FROM song_previews")
TOP_SONG_PER_ARTIST = with_reports("SELECT * FROM song_per_artist", n=5)
ENRICH_TOP_ARTISTS = with_reports("SELECT * FROM artist_previews", n=5)
TOP_SONGS_WITH_PREVIEWS = with_reports("SELECT * FROM songs_with_previews")
TOP_ARTISTS_WITH_PREVIEWS = with_reports("SELECT * FROM artists_with_previews")
RECAP_UNIQUE_SONGS = with_reports(
    "SELECT user_id, CAST(count(*) AS BIGINT) AS total_unique_songs FROM top_songs GROUP BY user_id")
RECAP_TOP_SONGS = with_reports("""
SELECT user_id, track_id, song_name, artist_name, play_count, audio_preview_url, album_art_link
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY play_count DESC, track_id) AS rn
      FROM songs_with_previews) WHERE rn <= 5
""")
RECAP_TOP_ARTISTS = with_reports("""
SELECT user_id, artist_rank, artist_name, total_minutes_listened, artist_image_link, audio_preview_url
FROM artists_with_previews
""")
RECAP_DAILY_SERIES = with_reports("""
SELECT user_id, strftime(played_date_local, '%Y-%m-%d') AS played_date, total_plays,
       CAST(total_minutes_listened AS DOUBLE) AS total_minutes_listened FROM by_day
""")
RECAP_PEAK_DAY = with_reports("""
SELECT user_id, strftime(played_date_local, '%Y-%m-%d') AS day,
       CAST(total_minutes_listened AS DOUBLE) AS total_minutes_listened
FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                                   ORDER BY total_minutes_listened DESC, played_date_local) AS rn
      FROM by_day WHERE total_minutes_listened IS NOT NULL) WHERE rn = 1
""")
RECAP_TOTAL_MINUTES = with_reports("""
SELECT user_id, CAST(ceil(total_minutes_listened) AS BIGINT) AS total_minutes_listened FROM overall
""")
RECAP_ALL_LISTENERS = with_reports("""
SELECT u.user_id, us.total_unique_songs, CAST(ceil(o.total_minutes_listened) AS BIGINT) AS total_minutes,
       pk.day AS peak_day, pk.minutes AS peak_day_minutes,
       ta.artist_id AS top_artist_id, ta.artist_name AS top_artist_name,
       ts.track_id AS top_track_id, ts.song_name AS top_song_name
FROM (SELECT DISTINCT user_id FROM fact) u
LEFT JOIN (SELECT user_id, CAST(count(*) AS BIGINT) AS total_unique_songs FROM top_songs GROUP BY user_id) us
  ON us.user_id = u.user_id
LEFT JOIN overall o ON o.user_id = u.user_id
LEFT JOIN (SELECT user_id, strftime(played_date_local, '%Y-%m-%d') AS day,
                  CAST(total_minutes_listened AS DOUBLE) AS minutes
           FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                                              ORDER BY total_minutes_listened DESC, played_date_local) AS rn
                 FROM by_day WHERE total_minutes_listened IS NOT NULL) WHERE rn = 1) pk
  ON pk.user_id = u.user_id
LEFT JOIN (SELECT * FROM ranked_artists WHERE artist_rank = 1) ta ON ta.user_id = u.user_id
LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                                                       ORDER BY play_count DESC, track_id) AS rn
                          FROM top_songs WHERE track_id IS NOT NULL) WHERE rn = 1) ts
  ON ts.user_id = u.user_id
""")

SAVED_STAR_CTE = f"""
silver_saved AS (
  SELECT user_id, {local('added_at')} AS added_at_local,
         CAST({local('added_at')} AS DATE) AS added_date_local,
         strftime({local('added_at')}, '%H:%M:%S') AS added_time_local,
         trim(track_id, ' ') AS track_id, trim(track_name, ' ') AS song_name,
         (duration_ms + 5) // 10 AS song_h,
         trim(artist_id, ' ') AS artist_id, trim(artist_name, ' ') AS artist_name,
         CAST(popularity AS DECIMAL(10,0)) AS popularity,
         trim(album_id, ' ') AS album_id, trim(album_name, ' ') AS album_name, album_art_link,
         {local('last_updated_datetime_utc')} AS dwh_create_date
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id, {local('added_at')} ORDER BY track_id) AS rn
        FROM saved_library) WHERE rn = 1),
saved_genres AS (
  SELECT trim(artist_id, ' ') AS artist_id, trim(artist_name, ' ') AS artist_name,
         CASE WHEN trim(artist_genre, ' ') IS NULL OR trim(artist_genre, ' ') IN ('', 'NaN')
              THEN 'Unknown' ELSE trim(artist_genre, ' ') END AS artist_genre
  FROM (SELECT *, row_number() OVER (PARTITION BY trim(artist_id, ' ')
                                     ORDER BY last_updated_datetime_utc DESC, artist_id) AS rn
        FROM saved_genre_store) WHERE rn = 1),
fact_saved AS (SELECT user_id, track_id, artist_id, album_id, added_at_local, added_date_local,
                      added_time_local, dwh_create_date FROM silver_saved),
saved_diversity AS (
  SELECT f.user_id, f.artist_id, d.artist_name, CAST(count(f.track_id) AS BIGINT) AS total_saved_songs,
         CAST(count(DISTINCT f.album_id) AS BIGINT) AS total_saved_albums
  FROM fact_saved f LEFT JOIN saved_genres d ON f.artist_id = d.artist_id
  GROUP BY f.user_id, f.artist_id, d.artist_name)
"""

SAVED_CTE = SAVED_LIBRARY_CTE + "," + SAVED_STAR_CTE

CLEAN_SAVED = "WITH " + SAVED_CTE + f"""
SELECT user_id, added_at_local, added_date_local, added_time_local, track_id, song_name,
       {seconds('song_h')} AS song_duration_sec, artist_id, artist_name, popularity, album_id,
       album_name, album_art_link, dwh_create_date FROM silver_saved
"""
FACT_SAVED = "WITH " + SAVED_CTE + "\nSELECT * FROM fact_saved"
DIM_SAVED_TRACKS = "WITH " + SAVED_CTE + f"""
SELECT track_id, song_name, artist_id, album_id, {seconds('song_h')} AS song_duration_sec FROM (
  SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY added_at_local, user_id) AS rn
  FROM silver_saved WHERE track_id IS NOT NULL) WHERE rn = 1
"""
DIM_SAVED_ARTISTS = "WITH " + SAVED_CTE + "\nSELECT * FROM saved_genres"
DIM_SAVED_ALBUMS = "WITH " + SAVED_CTE + """
SELECT album_id, album_name, album_art_link FROM (
  SELECT *, row_number() OVER (PARTITION BY album_id ORDER BY added_at_local, user_id, track_id) AS rn
  FROM silver_saved WHERE album_id IS NOT NULL) WHERE rn = 1
"""
TOP_SAVED_ARTISTS = "WITH " + SAVED_CTE + """
SELECT user_id, artist_id, artist_name, total_saved_songs FROM saved_diversity
"""
ALBUM_DIVERSITY = "WITH " + SAVED_CTE + "\nSELECT * FROM saved_diversity"
SAVED_GENRE_SUMMARY = "WITH " + SAVED_CTE + """
SELECT c.user_id, c.genre, c.song_count, g.total_genres FROM (
  SELECT f.user_id, coalesce(d.artist_genre, 'Unknown') AS genre, CAST(count(*) AS BIGINT) AS song_count
  FROM fact_saved f LEFT JOIN saved_genres d ON f.artist_id = d.artist_id GROUP BY ALL) c
JOIN (
  SELECT f.user_id, CAST(count(DISTINCT d.artist_genre) AS BIGINT) AS total_genres
  FROM fact_saved f LEFT JOIN saved_genres d ON f.artist_id = d.artist_id GROUP BY f.user_id) g
ON c.user_id = g.user_id
"""

UPSERT_GENRES = "WITH " + LATEST_DOCS_CTE + """,
batch AS (
  SELECT d.artist_id, d.name AS artist_name, d.genres[1] AS artist_genre,
         CAST(d.fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_updated_datetime_utc
  FROM latest_docs d JOIN played_ids p ON d.artist_id = p.artist_id)
SELECT coalesce(b.artist_id, s.artist_id) AS artist_id,
       CASE WHEN b.artist_id IS NOT NULL THEN b.artist_name ELSE s.artist_name END AS artist_name,
       coalesce(b.artist_genre, s.artist_genre) AS artist_genre,
       CASE WHEN b.artist_id IS NOT NULL THEN b.last_updated_datetime_utc
            ELSE s.last_updated_datetime_utc END AS last_updated_datetime_utc
FROM genre_store s FULL OUTER JOIN batch b ON s.artist_id = b.artist_id
"""

UPSERT_IMAGES = "WITH " + LATEST_DOCS_CTE + """,
batch AS (
  SELECT d.artist_id, d.images[1].url AS artist_image_link,
         CAST(d.fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_updated_datetime_utc
  FROM latest_docs d JOIN played_ids p ON d.artist_id = p.artist_id)
SELECT * FROM image_store WHERE artist_id NOT IN (SELECT artist_id FROM batch)
UNION ALL SELECT * FROM batch
"""

BACKFILL_PLAY_GENRES = "WITH " + LATEST_DOCS_CTE + """
SELECT * FROM genre_store
UNION ALL
SELECT d.artist_id, d.name, d.genres[1], CAST(d.fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP)
FROM latest_docs d
WHERE d.artist_id IN (SELECT DISTINCT artist_id FROM play_log WHERE artist_id IS NOT NULL)
  AND d.artist_id NOT IN (SELECT artist_id FROM genre_store)
"""

BACKFILL_SAVED_GENRES = "WITH " + SAVED_LIBRARY_CTE + ", " + LATEST_DOCS_CTE + """
SELECT * FROM saved_genre_store
UNION ALL
SELECT d.artist_id, d.name, d.genres[1], CAST(d.fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP)
FROM latest_docs d
WHERE d.artist_id IN (SELECT DISTINCT artist_id FROM saved_library WHERE artist_id IS NOT NULL)
  AND d.artist_id NOT IN (SELECT artist_id FROM saved_genre_store)
"""

BACKFILL_IMAGES = "WITH " + LATEST_DOCS_CTE + """
SELECT * FROM image_store
UNION ALL
SELECT d.artist_id, d.images[1].url, CAST(d.fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP)
FROM latest_docs d
WHERE d.artist_id IN (SELECT DISTINCT artist_id FROM play_log WHERE artist_id IS NOT NULL)
  AND d.artist_id NOT IN (SELECT artist_id FROM image_store)
  AND d.images[1].url IS NOT NULL AND d.images[1].url <> ''
"""

CHECK_CONSTRAINTS = """
WITH pk_log AS (
  SELECT count(*) FILTER (WHERE user_id IS NULL OR played_at_utc IS NULL) +
         coalesce((SELECT sum(c) FROM (SELECT count(*) AS c FROM play_log
                   WHERE user_id IS NOT NULL AND played_at_utc IS NOT NULL
                   GROUP BY user_id, played_at_utc HAVING count(*) > 1)), 0) AS v FROM play_log)
SELECT 'play_log' AS table_name, 'pk' AS rule, CAST((SELECT v FROM pk_log) AS BIGINT) AS violations
UNION ALL SELECT 'play_log', 'not_null:played_date_utc', CAST(count(*) FILTER (WHERE played_date_utc IS NULL) AS BIGINT) FROM play_log
UNION ALL SELECT 'play_log', 'not_null:song_name', CAST(count(*) FILTER (WHERE song_name IS NULL) AS BIGINT) FROM play_log
UNION ALL SELECT 'play_log', 'not_null:artist_name', CAST(count(*) FILTER (WHERE artist_name IS NULL) AS BIGINT) FROM play_log
""" + "".join(f"""
UNION ALL SELECT '{t}', 'pk', CAST((SELECT count(*) FILTER (WHERE artist_id IS NULL) FROM {t}) +
  coalesce((SELECT sum(c) FROM (SELECT count(*) AS c FROM {t} WHERE artist_id IS NOT NULL
            GROUP BY artist_id HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL SELECT '{t}', 'trimmed_unique', CAST(coalesce((SELECT sum(c) FROM (
  SELECT count(*) AS c FROM {t} WHERE artist_id IS NOT NULL
  GROUP BY trim(artist_id, ' ') HAVING count(*) > 1)), 0) AS BIGINT)"""
    for t in ("genre_store", "saved_genre_store", "image_store")) + "".join(f"""
UNION ALL SELECT '{t}', 'not_null:artist_name', CAST(count(*) FILTER (WHERE artist_name IS NULL) AS BIGINT) FROM {t}"""
    for t in ("genre_store", "saved_genre_store")) + """
UNION ALL SELECT 'preview_hits', 'pk', CAST((SELECT count(*) FILTER (WHERE track_id IS NULL) FROM preview_hits) +
  coalesce((SELECT sum(c) FROM (SELECT count(*) AS c FROM preview_hits WHERE track_id IS NOT NULL
            GROUP BY track_id HAVING count(*) > 1)), 0) AS BIGINT)
"""

LISTENING_BY_HOUR = with_reports(f"""
SELECT f.user_id, CAST(hour(f.played_at_local) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS plays,
       {minutes('t.song_h')} AS total_minutes_listened
FROM fact f LEFT JOIN dim_tracks t ON f.track_id = t.track_id
GROUP BY ALL
""")
LISTENING_STREAKS = with_reports("""
SELECT user_id, CAST(len AS INTEGER) AS longest_streak_days, s AS streak_start, e AS streak_end,
       active_days
FROM (
  SELECT user_id, len, s, e,
         sum(len) OVER (PARTITION BY user_id) AS active_days,
         row_number() OVER (PARTITION BY user_id ORDER BY len DESC, s) AS rn
  FROM (
    SELECT user_id, count(*) AS len, min(d) AS s, max(d) AS e
    FROM (SELECT user_id, d, d - CAST(row_number() OVER (PARTITION BY user_id ORDER BY d) AS INTEGER) AS grp
          FROM (SELECT DISTINCT user_id, played_date_local AS d FROM fact))
    GROUP BY user_id, grp))
WHERE rn = 1
""")
ARTIST_DISCOVERIES = with_reports("""
SELECT p.user_id, p.month, CAST(count(*) AS BIGINT) AS artists_played,
       CAST(count(*) FILTER (WHERE p.month = f.first_month) AS BIGINT) AS new_artists
FROM (SELECT DISTINCT user_id, artist_id, CAST(date_trunc('month', played_date_local) AS DATE) AS month
      FROM fact WHERE artist_id IS NOT NULL) p
JOIN (SELECT user_id, artist_id, min(CAST(date_trunc('month', played_date_local) AS DATE)) AS first_month
      FROM fact WHERE artist_id IS NOT NULL GROUP BY user_id, artist_id) f
  ON p.user_id = f.user_id AND p.artist_id = f.artist_id
GROUP BY p.user_id, p.month
""")
LISTENING_SESSIONS = with_reports(f"""
SELECT user_id, {local('min(t)')} AS session_start, {local('max(t)')} AS session_end,
       CAST(count(*) AS BIGINT) AS plays, {minutes('song_h')} AS total_minutes_listened
FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR t > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY t) AS session_no
  FROM (
    SELECT p.user_id, p.played_at_utc AS t, d.song_h,
           lag(p.played_at_utc) OVER (PARTITION BY p.user_id ORDER BY p.played_at_utc) AS prev
    FROM play_log p LEFT JOIN dim_tracks d ON trim(p.track_id, ' ') = d.track_id))
GROUP BY user_id, session_no
""")

WEEKLY_TRACK_CHART = "WITH " + SILVER_CTE + """,
counts AS (
  SELECT CAST(date_trunc('week', played_date_local) AS DATE) AS week, track_id, count(*) AS plays,
         count(DISTINCT user_id) AS listeners
  FROM silver_plays WHERE track_id IS NOT NULL GROUP BY ALL),
chart AS (
  SELECT week, track_id, plays,
         row_number() OVER (PARTITION BY week ORDER BY plays DESC, listeners DESC, track_id) AS place
  FROM counts QUALIFY place <= 100)
SELECT c.week, c.place AS chart_position, c.track_id, t.song_name, c.plays,
       (SELECT p.place FROM chart p WHERE p.track_id = c.track_id AND p.week = c.week - 7) AS previous_position,
       (SELECT min(p.place) FROM chart p WHERE p.track_id = c.track_id AND p.week <= c.week) AS best_position,
       (SELECT count(*) FROM chart p WHERE p.track_id = c.track_id AND p.week <= c.week) AS weeks_on_chart
FROM chart c LEFT JOIN dim_tracks t ON c.track_id = t.track_id
"""

SIMILAR_ARTISTS_CTE = """
played AS (
  SELECT DISTINCT user_id, trim(artist_id, ' ') AS artist_id FROM play_log WHERE trim(artist_id, ' ') <> ''),
audience AS (SELECT artist_id, count(*) AS n FROM played GROUP BY artist_id),
pairs AS (
  SELECT a.artist_id, b.artist_id AS similar_artist_id, count(*) AS common_listeners
  FROM played a JOIN played b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id
  GROUP BY ALL HAVING count(*) >= 2),
likeness AS (
  SELECT p.*, (common_listeners * 2000000 + x.n + y.n - common_listeners)
              // (2 * (x.n + y.n - common_listeners)) AS millionths
  FROM pairs p JOIN audience x ON p.artist_id = x.artist_id JOIN audience y ON similar_artist_id = y.artist_id),
similar_artists AS (
  SELECT artist_id, row_number() OVER (PARTITION BY artist_id ORDER BY millionths DESC, common_listeners DESC,
                                                                      similar_artist_id) AS similar_rank,
         similar_artist_id, common_listeners, millionths
  FROM likeness QUALIFY similar_rank <= 10)
"""

SIMILAR_ARTISTS = "WITH " + SIMILAR_ARTISTS_CTE + """
SELECT artist_id, similar_rank, similar_artist_id, common_listeners,
       CAST(CAST(millionths AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(7,6)) AS similarity
FROM similar_artists
"""

RECOMMEND_ARTISTS = "WITH " + SILVER_CTE + ", " + SIMILAR_ARTISTS_CTE + """,
scores AS (
  SELECT p.user_id, s.similar_artist_id AS artist_id, sum(s.millionths) AS millionths
  FROM played p JOIN similar_artists s ON p.artist_id = s.artist_id
  WHERE NOT EXISTS (SELECT 1 FROM played q WHERE q.user_id = p.user_id AND q.artist_id = s.similar_artist_id)
  GROUP BY ALL),
best AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY millionths DESC, artist_id) AS recommended_rank
  FROM scores QUALIFY recommended_rank <= 10)
SELECT b.user_id, b.recommended_rank, b.artist_id, a.artist_name, a.artist_genre,
       CAST(CAST(b.millionths AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(20,6)) AS score
FROM best b LEFT JOIN dim_artists a ON b.artist_id = a.artist_id
"""

ARTIST_HISTORY = """
WITH states AS (
  SELECT DISTINCT artist_id, fetched_at, name AS artist_name, genres[1] AS artist_genre, images[1].url AS artist_image_link
  FROM artist_docs),
marked AS (
  SELECT *, row_number() OVER w AS n, lag(artist_name) OVER w AS name_before, lag(artist_genre) OVER w AS genre_before,
         lag(artist_image_link) OVER w AS link_before
  FROM states WINDOW w AS (PARTITION BY artist_id ORDER BY fetched_at)),
versions AS (
  SELECT artist_id, fetched_at AS valid_from,
         lead(fetched_at) OVER (PARTITION BY artist_id ORDER BY fetched_at) AS valid_to,
         artist_name, artist_genre, artist_image_link, n = 1 AS is_first
  FROM marked
  WHERE n = 1 OR artist_name IS DISTINCT FROM name_before OR artist_genre IS DISTINCT FROM genre_before
        OR artist_image_link IS DISTINCT FROM link_before)
SELECT v.artist_id, v.valid_from, v.valid_to, v.artist_name, v.artist_genre, v.artist_image_link,
       count(p.played_at_utc) AS plays
FROM versions v LEFT JOIN play_log p
  ON trim(p.artist_id, ' ') = v.artist_id
  AND (v.is_first OR p.played_at_utc >= v.valid_from AT TIME ZONE 'UTC')
  AND (v.valid_to IS NULL OR p.played_at_utc < v.valid_to AT TIME ZONE 'UTC')
GROUP BY ALL
"""
