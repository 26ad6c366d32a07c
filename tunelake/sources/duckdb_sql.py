"""DuckDB statements that compute the source jobs independently, over tables registered
as views under their names. Tests run them next to the Spark jobs and compare rows.

Times are kept as UTC wall clock; instants parse only from ISO-8601 text ending in Z or
+00:00; text is copied untrimmed.
"""

# White space of every kind, for stripping at both ends (RE2 syntax).
WS = r"[\pZ\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]"

ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)$"


def parse_iso(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '{ISO_UTC}') THEN "
            f"try_cast(regexp_extract({col}, '^(.*?)(Z|\\+00:00)$', 1) AS TIMESTAMP) END")


# One row per item of each distinct poll, with raw fields used by loading and validation.
POLL_ITEMS_CTE = f"""
poll_rows AS (SELECT DISTINCT poll_id, user_id, polled_at, items FROM play_polls),
poll_items_raw AS (
  SELECT poll_id, user_id, polled_at, unnest(items) AS item,
         CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_pos
  FROM poll_rows),
poll_items AS (
  SELECT poll_id, item_pos, user_id, polled_at,
         item.played_at AS played_at_text,
         {parse_iso('item.played_at')} AS played_at_utc,
         item.track IS NULL AS track_missing,
         item.track.name AS song_name,
         item.track.artists[1].name AS artist_name,
         item.track.duration_ms AS song_duration_ms,
         item.track.external_urls.web AS song_link,
         item.track.album.images[2].url AS album_art_link,
         item.track.album.name AS album_name,
         item.track.album.id AS album_id,
         item.track.artists[1].id AS artist_id,
         item.track.id AS track_id,
         CAST(polled_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_updated_datetime_utc
  FROM poll_items_raw)
"""

FLATTEN_PLAYS = f"""
WITH {POLL_ITEMS_CTE}
SELECT poll_id, item_pos, user_id, played_at_utc, CAST(played_at_utc AS DATE) AS played_date_utc,
       song_name, artist_name, song_duration_ms, song_link, album_art_link, album_name, album_id,
       artist_id, track_id, last_updated_datetime_utc
FROM poll_items
"""

PAGE_ITEMS_CTE = f"""
page_rows AS (SELECT DISTINCT * FROM library_pages),
page_cuts AS (
  SELECT user_id, snapshot_at,
         min(CASE WHEN items IS NULL OR len(items) = 0 THEN page_offset END) AS cut
  FROM page_rows GROUP BY user_id, snapshot_at),
page_items_raw AS (
  SELECT user_id, snapshot_at, page_offset, unnest(items) AS item,
         CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_pos
  FROM page_rows),
page_items AS (
  SELECT r.user_id, r.snapshot_at, r.page_offset, r.item_pos,
         (c.cut IS NULL OR r.page_offset < c.cut) AS kept,
         item.added_at AS added_at_text,
         {parse_iso('item.added_at')} AS added_at,
         item.track.id AS track_id, item.track.name AS track_name,
         item.track.artists[1].id AS artist_id, item.track.artists[1].name AS artist_name,
         item.track.album.id AS album_id, item.track.album.name AS album_name,
         item.track.album.images[1].url AS album_art_link,
         item.track.duration_ms AS duration_ms, item.track.popularity AS popularity,
         CAST(r.snapshot_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_updated_datetime_utc
  FROM page_items_raw r JOIN page_cuts c USING (user_id, snapshot_at))
"""

FLATTEN_SAVED = f"""
WITH {PAGE_ITEMS_CTE}
SELECT user_id, snapshot_at, page_offset, item_pos, added_at, track_id, track_name, artist_id,
       artist_name, album_id, album_name, album_art_link, duration_ms, popularity,
       last_updated_datetime_utc
FROM page_items
"""

ASSEMBLE_SAVED_PAGES = f"""
WITH {PAGE_ITEMS_CTE}
SELECT user_id, snapshot_at, CAST(page_offset + item_pos AS INTEGER) AS position,
       added_at_text AS added_at, track_id
FROM page_items WHERE kept
"""

# The stored saved library: latest snapshot per listener, kept pages, required fields,
# one row per track at its first position.
SAVED_LIBRARY_CTE = f"""
{PAGE_ITEMS_CTE},
latest_snap AS (SELECT user_id, max(snapshot_at) AS snapshot_at FROM library_pages GROUP BY user_id),
saved_library AS (
  SELECT user_id, added_at, track_id, track_name, artist_id, artist_name, album_id, album_name,
         album_art_link, duration_ms, popularity, last_updated_datetime_utc
  FROM (
    SELECT p.*, row_number() OVER (PARTITION BY p.user_id, p.track_id
                                   ORDER BY p.page_offset, p.item_pos) AS rn
    FROM page_items p JOIN latest_snap l USING (user_id, snapshot_at)
    WHERE p.kept AND p.track_id IS NOT NULL AND p.track_name IS NOT NULL
      AND p.artist_name IS NOT NULL)
  WHERE rn = 1)
"""

LOAD_SAVED = f"""
WITH {SAVED_LIBRARY_CTE}
SELECT * FROM saved_library
"""

SAVED_TRACK_PLAYS = f"""
WITH {SAVED_LIBRARY_CTE}
SELECT s.user_id, s.track_id, s.track_name, s.artist_name, s.added_at, count(p.track_id) AS total_plays,
       CASE WHEN s.added_at IS NOT NULL THEN count(*) FILTER (WHERE p.played_at_utc >= s.added_at) END AS plays_since_saved,
       max(p.played_at_utc) AS last_played_at_utc
FROM saved_library s
LEFT JOIN play_log p ON p.user_id = s.user_id AND trim(p.track_id, ' ') = trim(s.track_id, ' ')
GROUP BY s.user_id, s.track_id, s.track_name, s.artist_name, s.added_at
"""

LIBRARY_CHANGES = f"""
WITH {PAGE_ITEMS_CTE},
snapshots AS (
  SELECT user_id, snapshot_at, lag(snapshot_at) OVER (PARTITION BY user_id ORDER BY snapshot_at) AS previous
  FROM (SELECT DISTINCT user_id, snapshot_at FROM library_pages WHERE user_id IS NOT NULL AND snapshot_at IS NOT NULL)),
tracks AS (
  SELECT user_id, snapshot_at, trim(track_id, ' ') AS track_id,
         first(track_name ORDER BY page_offset, item_pos) AS track_name
  FROM page_items WHERE kept AND track_id IS NOT NULL GROUP BY ALL)
SELECT s.user_id, s.snapshot_at, t.track_id, 'added' AS change, t.track_name
FROM snapshots s JOIN tracks t USING (user_id, snapshot_at)
WHERE s.previous IS NOT NULL AND NOT EXISTS (
  FROM tracks o WHERE o.user_id = s.user_id AND o.snapshot_at = s.previous AND o.track_id = t.track_id)
UNION ALL
SELECT s.user_id, s.snapshot_at, t.track_id, 'removed', t.track_name
FROM snapshots s JOIN tracks t ON t.user_id = s.user_id AND t.snapshot_at = s.previous
WHERE NOT EXISTS (
  FROM tracks o WHERE o.user_id = s.user_id AND o.snapshot_at = s.snapshot_at AND o.track_id = t.track_id)
"""

PLAYS_AFTER_CURSOR = """
SELECT user_id, played_at_utc, played_date_utc, song_name, artist_name, song_duration_ms, song_link,
       album_art_link, album_name, album_id, artist_id, track_id, last_updated_datetime_utc
FROM (
  SELECT l.*, row_number() OVER (PARTITION BY l.user_id ORDER BY l.played_at_utc) AS rn
  FROM play_log l LEFT JOIN poll_cursors c ON l.user_id = c.user_id
  WHERE c.after_ms IS NULL
     OR l.played_at_utc > CAST(make_timestamp(c.after_ms * 1000) AS TIMESTAMP))
WHERE rn <= 50
"""

LATEST_DOCS_CTE = """
latest_docs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC) AS rn
    FROM artist_docs) WHERE rn = 1),
played_ids AS (
  SELECT DISTINCT trim(artist_id, ' ') AS artist_id FROM play_log
  WHERE artist_id IS NOT NULL AND trim(artist_id, ' ') <> '')
"""

LOOKUP_ARTIST_GENRES = f"""
WITH {LATEST_DOCS_CTE}
SELECT d.artist_id, d.name AS artist_name, d.genres[1] AS artist_genre,
       CAST(d.fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_updated_datetime_utc
FROM latest_docs d JOIN played_ids p ON d.artist_id = p.artist_id
"""

LOOKUP_ARTIST_IMAGES = f"""
WITH {LATEST_DOCS_CTE}
SELECT d.artist_id, d.images[1].url AS artist_image_link,
       CAST(d.fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_updated_datetime_utc
FROM latest_docs d JOIN played_ids p ON d.artist_id = p.artist_id
"""

VALIDATE_POLLS = f"""
WITH {POLL_ITEMS_CTE},
reasons AS (
  SELECT i.poll_id, i.item_pos, i.user_id,
    CASE
      WHEN i.played_at_utc IS NULL THEN 'bad_played_at'
      WHEN i.track_missing THEN 'no_track'
      WHEN i.song_name IS NULL THEN 'no_track_name'
      WHEN i.artist_name IS NULL THEN 'no_artist'
      WHEN l.user_id IS NOT NULL AND (
           trim(l.track_id, ' ') <> trim(i.track_id, ' ')
           OR (l.track_id IS NULL) <> (i.track_id IS NULL)) THEN 'key_conflict'
    END AS reason
  FROM poll_items i
  LEFT JOIN play_log l ON l.user_id = i.user_id AND l.played_at_utc = i.played_at_utc)
SELECT poll_id, item_pos, user_id, reason FROM reasons WHERE reason IS NOT NULL
UNION ALL
SELECT DISTINCT poll_id, CAST(NULL AS INTEGER), user_id, 'items_missing' FROM play_polls WHERE items IS NULL
"""

POLL_GAPS = f"""
WITH {POLL_ITEMS_CTE},
poll_spans AS (
  SELECT poll_id, user_id, min(played_at_utc) AS start, max(played_at_utc) AS finish
  FROM poll_items GROUP BY ALL HAVING min(played_at_utc) IS NOT NULL),
asked AS (
  SELECT s.user_id, s.start,
         bool_or(len(p.items) < 50 AND p.after_ms IS NULL) AS for_all,
         min(CASE WHEN len(p.items) < 50 THEN p.after_ms END) AS after_ms
  FROM poll_spans s JOIN play_polls p ON p.poll_id = s.poll_id GROUP BY ALL),
spans AS (
  SELECT user_id, start, finish FROM poll_spans
  UNION ALL SELECT user_id, min(played_at_utc), max(played_at_utc) FROM play_log GROUP BY user_id),
ordered AS (
  SELECT user_id, start, max(finish) OVER (PARTITION BY user_id ORDER BY start, finish
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM spans)
SELECT o.user_id, o.before AS last_play_before, o.start AS first_play_after,
       NOT coalesce(a.for_all OR a.after_ms * 1000 <= epoch_us(o.before), false) AS may_be_lost
FROM ordered o LEFT JOIN asked a ON a.user_id = o.user_id AND a.start = o.start
WHERE o.start > o.before
"""

# The play log after loading every distinct poll: stored rows plus new first items.
LOADED_PLAYS_CTE = f"""
{POLL_ITEMS_CTE},
ok AS (
  SELECT * FROM poll_items
  WHERE played_at_utc IS NOT NULL AND NOT track_missing AND song_name IS NOT NULL
    AND artist_name IS NOT NULL),
fresh AS (
  SELECT * FROM ok WHERE NOT EXISTS (
    SELECT 1 FROM play_log l WHERE l.user_id = ok.user_id AND l.played_at_utc = ok.played_at_utc)),
firsts AS (
  SELECT user_id, played_at_utc, CAST(played_at_utc AS DATE) AS played_date_utc, song_name,
         artist_name, song_duration_ms, song_link, album_art_link, album_name, album_id, artist_id,
         track_id, last_updated_datetime_utc
  FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, played_at_utc
                                 ORDER BY polled_at, poll_id, item_pos) AS rn
    FROM fresh) WHERE rn = 1),
loaded_play_log AS (
  SELECT user_id, played_at_utc, played_date_utc, song_name, artist_name, song_duration_ms, song_link,
         album_art_link, album_name, album_id, artist_id, track_id, last_updated_datetime_utc
  FROM play_log
  UNION ALL SELECT * FROM firsts)
"""

LOAD_PLAYS = "WITH " + LOADED_PLAYS_CTE + "\nSELECT * FROM loaded_play_log"


def retarget(sql: str, tables: dict[str, str]) -> str:
    """The same statement reading other relations in place of the named tables."""
    import re
    for old, new in tables.items():
        sql = re.sub(rf"\b(FROM|JOIN)\s+{old}\b", rf"\1 {new}", sql)
    return sql
