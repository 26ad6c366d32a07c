"""Streams equal their batch or brute-force result across restarts and redeliveries."""

import datetime as dt
import os
import shutil
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import normalize, spark_rows
from tests.conftest import data_dir
from tunelake.operators import clean, loads, star
from tunelake.plans.store import TableStore
from tunelake.schemas import TABLES
from tunelake.sources.tables import read_table, table_path
from tunelake.streaming import artist_upserts, daily_totals, play_ingest

ROOT = "sf0.01"


def _land(df, order_col, landing, parts):
    """Split ``df`` into ``parts`` single-file chunks in ``order_col`` order."""
    os.makedirs(landing, exist_ok=True)
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col)))
    base = 1_700_000_000
    files = []
    for i in range(1, parts + 1):
        folder = os.path.join(os.path.dirname(landing), "chunks", str(i))
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(folder)
        (part,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        files.append((os.path.join(landing, f"part-{i:03d}.parquet"), os.path.join(folder, part), base + i))
    return files


def _drop(target, source, mtime, *_):
    """Land one chunk file, stamped with its arrival time."""
    shutil.copyfile(source, target)
    os.utime(target, (mtime, mtime))


def test_play_ingest_restart_equals_batch_load(spark, scratch):
    root = os.path.join(data_dir(), ROOT)
    polls = read_table(spark, root, "play_polls")
    landing = os.path.join(scratch, "landing")
    files = _land(polls, "polled_at", landing, 4)
    store = TableStore(spark, os.path.join(scratch, "store"),
                       bases={"play_log": table_path(root, "play_log")}, schemas=TABLES)
    checkpoint = os.path.join(scratch, "checkpoint")
    for f in files[:2]:
        _drop(*f, polls)
    play_ingest.stream_play_ingest(spark, landing, store, checkpoint, max_files_per_trigger=1)
    for f in files[2:]:
        _drop(*f, polls)
    # The first file is delivered again under a new name, after the others.
    target, source, _ = files[0]
    _drop(target.replace("part-001", "part-999"), source, files[-1][2] + 10)
    got = play_ingest.stream_play_ingest(spark, landing, store, checkpoint, max_files_per_trigger=1)
    want = loads.load_plays(read_table(spark, root, "play_log"), polls).state
    assert spark_rows(got) == spark_rows(want)
    versions = len(store.state_paths("play_log"))
    play_ingest.stream_play_ingest(spark, landing, store, checkpoint, max_files_per_trigger=1)
    assert len(store.state_paths("play_log")) == versions


def _expected_totals(spark, root):
    log = read_table(spark, root, "play_log")
    polls = read_table(spark, root, "play_polls")
    inserted = loads.new_plays(log, polls).collect()
    tracks = {r.track_id: r.song_duration_sec for r in star.dim_tracks(clean.clean_plays(log)).collect()}
    totals = {}
    for r in inserted:
        day = (r.played_at_utc + dt.timedelta(hours=8)).date()
        plays, seconds = totals.get((r.user_id, day), (0, None))
        d = tracks.get(r.track_id.strip(" ")) if r.track_id is not None else None
        if d is not None:
            seconds = (seconds or Decimal(0)) + d
        totals[(r.user_id, day)] = (plays + 1, seconds)
    return normalize([(u, d, p, None if s is None else (s / 60).quantize(Decimal("0.01"), ROUND_HALF_UP))
                      for (u, d), (p, s) in totals.items()])


def test_daily_totals_stream_equals_brute_force(spark, scratch):
    root = os.path.join(data_dir(), ROOT)
    polls = read_table(spark, root, "play_polls")
    landing = os.path.join(scratch, "landing")
    files = _land(polls, "polled_at", landing, 3)
    store = TableStore(spark, os.path.join(scratch, "store"),
                       bases={"play_log": table_path(root, "play_log")}, schemas=TABLES)
    checkpoint = os.path.join(scratch, "checkpoint")
    _drop(*files[0], polls)
    daily_totals.stream_daily_totals(spark, landing, store, checkpoint, max_files_per_trigger=1)
    for f in files[1:]:
        _drop(*f, polls)
    got = daily_totals.stream_daily_totals(spark, landing, store, checkpoint, max_files_per_trigger=1)
    assert spark_rows(got) == _expected_totals(spark, root)


def _fold(genres, images, docs):
    """Fold documents one at a time in fetched_at order, ties by artist id."""
    g = {r.artist_id: (r.artist_name, r.artist_genre, r.last_updated_datetime_utc) for r in genres}
    i = {r.artist_id: (r.artist_image_link, r.last_updated_datetime_utc) for r in images}
    for d in sorted(docs, key=lambda d: (d.fetched_at, d.artist_id)):
        at = d.fetched_at.astimezone(dt.timezone.utc).replace(tzinfo=None)
        old = g.get(d.artist_id, (None, None, None))
        g[d.artist_id] = (d.name, d.genres[0] if d.genres and d.genres[0] is not None else old[1], at)
        i[d.artist_id] = (d.images[0].url if d.images else None, at)
    return (normalize([(k, *v) for k, v in g.items()]), normalize([(k, *v) for k, v in i.items()]))


def test_artist_upserts_fold_in_any_arrival_order(spark, scratch):
    root = os.path.join(data_dir(), ROOT)
    docs = read_table(spark, root, "artist_docs")
    landing = os.path.join(scratch, "landing")
    # Newest documents land first, so every older one arrives late.
    files = _land(docs, F.desc("fetched_at"), landing, 3)
    store = TableStore(spark, os.path.join(scratch, "store"),
                       bases={"genre_store": table_path(root, "genre_store"),
                              "image_store": table_path(root, "image_store")}, schemas=TABLES)
    checkpoint = os.path.join(scratch, "checkpoint")
    _drop(*files[0], docs)
    artist_upserts.stream_artist_upserts(spark, landing, store, checkpoint, max_files_per_trigger=1)
    for f in files[1:]:
        _drop(*f, docs)
    got = artist_upserts.stream_artist_upserts(spark, landing, store, checkpoint, max_files_per_trigger=1)
    want_g, want_i = _fold(read_table(spark, root, "genre_store").collect(),
                           read_table(spark, root, "image_store").collect(), docs.collect())
    assert spark_rows(got) == want_g
    assert spark_rows(artist_upserts.current_images(store)) == want_i
    # Other jobs find the new rows in the tables they read.
    assert spark_rows(store.read("genre_store").select(*artist_upserts.GENRE_COLUMNS)) == want_g
