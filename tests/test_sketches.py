"""Approximate statistics meet their error bounds against exact brute-force counts."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tunelake.operators.sketches import approx_top_tracks, approx_unique_songs
from tunelake.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unique_songs_within_bound(spark, folder):
    log = read_table(spark, os.path.join(data_dir(), folder), "play_log")
    exact = {}
    for r in log.select("user_id", "track_id").collect():
        exact.setdefault(r.user_id, set())
        if r.track_id is not None:
            exact[r.user_id].add(r.track_id.strip(" "))
    got = {r.user_id: r.approx_unique_tracks for r in approx_unique_songs(log).collect()}
    assert set(got) == set(exact)
    for user, ids in exact.items():
        assert abs(got[user] - len(ids)) <= max(2, 0.05 * len(ids))


def _check_heavy_hitters(plays, got):
    counts = Counter(t.strip(" ") for t in plays if t is not None)
    n = sum(counts.values())
    assert len(got) == len(set(got))
    for track, c in counts.items():
        if c > n / 1000:
            assert track in got
    for track, est in got.items():
        assert counts[track] >= n / 2000
        assert abs(est - counts[track]) <= n / 2000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_tracks_guarantees(spark, folder):
    log = read_table(spark, os.path.join(data_dir(), folder), "play_log")
    got = {r.track_id: r.est_plays for r in approx_top_tracks(log).collect()}
    _check_heavy_hitters([r.track_id for r in log.select("track_id").collect()], got)


def test_top_tracks_with_a_hot_track_and_a_long_tail(spark):
    # Made-up plays: one track holds a third of them, the rest spread thinly.
    rows = spark.range(0, 300_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .otherwise(F.concat(F.lit("t"), (F.col("id") % 5000).cast("string"))).alias("track_id"))
    plays = rows.repartition(16)
    got = {r.track_id: r.est_plays for r in approx_top_tracks(plays).collect()}
    _check_heavy_hitters([r.track_id for r in rows.collect()], got)
    assert "hot" in got
