"""Similar artists against brute force, and small cases of versions and breaks. All rows are made up."""

import datetime as dt
import random
import re
from collections import defaultdict
from fractions import Fraction

from tests.builders import docs, polls, track
from tunelake.operators import similar
from tunelake.operators.history import artist_history, poll_gaps
from tunelake.operators.similar import recommend_artists, similar_artists
from tunelake.schemas import PLAY_LOG

DAY = dt.datetime(2025, 3, 1)


def at(hour, minute=0):
    return DAY + dt.timedelta(hours=hour, minutes=minute)


def log(spark, plays):
    """plays: (user_id, played_at, artist_id)."""
    names = PLAY_LOG.fieldNames()
    rows = []
    for user, time, artist in plays:
        row = dict.fromkeys(names) | {"user_id": user, "played_at_utc": time, "played_date_utc": time.date(), "song_name": "Song",
                                      "artist_name": "Artist", "artist_id": artist, "last_updated_datetime_utc": time}
        rows.append(tuple(row[x] for x in names))
    return spark.createDataFrame(rows, PLAY_LOG)


def brute_force(plays, n=10):
    fans = defaultdict(set)
    for user, _, artist in plays:
        if artist and artist.strip(" "):
            fans[artist.strip(" ")].add(user)
    out = {}
    for a in fans:
        near = []
        for b in fans:
            common = len(fans[a] & fans[b])
            if a != b and common >= 2:
                share = int(Fraction(common, len(fans[a] | fans[b])) * 10 ** 6 + Fraction(1, 2))
                near.append((-share, -common, b))
        out[a] = [(b, -common, -share) for share, common, b in sorted(near)[:n]]
    return out


def test_similar_artists_equal_brute_force_when_many_have_the_same_listeners(spark):
    rng = random.Random(5)
    audiences = [rng.sample(range(12), rng.randint(1, 6)) for _ in range(15)]
    plays = [(user, at(0, i), f"{'' if i % 3 else ' '}a{i:03}") for i in range(90) for user in audiences[i % 6 if i < 60 else i % 15]]
    plays += [(1, at(5), None), (2, at(5), "  "), *plays[:20]]
    got = defaultdict(list)
    for r in similar_artists(log(spark, plays)).orderBy("artist_id", "similar_rank").collect():
        got[r.artist_id].append((r.similar_artist_id, r.common_listeners, int(r.similarity * 10 ** 6)))
    want = {a: rows for a, rows in brute_force(plays).items() if rows}
    assert any(len(rows) == 10 and rows[-1][2] == 10 ** 6 for rows in want.values())
    assert got == want


def test_similar_artists_in_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 64)
    rng = random.Random(6)
    plays = [(user, at(0, i), f"a{i:02}") for i in range(50) for user in {0, *rng.sample(range(1, 30), rng.randint(1, 9))}]
    log_rows = log(spark, plays)
    result = similar_artists(log_rows, 3)
    got = defaultdict(list)
    for r in result.orderBy("artist_id", "similar_rank").collect():
        got[r.artist_id].append((r.similar_artist_id, r.common_listeners, int(r.similarity * 10 ** 6)))
    assert got == {a: rows for a, rows in brute_force(plays, 3).items() if rows}
    # One listener plays every artist: pairs of artists are counted within tasks, not joined.
    assert "artist_id < other_id" not in result._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Join Inner, \(\(?user_id", result._jdf.queryExecution().optimizedPlan().toString())


def test_recommendations_leave_out_what_was_played(spark):
    plays = log(spark, [(u, at(0, i), a) for u, artists in {1: "xy", 2: "xyz", 3: "xyz", 4: "x"}.items()
                        for i, a in enumerate(artists)])
    names = spark.createDataFrame([("z", "Zed", "pop")], "artist_id string, artist_name string, artist_genre string")
    rows = recommend_artists(plays, similar_artists(plays), names).orderBy("user_id", "recommended_rank").collect()
    assert [(r.user_id, r.recommended_rank, r.artist_id, r.artist_name) for r in rows] == [
        (1, 1, "z", "Zed"), (4, 1, "y", None), (4, 2, "z", "Zed")]


def test_candidates_of_a_listener_are_never_shuffled(spark):
    plays = log(spark, [(user, at(0, i), a) for user in range(3) for i, a in enumerate("xyz")])
    names = spark.createDataFrame([], "artist_id string, artist_name string, artist_genre string")
    result = recommend_artists(plays, similar_artists(plays), names)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[user_id#\d+L?, similar_artist_id#\d+\]", result)


def test_recommendations_equal_brute_force_beside_a_listener_of_everything(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 64)
    rng = random.Random(7)
    plays = [(user, at(0, i), f"a{i:02}") for i in range(40) for user in {0, *rng.sample(range(1, 25), rng.randint(1, 8))}]
    near, own, want = brute_force(plays), defaultdict(set), {}
    for user, _, artist in plays:
        own[user].add(artist)
    for user, artists in own.items():
        score = defaultdict(int)
        for artist in artists:
            for other, _, share in near[artist]:
                score[other] += share
        best = sorted((-n, x) for x, n in score.items() if x not in artists)[:10]
        want |= {(user, k): (x, -n) for k, (n, x) in enumerate(best, 1)}
    names = spark.createDataFrame([], "artist_id string, artist_name string, artist_genre string")
    rows = recommend_artists(log(spark, plays), similar_artists(log(spark, plays)), names).collect()
    assert {(r.user_id, r.recommended_rank): (r.artist_id, int(r.score * 10 ** 6)) for r in rows} == want
    assert 0 not in {r.user_id for r in rows}


def test_versions_take_the_plays_of_their_time(spark):
    states = docs(spark, [("a", "Ann", ["pop"], [], at(10, 30)), ("a", "Ann", ["pop"], [], at(11)),
                          ("a", "Ann", [], [], at(12, 15)), ("a", "Ann", ["pop"], [], at(12, 45)), ("b", "Bo", [], [], at(1))])
    plays = log(spark, [(1, at(2), "a"), (1, at(10, 10), " a"), (1, at(12, 14), "a"), (1, at(12, 15), "a"), (2, at(12, 44), "a"),
                        (1, at(12, 45), "a"), (1, at(20), "a "), (1, at(3), "c"), (1, at(4), None)])
    rows = artist_history(states, plays).orderBy("artist_id", "valid_from").collect()
    assert [(r.artist_id, r.artist_genre, r.plays) for r in rows] == [("a", "pop", 3), ("a", None, 2), ("a", "pop", 2), ("b", None, 0)]
    assert [r.valid_to for r in rows] == [rows[1].valid_from, rows[2].valid_from, None, None]
    assert {r.plays for r in artist_history(states, log(spark, [])).collect()} == {0}
    assert artist_history(docs(spark, []), plays).count() == 0


def test_breaks_between_polls(spark):
    def poll(name, user, first, last, size=2, after=None):
        texts = [f"2025-03-01T{h:02}:00:00Z" for h in [first, *[last] * (size - 1)]] + ["never"]
        return name, user, at(23), after, [(x, track("t", "Song", "a", "b", 1000)) for x in texts]

    def ms(hour):
        return int(at(hour).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)

    rows = [poll(1, 1, 1, 3), poll(2, 1, 3, 4),  # they share an instant
            poll(3, 1, 6, 7), poll(3, 1, 6, 7),  # asked for all and came twice: complete
            poll(4, 1, 9, 10, after=ms(8)),         # asked only from after the break
            poll(5, 1, 12, 13, after=ms(10)),       # asked from the last play on
            poll(6, 1, 15, 16, size=50),            # full
            poll(7, 2, 2, 3), poll(8, 2, 12, 13, after=ms(11))]
    schema = polls(spark, []).schema
    landed = spark.createDataFrame([(p, u, t.replace(tzinfo=dt.timezone.utc), after, items) for p, u, t, after, items in rows], schema)
    stored = log(spark, [(2, at(1), "a"), (2, at(10), "a"), (3, at(1), "a")])
    got = [(r.user_id, r.last_play_before.hour, r.first_play_after.hour, r.may_be_lost)
           for r in poll_gaps(landed, stored).orderBy("user_id", "first_play_after").collect()]
    assert got == [(1, 4, 6, False), (1, 7, 9, True), (1, 10, 12, False), (1, 13, 15, True), (2, 10, 12, True)]
    assert poll_gaps(polls(spark, []), log(spark, [])).count() == 0
