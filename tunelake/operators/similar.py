"""Artists with a similar audience, and recommendations made from them.

Two artists are alike when the same listeners play both. Only artists with at least two
listeners can share two, so the long tail of artists that a single listener plays is left out
before any pair is formed. Artists with exactly the same listeners are one group: pairs are
counted between groups, and a group's members share one list of candidates. Pairs are counted
inside tasks that each compare two blocks of groups, and only the most similar leave them.
Recommendations are added up in the same way: each task has a block of listeners and the similar
artists of all that they played, and only the best leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.text import trim_spaces

#: Least number of listeners that two artists must share.
LEAST_COMMON = 2
#: A similarity is kept in millionths.
MILLION = 1_000_000
#: Listeners of all audiences in one block, about: each has 8 bytes in every task that reads the block.
BLOCK = 4 << 20
PAIRS = pa.schema({"artist_id": pa.string(), "other_id": pa.string(), "common_listeners": pa.int64(), "millionths": pa.int64()})


def _plays(play_log: DataFrame) -> DataFrame:
    return (play_log.select("user_id", trim_spaces("artist_id").alias("artist_id"))
            .where(F.col("user_id").isNotNull() & (F.col("artist_id") != "")))


def played_artists(play_log: DataFrame) -> DataFrame:
    """Each listener with each artist they played, once."""
    return _plays(play_log).distinct()


def _blocks(play_log: DataFrame, least: int) -> int:
    """How many blocks to deal listeners and their artists into: ``least``, if there are enough to share out, or more.

    The pairs are counted approximately, which shuffles none of them.
    """
    pairs = _plays(play_log).agg(F.approx_count_distinct(F.xxhash64("user_id", "artist_id"))).first()[0]
    return max(pairs // BLOCK, min(least - 1, pairs // (BLOCK // 32))) + 1


def _places(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The places of several runs, one run after another."""
    return np.repeat(start - (np.cumsum(length) - length), length) + np.arange(int(length.sum()))


def _audiences(played: DataFrame) -> DataFrame:
    """Artists with two listeners or more; those with equal ``audience`` have the same ones.

    An audience is its size and two sums of hashes of its listeners: plain additions, which
    combine before the shuffle however many listeners an artist has.
    """
    def total(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), "user_id").cast("decimal(20,0)"))

    return (played.groupBy("artist_id")
            .agg(F.count(F.lit(1)).alias("listeners"), total(1).alias("__a"), total(2).alias("__b"))
            .where(F.col("listeners") >= LEAST_COMMON)
            .select("artist_id", "listeners", F.struct("listeners", "__a", "__b").alias("audience")))


def _nearest(artists: pa.Table, others: pa.Table, n: int) -> pa.Table:
    """The ``n`` most similar ``others`` of each artist; both have ``artist_id`` and ``listeners`` and are in order of id."""
    own_size, size = (pc.list_value_length(x["listeners"]).to_numpy().astype(np.int64) for x in (artists, others))
    own, listed = (pc.list_flatten(x["listeners"]).to_numpy() for x in (artists, others))
    order = np.argsort(listed, kind="stable")
    artist_of = np.repeat(np.arange(len(size)), size)[order]
    users, start, length = np.unique(listed[order], return_index=True, return_counts=True)
    # A listener of many of the artists is a row of marks, any other one a list of places.
    broad = np.flatnonzero(length * 8 > len(size))

    def places(of: np.ndarray) -> np.ndarray:
        return artist_of[_places(start[of], length[of])]

    marks = np.zeros((len(broad), len(size)), dtype=np.uint8)
    marks[np.repeat(np.arange(len(broad)), length[broad]), places(broad)] = 1
    row = np.full(len(users), -1)
    row[broad] = np.arange(len(broad))

    slot = np.minimum(np.searchsorted(users, own), max(len(users) - 1, 0))
    slot = np.where(users[slot] == own, slot, -1)
    found, end = [], np.cumsum(own_size)
    for i in range(len(own_size)):
        fans = slot[end[i] - own_size[i]:end[i]]
        fans = fans[fans >= 0]
        marked = row[fans]
        common = np.bincount(places(fans[marked < 0]), minlength=len(size)) + marks[marked[marked >= 0]].sum(0, dtype=np.int64)
        if artists is others:
            common[i] = 0
        near = np.flatnonzero(common >= LEAST_COMMON)
        common = common[near]
        union = own_size[i] + size[near] - common
        millionths = (common * (2 * MILLION) + union) // (2 * union)
        if len(near) > n:
            best = np.flatnonzero(millionths >= np.partition(millionths, -n)[-n])
            best = best[np.lexsort((near[best], -common[best], -millionths[best]))[:n]]
            near, common, millionths = near[best], common[best], millionths[best]
        found.append((np.full(len(near), i), near, common, millionths))
    i, near, common, millionths = (np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True))
    return pa.table([artists["artist_id"].take(pa.array(i)), others["artist_id"].take(pa.array(near)), common, millionths], PAIRS)


def _near_groups(played: DataFrame, groups: DataFrame, blocks: int, n: int) -> DataFrame:
    """For each audience, at least its ``n`` most similar others, with the listeners they share.

    Nearly every two popular artists share some listener, so pairs are never written or shuffled.
    Audiences are dealt into blocks, and each two blocks meet in one task, which counts the pairs
    of one artist at a time and returns only the best. What is shuffled is each audience's
    listeners, once per block.
    """
    # The smallest artist of a group stands for it.
    fans = (played.join(groups.select(F.col("leader").alias("artist_id")), "artist_id")
            .groupBy("artist_id").agg(F.collect_list("user_id").alias("listeners"))
            .withColumn("block", F.pmod(F.xxhash64("artist_id"), F.lit(blocks))))
    met = (fans.withColumn("__met", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
           .withColumn("low", F.least("block", "__met")).withColumn("high", F.greatest("block", "__met")).drop("__met"))

    def compare(both: pa.Table) -> pa.Table:
        low, high = (both.filter(pc.equal(both["block"], both[x])).sort_by("artist_id") for x in ("low", "high"))
        if both["low"][0] == both["high"][0]:
            return _nearest(low, low, n)
        return pa.concat_tables([_nearest(low, high, n), _nearest(high, low, n)] if len(low) and len(high) else [PAIRS.empty_table()])

    return met.groupBy("low", "high").applyInArrow(
        compare, "artist_id string, other_id string, common_listeners bigint, millionths bigint")


def _numbered(rows: DataFrame, key: str, member: str, n: int, name: str) -> DataFrame:
    """The ``n`` most similar rows of each key, ties to more common listeners, then to the smaller id."""
    order = Window.partitionBy(key).orderBy(F.desc("millionths"), F.desc("common_listeners"), member)
    return rows.withColumn(name, F.row_number().over(order)).where(F.col(name) <= n)


def similar_artists(play_log: DataFrame, n: int = 10) -> DataFrame:
    """For every played artist, the ``n`` artists whose listeners overlap most with its own.

    The similarity is the number of common listeners over the number who played at least one
    of the two, rounded half up to six places. Pairs with fewer than two common listeners don't
    count, so an artist may have no row.
    """
    played = played_artists(play_log)
    artists = _audiences(played)
    groups = artists.groupBy("audience").agg(F.min("artist_id").alias("leader"), F.first("listeners").alias("listeners"))
    # An artist is no partner of its own, so one more than n members can matter.
    place = Window.partitionBy("audience").orderBy("artist_id")
    foremost = (artists.withColumn("__place", F.row_number().over(place)).where(F.col("__place") <= n + 1)
                .join(groups.select("audience", "leader"), "audience")
                .select(F.col("leader").alias("other_id"), F.col("artist_id").alias("similar_artist_id")))

    # Every group brings at least one member, so n groups beside the own one are enough.
    near = _numbered(_near_groups(played, groups, _blocks(play_log, 6), n), "artist_id", "other_id", n, "__rank").drop("__rank")
    own = groups.select(F.col("leader").alias("artist_id"), F.col("leader").alias("other_id"),
                        F.col("listeners").alias("common_listeners"), F.lit(MILLION).cast("bigint").alias("millionths"))
    listed = _numbered(near.unionByName(own).join(foremost, "other_id"), "artist_id", "similar_artist_id", n + 1, "__rank")

    each = artists.join(groups.select("audience", "leader"), "audience").select("artist_id", "leader")
    rows = (each.join(listed.select(F.col("artist_id").alias("leader"), "similar_artist_id", "common_listeners",
                                    "millionths"), "leader")
            .where("artist_id <> similar_artist_id"))
    return _numbered(rows, "artist_id", "similar_artist_id", n, "similar_rank").select(
        "artist_id", "similar_rank", "similar_artist_id", "common_listeners",
        (F.col("millionths").cast("decimal(20,0)") / F.lit(MILLION)).cast("decimal(7,6)").alias("similarity"))


def _recommend(played: pa.Table, near: pa.Table, n: int) -> pa.Table:
    """The ``n`` best artists of each listener of a block, from lists of the artists similar to each played one."""
    others, millionths = (pc.list_flatten(near[x]) for x in ("others", "millionths"))
    users = pc.unique(played["user_id"])
    ids = pc.unique(pa.chunked_array([*played["artist_id"].chunks, *others.chunks], pa.string()))
    ids = ids.take(pc.sort_indices(ids))  # numbers are in order of id

    def number(values: pa.ChunkedArray, known: pa.Array) -> np.ndarray:
        return pc.index_in(values, value_set=known).to_numpy().astype(np.int64)

    start, length = np.zeros(len(ids), dtype=np.int64), np.zeros(len(ids), dtype=np.int64)
    at, size = number(near["played_id"], ids), pc.list_value_length(near["others"]).to_numpy().astype(np.int64)
    start[at], length[at] = np.cumsum(size) - size, size
    other, share = number(others, ids), millionths.to_numpy()

    own = np.sort(number(played["user_id"], users) * len(ids) + number(played["artist_id"], ids))
    user, artist = np.divmod(own, len(ids))
    # Whole listeners, a few at a time.
    last = np.flatnonzero(np.append(np.diff(user), 1)) + 1
    part = np.cumsum(length[artist])[last - 1] // (BLOCK // 2)
    edges = [0, *last[np.flatnonzero(np.append(np.diff(part), 1))].tolist()]
    found = []
    for lo, hi in zip(edges, edges[1:], strict=False):
        some = artist[lo:hi]
        places = _places(start[some], length[some])
        offered, which = np.unique(np.repeat(user[lo:hi], length[some]) * len(ids) + other[places], return_inverse=True)
        score = np.bincount(which, share[places], len(offered)).astype(np.int64)
        new = ~np.isin(offered, own[lo:hi], assume_unique=True)
        who, what = np.divmod(offered[new], len(ids))
        order = np.lexsort((what, -score[new], who))
        who, what, score = who[order], what[order], score[new][order]
        rank = np.arange(len(who)) - np.searchsorted(who, who) + 1
        found.append([x[rank <= n] for x in (who, rank, what, score)])
    who, rank, what, score = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.table({"user_id": users.take(pa.array(who)), "recommended_rank": pa.array(rank, pa.int32()),
                     "artist_id": ids.take(pa.array(what)), "millionths": score})


def recommend_artists(play_log: DataFrame, similar: DataFrame, artists: DataFrame, n: int = 10) -> DataFrame:
    """For every listener, ``n`` artists they have never played, by likeness to those they play.

    An artist's score is the sum of its similarity to each artist that the listener played. A
    listener has several candidates for every artist they played, so candidates are never
    shuffled: listeners are dealt into blocks, and each block gets the similar artists of those it
    played, once.
    """
    blocks = _blocks(play_log, 8)
    played = played_artists(play_log).withColumn("block", F.pmod(F.xxhash64("user_id"), F.lit(blocks)))
    kind = played.schema["user_id"].dataType.simpleString()
    listed = similar.groupBy("artist_id").agg(F.collect_list(F.struct(
        "similar_artist_id", (F.col("similarity") * MILLION).cast("bigint").alias("millionths"))).alias("near"))
    near = (played.select("block", "artist_id").distinct().join(listed, "artist_id")
            .select(F.col("block").alias("for_block"), F.col("artist_id").alias("played_id"),
                    F.col("near.similar_artist_id").alias("others"), F.col("near.millionths").alias("millionths")))

    def recommend(own: pa.Table, lists: pa.Table) -> pa.Table:
        return _recommend(own, lists, n)

    best = played.groupBy("block").cogroup(near.groupBy("for_block")).applyInArrow(
        recommend, f"user_id {kind}, recommended_rank int, artist_id string, millionths bigint")
    return (best.join(artists.select("artist_id", "artist_name", "artist_genre"), "artist_id", "left")
            .select("user_id", "recommended_rank", "artist_id", "artist_name", "artist_genre",
                    (F.col("millionths").cast("decimal(20,0)") / F.lit(MILLION)).cast("decimal(20,6)").alias("score")))
