"""Per-listener listening and saved-library reports over the gold stars.

Plays are counted at the report's grain (listener, track, ...) before any dimension is
joined. Every dimension attribute a report needs is a function of the key it is joined
on, and a track's minutes are its play count times its length, so joining counts instead
of plays gives the same rows while the joins see one row per (listener, track) rather than
one per play. Catalyst does not push an aggregate below a join by itself.

Join types differ between reports on purpose and change the answers; each is documented.
Ordering is applied only by the ``*_ordered`` wrappers, as the final step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.measures import minutes_from_seconds
from tunelake.functions.text import UNKNOWN_GENRE, trim_spaces
from tunelake.operators.keys import keep_first
from tunelake.sources.library import SNAPSHOT, kept_pages, page_items

MINUTES = "total_minutes_listened"


def _counts(fact: DataFrame, *grain: str | Column) -> DataFrame:
    """Plays at a grain; ``fact`` has one row per play, or counted ones with their number in ``plays``."""
    plays = F.sum("plays") if "plays" in fact.columns else F.count(F.lit(1))
    return fact.groupBy("user_id", *grain).agg(plays.alias("__plays"))


def _seconds(duration: Column) -> Column:
    """Listened seconds of a counted row: plays times the track length, exact."""
    return F.col("__plays").cast("decimal(18,0)") * duration


def _minutes(duration: Column) -> Column:
    return minutes_from_seconds(F.sum(_seconds(duration))).alias(MINUTES)


def top_songs(fact: DataFrame, tracks: DataFrame, artists: DataFrame, albums: DataFrame) -> DataFrame:
    """Plays and minutes per listener and track; no limit.

    Artist and album are reached through the track (left joins). Plays with a NULL track
    id or no track row form one group per listener whose track columns are all NULL.

    Plays are counted once per (listener, track) before the joins; the last aggregation
    only brings a listener's unmatched counts together.
    """
    t, a, b = tracks.alias("t"), artists.alias("a"), albums.alias("b")
    joined = (_counts(fact, "track_id").alias("c")
              .join(t, F.col("c.track_id") == F.col("t.track_id"), "left")
              .join(a, F.col("t.artist_id") == F.col("a.artist_id"), "left")
              .join(b, F.col("t.album_id") == F.col("b.album_id"), "left"))
    return joined.groupBy("c.user_id", "t.track_id", "t.song_name", "a.artist_name", "t.album_id",
                          "b.album_art_link", "a.artist_image_link").agg(
        F.sum("__plays").alias("play_count"), _minutes(F.col("t.song_duration_sec"))).select(
        "user_id", "track_id", "song_name", "artist_name", "album_id", "album_art_link", "play_count", MINUTES,
        "artist_image_link")


def top_songs_ordered(df: DataFrame) -> DataFrame:
    return df.orderBy("user_id", F.desc("play_count"), F.asc_nulls_last("track_id"))


def top_artists(fact: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Minutes per listener and artist, the artist reached through the play.

    Inner joins: plays lacking a track row or an artist row drop out.
    """
    t, a = tracks.alias("t"), artists.alias("a")
    counts = _counts(fact, "track_id", "artist_id").alias("c")
    joined = (counts
              .join(t, F.col("c.track_id") == F.col("t.track_id"), "inner")
              .join(a, F.col("c.artist_id") == F.col("a.artist_id"), "inner"))
    return joined.groupBy(
        F.col("c.user_id").alias("user_id"),
        F.col("a.artist_id").alias("artist_id"),
        F.col("a.artist_name").alias("artist_name"),
        F.col("a.artist_image_link").alias("artist_image_link"),
    ).agg(_minutes(F.col("t.song_duration_sec"))).select(
        "user_id", "artist_id", "artist_name", MINUTES, "artist_image_link")


def top_artists_ordered(df: DataFrame) -> DataFrame:
    return df.orderBy("user_id", F.desc_nulls_last(MINUTES), "artist_id")


def rank_artists(top: DataFrame, n: int) -> DataFrame:
    """Number each listener's artists by minutes (NULL last, ties to the smaller id).

    Keeping ranks up to ``n`` turns the window into a window group limit: each partition
    keeps only its ``n`` best rows per listener before the shuffle.
    """
    order = Window.partitionBy("user_id").orderBy(F.desc_nulls_last(MINUTES), F.asc("artist_id"))
    return (top.withColumn("artist_rank", F.row_number().over(order).cast("int"))
            .where(F.col("artist_rank") <= n))


def listening_by_day(fact: DataFrame, tracks: DataFrame) -> DataFrame:
    """Plays and minutes per listener and local day with plays (left join to tracks)."""
    t = tracks.alias("t")
    counts = _counts(fact, "played_date_local", "track_id").alias("c")
    joined = counts.join(t, F.col("c.track_id") == F.col("t.track_id"), "left")
    return joined.groupBy(F.col("c.user_id").alias("user_id"),
                          F.col("c.played_date_local").alias("played_date_local")).agg(
        F.sum("__plays").alias("total_plays"),
        _minutes(F.col("t.song_duration_sec")),
    )


def listening_by_day_ordered(df: DataFrame) -> DataFrame:
    return df.orderBy("user_id", F.desc_nulls_last(MINUTES), "played_date_local")


def listening_overall(fact: DataFrame, tracks: DataFrame) -> DataFrame:
    """Total minutes per listener over plays whose track is in the track dimension.

    Every listener with plays gets a row. A left join that sums the lengths of matched
    tracks gives the same totals as the inner join, and keeps listeners with no match
    (their total is NULL) without a second pass.
    """
    t = tracks.alias("t")
    counts = _counts(fact, "track_id").alias("c")
    joined = counts.join(t, F.col("c.track_id") == F.col("t.track_id"), "left")
    return joined.groupBy(F.col("c.user_id").alias("user_id")).agg(_minutes(F.col("t.song_duration_sec")))


def listening_by_hour(fact: DataFrame, tracks: DataFrame) -> DataFrame:
    """Plays and minutes per listener and local hour of day (0-23), hours with plays only.

    Counted like the daily series: plays without a track row count as plays and add no
    minutes.
    """
    t = tracks.alias("t")
    hour = F.hour("played_at_local").alias("hour")
    counts = _counts(fact, hour, "track_id").alias("c")
    joined = counts.join(t, F.col("c.track_id") == F.col("t.track_id"), "left")
    return joined.groupBy(F.col("c.user_id").alias("user_id"), F.col("c.hour").alias("hour")).agg(
        F.sum("__plays").alias("plays"),
        _minutes(F.col("t.song_duration_sec")),
    )


def listening_by_hour_ordered(df: DataFrame) -> DataFrame:
    return df.orderBy("user_id", "hour")


def listening_streaks(fact: DataFrame) -> DataFrame:
    """Per listener, the longest run of consecutive local days with plays.

    Gaps and islands: numbering a listener's distinct play days in date order, every day
    of one run has the same (date - number). A listener has at most one row per day of
    the covered span, so the window per listener stays small even for the heaviest one.
    The earliest of equally long runs wins.
    """
    days = fact.select("user_id", "played_date_local").distinct()
    order = Window.partitionBy("user_id").orderBy("played_date_local")
    islands = days.withColumn("__run", F.date_sub("played_date_local", F.row_number().over(order)))
    runs = islands.groupBy("user_id", "__run").agg(
        F.count(F.lit(1)).alias("longest_streak_days"),
        F.min("played_date_local").alias("streak_start"),
        F.max("played_date_local").alias("streak_end"))
    active = days.groupBy("user_id").agg(F.count(F.lit(1)).alias("active_days"))
    best = keep_first(runs.drop("__run"), ["user_id"],
                      [-F.col("longest_streak_days"), F.col("streak_start")])
    return (best.join(active, "user_id")
            .select("user_id", F.col("longest_streak_days").cast("int").alias("longest_streak_days"),
                    "streak_start", "streak_end", "active_days"))


def artist_discoveries(fact: DataFrame) -> DataFrame:
    """Per listener and local month: distinct artists played, and how many of them the
    listener played that month for the first time ever.

    Both counts come from aggregates of (listener, artist, month); the first month of
    each (listener, artist) is a grouped minimum, so no window spans a listener's plays.
    """
    month = _month("played_date_local").alias("month")
    pairs = fact.where(F.col("artist_id").isNotNull()).select("user_id", "artist_id", month).distinct()
    played = pairs.groupBy("user_id", "month").agg(F.count(F.lit(1)).alias("artists_played"))
    firsts = (pairs.groupBy("user_id", "artist_id").agg(F.min("month").alias("month"))
              .groupBy("user_id", "month").agg(F.count(F.lit(1)).alias("new_artists")))
    return (played.join(firsts, ["user_id", "month"], "left")
            .select("user_id", "month", "artists_played",
                    F.coalesce("new_artists", F.lit(0)).cast("long").alias("new_artists")))


def _month(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def monthly_genres(fact: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays and minutes per listener, local month and genre.

    Plays without a track row stay (adding no minutes); plays whose own artist has no
    artist row are dropped.
    """
    t, a = tracks.alias("t"), artists.alias("a")
    counts = _counts(fact, _month("played_date_local").alias("month"), "track_id", "artist_id").alias("c")
    joined = (counts
              .join(t, F.col("c.track_id") == F.col("t.track_id"), "left")
              .join(a, F.col("c.artist_id") == F.col("a.artist_id"), "inner"))
    return joined.groupBy(F.col("c.user_id").alias("user_id"), F.col("c.month").alias("month"),
                          F.col("a.artist_genre").alias("artist_genre")).agg(
        F.sum("__plays").alias("plays"),
        _minutes(F.col("t.song_duration_sec")),
    )


def monthly_genres_ordered(df: DataFrame) -> DataFrame:
    return df.orderBy("user_id", "month", F.desc_nulls_last(MINUTES), "artist_genre")


def genre_diversity(fact: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Per listener and local month, the number of genres and the entropy of time across them, in bits.

    Counts the plays that :func:`monthly_genres` counts. Shares come from unrounded seconds;
    genres without any take no part in them, and the entropy is NULL if none is left. The
    array per listener and month holds one number per genre.
    """
    t, a = tracks.alias("t"), artists.alias("a")
    counts = _counts(fact, _month("played_date_local").alias("month"), "track_id", "artist_id").alias("c")
    genres = (counts.join(t, F.col("c.track_id") == F.col("t.track_id"), "left")
              .join(a, F.col("c.artist_id") == F.col("a.artist_id"), "inner")
              .groupBy("c.user_id", "c.month", "a.artist_genre")
              .agg(F.sum(_seconds(F.col("t.song_duration_sec"))).cast("double").alias("seconds")))
    months = genres.groupBy("user_id", "month").agg(
        F.count(F.lit(1)).alias("genres"), F.sum(F.when(F.col("seconds") > 0, F.col("seconds"))).alias("total"),
        F.array_sort(F.collect_list(F.when(F.col("seconds") > 0, F.col("seconds")))).alias("times"))
    share = F.transform("times", lambda s: s / F.col("total"))
    entropy = F.aggregate(share, F.lit(0.0), lambda sum_, p: sum_ - p * F.log2(p))
    return months.select("user_id", "month", "genres", F.when(
        F.col("total") > 0, F.least(entropy, F.log2("genres"))).alias("genre_entropy"))


def artist_fan_ranks(top: DataFrame, bucket_minutes: int = 64) -> DataFrame:
    """Each listener's place among all listeners of an artist, by the minutes of :func:`top_artists`.

    Equal minutes share a rank. Listeners are first counted per artist and distinct number of
    minutes, and these numbers ranked in buckets of ``bucket_minutes``, so no window holds
    all listeners of a popular artist. ``top_percent`` is rounded up.
    """
    heard = top.where(F.col(MINUTES).isNotNull()).select("user_id", "artist_id", "artist_name", MINUTES)
    levels = (heard.groupBy("artist_id", MINUTES).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("bucket", F.floor(F.col(MINUTES) / bucket_minutes)))
    before = (Window.unboundedPreceding, -1)
    artist = Window.partitionBy("artist_id")
    buckets = (levels.groupBy("artist_id", "bucket").agg(F.sum("n").alias("n"))
               .select("artist_id", "bucket", F.sum("n").over(artist).alias("fans"),
                       F.sum("n").over(artist.orderBy(F.desc("bucket")).rowsBetween(*before)).alias("above")))
    inside = Window.partitionBy("artist_id", "bucket").orderBy(F.desc(MINUTES)).rowsBetween(*before)
    ranks = (levels.withColumn("nearer", F.sum("n").over(inside)).join(buckets, ["artist_id", "bucket"])
             .select("artist_id", MINUTES, "fans", (F.coalesce("above", F.lit(0)) + F.coalesce("nearer", F.lit(0)) + 1)
                     .alias("fan_rank")))
    return heard.join(ranks, ["artist_id", MINUTES]).select(
        "user_id", "artist_id", "artist_name", MINUTES, "fan_rank", "fans",
        F.ceil(F.col("fan_rank") * 100 / F.col("fans")).cast("int").alias("top_percent"))


def saved_track_plays(saved: DataFrame, play_log: DataFrame) -> DataFrame:
    """How often each saved track was played by its listener, in all and since it was saved.

    Track ids match without the spaces around them. A track never played keeps its row.
    """
    plays = play_log.select(F.col("user_id").alias("listener"), trim_spaces("track_id").alias("played"), "played_at_utc")
    joined = saved.join(plays, (F.col("user_id") == F.col("listener")) & (trim_spaces("track_id") == F.col("played")), "left")
    return joined.groupBy("user_id", "track_id", "track_name", "artist_name", "added_at").agg(
        F.count("played").alias("total_plays"),
        F.count_if(F.col("played_at_utc") >= F.col("added_at")).alias("since"),
        F.max("played_at_utc").alias("last_played_at_utc"),
    ).select("user_id", "track_id", "track_name", "artist_name", "added_at", "total_plays",
             F.when(F.col("added_at").isNotNull(), F.col("since")).alias("plays_since_saved"), "last_played_at_utc")


def library_changes(pages: DataFrame) -> DataFrame:
    """Tracks added to and removed from each listener's library since the previous snapshot.

    A listener's first snapshot gives no rows, and neither does a track that only moved, was
    renamed or was saved again. The name is the one at the track's first place in the snapshot
    that has it. Each snapshot's tracks are set against the snapshot itself and the next one;
    what then stands on one side alone has changed.
    """
    order = Window.partitionBy("user_id").orderBy("snapshot_at")
    at = F.col("snapshot_at")
    snapshots = pages.select(*SNAPSHOT).dropna().distinct().select(
        *SNAPSHOT, F.when(F.lag(at).over(order).isNotNull(), at).alias("added"), F.lead(at).over(order).alias("removed"))
    place = F.struct("page_offset", "item_pos", "track_name")
    tracks = (page_items(kept_pages(pages)).withColumn("track_id", trim_spaces("track_id")).where("track_id IS NOT NULL")
              .groupBy(*SNAPSHOT, "track_id").agg(F.min(place)["track_name"].alias("track_name")))
    sides = tracks.join(snapshots, SNAPSHOT).select("user_id", "track_id", "track_name", F.explode(F.array(
        *(F.struct(F.col(side).alias("snapshot_at"), F.lit(side).alias("change")) for side in ("added", "removed")))).alias("side"))
    return (sides.select("user_id", "side.snapshot_at", "track_id", "side.change", "track_name").where(at.isNotNull())
            .groupBy(*SNAPSHOT, "track_id").agg(F.count("*").alias("sides"), F.min("change").alias("change"),
                                                F.min("track_name").alias("track_name"))
            .where("sides = 1").drop("sides"))


def monthly_genre_artists(fact: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays and minutes per listener, local month, genre and artist; no top-N cut."""
    t, a = tracks.alias("t"), artists.alias("a")
    counts = _counts(fact, _month("played_date_local").alias("month"), "track_id", "artist_id").alias("c")
    joined = (counts
              .join(t, F.col("c.track_id") == F.col("t.track_id"), "inner")
              .join(a, F.col("c.artist_id") == F.col("a.artist_id"), "inner"))
    return joined.groupBy(
        F.col("c.user_id").alias("user_id"), F.col("c.month").alias("month"),
        F.col("a.artist_genre").alias("artist_genre"), F.col("a.artist_id").alias("artist_id"),
        F.col("a.artist_name").alias("artist_name"),
    ).agg(F.sum("__plays").alias("plays"), _minutes(F.col("t.song_duration_sec")))


def monthly_genre_artists_ordered(df: DataFrame) -> DataFrame:
    return df.orderBy("user_id", "month", "artist_genre", F.desc_nulls_last(MINUTES), "artist_id")


def top_songs_with_previews(songs: DataFrame, song_previews: DataFrame) -> DataFrame:
    """Top-song rows of tracks that have a song preview row, with its link.

    A preview row with a NULL link still matches.
    """
    previews = song_previews.select("user_id", "track_id", "audio_preview_url")
    return songs.join(previews, ["user_id", "track_id"], "inner").select(*songs.columns, "audio_preview_url")


def top_artists_with_previews(top: DataFrame, artist_previews: DataFrame) -> DataFrame:
    """The five top artists per listener, numbered, with the preview stored for the rank."""
    ranked = rank_artists(top, 5)
    previews = artist_previews.select("user_id", "artist_rank", "audio_preview_url")
    return (ranked.join(previews, ["user_id", "artist_rank"], "left")
            .select("user_id", "artist_id", "artist_name", MINUTES, "artist_image_link",
                    "artist_rank", "audio_preview_url"))


def _saved_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy("user_id", "artist_id").agg(
        F.count("track_id").alias("total_saved_songs"),
        F.count_distinct("album_id").alias("total_saved_albums"),
    )


def album_diversity(fact: DataFrame, saved_artists: DataFrame) -> DataFrame:
    """Saved tracks and distinct saved albums per listener and artist.

    Left join: an artist with no saved-artist row keeps a NULL name.
    """
    names = saved_artists.select("artist_id", "artist_name")
    return (_saved_counts(fact).join(names, "artist_id", "left")
            .select("user_id", "artist_id", "artist_name", "total_saved_songs", "total_saved_albums"))


def top_saved_artists(fact: DataFrame, saved_artists: DataFrame) -> DataFrame:
    """Saved tracks per listener and artist."""
    return album_diversity(fact, saved_artists).drop("total_saved_albums")


def saved_artists_ordered(df: DataFrame) -> DataFrame:
    return df.orderBy("user_id", F.desc("total_saved_songs"), "artist_id")


def saved_genre_summary(fact: DataFrame, saved_artists: DataFrame) -> DataFrame:
    """Saves per listener and genre, with the listener's number of saved-artist genres.

    Unmatched artists count as Unknown saves but add no genre to ``total_genres``, which
    is counted over the matched dimension rows.
    """
    per_artist = fact.groupBy("user_id", "artist_id").agg(F.count(F.lit(1)).alias("__saves"))
    dim = saved_artists.select("artist_id", "artist_genre").alias("d")
    joined = per_artist.alias("p").join(dim, F.col("p.artist_id") == F.col("d.artist_id"), "left")
    genre = F.coalesce(F.col("d.artist_genre"), F.lit(UNKNOWN_GENRE))
    counts = joined.groupBy(F.col("p.user_id").alias("user_id"), genre.alias("genre")).agg(
        F.sum("__saves").alias("song_count"))
    genres = joined.groupBy(F.col("p.user_id").alias("user_id")).agg(
        F.count_distinct(F.col("d.artist_genre")).alias("total_genres"))
    return counts.join(genres, "user_id", "inner").select("user_id", "genre", "song_count", "total_genres")


def saved_genre_summary_ordered(df: DataFrame) -> DataFrame:
    return df.orderBy("user_id", F.desc("song_count"), "genre")
