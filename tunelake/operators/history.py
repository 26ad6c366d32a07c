"""What the landed documents and polls tell of time: artists' versions, and breaks in the plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.text import trim_spaces
from tunelake.functions.time import epoch_ms_to_utc, instant_to_utc, iso_instant_to_utc
from tunelake.operators.keys import keep_first

STATE = ["artist_name", "artist_genre", "artist_image_link"]
#: The most plays that one poll asks for.
POLL_SIZE = 50


def artist_versions(docs: DataFrame) -> DataFrame:
    """Every version of an artist's name, first genre and first image, with its time span.

    A version starts where any of the three differs from the fetch before, NULL being equal to
    NULL. A state that returns later is a new version. The latest has no end.
    """
    states = keep_first(docs.select(
        "artist_id", "fetched_at", F.col("name").alias("artist_name"), F.get("genres", F.lit(0)).alias("artist_genre"),
        F.get("images", F.lit(0))["url"].alias("artist_image_link")), ["artist_id", "fetched_at"], [])
    in_time = Window.partitionBy("artist_id").orderBy("fetched_at")
    state = F.struct(*STATE)
    changed = (states.withColumn("__before", F.lag(state).over(in_time))
               .where(F.col("__before").isNull() | ~state.eqNullSafe(F.col("__before"))))
    return changed.select("artist_id", F.col("fetched_at").alias("valid_from"),
                          F.lead("fetched_at").over(in_time).alias("valid_to"), *STATE)


def artist_history(docs: DataFrame, play_log: DataFrame) -> DataFrame:
    """Artist versions with the number of plays under each; the first also takes all earlier plays.

    Plays are counted by artist and hour, and by the exact version only in the hours in which one
    starts, so no task sorts the plays of a popular artist. Each count then goes to the latest
    version that had started.
    """
    versions = artist_versions(docs).withColumn("__from", instant_to_utc("valid_from"))
    starts = (versions.groupBy("artist_id", F.date_trunc("hour", "__from").alias("__hour"))
              .agg(F.collect_list("__from").alias("__starts")))
    plays = (play_log.select(trim_spaces("artist_id").alias("artist_id"), "played_at_utc",
                             F.date_trunc("hour", "played_at_utc").alias("__hour"))
             .join(starts, ["artist_id", "__hour"], "left"))
    started = F.array_max(F.filter("__starts", lambda start: start <= F.col("played_at_utc")))
    counts = (plays.groupBy("artist_id", F.coalesce(started, F.col("__hour").cast("timestamp_ntz")).alias("__at"))
              .agg(F.count(F.lit(1)).alias("plays")))
    known = counts.join(versions.select("artist_id").distinct(), "artist_id", "left_semi")
    line = known.withColumn("__from", F.lit(None).cast("timestamp_ntz")).unionByName(
        versions.select("artist_id", F.col("__from").alias("__at"), F.lit(0).cast("bigint").alias("plays"), "__from"))
    artist = Window.partitionBy("artist_id")
    current = F.coalesce(F.max("__from").over(artist.orderBy("__at")), F.min("__from").over(artist))
    per_version = (line.withColumn("__from", current).groupBy("artist_id", "__from").agg(F.sum("plays").alias("plays")))
    return versions.join(per_version, ["artist_id", "__from"]).select(
        "artist_id", "valid_from", "valid_to", *STATE, "plays")


def poll_gaps(polls: DataFrame, play_log: DataFrame) -> DataFrame:
    """Breaks between the times that polls and stored plays cover, and whether plays may be lost there.

    A poll covers the time from its earliest to its latest play, a listener's stored plays the
    time from the first to the last. Nothing is missing before a poll that wasn't full and asked for
    all plays since the break or an earlier instant. Polls inside the stored time can't border
    on a break and are dropped first, so what is sorted per listener is only what came later.
    """
    times = F.transform("items", lambda item: iso_instant_to_utc(item["played_at"]))
    short = F.size("items") < POLL_SIZE
    covered = polls.select(
        "user_id", F.array_min(times).alias("start"), F.array_max(times).alias("end"),
        F.when(short, epoch_ms_to_utc("after_ms")).alias("asked_from"),
        (short & F.col("after_ms").isNull()).alias("asked_for_all")).where("start IS NOT NULL")
    stored = play_log.groupBy("user_id").agg(F.min("played_at_utc").alias("first"), F.max("played_at_utc").alias("last"))
    inside = (F.col("start") > F.col("first")) & (F.col("end") <= F.col("last"))
    later = covered.join(stored, "user_id", "left").where(~F.coalesce(inside, F.lit(False))).drop("first", "last")
    spans = later.unionByName(stored.select(
        "user_id", F.col("first").alias("start"), F.col("last").alias("end"),
        F.lit(None).cast("timestamp_ntz").alias("asked_from"), F.lit(False).alias("asked_for_all")))
    starts = spans.groupBy("user_id", "start").agg(
        F.max("end").alias("end"), F.min("asked_from").alias("asked_from"), F.max("asked_for_all").alias("asked_for_all"))
    earlier = Window.partitionBy("user_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    complete = F.col("asked_for_all") | F.coalesce(F.col("asked_from") <= F.col("last_play_before"), F.lit(False))
    return (starts.withColumn("last_play_before", F.max("end").over(earlier)).where("start > last_play_before")
            .select("user_id", "last_play_before", F.col("start").alias("first_play_after"),
                    (~complete).alias("may_be_lost")))
