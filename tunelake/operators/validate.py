"""Quarantine report of landed poll items that cannot be loaded or that conflict."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.text import trim_spaces
from tunelake.sources.polls import poll_items

# Quarantine reasons, in the order they are checked.
REASONS = ["items_missing", "bad_played_at", "no_track", "no_track_name", "no_artist", "key_conflict"]


def validate_polls(polls: DataFrame, play_log: DataFrame) -> DataFrame:
    """Quarantine report of the items of ``polls`` (see ``validate_items``)."""
    return validate_items(polls, poll_items(polls), play_log)


def validate_items(polls: DataFrame, items: DataFrame, play_log: DataFrame) -> DataFrame:
    """One row per problem item of each distinct poll, with the first reason that applies.

    A poll without an items list gives one row with a NULL position. An item conflicts
    when its (listener, instant) is stored with another space-trimmed track id, or with
    a NULL track id on exactly one side.
    """
    stored = play_log.select("user_id", "played_at_utc",
                             trim_spaces("track_id").alias("__stored_track"),
                             F.lit(True).alias("__stored"))
    joined = items.join(stored, ["user_id", "played_at_utc"], "left")
    mine = trim_spaces("track_id")
    theirs = F.col("__stored_track")
    conflict = F.col("__stored").isNotNull() & (
        (theirs != mine) | (theirs.isNull() != mine.isNull()))
    reason = (F.when(F.col("played_at_utc").isNull(), "bad_played_at")
              .when(F.col("track_missing"), "no_track")
              .when(F.col("song_name").isNull(), "no_track_name")
              .when(F.col("artist_name").isNull(), "no_artist")
              .when(conflict, "key_conflict"))
    bad_items = (joined.select("poll_id", "item_pos", "user_id", reason.alias("reason"))
                 .where(F.col("reason").isNotNull()))
    missing = (polls.where(F.col("items").isNull())
               .select("poll_id", F.lit(None).cast("int").alias("item_pos"), "user_id",
                       F.lit("items_missing").alias("reason"))
               .distinct())
    return missing.unionByName(bad_items)
