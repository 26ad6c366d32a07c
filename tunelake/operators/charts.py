"""Weekly charts across all listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weekly_track_chart(silver_plays: DataFrame, tracks: DataFrame, size: int = 100) -> DataFrame:
    """The ``size`` most played tracks of each local week, with their earlier places.

    Ties go to the track with more listeners, then to the smaller id. Plays are counted per
    listener first, so a track that everyone plays is added up from partial counts. Earlier places are
    looked up in the charts alone, a row for each week and place.
    """
    # date_trunc to the week gives its Monday.
    plays = (silver_plays.where(F.col("track_id").isNotNull())
             .select(F.to_date(F.date_trunc("week", "played_date_local")).alias("week"), "track_id", "user_id"))
    counts = (plays.groupBy("week", "track_id", "user_id").agg(F.count(F.lit(1)).alias("plays"))
              .groupBy("week", "track_id").agg(F.sum("plays").alias("plays"), F.count("user_id").alias("listeners")))
    best = Window.partitionBy("week").orderBy(F.desc("plays"), F.desc("listeners"), "track_id")
    chart = counts.withColumn("chart_position", F.row_number().over(best)).where(F.col("chart_position") <= size)
    weeks = Window.partitionBy("track_id").orderBy("week")
    so_far = weeks.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_week = F.lag("week").over(weeks) == F.date_sub("week", 7)
    placed = chart.select(
        "week", "chart_position", "track_id", "plays",
        F.when(last_week, F.lag("chart_position").over(weeks)).alias("previous_position"),
        F.min("chart_position").over(so_far).alias("best_position"),
        F.count(F.lit(1)).over(so_far).alias("weeks_on_chart"))
    return placed.join(tracks.select("track_id", "song_name"), "track_id", "left").select(
        "week", "chart_position", "track_id", "song_name", "plays", "previous_position", "best_position", "weeks_on_chart")
