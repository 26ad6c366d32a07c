"""Genre prediction for played artists whose stored genre is missing or Unknown.

Each listener's taste is the share of their plays of artists with a known genre that
falls in each genre. An artist's predicted genre is the one with the largest sum of taste
shares over its listeners, each listener weighted by how often they played the artist.
This is a sparse product of the (artist x listener) play matrix with the (listener x
genre) taste matrix, expressed as one equi-join on the listener and two aggregations;
a listener contributes one row per (unlabelled artist, genre in their taste), so the
fan-out per listener is bounded by the number of genres, not by their plays.

Where an artist's listeners favour the winning genre no more than all listeners do, their
taste says nothing about the artist, and no genre is predicted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.text import UNKNOWN_GENRE, trim_spaces
from tunelake.operators.keys import keep_first


#: Standard errors by which the winning genre's share must exceed its share of all plays.
LEAST_EVIDENCE = 2.0


def artist_plays(play_log: DataFrame) -> DataFrame:
    """Plays per listener and space-trimmed artist id."""
    return (play_log.select("user_id", trim_spaces("artist_id").alias("artist_id"))
            .where(F.col("artist_id").isNotNull() & (F.col("artist_id") != ""))
            .groupBy("user_id", "artist_id").agg(F.count(F.lit(1)).alias("plays")))


def predict_genres(plays: DataFrame, labels: DataFrame, targets: DataFrame) -> DataFrame:
    """Predict a genre for each target artist from the labelled artists its listeners play.

    ``plays`` is (user_id, artist_id, plays), ``labels`` (artist_id, genre) for known
    artists, ``targets`` (artist_id) to predict. Targets none of whose listeners play a
    labelled artist, or whose listeners' taste is like everyone's, get no row.
    """
    known = plays.join(labels, "artist_id", "inner")
    taste = known.groupBy("user_id", "genre").agg(F.sum("plays").alias("__g"))
    totals = known.groupBy("user_id").agg(F.sum("plays").alias("__t"))
    shares = taste.join(totals, "user_id").select(
        "user_id", "genre", (F.col("__g") / F.col("__t")).alias("share"))
    wanted = plays.join(targets.select("artist_id").distinct(), "artist_id", "left_semi")
    votes = (wanted.join(shares, "user_id", "inner")
             .groupBy("artist_id", "genre")
             .agg(F.sum(F.col("plays") * F.col("share")).alias("score"),
                  F.count(F.lit(1)).alias("listeners")))
    mass = votes.groupBy("artist_id").agg(F.sum("score").alias("__mass"))
    best = keep_first(votes, ["artist_id"], [-F.col("score"), F.col("genre")])
    # One row per genre, few enough for a single window.
    usual = taste.groupBy("genre").agg(F.sum("__g").alias("__g")).select(
        "genre", (F.col("__g") / F.sum("__g").over(Window.partitionBy(F.lit(0)))).alias("__usual"))
    chance = F.sqrt(F.col("__usual") * (1 - F.col("__usual")) / F.col("listeners"))
    confidence = F.col("score") / F.col("__mass")
    return (best.join(mass, "artist_id").join(usual, "genre")
            .where((F.col("__usual") == 1) | (confidence > F.col("__usual") + LEAST_EVIDENCE * chance))
            .select("artist_id", F.col("genre").alias("predicted_genre"), confidence.alias("confidence"),
                    F.col("listeners").cast("long").alias("listeners")))


def _known(silver_genres: DataFrame) -> DataFrame:
    return (silver_genres.where(F.col("artist_genre") != UNKNOWN_GENRE)
            .select("artist_id", F.col("artist_genre").alias("genre")))


def predict_missing_genres(play_log: DataFrame, silver_genres: DataFrame, catalog_genres: DataFrame) -> DataFrame:
    """Genres of played artists whose cleaned stored genre is Unknown or absent.

    ``catalog_genres`` are cleaned genres of the artists' catalog documents. An artist that
    has one there takes it, with confidence 1 and no listeners asked, and it serves as a known
    genre for the others. Without enough evidence the predicted genre is NULL.
    """
    plays = artist_plays(play_log)
    stored = _known(silver_genres)
    listed = _known(catalog_genres).join(stored, "artist_id", "left_anti")
    labels = stored.unionByName(listed)
    targets = plays.select("artist_id").distinct().join(stored, "artist_id", "left_anti")
    names = (play_log.select(trim_spaces("artist_id").alias("artist_id"),
                             trim_spaces("artist_name").alias("artist_name"))
             .where(F.col("artist_name").isNotNull())
             .groupBy("artist_id").agg(F.min("artist_name").alias("artist_name")))
    predicted = predict_genres(plays, labels, targets.join(listed, "artist_id", "left_anti")).unionByName(
        listed.select("artist_id", F.col("genre").alias("predicted_genre"), F.lit(1.0).alias("confidence"),
                      F.lit(0).cast("long").alias("listeners")))
    return (targets.join(predicted, "artist_id", "left").join(names, "artist_id", "left")
            .select("artist_id", "artist_name", "predicted_genre", "confidence", "listeners"))
