"""Genre prediction from co-listening, checked by held-out accuracy."""

import os
import random

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tunelake.operators import clean
from tunelake.operators.genre_model import predict_genres, predict_missing_genres
from tunelake.operators.loads import catalog_genre_batch
from tunelake.sources.tables import read_table


def test_held_out_accuracy_beats_majority(spark):
    # Made-up listeners: each mostly plays artists of one taste cluster.
    rng = random.Random(7)
    genres = ["jazz", "metal", "pop", "folk"]
    artists = {f"a{g}{i}": g for g in genres for i in range(25)}
    plays = []
    for u in range(400):
        taste = genres[u % len(genres)] if u % 5 else "pop"
        for _ in range(40):
            g = taste if rng.random() < 0.8 else rng.choice(genres)
            plays.append((u, f"a{g}{rng.randrange(25)}", 1))
    df = spark.createDataFrame(plays, "user_id long, artist_id string, plays long") \
        .groupBy("user_id", "artist_id").agg(F.sum("plays").alias("plays"))
    held_out = {a for a in artists if hash(a) % 5 == 0} or set(list(artists)[:20])
    labels = spark.createDataFrame([(a, g) for a, g in artists.items() if a not in held_out],
                                   "artist_id string, genre string")
    targets = spark.createDataFrame([(a,) for a in held_out], "artist_id string")
    predicted = {r.artist_id: r.predicted_genre for r in predict_genres(df, labels, targets).collect()}
    accuracy = sum(predicted.get(a) == artists[a] for a in held_out) / len(held_out)
    majority = max(sum(artists[a] == g for a in held_out) for g in genres) / len(held_out)
    assert accuracy > majority
    assert accuracy >= 0.9


def test_predicts_only_missing_or_unknown(spark):
    root = os.path.join(data_dir(), "sf0.01")
    log = read_table(spark, root, "play_log")
    silver = clean.clean_genres(read_table(spark, root, "genre_store"))
    known = {r.artist_id for r in silver.where(F.col("artist_genre") != "Unknown").collect()}
    listed = clean.clean_genres(catalog_genre_batch(log, read_table(spark, root, "artist_docs")))
    out = predict_missing_genres(log, silver, listed).collect()
    assert out and not ({r.artist_id for r in out} & known)
    assert all(r.predicted_genre is None or 0 < r.confidence <= 1 for r in out)
    assert len({r.artist_id for r in out}) == len(out)
    in_catalog = {r.artist_id: r.artist_genre for r in listed.where(F.col("artist_genre") != "Unknown").collect()}
    found = {r.artist_id: r.predicted_genre for r in out}
    assert any(a in in_catalog for a in found)
    assert all(found[a] == in_catalog[a] for a in found if a in in_catalog)


def test_no_genre_without_evidence(spark):
    # Made-up listeners who all share one taste: it can't tell what the unknown artist plays.
    plays = spark.createDataFrame([(u, a, n) for u in range(50) for a, n in (("x", 3), ("y", 2), ("new", 1))],
                                  "user_id long, artist_id string, plays long")
    labels = spark.createDataFrame([("x", "jazz"), ("y", "folk")], "artist_id string, genre string")
    targets = spark.createDataFrame([("new",)], "artist_id string")
    assert predict_genres(plays, labels, targets).isEmpty()
