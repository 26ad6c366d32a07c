"""Artist genres and images kept current as catalog documents stream in.

Documents are folded into ``genre_store`` and ``image_store``, which other jobs read, one at
a time in fetched_at order. The fold is kept order-independent: the table
``artist_fetch_times`` remembers when the latest document of each artist was fetched (and
the latest that carried a genre), and a document only applies when it is newer. So late
documents, batch boundaries and replays after a restart all lead to the same final tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.time import instant_to_utc
from tunelake.operators.keys import desc_time, keep_first
from tunelake.plans.store import TableStore
from tunelake.schemas import ARTIST_DOCS
from tunelake.streaming.common import finished, landed_stream, run_available

JOB = "stream_artist_upserts"

GENRE_COLUMNS = ["artist_id", "artist_name", "artist_genre", "last_updated_datetime_utc"]
FETCH_TIMES = "artist_fetch_times"
IMAGE_COLUMNS = ["artist_id", "artist_image_link", "last_updated_datetime_utc"]


def _newer(new: str, old: str):
    return F.col(new).isNotNull() & (F.col(old).isNull() | (F.col(new) > F.col(old)))


def fold_genres(state: DataFrame, docs: DataFrame) -> DataFrame:
    """Apply a batch of documents to genre state with fold columns doc_at, genre_at.

    A document whose first genre is missing or NULL leaves the genre as it is.
    """
    stamped = docs.select("artist_id", "name", "genres", instant_to_utc("fetched_at").alias("at"))
    latest = keep_first(stamped.select("artist_id", "name", "at"), ["artist_id"], desc_time("at"))
    with_genre = keep_first(stamped.where(F.get("genres", 0).isNotNull())
                            .select("artist_id", F.get("genres", 0).alias("genre"), F.col("at").alias("gat")),
                            ["artist_id"], desc_time("gat"))
    merged = (state.join(latest, "artist_id", "full_outer").join(with_genre, "artist_id", "left"))
    take = _newer("at", "doc_at")
    take_genre = _newer("gat", "genre_at")
    return merged.select(
        "artist_id",
        F.when(take, F.col("name")).otherwise(F.col("artist_name")).alias("artist_name"),
        F.when(take_genre, F.col("genre")).otherwise(F.col("artist_genre")).alias("artist_genre"),
        F.when(take, F.col("at")).otherwise(F.col("last_updated_datetime_utc")).alias("last_updated_datetime_utc"),
        F.when(take, F.col("at")).otherwise(F.col("doc_at")).alias("doc_at"),
        F.when(take_genre, F.col("gat")).otherwise(F.col("genre_at")).alias("genre_at"),
    )


def fold_images(state: DataFrame, docs: DataFrame) -> DataFrame:
    """Apply a batch of documents to image state with fold column doc_at."""
    stamped = docs.select("artist_id", F.get("images", 0)["url"].alias("link"),
                          instant_to_utc("fetched_at").alias("at"))
    latest = keep_first(stamped, ["artist_id"], desc_time("at"))
    merged = state.join(latest, "artist_id", "full_outer")
    take = _newer("at", "doc_at")
    return merged.select(
        "artist_id",
        F.when(take, F.col("link")).otherwise(F.col("artist_image_link")).alias("artist_image_link"),
        F.when(take, F.col("at")).otherwise(F.col("last_updated_datetime_utc")).alias("last_updated_datetime_utc"),
        F.when(take, F.col("at")).otherwise(F.col("doc_at")).alias("doc_at"),
    )


def latest_fetches(times: DataFrame, docs: DataFrame) -> DataFrame:
    """Fetch times with those of a batch of documents; applying a batch again changes nothing."""
    at = instant_to_utc("fetched_at")
    new = docs.select("artist_id", at.alias("doc_at"), F.when(F.get("genres", 0).isNotNull(), at).alias("genre_at"))
    return times.unionByName(new).groupBy("artist_id").agg(F.max("doc_at").alias("doc_at"), F.max("genre_at").alias("genre_at"))


def upsert_batch(store: TableStore, docs: DataFrame, batch_id: int) -> None:
    """Fold a micro-batch into both tables and note its fetch times, all together.

    Only the parts of the tables that hold changed artists are rewritten.
    """
    if finished(store, JOB, batch_id):
        return

    def genres(stored: DataFrame, docs: DataFrame) -> DataFrame:
        return fold_genres(stored.select(*GENRE_COLUMNS).join(times, "artist_id", "left"), docs).select(*GENRE_COLUMNS)

    def images(stored: DataFrame, docs: DataFrame) -> DataFrame:
        known = stored.select(*IMAGE_COLUMNS).join(times.drop("genre_at"), "artist_id", "left")
        return fold_images(known, docs).select(*IMAGE_COLUMNS)

    docs = docs.persist()
    try:
        times = store.read(FETCH_TIMES)
        with store.together(**{JOB: batch_id}):
            store.update("genre_store", docs, genres)
            store.update("image_store", docs, images)
            store.update(FETCH_TIMES, docs, latest_fetches)
    finally:
        docs.unpersist()


def stream_artist_upserts(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                          max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Fold every landed artist document into genres and images; return the genre table."""
    if not store.exists(FETCH_TIMES):
        store.replace(FETCH_TIMES, spark.createDataFrame(
            [], "artist_id string, doc_at timestamp_ntz, genre_at timestamp_ntz"))
    stream = landed_stream(spark, landing, ARTIST_DOCS, fmt, max_files_per_trigger)
    run_available(stream, lambda df, batch_id: upsert_batch(store, df, batch_id), checkpoint)
    return store.read("genre_store").select(*GENRE_COLUMNS)


def current_images(store: TableStore) -> DataFrame:
    return store.read("image_store").select(*IMAGE_COLUMNS)
