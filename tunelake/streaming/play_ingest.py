"""Streaming ingest of landed play polls into the bronze play log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.plans.listening import ingest_plays
from tunelake.plans.store import TableStore
from tunelake.schemas import PLAY_POLLS
from tunelake.streaming.common import finished, landed_stream, run_available

JOB = "stream_play_ingest"


def ingest_batch(store: TableStore, polls: DataFrame, batch_id: int) -> None:
    """Load one micro-batch of polls against the log as stored so far, unless that is done."""
    if finished(store, JOB, batch_id):
        return
    polls = polls.persist()
    try:
        with store.together(**{JOB: batch_id}):
            ingest_plays(store, polls)
        store.compact("play_log")
    finally:
        polls.unpersist()


def stream_play_ingest(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                       max_files_per_trigger: int | None = None, fmt: str = "parquet",
                       redelivered_within: str | None = None) -> DataFrame:
    """Ingest every landed poll file and return the resulting play log state.

    By default nothing is dropped, however late it lands. ``redelivered_within`` (such as "7 days")
    drops polls delivered again within that time before they reach a load: their ids are kept in
    Spark's state store for so long. It also drops polls that land later than that after newer ones.
    """
    stream = landed_stream(spark, landing, PLAY_POLLS, fmt, max_files_per_trigger)
    if redelivered_within:
        stream = stream.withWatermark("polled_at", redelivered_within).dropDuplicatesWithinWatermark(["poll_id"])
    run_available(stream, lambda df, batch_id: ingest_batch(store, df, batch_id), checkpoint)
    return store.read("play_log")
