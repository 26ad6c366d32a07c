"""Running a foreachBatch stream to completion over what has landed so far."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunelake.plans.store import TableStore


def landed_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of landed documents in arrival order, with an explicit schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def finished(store: TableStore, job: str, batch_id: int) -> bool:
    """Whether the writes of a micro-batch already count; Spark may replay one after a failure."""
    done = store.progress(job)
    return done is not None and batch_id <= done


def run_available(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None) -> None:
    """Process everything landed so far in micro-batches, then stop.

    ``trigger(availableNow=True)`` keeps the batch-size limits of the source, so a large
    backlog is still processed in bounded micro-batches.
    """
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
