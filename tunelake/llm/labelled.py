"""Labelled documents to learn from, all or a bounded sample, and the fold kept out of learning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.shared import keep, restore, squeeze


def fold(id_column: str, folds: int) -> Column:
    """Whether a row belongs to the held-out fold: one document in ``folds``, by its id."""
    number = F.crc32(F.col(id_column).cast("string").cast("binary")) % folds
    return F.coalesce(number == 0, F.lit(False))


def _labels(labels: DataFrame, label: str, folds: int, id_column: str) -> DataFrame:
    """Labelled ids outside the held-out fold. An id with several labels counts as 1 if any is."""
    return (labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull() & ~fold(id_column, folds))
            .groupBy(F.col(id_column).alias("labelled_id")).agg(F.max(label).cast("int").alias("label")))


def _texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(F.col(id_column).alias("labelled_id"), F.col(text_column).cast("string").alias("text"))


def every(documents: DataFrame, labels: DataFrame, label: str, folds: int = 5, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """``text`` and ``label`` (0 or 1) of all labelled documents outside the held-out fold.

    Texts are compressed on their way to their labels, and written once for all who read the result.
    """
    texts = _texts(documents, id_column, text_column).where(F.col("labelled_id").isNotNull() & ~fold("labelled_id", folds))
    # Labels grow with the documents, so they are never broadcast.
    found = squeeze(texts).join(_labels(labels, label, folds, id_column).hint("merge"), "labelled_id")
    return keep(restore(found.select("text", "label")), "labelled")


def sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int, folds: int = 5,
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``text`` and ``label`` of at most ``max_rows`` labelled ids outside the held-out fold.

    Ids are picked by hash, so the choice is even and repeatable. Their list is what gets
    broadcast; it never exceeds ``max_rows``.
    """
    picked = _labels(labels, label, folds, id_column).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_rows)
    return _texts(documents, id_column, text_column).join(F.broadcast(picked), "labelled_id").select("text", "label")
