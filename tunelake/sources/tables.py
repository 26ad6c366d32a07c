"""Reading landed and stored tables by name with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.schemas import ARTIST_DOCS, LIBRARY_PAGES, PLAY_POLLS, TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table kept as Parquet under ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_polls_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed "recently played" responses as JSON lines, read with the nested schema."""
    return spark.read.schema(PLAY_POLLS).json(path)


def read_pages_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed saved-library pages as JSON lines, read with the nested schema."""
    return spark.read.schema(LIBRARY_PAGES).json(path)


def read_artist_docs_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed artist catalog documents as JSON lines, read with the nested schema."""
    return spark.read.schema(ARTIST_DOCS).json(path)
