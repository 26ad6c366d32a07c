"""Relational database connector: bulk export of the gold tables, parallel import.

Writes go through Spark's JDBC writer with batched inserts from every partition; reads
split a numeric or date column into ``num_partitions`` ranges so each task reads one
range, and push filters and the column list into the database query.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                batch_size: int = 10_000, num_partitions: int | None = None,
                properties: Mapping[str, str] | None = None) -> None:
    """Bulk-insert ``df`` into ``table``; ``mode="overwrite"`` truncates it first."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("truncate", "true"))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()


def export_star(tables: Mapping[str, DataFrame], url: str, prefix: str = "",
                properties: Mapping[str, str] | None = None) -> None:
    """Write every gold table of a star to the database, replacing earlier contents."""
    for name, df in tables.items():
        write_table(df, url, prefix + name, mode="overwrite", properties=properties)


def read_table(spark: SparkSession, url: str, table_or_query: str,
               partition_column: str | None = None, lower: int | str | None = None,
               upper: int | str | None = None, num_partitions: int = 1,
               fetch_size: int = 10_000, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a table, or ``(SELECT ...) AS q``, in ``num_partitions`` parallel ranges."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
              .option("fetchsize", str(fetch_size)))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
