"""Intermediate tables in the cluster's shared folder, and texts on their way through a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType

from tunelake.session import new_run_folder


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    The copy cuts the lineage: losing an executor later costs no recomputation, and each
    reader loads only the columns it needs.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_ZSTD = pa.Codec("zstd", compression_level=1)


def _squeeze(text: str) -> bytes:
    data = text.encode()
    return len(data).to_bytes(8, "little") + _ZSTD.compress(data, asbytes=True)


def _restore(data: bytes) -> str:
    return _ZSTD.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True).decode()


def _each(rows: DataFrame, column: str, change: Callable, kind: DataType) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [None if x is None else change(x) for x in batch.column(column).to_pylist()]
            yield batch.set_column(batch.schema.get_field_index(column), column,
                                   pa.array(values, pa.binary() if isinstance(kind, BinaryType) else pa.string()))

    return rows.mapInArrow(run, StructType([StructField(f.name, kind if f.name == column else f.dataType) for f in rows.schema]))


def squeeze(rows: DataFrame, column: str = "text") -> DataFrame:
    """Compress each text by itself, so that a shuffle of whole texts writes less. Nulls stay."""
    return _each(rows, column, _squeeze, BinaryType())


def restore(rows: DataFrame, column: str = "text") -> DataFrame:
    """The texts that :func:`squeeze` compressed."""
    return _each(rows, column, _restore, StringType())
