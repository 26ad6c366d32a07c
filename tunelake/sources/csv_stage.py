"""Staging flattened rows as headed CSV folders, and reading them back losslessly.

Options are chosen so a round trip keeps every value: quotes are doubled rather than
backslash-escaped, leading and trailing spaces are kept on write and on read, values may
span lines, and timestamps are written with microseconds. NULL is written as an unquoted
empty field and an empty string as a quoted one (""). Spark's reader maps both the
parser's NULL and a value equal to ``nullValue`` to NULL, so the reader's ``nullValue`` is
a one-character NUL marker: unquoted empty fields come back NULL, quoted ones empty. The
only text that cannot round-trip is a value consisting of exactly one NUL character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}


READ_NULL_MARKER = "\u0000"


def write_staged_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new headed CSV folder at ``path`` (which must not exist)."""
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)
    return path


def read_staged_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a staged CSV folder with an explicit schema; malformed rows fail the read."""
    options = dict(CSV_OPTIONS, nullValue=READ_NULL_MARKER)
    return spark.read.schema(schema).options(**options).csv(path)
