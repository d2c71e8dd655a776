"""Headered CSV folders as a source and a sink.

The options keep text exact through a write and a read: leading and trailing blanks are not
trimmed, quotes inside values are doubled (RFC 4180), and a null is written as an empty field
while an empty string is written as ``""``. On reading, only an empty unquoted field is null:
the reader's null marker is set to a NUL character, which text fields do not hold, so a quoted
``""`` stays an empty string. A file whose values hold line breaks is read with ``multi_line``; it
cannot be split, so one task reads each such file whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a headered CSV folder. An existing folder is an error unless ``mode`` says
    otherwise; ``"overwrite"`` replaces it whole, so pass it only for folders the job owns."""
    df.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read a headered CSV file, folder or glob; types are inferred unless a schema is given."""
    reader = spark.read.options(**_READ_OPTIONS).option("multiLine", multi_line)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
