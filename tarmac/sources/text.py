"""Delimited text and plain lines.

One reader covers the forms raw files arrive in: with or without a header,
comma or tab separated, typed by inference or by a declared schema, and with
12-hour timestamps. Jobs should declare schemas: inference costs an extra pass
over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    *,
    sep: str = ",",
    header: bool = False,
    infer: bool = False,
    schema: StructType | str | None = None,
    names: Sequence[str] | None = None,
    timestamp_format: str | None = None,
    with_file_name: str | None = None,
) -> DataFrame:
    """Read delimited text files or directories.

    Without a header or schema, columns are strings named ``_c0, _c1, …`` and a
    header line counts as data. ``names`` renames the columns by position.
    ``with_file_name`` adds the source file name under that column name.
    """
    reader = spark.read.option("sep", sep).option("header", header).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    df = reader.csv(path if isinstance(path, str) else list(path))
    if names is not None:
        df = df.toDF(*names)
    if with_file_name:
        df = df.withColumn(with_file_name, F.col("_metadata.file_name"))
    return df


def read_lines(spark: SparkSession, path: str | Sequence[str], with_file_name: str | None = None) -> DataFrame:
    """One row per line of text, in column ``value``; optionally with the source file name."""
    df = spark.read.text(path if isinstance(path, str) else list(path))
    if with_file_name:
        df = df.withColumn(with_file_name, F.col("_metadata.file_name"))
    return df
