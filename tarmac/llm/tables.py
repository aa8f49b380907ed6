"""Intermediate tables of the corpus operators, and the keys that link them to documents."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.session import work_path

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage: an executor lost later costs a read, not the work so far. Shuffle files
    behind the written table are no longer needed; a collection on the driver lets Spark drop them
    before the next stage fills the disks.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    spark.sparkContext._jvm.System.gc()
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` wrote in this run, once nothing reads them any more."""
    for table in tables:
        path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def row_key(*columns: str) -> Column:
    """A 64-bit key from the row's own content, equal for repeated rows and stable in any rerun."""
    return F.xxhash64(*columns)


def with_columns(schema: StructType, more: str) -> StructType:
    """``schema`` with further columns, given as a DDL string."""
    return StructType([*schema, *StructType.fromDDL(more)])
