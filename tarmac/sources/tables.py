"""Stored tables: write, read back, size, compact and register in the catalog.

Tables are directories of columnar files addressed by path; ``format`` is a
parameter (Parquet by default). Overwrites replace the whole directory, so
reruns are idempotent; a job must never overwrite a path it is reading.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024
_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def read_table(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Scan a stored table by path; the schema comes from the table itself."""
    return spark.read.format(format).load(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", format: str = "parquet") -> None:
    """Write a table; by default refuse when the target exists. ``mode='append'`` adds rows."""
    df.write.mode(mode).format(format).save(path)


def overwrite_table(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Replace a table's contents, so that reruns give the same table."""
    df.write.mode("overwrite").format(format).save(path)


def write_repartitioned(df: DataFrame, path: str, num_files: int, format: str = "parquet") -> None:
    """Overwrite ``path`` as ``num_files`` files of about equal size (fewer only if there are fewer rows)."""
    df.repartitionByRange(num_files, F.monotonically_increasing_id()).write.mode("overwrite").format(format).save(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True, mode: str = "overwrite") -> None:
    """Export delimited text, one header line per file; nulls become empty fields, empty text ``""``."""
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode(mode).options(sep=sep, header=header, escape='"', **spaces).csv(path)


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """The data files of a stored table: ``path`` and ``length`` in bytes.

    Hidden and marker files (names starting with ``_`` or ``.``) are not data
    and are skipped by the listing; file contents are not read.
    """
    return spark.read.format("binaryFile").load(path).select("path", "length")


def table_detail(spark: SparkSession, path: str, format: str = "parquet") -> dict[str, int]:
    """Count and total bytes of a table's data files, and the rows they hold."""
    files = data_files(spark, path).agg(F.count("*").alias("n"), F.sum("length").alias("b")).first()
    rows = read_table(spark, path, format).count()
    return {"num_files": int(files["n"]), "size_bytes": int(files["b"] or 0), "num_rows": int(rows)}


def files_for_bytes(total_bytes: int, target_bytes: int = DEFAULT_TARGET_BYTES) -> int:
    """How many files of about ``target_bytes`` hold ``total_bytes``; at least one."""
    return max(1, math.ceil(total_bytes / target_bytes))


def compact_table(
    spark: SparkSession,
    src: str,
    dst: str,
    target_bytes: int = DEFAULT_TARGET_BYTES,
    format: str = "parquet",
) -> dict[str, int]:
    """Rewrite a table of many small files at a new location as fewer files of about ``target_bytes``.

    Each new file is written from whole small ones, without a shuffle, in which rows take many times
    the room of their files. Only if the source is read in too few parts for that, its rows are
    dealt out anew. The source is only read, never overwritten. Returns file and row counts
    before and after.
    """
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("compaction writes to a new location; source and target are the same")
    before = table_detail(spark, src, format)
    n = files_for_bytes(before["size_bytes"], target_bytes)
    rows = read_table(spark, src, format)
    overwrite_table(rows.coalesce(n), dst, format)
    after = table_detail(spark, dst, format)
    if after["num_files"] != n:
        write_repartitioned(rows, dst, n, format)
        after = table_detail(spark, dst, format)
    return {
        "files_before": before["num_files"],
        "files_after": after["num_files"],
        "rows_before": before["num_rows"],
        "rows_after": after["num_rows"],
    }


def create_database(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Create a catalog database if it does not exist yet."""
    sql = f"CREATE DATABASE IF NOT EXISTS {_ident(db)}"
    if location:
        sql += f" LOCATION {_sql_text(location)}"
    spark.sql(sql)


def register_table(
    spark: SparkSession,
    db: str,
    name: str,
    path: str,
    format: str = "parquet",
    db_location: str | None = None,
) -> None:
    """Register files at ``path`` as an external table ``db.name``.

    The database is created if absent; an older definition of the table is
    dropped first. Dropping an external table leaves its files in place.
    """
    create_database(spark, db, db_location)
    spark.sql(f"DROP TABLE IF EXISTS {_ident(db)}.{_ident(name)}")
    spark.sql(f"CREATE TABLE {_ident(db)}.{_ident(name)} USING {format} LOCATION {_sql_text(path)}")


def list_tables(spark: SparkSession, db: str) -> DataFrame:
    """The tables of a catalog database: ``database``, ``table_name``, ``is_temporary``.

    Session temporary views, which ``SHOW TABLES`` lists with every database,
    are not tables of the database and are left out.
    """
    return spark.sql(f"SHOW TABLES IN {_ident(db)}").filter(~F.col("isTemporary")).select(
        F.col("namespace").alias("database"),
        F.lower(F.col("tableName")).alias("table_name"),
        F.col("isTemporary").alias("is_temporary"),
    )


def describe_schema(spark: SparkSession, schema: StructType) -> DataFrame:
    """Column names and types of a schema in order: ``position`` from 1, ``col_name``, ``data_type``."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, col_name string, data_type string")
