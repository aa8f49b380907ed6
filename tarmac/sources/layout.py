"""How a stored table lies in its files: replacing a whole table, and clustering it along several columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.tables import _ident, _sql_text, register_table

# ------------------------------------------------------------- replacing


def table_location(spark: SparkSession, db: str, name: str) -> str | None:
    """Where the files of a catalog table lie, or None if there is no such table."""
    if not spark.catalog.tableExists(f"{_ident(db)}.{_ident(name)}"):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_ident(db)}.{_ident(name)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def replace_table(df: DataFrame, db: str, name: str, root: str, format: str = "parquet") -> None:
    """Give the catalog table ``db.name`` the rows of ``df``; until they are all stored, readers find the old ones.

    The folder ``root`` belongs to the table and has two places, ``a`` and ``b``. New rows are written to the
    place that is not in use, over anything that a stopped run left there. Then the catalog is told the new place,
    in one step, and the old place is emptied. ``df`` may read the table itself. Queries that began to read
    the old rows before the switch have to be repeated if they are not done when it comes.
    """
    spark = df.sparkSession
    current = table_location(spark, db, name)
    ours = current is not None and current.rstrip("/").rsplit("/", 2)[-2:-1] == [root.rstrip("/").rsplit("/", 1)[-1]]
    spare = "b" if ours and current.rstrip("/").endswith("/a") else "a"
    df.write.mode("overwrite").format(format).save(f"{root}/{spare}")
    table = f"{_ident(db)}.{_ident(name)}"
    if not ours:
        register_table(spark, db, name, f"{root}/{spare}", format)
        return
    had, has = (spark.table(table).schema, df.schema)
    if [(f.name, f.dataType) for f in had] != [(f.name, f.dataType) for f in has]:
        raise ValueError(f"{db}.{name} has columns {had.simpleString()}, the new rows have {has.simpleString()}")
    spark.sql(f"ALTER TABLE {table} SET LOCATION {_sql_text(f'{root}/{spare}')}")
    spark.catalog.refreshTable(table)
    spark.createDataFrame([], has).write.mode("overwrite").format(format).save(current)


# ------------------------------------------------------------- clustering


def _position(df: DataFrame, column: str) -> Column:
    """A number in the order of the column's values; texts count by their first six bytes."""
    if df.schema[column].dataType.typeName() != "string":
        return F.col(column).cast("double")
    head = F.expr(f"rpad(substring(encode(`{column}`, 'UTF-8'), 1, 6), 6, x'00')")
    return F.conv(F.hex(head), 16, 10).cast("long")


def curve_place(df: DataFrame, columns: Sequence[str], bits: int = 4) -> Column:
    """Each row's place on a Z-order curve through ``columns``.

    Every column is cut into 2 to the power of ``bits`` parts of about equal rows, and the bits of the parts'
    numbers are interleaved. Rows near each other on the curve are near in all columns. Nulls come first.
    """
    shares = [i / 2**bits for i in range(1, 2**bits)]
    bounds = df.agg(*[F.percentile_approx(_position(df, c), shares).alias(c) for c in columns]).first()
    place = F.lit(0).cast("long")
    for i, column in enumerate(columns):
        part = F.lit(0)
        for bound in bounds[column] or []:
            part = part + F.coalesce((_position(df, column) >= bound).cast("int"), F.lit(0))
        for bit in range(bits):
            place = place + F.shiftleft(F.shiftright(part, bit).bitwiseAND(1).cast("long"), bit * len(columns) + i)
    return place


def write_clustered(df: DataFrame, path: str, columns: Sequence[str], files: int, bits: int = 4) -> None:
    """Write ``df`` to a new table of ``files`` files of about equal rows, so that a filter on any of ``columns`` skips most.

    Each file holds a stretch of the curve of :func:`curve_place`, so the smallest and largest value that
    Parquet keeps for each file span few values of every column.
    """
    df.repartitionByRange(files, curve_place(df, columns, bits), *columns).write.parquet(path)


def files_per_value(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """For each column, in how many files a value may lie on average, judged by the files' smallest and largest values.

    One row for each column: ``column_name``, ``files``, ``row_count`` and ``files_per_value``, every distinct value
    counting the same. Nulls are no values.
    """
    table = spark.read.parquet(path)
    out = None
    for column in columns:
        ranges = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(
            F.min(column).alias("low"), F.max(column).alias("high"), F.count("*").alias("n")
        )
        size = ranges.agg(F.count("*").alias("files"), F.sum("n").alias("row_count"))
        # One row for each file: far fewer than rows or values.
        values = table.select(F.col(column).alias("value")).where("value is not null").distinct()
        held = values.join(F.broadcast(ranges), F.col("value").between(F.col("low"), F.col("high"))).groupBy("value").count()
        mean = held.agg(F.avg("count").alias("files_per_value"))
        part = size.select(F.lit(column).alias("column_name"), "files", "row_count", mean.scalar().alias("files_per_value"))
        out = part if out is None else out.unionByName(part)
    return out
