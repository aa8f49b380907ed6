"""Locating input tables inside a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables: str, name: str) -> str:
    """Location of table ``name`` in the folder ``tables`` (one ``<name>.parquet`` per table)."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Scan one input table."""
    return spark.read.parquet(table_path(tables, name))
