"""SQL over DataFrames and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run ``sql`` with each keyword DataFrame visible as a temporary view of that name.

    Catalog tables stay reachable by their qualified names. Views are
    session-scoped and replaced on each call.
    """
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
