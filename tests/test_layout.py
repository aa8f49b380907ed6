"""Replacing a stored table, refreshing months of one, and clustering files along several columns."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from tarmac.plans.flights import curated_from_tables
from tarmac.plans.inputs import load
from tarmac.sources.layout import files_per_value, replace_table, table_location, write_clustered


def stored_rows(spark, root):
    """Rows in all files under the table's folder, whichever place the catalog names."""
    return sum(spark.read.parquet(f"{root}/{place}").count() for place in os.listdir(root))


def test_readers_find_whole_versions_only(spark, scratch):
    root, rows = f"{scratch}/numbers", lambda n: spark.range(n).withColumn("text", F.lit("x"))
    for n in (10, 20, 30):
        replace_table(rows(n), "layout_test", "numbers", root)
        assert spark.table("layout_test.numbers").count() == n == stored_rows(spark, root)
    before = table_location(spark, "layout_test", "numbers")
    broken = rows(50).repartition(4).withColumn("text", F.when(F.col("id") == 49, F.raise_error(F.lit("stop"))).otherwise("y"))
    with pytest.raises(Exception, match="stop"):
        replace_table(broken, "layout_test", "numbers", root)
    assert table_location(spark, "layout_test", "numbers") == before and spark.table("layout_test.numbers").count() == 30
    with pytest.raises(ValueError, match="columns"):
        replace_table(rows(5).drop("text"), "layout_test", "numbers", root)
    doubled = spark.table("layout_test.numbers").unionByName(rows(12))
    replace_table(doubled, "layout_test", "numbers", root)
    assert spark.table("layout_test.numbers").count() == 42 == stored_rows(spark, root)


def test_filters_on_either_column_skip_files(spark, tables, scratch):
    flights = load(spark, tables, "flight_history")
    columns = ["origin_airport_cd", "dest_airport_cd"]
    write_clustered(flights, f"{scratch}/clustered", columns, 16)
    stored = spark.read.parquet(f"{scratch}/clustered")
    assert stored.count() == flights.count() and stored.exceptAll(flights).isEmpty()
    sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) == 16 and max(sizes) <= 2 * sum(sizes) / 16
    spread = {r.column_name: r.files_per_value for r in files_per_value(spark, f"{scratch}/clustered", columns).collect()}
    assert set(spread) == set(columns) and all(1 <= n <= 8 for n in spread.values())


def test_clustering_odd_rows(spark, scratch):
    rows = [(None, 1.5), ("", None), ("é", 2.0), ("prefix-a", 3.0), ("prefix-b", 3.0)] * 5
    write_clustered(spark.createDataFrame(rows, "a string, b double"), f"{scratch}/odd", ["a", "b"], 3)
    got = files_per_value(spark, f"{scratch}/odd", ["a", "b"]).collect()
    assert [r.row_count for r in got] == [25, 25] and all(r.files_per_value >= 1 for r in got)
    write_clustered(spark.createDataFrame([], "a string, b double"), f"{scratch}/none", ["a", "b"], 3)
    assert spark.read.parquet(f"{scratch}/none").count() == 0
