"""Readers and writers over small files written by the tests themselves."""

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarmac.plans.ingest import (
    PHONE_STRUCT_SCHEMA,
    ZIP_SCHEMA,
    good_zips,
    phone_log_columns,
    read_positional,
    sms_leaves,
)
from tarmac.sources import compact_table, read_delimited, read_lines, split_corrupt_records, table_detail
from tarmac.sources.tables import write_repartitioned


def write(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    return path


def test_positional_read_counts_the_header(spark, scratch):
    path = write(os.path.join(scratch, "views.tsv"), ["timestamp\tsite\trequests", "2019-03-16T22:53:37\tmobile\t12", "2019-03-16T22:53:38\tdesktop\t"])
    positional = read_positional(spark, path, ["ts", "site", "requests"]).collect()
    assert len(positional) == 3 and positional[0].ts == "timestamp" and positional[2].requests is None
    header = read_delimited(spark, path, sep="\t", header=True)
    assert header.columns == ["timestamp", "site", "requests"] and header.count() == 2


# Made-up phone-log and ZIP lines for the test, including broken ones.
PHONE_LINES = [
    '{"SMS":{"Address":"555","Type":"1","type":"x","date":"1554","body":"hi","metadata":{"name":"Ann"}}}',
    '{"Location":{"Accuracy":12,"Latitude":1.5,"Longitude":2.5,"Provider":"gps","Time":1}}',
    '{"Location":{"Accuracy":"twelve","Latitude":1.5,"Longitude":2.5,"Provider":"gps","Time":1}}',
    '{"Location":{"Accuracy":3000000000,"Latitude":1.5,"Longitude":2.5,"Provider":"gps","Time":1}}',
    '{"Application":{"ApplicationName":"News","ActivityTime":15552850',
]


def test_corrupt_lines_do_not_depend_on_selected_columns(spark, scratch):
    write(os.path.join(scratch, "log-1.json"), PHONE_LINES)
    lines = read_lines(spark, scratch, with_file_name="file_name")
    good, bad = split_corrupt_records(lines, PHONE_STRUCT_SCHEMA, keep=["file_name"])
    assert bad.count() == 3 and good.count() == 2
    assert bad.select("_corrupt_record").count() == 3
    assert good.select("SMS").filter(F.col("SMS").isNotNull()).count() == 1
    assert {r.file_name for r in bad.collect()} == {"log-1.json"}


def test_sms_type_and_type_stay_apart(spark, scratch):
    write(os.path.join(scratch, "log-1.json"), PHONE_LINES)
    (row,) = sms_leaves(spark, scratch).collect()
    assert (row.Address, row.date, row.name, row.Type, row.type) == ("555", "1554", "Ann", "1", "x")


def test_inferred_columns_are_case_sensitive(spark, scratch):
    write(os.path.join(scratch, "log-1.json"), PHONE_LINES)
    got = {r.column_name: r.non_null for r in phone_log_columns(spark, os.path.join(scratch, "log*")).collect()}
    assert got == {"Location": 3, "SMS": 1, "_corrupt_record": 1}


def test_zip_schema_rejects_text_and_overflow(spark, scratch):
    # Made-up ZIP records for the test.
    lines = [json.dumps({"city": " Ash ", "loc": [-98.69, 26.03], "pop": 6206}),
             json.dumps({"city": "B", "pop": "12"}),
             json.dumps({"city": "C", "pop": 3000000000}),
             json.dumps({"city": "D", "loc": [1, 2], "county": "E"}),
             '{"city": "E", "loc": [1,']
    write(os.path.join(scratch, "zips.json"), lines)
    good = good_zips(spark, scratch).collect()
    assert [(r.city, r.pop) for r in good] == [(" Ash ", 6206), ("D", None)]
    assert good[1].loc == [1.0, 2.0]
    assert ZIP_SCHEMA.fieldNames() == ["city", "loc", "pop"]


def test_compaction_keeps_small_files_whole(spark, scratch):
    many, few = os.path.join(scratch, "five"), os.path.join(scratch, "two")
    write_repartitioned(spark.range(5000), many, 5)
    before = {r.id: r.f for r in spark.read.parquet(many).select("id", F.col("_metadata.file_name").alias("f")).collect()}
    report = compact_table(spark, many, few, target_bytes=-(-table_detail(spark, many)["size_bytes"] // 2))
    after = spark.read.parquet(few).select("id", F.col("_metadata.file_name").alias("f")).collect()
    assert (report["files_after"], report["rows_after"]) == (2, 5000)
    assert len({(before[r.id], r.f) for r in after}) == 5


def test_register_twice_then_drop_keeps_files(spark, scratch):
    from tarmac.sources import list_tables, register_table

    path = os.path.join(scratch, "airports")
    spark.createDataFrame([("A", "Alpha"), ("B", "Beta")], "cd string, nm string").write.parquet(path)
    register_table(spark, "tarmac_test_db", "airports", path)
    register_table(spark, "tarmac_test_db", "airports", path)
    assert spark.table("tarmac_test_db.airports").count() == 2
    assert [r.table_name for r in list_tables(spark, "tarmac_test_db").collect()] == ["airports"]
    spark.sql("DROP TABLE tarmac_test_db.airports")
    assert spark.read.parquet(path).count() == 2


def test_inferred_zip_fields_widen_text_numbers(spark, scratch):
    from tarmac.plans.ingest import inferred_field_counts

    # Made-up ZIP records for the test; one population is written as text, one line is cut off.
    lines = [json.dumps({"_id": "1", "city": "A", "loc": [1.5, 2.5], "pop": 5}),
             json.dumps({"_id": "2", "city": "B", "pop": "7", "county": "C"}),
             '{"_id": "3", "city": "D", "lo']
    write(os.path.join(scratch, "z.json"), lines)
    got = {r.field: (r.data_type, r.non_null) for r in inferred_field_counts(spark, scratch).collect()}
    assert got == {
        "_corrupt_record": ("string", 1), "_id": ("string", 2), "city": ("string", 2),
        "county": ("string", 1), "loc": ("array<double>", 1), "pop": ("string", 2),
    }


def test_json_lines_are_judged_whole(spark):
    # Lines made up for the test.
    good = ['{"city":"B","pop":1}', '{"pop":2}', '{"city":null}', ' {"city":"C"} ']
    bad = ['{"city":"B"} junk', '{"city":"B"}{"city":"C"}', '{"city":12}', '{"city":{"x":1}}', '{"city":"B"', "12", ""]
    lines = spark.createDataFrame([(x,) for x in good + bad], "value string")
    kept, corrupt = split_corrupt_records(lines, ZIP_SCHEMA, text_fields=["city"])
    assert kept.count() == len(good)
    assert sorted(r[0] for r in corrupt.collect()) == sorted(bad)


def test_file_count_with_few_rows(spark, scratch):
    from tarmac.sources.tables import write_repartitioned

    for _ in range(2):
        write_repartitioned(spark.range(5).repartition(5), f"{scratch}/files", 4)
        assert table_detail(spark, f"{scratch}/files")["num_files"] == 4
        assert spark.read.parquet(f"{scratch}/files").count() == 5


def test_text_after_the_object_makes_a_line_corrupt(spark):
    from tarmac.sources.json import split_corrupt_records

    good = ['{"city":"A"}', ' {"city":"]"} ', '{"city":"a\\"b, c"}', '{"city":null}']
    bad = ['{"city":"B"}]', '{"city":"C"}] junk', '{"city":"D"}, {"city":"E"}', '{"city":"F"} x', '{"city":"G"}, "x"]', "[1]", '{"city":"H"', ""]
    lines = spark.createDataFrame([(line,) for line in good + bad], "value string")
    kept, corrupt = split_corrupt_records(lines, StructType([StructField("city", StringType())]))
    assert [r.city for r in kept.collect()] == ["A", "]", 'a"b, c', None]
    assert sorted(r[0] for r in corrupt.collect()) == sorted(bad)
