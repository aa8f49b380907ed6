"""Generic operators on small rows built here, in both ANSI modes where casts are involved."""

import math

import pytest
from pyspark.sql import functions as F

from tarmac.operators import (
    cleansing_funnel,
    filter_range,
    join_group_average,
    max_struct,
    replace_sentinels,
    summary_stats,
    top_k,
    value_frequencies,
)
from tarmac.operators.joins import bounded_broadcast
from tarmac.plans.flights import MEASURE_TYPE, WEATHER_MARKERS


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", previous)


def test_filter_range_half_open_on_text(spark, ansi):
    codes = ["499", "500", "500.0", "599", "600", "x", None, " 503.0", "-"]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    assert sorted(r.code for r in filter_range(df, "code", 500, 600).collect()) == [" 503.0", "500", "500.0", "599"]


def test_weather_markers(spark, ansi):
    rows = [("", "", "T"), ("M", "M", " T"), ("7", "29.50", "M"), ("100", None, "0.02"), (None, "x", "")]
    df = spark.createDataFrame(rows, "wind_speed string, sea_level_pressure string, hourly_precip string")
    out = replace_sentinels(df, WEATHER_MARKERS, MEASURE_TYPE).collect()

    def f(v):
        return None if v is None else float(v)

    assert [f(r.wind_speed) for r in out] == [0.0, 0.0, 7.0, None, None]
    assert [f(r.sea_level_pressure) for r in out] == [0.0, 29.92, 29.5, None, None]
    assert [f(r.hourly_precip) for r in out] == [0.05, None, None, 0.02, 0.0]


def test_summary_stats_on_text(spark):
    df = spark.createDataFrame([("9",), ("10",), ("M",), (None,)], "v string")
    r = summary_stats(df).collect()[0]
    assert (r.column_name, r["count"], r["mean"], r["min"], r["max"]) == ("v", 3, 9.5, "10", "M")
    assert math.isclose(r["stddev"], math.sqrt(0.5))


def test_value_frequencies_keep_null_and_blank_apart(spark):
    df = spark.createDataFrame([("a",), ("",), (None,), ("a",)], "v string")
    got = {(r.value, r.row_count) for r in value_frequencies(df, ["v"]).collect()}
    assert got == {("a", 2), ("", 1), (None, 1)}


def test_cleansing_funnel_counts_nan_as_incomplete(spark):
    rows = [(1, 1.0), (1, 1.0), (2, float("nan")), (3, None)]
    r = cleansing_funnel(spark.createDataFrame(rows, "a int, b double")).collect()[0]
    assert (r.total_rows, r.distinct_rows, r.complete_rows) == (4, 3, 1)


def test_top_k_breaks_ties(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "k string, n long")
    assert [r.k for r in top_k(df, "n", 3, ["k"]).collect()] == ["c", "a", "b"]


def test_max_struct_orders_field_by_field_with_nulls_low(spark):
    rows = [((1, 2.0, "z"),), ((1, None, "zz"),), ((1, 2.0, None),), ((0, 9.0, "a"),), (None,)]
    df = spark.createDataFrame(rows, "s struct<a:int,b:double,c:string>")
    assert tuple(max_struct(df, "s").collect()[0]) == (1, 2.0, "z")


def test_group_average_joins_on_color_only(spark):
    rows = [(1, "Good", "E", 100), (2, "Ideal", "E", 300), (3, "Ideal", "F", 50)]
    df = spark.createDataFrame(rows, "_c0 long, cut string, color string, price int")
    got = sorted((r._c0, r.group_cut, r.avg_price) for r in join_group_average(df, ["cut", "color"], "price", ["color"]).collect())
    assert got == [(1, "Good", 100.0), (1, "Ideal", 300.0), (2, "Good", 100.0), (2, "Ideal", 300.0), (3, "Ideal", 50.0)]


def test_bounded_broadcast_only_below_the_bound(spark, capsys):
    facts = spark.range(1000)
    facts.join(bounded_broadcast(spark.range(5), 10), "id").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts.join(bounded_broadcast(spark.range(50), 10), "id").explain()
        assert "BroadcastHashJoin" not in capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_query_views_sees_named_frames(spark):
    from tarmac.sources import query_views

    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(1, 10)], "k int, w int")
    out = query_views(spark, "SELECT a.v, b.w FROM a LEFT JOIN b ON a.k = b.k ORDER BY a.v", a=a, b=b).collect()
    assert [tuple(r) for r in out] == [("x", 10), ("y", None)]


def test_role_join_prefixes_each_role(spark):
    from tarmac.operators import role_join

    fact = spark.createDataFrame([("A", "B"), ("B", "Z")], "o string, d string")
    dim = spark.createDataFrame([("A", "Alpha"), ("B", "Beta")], "cd string, nm string")
    out = sorted(tuple(r) for r in role_join(fact, dim, "cd", {"origin": "o", "dest": "d"}, ["nm"]).collect())
    assert out == [("A", "B", "Alpha", "Beta"), ("B", "Z", "Beta", None)]


def test_observation_join_multiplies_matches(spark):
    from tarmac.operators import join_observations

    fact = spark.createDataFrame([("p", 9.0), ("q", 3.0)], "place string, hour double")
    obs = spark.createDataFrame([("p", 9, 1), ("p", 9, 2), ("q", 4, 3)], "place string, hour long, reading int")
    out = sorted((r.place, r.reading) for r in join_observations(fact, obs, {"place": "place", "hour": "hour"}).collect())
    assert out == [("p", 1), ("p", 2), ("q", None)]


def test_splits_are_disjoint_and_complete(spark):
    from tarmac.operators import sample_rows, train_test_split

    df = spark.range(2000).withColumn("k", F.col("id").cast("string"))
    for key in (None, "k"):
        train, test = train_test_split(df, 0.75, 1234, key)
        ids_train = {r.id for r in train.collect()}
        ids_test = {r.id for r in test.collect()}
        assert not ids_train & ids_test and len(ids_train | ids_test) == 2000
        assert 1300 < len(ids_train) < 1700
    keyed = {r.id for r in sample_rows(df, 0.3, 3, "k").collect()}
    assert keyed == {r.id for r in sample_rows(df.repartition(7), 0.3, 3, "k").collect()}
    assert 450 < len(keyed) < 750
