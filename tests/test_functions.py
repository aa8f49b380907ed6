"""Column functions on small rows built here, including odd values."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tarmac.functions import (
    as_strict_number,
    camel_case,
    camel_case_names,
    hhmm_ceil_hour,
    hhmm_round_hour,
    hour_of_day,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", previous)


def column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_ceil_hour_rounds_up_without_roll_over(spark, ansi):
    assert column(spark, ["0", "1", "830", "2359", "M", None], hhmm_ceil_hour) == [0, 1, 9, 24, None, None]


def test_round_hour_turns_at_minute_fifty(spark, ansi):
    assert column(spark, ["830", "849", "850", "2359", "", None], hhmm_round_hour) == [8.0, 8.0, 9.0, 24.0, None, None]


def test_hour_of_day_reads_both_clock_forms(spark, ansi):
    values = ["18:21:17", "9:05", "00:00:00", "24:00:00", "x", None]
    assert column(spark, values, hour_of_day) == [18, 9, 0, None, None, None]


def test_strict_number_rejects_padding(spark, ansi):
    got = column(spark, ["7", " 7", "7 ", "M", "105", ""], lambda c: as_strict_number(c, "decimal(5,3)"))
    assert [None if g is None else float(g) for g in got] == [7.0, None, None, None, None, None]


def test_camel_case():
    assert [camel_case(n) for n in ["ID", "Case Number", "FBI Code", "case_number", "x_coordinate"]] == [
        "id", "caseNumber", "fbiCode", "caseNumber", "xCoordinate",
    ]
    assert camel_case("a-b c") == "a-bC"


def test_camel_case_collision_is_an_error():
    with pytest.raises(ValueError):
        camel_case_names(["Case Number", "case_number"])


def test_hour_of_day_shifts_into_a_zone(spark):
    got = column(spark, ["05:30:00", "3:15"], lambda c: hour_of_day(c, "America/New_York"))
    assert got == [0, 22]
