"""As-of joins and the weather known at departure, against a search through all readings."""

import random
import re

from pyspark.sql import functions as F

from tarmac.functions.clock import minute_number
from tarmac.operators.asof import join_latest, match_places
from tarmac.plans.departures import weather_before_departure


def test_latest_observation_of_any_age(spark):
    rng = random.Random(1)
    facts = [(i, rng.choice(["hub"] * 5 + ["a", "b", None]), rng.choice([None, *range(-300, 5000)])) for i in range(2000)]
    facts += facts[:50] + [(-1, "never seen", 10)]
    seen = {(k, at): rng.random() for k in ("hub", "a") for at in rng.sample(range(-200, 3000), 40)} | {(None, 5): 0.5, ("hub", None): 0.5}
    left = spark.createDataFrame(facts, "id long, place string, at long").withColumn("value", F.lit("clashing name"))
    right = spark.createDataFrame([(k, at, v) for (k, at), v in seen.items()], "place string, at long, value double")
    rows = join_latest(left, right, ["place"], "at", span=100)
    got = sorted((r.id, r.latest and (r.latest.at, r.latest.value)) for r in rows.collect())
    want = []
    for i, place, at in facts:
        before = [t for k, t in seen if k == place and None not in (k, t, at) and t <= at]
        want.append((i, (max(before), seen[place, max(before)]) if before else None))
    assert got == sorted(want)
    assert rows.columns == ["id", "place", "at", "value", "latest"]


def test_a_busy_key_is_spread_over_its_blocks(spark):
    facts = spark.range(20_000).select(F.lit("hub").alias("place"), F.col("id").alias("at"))
    seen = spark.range(0, 20_000, 7).select(F.lit("hub").alias("place"), F.col("id").alias("at"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = join_latest(facts, seen, ["place"], "at", span=100).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(rows) == int(spark.conf.get("spark.sql.shuffle.partitions")) and max(r["count"] for r in rows) < 12_000


def test_places_across_grid_lines(spark):
    rng = random.Random(2)
    spots = [(f"{rng.randint(-5, 5) / 10000:.6f}", f"{rng.randint(-50, 50) / 100000:.6f}") for _ in range(80)] + [(None, "0")]
    table = lambda x, y: spark.createDataFrame(spots, f"{x} string, {y} string").select(*[F.col(c).cast("decimal(20,12)").alias(c) for c in (x, y)])
    got = match_places(table("a", "b"), table("c", "d"), ("a", "b"), ("c", "d"), 0.0001).count()
    whole = [tuple(round(float(v) * 10**6) for v in s) for s in spots if s[0]]
    assert got == sum(abs(x[0] - y[0]) < 100 and abs(x[1] - y[1]) < 100 for x in whole for y in whole)


def test_clocks_and_dates_that_are_not_real(spark):
    rows = [("2019", "1", "31", "5"), ("2019", "2", "30", "5"), ("2019", "1", "31", "2360"), ("2019", "1", "31", "2400"), ("2019", "1", "1", "1.5"),
            ("2019", "1", None, "5"), ("1970", "1", "2", "0100"), ("x", "1", "1", "-5"), ("2019", "1", "1", "-5"), ("9" * 30, "1", "1", "5")]
    got = [r[0] for r in spark.createDataFrame(rows, "y string, m string, d string, t string").select(minute_number("y", "m", "d", "t")).collect()]
    assert got == [17927 * 1440 + 5, None, None, None, None, None, 1500, None, None, None]


def test_filtered_minutes_are_compiled(spark, scratch, capsys):
    """The JVM interprets methods of more than 8000 bytes, which takes many times as long."""
    spark.range(10).select(*[F.col("id").cast("string").alias(c) for c in "ymdt"]).write.parquet(f"{scratch}/texts")
    spark.read.parquet(f"{scratch}/texts").select(minute_number(*"ymdt").alias("minute")).where("minute is not null").explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_best_reading_of_a_minute(spark):
    flight = ("2019", "3", "1", "30", "AA", "XYZ", "ABC", "1.00")
    flights = spark.createDataFrame([flight, flight], "year string, month string, day_of_month string, crs_dep_tm string, carrier_cd string, "
                                    "origin_airport_cd string, dest_airport_cd string, dep_delay_15 string")
    reading = lambda t, lat, w, p: ("2019", "2", "28", t, w, p, "T", lat, "20.5")
    weather = spark.createDataFrame(
        [reading("2350", "10.00004", None, "30"), reading("2350", "10.00004", "7", None), reading("2350", "10.0", "7", "31"),
         reading("2351", "10.0001", "1", "30"), reading("2340", "10", "0", "30")],
        "year string, month string, day string, time string, wind_speed string, sea_level_pressure string, hourly_precip string, latitude string, longitude string")
    airports = spark.createDataFrame([("XYZ", "10.000000", "20.500000"), ("XYZ", None, None)], "airport_cd string, airport_lat string, airport_long string")
    got = weather_before_departure(flights, weather, airports).collect()
    assert len(got) == 2 and {tuple(map(float, r[-4:])) for r in got} == {(40.0, 7.0, 31.0, 0.05)}
