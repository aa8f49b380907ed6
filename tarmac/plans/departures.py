"""Flights with what was known of the weather at their origin when they left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.clock import minute_number
from tarmac.functions.numeric import as_number
from tarmac.operators.asof import join_latest, match_places
from tarmac.operators.cleanse import sentinel_value
from tarmac.operators.joins import lookup_join
from tarmac.plans.flights import MEASURE_TYPE, WEATHER_MARKERS
from tarmac.plans.inputs import load

COPIED = ["year", "month", "day_of_month", "crs_dep_tm", "carrier_cd", "origin_airport_cd", "dest_airport_cd", "dep_delay_15"]
MEASURES = list(WEATHER_MARKERS)

#: Stations write their coordinates with four or six places.
SAME_PLACE = 0.0001
DAY = 1440


def readings_by_airport(weather: DataFrame, airports: DataFrame) -> DataFrame:
    """One reading for each airport code and minute: ``airport_cd``, ``minute`` and three measures.

    A station belongs to an airport if their coordinates differ by less than ``SAME_PLACE``. Of several
    readings in one minute the one with the smallest measures counts, compared in order, nulls last.
    """
    place = lambda c: as_number(c, "decimal(20,12)")
    stations = weather.select("latitude", "longitude").distinct().withColumns({"lat": place("latitude"), "long": place("longitude")})
    codes = airports.select("airport_cd", place("airport_lat").alias("airport_lat"), place("airport_long").alias("airport_long")).distinct()
    sites = match_places(stations, codes, ("lat", "long"), ("airport_lat", "airport_long"), SAME_PLACE)
    sites = sites.select("latitude", "longitude", "airport_cd").distinct()

    measures = [sentinel_value(c, rules, MEASURE_TYPE).alias(c) for c, rules in WEATHER_MARKERS.items()]
    readings = weather.select("latitude", "longitude", minute_number("year", "month", "day", "time").alias("minute"), *measures)
    at_airport = lookup_join(
        readings.where("minute is not null"), sites, {"latitude": "latitude", "longitude": "longitude"}, {"airport_cd": "airport_cd"}, how="inner"
    )
    smallest = F.min(F.struct(*[c for m in MEASURES for c in (F.col(m).isNull().alias(f"no_{m}"), F.col(m))])).alias("least")
    return at_airport.groupBy("airport_cd", "minute").agg(smallest).select("airport_cd", "minute", *[f"least.{m}" for m in MEASURES])


def weather_before_departure(flights: DataFrame, weather: DataFrame, airports: DataFrame) -> DataFrame:
    """Every flight row with the latest weather that its origin had reported by scheduled departure.

    ``age_minutes`` tells how old the reading was. Flights without a real date and time, or without any
    earlier reading, have nulls there and in the measures.
    """
    timed = flights.select(*COPIED, minute_number("year", "month", "day_of_month", "crs_dep_tm").alias("minute"))
    readings = readings_by_airport(weather, airports).withColumnRenamed("airport_cd", "origin_airport_cd")
    found = join_latest(timed, readings, ["origin_airport_cd"], "minute", span=DAY, name="reading")
    return found.select(*COPIED, (F.col("minute") - F.col("reading.minute")).alias("age_minutes"), *[f"reading.{m}" for m in MEASURES])


def run_weather_before_departure(spark: SparkSession, tables: str) -> DataFrame:
    """The flight history with the latest weather known at each departure."""
    return weather_before_departure(*[load(spark, tables, t) for t in ("flight_history", "weather_history", "airport_master")])


# --------------------------------------------------------- reference SQL (DuckDB)


def _minute_sql(year: str, month: str, day: str, clock: str) -> str:
    date = f"TRY_CAST(printf('%04d-%02d-%02d', CAST({year} AS INTEGER), CAST({month} AS INTEGER), CAST({day} AS INTEGER)) AS DATE)"
    real = f"CAST({clock} AS INTEGER) % 100 < 60 AND CAST({clock} AS INTEGER) BETWEEN 0 AND 2359"
    minutes = f"CAST({clock} AS INTEGER) // 100 * 60 + CAST({clock} AS INTEGER) % 100"
    return f"CASE WHEN {real} THEN date_diff('day', DATE '1970-01-01', {date}) * 1440 + {minutes} END"


def _measure_sql(column: str) -> str:
    cases = " ".join(f"WHEN '{marker}' THEN '{value}'" for marker, value in WEATHER_MARKERS[column].items())
    return f"TRY_CAST(CASE {column} {cases} ELSE {column} END AS DECIMAL(5,3)) AS {column}"


WEATHER_BEFORE_DEPARTURE_SQL = f"""
WITH f AS (SELECT row_number() OVER () AS id, {", ".join(COPIED)}, {_minute_sql("year", "month", "day_of_month", "crs_dep_tm")} AS at FROM flight_history),
w AS (SELECT DISTINCT a.airport_cd, {_minute_sql("year", "month", "day", "time")} AS at, {", ".join(map(_measure_sql, MEASURES))}
  FROM weather_history JOIN airport_master a
  ON abs(TRY_CAST(latitude AS DECIMAL(20,12)) - TRY_CAST(airport_lat AS DECIMAL(20,12))) < 0.0001
  AND abs(TRY_CAST(longitude AS DECIMAL(20,12)) - TRY_CAST(airport_long AS DECIMAL(20,12))) < 0.0001),
best AS (SELECT f.id, f.at - w.at AS age_minutes, {", ".join(MEASURES)}
  FROM f JOIN w ON origin_airport_cd = airport_cd AND w.at <= f.at
  QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY w.at DESC, {", ".join(f"{m} NULLS LAST" for m in MEASURES)}) = 1)
SELECT {", ".join(COPIED)}, age_minutes, {", ".join(MEASURES)} FROM f LEFT JOIN best USING (id)
"""
