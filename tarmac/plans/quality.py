"""Quality profiles of the raw weather and flight tables, and marker replacement side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.cleanse import replace_sentinels
from tarmac.operators.joins import bounded_broadcast
from tarmac.operators.profile import (
    column_quality,
    frequent_values,
    missing_counts,
    non_numeric_counts,
    non_numeric_values,
    summary_stats,
    value_frequencies,
)
from tarmac.plans.flights import FLIGHT_COLUMNS, MEASURE_TYPE, WEATHER_MARKERS
from tarmac.plans.inputs import load

MEASURES = list(WEATHER_MARKERS)
SUMMARY_COLUMNS = ["wind_speed", "sea_level_pressure", "hourly_precip", "relative_humidity"]
FREQUENCY_COLUMNS = ["hourly_precip", "record_type", "sky_condition"]
PROFILE_COLUMNS = ["wind_speed", "sea_level_pressure", "hourly_precip", "time"]


def weather_station_coverage(weather: DataFrame, airports: DataFrame) -> DataFrame:
    """Per station coordinate text: readings, and airports whose coordinate text is exactly the same.

    A station with no matching airport contributes no weather to the curated
    table (its coordinates are written differently, or no airport is there).
    Readings are counted per station before joining the bounded, broadcast
    per-coordinate airport counts.
    """
    readings = weather.groupBy("latitude", "longitude").agg(F.count("*").alias("readings"))
    places = (
        airports.select(F.col("airport_lat").alias("latitude"), F.col("airport_long").alias("longitude"), "airport_cd")
        .distinct()
        .groupBy("latitude", "longitude")
        .agg(F.count("*").alias("matched_airports"))
    )
    joined = readings.join(bounded_broadcast(places), ["latitude", "longitude"], "left")
    return joined.select(
        "latitude", "longitude", "readings", F.coalesce("matched_airports", F.lit(0)).alias("matched_airports")
    )


def run_weather_station_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Readings per weather station and the airports whose coordinate text matches it exactly."""
    return weather_station_coverage(load(spark, tables, "weather_history"), load(spark, tables, "airport_master"))


def run_summary_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean, deviation, min and max of four weather text columns."""
    return summary_stats(load(spark, tables, "weather_history"), SUMMARY_COLUMNS)


def run_value_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per value of three weather columns, null included."""
    return value_frequencies(load(spark, tables, "weather_history"), FREQUENCY_COLUMNS)


def run_frequent_values(spark: SparkSession, tables: str) -> DataFrame:
    """The frequent values of every web-log column, nearly unique columns included."""
    log = load(spark, tables, "web_log")
    return frequent_values(log, log.columns)


def run_missing_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Nulls and blanks per column of the raw flight table."""
    return missing_counts(load(spark, tables, "flight_history"))


def run_non_numeric_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Weather measures per column that are not decimal(5,3) numbers."""
    return non_numeric_counts(load(spark, tables, "weather_history"), MEASURES, MEASURE_TYPE)


def run_non_numeric_values(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct non-numeric weather measure values with their counts."""
    return non_numeric_values(load(spark, tables, "weather_history"), MEASURES, MEASURE_TYPE)


def run_weather_profile(spark: SparkSession, tables: str) -> DataFrame:
    """One-scan quality profile of four weather columns."""
    return column_quality(load(spark, tables, "weather_history"), PROFILE_COLUMNS)


def run_replace_sentinels(spark: SparkSession, tables: str) -> DataFrame:
    """Weather measures raw and with markers replaced, side by side."""
    weather = load(spark, tables, "weather_history")
    cleaned = replace_sentinels(weather, WEATHER_MARKERS, MEASURE_TYPE, raw_suffix="_raw")
    return cleaned.select(*[c for m in MEASURES for c in (f"{m}_raw", m)])


# --------------------------------------------------------- reference SQL (DuckDB)


def _strict_sql(col: str, dtype: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '^\\s|\\s$') THEN NULL ELSE TRY_CAST({col} AS {dtype}) END"


SUMMARY_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG(TRY_CAST({c} AS DOUBLE)) AS mean, "
    f"STDDEV_SAMP(TRY_CAST({c} AS DOUBLE)) AS stddev, MIN({c}) AS min, MAX({c}) AS max FROM weather_history"
    for c in SUMMARY_COLUMNS
)

VALUE_FREQUENCIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, COUNT(*) AS row_count FROM weather_history GROUP BY {c}"
    for c in FREQUENCY_COLUMNS
)

MISSING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"COUNT(*) FILTER (WHERE {c} = '') AS blank_count, COUNT(*) AS total_rows FROM flight_history"
    for c in FLIGHT_COLUMNS
)

NON_NUMERIC_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE ({_strict_sql(c, 'DECIMAL(5,3)')}) IS NULL) AS bad_count "
    f"FROM weather_history"
    for c in MEASURES
)

NON_NUMERIC_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, COUNT(*) AS row_count FROM weather_history "
    f"WHERE {c} IS NOT NULL AND ({_strict_sql(c, 'DECIMAL(5,3)')}) IS NULL GROUP BY {c}"
    for c in MEASURES
)

WEATHER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"COUNT(*) FILTER (WHERE {c} = '') AS blank_count, "
    f"COUNT(*) FILTER (WHERE ({_strict_sql(c, 'DOUBLE')}) IS NULL) AS non_numeric_count, "
    f"COUNT(DISTINCT {c}) FILTER (WHERE ({_strict_sql(c, 'DOUBLE')}) IS NULL) AS distinct_non_numeric, "
    f"COUNT(*) FILTER (WHERE {c} = 'M') AS marker_m, COUNT(*) FILTER (WHERE {c} = 'T') AS marker_t "
    f"FROM weather_history"
    for c in PROFILE_COLUMNS
)

REPLACE_SENTINELS_SQL = """
SELECT wind_speed AS wind_speed_raw,
  TRY_CAST(CASE WHEN wind_speed = '' OR wind_speed = 'M' THEN '0' ELSE wind_speed END AS DECIMAL(5,3)) AS wind_speed,
  sea_level_pressure AS sea_level_pressure_raw,
  TRY_CAST(CASE WHEN sea_level_pressure = '' THEN '0' WHEN sea_level_pressure = 'M' THEN '29.92'
                ELSE sea_level_pressure END AS DECIMAL(5,3)) AS sea_level_pressure,
  hourly_precip AS hourly_precip_raw,
  TRY_CAST(CASE WHEN hourly_precip = '' THEN '0' WHEN hourly_precip = 'T' THEN '0.05'
                ELSE hourly_precip END AS DECIMAL(5,3)) AS hourly_precip
FROM weather_history
"""

WEATHER_STATION_COVERAGE_SQL = """
SELECT w.latitude, w.longitude, COUNT(*) AS readings,
       COALESCE((SELECT COUNT(DISTINCT a.airport_cd) FROM airport_master a
                 WHERE a.airport_lat = w.latitude AND a.airport_long = w.longitude), 0) AS matched_airports
FROM weather_history w GROUP BY w.latitude, w.longitude
"""
