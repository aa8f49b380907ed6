"""The flight-delay data pipeline.

Raw reports over the all-text flight history, cleansing of weather and flights,
the 21-column curated modelling table, the model's feature table, and quality
profiles. Raw text is only ever read through ``try_cast``, so markers and
blanks become nulls instead of errors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.clock import hhmm_ceil_hour, hhmm_round_hour
from tarmac.functions.numeric import as_number, equals_number, label_codes
from tarmac.operators.cleanse import sentinel_value
from tarmac.operators.joins import (
    BROADCAST_ROW_LIMIT,
    bounded_broadcast,
    join_observations,
    lookup_join,
    role_join,
)
from tarmac.operators.relational import drop_incomplete_rows, top_k
from tarmac.plans.inputs import load
from tarmac.session import work_path
from tarmac.sources.tables import overwrite_table, read_table, register_table

# Column order of the four raw, headerless flight tables.
AIRPORT_COLUMNS = ["airport_id", "airport_cd", "airport_nm", "airport_lat", "airport_long"]
CARRIER_COLUMNS = ["carrier_indx", "carrier_cd", "carrier_nm"]
FLIGHT_COLUMNS = [
    "year", "month", "day_of_month", "day_of_week", "carrier_cd", "crs_dep_tm", "dep_delay",
    "dep_delay_15", "crs_arr_tm", "arr_delay", "arr_delay_15", "cancelled", "origin_airport_cd",
    "dest_airport_cd",
]
WEATHER_COLUMNS = [
    "year", "month", "day", "time", "time_zone", "sky_condition", "visibility", "weather_type",
    "dry_bulb_farenheit", "dry_bulb_celsius", "wet_bulb_farenheit", "wet_bulb_celsius",
    "dew_point_farenheit", "dew_point_celsius", "relative_humidity", "wind_speed", "wind_direction",
    "value_for_wind_character", "station_pressure", "pressure_tendency", "pressure_change",
    "sea_level_pressure", "record_type", "hourly_precip", "altimeter", "latitude", "longitude",
]
RAW_TABLES = {
    "airport_master": AIRPORT_COLUMNS,
    "carrier_master": CARRIER_COLUMNS,
    "flight_history": FLIGHT_COLUMNS,
    "weather_history": WEATHER_COLUMNS,
}

# Weather markers, matched exactly: blank and 'M' (missing) wind is calm; blank
# pressure is 0 and missing pressure the standard 29.92 inHg; blank
# precipitation is 0 and 'T' (trace) is 0.05 in.
WEATHER_MARKERS = {
    "wind_speed": {"": "0", "M": "0"},
    "sea_level_pressure": {"": "0", "M": "29.92"},
    "hourly_precip": {"": "0", "T": "0.05"},
}
MEASURE_TYPE = "decimal(5,3)"

#: Largest weather table broadcast to the flight join: a cleansed reading is
#: about 100 bytes in the broadcast relation, so this keeps it near 50 MB.
WEATHER_BROADCAST_ROWS = 500_000

LABEL = "dep_delay_15"
FEATURES = [
    "origin_airport_id", "flight_month", "flight_day_of_month", "flight_day_of_week",
    "flight_dep_hour", "carrier_indx", "dest_airport_id", "wind_speed", "sea_level_pressure",
    "hourly_precip",
]
CATEGORICAL = ["origin_airport_id", "carrier_indx", "dest_airport_id"]
CURATED_COLUMNS = [
    "dep_delay_15", "origin_airport_id", "origin_airport_cd", "origin_airport_nm",
    "origin_airport_latitude", "origin_airport_longitude", "flight_month", "flight_day_of_month",
    "flight_day_of_week", "flight_dep_hour", "carrier_indx", "carrier_cd", "carrier_nm",
    "dest_airport_id", "dest_airport_cd", "dest_airport_nm", "dest_airport_latitude",
    "dest_airport_longitude", "wind_speed", "sea_level_pressure", "hourly_precip",
]


def is_delayed(flag: str = LABEL):
    """The departure-delay flag reads as the number 1; blank or non-numeric flags never do."""
    return equals_number(flag, 1)


# ---------------------------------------------------------------- raw reports


def top_delayed_carriers(flights: DataFrame, k: int = 10) -> DataFrame:
    """Carriers with the most delayed departures, ties by code; carriers without delays are absent."""
    counts = flights.filter(is_delayed()).groupBy("carrier_cd").agg(F.count("*").alias("delay_count"))
    return top_k(counts, "delay_count", k, ["carrier_cd"])


def delayed_vs_on_time(flights: DataFrame) -> DataFrame:
    """Rows per stored flag text (nulls left out), labelled 'delayed' when it reads as 1."""
    counts = flights.filter(F.col(LABEL).isNotNull()).groupBy(LABEL).agg(F.count("*").alias("flight_count"))
    return counts.select(LABEL, label_codes(LABEL, {1: "delayed"}, "on-time").alias("status"), "flight_count")


def delays_by(flights: DataFrame, keys: list[str]) -> DataFrame:
    """Delayed departures per combination of ``keys`` read as integers, in key order."""
    grouped = flights.filter(is_delayed()).groupBy(*[as_number(k, "int").alias(k) for k in keys])
    return grouped.agg(F.count("*").alias("delayed_count")).orderBy(*keys)


def delays_by_departure_hour(flights: DataFrame) -> DataFrame:
    """Raw flights, delayed departures and their share per scheduled departure hour (rounded at minute 50).

    Rows whose flag is null or not a number still count as flights; only a
    flag reading as 1 counts as delayed. Hour is null when the scheduled time
    is not a number.
    """
    agg = flights.groupBy(hhmm_round_hour("crs_dep_tm").alias("dep_hour")).agg(
        F.count("*").alias("flights"), F.count_if(is_delayed()).alias("delayed")
    )
    return agg.withColumn("delay_rate", F.col("delayed") / F.col("flights")).orderBy(F.col("dep_hour").asc_nulls_first())


def delays_by_month_at_hub(flights: DataFrame) -> DataFrame:
    """Raw flights, delayed departures and delay share per month, at the hub against all other origins.

    The hub is the origin with the most raw rows (ties by code). Counts are
    first taken per (month, origin), so the hub's many rows are pre-aggregated
    before any shuffle; the one-row hub table is broadcast by construction.
    """
    per = flights.groupBy(as_number("month", "int").alias("month"), "origin_airport_cd").agg(
        F.count("*").alias("flights"), F.count_if(is_delayed()).alias("delayed")
    )
    totals = per.groupBy("origin_airport_cd").agg(F.sum("flights").alias("n"))
    hub = top_k(totals, "n", 1, ["origin_airport_cd"]).select(F.col("origin_airport_cd").alias("hub_cd"))
    flagged = per.join(F.broadcast(hub), per["origin_airport_cd"] == hub["hub_cd"], "left")
    agg = flagged.groupBy("month", F.col("hub_cd").isNotNull().alias("is_hub")).agg(
        F.sum("flights").cast("bigint").alias("flights"), F.sum("delayed").cast("bigint").alias("delayed")
    )
    return agg.withColumn("delay_rate", F.col("delayed") / F.col("flights")).orderBy("month", "is_hub")


# ------------------------------------------------------------------ cleansing


def cleanse_weather(weather: DataFrame, dedupe: bool = True) -> DataFrame:
    """Place, date, hour (HHMM rounded up) and three measures with markers replaced."""
    out = weather.select(
        "latitude",
        "longitude",
        "month",
        "day",
        hhmm_ceil_hour("time").alias("hour"),
        *[sentinel_value(c, rules, MEASURE_TYPE).alias(c) for c, rules in WEATHER_MARKERS.items()],
    )
    return out.distinct() if dedupe else out


def cleanse_flights(flights: DataFrame, dedupe: bool = True) -> DataFrame:
    """Flights with a non-null label, their departure hour (rounded at minute 50) and seven codes."""
    out = flights.filter(F.col(LABEL).isNotNull()).select(
        "origin_airport_cd",
        "month",
        "day_of_month",
        "day_of_week",
        hhmm_round_hour("crs_dep_tm").alias("dep_hour"),
        "carrier_cd",
        "dest_airport_cd",
        LABEL,
    )
    return out.distinct() if dedupe else out


#: The month of a curated row as a number, by which the table is stored in folders.
MONTH = "stored_month"


def month_number(c: str) -> Column:
    """The month read as a number; -1 for text that is not one."""
    return F.coalesce(as_number(c).try_cast("int"), F.lit(-1))


def hourly_readings(readings: DataFrame) -> DataFrame:
    """Per place and hour of cleansed weather: its distinct readings as ``n_rows``, those with any measure as ``n_measured``."""
    hour = [c for c in readings.columns if c not in WEATHER_MARKERS]
    measured = F.coalesce(*WEATHER_MARKERS).isNotNull()
    return readings.repartition(*hour).distinct().groupBy(*hour).agg(F.count("*").alias("n_rows"), F.count_if(measured).alias("n_measured"))


def _small_once(dim: DataFrame) -> DataFrame:
    """Each row once; a table small enough to be broadcast is gathered first, which spares a shuffle."""
    return (dim.coalesce(1) if dim.count() <= BROADCAST_ROW_LIMIT else dim).distinct()


def curated_flights(
    flights: DataFrame,
    weather: DataFrame,
    airports: DataFrame,
    carriers: DataFrame,
    max_broadcast_rows: int = WEATHER_BROADCAST_ROWS,
    dedupe: bool = True,
    counted: bool = False,
    by_month: bool = False,
) -> DataFrame:
    """The modelling table: cleansed flights with carrier, both airports and origin weather.

    Carrier and airport lookups are left joins against broadcast dimensions.
    Weather joins on the origin's coordinate text, month, day and departure
    hour, so several readings in one hour give several rows. All four tables are
    deduplicated before they meet. Every column that tells their rows apart is
    in the result, so its rows are distinct without comparing them: there may be
    far more of them than flights. ``dedupe=False`` leaves repeated dimension rows in.

    Reports that only count rows need no list of them. With ``counted``, each flight is one row, and
    instead of the measures it has ``n_rows``, its number of rows in the table, and ``n_measured``, how
    many of these have any measure.

    Weather up to ``max_broadcast_rows`` rows is broadcast; beyond that the same
    join shuffles, and Spark splits hot places and hours. The destination and the
    carrier are looked up afterwards, so the shuffle doesn't carry their names.

    With ``by_month``, rows also have ``stored_month``, to be stored in a folder for each. Writing folders takes
    rows in their order. A shuffled join compares this number first, and so puts flights and readings in
    that order, not the far more rows that they make together.
    """
    once = _small_once if dedupe else lambda dim: dim
    places = once(airports.select(
        "airport_cd", "airport_id", "airport_nm", F.col("airport_lat").alias("airport_latitude"), F.col("airport_long").alias("airport_longitude")
    ))
    names = once(carriers.select("carrier_cd", "carrier_indx", "carrier_nm"))
    attributes = ["airport_id", "airport_nm", "airport_latitude", "airport_longitude"]
    f = role_join(cleanse_flights(flights), places, "airport_cd", {"origin": "origin_airport_cd"}, attributes)
    # Hours are compared as doubles, so they have to be distinct as such.
    readings = cleanse_weather(weather, dedupe=False).withColumn("hour", F.col("hour").cast("double"))
    readings = hourly_readings(readings) if counted else readings.distinct()
    if by_month:
        f, readings = f.withColumn(MONTH, month_number("month")), readings.withColumn(MONTH, month_number("month"))
    if weather.count() <= max_broadcast_rows:
        readings = F.broadcast(readings)
    elif by_month:
        readings = readings.hint("merge")
    joined = join_observations(f, readings, {
        **({MONTH: MONTH} if by_month else {}),
        "origin_airport_latitude": "latitude", "origin_airport_longitude": "longitude",
        "month": "month", "day_of_month": "day", "dep_hour": "hour",
    })
    joined = role_join(joined, places, "airport_cd", {"dest": "dest_airport_cd"}, attributes)
    joined = lookup_join(joined, names, {"carrier_cd": "carrier_cd"}, {"carrier_indx": "carrier_indx", "carrier_nm": "carrier_nm"})
    renamed = joined.withColumnsRenamed(
        {
            "month": "flight_month",
            "day_of_month": "flight_day_of_month",
            "day_of_week": "flight_day_of_week",
            "dep_hour": "flight_dep_hour",
        }
    )
    if counted:
        numbers = [F.coalesce(n, F.lit(none).cast("long")).alias(n) for n, none in (("n_rows", 1), ("n_measured", 0))]
        return renamed.select(*[c for c in CURATED_COLUMNS if c not in WEATHER_MARKERS], *numbers)
    return renamed.select(*CURATED_COLUMNS, *([MONTH] if by_month else []))


def feature_table(curated: DataFrame) -> DataFrame:
    """The label and ten features as doubles; complete rows only, one per distinct tuple.

    ``curated`` may hold repeated rows: they give repeated feature tuples,
    which this ``distinct`` removes anyway.
    """
    typed = curated.select(*[as_number(c).alias(c) for c in [LABEL, *FEATURES]])
    return drop_incomplete_rows(typed).distinct()


#: What flights and readings have in common: an airport's hour.
FEATURE_HOUR = ["origin_airport_id", "flight_month", "flight_day_of_month", "flight_dep_hour"]


def flight_features(
    flights: DataFrame,
    weather: DataFrame,
    airports: DataFrame,
    carriers: DataFrame,
    max_broadcast_rows: int = WEATHER_BROADCAST_ROWS,
    counted: Sequence[str] | None = None,
) -> DataFrame:
    """The rows of :func:`feature_table`, built from the raw tables without shuffling them.

    Where an hour has several flights and several readings, there are more pairs than rows in
    either table. So both sides are made distinct first, as the numbers that the features
    are, and then their pairs are distinct too. Each side keeps the texts of the places and
    days that it stands for, because weather belongs to a flight only if these are equal.

    Reports that only count rows name the columns that they need as ``counted``. Then each side is
    counted before the join, and the result has these columns and ``n_rows``, the number of feature rows
    that a row stands for. Equal values may come in several rows.
    """
    hour = FEATURE_HOUR
    number = lambda **columns: [as_number(c).alias(name) for name, c in columns.items()]
    texts = ["latitude", "longitude", "month", "day"]
    once = lambda df, found: (
        drop_incomplete_rows(df).repartition(*hour)
        .groupBy(*[c for c in df.columns if c not in texts]).agg(F.collect_set(F.struct(*texts)).alias(found))
    )
    f = role_join(
        cleanse_flights(flights, dedupe=False), airports, "airport_cd", {"origin": "origin_airport_cd", "dest": "dest_airport_cd"},
        ["airport_id", "airport_lat", "airport_long"],
    )
    f = lookup_join(f, carriers, {"carrier_cd": "carrier_cd"}, {"carrier_indx": "indx"})
    f = f.select(
        *number(
            dep_delay_15=LABEL, origin_airport_id="origin_airport_id", flight_month="month", flight_day_of_month="day_of_month",
            flight_day_of_week="day_of_week", flight_dep_hour="dep_hour", carrier_indx="indx", dest_airport_id="dest_airport_id",
        ),
        F.col("origin_airport_lat").alias("latitude"), F.col("origin_airport_long").alias("longitude"), "month", F.col("day_of_month").alias("day"),
    )
    at = {"latitude": "airport_lat", "longitude": "airport_long"}
    readings = lookup_join(cleanse_weather(weather, dedupe=False), airports, at, {"airport_id": "airport_id"})
    readings = readings.select(
        *number(origin_airport_id="airport_id", flight_month="month", flight_day_of_month="day", flight_dep_hour="hour"),
        *number(**{m: m for m in WEATHER_MARKERS}),
        *texts,
    )
    f, readings = once(f, "flight_at"), once(readings, "reading_at")
    if counted is not None:
        count = lambda df, found, n: df.groupBy(*hour, found, *[c for c in df.columns if c in counted and c not in hour]).agg(F.count("*").alias(n))
        f, readings = count(f, "flight_at", "n_flights"), count(readings, "reading_at", "n_readings")
    if weather.count() <= max_broadcast_rows:
        readings = F.broadcast(readings)
    pairs = f.join(readings, hour).where(F.arrays_overlap("flight_at", "reading_at"))
    if counted is not None:
        return pairs.select(*counted, (F.col("n_flights") * F.col("n_readings")).alias("n_rows"))
    return pairs.select(LABEL, *FEATURES)


# ------------------------------------------------------------------- profiles


def flight_profile(flights: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """One row of quality counts for the raw flight table.

    Rows are first grouped on all columns (which gives the distinct count and
    shrinks repeats before any join), flagged against broadcast code lists,
    then summed per year and finally overall; the most frequent year's count is
    the largest per-year total.
    """
    grouped = flights.groupBy(*flights.columns).agg(F.count("*").alias("__n"))
    known_carriers = bounded_broadcast(carriers.select(F.col("carrier_cd").alias("__kc")).distinct())
    known_airports = bounded_broadcast(airports.select(F.col("airport_cd").alias("__ka")).distinct())
    g = (
        grouped.join(known_carriers, grouped["carrier_cd"] == known_carriers["__kc"], "left")
        .join(known_airports.withColumnRenamed("__ka", "__ko"), F.col("origin_airport_cd") == F.col("__ko"), "left")
        .join(known_airports.withColumnRenamed("__ka", "__kd"), F.col("dest_airport_cd") == F.col("__kd"), "left")
    )
    n = F.col("__n")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0))

    per_year = g.groupBy("year").agg(
        F.sum(n).alias("yn"),
        F.count("*").alias("yd"),
        rows_where(F.col(LABEL).isNull()).alias("null_label"),
        rows_where(F.col(LABEL) == F.lit("")).alias("blank_label"),
        rows_where(F.col("__kc").isNull()).alias("unknown_carrier"),
        rows_where(F.col("__ko").isNull()).alias("unknown_origin"),
        rows_where(F.col("__kd").isNull()).alias("unknown_dest"),
    )
    return per_year.agg(
        F.sum("yn").cast("bigint").alias("total_rows"),
        F.sum("yd").cast("bigint").alias("distinct_rows"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("null_label", "blank_label", "unknown_carrier", "unknown_origin", "unknown_dest")],
        (F.sum("yn") - F.max("yn")).cast("bigint").alias("other_year"),
    )


def _curated_rows():
    """For counted curated flights: the number of their rows, and of delayed ones."""
    return F.sum("n_rows").alias("flights"), F.sum(F.when(is_delayed(), F.col("n_rows")).otherwise(0)).alias("delayed")


def delay_rate_by_origin(counted: DataFrame) -> DataFrame:
    """Rows, delayed rows and their share per origin airport, busiest first, from counted curated flights."""
    agg = counted.groupBy("origin_airport_cd").agg(F.min("origin_airport_nm").alias("origin_airport_nm"), *_curated_rows())
    return agg.withColumn("delay_rate", F.col("delayed") / F.col("flights")).orderBy(
        F.col("flights").desc(), F.col("origin_airport_cd")
    )


def delay_rate_by_hour(counted: DataFrame) -> DataFrame:
    """Rows, delayed rows and their share per departure hour and carrier, from counted curated flights."""
    agg = counted.groupBy("flight_dep_hour", "carrier_cd").agg(F.min("carrier_nm").alias("carrier_nm"), *_curated_rows())
    return agg.withColumn("delay_rate", F.col("delayed") / F.col("flights"))


def delay_rate_by_route(counted: DataFrame) -> DataFrame:
    """Rows, delayed rows and their share per (origin, destination) code pair, busiest first, from counted curated flights."""
    agg = counted.groupBy("origin_airport_cd", "dest_airport_cd").agg(*_curated_rows())
    return agg.withColumn("delay_rate", F.col("delayed") / F.col("flights")).orderBy(
        F.col("flights").desc(), "origin_airport_cd", "dest_airport_cd"
    )


def weather_match_rate(counted: DataFrame) -> DataFrame:
    """Share of curated rows per origin airport that found any origin weather, from counted curated flights."""
    agg = counted.groupBy("origin_airport_cd").agg(F.sum("n_rows").alias("rows"), F.sum("n_measured").alias("with_weather"))
    return agg.withColumn("match_rate", F.col("with_weather") / F.col("rows"))


def delay_quantiles_by_carrier(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of departure delay per carrier (rank error 1/accuracy)."""
    x = as_number("dep_delay")
    q = flights.select("carrier_cd", x.alias("x")).filter(F.col("x").isNotNull())
    agg = q.groupBy("carrier_cd").agg(
        F.count("x").alias("n"), F.percentile_approx("x", [0.5, 0.9], accuracy).alias("q")
    )
    return agg.select("carrier_cd", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# ----------------------------------------------------------------------- jobs


def _raw(spark: SparkSession, tables: str):
    return (
        load(spark, tables, "flight_history"),
        load(spark, tables, "weather_history"),
        load(spark, tables, "airport_master"),
        load(spark, tables, "carrier_master"),
    )


def run_top_delayed_carriers(spark: SparkSession, tables: str) -> DataFrame:
    """The ten carriers with the most delayed departures in the raw history."""
    return top_delayed_carriers(load(spark, tables, "flight_history"))


def run_delayed_vs_on_time(spark: SparkSession, tables: str) -> DataFrame:
    """Raw flights per stored delay flag, labelled delayed or on-time."""
    return delayed_vs_on_time(load(spark, tables, "flight_history"))


def run_delays_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Delayed departures per month in the raw history."""
    return delays_by(load(spark, tables, "flight_history"), ["month"])


def run_delays_by_weekday(spark: SparkSession, tables: str) -> DataFrame:
    """Delayed departures per month and day of week in the raw history."""
    return delays_by(load(spark, tables, "flight_history"), ["month", "day_of_week"])


def run_delays_by_day_of_month(spark: SparkSession, tables: str) -> DataFrame:
    """Delayed departures per month and day of month in the raw history."""
    return delays_by(load(spark, tables, "flight_history"), ["month", "day_of_month"])


def run_delays_by_departure_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Flights, delayed departures and delay share per scheduled departure hour."""
    return delays_by_departure_hour(load(spark, tables, "flight_history"))


def run_delays_by_month_at_hub(spark: SparkSession, tables: str) -> DataFrame:
    """Delay share per month at the hub airport against all other origins."""
    return delays_by_month_at_hub(load(spark, tables, "flight_history"))


def run_hhmm_ceil_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Each weather clock text with its hour rounded up."""
    times = load(spark, tables, "weather_history").select("time").distinct()
    return times.select("time", hhmm_ceil_hour("time").alias("hour"))


def run_hhmm_round_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Each scheduled departure text with its hour rounded at minute 50."""
    times = load(spark, tables, "flight_history").select("crs_dep_tm").distinct()
    return times.select("crs_dep_tm", hhmm_round_hour("crs_dep_tm").alias("dep_hour"))


def _store(spark: SparkSession, df: DataFrame, name: str, out: str | None, db: str | None) -> DataFrame:
    out = out or work_path(spark, name)
    overwrite_table(df, out)
    if db:
        register_table(spark, db, name, out)
    return read_table(spark, out)


def run_cleanse_weather(spark: SparkSession, tables: str, out: str | None = None, db: str | None = "curated") -> DataFrame:
    """Store the curated weather table, register it, and return it as stored."""
    return _store(spark, cleanse_weather(load(spark, tables, "weather_history")), "weather_history_curated", out, db)


def run_cleanse_flights(spark: SparkSession, tables: str, out: str | None = None, db: str | None = "curated") -> DataFrame:
    """Store the curated flight table, register it, and return it as stored."""
    return _store(spark, cleanse_flights(load(spark, tables, "flight_history")), "flight_history_curated", out, db)


def run_curated_flights(spark: SparkSession, tables: str, out: str | None = None, db: str | None = "consumption") -> DataFrame:
    """Store the curated modelling table in the consumption database and return it as stored."""
    return _store(spark, curated_flights(*_raw(spark, tables)), "flight_delays_curated", out, db)


def curated_from_tables(spark: SparkSession, tables: str, dedupe: bool = True, counted: bool = False) -> DataFrame:
    """The curated modelling table, computed without storing it."""
    return curated_flights(*_raw(spark, tables), dedupe=dedupe, counted=counted)


def features_from_tables(spark: SparkSession, tables: str, counted: Sequence[str] | None = None) -> DataFrame:
    """The model's feature table, or counts of its rows by some columns, computed without storing it."""
    return flight_features(*_raw(spark, tables), counted=counted)


def run_feature_table(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Store the model's feature table and return it as stored."""
    return _store(spark, features_from_tables(spark, tables), "flight_features", out, None)


def run_flight_profile(spark: SparkSession, tables: str) -> DataFrame:
    """One-row quality profile of the raw flight table."""
    flights, _, airports, carriers = _raw(spark, tables)
    return flight_profile(flights, airports, carriers)


def run_delay_rate_by_origin(spark: SparkSession, tables: str) -> DataFrame:
    """Delay share per origin airport of the curated table, busiest first."""
    return delay_rate_by_origin(curated_from_tables(spark, tables, counted=True))


def run_delay_rate_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Delay share per departure hour and carrier of the curated table."""
    return delay_rate_by_hour(curated_from_tables(spark, tables, counted=True))


def run_delay_rate_by_route(spark: SparkSession, tables: str) -> DataFrame:
    """Delay share per origin-destination route of the curated table, busiest first."""
    return delay_rate_by_route(curated_from_tables(spark, tables, counted=True))


def run_weather_match_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Share of curated flights per origin airport that found weather."""
    return weather_match_rate(curated_from_tables(spark, tables, counted=True))


def run_delay_quantiles_by_carrier(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of departure delay per carrier."""
    return delay_quantiles_by_carrier(load(spark, tables, "flight_history"))


# --------------------------------------------------------- reference SQL (DuckDB)

_DELAYED_SQL = "TRY_CAST(dep_delay_15 AS DOUBLE) = 1"

TOP_DELAYED_CARRIERS_SQL = f"""
SELECT carrier_cd, COUNT(*) AS delay_count FROM flight_history WHERE {_DELAYED_SQL}
GROUP BY carrier_cd ORDER BY delay_count DESC, carrier_cd LIMIT 10
"""

DELAYED_VS_ON_TIME_SQL = f"""
SELECT dep_delay_15, CASE WHEN {_DELAYED_SQL} THEN 'delayed' ELSE 'on-time' END AS status,
       COUNT(*) AS flight_count
FROM flight_history WHERE dep_delay_15 IS NOT NULL GROUP BY dep_delay_15
"""

DELAYS_BY_MONTH_SQL = f"""
SELECT TRY_CAST(month AS INTEGER) AS month, COUNT(*) AS delayed_count
FROM flight_history WHERE {_DELAYED_SQL} GROUP BY 1 ORDER BY 1
"""

DELAYS_BY_WEEKDAY_SQL = f"""
SELECT TRY_CAST(month AS INTEGER) AS month, TRY_CAST(day_of_week AS INTEGER) AS day_of_week,
       COUNT(*) AS delayed_count
FROM flight_history WHERE {_DELAYED_SQL} GROUP BY 1, 2 ORDER BY 1, 2
"""

DELAYS_BY_DAY_OF_MONTH_SQL = f"""
SELECT TRY_CAST(month AS INTEGER) AS month, TRY_CAST(day_of_month AS INTEGER) AS day_of_month,
       COUNT(*) AS delayed_count
FROM flight_history WHERE {_DELAYED_SQL} GROUP BY 1, 2 ORDER BY 1, 2
"""

DELAYS_BY_DEPARTURE_HOUR_SQL = f"""
SELECT round(TRY_CAST(crs_dep_tm AS DOUBLE) / 100, 0) AS dep_hour, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE {_DELAYED_SQL}) AS delayed,
       (COUNT(*) FILTER (WHERE {_DELAYED_SQL}))::DOUBLE / COUNT(*) AS delay_rate
FROM flight_history GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

DELAYS_BY_MONTH_AT_HUB_SQL = f"""
WITH hub AS (SELECT origin_airport_cd FROM flight_history GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1)
SELECT TRY_CAST(month AS INTEGER) AS month,
       COALESCE(origin_airport_cd = (SELECT origin_airport_cd FROM hub), false) AS is_hub,
       COUNT(*) AS flights, COUNT(*) FILTER (WHERE {_DELAYED_SQL}) AS delayed,
       (COUNT(*) FILTER (WHERE {_DELAYED_SQL}))::DOUBLE / COUNT(*) AS delay_rate
FROM flight_history GROUP BY 1, 2 ORDER BY 1, 2
"""

HHMM_CEIL_HOUR_SQL = """
SELECT time, CAST(ceil(TRY_CAST(time AS DOUBLE) / 100) AS BIGINT) AS hour
FROM (SELECT DISTINCT time FROM weather_history)
"""

HHMM_ROUND_HOUR_SQL = """
SELECT crs_dep_tm, round(TRY_CAST(crs_dep_tm AS DOUBLE) / 100, 0) AS dep_hour
FROM (SELECT DISTINCT crs_dep_tm FROM flight_history)
"""

_CLEAN_WEATHER_ROWS_SQL = """
SELECT latitude, longitude, month, day,
  CAST(ceil(TRY_CAST(time AS DOUBLE) / 100) AS BIGINT) AS hour,
  TRY_CAST(CASE WHEN wind_speed = '' OR wind_speed = 'M' THEN '0' ELSE wind_speed END AS DECIMAL(5,3)) AS wind_speed,
  TRY_CAST(CASE WHEN sea_level_pressure = '' THEN '0' WHEN sea_level_pressure = 'M' THEN '29.92'
                ELSE sea_level_pressure END AS DECIMAL(5,3)) AS sea_level_pressure,
  TRY_CAST(CASE WHEN hourly_precip = '' THEN '0' WHEN hourly_precip = 'T' THEN '0.05'
                ELSE hourly_precip END AS DECIMAL(5,3)) AS hourly_precip
FROM weather_history
"""

_CLEAN_FLIGHT_ROWS_SQL = """
SELECT origin_airport_cd, month, day_of_month, day_of_week,
  round(TRY_CAST(crs_dep_tm AS DOUBLE) / 100, 0) AS dep_hour,
  carrier_cd, dest_airport_cd, dep_delay_15
FROM flight_history WHERE dep_delay_15 IS NOT NULL
"""

CLEANSE_WEATHER_SQL = f"SELECT DISTINCT * FROM ({_CLEAN_WEATHER_ROWS_SQL})"

CLEANSE_FLIGHTS_SQL = f"SELECT DISTINCT * FROM ({_CLEAN_FLIGHT_ROWS_SQL})"

CURATED_FLIGHTS_SQL = f"""
SELECT DISTINCT
  f.dep_delay_15, o.airport_id AS origin_airport_id, f.origin_airport_cd,
  o.airport_nm AS origin_airport_nm, o.airport_lat AS origin_airport_latitude,
  o.airport_long AS origin_airport_longitude, f.month AS flight_month,
  f.day_of_month AS flight_day_of_month, f.day_of_week AS flight_day_of_week,
  f.dep_hour AS flight_dep_hour, c.carrier_indx, f.carrier_cd, c.carrier_nm,
  d.airport_id AS dest_airport_id, f.dest_airport_cd, d.airport_nm AS dest_airport_nm,
  d.airport_lat AS dest_airport_latitude, d.airport_long AS dest_airport_longitude,
  w.wind_speed, w.sea_level_pressure, w.hourly_precip
FROM ({CLEANSE_FLIGHTS_SQL}) f
LEFT JOIN carrier_master c ON f.carrier_cd = c.carrier_cd
LEFT JOIN airport_master o ON f.origin_airport_cd = o.airport_cd
LEFT JOIN airport_master d ON f.dest_airport_cd = d.airport_cd
LEFT JOIN ({CLEANSE_WEATHER_SQL}) w
  ON w.latitude = o.airport_lat AND w.longitude = o.airport_long
 AND f.month = w.month AND f.day_of_month = w.day AND f.dep_hour = w.hour
"""

FEATURE_TABLE_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {', '.join(f'TRY_CAST({c} AS DOUBLE) AS {c}' for c in [LABEL, *FEATURES])}
  FROM ({CURATED_FLIGHTS_SQL})
) WHERE {' AND '.join(f'{c} IS NOT NULL AND NOT isnan({c})' for c in [LABEL, *FEATURES])}
"""

FLIGHT_PROFILE_SQL = """
WITH y AS (SELECT year, COUNT(*) AS n FROM flight_history GROUP BY year)
SELECT
  CAST(COUNT(*) AS BIGINT) AS total_rows,
  CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM flight_history)) AS BIGINT) AS distinct_rows,
  CAST(COUNT(*) FILTER (WHERE dep_delay_15 IS NULL) AS BIGINT) AS null_label,
  CAST(COUNT(*) FILTER (WHERE dep_delay_15 = '') AS BIGINT) AS blank_label,
  CAST(COUNT(*) FILTER (WHERE carrier_cd IS NULL OR carrier_cd NOT IN (SELECT carrier_cd FROM carrier_master WHERE carrier_cd IS NOT NULL)) AS BIGINT) AS unknown_carrier,
  CAST(COUNT(*) FILTER (WHERE origin_airport_cd IS NULL OR origin_airport_cd NOT IN (SELECT airport_cd FROM airport_master WHERE airport_cd IS NOT NULL)) AS BIGINT) AS unknown_origin,
  CAST(COUNT(*) FILTER (WHERE dest_airport_cd IS NULL OR dest_airport_cd NOT IN (SELECT airport_cd FROM airport_master WHERE airport_cd IS NOT NULL)) AS BIGINT) AS unknown_dest,
  CAST(COUNT(*) - (SELECT MAX(n) FROM y) AS BIGINT) AS other_year
FROM flight_history
"""

_CURATED_DELAY_SQL = "TRY_CAST(dep_delay_15 AS DOUBLE) = 1"

DELAY_RATE_BY_ORIGIN_SQL = f"""
SELECT origin_airport_cd, MIN(origin_airport_nm) AS origin_airport_nm, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE {_CURATED_DELAY_SQL}) AS delayed,
       (COUNT(*) FILTER (WHERE {_CURATED_DELAY_SQL}))::DOUBLE / COUNT(*) AS delay_rate
FROM ({CURATED_FLIGHTS_SQL}) GROUP BY origin_airport_cd ORDER BY flights DESC, origin_airport_cd
"""

DELAY_RATE_BY_HOUR_SQL = f"""
SELECT flight_dep_hour, carrier_cd, MIN(carrier_nm) AS carrier_nm, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE {_CURATED_DELAY_SQL}) AS delayed,
       (COUNT(*) FILTER (WHERE {_CURATED_DELAY_SQL}))::DOUBLE / COUNT(*) AS delay_rate
FROM ({CURATED_FLIGHTS_SQL}) GROUP BY flight_dep_hour, carrier_cd
"""

DELAY_RATE_BY_ROUTE_SQL = f"""
SELECT origin_airport_cd, dest_airport_cd, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE {_CURATED_DELAY_SQL}) AS delayed,
       (COUNT(*) FILTER (WHERE {_CURATED_DELAY_SQL}))::DOUBLE / COUNT(*) AS delay_rate
FROM ({CURATED_FLIGHTS_SQL}) GROUP BY origin_airport_cd, dest_airport_cd
ORDER BY flights DESC, origin_airport_cd, dest_airport_cd
"""

WEATHER_MATCH_RATE_SQL = f"""
SELECT origin_airport_cd, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE wind_speed IS NOT NULL OR sea_level_pressure IS NOT NULL OR hourly_precip IS NOT NULL) AS with_weather,
  (COUNT(*) FILTER (WHERE wind_speed IS NOT NULL OR sea_level_pressure IS NOT NULL OR hourly_precip IS NOT NULL))::DOUBLE
    / COUNT(*) AS match_rate
FROM ({CURATED_FLIGHTS_SQL}) GROUP BY origin_airport_cd
"""
