"""Flight cleansing and the curated join on small rows built here (all values are invented)."""

from tarmac.plans import flights as plans
from tarmac.plans.flights import FLIGHT_COLUMNS, WEATHER_COLUMNS, cleanse_flights, curated_flights, feature_table, flight_features


def flight(spark_row):
    base = dict.fromkeys(FLIGHT_COLUMNS, "0")
    base.update(spark_row)
    return tuple(base[c] for c in FLIGHT_COLUMNS)


def weather(values):
    base = dict.fromkeys(WEATHER_COLUMNS, "")
    base.update(values)
    return tuple(base[c] for c in WEATHER_COLUMNS)


def schema(cols):
    return ", ".join(f"{c} string" for c in cols)


def frames(spark, flights, readings):
    f = spark.createDataFrame([flight(r) for r in flights], schema(FLIGHT_COLUMNS))
    w = spark.createDataFrame([weather(r) for r in readings], schema(WEATHER_COLUMNS))
    airports = spark.createDataFrame(
        [("10001", "AAA", "Alpha", "25.5", "-70.25"), ("10002", "BBB", "Beta", "26.5", "-72.25"),
         ("10002", "BBB", "Beta", "26.5", "-72.25")],
        "airport_id string, airport_cd string, airport_nm string, airport_lat string, airport_long string",
    )
    carriers = spark.createDataFrame([("1", "C1", "One")], "carrier_indx string, carrier_cd string, carrier_nm string")
    return f, w, airports, carriers


ROUTE = {"month": "3", "day_of_month": "4", "day_of_week": "1", "carrier_cd": "C1", "dep_delay_15": "1.00"}


def test_flights_in_one_hour_merge(spark):
    f, *_ = frames(spark, [dict(ROUTE, origin_airport_cd="AAA", dest_airport_cd="BBB", crs_dep_tm=t) for t in ("805", "840")], [])
    assert cleanse_flights(f).count() == 1


def test_null_label_dropped_blank_kept(spark):
    rows = [dict(ROUTE, dep_delay_15=None), dict(ROUTE, dep_delay_15=""), dict(ROUTE)]
    f, *_ = frames(spark, rows, [])
    assert sorted(r.dep_delay_15 for r in cleanse_flights(f).collect()) == ["", "1.00"]


def test_curated_join_rules(spark):
    flights = [
        dict(ROUTE, origin_airport_cd="AAA", dest_airport_cd="BBB", crs_dep_tm="850"),
        dict(ROUTE, origin_airport_cd="ZZZ", dest_airport_cd="BBB", crs_dep_tm="850"),
        dict(ROUTE, origin_airport_cd="BBB", dest_airport_cd="AAA", crs_dep_tm="850", carrier_cd="c1"),
    ]
    readings = [
        {"latitude": "25.5", "longitude": "-70.25", "month": "3", "day": "4", "time": "853", "wind_speed": "7",
         "sea_level_pressure": "M", "hourly_precip": "T"},
        {"latitude": "25.5", "longitude": "-70.25", "month": "3", "day": "4", "time": "851", "wind_speed": "9",
         "sea_level_pressure": "30.01", "hourly_precip": ""},
        {"latitude": "26.50", "longitude": "-72.25", "month": "3", "day": "4", "time": "853", "wind_speed": "5",
         "sea_level_pressure": "30.00", "hourly_precip": "0.01"},
    ]
    out = curated_flights(*frames(spark, flights, readings)).collect()
    by_origin = {}
    for r in out:
        by_origin.setdefault(r.origin_airport_cd, []).append(r)
    assert sorted(float(r.wind_speed) for r in by_origin["AAA"]) == [7.0, 9.0]
    (unknown,) = by_origin["ZZZ"]
    assert unknown.origin_airport_id is None and unknown.wind_speed is None and unknown.carrier_nm == "One"
    (text_mismatch,) = by_origin["BBB"]
    assert text_mismatch.wind_speed is None and text_mismatch.carrier_indx is None
    assert all(r.flight_dep_hour == 9.0 for r in out)


def test_feature_table_keeps_complete_rows(spark):
    flights = [dict(ROUTE, origin_airport_cd="AAA", dest_airport_cd="BBB", crs_dep_tm="850")]
    readings = [{"latitude": "25.5", "longitude": "-70.25", "month": "3", "day": "4", "time": "853", "wind_speed": "7",
                 "sea_level_pressure": "29.9", "hourly_precip": "0"}]
    (row,) = feature_table(curated_flights(*frames(spark, flights, readings))).collect()
    assert row.dep_delay_15 == 1.0 and row.origin_airport_id == 10001.0 and row.wind_speed == 7.0


def test_joined_rows_are_not_compared_again(spark, capsys):
    """There may be far more joined rows than flights, so nothing may group or shuffle them after the weather join."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for job in (curated_flights, flight_features):
        job(*frames(spark, [ROUTE], [{}]), max_broadcast_rows=0).explain()
        after = capsys.readouterr().out.split("SortMergeJoin")
        assert len(after) == 2 and "Aggregate" not in after[0] and "Exchange hash" not in after[0]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_features_of_differently_written_days_and_places_merge(spark):
    flights = [dict(ROUTE, month=m, origin_airport_cd=o, dest_airport_cd="BBB", crs_dep_tm="850") for m in ("3", "03") for o in ("AAA", "AAB")]
    reading = {"day": "4", "time": "853", "sea_level_pressure": "29.9", "hourly_precip": "0"}
    readings = [
        dict(reading, latitude=lat, longitude="-70.25", month=m, wind_speed=w)
        for lat, m, w in (("25.5", "3", "7"), ("25.5", "03", "7"), ("25.50", "3", "7.0"), ("25.50", "3", "8"), ("25.5", " 3", "9"))
    ]
    f, w, airports, carriers = frames(spark, flights, readings)
    # The same airport number under a second code, with its place written differently.
    airports = airports.union(spark.createDataFrame([("10001", "AAB", "Alpha", "25.50", "-70.25")], airports.schema))
    want = sorted(map(tuple, feature_table(curated_flights(f, w, airports, carriers)).collect()))
    assert [r[8] for r in want] == [7.0, 8.0]
    for most in (0, 100):
        assert sorted(map(tuple, flight_features(f, w, airports, carriers, max_broadcast_rows=most).collect())) == want


def test_repeated_input_rows_do_not_multiply_in_the_weather_join(spark, tables):
    from functools import reduce

    from tarmac.plans.inputs import load

    many = lambda df: reduce(lambda a, b: a.unionAll(b), [df] * 5)
    flights_, weather, *dims = (load(spark, tables, n) for n in ("flight_history", "weather_history", "airport_master", "carrier_master"))
    once = curated_flights(flights_, weather, *dims, dedupe=False).count()
    assert curated_flights(many(flights_), many(weather), *dims, dedupe=False).count() == once


def counted_flights(spark):
    """Two flights in an hour with three different readings, of which one is empty, and one flight without weather."""
    flights = [dict(ROUTE, origin_airport_cd=o, dest_airport_cd="BBB", crs_dep_tm="850", dep_delay_15=d) for o, d in (("AAA", "1.00"), ("AAA", "0.00"), ("ZZZ", "1.00"))]
    hour = {"latitude": "25.5", "longitude": "-70.25", "month": "3", "day": "4", "time": "853"}
    unread = {"wind_speed": "?", "sea_level_pressure": "?", "hourly_precip": "?"}
    tables = frames(spark, flights, [hour, hour, dict(hour, wind_speed="7"), dict(hour, **unread)])
    assert curated_flights(*tables).count() == 7
    counted = curated_flights(*tables, counted=True)
    assert counted.count() == 3
    return counted


def test_delay_rate_by_origin_counts_rows_without_listing_them(spark):
    got = [tuple(r) for r in plans.delay_rate_by_origin(counted_flights(spark)).collect()]
    assert got == [("AAA", "Alpha", 6, 3, 0.5), ("ZZZ", None, 1, 1, 1.0)]


def test_delay_rate_by_route_counts_rows_without_listing_them(spark):
    got = [tuple(r) for r in plans.delay_rate_by_route(counted_flights(spark)).collect()]
    assert got == [("AAA", "BBB", 6, 3, 0.5), ("ZZZ", "BBB", 1, 1, 1.0)]


def test_weather_match_rate_counts_rows_without_listing_them(spark):
    got = sorted(tuple(r) for r in plans.weather_match_rate(counted_flights(spark)).collect())
    assert got == [("AAA", 6, 4, 4 / 6), ("ZZZ", 1, 0, 0.0)]


def test_delay_rate_by_hour_counts_rows_without_listing_them(spark):
    got = [tuple(r) for r in plans.delay_rate_by_hour(counted_flights(spark)).collect()]
    assert got == [(9.0, "C1", "One", 7, 4, 4 / 7)]


def test_features_are_counted_as_they_are_listed(spark):
    flights = [dict(ROUTE, month=m, origin_airport_cd="AAA", dest_airport_cd="BBB", crs_dep_tm="850", dep_delay_15=d)
               for m, d in (("3", "1.00"), ("03", "1.00"), ("3", "0.00"), ("4", "0.00"))]
    hour = {"latitude": "25.5", "longitude": "-70.25", "day": "4", "time": "853", "sea_level_pressure": "29.9"}
    tables = frames(spark, flights, [dict(hour, month=m, wind_speed=w) for m, w in (("3", "7"), ("03", "7"), ("03", "8"), ("3", "9"), ("4", "7"))])
    listed = flight_features(*tables)
    assert listed.count() == 6
    for columns in (["dep_delay_15", "flight_dep_hour"], ["wind_speed"], ["flight_month", "dep_delay_15", "wind_speed"]):
        want = {tuple(r)[:-1]: r[-1] for r in listed.groupBy(*columns).count().collect()}
        for most in (0, 100):
            counted = flight_features(*tables, max_broadcast_rows=most, counted=columns)
            assert {tuple(r)[:-1]: r[-1] for r in counted.groupBy(*columns).sum("n_rows").collect()} == want
