"""Each job against its reference SQL in DuckDB, over the sf0.01 tables and the odd tables."""

import os

import pytest

from tarmac.plans import flights, quality, reports, weblog
from tests.compare import assert_same

CASES = [
    (weblog.run_server_errors, weblog.SERVER_ERRORS_SQL),
    (weblog.run_errors_by_hour, weblog.ERRORS_BY_HOUR_SQL),
    (weblog.run_most_active_ips, weblog.MOST_ACTIVE_IPS_SQL),
    (weblog.run_client_errors, weblog.CLIENT_ERRORS_SQL),
    (weblog.run_clock_hours, weblog.CLOCK_HOURS_SQL),
    (weblog.run_table_roundtrip, weblog.TABLE_ROUNDTRIP_SQL),
    (flights.run_top_delayed_carriers, flights.TOP_DELAYED_CARRIERS_SQL),
    (flights.run_delayed_vs_on_time, flights.DELAYED_VS_ON_TIME_SQL),
    (flights.run_delays_by_month, flights.DELAYS_BY_MONTH_SQL),
    (flights.run_delays_by_weekday, flights.DELAYS_BY_WEEKDAY_SQL),
    (flights.run_delays_by_day_of_month, flights.DELAYS_BY_DAY_OF_MONTH_SQL),
    (flights.run_delays_by_departure_hour, flights.DELAYS_BY_DEPARTURE_HOUR_SQL),
    (flights.run_delays_by_month_at_hub, flights.DELAYS_BY_MONTH_AT_HUB_SQL),
    (flights.run_hhmm_ceil_hour, flights.HHMM_CEIL_HOUR_SQL),
    (flights.run_hhmm_round_hour, flights.HHMM_ROUND_HOUR_SQL),
    (flights.run_cleanse_weather, flights.CLEANSE_WEATHER_SQL),
    (flights.run_cleanse_flights, flights.CLEANSE_FLIGHTS_SQL),
    (flights.run_curated_flights, flights.CURATED_FLIGHTS_SQL),
    (flights.run_feature_table, flights.FEATURE_TABLE_SQL),
    (flights.run_flight_profile, flights.FLIGHT_PROFILE_SQL),
    (flights.run_delay_rate_by_origin, flights.DELAY_RATE_BY_ORIGIN_SQL),
    (flights.run_delay_rate_by_hour, flights.DELAY_RATE_BY_HOUR_SQL),
    (flights.run_weather_match_rate, flights.WEATHER_MATCH_RATE_SQL),
    (flights.run_delay_rate_by_route, flights.DELAY_RATE_BY_ROUTE_SQL),
]


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, tables), tables, sql)


MORE = [
    (reports.run_crimes_by_type_and_hour, reports.CRIMES_BY_TYPE_AND_HOUR_SQL),
    (reports.run_page_views_by_site_hour, reports.PAGE_VIEWS_BY_SITE_HOUR_SQL),
    (reports.run_diamond_price_by_cut_color, reports.DIAMOND_PRICE_BY_CUT_COLOR_SQL),
    (reports.run_join_group_average, reports.JOIN_GROUP_AVERAGE_SQL),
    (reports.run_keyed_sample, reports.KEYED_SAMPLE_SQL),
    (reports.run_train_test_split, reports.TRAIN_TEST_SPLIT_SQL),
    (reports.run_distinct_carriers, reports.DISTINCT_CARRIERS_SQL),
    (reports.run_drop_incomplete_rows, reports.DROP_INCOMPLETE_ROWS_SQL),
    (reports.run_cleansing_funnel, reports.CLEANSING_FUNNEL_SQL),
    (reports.run_describe_schema, reports.DESCRIBE_SCHEMA_SQL),
    (reports.run_validate_page_views, reports.VALIDATE_PAGE_VIEWS_SQL),
    (quality.run_summary_stats, quality.SUMMARY_STATS_SQL),
    (quality.run_value_frequencies, quality.VALUE_FREQUENCIES_SQL),
    (quality.run_missing_counts, quality.MISSING_COUNTS_SQL),
    (quality.run_non_numeric_counts, quality.NON_NUMERIC_COUNTS_SQL),
    (quality.run_non_numeric_values, quality.NON_NUMERIC_VALUES_SQL),
    (quality.run_weather_profile, quality.WEATHER_PROFILE_SQL),
    (quality.run_weather_station_coverage, quality.WEATHER_STATION_COVERAGE_SQL),
    (quality.run_replace_sentinels, quality.REPLACE_SENTINELS_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_reports_match_reference_sql(spark, folder, job, sql):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, tables), tables, sql)
