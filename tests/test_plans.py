"""Physical plans: broadcast dimension joins, one scan per profile, pushdown, no Python evaluation."""

import re

import pytest

from tarmac.plans import flights, quality


def plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_curated_dimensions_broadcast(spark, tables, capsys):
    text = plan(flights.curated_from_tables(spark, tables), capsys)
    assert text.count("BroadcastHashJoin LeftOuter") == 4
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 2
    assert "PushedFilters: [IsNotNull(dep_delay_15)]" in text
    flight_scan = re.search(r"Scan parquet .*?flight_history.parquet.*?ReadSchema: (struct<[^\n]*>)", text, re.S).group(1)
    assert "arr_delay" not in flight_scan and "cancelled" not in flight_scan


@pytest.mark.parametrize("job", [quality.run_weather_profile, quality.run_summary_stats, quality.run_missing_counts])
def test_profiles_scan_once(spark, tables, job, capsys):
    text = plan(job(spark, tables), capsys)
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1


def test_top_k_keeps_sort_and_limit_together(spark, tables, capsys):
    text = plan(flights.run_top_delayed_carriers(spark, tables), capsys)
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_curated_table_same_with_shuffle_join(spark, folder, capsys):
    """At scale the weather side is too big to broadcast; the shuffle plan must give the same rows."""
    import os

    from tarmac.plans.inputs import load
    from tests.compare import assert_same

    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        names = ["flight_history", "weather_history", "airport_master", "carrier_master"]
        df = flights.curated_flights(*[load(spark, tables, n) for n in names], max_broadcast_rows=0)
        text = plan(df, capsys)
        assert "SortMergeJoin LeftOuter" in text
        assert_same(df, tables, flights.CURATED_FLIGHTS_SQL)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
