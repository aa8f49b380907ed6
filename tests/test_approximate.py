"""Approximate and random queries against exact brute-force answers over the sf0.01 tables."""

import math
from collections import Counter

from pyspark.sql import functions as F

from tarmac.operators import frequent_values
from tarmac.plans import flights, quality, weblog
from tarmac.plans.inputs import load


def test_distinct_ips_within_five_percent(spark, tables):
    log = load(spark, tables, "web_log")
    exact = {r.date: (r.n, r.d) for r in log.groupBy("date").agg(F.count("*").alias("n"), F.countDistinct("ip").alias("d")).collect()}
    for r in weblog.run_distinct_ips_per_day(spark, tables).collect():
        n, d = exact[r.date]
        assert r.requests == n and abs(r.distinct_ips - d) <= 0.05 * d


def test_delay_quantile_ranks_within_one_percent(spark, tables):
    values = {}
    for r in load(spark, tables, "flight_history").select("carrier_cd", F.col("dep_delay").try_cast("double").alias("x")).collect():
        if r.x is not None:
            values.setdefault(r.carrier_cd, []).append(r.x)
    for r in flights.run_delay_quantiles_by_carrier(spark, tables).collect():
        xs = sorted(values[r.carrier_cd])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(x < v for x in xs)
            at_or_below = sum(x <= v for x in xs)
            target = q * n
            assert below - 0.01 * n - 1 <= target <= at_or_below + 0.01 * n + 1, (r.carrier_cd, q, v)


def test_sampled_top_ip_within_tolerance(spark, tables):
    counts = Counter(r.ip for r in load(spark, tables, "web_log").select("ip").collect())
    (top, n), (_, second) = counts.most_common(2)
    (row,) = weblog.run_sampled_top_ip(spark, tables).collect()
    if n > 1.2 * second:
        assert row.ip == top
    full = counts[row.ip]
    assert abs(row["count"] - 0.3 * full) <= 5 * math.sqrt(0.21 * full)


def assert_frequent(got, values, share=0.005, error=0.0005):
    """No frequent value is missed, no rare one returned, and no count is off by more than the stated error."""
    exact, n = Counter(values), len(values)
    assert {v for v, c in exact.items() if c >= share * n} <= set(got)
    assert all(exact[v] <= c <= exact[v] + error * n and exact[v] >= (share - error) * n for v, c in got.items())


def test_frequent_values_of_a_nearly_unique_column(spark):
    n = 300_000
    value = F.when(F.col("id") % 150 == 0, None).when(F.col("id") % 100 == 1, "").when(F.col("id") % 90 == 2, "=x").otherwise(F.col("id").cast("string"))
    df = spark.range(0, n, 1, 7).select(value.alias("v"), (F.col("id") % 199).alias("n"), F.lit(1.5).alias("c"), F.col("id").alias("unique"))
    found = {}
    for r in frequent_values(df, df.columns).collect():
        found.setdefault(r.column_name, {})[r.value] = r.row_count
    assert_frequent(found["v"], [r.v for r in df.select("v").collect()])
    assert_frequent(found["n"], [str(i % 199) for i in range(n)])
    assert found["c"] == {"1.5": n} and "unique" not in found and {None, "", "=x"} <= set(found["v"])
    assert frequent_values(df.limit(0), df.columns).count() == 0


def test_frequent_values_of_the_web_log(spark, tables):
    log = load(spark, tables, "web_log")
    found = {c: {} for c in log.columns}
    for r in quality.run_frequent_values(spark, tables).collect():
        found[r.column_name][r.value] = r.row_count
    rows = log.collect()
    for i, column in enumerate(log.columns):
        assert_frequent(found[column], [r[i] for r in rows])
