"""Reports over crime reports, page views, diamonds and the scoring batch, and keyed sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.clock import parse_timestamp
from tarmac.functions.names import camel_case_names
from tarmac.functions.numeric import as_number
from tarmac.operators.joins import join_group_average
from tarmac.operators.profile import cleansing_funnel, validate_table
from tarmac.operators.relational import drop_incomplete_rows, keyed_sample, keyed_split
from tarmac.plans.inputs import load
from tarmac.session import work_path
from tarmac.sources.tables import describe_schema, overwrite_table, register_table
from tarmac.sources.views import query_views

#: 12-hour clock timestamps of the crime reports, month first.
CRIME_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
#: ISO local timestamps of the page-view counts.
PAGE_VIEW_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
PAGE_VIEW_COLUMNS = ["timestamp", "site", "requests"]
#: Flights and cancellations per carrier name.
CANCELLED_BY_CARRIER = """
select c.carrier_nm, count(*) as flights, count(case when f.cancelled = '1.00' then 1 end) as cancelled
from flights f left join flight_db.carrier_master c on f.carrier_cd = c.carrier_cd group by c.carrier_nm
"""


def crimes_by_type_and_hour(crimes: DataFrame) -> DataFrame:
    """Reports, arrests and arrest share per primary type and hour of the report time."""
    hour = F.hour(parse_timestamp("date", CRIME_TIME_FORMAT))
    agg = crimes.groupBy("primary_type", hour.alias("hour")).agg(
        F.count("*").alias("reports"), F.count_if(F.col("arrest")).alias("arrests")
    )
    return agg.withColumn("arrest_rate", F.col("arrests") / F.col("reports"))


def page_views_by_site_hour(views: DataFrame) -> DataFrame:
    """Requests summed per site and hour; rows whose count is not an integer are counted as bad."""
    req = as_number("requests", "int")
    hour = F.date_trunc("hour", parse_timestamp("timestamp", PAGE_VIEW_TIME_FORMAT))
    return views.groupBy("site", hour.alias("hour")).agg(
        F.sum(req).cast("bigint").alias("total_requests"),
        F.count("*").alias("rows"),
        F.count_if(req.isNull()).alias("bad_rows"),
    )


def type_page_views(views: DataFrame) -> DataFrame:
    """Page views typed: timestamp parsed, site kept, requests as an integer (null when not one)."""
    return views.select(
        parse_timestamp("timestamp", PAGE_VIEW_TIME_FORMAT).alias("timestamp"),
        "site",
        as_number("requests", "int").alias("requests"),
    )


def diamond_price_by_cut_color(diamonds: DataFrame) -> DataFrame:
    """Mean price and count per (cut, color)."""
    return diamonds.groupBy("cut", "color").agg(F.avg("price").alias("avg_price"), F.count("*").alias("n"))


def diamond_color_averages(diamonds: DataFrame) -> DataFrame:
    """Each diamond with every (cut, color) group of its color and that group's mean price."""
    joined = join_group_average(diamonds, ["cut", "color"], "price", ["color"])
    return joined.select("_c0", "cut", "color", "group_cut", F.col("avg_price").cast("double"))


def camel_case_report(spark: SparkSession, columns: list[str]) -> DataFrame:
    """Old and new names per column position; a collision raises instead of producing rows."""
    rows = [(i + 1, old, new) for i, (old, new) in enumerate(zip(columns, camel_case_names(columns)))]
    return spark.createDataFrame(rows, "position int, old_name string, new_name string")


# ----------------------------------------------------------------------- jobs


def run_crimes_by_type_and_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Crime reports, arrests and arrest share per type and hour."""
    return crimes_by_type_and_hour(load(spark, tables, "crime_reports"))


def run_page_views_by_site_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Page-view requests per site and hour."""
    return page_views_by_site_hour(load(spark, tables, "page_views"))


def run_diamond_price_by_cut_color(spark: SparkSession, tables: str) -> DataFrame:
    """Mean price and count of diamonds per cut and color."""
    return diamond_price_by_cut_color(load(spark, tables, "diamonds"))


def run_query_views(
    spark: SparkSession, tables: str, sql: str = CANCELLED_BY_CARRIER, db: str = "flight_db", out: str | None = None
) -> DataFrame:
    """Answer ``sql`` over the flight history, visible as ``flights``, and the registered carrier table."""
    out = out or work_path(spark, "carrier_master")
    overwrite_table(load(spark, tables, "carrier_master"), out)
    register_table(spark, db, "carrier_master", out)
    return query_views(spark, sql, flights=load(spark, tables, "flight_history"))


def run_join_group_average(spark: SparkSession, tables: str) -> DataFrame:
    """Each diamond with the mean price of every cut of its color."""
    return diamond_color_averages(load(spark, tables, "diamonds"))


def run_keyed_sample(spark: SparkSession, tables: str, fraction: float = 0.3, seed: int = 3) -> DataFrame:
    """Reproducible 30% keyed sample of the crime reports."""
    return keyed_sample(load(spark, tables, "crime_reports"), "id", fraction, seed).select("id", "primary_type")


def run_train_test_split(spark: SparkSession, tables: str, train: float = 0.75, seed: int = 1234) -> DataFrame:
    """Keyed 75/25 train/test label per crime report."""
    return keyed_split(load(spark, tables, "crime_reports").select("id"), "id", train, seed)


def run_camel_case_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Camel-case names of the crime-report columns."""
    return camel_case_report(spark, load(spark, tables, "crime_reports").columns)


def run_distinct_carriers(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct carrier codes of the scoring batch."""
    return load(spark, tables, "scoring_batch").select("Carrier").distinct()


def run_drop_incomplete_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Scoring-batch rows without null or NaN values."""
    return drop_incomplete_rows(load(spark, tables, "scoring_batch"))


def run_cleansing_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Total, distinct and complete distinct rows of the scoring batch."""
    return cleansing_funnel(load(spark, tables, "scoring_batch"))


def run_describe_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Column names and types of the scoring batch."""
    return describe_schema(spark, load(spark, tables, "scoring_batch").schema)


def run_validate_page_views(spark: SparkSession, tables: str) -> DataFrame:
    """Pass/fail checks on the page-view table."""
    return validate_table(
        load(spark, tables, "page_views"),
        1,
        10**9,
        PAGE_VIEW_COLUMNS,
        not_null=["timestamp", "site"],
        no_blank=["requests"],
    )


# --------------------------------------------------------- reference SQL (DuckDB)


def _keyed_bucket_sql(seed: int, key: str) -> str:
    return f"CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT)"


CRIMES_BY_TYPE_AND_HOUR_SQL = """
SELECT primary_type, CAST(hour(try_strptime(date, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS hour,
       COUNT(*) AS reports, COUNT(*) FILTER (WHERE arrest) AS arrests,
       (COUNT(*) FILTER (WHERE arrest))::DOUBLE / COUNT(*) AS arrest_rate
FROM crime_reports GROUP BY 1, 2
"""

PAGE_VIEWS_BY_SITE_HOUR_SQL = """
SELECT site, timezone('UTC', date_trunc('hour', try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S'))) AS hour,
       CAST(SUM(TRY_CAST(requests AS INTEGER)) AS BIGINT) AS total_requests, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE TRY_CAST(requests AS INTEGER) IS NULL) AS bad_rows
FROM page_views GROUP BY 1, 2
"""

DIAMOND_PRICE_BY_CUT_COLOR_SQL = """
SELECT cut, color, AVG(price) AS avg_price, COUNT(*) AS n FROM diamonds GROUP BY cut, color
"""

JOIN_GROUP_AVERAGE_SQL = """
SELECT d._c0, d.cut, d.color, g.cut AS group_cut, g.avg_price
FROM diamonds d JOIN (SELECT cut, color, AVG(price) AS avg_price FROM diamonds GROUP BY cut, color) g
  ON d.color = g.color
"""

KEYED_SAMPLE_SQL = f"""
SELECT id, primary_type FROM crime_reports WHERE {_keyed_bucket_sql(3, 'id')} < 0.3 * 4294967296
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT id, CASE WHEN {_keyed_bucket_sql(1234, 'id')} < 0.75 * 4294967296 THEN 'train' ELSE 'test' END AS split
FROM crime_reports
"""

DISTINCT_CARRIERS_SQL = "SELECT DISTINCT Carrier FROM scoring_batch"

_SCORING_COMPLETE_SQL = (
    "Year IS NOT NULL AND OriginAirportCode IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL "
    "AND CRSDepHour IS NOT NULL AND DayOfWeek IS NOT NULL AND Carrier IS NOT NULL AND DestAirportCode IS NOT NULL "
    "AND WindSpeed IS NOT NULL AND NOT isnan(WindSpeed) AND SeaLevelPressure IS NOT NULL "
    "AND NOT isnan(SeaLevelPressure) AND HourlyPrecip IS NOT NULL AND NOT isnan(HourlyPrecip)"
)

DROP_INCOMPLETE_ROWS_SQL = f"SELECT * FROM scoring_batch WHERE {_SCORING_COMPLETE_SQL}"

CLEANSING_FUNNEL_SQL = f"""
SELECT (SELECT COUNT(*) FROM scoring_batch) AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM scoring_batch)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM scoring_batch WHERE {_SCORING_COMPLETE_SQL})) AS complete_rows
"""

DESCRIBE_SCHEMA_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS col_name,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name = 'scoring_batch'
"""

VALIDATE_PAGE_VIEWS_SQL = """
WITH c AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE timestamp IS NULL) AS zt,
                  COUNT(*) FILTER (WHERE site IS NULL) AS zs, COUNT(*) FILTER (WHERE requests = '') AS br
           FROM page_views),
     s AS (SELECT string_agg(column_name, ',' ORDER BY ordinal_position) AS cols
           FROM information_schema.columns WHERE table_name = 'page_views')
SELECT 'row_count' AS check_name, CAST(n AS VARCHAR) AS observed, n BETWEEN 1 AND 1000000000 AS passed FROM c
UNION ALL SELECT 'columns', cols, cols = 'timestamp,site,requests' FROM s
UNION ALL SELECT 'not_null_timestamp', CAST(zt AS VARCHAR), zt = 0 FROM c
UNION ALL SELECT 'not_null_site', CAST(zs AS VARCHAR), zs = 0 FROM c
UNION ALL SELECT 'no_blank_requests', CAST(br AS VARCHAR), br = 0 FROM c
"""

QUERY_VIEWS_SQL = CANCELLED_BY_CARRIER.replace("flight_db.", "").replace("from flights", "from flight_history")
