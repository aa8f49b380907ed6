"""Web-log reports: server errors, errors per hour, busiest clients, distinct clients per day.

The log keeps every value as text; the status code is text like ``500.0`` and
is only ever read through ``try_cast``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.clock import hour_of_day
from tarmac.functions.numeric import as_number
from tarmac.operators.relational import filter_range, top_k
from tarmac.plans.inputs import load
from tarmac.session import work_path
from tarmac.sources.tables import overwrite_table, read_table

ERROR_COLUMNS = ["date", "time", "extention", "code"]


def server_errors(log: DataFrame) -> DataFrame:
    """Requests whose code reads as a number in [500, 600), repeats kept."""
    return filter_range(log, "code", 500, 600).select(*ERROR_COLUMNS)


def errors_by_hour(log: DataFrame, zone: str = "GMT") -> DataFrame:
    """Server errors per hour of day (UTC time shown in ``zone``), null hour first; empty hours absent."""
    hours = server_errors(log).select(hour_of_day("time", zone).alias("hour"))
    return hours.groupBy("hour").agg(F.count("*").alias("error_count")).orderBy(F.col("hour").asc_nulls_first())


def requests_per_ip(log: DataFrame, k: int | None = None) -> DataFrame:
    """Rows per client IP, busiest first, ties by IP; the first ``k`` when given."""
    counts = log.groupBy("ip").agg(F.count("*").alias("count"))
    return top_k(counts, "count", k, ["ip"])


def sampled_top_ip(log: DataFrame, fraction: float = 0.3, seed: int = 3) -> DataFrame:
    """Busiest IP of a Bernoulli sample of the log and its sampled row count."""
    return requests_per_ip(log.sample(withReplacement=False, fraction=fraction, seed=seed), 1)


def distinct_ips_per_day(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact requests and approximate distinct IPs (HyperLogLog++, relative error ``rsd``) per date."""
    return log.groupBy("date").agg(
        F.count("*").alias("requests"), F.approx_count_distinct("ip", rsd).alias("distinct_ips")
    )


def client_errors(log: DataFrame, lo: float = 400, hi: float = 500) -> DataFrame:
    """Requests whose code lies in [lo, hi): ip, code and extention."""
    return filter_range(log, "code", lo, hi).select("ip", "code", "extention")


def clock_hours(log: DataFrame, zone: str = "GMT") -> DataFrame:
    """Each distinct time text with its hour of day in ``zone``."""
    return log.select("time").distinct().select("time", hour_of_day("time", zone).alias("hour"))


def _request_time() -> tuple[Column, Column]:
    """The time of a request, null unless date and time are real, and the seconds from 1970 to column ``at``."""
    real = F.col("date").rlike(r"^\d{4}-\d\d-\d\d$") & F.col("time").rlike(r"^\d{1,2}:\d\d(:\d\d)?$")
    at = F.when(real, F.concat_ws(" ", "date", "time")).try_cast("timestamp_ntz")
    second = F.unix_date(F.to_date("at")) * F.lit(86400).cast("long") + F.hour("at") * 3600 + F.minute("at") * 60 + F.second("at")
    return at, second


def client_sessions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each client: requests at most ``gap_minutes`` apart, across midnight.

    Rows without a real date and time are left out. Requests in one slot of ``gap_minutes`` always
    belong together, so sessions are found among slots. The window thus sorts at most a few rows a
    day for each client, however many requests a client makes.
    """
    at, second = _request_time()
    code = as_number("code")
    gap = gap_minutes * 60
    visits = (
        log.select("ip", "accession", at.alias("at"), ((code >= 500) & (code < 600)).alias("error"))
        .where("at is not null").withColumn("second", second)
        .groupBy("ip", F.floor(F.col("second") / gap).alias("slot"), "accession")
        .agg(
            F.min("at").alias("started"), F.max("at").alias("ended"), F.min("second").alias("first"),
            F.max("second").alias("last"), F.count("*").alias("requests"), F.count_if("error").alias("errors"),
        )
    )
    slots = visits.groupBy("ip", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("ip").orderBy("slot")
    opens = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    slots = slots.withColumn("opens", opens).select(
        F.col("ip").alias("client"), F.col("slot").alias("at_slot"), F.count_if("opens").over(order).alias("session")
    )
    documents = (
        visits.join(slots, F.col("ip").eqNullSafe(F.col("client")) & (F.col("slot") == F.col("at_slot")))
        .groupBy("ip", "session", "accession")
        .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    )
    return documents.groupBy("ip", "session").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("requests").alias("requests"),
        F.count("accession").alias("documents"), F.sum("errors").alias("errors"),
    ).drop("session")


def next_companies(log: DataFrame, top: int = 10, gap_minutes: int = 30) -> DataFrame:
    """The companies whose documents clients open right after those of each company, most frequent first.

    A move leads from one request of a session to the next, if the company changes; requests of one second
    follow each other by company. Sessions are those of :func:`client_sessions`. ``share`` is taken of all moves
    away from the company. Requests are put in order within slots of ``gap_minutes``, and the last one of a
    slot meets the first one of the slot after it, so a busy client is spread over many tasks.
    """
    at, second = _request_time()
    gap = gap_minutes * 60
    requests = log.select("ip", "cik", at.alias("at")).where("at is not null and cik is not null").select("ip", "cik", second.alias("second")).distinct()
    requests = requests.withColumn("slot", F.floor(F.col("second") / gap))
    here, order = F.struct("second", "cik"), Window.partitionBy("ip", "slot").orderBy("second", "cik")
    within = requests.select(F.lag(here).over(order).alias("a"), here.alias("b"))
    ends = requests.groupBy("ip", "slot").agg(F.min(here).alias("first"), F.max(here).alias("last"))
    after = ends.select(F.col("ip").alias("client"), (F.col("slot") - 1).alias("before"), F.col("first").alias("b"))
    across = ends.join(after, F.col("ip").eqNullSafe(F.col("client")) & (F.col("slot") == F.col("before"))).select(F.col("last").alias("a"), "b")
    steps = within.unionByName(across).where((F.col("a.cik") != F.col("b.cik")) & (F.col("b.second") - F.col("a.second") <= gap))
    moves = steps.groupBy(F.col("a.cik").alias("cik"), F.col("b.cik").alias("next_cik")).agg(F.count("*").alias("moves"))
    totals = moves.groupBy("cik").agg(F.sum("moves").alias("all_moves"))
    place = F.row_number().over(Window.partitionBy("cik").orderBy(F.desc("moves"), "next_cik"))
    best = moves.withColumn("place", place).where(F.col("place") <= top)
    return best.join(totals, "cik").select("cik", "next_cik", "place", "moves", (F.col("moves") / F.col("all_moves")).alias("share"))


# ----------------------------------------------------------------------- jobs


def run_server_errors(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Store the server-error rows as a columnar table and return the stored table."""
    out = out or work_path(spark, "server_errors")
    overwrite_table(server_errors(load(spark, tables, "web_log")), out)
    return read_table(spark, out)


def run_errors_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Server errors of the web log per hour of day."""
    return errors_by_hour(load(spark, tables, "web_log"))


def run_companies_searched_next(spark: SparkSession, tables: str) -> DataFrame:
    """The ten companies most often opened right after each company of the web log."""
    return next_companies(load(spark, tables, "web_log"))


def run_most_active_ips(spark: SparkSession, tables: str, k: int | None = None, out: str | None = None) -> DataFrame:
    """Store requests per IP, read the table back, check it equals what was written, return it.

    The counts are computed once and kept (memory, spilling to disk) while they
    are written and checksummed; the stored table is unsorted, and only the
    returned result is ordered busiest first.
    """
    counts = load(spark, tables, "web_log").groupBy("ip").agg(F.count("*").alias("count"))
    if k is not None:
        counts = top_k(counts, "count", k, ["ip"])
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = out or work_path(spark, "most_active_ips")
        overwrite_table(counts, out)
        stored = read_table(spark, out)
        if table_checksum(stored) != table_checksum(counts):
            raise RuntimeError(f"table at {out} differs from the counts written to it")
    finally:
        counts.unpersist()
    return top_k(stored, "count", None, ["ip"])


def table_checksum(df: DataFrame) -> tuple[int, int]:
    """Row count and the sum of 64-bit row hashes: equal multisets give equal checksums.

    One aggregation with partial sums per task, so comparing two tables costs a
    scan of each and no shuffle.
    """
    row = df.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).first()
    return int(row["n"]), int(row["h"] or 0)


def run_sampled_top_ip(spark: SparkSession, tables: str) -> DataFrame:
    """Busiest IP of a 30% sample of the web log."""
    return sampled_top_ip(load(spark, tables, "web_log"))


def run_distinct_ips_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Requests and approximate distinct IPs per log date."""
    return distinct_ips_per_day(load(spark, tables, "web_log"))


def run_client_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Each client's visits: start, end, requests, distinct documents and server errors."""
    return client_sessions(load(spark, tables, "web_log"))


def run_client_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Web-log requests with a 4xx code: ip, code, extention."""
    return client_errors(load(spark, tables, "web_log"))


def run_clock_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct web-log time text with its hour of day."""
    return clock_hours(load(spark, tables, "web_log"))


def run_table_roundtrip(spark: SparkSession, tables: str, out: str | None = None, format: str = "parquet") -> DataFrame:
    """Overwrite the log to a columnar table and scan it back by path and format."""
    out = out or work_path(spark, "web_log_copy")
    overwrite_table(load(spark, tables, "web_log"), out, format)
    return read_table(spark, out, format)


# --------------------------------------------------------- reference SQL (DuckDB)

# An hour is the leading 1-2 digits of an H:mm or H:mm:ss text below 24.
_HOUR_SQL = (
    "CASE WHEN regexp_full_match(time, '[0-9]{1,2}:[0-5][0-9](:[0-5][0-9])?') "
    "AND CAST(split_part(time, ':', 1) AS INTEGER) < 24 "
    "THEN CAST(split_part(time, ':', 1) AS INTEGER) END"
)

SERVER_ERRORS_SQL = """
SELECT date, time, extention, code FROM web_log
WHERE TRY_CAST(code AS DOUBLE) >= 500 AND TRY_CAST(code AS DOUBLE) < 600
"""

ERRORS_BY_HOUR_SQL = f"""
SELECT CAST({_HOUR_SQL} AS INTEGER) AS hour, COUNT(*) AS error_count FROM web_log
WHERE TRY_CAST(code AS DOUBLE) >= 500 AND TRY_CAST(code AS DOUBLE) < 600
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

MOST_ACTIVE_IPS_SQL = """
SELECT ip, COUNT(*) AS count FROM web_log GROUP BY ip ORDER BY count DESC, ip
"""

CLIENT_SESSIONS_SQL = r"""
WITH r AS (SELECT ip, accession, TRY_CAST(code AS DOUBLE) AS code,
    CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND regexp_full_match(time, '\d{1,2}:\d\d(:\d\d)?')
    THEN TRY_CAST(date || ' ' || lpad(split_part(time, ':', 1), 2, '0') || substr(time, strpos(time, ':')) ||
         CASE WHEN length(time) < 6 THEN ':00' ELSE '' END AS TIMESTAMP) END AS ts FROM web_log),
g AS (SELECT *, ts - LAG(ts) OVER (PARTITION BY ip ORDER BY ts) <= INTERVAL 30 MINUTE AS goes_on FROM r WHERE ts IS NOT NULL),
s AS (SELECT *, COUNT(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY ip ORDER BY ts) AS session FROM g)
SELECT ip, MIN(ts) AS started, MAX(ts) AS ended, COUNT(*) AS requests, COUNT(DISTINCT accession) AS documents,
       COUNT(*) FILTER (WHERE code >= 500 AND code < 600) AS errors FROM s GROUP BY ip, session
"""

CLIENT_ERRORS_SQL = """
SELECT ip, code, extention FROM web_log
WHERE TRY_CAST(code AS DOUBLE) >= 400 AND TRY_CAST(code AS DOUBLE) < 500
"""

CLOCK_HOURS_SQL = f"""
SELECT time, CAST({_HOUR_SQL} AS INTEGER) AS hour FROM (SELECT DISTINCT time FROM web_log)
"""

TABLE_ROUNDTRIP_SQL = "SELECT * FROM web_log"

COMPANIES_SEARCHED_NEXT_SQL = r"""
WITH r AS (SELECT DISTINCT ip, cik, TRY_CAST(date || ' ' || lpad(CASE WHEN length(time) < 6 THEN time || ':00' ELSE time END, 8, '0') AS TIMESTAMP) AS moment
  FROM web_log WHERE regexp_full_match(date, '\d{4}-\d\d-\d\d') AND regexp_full_match(time, '\d{1,2}:\d\d(:\d\d)?')),
s AS (SELECT lag(cik) OVER w AS a, cik AS b, moment - lag(moment) OVER w AS waited FROM r WHERE moment IS NOT NULL WINDOW w AS (PARTITION BY ip ORDER BY moment, cik)),
m AS (SELECT a AS cik, b AS next_cik, COUNT(*) AS moves FROM s WHERE a <> b AND waited <= INTERVAL 30 MINUTE GROUP BY 1, 2)
SELECT cik, next_cik, CAST(row_number() OVER (PARTITION BY cik ORDER BY moves DESC, next_cik) AS INTEGER) AS place, moves,
  moves / SUM(moves) OVER (PARTITION BY cik) AS share FROM m QUALIFY place <= 10
"""
