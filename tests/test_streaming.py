"""Streaming feed jobs over CSV files written by the test, delivered in two batches and restarted."""

import os

from tarmac.sources.tables import read_table
from tarmac.streaming import feed_delays_by_airline, feed_late_departures, ingest_flight_feed

# Made-up feed files for the test: a late row, a time without seconds, a blank delay.
FILES = {
    "flights-1.csv": (1559433600, ['"1715","2019-06-01T16:46:55.607","-4","Quillon"',
                                   '"1459","2019-05-29T10:00:00.000","54.4","Brisa"']),
    "flights-2.csv": (1559520000, ['"1216","2019-06-02T21:35","","Quillon"',
                                   '"1076","not a time","20","Brisa"']),
}


def deliver(src, name):
    mtime, lines = FILES[name]
    path = os.path.join(src, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


def run_twice(spark, job, scratch):
    src, dst, ckpt = (os.path.join(scratch, n) for n in ("src", "dst", "ckpt"))
    os.makedirs(src)
    deliver(src, "flights-1.csv")
    job(spark, src, dst, ckpt)
    deliver(src, "flights-2.csv")
    job(spark, src, dst, ckpt)
    job(spark, src, dst, ckpt)
    return read_table(spark, dst)


def test_ingest_takes_each_file_once(spark, scratch):
    rows = run_twice(spark, ingest_flight_feed, scratch).collect()
    assert len(rows) == 4
    by_flight = {r.flight_number: r for r in rows}
    assert by_flight[1216].delay is None and by_flight[1216].departure_time.minute == 35
    assert by_flight[1076].departure_time is None
    assert {r.file_name for r in rows} == {"flights-1.csv", "flights-2.csv"}


def test_airline_totals_survive_restarts(spark, scratch):
    got = {r.airline: (r.flights, r.delayed, r.max_delay) for r in run_twice(spark, feed_delays_by_airline, scratch).collect()}
    assert got == {"Quillon": (2, 0, -4.0), "Brisa": (2, 2, 54.4)}


def test_late_rows_per_arrival_day(spark, scratch):
    spark_tz = spark.conf.get("spark.sql.session.timeZone")
    rows = run_twice(spark, feed_late_departures, scratch).collect()
    assert spark_tz == "UTC"
    got = {str(r.arrival_date): (r.rows, r.late_rows, r.unparsed) for r in rows}
    assert got == {"2019-06-02": (2, 1, 0), "2019-06-03": (2, 0, 1)}


def test_feed_reads_quotes_and_iso_times_only(spark, scratch):
    import os

    from tarmac.streaming.feed import ingest_flight_feed

    os.makedirs(f"{scratch}/in")
    # Lines made up for the test.
    lines = [
        '"1001","2019-06-04T12:30:15.123","5","Air ""X"" Co"', '"1002","2019-06-04T12:30","","Back\\slash"',
        '"1003","12:30","1","A"', '"1004","2019-06-04","1","A"',
    ]
    with open(f"{scratch}/in/feed.csv", "w") as file:
        file.write("\n".join(lines))
    ingest_flight_feed(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint")
    got = {r.flight_number: (str(r.departure_time), r.airline) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {
        1001: ("2019-06-04 12:30:15.123000", 'Air "X" Co'), 1002: ("2019-06-04 12:30:00", "Back\\slash"),
        1003: ("None", "A"), 1004: ("None", "A"),
    }
