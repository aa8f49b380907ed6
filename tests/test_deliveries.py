"""Received feed files in batches of any order and size, with restarts, against sums over all lines at once."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tarmac.sources.tables import read_table
from tarmac.streaming import deliveries

START = datetime(2019, 6, 1)


def land(spark, src, files):
    """Write made-up files of the feed, all of one call as one landed file."""
    rows = [(name, at, i, *line) for name, at, lines in files for i, line in enumerate(lines)]
    spark.createDataFrame(rows, deliveries.DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(src)


def made_up_files():
    rng = random.Random(9)
    line = lambda: (str(rng.randint(1000, 1002)), f"2019-06-0{rng.randint(1, 9)}T0{rng.randint(0, 2)}:30", rng.choice(["5", "20", "x"]), rng.choice("AB"))
    contents = [[line() for _ in range(rng.randint(1, 4))] for _ in range(12)]
    files = []
    for i in range(60):
        lines = rng.choice(contents) * rng.randint(1, 2)
        files.append((f"f{i:02d}", START + timedelta(hours=rng.randint(0, 200)), rng.sample(lines, len(lines))))
    return files + [("again", files[0][1], files[0][2]), ("odd", START, [("1", "not a time", "1", None), ("1", None, None, "A")])]


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_files(spark, scratch, seed):
    files = made_up_files()
    random.Random(seed).shuffle(files)
    for i in range(0, len(files), 21):
        land(spark, f"{scratch}/src", files[i : i + 21])
        for _ in range(2):
            lines = deliveries.read_deliveries(spark, f"{scratch}/src", max_files_per_trigger=1)
            deliveries.report_repeated_files(lines, f"{scratch}/files", f"{scratch}/dst", f"{scratch}/checkpoint")
    groups = defaultdict(list)
    for name, at, lines in files:
        groups[frozenset(lines)].append((at, name))
    want = sorted((name, at, min(g)[1], min(g)[0], len(lines)) for lines, g in groups.items() for at, name in g if (at, name) != min(g))
    assert sorted(map(tuple, read_table(spark, f"{scratch}/dst").collect())) == want and len(want) > 40


def test_delays_by_hour(spark, scratch):
    files = sorted(made_up_files(), key=lambda f: f[1])
    for i in range(0, len(files), 13):
        land(spark, f"{scratch}/src", files[i : i + 13])
        for _ in range(2):
            lines = deliveries.read_deliveries(spark, f"{scratch}/src")
            deliveries.report_delays_by_hour(lines, f"{scratch}/counts", f"{scratch}/dst", f"{scratch}/checkpoint")
    want = defaultdict(lambda: [0, 0, 0])
    for _, at, lines in files:
        for _, departure, delay, airline in lines:
            if departure and departure != "not a time":
                hour = datetime.fromisoformat(departure).replace(minute=0)
                late = at > hour + timedelta(hours=25)
                sums = want[hour, airline]
                sums[0] += not late
                sums[1] += not late and delay == "20"
                sums[2] += late
    got = {(r.hour_start, r.airline): [r.flights, r.delayed, r.late_rows] for r in read_table(spark, f"{scratch}/dst").collect()}
    assert got == want and sum(s[2] for s in want.values()) > 0
    kept = spark.read.format("statestore").load(f"{scratch}/checkpoint").select("key.*").collect()
    latest = max(at for _, at, _ in files)
    assert kept and all(r[0].end >= latest - timedelta(hours=25) for r in kept)


def test_corrected_flights(spark, scratch):
    files = made_up_files()[:-1]
    random.Random(3).shuffle(files)
    for i in range(0, len(files), 31):
        land(spark, f"{scratch}/src", files[i : i + 31])
        for _ in range(2):
            lines = deliveries.read_deliveries(spark, f"{scratch}/src")
            deliveries.merge_corrections(lines, f"{scratch}/received", f"{scratch}/dst", f"{scratch}/checkpoint")
    flights = defaultdict(list)
    for name, at, lines in files:
        for i, (number, departure, delay, airline) in enumerate(lines):
            flights[number, departure, airline.lower()].append((at, name, i, delay, airline))
    want = []
    for (number, departure, _), rows in flights.items():
        rows.sort()
        delays = [float(r[3]) for r in rows if r[3] != "x"]
        changes = sum(a != b for a, b in zip(delays, delays[1:], strict=False))
        ends = (delays[0], delays[-1]) if delays else (None, None)
        want.append((number, departure, rows[0][4], *ends, changes, len({r[1] for r in rows}), rows[-1][0]))
    got = [tuple(r) for r in deliveries.read_flights(spark, f"{scratch}/dst").collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and any(r[5] > 1 for r in got)
