"""Clock times held as text: ``HHMM`` integers, ``HH:mm:ss`` times, dated timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.numeric import as_number, column


def hhmm_ceil_hour(c: str | Column) -> Column:
    """Round an ``HHMM`` text up to whole hours: 0→0, 1→1, 830→9, 2359→24 (a long; no roll-over)."""
    return F.ceil(as_number(c) / F.lit(100))


def hhmm_round_hour(c: str | Column) -> Column:
    """Round an ``HHMM`` text half up on the hour: 849→8, 850→9, 2359→24 (a double)."""
    return F.round(as_number(c) / F.lit(100), 0)


def parse_timestamp(c: str | Column, pattern: str) -> Column:
    """Text parsed with a datetime pattern; null when it does not match."""
    return F.try_to_timestamp(column(c), F.lit(pattern))


def hour_of_day(c: str | Column, zone: str = "GMT", day: str = "1970-01-01") -> Column:
    """Hour 0-23 of a clock time (``HH:mm:ss`` or ``H:mm``) read as UTC and shown in ``zone``.

    A bare time carries no date; ``day`` supplies one, which only matters for
    zones with daylight saving. Text that does not parse gives null.
    """
    ts = F.try_to_timestamp(F.concat(F.lit(day + " "), column(c)), F.lit("yyyy-MM-dd H:mm[:ss]"))
    return F.hour(F.from_utc_timestamp(ts, zone))


def minute_number(year: str, month: str, day: str, hhmm: str) -> Column:
    """Minutes from 1970 to a local date and ``HHMM`` clock held as text; null unless both are real."""
    numbers = [as_number(c) for c in (year, month, day, hhmm)]
    whole = [n.try_cast("int") for n in numbers]
    real = F.lit(True)
    for n, w in zip(numbers, whole, strict=True):
        real = real & (n == w)
    *date, clock = whole
    # Filters repeat the whole expression. The date stands in it once, so that the generated code stays small enough to be compiled.
    midnight = F.try_make_timestamp_ntz(*date, F.lit(0), F.lit(0), F.lit(0))
    on_the_clock = clock.between(0, 2359) & (clock % 100 < 60)
    return F.when(real & on_the_clock, F.unix_date(midnight.cast("date")).cast("long") * 1440 + clock - F.floor(clock / 100) * 40)
