"""Reading numbers out of text columns.

Raw tables keep every value as text, with markers such as ``M`` or ``T`` and
blanks mixed in. Comparing such text with a number, or casting it, raises under
ANSI mode, so every numeric reading goes through ``try_cast``: text that is not
a number of the requested type becomes null, and never an error.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_number(c: str | Column, dtype: str = "double") -> Column:
    """Text read as a number of ``dtype``; null when it is not one or does not fit."""
    return column(c).try_cast(dtype)


def as_strict_number(c: str | Column, dtype: str = "double") -> Column:
    """Like :func:`as_number`, but text with leading or trailing white space is not a number."""
    c = column(c)
    return F.when(~c.rlike(r"^\s|\s$"), c.try_cast(dtype))


def equals_number(c: str | Column, value: float) -> Column:
    """True when the text reads as a number equal to ``value``; null text gives null."""
    return as_number(c) == F.lit(value)


def label_codes(c: str | Column, mapping: Mapping[float, str], default: str) -> Column:
    """Map numeric codes held as text to labels; other values, null included, take ``default``."""
    x = as_number(c)
    out = None
    for code, label in mapping.items():
        out = F.when(x == F.lit(code), F.lit(label)) if out is None else out.when(x == F.lit(code), F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))
