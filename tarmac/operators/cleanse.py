"""Marker replacement and typing of text columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numeric import as_number


def sentinel_value(col: str, rules: Mapping[str, str], dtype: str) -> Column:
    """``col`` with exact marker texts replaced by values, then read as ``dtype``.

    Replacement values are text and the cast happens once, at the end. Matching
    is exact (no trimming). Null stays null; any other text that is not a
    number fitting ``dtype`` becomes null.
    """
    c = F.col(col)
    out = None
    for marker, value in rules.items():
        out = F.when(c == F.lit(marker), F.lit(value)) if out is None else out.when(c == F.lit(marker), F.lit(value))
    replaced = c if out is None else out.otherwise(c)
    return as_number(replaced, dtype)


def replace_sentinels(
    df: DataFrame,
    rules: Mapping[str, Mapping[str, str]],
    dtype: str = "decimal(5,3)",
    raw_suffix: str | None = None,
) -> DataFrame:
    """Apply :func:`sentinel_value` to each column in ``rules``.

    With ``raw_suffix`` the original text is kept beside the cleaned value as
    ``<col><raw_suffix>``.
    """
    cols = {}
    for col, mapping in rules.items():
        if raw_suffix is not None:
            cols[col + raw_suffix] = F.col(col)
        cols[col] = sentinel_value(col, mapping, dtype)
    return df.withColumns(cols)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Read the given text columns as the given types; bad input becomes null."""
    return df.withColumns({c: as_number(c, t) for c, t in types.items()})
