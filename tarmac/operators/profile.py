"""Data-quality profiles computed in one scan.

Each profile is a single aggregation whose one-row result is turned into one
row per column with ``inline``; nothing is collected to the driver. Profiles
that need per-value counts unpivot first and aggregate on (column, value), so
partial aggregation collapses repeated values before any shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from tarmac.functions.numeric import as_number, as_strict_number


def _rows_from_one(row_df: DataFrame, structs: list[Column]) -> DataFrame:
    return row_df.select(F.inline(F.array(*structs)))


def _unpivot_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    return text.unpivot([], list(cols), "column_name", "value")


def summary_stats(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min and max per column, as one row per column.

    ``count`` counts non-null values, blanks included. Mean and deviation are
    over the values that read as a double (deviation null below two values).
    Min and max compare the stored values, so text compares as text.
    """
    cols = list(cols or df.columns)
    aggs = []
    for i, c in enumerate(cols):
        x = as_number(c)
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(c).cast("string").alias(f"lo{i}"),
            F.max(c).cast("string").alias(f"hi{i}"),
        ]
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("count"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return _rows_from_one(df.agg(*aggs), structs)


def value_frequencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per (column_name, value); null is a value of its own, blank another."""
    return _unpivot_text(df, cols).groupBy("column_name", "value").agg(F.count("*").alias("row_count"))


def frequent_values(df: DataFrame, cols: Sequence[str], share: float = 0.005, error: float = 0.0005) -> DataFrame:
    """The values that fill at least ``share`` of a column's rows, with approximate counts, in one scan.

    ``column_name``, ``value`` as text, and ``row_count``, which is at most ``error`` times all rows above the
    true count and never below it. So no frequent value is missed, and none is returned that fills less
    than ``share - error``. These bounds hold for every value and however the rows are divided. Null is a
    value of its own.

    Each task keeps a frequent-items sketch of a fixed size for each column, not a count for each
    distinct value, and sketches are merged. Sketches with room for m values err by 3.5 / m at most.
    """
    # Sketches leave nulls out, so other values get a first character and null becomes empty text.
    marked = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in cols]
    most, room = F.lit(int(1 / (share - error)) + 1), F.lit(math.ceil(3.5 / error))
    found = [F.call_function("approx_top_k", m, most, room).alias(f"top{i}") for i, m in enumerate(marked)]
    tops = df.agg(F.count("*").alias("n"), *found)
    each = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"top{i}").alias("top")) for i, c in enumerate(cols)])
    items = tops.select("n", F.inline(each)).select("n", "column_name", F.inline("top"))
    return items.where(F.col("count") >= F.col("n") * share).select(
        "column_name", F.when(F.col("item") != "", F.expr("substring(item, 2)")).alias("value"), F.col("count").alias("row_count")
    )


def missing_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Nulls and exact empty strings per column, and the table's row count."""
    cols = list(cols or df.columns)
    aggs = [F.count("*").alias("total")]
    for i, c in enumerate(cols):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"z{i}"),
            F.count_if(F.col(c).cast("string") == F.lit("")).alias(f"b{i}"),
        ]
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"z{i}").alias("null_count"),
            F.col(f"b{i}").alias("blank_count"),
            F.col("total").alias("total_rows"),
        )
        for i, c in enumerate(cols)
    ]
    return _rows_from_one(df.agg(*aggs), structs)


def non_numeric_counts(df: DataFrame, cols: Sequence[str], dtype: str = "double") -> DataFrame:
    """Rows per column whose value is not a number of ``dtype``: null, blank, markers, padding, overflow."""
    aggs = [F.count_if(as_strict_number(c, dtype).isNull()).alias(f"x{i}") for i, c in enumerate(cols)]
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"x{i}").alias("bad_count")) for i, c in enumerate(cols)]
    return _rows_from_one(df.agg(*aggs), structs)


def non_numeric_values(df: DataFrame, cols: Sequence[str], dtype: str = "double") -> DataFrame:
    """Distinct non-null values per column that are not numbers of ``dtype``, with their row counts."""
    long = _unpivot_text(df, cols)
    bad = long.filter(F.col("value").isNotNull() & as_strict_number("value", dtype).isNull())
    return bad.groupBy("column_name", "value").agg(F.count("*").alias("row_count"))


def column_quality(df: DataFrame, cols: Sequence[str], markers: Sequence[str] = ("M", "T")) -> DataFrame:
    """Per column: rows, nulls, blanks, non-numeric values (count and distinct), marker counts.

    One scan: values are counted per (column, value) first, which partial
    aggregation shrinks to the distinct values, then summed per column.
    """
    per_value = _unpivot_text(df, cols).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    v = F.col("value")
    bad = as_strict_number(v, "double").isNull()
    aggs = [
        F.sum("n").alias("total_rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(v == F.lit(""), F.col("n"))), F.lit(0)).alias("blank_count"),
        F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).alias("non_numeric_count"),
        F.count_if(bad & v.isNotNull()).alias("distinct_non_numeric"),
    ]
    for m in markers:
        aggs.append(F.coalesce(F.sum(F.when(v == F.lit(m), F.col("n"))), F.lit(0)).alias(f"marker_{m.lower()}"))
    return per_value.groupBy("column_name").agg(*aggs)


def _is_complete(df: DataFrame) -> Column:
    cond = F.lit(True)
    for f in df.schema.fields:
        c = F.col(f.name)
        cond = cond & c.isNotNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cond = cond & ~F.isnan(c)
    return cond


def cleansing_funnel(df: DataFrame) -> DataFrame:
    """One row: all rows, distinct rows (nulls equal), distinct rows without null or NaN."""
    grouped = df.groupBy(*df.columns).agg(F.count("*").alias("__n"))
    return grouped.agg(
        F.sum("__n").cast("bigint").alias("total_rows"),
        F.count("*").alias("distinct_rows"),
        F.count_if(_is_complete(df)).alias("complete_rows"),
    )


def validate_table(
    df: DataFrame,
    min_rows: int,
    max_rows: int,
    columns: Sequence[str],
    not_null: Sequence[str] = (),
    no_blank: Sequence[str] = (),
) -> DataFrame:
    """Pass or fail checks: row count in range, exact column list, no nulls, no blanks.

    One row per check with the observed value as text.
    """
    aggs = [F.count("*").alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"z_{c}") for c in not_null]
    aggs += [F.count_if(F.col(c).cast("string") == F.lit("")).alias(f"b_{c}") for c in no_blank]
    seen = ",".join(df.columns)
    structs = [
        F.struct(
            F.lit("row_count").alias("check_name"),
            F.col("rows").cast(StringType()).alias("observed"),
            F.col("rows").between(min_rows, max_rows).alias("passed"),
        ),
        F.struct(
            F.lit("columns").alias("check_name"),
            F.lit(seen).alias("observed"),
            F.lit(list(df.columns) == list(columns)).alias("passed"),
        ),
    ]
    structs += [
        F.struct(
            F.lit(f"not_null_{c}").alias("check_name"),
            F.col(f"z_{c}").cast(StringType()).alias("observed"),
            (F.col(f"z_{c}") == 0).alias("passed"),
        )
        for c in not_null
    ]
    structs += [
        F.struct(
            F.lit(f"no_blank_{c}").alias("check_name"),
            F.col(f"b_{c}").cast(StringType()).alias("observed"),
            (F.col(f"b_{c}") == 0).alias("passed"),
        )
        for c in no_blank
    ]
    return _rows_from_one(df.agg(*aggs), structs)
