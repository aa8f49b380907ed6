"""Filters, samples, renames and top-k over DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.hashing import keyed_fraction_test
from tarmac.functions.names import camel_case_names
from tarmac.functions.numeric import as_number


def filter_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows whose text in ``col`` reads as a number x with ``lo <= x < hi``; others never pass."""
    x = as_number(col)
    return df.filter((x >= F.lit(lo)) & (x < F.lit(hi)))


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows with no null in any column and no NaN in any floating column."""
    return df.na.drop(how="any")


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose keyed hash falls in the first ``fraction`` of the range; layout-independent."""
    return df.filter(keyed_fraction_test(key, seed, fraction))


def keyed_split(df: DataFrame, key: str, train_fraction: float, seed: int, col: str = "split") -> DataFrame:
    """Label each row ``train`` or ``test`` by its keyed hash; the parts are disjoint and complete."""
    return df.withColumn(
        col, F.when(keyed_fraction_test(key, seed, train_fraction), F.lit("train")).otherwise(F.lit("test"))
    )


def sample_rows(df: DataFrame, fraction: float, seed: int, key: str | None = None) -> DataFrame:
    """Bernoulli sample without replacement.

    Without ``key`` Spark draws per partition, so the rows kept depend on the
    layout; with ``key`` the draw hashes each row's key and is reproducible
    anywhere.
    """
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return keyed_sample(df, key, fraction, seed)


def train_test_split(df: DataFrame, train_fraction: float, seed: int, key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Disjoint, complete training and test parts; keyed by hash when ``key`` is given."""
    if key is None:
        train, test = df.randomSplit([train_fraction, 1.0 - train_fraction], seed)
        return train, test
    labelled = keyed_split(df, key, train_fraction, seed, col="__split")
    return (
        labelled.filter(F.col("__split") == "train").drop("__split"),
        labelled.filter(F.col("__split") == "test").drop("__split"),
    )


def top_k(df: DataFrame, by: str, k: int | None, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties broken by ``tiebreak`` ascending; all rows when k is None."""
    ordered = df.orderBy(F.col(by).desc(), *[F.col(c).asc() for c in tiebreak])
    return ordered if k is None else ordered.limit(k)


def max_struct(df: DataFrame, col: str) -> DataFrame:
    """The greatest value of a struct column, compared field by field (null below any value).

    A single aggregate with partial maxima per partition, so no row is sorted
    or shuffled beyond one value per task.
    """
    return df.agg(F.max(col).alias("__top")).select("__top.*")


def rename_camel_case(df: DataFrame) -> DataFrame:
    """Rename every column to camel case; a collision between two new names is an error."""
    return df.toDF(*camel_case_names(df.columns))
