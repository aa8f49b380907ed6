"""Joins: dimension lookups behind a size check, group averages, prediction fan-out."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest dimension, in rows, that is shipped whole to every task. Dimensions
#: here are a few narrow text columns, so this bounds a broadcast to tens of MB.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast only when it has at most ``max_rows`` rows.

    Each task of the check passes on one number. Beyond the bound the
    dimension is returned unmarked and Spark plans a shuffle join (or, with
    adaptive execution, a broadcast if the runtime size turns out small).
    """
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: Mapping[str, str],
    columns: Mapping[str, str],
    how: str = "left",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
    broadcast: bool | None = None,
) -> DataFrame:
    """Add dimension attributes to each fact row.

    ``on`` maps fact columns to dimension key columns (plain equality, so null
    keys never match); ``columns`` maps dimension columns to their output
    names. With ``how='left'`` unmatched facts keep nulls; ``'inner'`` drops them.
    The dimension is broadcast when it has at most ``max_broadcast_rows``
    rows; a caller that already checked passes ``broadcast`` instead.
    """
    keys = {f"__k{i}": d for i, d in enumerate(on.values())}
    side = dim.select(*[F.col(d).alias(k) for k, d in keys.items()], *[F.col(c).alias(a) for c, a in columns.items()])
    if broadcast is None:
        side = bounded_broadcast(side, max_broadcast_rows)
    elif broadcast:
        side = F.broadcast(side)
    cond = None
    for (k, _), f in zip(keys.items(), on.keys()):
        term = fact[f] == side[k]
        cond = term if cond is None else cond & term
    return fact.join(side, cond, how).drop(*keys.keys())


def role_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    roles: Mapping[str, str],
    columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join one dimension once per role, e.g. airports as origin and as destination.

    ``roles`` maps a role prefix to the fact column holding its code; each
    dimension column ``c`` in ``columns`` arrives as ``<role>_<c>``. Its size is checked once.
    """
    small = dim.count() <= BROADCAST_ROW_LIMIT
    for role, code in roles.items():
        fact = lookup_join(fact, dim, {code: key}, {c: f"{role}_{c}" for c in columns}, how, broadcast=small)
    return fact


def join_observations(
    fact: DataFrame,
    obs: DataFrame,
    keys: Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Attach every observation whose keys equal the fact's, e.g. weather in the flight's hour.

    ``keys`` maps fact columns to observation columns; comparison is plain
    equality after Spark's usual numeric widening, so null keys never match
    and several matching observations give several rows. The strategy
    (broadcast or shuffle) is left to the planner, since observation tables grow
    with the data.
    """
    renamed = obs.select(*[F.col(c).alias(f"__o_{c}") if c in keys.values() else F.col(c) for c in obs.columns])
    cond = None
    for f, o in keys.items():
        term = fact[f] == renamed[f"__o_{o}"]
        cond = term if cond is None else cond & term
    return fact.join(renamed, cond, how).drop(*[f"__o_{o}" for o in keys.values()])


def join_group_average(
    df: DataFrame, keys: Sequence[str], value: str, on: Sequence[str]
) -> DataFrame:
    """Mean of ``value`` per ``keys``, joined back to every row on ``on`` only.

    When ``on`` is a subset of ``keys`` each row meets every group that shares
    its ``on`` values. Spark broadcasts the group table if it turns out small.
    """
    extra = [k for k in keys if k not in on]
    groups = df.groupBy(*keys).agg(F.avg(value).alias(f"avg_{value}"))
    groups = groups.select(*on, *[F.col(k).alias(f"group_{k}") for k in extra], f"avg_{value}")
    return df.join(groups, list(on), "inner")


def attach_predictions(rows: DataFrame, predictions: DataFrame, features: Sequence[str]) -> DataFrame:
    """Spread one prediction per distinct feature tuple back to every row with that tuple.

    ``predictions`` holds each tuple once; every input row is kept exactly once.
    The tuple is joined as one struct key: an equi-join on many separate
    columns of one lineage makes the optimizer's constraint inference grow
    combinatorially, while a single key plans at once.
    """
    features = list(features)
    extra = [c for c in predictions.columns if c not in features]
    keyed = predictions.select(F.struct(*features).alias("__tuple"), *extra)
    return rows.withColumn("__tuple", F.struct(*features)).join(keyed, "__tuple", "left").drop("__tuple")
