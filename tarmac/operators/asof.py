"""As-of joins: each fact with the latest observation made at or before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_latest(facts: DataFrame, observations: DataFrame, on: Sequence[str], at: str, span: int, name: str = "latest") -> DataFrame:
    """Add to each fact, as struct ``name``, the latest observation with equal ``on`` and an ``at`` not after its own.

    ``at`` is a whole number on both sides. ``observations`` has one row for each ``on`` and ``at``; its
    columns make up the struct. Facts keep their columns, and get null if nothing was observed before,
    or if ``on`` or ``at`` is null.

    Time is cut into blocks of ``span``, and facts meet observations within their block, so that a busy
    key is spread over as many tasks as it has blocks. What a block has to know of the past is one
    observation, the last one of all blocks before it. It is found among one row for each key and
    block and put at the block's start.
    """
    keys = list(on)
    known = F.col(at).isNotNull()
    for key in keys:
        known = known & F.col(key).isNotNull()
    block = F.floor(F.col(at) / span).alias("__block")
    order = Window.partitionBy(*keys, "__block").orderBy("__at", "__turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    past = Window.partitionBy(*keys).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)

    fact = F.struct(*facts.columns).alias("__fact")
    seen = observations.where(known).select(*keys, block, F.struct(at, *[c for c in observations.columns if c != at]).alias("__seen"))
    asked = facts.where(known).select(*keys, block, F.col(at).alias("__at"), F.lit(2).alias("__turn"), fact)
    ends = (
        seen.unionByName(asked.select(*keys, "__block").distinct(), allowMissingColumns=True)
        .groupBy(*keys, "__block").agg(F.max("__seen").alias("__seen"))
    )
    carried = ends.select(*keys, "__block", F.last("__seen", ignorenulls=True).over(past).alias("__seen")).where("__seen is not null")
    rows = (
        asked
        .unionByName(seen.withColumns({"__at": F.col(f"__seen.{at}"), "__turn": F.lit(1)}), allowMissingColumns=True)
        .unionByName(carried.withColumns({"__at": F.col("__block") * span, "__turn": F.lit(0)}), allowMissingColumns=True)
    )
    found = rows.withColumn(name, F.last("__seen", ignorenulls=True).over(order)).where("__turn = 2").select("__fact.*", name)
    return found.unionByName(facts.where(~known), allowMissingColumns=True)


def match_places(
    left: DataFrame, right: DataFrame, left_at: tuple[str, str], right_at: tuple[str, str], tolerance: float
) -> DataFrame:
    """All pairs of rows whose two coordinates each differ by less than ``tolerance``.

    Coordinates are decimals. The plane is cut into squares of the tolerance's width; a right row is
    entered in its own square and the eight around it, so pairs are found by equal squares. Rows with a
    null coordinate match nothing.
    """
    width = F.lit(str(tolerance)).cast("decimal(20,12)")
    square = lambda c: F.floor(F.col(c) / width)
    around = lambda c: F.explode(F.array(*[square(c) + d for d in (-1, 0, 1)]))
    spread = right.withColumn("__x", around(right_at[0])).withColumn("__y", around(right_at[1]))
    near = (F.abs(F.col(left_at[0]) - F.col(right_at[0])) < width) & (F.abs(F.col(left_at[1]) - F.col(right_at[1])) < width)
    return left.withColumns({"__x": square(left_at[0]), "__y": square(left_at[1])}).join(spread, ["__x", "__y"]).where(near).drop("__x", "__y")
