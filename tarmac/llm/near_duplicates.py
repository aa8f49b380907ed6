"""Near-duplicate documents by b-bit MinHash, with every link confirmed on full shingle sets.

Documents with equal shingle sets form one class and go on as one. Each class has 96 MinHash
minima. Whole minima make 24 bands of 4, and classes that share a band are candidates; of the
minima themselves only the lowest two bits are kept, packed into three longs. Bit counts of their
exclusive or, corrected for chance agreement, estimate a pair's similarity, and pairs far below the
threshold leave. The rest are compared on their full sets. A pair at the threshold of 0.8 shares no
band about three times in a million.

Groups of thousands of copies are never expanded into all pairs. First each member of a band's group
is compared with the group's centre, the class that shares most with others. Members that this
leaves outside the centre's component may still be linked with one another or with its other
members. Each member is then taken as its edits of the centre: the shingles it adds and those it leaves
out. A text that is not linked to the centre has so many edits that it shares some with every text it is
linked to, so texts meet at equal edits. Edits stand in one order for the group, and only the first ones
are needed; how many follows from both texts' numbers of edits. Edits at which many texts meet are moved
behind the rarer ones, and the texts meet anew. This filter is exact in any order: no link between
components is lost.

Words are lower-cased; null and blank texts have no shingles and are linked with nothing; texts
under five words count as one shingle. Repeated rows belong to one class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.shingles import distinct, permuted, shingles
from tarmac.llm.tables import discard, documents, row_key, stored
from tarmac.llm.text import mix, text_blocks

BANDS, ROWS = 24, 4
MINIMA = BANDS * ROWS
CHANCE = 0.25
SLACK = 0.25

#: Texts from which on an edit is moved back, how often that is repeated, and how many edits it can concern.
CROWD, MEETINGS, MOST_CROWDED = 6, 3, 1 << 20
SIGNATURE = "n_shingles long, node long, bands array<long>, low_bits array<long>"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text"), lower=True):
            prints, bounds = distinct(*shingles(block))
            sizes = np.diff(bounds)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(prints), dtype=np.uint64)])
            nodes = mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)
            some = np.flatnonzero(sizes)
            minima = np.zeros((len(block), MINIMA), dtype=np.uint64)
            if len(some):
                for k in range(MINIMA):
                    minima[some, k] = np.minimum.reduceat(permuted(prints, k), bounds[some])
            minima = mix(minima)
            bands = np.zeros((len(block), BANDS), dtype=np.uint64)
            for row in range(ROWS):
                bands = mix(bands + minima[:, row::ROWS] + np.arange(BANDS, dtype=np.uint64))
            places = np.arange(0, 64, 2, dtype=np.uint64)
            low = ((minima & np.uint64(3)).reshape(len(block), -1, 32) << places).sum(axis=2, dtype=np.uint64)
            here = slice(block.first, block.first + len(block))
            lists = [
                pa.ListArray.from_arrays(np.arange(len(a) + 1, dtype=np.int32) * a.shape[1], pa.array(a.view(np.int64).ravel()))
                for a in (bands, low)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[here], batch.column("key")[here], pa.array(sizes), pa.array(nodes, mask=sizes == 0), *lists],
                names=["doc_id", "key", "n_shingles", "node", "bands", "low_bits"],
            )


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity from packed two-bit minima, corrected for minima that agree by chance."""
    differing = F.lit(0)
    for k in range(MINIMA // 32):
        bits = a[k].bitwiseXOR(b[k])
        either = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x5555555555555555))
        differing = differing + F.bit_count(either)
    return (1 - differing / MINIMA - CHANCE) / (1 - CHANCE)


def _few(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in slices, so that a task holds the shingles of few texts at a time."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def _sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each text."""
    sets: list[np.ndarray] = []
    for block in text_blocks(texts, lower=True):
        prints, bounds = distinct(*shingles(block))
        sets += [prints[x:y] for x, y in zip(bounds[:-1], bounds[1:], strict=True)]
    return sets


def _confirmed(threshold: float):
    percent = round(threshold * 100)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            keep = []
            for a, b in zip(_sets(batch.column("text_a")), _sets(batch.column("text_b")), strict=True):
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return rows


def _is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in ``ordered``, a sorted array that may be much longer."""
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def leading_edits(
    own: np.ndarray, centre: np.ndarray, far: bool, percent: int, crowded: np.ndarray
) -> tuple[np.ndarray, int, np.ndarray]:
    """The edits of which a set shares at least one with any set that it is linked to, if one of both is far.

    Edits are the shingles that ``own`` has and ``centre`` lacks, and the other way round. Two sets differ in
    the edits that only one of them has. A set that is not linked to the centre (``far``) has so many that it
    must share some with every partner. Edits stand in one order for the group, ``crowded`` ones last. If the
    first shared one has ``k`` before it, at most ``len(edits) - k`` are shared, which is enough only for
    partners with few edits for their size. Returned are the edits to meet at, this set's ``excess`` of
    edits, and for each place the greatest excess of a partner.
    """
    edits = np.concatenate([mix(np.setdiff1d(own, centre, assume_unique=True)), mix(~np.setdiff1d(centre, own, assume_unique=True))])
    edits = edits[np.lexsort((edits, _is_in(edits.view(np.int64), crowded)))]
    size, n, less, more = len(own), len(edits), 100 - percent, 100 + percent
    excess = more * n - less * size
    reach = more * (n - 2 * np.arange(n)) + less * size
    if far:
        # The least excess of any partner: one of a size within the threshold, and as near the centre's as that allows.
        closest = min(max(len(centre), percent * size // 100), -(-100 * size // percent))
        least = more * abs(closest - len(centre)) - less * closest - more
    else:
        least = less * len(centre)
    some = np.count_nonzero(reach >= least)
    return edits[:some], excess, reach[:some]


def _meeting_points(threshold: float, crowded: np.ndarray):
    """Rows by which members of a group meet: equal ``place``, and each one's excess within the other's reach.

    ``crowded`` holds places where too many met before, in order.
    """
    percent = round(threshold * 100)

    def member(node: int, component: int, centre: int, main: int, own: np.ndarray, other: np.ndarray):
        # Shingles of another group are other places.
        group = mix(np.array([centre]).astype(np.uint64))
        edits, excess, reach = leading_edits(own ^ group, other ^ group, component != main, percent, crowded)
        return edits.view(np.int64), *(np.full(len(edits), x) for x in (node, component, excess)), reach

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["place", "node", "component", "excess", "reach"]
        for batch in _few(batches):
            ids = [batch.column(c).to_numpy() for c in ("node", "component", "centre", "main")]
            ready: list[tuple] = []
            n = 0
            for values in zip(*ids, _sets(batch.column("text_a")), _sets(batch.column("text_b")), strict=True):
                ready.append(member(*values))
                n += len(ready[-1][0])
                if n > 100_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*ready, strict=True)], names=names)
                    ready, n = [], 0
            if ready:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*ready, strict=True)], names=names)

    return rows


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Each document's group of near copies.

    ``docs`` has ``doc_id``, ``text`` and ``key`` (see ``row_key``); other columns are ignored. The
    result has ``doc_id``, ``key``, ``n_shingles``, ``component_id``, the smallest ``doc_id`` that
    links lead to, and ``first_key``, the key of the document to keep for the group.
    """
    signatures = stored(
        docs.select("doc_id", "key", "text").mapInArrow(_signatures, f"doc_id long, key long, {SIGNATURE}"), "signatures"
    )
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    classes = signatures.where("node is not null").groupBy("node").agg(F.min(order).alias("first"))
    banded = (
        signatures.where("node is not null").dropDuplicates(["node"])
        .select("node", "key", "low_bits", F.explode("bands").alias("band"))
    )
    shared = stored(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "bands")
    sharing = stored(banded.join(shared, "band"), "sharing")
    discard(shared)
    # Copies of one text agree with it more than with each other, so it shares the most and fullest bands.
    weights = stored(sharing.groupBy("node").agg(F.sum("n").alias("weight")), "weights")
    weighed = stored(sharing.join(weights, "node"), "weighed")
    discard(sharing, weights)
    centres = stored(weighed.groupBy("band").agg(F.max(F.struct("weight", "node", "low_bits")).alias("centre")), "centres")
    members = stored(weighed.join(centres, "band").drop("n", "weight"), "band-members")
    discard(weighed, centres)
    texts = stored(docs.select("key", "text").join(members.select("key", "node").distinct(), "key").dropDuplicates(["node"]), "candidates")

    def links(pairs: DataFrame) -> DataFrame:
        """Pairs whose full sets are similar enough."""
        side = lambda s: texts.select(F.col("node").alias(s), F.col("text").alias(f"text_{s}"))
        return (
            pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            .join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(_confirmed(threshold), "a long, b long")
        )

    apart = members.where("node <> centre.node")
    to_centre = apart.where(estimated_similarity(F.col("low_bits"), F.col("centre.low_bits")) >= threshold - SLACK)
    found = stored(links(to_centre.select(F.col("node").alias("a"), F.col("centre.node").alias("b"))), "links")
    components = stored(connected_components(found), "components")

    placed = stored(
        apart.select("node", F.col("centre.node").alias("centre")).distinct()
        .join(components, "node", "left")
        .join(components.select(F.col("node").alias("centre"), F.col("component").alias("main")), "centre", "left")
        .select("node", "centre", F.coalesce("component", "node").alias("component"), F.coalesce("main", "centre").alias("main")),
        "placed-members",
    )
    open_groups = placed.groupBy("centre").agg(F.count("*").alias("n"), F.max(F.expr("component <> main")).alias("open"))
    far = stored(
        placed.join(open_groups.where("open and n > 1").select("centre"), "centre")
        .join(texts.withColumnRenamed("text", "text_a"), "node")
        .join(texts.select(F.col("node").alias("centre"), F.col("text").alias("text_b")), "centre")
        .select("node", "component", "centre", "main", "text_a", "text_b"),
        "open-groups",
    )
    discard(members, placed)
    crowded = np.empty(0, dtype=np.int64)
    for meetings_left in reversed(range(MEETINGS)):
        points = stored(
            far.mapInArrow(_meeting_points(threshold, crowded), "place long, node long, component long, excess long, reach long"),
            "meeting-points",
        )
        # The largest component of a place needs no comparison within itself.
        parts = points.groupBy("place", "component").agg(F.count("*").alias("n"))
        mixed = (
            parts.groupBy("place").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts"), F.sum("n").alias("n"))
            .where("parts > 1").select("place", F.col("main.component").alias("main"), "n")
        )
        mixed = stored(mixed, "mixed-places")
        least = max(CROWD, (mixed.agg(F.sum("n")).first()[0] or 0) // MOST_CROWDED)
        more_crowded = np.array([r.place for r in mixed.where(F.col("n") >= least).select("place").collect()], dtype=np.int64)
        grown = np.union1d(crowded, more_crowded)
        if not meetings_left or len(grown) == len(crowded):
            break
        crowded = grown
        discard(points, mixed)
    meeting = stored(points.join(mixed.drop("n"), "place"), "met")
    discard(far, points, mixed)
    side = lambda df, s: df.select("place", *(F.col(c).alias(f"{c}_{s}") for c in ("node", "component", "excess", "reach", "main")))
    across = (
        side(meeting.where("component <> main"), "a").join(side(meeting, "b"), "place")
        .where("component_a <> component_b and excess_a <= reach_b and excess_b <= reach_a and (component_b = main_b or node_a < node_b)")
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    )
    more = stored(links(across), "more-links")
    discard(meeting, texts)
    if not more.isEmpty():
        components = connected_components(found.unionAll(more))
    groups = classes.join(components, "node", "left").select("node", "first", F.coalesce("component", "node").alias("component"))
    groups = stored(groups, "groups")
    least = groups.groupBy("component").agg(F.min("first").alias("first"))
    return (
        signatures.select("doc_id", "key", "n_shingles", "node")
        .join(groups.select("node", "component").join(least, "component").select("node", "first"), "node", "left")
        .select(
            "doc_id", "key", "n_shingles",
            F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
            F.coalesce("first.key", "key").alias("first_key"),
        )
    )


def run_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of near copies at a similarity of 0.85, and whether it is the one kept."""
    docs = documents(spark, tables).select("doc_id", "text", row_key("doc_id", "text").alias("key"))
    return near_duplicates(docs, threshold=0.85).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
