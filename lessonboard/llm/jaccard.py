"""Groups of near copies: an exact Jaccard join of word shingles in metric space.

A document's set is its distinct five-word shingles in lower case, or its whole
word sequence if it has fewer words. Two documents link when their sets share
at least three quarters of their union.

**Regions.** Single shingles are the first pivots. A document is as near to
each of its own shingles as to any other, so ties go by a fixed order of all
shingles, and a document lies in the region of its first one. A near copy may
lack up to a quarter of the set, so each document is replicated to the regions
of its first quarter of shingles and one more: any two that link meet in at
least one region. Shingles that many documents share stand last in the order,
which a bitmap of a sample decides; the order affects speed alone. Regions of
one set have nothing to join, and a second bitmap keeps them from being shuffled
again.

**Reach of a region.** Two sets have to meet only in the region of their first
common shingle. What they share then stands at or after it in both, so a set
with many shingles before it can link to small sets only. A document leaves
each region that has no set of a fitting size, as edited copies do whose edits
alone put them out of reach of all others.

**Inside a region** one document is the next pivot and all others measure their
distance to it, rather than to each other. By the triangle inequality, a
document within reach of the pivot can link to one outside only if their
distances to the pivot differ by at most the reach. Members of one component
need no more links between them. What remains joins again with new pivots, 64
times as many each round, until no region has anything left to compare.
Any document could be a pivot; the one whose regions hold the most others comes
first, as it is the likeliest to link to many: an original before its edits.

**Distances** start from a parity signature of a few bits per shingle, whose
differing bits bound the distance from below and tell it closely. A pair links
if a more distant one would differ in so few bits only by a chance of eight
standard deviations, which is as rare as equal hashes of different shingles.
Pairs nearer to the limit have their sets compared.

Documents with equal sets are one node throughout. Null and empty texts have no
set and link with nothing. A null ``doc_id`` is never a component's name.
Repeated rows are one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonboard.llm.bitmaps import bitmap_of, may_contain
from lessonboard.llm.components import components
from lessonboard.llm.tables import map_arrow, stored
from lessonboard.llm.words import find_words, mix, signed

SHINGLE_WORDS = 5
# Links need 100 * common >= 75 * union.
LINK_PERCENT = 75
REACH = 1 - LINK_PERCENT / 100
# One document in so many tells which shingles are common.
SAMPLE = 16
PIVOT_GROWTH = 64


class ShingleSets:
    """The shingle sets of a slice of texts: sorted hashes, one set after another."""

    def __init__(self, texts: pa.Array):
        words = find_words(texts, lower=True)
        at, hashes = words.windows(SHINGLE_WORDS)
        short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
        row = np.concatenate((words.row[at], short))
        hashes = np.concatenate((hashes, words.whole()[short]))
        order = np.argsort(hashes)
        order = order[np.argsort(row[order].astype(np.min_scalar_type(len(texts))), kind="stable")]
        row, hashes = row[order], hashes[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
        self.row, self.hash = row[new], hashes[new]
        self.first = np.searchsorted(self.row, np.arange(len(texts) + 1))
        self.size = np.diff(self.first)
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(self.hash))))
        self.node = signed(mix(total[self.first[1:]] - total[self.first[:-1]] + self.size.astype(np.uint64)))

    def of(self, i: int) -> np.ndarray:
        return self.hash[self.first[i] : self.first[i + 1]]


def parity(hashes: np.ndarray) -> bytes:
    """One bit per slot, set if an odd number of hashes falls into it; at least two slots per hash."""
    slots = max(64, 2 << (len(hashes) - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """At least so many elements are in one of two sets only, by their parities."""
    a, b = sorted((a, b), key=len)
    small, n = int.from_bytes(a, "little"), 8 * len(a)
    large, bits = int.from_bytes(b, "little"), 8 * len(b)
    while bits > n:  # both halves have the same slots of a signature half as long
        bits //= 2
        large = (large >> bits) ^ (large & ((1 << bits) - 1))
    return (small ^ large).bit_count()


def surely_linked(apart: int, slots: int, sizes: int) -> bool:
    """Whether sets with ``sizes`` elements together differ too little in their parities for a pair that does not link."""
    least = (100 - LINK_PERCENT) * sizes // (100 + LINK_PERCENT) + 1  # elements apart without a link
    load = least / slots
    odd = (1 - math.exp(-2 * load)) / 2
    spread = math.sqrt(slots * max(0.0, odd * (1 - odd) - load * math.exp(-4 * load)))
    return apart < slots * odd - 8 * spread - 4


def _describe(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, the set's ``node`` id and ``parity`` of each document."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = ShingleSets(batch["text"])
        return pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_shingles": pa.array(sets.size.astype(np.int64)), "node": pa.array(sets.node),
            "parity": pa.array([parity(sets.of(i)) if n else None for i, n in enumerate(sets.size)], pa.binary()),
        })

    kind = dict(docs.dtypes)["doc_id"]
    return map_arrow(docs.select("doc_id", "text"), run, f"doc_id {kind}, n_shingles BIGINT, node BIGINT, parity BINARY")


def _one_of_each(batch: pa.RecordBatch, firsts: Broadcast) -> ShingleSets:
    """The sets of a slice's texts, without most documents whose set another one stands for."""
    return ShingleSets(batch.filter(pa.array(may_contain(firsts.value, batch["key"].to_numpy().view(np.uint64))))["text"])


def _seen_twice(shingles: DataFrame) -> Broadcast:
    """Bitmap of the shingles in more than one row; their 32 bits tell more than it can hold."""
    return bitmap_of(shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), F.col("shingle").cast("long"))


def _short(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.astype(np.uint32).view(np.int32))


def _common_shingles(docs: DataFrame, firsts: Broadcast) -> Broadcast:
    """Bitmap of the shingles that two different sets of the sample share."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([_short(_one_of_each(batch, firsts).hash)], ["shingle"])

    sample = docs.where(F.pmod("key", F.lit(SAMPLE)) == 0)
    return _seen_twice(map_arrow(sample, run, "shingle INT"))


def _first_shingles(sets: ShingleSets, common: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """Where each set's first shingles are, and how many of its shingles are not before each."""
    late = may_contain(common.value, sets.hash)
    order = np.lexsort((late, sets.row))  # stable: by hash within both kinds
    rest = sets.first[1:][sets.row] - np.arange(len(order))
    chosen = rest >= -(-LINK_PERCENT * sets.size // 100)[sets.row]
    return order[chosen], rest[chosen]


def _shared_regions(docs: DataFrame, firsts: Broadcast, common: Broadcast) -> Broadcast:
    """Bitmap of the regions with more than one set."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = _one_of_each(batch, firsts)
        return pa.RecordBatch.from_arrays([_short(sets.hash[_first_shingles(sets, common)[0]])], ["shingle"])

    return _seen_twice(map_arrow(docs, run, "shingle INT"))


def _regions(docs: DataFrame, firsts: Broadcast, common: Broadcast, shared: Broadcast) -> DataFrame:
    """Each set (``node``) in the regions of its first shingles, without those that ``shared`` rules out.

    ``size`` is the set's number of shingles, ``rest`` how many of them are not before the region's own.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = _one_of_each(batch, firsts)
        order, rest = _first_shingles(sets, common)
        chosen = may_contain(shared.value, sets.hash[order])
        order, rest = order[chosen], rest[chosen]
        row = sets.row[order]
        return pa.RecordBatch.from_pydict({
            "region": pa.array(signed(sets.hash[order])), "node": pa.array(sets.node[row]),
            "size": pa.array(sets.size[row].astype(np.int64)), "rest": pa.array(rest.astype(np.int64)),
        })

    return map_arrow(docs, run, "region BIGINT, node BIGINT, size BIGINT, rest BIGINT")


def _largest_partner() -> Column:
    """The size of the largest set that a region's row can link to, if they share ``rest`` shingles at most."""
    return F.floor((100 + LINK_PERCENT) * F.col("rest") / LINK_PERCENT) - F.col("size")


def _in_reach(rows: DataFrame, group: str) -> DataFrame:
    """The rows of regions with several values of ``group`` that have a set of a fitting size there."""
    reach = rows.groupBy("region").agg(
        F.min(group).alias("_first"), F.max(group).alias("_last"),
        F.min("size").alias("_smallest"), F.max(_largest_partner()).alias("_largest"),
    )
    fits = (F.col("_smallest") <= _largest_partner()) & (F.col("size") <= F.col("_largest"))
    return rows.join(reach.where("_first < _last"), "region").where(fits).select(rows.columns)


def _some(nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``nodes`` that may be in ``wanted``, so that others are not shuffled."""
    bitmap = bitmap_of(wanted, F.col("node"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_contain(bitmap.value, batch["node"].to_numpy().view(np.uint64))))

    return nodes.select("node", "n_shingles", "parity").mapInArrow(run, "node BIGINT, n_shingles BIGINT, parity BINARY")


def _bounds(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Adds the sizes ``n``, ``m`` of both sets, ``apart``, the least size of their difference, and ``sure``, if they link."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        apart, sure = [], []
        for a, b, n, m in zip(*(batch[k].to_pylist() for k in ("parity", "parity_p", "n", "m")), strict=True):
            apart.append(max(least_difference(a, b), abs(n - m)))
            sure.append(surely_linked(apart[-1], 8 * min(len(a), len(b)), n + m))
        same = {k: batch[k] for k in ("node", "pivot", "n", "m")}
        return pa.RecordBatch.from_pydict(same | {"apart": pa.array(apart, pa.int64()), "sure": pa.array(sure, pa.bool_())})

    nodes = _some(nodes, pairs.select("node").union(pairs.select("pivot")))
    left = nodes.select("node", F.col("n_shingles").alias("n"), "parity")
    right = nodes.select(F.col("node").alias("pivot"), F.col("n_shingles").alias("m"), F.col("parity").alias("parity_p"))
    joined = pairs.join(left, "node").join(right, "pivot").select("node", "pivot", "n", "m", "parity", "parity_p")
    return joined.mapInArrow(lambda batches: map(run, batches), "node BIGINT, pivot BIGINT, n BIGINT, m BIGINT, apart BIGINT, sure BOOLEAN")


def _common_sizes(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``node``, ``pivot`` and ``common``, the exact size of their intersection."""
    ends = pairs.select("node").union(pairs.select("pivot")).distinct()
    wanted = bitmap_of(nodes.join(ends, "node", "left_semi"), F.xxhash64("doc_id"))

    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch = batch.filter(pa.array(may_contain(wanted.value, batch["key"].to_numpy().view(np.uint64))))
        sets = ShingleSets(batch["text"])
        shingles = pa.array([sets.of(i).tobytes() for i in range(len(sets.size))], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(sets.node), shingles], ["node", "shingles"])

    def common(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes = [
            len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
            for a, b in zip(batch["shingles"].to_pylist(), batch["shingles_p"].to_pylist(), strict=True)
        ]
        return pa.RecordBatch.from_arrays(
            [batch["node"], batch["pivot"], pa.array(sizes, pa.int64())], ["node", "pivot", "common"]
        )

    sets = map_arrow(docs.select(F.xxhash64("doc_id").alias("key"), "text"), build, "node BIGINT, shingles BINARY")
    sets = stored(sets, "shingle-sets")
    other = sets.select(F.col("node").alias("pivot"), F.col("shingles").alias("shingles_p"))
    joined = pairs.select("node", "pivot").join(sets, "node").join(other, "pivot")
    rows = joined.select("node", "pivot", "shingles", "shingles_p")
    return rows.mapInArrow(lambda batches: map(common, batches), "node BIGINT, pivot BIGINT, common BIGINT").distinct()


def _measure(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``node``, ``pivot``, ``linked`` and their distance, between ``low`` and ``high``."""
    bounds = stored(_bounds(pairs, nodes), "pair-bounds")
    # common >= share * union, written for the difference of the two sets
    possible = (100 + LINK_PERCENT) * F.col("apart") <= (100 - LINK_PERCENT) * (F.col("n") + F.col("m"))
    exact = _common_sizes(bounds.where(~F.col("sure") & possible), nodes, docs)
    union = F.col("n") + F.col("m") - F.col("common")
    far = 2 * F.col("apart") / (F.col("n") + F.col("m") + F.col("apart"))
    return stored(
        bounds.join(exact, ["node", "pivot"], "left").select(
            "node", "pivot",
            F.coalesce(100 * F.col("common") >= LINK_PERCENT * union, "sure").alias("linked"),
            F.coalesce(1 - F.col("common") / union, far).alias("low"),
            F.coalesce(1 - F.col("common") / union, F.when(F.col("sure"), REACH).otherwise(1.0)).alias("high"),
        ),
        "pair-distances",
    )


def _what_is_left(members: DataFrame, measured: DataFrame, labels: DataFrame) -> DataFrame:
    """What the next round has to compare: rows of ``members`` with their ``component``, ``outside`` if not the pivot's."""
    home = labels.select(F.col("node").alias("pivot"), F.col("component").alias("home"))
    rest = members.where("lead and stays").join(measured, ["node", "pivot"])
    rest = rest.join(labels, "node", "left").join(home, "pivot", "left").select(
        "region", "node", "size", "rest", "low", "high",
        F.coalesce("component", "node").alias("component"),
        (F.coalesce("component", "node") != F.coalesce("home", "pivot")).alias("outside"),
    )
    nearest = rest.where("outside").groupBy("region").agg(F.min("low").alias("nearest"))
    # A node in the pivot's component stays only if something outside it may be in reach.
    reachable = F.col("high") >= F.col("nearest") - REACH - 1e-9
    rest = rest.join(nearest, "region").where(F.col("outside") | reachable)
    return stored(_in_reach(rest.select("region", "node", "size", "rest", "component", "outside"), "component"), "open-regions")


def _region_members(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``region``, ``node``, ``size`` and ``rest``, for regions in which sets may link."""
    docs = docs.select(F.xxhash64("doc_id").alias("key"), "text")
    firsts = bitmap_of(nodes, F.xxhash64("doc_id"))
    common = _common_shingles(docs, firsts)
    regions = stored(_regions(docs, firsts, common, _shared_regions(docs, firsts, common)), "shared-regions")
    return stored(_in_reach(regions, "node").distinct(), "region-nodes")


def _next_pivots(rest: DataFrame, company: DataFrame, pivots: int) -> DataFrame:
    """Pairs each node of a region with up to so many new pivots from outside the last one's component."""
    order = Window.partitionBy("region").orderBy(F.desc("company"), "node")
    chosen = rest.where("outside").join(company, "node").withColumn("place", F.row_number().over(order)).where(F.col("place") <= pivots)
    chosen = stored(
        chosen.select(
            "region", F.col("node").alias("pivot"), "place", F.col("component").alias("home"),
            F.col("size").alias("pivot_size"), F.col("rest").alias("pivot_rest"),
        ),
        "pivots",
    )
    own = chosen.select("region", F.col("pivot").alias("node"), F.col("place").alias("own"))
    pairs = rest.join(own, ["region", "node"], "left").join(chosen, "region")
    # The first pivot measures everything; the others only what may still join components.
    may_link = (100 + LINK_PERCENT) * F.least("rest", "pivot_rest") >= LINK_PERCENT * (F.col("size") + F.col("pivot_size"))
    useful = (F.col("place") == 1) | ((F.col("component") != F.col("home")) & may_link)
    pairs = pairs.where((F.col("own").isNull() | (F.col("own") > F.col("place"))) & useful)
    return stored(
        pairs.select(
            "region", "node", "size", "rest", "pivot", (F.col("place") == 1).alias("lead"), F.col("own").isNull().alias("stays")
        ),
        "region-members",
    )


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links."""
    described = stored(_describe(docs), "shingle-counts")
    with_sets = described.where("n_shingles > 0 and doc_id is not null")
    nodes = stored(
        with_sets.groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("parity").alias("parity")
        ),
        "shingle-nodes",
    )
    texts = docs.where("doc_id is not null")
    regions = _region_members(texts, nodes)
    crowds = regions.groupBy("region").agg(F.count(F.lit(1)).alias("n"))
    company = stored(regions.join(crowds, "region").groupBy("node").agg(F.sum("n").alias("company")), "company")
    best = F.max_by("node", F.struct("company", "node")).alias("pivot")
    pivots = regions.join(company, "node").groupBy("region").agg(best)
    members = regions.join(pivots, "region").where("node <> pivot")
    members = stored(members.withColumns({"lead": F.lit(True), "stays": F.lit(True)}), "region-members")
    links, labels, growth = [], None, 1
    while labels is None or not members.isEmpty():
        measured = _measure(members.select("node", "pivot").distinct(), nodes, texts)
        links.append(measured.where("linked").select(F.col("node").alias("a"), F.col("pivot").alias("b")))
        labels = components(reduce(DataFrame.unionByName, links))
        growth *= PIVOT_GROWTH
        members = _next_pivots(_what_is_left(members, measured, labels), company, growth)

    grouped = nodes.select("node", "doc_id").join(labels, "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    names = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = grouped.join(names, "component").select("node", "component_id")
    linked = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
    return described.select("doc_id", "n_shingles", "node").join(names, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce(linked, F.col("doc_id")).alias("component_id")
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of each component, and all without one, with their own columns."""
    dropped = near_copies(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped.distinct(), "doc_id", "left_anti").select(docs.columns)
