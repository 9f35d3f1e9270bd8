"""SimHash fingerprints, and exact near-duplicate groups through vantage-point trees.

Fingerprints that differ in at most ``r`` bits differ in at most ``r / 2`` bits
(rounded down) in one half of their bits.  For each half there is a tree: a node
sends fingerprints to one of two sides by their Hamming distance to a vantage
point.  By the triangle inequality, a partner lies on the other side only if the
distance is within the search radius of the border, so a fingerprint is stored in
one shard and also looks for partners in the few shards whose border is near.  The
shards' trees are laid out on a sample of a few fingerprints a shard, which affects only
their balance; every fingerprint is stored and searched.  A shard reports each fingerprint's
smallest partner group instead of all pairs, and the groups are then joined up.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rivulet.operators.components import connected_components
from rivulet.session import checkpoint_root, ship_package

HALVES = (np.uint64(0x00000000FFFFFFFF), np.uint64(0xFFFFFFFF00000000))
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
LEAF = 256
#: Fingerprints that the trees are laid out on: this many, or as many for each shard.
SAMPLE, SAMPLE_PER_SHARD = 20_000, 4
#: A fingerprint is common if more than one in so many documents has it; there can't be more such fingerprints.
COMMON = 1_000


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """64-bit SimHash over the shingles of ``words`` words of a UTF-8 text.

    A-Z are lower-cased and words end at ASCII white space.  A shorter text is one
    shingle; a text without words has fingerprint 0.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    shingles = zip(*(parts[k:] for k in range(words))) if len(parts) > words else [parts]
    hashes = np.array([xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.uint64)[0])


def add_fingerprint(docs: DataFrame, words: int = 3, text: str = "text", name: str = "simhash") -> DataFrame:
    """Add the SimHash of ``text`` as a bigint column (the same 64 bits, signed)."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(name, simhash(F.col(text).cast("binary")))


def _distance(points: np.ndarray, vantage: np.uint64, mask: np.uint64) -> np.ndarray:
    return np.bitwise_count((points ^ vantage) & mask)


@dataclass
class Node:
    """Points within ``border`` of the vantage point are inside; a leaf has a shard number."""

    shard: int = -1
    vantage: np.uint64 = ALL
    mask: np.uint64 = ALL
    radius: int = 0
    border: int = 0
    inside: "Node | None" = None
    outside: "Node | None" = None


def split_point(points: np.ndarray, half: np.uint64, radius: int, near: int) -> Node | None:
    """A vantage point and border that divide ``points`` well; None if they are all the same."""
    best = None
    for mask, reach in ((half, near), (ALL, radius)):  # a half's distance prunes better, unless it can't divide
        for vantage in points[:: max(1, len(points) // 4)][:4]:
            distances = _distance(points, vantage, mask)
            counts = np.bincount(distances, minlength=65).cumsum()
            border = int(np.argmin(np.abs(counts[:64] - len(points) / 2)))
            share = min(counts[border], len(points) - counts[border]) / len(points)
            if share > 0 and (best is None or share > best[0]):
                best = (share, Node(-1, vantage, mask, reach, border))
        if best and best[0] >= 0.1:
            break
    return best[1] if best else None


def grow(points: np.ndarray, half: np.uint64, radius: int, near: int, shards: int, first: int = 0) -> Node:
    """A routing tree with up to ``shards`` leaves, numbered from ``first``."""
    node = split_point(points, half, radius, near) if shards > 1 and len(points) > 1 else None
    if node is None:
        return Node(first)
    inside = _distance(points, node.vantage, node.mask) <= node.border
    node.inside = grow(points[inside], half, radius, near, shards // 2, first)
    node.outside = grow(points[~inside], half, radius, near, shards - shards // 2, first + shards // 2)
    return node


def route(node: Node, points: np.ndarray, rows: np.ndarray, home: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, rows, whether they are stored there) for each shard that may hold a partner."""
    if not len(rows):
        return
    if node.shard >= 0:
        yield node.shard, rows, home
        return
    distance = _distance(points[rows], node.vantage, node.mask).astype(np.int64)
    inside = distance <= node.border
    for child, own, near in (
        (node.inside, inside, distance <= node.border + node.radius),
        (node.outside, ~inside, distance > node.border - node.radius),
    ):
        yield from route(child, points, rows[near], (home & own)[near])


def near_pairs(points: np.ndarray, stored: np.ndarray, asking: np.ndarray, half: np.uint64, radius: int, near: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All (stored, asking) pairs within ``radius`` bits, found by descending a vantage-point tree."""
    stack = [(stored, asking)]
    while stack:
        stored, asking = stack.pop()
        if not len(stored) or not len(asking):
            continue
        node = split_point(points[stored], half, radius, near) if len(stored) > LEAF else None
        if node is None:
            for k in range(0, len(asking), 4096):
                part = asking[k : k + 4096]
                i, j = np.nonzero(np.bitwise_count(points[stored][:, None] ^ points[part][None, :]) <= radius)
                yield stored[i], part[j]
            continue
        s, a = (_distance(points[x], node.vantage, node.mask).astype(np.int64) for x in (stored, asking))
        stack.append((stored[s <= node.border], asking[a <= node.border + node.radius]))
        stack.append((stored[s > node.border], asking[a > node.border - node.radius]))


def _roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    up = parent[at]
    while not np.array_equal(up, above := parent[up]):
        up = above
    return up


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of each pair under the smaller root."""
    while len(a):
        a, b = _roots(parent, a), _roots(parent, b)
        apart = a != b
        a, b = a[apart], b[apart]
        parent[np.maximum(a, b)] = np.minimum(a, b)


def link_fingerprints(fingerprints: DataFrame, radius: int = 2, shard_rows: int = 8_000) -> DataFrame:
    """Links (src, dst) that connect all fingerprints within ``radius`` bits of each other.

    ``fingerprints`` has one row per distinct ``simhash``.  Not every pair is
    returned, but any two fingerprints that a chain of near pairs joins are connected.
    """
    spark = fingerprints.sparkSession
    ship_package(spark)
    count = fingerprints.count()
    shards = max(1, -(-count // shard_rows))
    chosen = fingerprints.select("simhash").orderBy(F.xxhash64("simhash")).limit(max(SAMPLE, SAMPLE_PER_SHARD * shards)).toArrow()["simhash"].to_numpy()
    sample, near = chosen.astype(np.int64).view(np.uint64), radius // len(HALVES)
    trees = spark.sparkContext.broadcast([grow(sample, half, radius, near, shards, k * shards) for k, half in enumerate(HALVES)])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["simhash"].to_numpy().view(np.uint64)
            everyone = np.arange(len(points))
            for tree in trees.value:
                for shard, rows, home in route(tree, points, everyone, np.ones(len(points), bool)):
                    columns = [np.full(len(rows), shard, np.int32), points[rows].view(np.int64), home]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shard", "simhash", "home"])

    def search(table: pa.Table) -> pa.Table:
        nodes, home = table["simhash"].to_numpy(), table["home"].to_numpy()
        points, parent, half = nodes.view(np.uint64), np.arange(len(nodes)), HALVES[table["shard"][0].as_py() // shards]
        for a, b in near_pairs(points, np.flatnonzero(home), np.arange(len(nodes)), half, radius, near):
            _unite(parent, a, b)
        top = _roots(parent, np.arange(len(nodes)))
        linked = np.flatnonzero(top != np.arange(len(nodes)))
        return pa.table({"src": nodes[linked], "dst": nodes[top[linked]]})

    dealt = fingerprints.select("simhash").mapInArrow(deal, "shard int, simhash bigint, home boolean")
    return dealt.groupBy("shard").applyInArrow(search, "src bigint, dst bigint")


def near_duplicate_groups(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, simhash and component_id of every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    component_id is the smallest doc_id that links reach.  Null texts count as
    texts without words, which share fingerprint 0 and so form one group.  Rows
    with a null doc_id get the group of their text; it is null if no row has an id.
    """
    checkpoint_root(docs.sparkSession)
    marked = add_fingerprint(docs.select("doc_id", "text"), words).select("doc_id", "simhash").checkpoint()
    classes = marked.groupBy("simhash").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows")).checkpoint()
    linked = connected_components(link_fingerprints(classes, radius)).withColumnRenamed("node", "simhash")
    linked = linked.join(classes.drop("rows"), "simhash").checkpoint()
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    moved = linked.join(smallest, "component").select("simhash", "smallest")
    named = classes.join(moved, "simhash", "left").select("simhash", F.coalesce("smallest", "first").alias("component_id"), "rows").checkpoint()
    # the few common fingerprints go to every task, so that their many documents stay spread
    common = F.col("rows") > marked.count() / COMMON
    few, rest = F.broadcast(named.filter(common)), named.filter(~common)
    others = marked.join(few.select("simhash"), "simhash", "left_anti").join(rest, "simhash")
    return marked.join(few, "simhash").unionByName(others).select("doc_id", "simhash", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id, with all its columns.

    Rows that repeat a doc_id are one document, and one of them stays.  Rows without
    a doc_id can't be told apart by it and all stay.
    """
    groups = near_duplicate_groups(docs, words, radius).checkpoint()
    ids = groups.filter("doc_id is not null").groupBy("doc_id")
    judged = ids.agg(F.min(F.col("doc_id") == F.col("component_id")).alias("stays"), F.count(F.lit(1)).alias("rows"))
    judged = judged.filter("not stays or rows > 1").checkpoint()
    once = docs.join(judged.select("doc_id"), "doc_id", "left_anti")
    again = docs.join(judged.filter("stays").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(again).select(docs.columns)
