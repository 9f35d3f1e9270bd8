"""Weighted rendezvous sharding of records, with gapless slots inside each shard.

Every record scores each shard with a hash of (key, shard name) scaled by the
shard's weight and goes to the highest score.  The choice depends on nothing but
the key and the shards, so adding a shard moves only the records that the new
shard wins, and removing one moves only the records it held.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root

#: Rows of one input partition that are numbered together: no window partition can hold more.
BLOCK_BITS = 16


def rendezvous_shard(key: Column, shards: int | Sequence[int] | Mapping[int, float]) -> Column:
    """Shard id of ``key`` among ``shards`` (a count, ids, or ids with positive weights).

    A shard of weight 2 receives twice the records of a shard of weight 1.  Null
    keys behave like one more key value.  Equal scores go to the larger id.
    """
    if isinstance(shards, int):
        shards = range(shards)
    weights = dict(shards) if isinstance(shards, Mapping) else {s: 1.0 for s in shards}
    if not weights or min(weights.values()) <= 0:
        raise ValueError("shards need at least one id, and positive weights")

    def score(shard: int, weight: float) -> Column:
        # the top 52 bits of the hash, moved into the open interval (0, 1)
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"shard-{shard}")), 12) + F.lit(0.5)) / F.lit(2.0**52)
        return F.struct((F.lit(-float(weight)) / F.ln(unit)).alias("score"), F.lit(int(shard)).alias("shard"))

    scored = [score(s, w) for s, w in sorted(weights.items())]
    return (F.greatest(*scored) if len(scored) > 1 else scored[0])["shard"]


def number_within(df: DataFrame, group: str, slot: str = "slot") -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... without gaps inside each value of ``group``.

    Rows are numbered inside blocks of at most 2^16 consecutive input rows, and
    blocks are offset by the counts of the blocks before them, so a group of any
    size is spread over tasks.  The rows are checkpointed once, which fixes their
    order; pass narrow rows.  An existing column ``slot`` is replaced.
    """
    checkpoint_root(df.sparkSession)
    block, at = "__block", "__at"
    fixed = df.withColumn(at, F.monotonically_increasing_id()).checkpoint()
    fixed = fixed.withColumn(block, F.shiftright(at, BLOCK_BITS))
    before = Window.partitionBy(group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        fixed.groupBy(group, block)
        .count()
        .select(
            F.col(group).alias("__g"), F.col(block).alias("__b"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset")
        )
    )
    inside = F.row_number().over(Window.partitionBy(block, group).orderBy(at))
    return (
        fixed.withColumn("__n", inside)
        .join(offsets, F.col(group).eqNullSafe(F.col("__g")) & (F.col(block) == F.col("__b")))
        .withColumn(slot, F.col("__offset") + F.col("__n") - 1)
        .drop(block, at, "__n", "__g", "__b", "__offset")
    )


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Assign documents to shards by ``doc_id``, with size, checksum and slot.

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, law (``key``: the key
    and the shard count decide), shard, slot, and grown_shard, the shard with one
    shard more.  A null text counts as no bytes; repeated rows each get a slot;
    other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    key = F.col("doc_id")
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(key, shards).alias("shard"),
        rendezvous_shard(key, shards + 1).alias("grown_shard"),
    )
    columns = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    return number_within(placed, "shard").select(*columns)
