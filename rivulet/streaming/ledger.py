"""A ledger of the message offsets a job has taken, held as ranges.

Brokers deliver some messages again, at times long after the first copy.  A job
that remembers which offsets it took can leave such copies out, without keeping
every offset: runs of consecutive offsets are one row.  Ranges end at block borders,
so a range is only ever merged with others of its block, and a batch is compared with
the ranges of its own blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 16


def _block(offset: str) -> Column:
    return F.floor(F.col(offset) / BLOCK).cast("bigint")


def untaken(messages: DataFrame, ledger: DataFrame | None, keys: Sequence[str] = (), offset: str = "msg_offset") -> DataFrame:
    """The messages whose offset the ledger doesn't hold; copies within ``messages`` stay.

    ``keys`` name the feed or partition that offsets are counted in.
    """
    if ledger is None:
        return messages
    ranges = ledger.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("block").alias("_block"), F.col("first").alias("_first"), F.col("last").alias("_last"))
    match = (_block(offset) == F.col("_block")) & F.col(offset).between(F.col("_first"), F.col("_last"))
    for key in keys:
        match &= F.col(key) == F.col(f"_{key}")
    return messages.join(ranges, match, "left_anti")


def extended(ledger: DataFrame | None, messages: DataFrame, keys: Sequence[str] = (), offset: str = "msg_offset") -> DataFrame:
    """The ledger (keys, block, first, last) with the offsets of ``messages`` added."""
    ranges = messages.select(*keys, _block(offset).alias("block"), F.col(offset).alias("first"), F.col(offset).alias("last")).distinct()
    if ledger is not None:
        ranges = ranges.unionByName(ledger)
    order = Window.partitionBy(*keys, "block").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = ranges.withColumn("_apart", F.coalesce((F.col("first") > before + 1).cast("int"), F.lit(0)))
    numbered = apart.withColumn("_run", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "block", "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")
