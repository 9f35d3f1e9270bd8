"""Running counts, totals and count windows per key as micro-batch jobs.

Each batch is numbered in parallel, starting from the totals that earlier batches left.
These are joined to the few chunk totals of the scan rather than to the rows, so a key
that holds a large share of the rows is still counted by many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import keyed_prefix, range_chunks
from rivulet.streaming import ledger
from rivulet.streaming.incremental import Step, Tables

Prepare = Callable[[DataFrame], DataFrame]


def _new_rows(tables: Tables, batch: DataFrame, prepare: Prepare, offset: str | None) -> DataFrame:
    """The prepared rows of messages not taken before; without ``offset`` every row is new."""
    if offset is None:
        return prepare(batch)
    taken = tables.before("taken")
    tables.save("taken", ledger.extended(taken, batch, offset=offset))
    return prepare(ledger.untaken(batch, taken, offset=offset))


def totals_step(prepare: Prepare, offset: str | None = None) -> Step:
    """Keep the number of rows per ``word`` in the state table ``totals``; returns the words whose total changed.

    ``prepare`` turns messages into rows with a column ``word``.
    """

    def step(tables: Tables, batch: DataFrame) -> DataFrame:
        counts = _new_rows(tables, batch, prepare, offset).groupBy("word").agg(F.count(F.lit(1)).alias("total"))
        old = tables.before("totals")
        changed = counts.withColumn("changed", F.lit(True))
        if old is not None:
            both = changed.unionByName(old.withColumn("changed", F.lit(False)))
            changed = both.groupBy("word").agg(F.sum("total").alias("total"), F.max("changed").alias("changed"))
        saved = tables.save("kept", changed)
        return tables.save("totals", saved.drop("changed")).join(saved.where("changed").select("word"), "word", "left_semi")

    return step


def running_counts_step(prepare: Prepare, order: Sequence[str], chunk: Sequence[Column], offset: str | None = None) -> Step:
    """Number each row among all rows of its ``word`` so far, as ``running_count``.

    ``chunk`` must not decrease along ``order``, and batches must follow one another in it.
    """

    def step(tables: Tables, batch: DataFrame) -> DataFrame:
        rows, old = _new_rows(tables, batch, prepare, offset), tables.before("totals")
        carried = None if old is None else old.withColumnRenamed("total", "running_count")
        counts = rows.groupBy("word").agg(F.count(F.lit(1)).alias("total"))
        if old is not None:
            counts = counts.unionByName(old).groupBy("word").agg(F.sum("total").alias("total"))
        tables.save("totals", counts)
        return keyed_prefix(rows, ["word"], order, chunk, {"running_count": F.lit(1).cast("bigint")}, carried=carried)

    return step


def count_windows_step(prepare: Prepare, key: str, order: Sequence[str], value: str, size: int, slide: int, offset: str | None = None) -> Step:
    """Per key, after every ``slide`` rows, the sum of ``value`` over the last ``size`` rows at most.

    Returns the firing rows with ``window_no`` (from 1) and ``window_sum``.  The state
    holds the position and running sum of each key's last ``size`` rows, and a window's
    sum is the difference of two running sums.
    """

    def step(tables: Tables, batch: DataFrame) -> DataFrame:
        rows, old = _new_rows(tables, batch, prepare, offset), tables.before("last")
        ends = None if old is None else old.groupBy(key).agg(F.max("row_idx").alias("row_idx"), F.max_by("running", "row_idx").alias("running"))
        chunked = range_chunks(rows, [key], order)
        values = {"row_idx": F.lit(1).cast("bigint"), "running": F.col(value).cast("bigint")}
        placed = tables.save("placed", keyed_prefix(chunked, [key], order, [F.col("range_chunk")], values, carried=ends).drop("range_chunk"))
        sums = placed.select(key, "row_idx", "running")
        sums = sums if old is None else sums.unionByName(old)
        newest = sums.groupBy(key).agg(F.max("row_idx").alias("_newest"))
        tables.save("last", sums.join(newest, key).where(F.col("row_idx") > F.col("_newest") - size).drop("_newest"))
        before = sums.select(F.col(key).alias("_key"), (F.col("row_idx") + size).alias("_at"), F.col("running").alias("_before"))
        fired = placed.where(F.col("row_idx") % slide == 0)
        found = fired.join(before, (F.col(key) == F.col("_key")) & (F.col("row_idx") == F.col("_at")), "left")
        return found.select(*rows.columns, F.expr(f"row_idx div {slide}").alias("window_no"),
                            (F.col("running") - F.coalesce("_before", F.lit(0))).alias("window_sum"))

    return step
