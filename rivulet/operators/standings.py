"""Standings over time: who led at the end of every period, and where they stood before.

A table of every member in every period grows with the product of the two.  Here a
member's total is one *span* of periods in which it didn't change.  Each span is made
up of a few aligned blocks of 1, 2, 4, ... periods, and each period lies in one block
of each size.  The leaders of a period are therefore among the leaders of its blocks,
and a rank is the sum of the ranks within them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.relational import top_n
from rivulet.operators.scan import keyed_prefix, range_chunks
from rivulet.session import checkpoint_root


def standings(changes: DataFrame, member: str, period: str, points: str, places: int = 10) -> DataFrame:
    """The first ``places`` members at the end of each period that has changes.

    ``period`` is a whole number; members keep their total through periods without
    changes and count from their first change on.  Larger totals come first, then
    smaller members.  Columns: period, ``rank``, member, ``total``, and ``rank_before``,
    the rank among all members at the period's start (null if there was none).
    """
    checkpoint_root(changes.sparkSession)
    sums = changes.groupBy(member, period).agg(F.sum(points).alias("change")).checkpoint()
    first, last = sums.agg(F.min(period), F.max(period)).first()
    first, last = first or 0, last or 0
    levels = F.explode(F.sequence(F.lit(0), F.lit((last + 1 - first).bit_length())))
    history = Window.partitionBy(member).orderBy(period)  # one row per period
    spans = sums.select(
        F.col(member).alias("member"), (F.col(period) - first).alias("begins"), F.sum("change").over(history).alias("total"),
        F.coalesce(F.lead(period).over(history) - first, F.lit(last + 1 - first)).alias("ends"),
        F.when(F.lag(period).over(history).isNotNull(), F.sum("change").over(history) - F.col("change")).alias("earlier"))
    # the blocks of a level lie between the span's first and last border of that level; an odd one at either end has no larger block
    edges = spans.withColumn("level", levels).selectExpr("*", "-shiftright(-begins, level) AS low", "shiftright(ends, level) AS high")
    odd = F.expr("filter(array(if(low % 2 = 1, low, null), if(high % 2 = 1, high - 1, null)), block -> block IS NOT NULL)")
    blocks = edges.where("low < high").withColumn("block", F.explode(odd)).drop("low", "high", "ends").checkpoint()

    order = [F.desc("total"), F.asc("member")]
    best = top_n(blocks, ["level", "block"], order, places).drop("rank")
    periods = sums.select((F.col(period) - first).alias("period")).distinct()
    inside = periods.withColumn("level", levels).withColumn("block", F.expr("shiftright(period, level)"))
    leaders = top_n(inside.join(best, ["level", "block"]).drop("level", "block"), ["period"], order, places).checkpoint()

    was = F.when(F.col("begins") == F.col("period"), F.col("earlier")).otherwise(F.col("total"))
    asked = leaders.select("period", "member", was.alias("total"), F.lit(0).alias("counts")).where("total IS NOT NULL")
    asked = asked.withColumn("level", levels).withColumn("block", F.expr("shiftright(period - 1, level)"))
    entries = blocks.select("level", "block", "member", "total", F.lit(1).alias("counts"))
    listed = asked.unionByName(entries, allowMissingColumns=True).withColumn("down", F.bitwise_not("total"))
    place = ["down", "member", "counts"]
    ranged = range_chunks(listed, ["level", "block"], place)
    ahead = keyed_prefix(ranged, ["level", "block"], place, [F.col("range_chunk")], {"ahead": F.col("counts")})
    before = ahead.where("counts = 0").groupBy("period", "member").agg((F.sum("ahead") + 1).cast("int").alias("rank_before"))
    return leaders.join(before, ["period", "member"], "left").select(
        (F.col("period") + first).alias(period), "rank", F.col("member").alias(member), "total", "rank_before")
