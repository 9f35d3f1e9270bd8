"""Row-level and grouped relational operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def between_symmetric(value: Column, a: Column | int, b: Column | int) -> Column:
    """``value`` lies between the two bounds, given in either order, both included.

    Written as two ranges rather than with least/greatest so that a null bound
    keeps nothing, as SQL's BETWEEN SYMMETRIC does.
    """
    a = F.lit(a) if not isinstance(a, Column) else a
    b = F.lit(b) if not isinstance(b, Column) else b
    return F.coalesce(value.between(a, b) | value.between(b, a), F.lit(False))


def fan_out(df: DataFrame, value: str, steps: int, step_col: str = "k", out_col: str = "value") -> DataFrame:
    """Each row becomes ``steps`` rows carrying ``value + k`` for k in 0..steps-1."""
    return df.select("*", F.posexplode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("_p", step_col)) \
        .select(*[c for c in df.columns if c != value], F.col(step_col).cast("int").alias(step_col),
                (F.col(value).cast("bigint") + F.col(step_col)).alias(out_col))


def min_row(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], columns: Sequence[str]) -> DataFrame:
    """Per key, the whole row with the smallest ``order`` tuple (a partial aggregate)."""
    return df.groupBy(*keys).agg(F.min_by(F.struct(*columns), F.struct(*order)).alias("_r")).select("_r.*")


def max_row(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], columns: Sequence[str]) -> DataFrame:
    """Per key, the whole row with the largest ``order`` tuple (a partial aggregate)."""
    return df.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_r")).select("_r.*")


def top_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank",
          salt: Column | None = None, salt_buckets: int = 64) -> DataFrame:
    """The first ``n`` rows of each key in ``order``, numbered 1..n.

    Two rounds keep a hot key from landing in one task: rows are first ranked
    inside (key, salt) sub-groups, where only the top ``n`` of each survive, and
    the survivors (at most ``n * salt_buckets`` per key) are ranked per key.
    """
    keys = list(keys)
    if salt is None:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    sub = Window.partitionBy(*keys, "_salt").orderBy(*order)
    candidates = df.withColumn("_salt", salt).withColumn("_r", F.row_number().over(sub)).where(F.col("_r") <= n)
    final = Window.partitionBy(*keys).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final).cast("int")) \
        .where(F.col(rank_col) <= n).drop("_salt", "_r")


def weighted_avg_partial(df: DataFrame, keys: Sequence[str], value: Column, weight: Column,
                         sign: Column | None = None) -> DataFrame:
    """Mergeable partial state of an integer weighted average: (keys, weight_sum, value_sum).

    ``sign`` (+1 or -1) turns a row into an accumulation or a retraction.
    """
    s = F.lit(1) if sign is None else sign
    return df.groupBy(*keys).agg(
        F.sum(s * weight.cast("bigint")).alias("weight_sum"),
        F.sum(s * value.cast("bigint") * weight.cast("bigint")).alias("value_sum"),
    )


def merge_weighted_avg(partials: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge partial states by adding them up."""
    first, *rest = partials
    allp = first
    for p in rest:
        allp = allp.unionByName(p)
    return allp.groupBy(*keys).agg(F.sum("weight_sum").alias("weight_sum"), F.sum("value_sum").alias("value_sum"))


def empty_weighted_avg_state(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The reset state: no rows."""
    return weighted_avg_partial(df.limit(0), keys, F.lit(0), F.lit(0))


def truncating_div(num: str, den: str) -> Column:
    """Integer division of two named columns, truncated toward zero; null when the divisor is 0."""
    return F.expr(f"CASE WHEN {den} <> 0 THEN {num} DIV {den} END")
