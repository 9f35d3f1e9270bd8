"""Ordered scans that stay parallel when one key holds a large share of the rows.

A running count, running sum or running maximum per key is naturally written
as a window ``partitionBy(key).orderBy(...)``.  That puts every row of a key in
one task, so one hot key becomes one straggler task holding a large share of
the data.  These scans split each key into bounded *chunks* (a caller-supplied
expression that never decreases along the order, such as ``ts_ms div 1000`` or
``line_no div 256``) and compute the scan in two levels:

1. a per-(key, chunk) aggregate, which Spark combines map-side, and a running
   aggregate over those chunk totals, which is a table far smaller than the
   input (one row per chunk);
2. a per-(key, chunk) window over the rows themselves, whose partitions are
   bounded by the chunk size, joined to the chunk offsets on (key, chunk).

The big side is shuffled once, on (key, chunk); the chunk-offset table is small
and Spark broadcasts it when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _merged(how: str, a: str, b: str) -> Column:
    return F.greatest(a, b) if how == "max" else F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def keyed_prefix(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    chunk: Sequence[Column],
    values: dict[str, Column],
    how: str = "sum",
    inclusive: bool = True,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Add a running aggregate of each ``values`` column per key, in ``order``.

    ``how`` is ``"sum"`` or ``"max"``.  With ``inclusive`` the current row is
    part of its own prefix; otherwise only earlier rows are (null, or 0 for a
    sum, when there are none).  ``keys`` may be empty for one global scan.
    ``chunk`` must not decrease along ``order`` within a key.  ``carried`` (for keyed scans; one
    row per key: the keys and the ``values`` columns) holds what earlier rows, kept
    elsewhere, add up to; it is joined to the chunk totals, not to the rows.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    keys = list(keys)
    ck = [f"_chunk{i}" for i in range(len(chunk))]
    vk = {name: f"_val_{name}" for name in values}
    staged = df.select("*", *[c.alias(n) for c, n in zip(chunk, ck)],
                       *[v.alias(vk[name]) for name, v in values.items()])

    agg = F.sum if how == "sum" else F.max
    totals = staged.groupBy(*keys, *ck).agg(*[agg(vk[name]).alias(vk[name]) for name in values])
    earlier_chunks = Window.orderBy(*ck).rowsBetween(Window.unboundedPreceding, -1)
    if keys:
        earlier_chunks = Window.partitionBy(*keys).orderBy(*ck).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, *ck, *[agg(vk[name]).over(earlier_chunks).alias(f"_base_{name}") for name in values]
    )

    if carried is not None:
        earlier = carried.select(*keys, *[F.col(name).alias(f"_carried_{name}") for name in values])
        offsets = offsets.join(earlier, keys, "left").select(*keys, *ck, *[_merged(how, f"_base_{name}", f"_carried_{name}").alias(f"_base_{name}") for name in values])

    frame_end = Window.currentRow if inclusive else -1
    in_chunk = (
        Window.partitionBy(*keys, *ck).orderBy(*_as_cols(order)).rowsBetween(Window.unboundedPreceding, frame_end)
    )
    local = staged.select("*", *[agg(vk[name]).over(in_chunk).alias(f"_local_{name}") for name in values])
    joined = local.join(offsets, on=[*keys, *ck], how="inner")
    out = []
    for name in values:
        out.append(_merged(how, f"_base_{name}", f"_local_{name}").alias(name))
    drop = ck + list(vk.values()) + [f"_base_{n}" for n in values] + [f"_local_{n}" for n in values]
    return joined.select("*", *out).drop(*drop)


def keyed_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    chunk: Sequence[Column],
    name: str = "row_idx",
) -> DataFrame:
    """Add the 1-based position of each row within its key, in ``order``."""
    return keyed_prefix(df, keys, order, chunk, {name: F.lit(1).cast("bigint")}, how="sum")


def range_chunks(df: DataFrame, keys: Sequence[str], order: Sequence[str], partitions: int | None = None,
                 name: str = "range_chunk") -> DataFrame:
    """Add a chunk id that follows the data's own distribution.

    Rows are range-partitioned on (keys, order) - Spark samples the sort keys,
    so a key holding a third of all rows is spread over many partitions - and
    the partition id becomes the chunk.  Within a key the id never decreases
    along ``order``, as the scans above require.  The result is written once
    below the session's checkpoint folder, so the ids stay fixed however often
    the scan reads them and a lost executor does not re-draw the ranges.
    """
    from rivulet.session import work_dir

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunked = df.repartitionByRange(n, *keys, *order).withColumn(name, F.spark_partition_id().cast("long"))
    path = work_dir(spark, "range-chunks")
    chunked.write.mode("overwrite").parquet(path)
    return spark.read.schema(chunked.schema).parquet(path)
