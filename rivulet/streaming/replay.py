"""Replay a finite table as a stream of files, in order.

A table is cut into ``slices`` consecutive ranges of an ordering column
(bounds from approximate quantiles, so no full sort).  ``replay_slices`` writes a
slice in parallel and drains it before the next.  This is a replay harness for finite tables: a production stream
reads its topic or landing folder directly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def _cut(df: DataFrame, order_col: str, slices: int) -> list[DataFrame]:
    """Consecutive ranges of ``order_col`` that hold about equally many rows."""
    bounds = df.approxQuantile(order_col, [i / slices for i in range(1, slices)], 0.001) if slices > 1 else []
    if not bounds:  # one slice, or no rows
        return [df] + [df.limit(0)] * (slices - 1)
    at, edges = F.col(order_col), list(zip(bounds, bounds[1:]))
    return [df.where(at <= bounds[0]), *(df.where((at > a) & (at <= b)) for a, b in edges), df.where(at > bounds[-1])]


def replay_slices(df: DataFrame, folder: str, order_col: str, slices: int,
                  job: Callable[[DataFrame], DataStreamWriter]) -> None:
    """Replay ``df`` slice by slice: one micro-batch each, staged in parallel as many files.

    ``job`` turns the stream into a writer with a checkpoint.  The stream stops
    when it has drained a slice and resumes from its checkpoint for the next.
    """
    for part in _cut(df, order_col, slices):
        part.write.mode("append").parquet(folder)
        run_available(job(df.sparkSession.readStream.schema(df.schema).parquet(folder)))


def run_available(query_builder) -> None:
    """Start a stream with ``trigger(availableNow=True)`` and wait until it has drained its input."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
