"""Windows and sessions as state that late rows can still change.

Sums of tumbling windows are added up, and sessions are intervals that are merged: a
late row can extend a session or join two of them.  Nothing is dropped behind a
watermark, so every row counts however late it comes, and windows are reported when the
input ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import range_chunks
from rivulet.operators.windows import merged_sessions, tumbling_sums
from rivulet.streaming.incremental import Step, Tables


def tumbling_step(key: str, time: str, value: str, size_ms: int) -> Step:
    """Keep the table ``windows``: key, window_start_ms, n_sum, ticks.  The step has no output of its own."""

    def step(tables: Tables, batch: DataFrame) -> DataFrame:
        sums, old = tumbling_sums(batch, [key], time, value, size_ms), tables.before("windows")
        if old is not None:
            sums = sums.unionByName(old).groupBy(key, "window_start_ms").agg(F.sum("n_sum").alias("n_sum"), F.sum("ticks").alias("ticks"))
        return tables.save("windows", sums).limit(0)

    return step


def sessions_step(key: str, time: str, value: str, gap_ms: int) -> Step:
    """Keep the table ``sessions``: key, session_start_ms, last_ts_ms, n_sum, ticks.  The step has no output of its own."""

    def step(tables: Tables, batch: DataFrame) -> DataFrame:
        one = F.col(time)
        spans = batch.groupBy(key, one.alias("session_start_ms"), one.alias("last_ts_ms")).agg(
            F.sum(F.col(value).cast("bigint")).alias("n_sum"), F.count(F.lit(1)).alias("ticks"))
        old = tables.before("sessions")
        spans = spans if old is None else spans.unionByName(old)
        chunked = range_chunks(spans, [key], ["session_start_ms"])
        return tables.save("sessions", merged_sessions(chunked, [key], gap_ms, "range_chunk")).limit(0)

    return step
