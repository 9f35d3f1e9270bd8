"""Keyed tick jobs (tick_id, key, ts_ms, n): maps, event-time windows, row windows, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import relational as R
from rivulet.operators import windows as Wn
from rivulet.operators.scan import range_chunks
from rivulet.sources.files import write_text
from rivulet.sources.tables import read_table
from rivulet.streaming.incremental import IncrementalJob, feed_batches
from rivulet.streaming.merging import sessions_step, tumbling_step

ORDER = ["ts_ms", "tick_id"]
SESSION_GAP_MS = 3


def _ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "keyed_ticks")


def _chunked_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks with a data-adaptive chunk id along (key, ts_ms, tick_id)."""
    return range_chunks(_ticks(spark, root), ["key"], ORDER)


def _positions(spark: SparkSession, root: str) -> DataFrame:
    t = _chunked_ticks(spark, root)
    return Wn.row_positions(t, ["key"], ORDER, [F.col("range_chunk")], value_col="n")


def increment_map(spark: SparkSession, root: str) -> DataFrame:
    """Each tick's count plus one."""
    return _ticks(spark, root).select("tick_id", (F.col("n") + 1).alias("n_plus_one"))


INCREMENT_MAP_SQL = "SELECT tick_id, CAST(n + 1 AS INTEGER) AS n_plus_one FROM keyed_ticks"


def fan_out_five(spark: SparkSession, root: str) -> DataFrame:
    """Each tick's count x expanded to the five rows x .. x+4."""
    return R.fan_out(_ticks(spark, root).select("tick_id", "n"), "n", 5, "k", "value")


FAN_OUT_FIVE_SQL = """
SELECT tick_id, CAST(k AS INTEGER) AS k, CAST(n AS BIGINT) + k AS value
FROM keyed_ticks, range(5) AS r(k)"""


def tumbling_event_time_sums(spark: SparkSession, root: str, size_ms: int = 10_000, batches: int = 2) -> DataFrame:
    """Per key, sum of n over epoch-aligned tumbling 10 s event-time windows, kept by a stream job.

    A window closes when the input ends, as any tick may still be late.
    """
    job = IncrementalJob(spark, "tumbling", tumbling_step("key", "ts_ms", "n", size_ms))
    job.feed(feed_batches({"ticks": _ticks(spark, root)}, ["tick_id"], batches))
    job.finish(lambda tables: tables.before("windows"))
    return job.output("key string, window_start_ms bigint, n_sum bigint, ticks bigint")


TUMBLING_EVENT_TIME_SUMS_SQL = """
SELECT key, ts_ms - (ts_ms % 10000) AS window_start_ms, CAST(sum(n) AS BIGINT) AS n_sum, count(*) AS ticks
FROM keyed_ticks GROUP BY ALL"""


def sliding_event_time_sums(spark: SparkSession, root: str, size_ms: int = 2_500, slide_ms: int = 500) -> DataFrame:
    """Per key, sum of n over 2.5 s windows sliding by 0.5 s."""
    return Wn.sliding_sums(_ticks(spark, root), ["key"], "ts_ms", "n", size_ms, slide_ms)


SLIDING_EVENT_TIME_SUMS_SQL = """
SELECT key, ts_ms - (ts_ms % 500) - 500 * k AS window_start_ms, CAST(sum(n) AS BIGINT) AS n_sum
FROM keyed_ticks, range(5) AS r(k) GROUP BY ALL"""


def row_tumble_sums(spark: SparkSession, root: str, size: int = 3) -> DataFrame:
    """Per key, sums over consecutive runs of three rows in time order; a short last run is dropped."""
    return Wn.row_tumble(_positions(spark, root), ["key"], size, "n", "tick_id")


_POSITIONS_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts_ms, tick_id) AS i FROM keyed_ticks)
"""
ROW_TUMBLE_SUMS_SQL = _POSITIONS_SQL + """
SELECT key, CAST((i - 1) // 3 + 1 AS BIGINT) AS bucket_no, arg_min(tick_id, i) AS first_tick_id,
       CAST(sum(n) AS BIGINT) AS n_sum
FROM p GROUP BY key, (i - 1) // 3 HAVING count(*) = 3"""


def sliding_row_sums(spark: SparkSession, root: str, size: int = 10, slide: int = 3) -> DataFrame:
    """Per key, every third row fires and sums n over the last (up to) ten rows."""
    pos = _positions(spark, root)
    fired = Wn.trailing_sum(pos, ["key"], size, "n_sum", where=F.pmod(F.col("row_idx"), F.lit(slide)) == 0)
    return fired.select("key", (F.col("row_idx") / slide).cast("bigint").alias("window_no"),
                        F.col("tick_id").alias("last_tick_id"), "n_sum")


SLIDING_ROW_SUMS_SQL = _POSITIONS_SQL + """,
s AS (SELECT *, sum(n) OVER (PARTITION BY key ORDER BY i ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS w FROM p)
SELECT key, CAST(i // 3 AS BIGINT) AS window_no, tick_id AS last_tick_id, CAST(w AS BIGINT) AS n_sum
FROM s WHERE i % 3 = 0"""


def moving_four_row_sums(spark: SparkSession, root: str, rows: int = 4) -> DataFrame:
    """Per key, the sum of n over each row and the three rows before it in time order."""
    return Wn.trailing_sum(_positions(spark, root), ["key"], rows, "n_sum4").select("tick_id", "key", "n_sum4")


MOVING_FOUR_ROW_SUMS_SQL = """
SELECT tick_id, key,
       CAST(sum(n) OVER (PARTITION BY key ORDER BY ts_ms, tick_id ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS BIGINT)
         AS n_sum4
FROM keyed_ticks"""


def session_window_sums(spark: SparkSession, root: str, gap_ms: int = SESSION_GAP_MS, batches: int = 2) -> DataFrame:
    """Per key, event-time sessions of ticks at most 3 ms apart, kept by a stream job and written as text lines at the end."""
    fields = "key string, session_start_ms bigint, session_end_ms bigint, n_sum bigint, ticks bigint"
    columns = [field.split()[0] for field in fields.split(", ")]
    write = lambda rows, path: write_text(rows.select(F.to_json(F.struct("*")).alias("value")), path)
    job = IncrementalJob(spark, "sessions", sessions_step("key", "ts_ms", "n", gap_ms), write)
    job.feed(feed_batches({"ticks": _ticks(spark, root)}, ["tick_id"], batches))
    job.finish(lambda tables: tables.before("sessions").withColumn("session_end_ms", F.col("last_ts_ms") + gap_ms).select(columns))
    return job.lines().select(F.from_json("value", fields).alias("row")).select("row.*")


_SESSIONS_SQL = """
WITH f AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY key ORDER BY ts_ms, tick_id) <= 3 THEN 0 ELSE 1 END AS nw
           FROM keyed_ticks),
g AS (SELECT *, sum(nw) OVER (PARTITION BY key ORDER BY ts_ms, tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f),
sess AS (SELECT key, min(ts_ms) AS session_start_ms, max(ts_ms) + 3 AS session_end_ms, CAST(sum(n) AS BIGINT) AS n_sum,
                count(*) AS ticks FROM g GROUP BY key, sid)
"""
SESSION_WINDOW_SUMS_SQL = _SESSIONS_SQL + "SELECT * FROM sess"


def session_stats_by_key(spark: SparkSession, root: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per key, the number of sessions, their mean size in ticks and the longest session."""
    s = Wn.sessions(_chunked_ticks(spark, root), ["key"], "ts_ms", gap_ms, "n", chunk_col="range_chunk")
    return s.groupBy("key").agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.sum("ticks") / F.count(F.lit(1))).alias("mean_ticks"),
        F.max(F.col("last_ts_ms") + gap_ms - F.col("session_start_ms")).alias("longest_ms"))


SESSION_STATS_BY_KEY_SQL = _SESSIONS_SQL + """
SELECT key, count(*) AS sessions, sum(ticks) / count(*) AS mean_ticks,
       max(session_end_ms - session_start_ms) AS longest_ms FROM sess GROUP BY key"""
