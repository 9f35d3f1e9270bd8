"""Time and row windows over keyed rows.

Event-time windows are integer arithmetic on epoch milliseconds, which is
exact and independent of the session time zone.  Row windows (every N rows,
the last N rows) need each row's position within its key; that comes from the
chunked scan in :mod:`rivulet.operators.scan`, so a key that holds a large
share of the rows is still processed by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.scan import keyed_prefix, range_chunks


def window_start(ts_ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``ts_ms``."""
    return ts_ms - F.pmod(ts_ms, F.lit(size_ms))


def tumbling_sums(df: DataFrame, keys: Sequence[str], ts_col: str, value_col: str, size_ms: int) -> DataFrame:
    """Per key and half-open tumbling window: start, sum of the value and row count."""
    return df.groupBy(*keys, window_start(F.col(ts_col), size_ms).alias("window_start_ms")).agg(
        F.sum(F.col(value_col).cast("bigint")).alias("n_sum"), F.count(F.lit(1)).alias("ticks"))


def sliding_sums(df: DataFrame, keys: Sequence[str], ts_col: str, value_col: str, size_ms: int,
                 slide_ms: int) -> DataFrame:
    """Per key and sliding window [s, s + size) for every s that is a multiple of ``slide_ms``."""
    if size_ms % slide_ms:
        raise ValueError("size must be a multiple of slide")
    per_row = size_ms // slide_ms
    last_start = window_start(F.col(ts_col), slide_ms)
    starts = F.transform(F.sequence(F.lit(0), F.lit(per_row - 1)), lambda k: last_start - k * slide_ms)
    exploded = df.select(*keys, F.col(value_col).cast("bigint").alias("_v"), F.explode(starts).alias("window_start_ms"))
    return exploded.groupBy(*keys, "window_start_ms").agg(F.sum("_v").alias("n_sum"))


def row_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Sequence[Column],
                  value_col: str | None = None) -> DataFrame:
    """Add ``row_idx`` (1-based position in ``order`` per key) and, with ``value_col``,
    ``running`` (the running sum of the value through this row)."""
    values = {"row_idx": F.lit(1).cast("bigint")}
    if value_col is not None:
        values["running"] = F.col(value_col).cast("bigint")
    return keyed_prefix(df, keys, order, chunk, values, how="sum")


def row_tumble(positions: DataFrame, keys: Sequence[str], size: int, value_col: str, id_col: str) -> DataFrame:
    """Consecutive runs of ``size`` rows per key; an incomplete last run is dropped.

    The grouping key includes the run number, so a hot key spreads over many groups.
    """
    bucket = ((F.col("row_idx") - 1) / size).cast("bigint") + 1
    agg = positions.groupBy(*keys, bucket.alias("bucket_no")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min_by(id_col, "row_idx").alias(f"first_{id_col}"),
        F.sum(F.col(value_col).cast("bigint")).alias("n_sum"))
    return agg.where(F.col("_rows") == size).drop("_rows")


def trailing_sum(positions: DataFrame, keys: Sequence[str], rows: int, out_col: str,
                 where: Column | None = None) -> DataFrame:
    """Sum over each row and up to ``rows - 1`` rows before it: running(i) - running(i - rows).

    Needs ``row_idx`` and ``running`` from :func:`row_positions`.  The earlier
    running sum is looked up by an equi-join on (key, position), which hashes on
    the position too and so stays balanced for a hot key.
    """
    left = positions if where is None else positions.where(where)
    lookup = positions.select(*[F.col(k).alias(f"_lk_{k}") for k in keys],
                              (F.col("row_idx") + rows).alias("_at"), F.col("running").alias("_before"))
    cond = [F.col(k) == F.col(f"_lk_{k}") for k in keys] + [F.col("row_idx") == F.col("_at")]
    joined = left.join(lookup, cond, "left")
    return joined.select(*left.columns, (F.col("running") - F.coalesce(F.col("_before"), F.lit(0))).alias(out_col))


def sessions(df: DataFrame, keys: Sequence[str], ts_col: str, gap_ms: int, value_col: str,
             chunk_ms: int = 60_000, chunk_col: str | None = None) -> DataFrame:
    """Sessions per key: rows at most ``gap_ms`` apart (in time order) share a session.

    Returns keys, ``session_start_ms``, ``last_ts_ms``, ``n_sum`` and ``ticks``.

    Plan: sessions are first found inside (key, chunk) partitions, giving
    fragments; the chunk is ``chunk_col`` when given (any id that never
    decreases with time within a key, such as a range-partition id) or a
    ``chunk_ms`` slice of time.  Only the first and last fragment of a chunk can continue into a
    neighbouring chunk, so just those (two per chunk) are stitched per key in
    time order; all other fragments are complete sessions already.
    """
    keys = list(keys)
    ts = F.col(ts_col)
    chunk = F.col(chunk_col) if chunk_col else (ts / chunk_ms).cast("bigint")
    staged = df.select(*keys, ts.alias("_ts"), F.col(value_col).cast("bigint").alias("_v"), chunk.alias("_c"))
    w = Window.partitionBy(*keys, "_c").orderBy("_ts")
    flagged = staged.withColumn("_new", F.when(F.col("_ts") - F.lag("_ts").over(w) <= gap_ms, 0).otherwise(1))
    flagged = flagged.withColumn("_fid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    frags = flagged.groupBy(*keys, "_c", "_fid").agg(
        F.min("_ts").alias("s"), F.max("_ts").alias("e"), F.sum("_v").alias("v"), F.count(F.lit(1)).alias("t"))
    frags = frags.withColumn("_nf", F.max("_fid").over(Window.partitionBy(*keys, "_c")))
    edge = (F.col("_fid") == 1) | (F.col("_fid") == F.col("_nf"))
    inner = frags.where(~edge).select(*keys, "s", "e", "v", "t")
    wk = Window.partitionBy(*keys).orderBy("s")
    b = frags.where(edge).withColumn("_new", F.when(F.col("s") - F.lag("e").over(wk) <= gap_ms, 0).otherwise(1))
    b = b.withColumn("_sid", F.sum("_new").over(wk.rowsBetween(Window.unboundedPreceding, 0)))
    stitched = b.groupBy(*keys, "_sid").agg(F.min("s").alias("s"), F.max("e").alias("e"), F.sum("v").alias("v"),
                                            F.sum("t").alias("t")).drop("_sid")
    allsess = inner.unionByName(stitched)
    return allsess.select(*keys, F.col("s").alias("session_start_ms"), F.col("e").alias("last_ts_ms"),
                          F.col("v").alias("n_sum"), F.col("t").cast("bigint").alias("ticks"))


def merged_sessions(spans: DataFrame, keys: Sequence[str], gap_ms: int, chunk_col: str) -> DataFrame:
    """Merge sessions (keys, session_start_ms, last_ts_ms, n_sum, ticks) that are at most ``gap_ms`` apart.

    Sessions may overlap or hold one another.  ``chunk_col`` never decreases with the
    start within a key.  As in :func:`sessions`, merging takes place per chunk, and what
    earlier chunks reach to is carried on by a table of one row per key and chunk.
    """
    keys = list(keys)
    reach = keyed_prefix(spans, keys, ["session_start_ms", "last_ts_ms"], [F.col(chunk_col)], {"_reach": F.col("last_ts_ms")}, how="max", inclusive=False)
    begins = F.when(F.col("_reach").isNull() | (F.col("session_start_ms") > F.col("_reach") + gap_ms), F.col("session_start_ms"))
    named = keyed_prefix(reach, keys, ["session_start_ms", "last_ts_ms"], [F.col(chunk_col)], {"_session": begins}, how="max")
    return named.groupBy(*keys, F.col("_session").alias("session_start_ms")).agg(
        F.max("last_ts_ms").alias("last_ts_ms"), F.sum("n_sum").alias("n_sum"), F.sum("ticks").alias("ticks"))


def trailing_totals(df: DataFrame, keys: Sequence[str], time: str, span: int, totals: dict[str, Column]) -> DataFrame:
    """Per key and distinct ``time``, sums over the key's rows of the ``span`` before it.

    A row exactly ``span`` earlier counts, rows of the same time don't.  A sum over a
    stretch of time is the running sum at its end less that at its beginning, so both
    are marks in one chunked scan, and a key with very many rows is spread over tasks.
    """
    moments = df.groupBy(*keys, time).agg(*[F.sum(value).alias(name) for name, value in totals.items()])
    begins = F.coalesce(F.try_subtract(F.col(time), F.lit(span)), F.lit(-(1 << 63)))
    mark = F.explode(F.array(F.struct(begins.alias("at"), F.lit(-1).alias("sign")), F.struct(F.col(time).alias("at"), F.lit(1).alias("sign"))))
    marks = moments.withColumn("_mark", mark).select("*", "_mark.*").drop("_mark")
    ranged = range_chunks(marks, keys, ["at", "sign"])
    added = {f"_until_{name}": F.when(F.col("sign") == 1, F.col(name)) for name in totals}
    running = keyed_prefix(ranged, keys, ["at", "sign"], [F.col("range_chunk")], added, inclusive=False)
    return running.groupBy(*keys, time).agg(*[F.sum(F.col("sign") * F.col(f"_until_{name}")).alias(name) for name in totals])


def falls(df: DataFrame, key: str, order: Sequence[str], time: str, value: str, gap: int) -> DataFrame:
    """Longest runs of a key's consecutive rows in which ``value`` falls at every step.

    Steps are at most ``gap`` of ``time`` apart, and ``order`` begins with ``time``.
    Columns: key, ``first_time``, ``last_time``, ``first_value``, ``last_value``, ``rows``;
    a row that belongs to no fall is a run of its own.  Runs may cross the
    ranges into which a key with many rows is cut.
    """
    ranged = range_chunks(df.select(key, *order, value), [key], order)
    chunk, row = [F.col("range_chunk")], F.struct(*order, value)
    stepped = keyed_prefix(ranged, [key], order, chunk, {"_before": row}, how="max", inclusive=False)
    goes_on = (F.col(value) < F.col(f"_before.{value}")) & (F.try_subtract(F.col(time), F.col(f"_before.{time}")) <= gap)
    begins = F.when(~F.coalesce(goes_on, F.lit(False)), F.struct(*order))
    named = keyed_prefix(stepped.withColumn("_begins", begins).drop("_before"), [key], order, chunk, {"_run": F.col("_begins")}, how="max")
    return named.groupBy(key, "_run").agg(
        F.min(time).alias("first_time"), F.max(time).alias("last_time"), F.max(value).alias("first_value"),
        F.min(value).alias("last_value"), F.count(F.lit(1)).alias("rows")).drop("_run")
