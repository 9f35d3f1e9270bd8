"""Stream jobs over the tick and text-line tables: a per-batch sink and processing-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import words as W
from rivulet.session import work_dir
from rivulet.sources.tables import read_table
from rivulet.streaming.replay import replay_slices, run_available
from rivulet.streaming.sinks import batch_folder_sink

TICK_COLS = ["tick_id", "key", "ts_ms", "n"]


def per_batch_sink(spark: SparkSession, root: str, batches: int = 6) -> DataFrame:
    """Ticks streamed in tick_id order through a user sink writing each micro-batch once.

    The stream stops after each batch and resumes from its checkpoint; the
    folder's contents are returned.
    """
    ticks = read_table(spark, root, "keyed_ticks")
    stage, out, ckpt = work_dir(spark, "ticks-in"), work_dir(spark, "ticks-out"), work_dir(spark, "ticks-ckpt")
    sink = batch_folder_sink(spark, out)
    replay_slices(ticks, stage, "tick_id", batches,
                  lambda stream: stream.writeStream.foreachBatch(sink).option("checkpointLocation", ckpt))
    return spark.read.schema(ticks.schema).parquet(out).select(*TICK_COLS)


PER_BATCH_SINK_SQL = "SELECT tick_id, key, ts_ms, n FROM keyed_ticks"


def processing_time_sums(df: DataFrame, keys: list[str], value: str, size: str, slide: str) -> DataFrame:
    """Keyed sums over sliding windows of processing time (the time each micro-batch runs).

    Time only moves on, so a stream drops a window's state once it has passed.
    """
    stamped = df.withColumn("_proc", F.current_timestamp()).withWatermark("_proc", "0 seconds")
    return stamped.groupBy(*keys, F.window("_proc", size, slide).alias("window")).agg(
        F.sum(F.col(value).cast("bigint")).alias("n_sum"))


def processing_time_window_sums(spark: SparkSession, root: str) -> DataFrame:
    """Keyed tick sums over 2.5 s windows sliding by 0.5 s of processing time.

    The streaming form runs into a discarding sink; the returned rows are the
    same aggregation over the table, stamped with the time the query runs.
    """
    ticks = read_table(spark, root, "keyed_ticks")
    stage, ckpt = work_dir(spark, "proc-ticks-in"), work_dir(spark, "proc-ticks-ckpt")
    sums = lambda rows: processing_time_sums(rows, ["key"], "n", "2500 milliseconds", "500 milliseconds")
    replay_slices(ticks, stage, "tick_id", 2, lambda stream: sums(stream).writeStream.outputMode("update").format("noop")
                  .option("checkpointLocation", ckpt))
    out = sums(ticks)
    return out.select("key", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "n_sum")


def socket_word_sliding_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over 5 s windows sliding by 1 s of processing time, from a line stream.

    Lines are split on single whitespace characters.  A socket source is a
    single-connection test tool, so the same job reads a folder of text files as
    its line stream here; :func:`rivulet.streaming.sinks.socket_lines` provides
    the socket form.
    """
    lines = read_table(spark, root, "text_lines")
    folder, ckpt = work_dir(spark, "lines-in"), work_dir(spark, "lines-ckpt")
    lines.select("value").write.mode("overwrite").text(folder)
    stream = spark.readStream.option("maxFilesPerTrigger", 4).text(folder)
    words = W.tokenize(stream, [], "value", "whitespace", token_col="word").select("word", F.lit(1).alias("one"))
    run_available(processing_time_sums(words, ["word"], "one", "5 seconds", "1 second")
                  .writeStream.outputMode("update").format("noop").option("checkpointLocation", ckpt))
    batch_words = W.tokenize(lines, [], "value", "whitespace", token_col="word").select("word", F.lit(1).alias("one"))
    out = processing_time_sums(batch_words, ["word"], "one", "5 seconds", "1 second")
    return out.select("word", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      F.col("n_sum").alias("count"))
