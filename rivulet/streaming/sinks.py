"""Streaming sources and sinks.

* :func:`batch_folder_sink` - a ``foreachBatch`` writer that stores each micro-batch in
  a folder named after its batch id and skips ids it already stored, so a batch
  that Spark replays after a failure is written exactly once.
* :func:`socket_lines`, :func:`kafka_stream`, :func:`kafka_sink` - thin connector calls.
  Decoding is kept apart from transport, so the decoders in
  :mod:`rivulet.sources.feeds` apply to any stream with a ``value`` column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def batch_folder_sink(spark: SparkSession, folder: str,
                      write: Callable[[DataFrame, str], None] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing batch ``i`` to ``folder/batch=i`` once."""

    def default_write(df: DataFrame, path: str) -> None:
        df.write.mode("overwrite").parquet(path)

    writer = write or default_write

    def sink(batch: DataFrame, batch_id: int) -> None:
        target = f"{folder}/batch={batch_id:010d}"
        if _exists(spark, f"{target}/_SUCCESS"):
            return
        writer(batch, target)

    return sink


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a socket as a stream with a ``value`` column."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """A topic as a stream of (key, value, topic, partition, offset, timestamp) rows."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting).load())


def kafka_sink(df: DataFrame, servers: str, topic: str, checkpoint: str):
    """Start writing a stream's ``value`` (and optional ``key``) column to a topic."""
    return (df.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).start())
