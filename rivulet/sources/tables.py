"""Declared schemas of the input tables and a loader that uses them.

Nothing is inferred from the data: every table is read with its declared
schema, so a scan reads only the columns a plan asks for and a type drift in
the files fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MSG = [
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("broker_ts", T.TimestampType()),
]

SCHEMAS: dict[str, T.StructType] = {
    "order_msgs": T.StructType(_MSG + [T.StructField("value", T.StringType())]),
    "rate_msgs": T.StructType(_MSG + [T.StructField("value", T.StringType())]),
    "device_events": T.StructType(_MSG + [T.StructField("value", T.BinaryType())]),
    "posts": T.StructType(
        [
            T.StructField("msg_offset", T.LongType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("value", T.StringType()),
        ]
    ),
    "text_lines": T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("value", T.StringType()),
        ]
    ),
    "car_lines": T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "geo_points": T.StructType(
        [
            T.StructField("point_id", T.LongType()),
            T.StructField("x", T.DoubleType()),
            T.StructField("y", T.DoubleType()),
        ]
    ),
    "seed_centroids": T.StructType(
        [
            T.StructField("centroid_id", T.IntegerType()),
            T.StructField("x", T.DoubleType()),
            T.StructField("y", T.DoubleType()),
        ]
    ),
    "page_links": T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType())]),
    "link_pages": T.StructType([T.StructField("page_id", T.LongType())]),
    "score_changes": T.StructType(
        [
            T.StructField("change_id", T.LongType()),
            T.StructField("acc", T.StringType()),
            T.StructField("points", T.LongType()),
            T.StructField("level", T.IntegerType()),
            T.StructField("op", T.StringType()),
            T.StructField("changed_at", T.TimestampType()),
        ]
    ),
    "keyed_ticks": T.StructType(
        [
            T.StructField("tick_id", T.LongType()),
            T.StructField("key", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
            T.StructField("n", T.IntegerType()),
        ]
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whatever store it names; a table nobody has written yet doesn't."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def table_stamp(spark: SparkSession, root: str, name: str) -> tuple[int, int, int]:
    """Number of files, bytes and time of change of a table; it differs once rows have been added."""
    target = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    held = store.getContentSummary(target)
    return held.getFileCount(), held.getLength(), store.getFileStatus(target).getModificationTime()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
