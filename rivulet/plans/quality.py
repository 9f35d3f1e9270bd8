"""Ingestion quality: what the feed decoders set aside, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.feeds import decode_device_events, decode_orders, decode_posts, decode_rates, decode_telemetry
from rivulet.sources.tables import read_table


def feed_quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and reason, the number of distinct messages (or log lines) that did not decode.

    Feeds: order, rate, device (binary events), telemetry (car log lines) and
    post (JSON).  Redelivered copies count once.
    """
    parts = [
        ("order", decode_orders(read_table(spark, root, "order_msgs")).rejects),
        ("rate", decode_rates(read_table(spark, root, "rate_msgs")).rejects),
        ("device", decode_device_events(read_table(spark, root, "device_events")).rejects),
        ("telemetry", decode_telemetry(read_table(spark, root, "car_lines")).rejects),
        ("post", decode_posts(read_table(spark, root, "posts")).rejects),
    ]
    tagged = [df.select(F.lit(feed).alias("feed"), "reason") for feed, df in parts]
    allr = tagged[0]
    for t in tagged[1:]:
        allr = allr.unionByName(t)
    return allr.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("messages"))
