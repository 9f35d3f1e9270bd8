"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node that has an edge with the smallest node id it can reach.

    Returns node, component.  Direction, repeats, self links and nulls don't matter.
    Each round links every node's neighbours to the smallest of them, first over the
    larger ones, then over the smaller ones, until only stars around the smallest
    ids are left.  The number of edges never grows, and a node with very many edges
    is only aggregated (combined before the shuffle) and joined (split when skewed).
    """
    checkpoint_root(edges.sparkSession)
    a, b = F.greatest(src, dst), F.least(src, dst)
    edges = edges.select(src, dst).checkpoint()
    nodes = edges.select(F.explode(F.array(src, dst)).alias("node")).filter("node is not null").distinct()
    links = edges.filter(F.col(src) != F.col(dst)).select(a.alias("hi"), b.alias("lo")).distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("top"))
        # large star: neighbours above a node link to the smallest around it
        large = both.filter("other > node").join(least, "node").select(F.col("other").alias("hi"), F.col("top").alias("lo")).distinct()
        # small star: a node and its neighbours below link to the smallest of them
        floor = large.groupBy("hi").agg(F.min("lo").alias("top"))
        small = large.join(floor, "hi")
        links = (
            small.select(F.col("lo").alias("hi"), F.col("top").alias("lo"))
            .filter("hi <> lo")
            .union(floor.select("hi", F.col("top").alias("lo")))
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return nodes.join(links.select(F.col("hi").alias("node"), F.col("lo").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
