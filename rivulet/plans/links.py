"""Link-graph jobs over directed page links (src, dst)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import iterative as I
from rivulet.operators.components import connected_components
from rivulet.sources.tables import read_table


def link_degree_stats(spark: SparkSession, root: str) -> DataFrame:
    """Out-degree and in-degree of every page over distinct links."""
    return I.degrees(read_table(spark, root, "page_links"))


LINK_DEGREE_STATS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM page_links),
p AS (SELECT src AS page_id FROM e UNION SELECT dst FROM e),
o AS (SELECT src AS page_id, count(*) AS c FROM e GROUP BY src),
i AS (SELECT dst AS page_id, count(*) AS c FROM e GROUP BY dst)
SELECT p.page_id, coalesce(o.c, 0) AS out_degree, coalesce(i.c, 0) AS in_degree, o.c IS NULL AS dangling
FROM p LEFT JOIN o USING (page_id) LEFT JOIN i USING (page_id)"""


def pagerank(spark: SparkSession, root: str, rounds: int = 30) -> DataFrame:
    """PageRank with damping 0.85 over 30 rounds, dangling rank spread evenly."""
    ranks = I.pagerank(read_table(spark, root, "page_links"), rounds)
    return ranks.withColumnRenamed("page", "page_id")


def _pages(spark: SparkSession, root: str) -> DataFrame:
    links = read_table(spark, root, "page_links")
    return read_table(spark, root, "link_pages").select("page_id").union(links.select("src")).union(links.select("dst")).distinct()


def link_components(spark: SparkSession, root: str) -> DataFrame:
    """Every page's component of the link graph, links taken in both directions, and the component's size."""
    links, pages = read_table(spark, root, "page_links"), _pages(spark, root)
    found = connected_components(links).withColumnRenamed("node", "page_id")
    labelled = pages.join(found, "page_id", "left") \
        .select("page_id", F.coalesce("component", "page_id").alias("component_id"))
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_pages"))
    return labelled.join(sizes, "component_id").select("page_id", "component_id", "component_pages")


def page_click_depth(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    """How many clicks each page lies from the start page, and the smallest page from which the last click leads to it.

    Both are null for pages that no chain of links reaches; the start page has no previous page.
    """
    pages = _pages(spark, root)
    found = I.link_distances(read_table(spark, root, "page_links"), pages.where(F.col("page_id") == start).toDF("page"))
    return pages.join(found.withColumnRenamed("page", "page_id"), "page_id", "left").select(
        "page_id", F.col("distance").alias("clicks"), F.col("previous").alias("previous_page"))


PAGE_CLICK_DEPTH_SQL = """
WITH RECURSIVE pages AS (SELECT page_id FROM link_pages UNION SELECT src FROM page_links UNION SELECT dst FROM page_links),
reach AS (
  SELECT page_id, 0 AS clicks FROM pages WHERE page_id = 1
  UNION
  SELECT l.dst, r.clicks + 1 FROM reach r JOIN page_links l ON l.src = r.page_id WHERE r.clicks < 40),
depth AS (SELECT page_id, min(clicks) AS clicks FROM reach GROUP BY page_id),
before AS (SELECT b.page_id, min(a.page_id) AS previous_page
           FROM depth a JOIN page_links l ON l.src = a.page_id JOIN depth b ON b.page_id = l.dst AND b.clicks = a.clicks + 1
           GROUP BY b.page_id)
SELECT page_id, clicks, previous_page FROM pages LEFT JOIN depth USING (page_id) LEFT JOIN before USING (page_id)"""
