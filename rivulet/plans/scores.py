"""Per-account jobs over the score changelog (change_id, acc, points, level, op, changed_at)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.registry import register_weighted_avg
from rivulet.operators import relational as R
from rivulet.operators.standings import standings
from rivulet.sources.tables import read_table

ROW_COLS = ["acc", "change_id", "points", "level", "op", "changed_at"]


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_changes")


def aggregate_sum_and_min(spark: SparkSession, root: str) -> DataFrame:
    """Per account, in one pass: sum of points, smallest level and row count."""
    return _changes(spark, root).groupBy("acc").agg(
        F.sum("points").alias("points_sum"), F.min("level").alias("level_min"), F.count(F.lit(1)).alias("rows"))


AGGREGATE_SUM_AND_MIN_SQL = """
SELECT acc, CAST(sum(points) AS BIGINT) AS points_sum, min(level) AS level_min, count(*) AS rows
FROM score_changes GROUP BY acc"""


def min_row_by_points(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the whole row with the fewest points, ties broken by level, then change id."""
    usable = _changes(spark, root).where(F.col("points").isNotNull() & F.col("level").isNotNull())
    return R.min_row(usable, ["acc"], ["points", "level", "change_id"], ROW_COLS)


MIN_ROW_BY_POINTS_SQL = """
SELECT acc, change_id, points, level, op, changed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY acc ORDER BY points, level, change_id) AS rn
  FROM score_changes WHERE points IS NOT NULL AND level IS NOT NULL) WHERE rn = 1"""


def group_reduce_key_sums(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the total of points and the label 'acc_total'.

    The sum is a partial aggregate: each task reduces its rows per account
    before the shuffle, as a combinable group reduce does.
    """
    totals = _changes(spark, root).groupBy("acc").agg(F.coalesce(F.sum("points"), F.lit(0)).alias("total"))
    return totals.select("acc", "total", F.concat_ws("_", "acc", F.col("total").cast("string")).alias("label"))


GROUP_REDUCE_KEY_SUMS_SQL = """
SELECT acc, CAST(coalesce(sum(points), 0) AS BIGINT) AS total,
       acc || '_' || CAST(CAST(coalesce(sum(points), 0) AS BIGINT) AS VARCHAR) AS label
FROM score_changes GROUP BY acc"""


def weighted_avg_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Integer weighted average of points by level per account, from SQL with a named aggregate.

    The named finaliser runs over native sums, which Spark combines map-side.
    """
    final, _ = register_weighted_avg(spark)
    _changes(spark, root).createOrReplaceTempView("score_changes_view")
    return spark.sql(f"""
        SELECT acc,
               {final}(SUM(CASE WHEN points IS NOT NULL AND level IS NOT NULL THEN points * level END),
                       COALESCE(SUM(CASE WHEN points IS NOT NULL AND level IS NOT NULL THEN CAST(level AS BIGINT) END), 0)) AS wavg,
               COALESCE(SUM(CASE WHEN points IS NOT NULL AND level IS NOT NULL THEN CAST(level AS BIGINT) END), 0) AS weight_sum
        FROM score_changes_view WHERE op = '+' GROUP BY acc""")


WEIGHTED_AVG_BY_ACCOUNT_SQL = """
WITH s AS (
  SELECT acc,
         sum(CASE WHEN points IS NOT NULL AND level IS NOT NULL THEN points * level END) AS v,
         coalesce(sum(CASE WHEN points IS NOT NULL AND level IS NOT NULL THEN level END), 0) AS w
  FROM score_changes WHERE op = '+' GROUP BY acc)
SELECT acc, CAST(CASE WHEN w = 0 OR v IS NULL THEN NULL ELSE trunc(v / w) END AS BIGINT) AS wavg,
       CAST(w AS BIGINT) AS weight_sum FROM s"""


def weighted_avg_retract(spark: SparkSession, root: str) -> DataFrame:
    """Weighted average over a changelog where '-' rows retract earlier insertions."""
    usable = _changes(spark, root).where(F.col("points").isNotNull() & F.col("level").isNotNull())
    sign = F.when(F.col("op") == "-", F.lit(-1)).otherwise(F.lit(1))
    state = R.weighted_avg_partial(usable, ["acc"], F.col("points"), F.col("level"), sign)
    return state.select("acc", "weight_sum", "value_sum", R.truncating_div("value_sum", "weight_sum").alias("wavg"))


WEIGHTED_AVG_RETRACT_SQL = """
WITH s AS (
  SELECT acc, sum(CASE WHEN op = '-' THEN -level ELSE level END) AS w,
         sum(CASE WHEN op = '-' THEN -points * level ELSE points * level END) AS v
  FROM score_changes WHERE points IS NOT NULL AND level IS NOT NULL GROUP BY acc)
SELECT acc, CAST(w AS BIGINT) AS weight_sum, CAST(v AS BIGINT) AS value_sum,
       CAST(CASE WHEN w = 0 THEN NULL ELSE trunc(v / w) END AS BIGINT) AS wavg FROM s"""


def top_two_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the two highest points values of '+' rows, ranked (ties by change id)."""
    rows = _changes(spark, root).where((F.col("op") == "+") & F.col("points").isNotNull())
    top = R.top_n(rows, ["acc"], [F.col("points").desc(), F.col("change_id").asc()], 2,
                  salt=F.pmod(F.xxhash64("change_id"), F.lit(64)))
    return top.select("acc", "rank", "change_id", "points")


TOP_TWO_PER_GROUP_SQL = """
SELECT acc, CAST(rn AS INTEGER) AS rank, change_id, points FROM (
  SELECT acc, change_id, points, row_number() OVER (PARTITION BY acc ORDER BY points DESC, change_id) AS rn
  FROM score_changes WHERE op = '+' AND points IS NOT NULL) WHERE rn <= 2"""


def current_score_entries(spark: SparkSession, root: str) -> DataFrame:
    """The entries that remain after all retractions, with the number of their copies; nulls equal nulls."""
    sign = F.when(F.col("op") == "+", 1).when(F.col("op") == "-", -1).otherwise(0)
    changes = read_table(spark, root, "score_changes")
    return changes.groupBy("acc", "points", "level").agg(F.sum(sign).cast("bigint").alias("copies")).where("copies > 0")


CURRENT_SCORE_ENTRIES_SQL = """
SELECT acc, points, level, count(*) FILTER (WHERE op = '+') - count(*) FILTER (WHERE op = '-') AS copies
FROM score_changes GROUP BY acc, points, level HAVING copies > 0"""


def score_leaderboard_hourly(spark: SparkSession, root: str, places: int = 10) -> DataFrame:
    """The leading accounts at the end of each hour with changes, and their rank when the hour began."""
    hour = F.expr("(unix_seconds(changed_at) - pmod(unix_seconds(changed_at), 3600)) div 3600")
    signed = F.when(F.col("op") == "+", F.col("points")).when(F.col("op") == "-", -F.col("points"))
    changes = _changes(spark, root).select("acc", hour.alias("hour"), signed.alias("points")).where("points IS NOT NULL")
    return standings(changes, "acc", "hour", "points", places).select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "rank", "acc", "total", "rank_before")


SCORE_LEADERBOARD_HOURLY_SQL = """
WITH c AS (SELECT acc, date_trunc('hour', changed_at) AS h, CASE op WHEN '+' THEN points ELSE -points END AS p
           FROM score_changes WHERE points IS NOT NULL AND op IN ('+', '-')),
hours AS (SELECT DISTINCT h AS hour_start FROM c),
at_end AS (SELECT hour_start, acc, sum(p) AS total, row_number() OVER (PARTITION BY hour_start ORDER BY sum(p) DESC, acc) AS r
           FROM hours JOIN c ON h <= hour_start GROUP BY hour_start, acc),
at_start AS (SELECT hour_start, acc, row_number() OVER (PARTITION BY hour_start ORDER BY sum(p) DESC, acc) AS r
             FROM hours JOIN c ON h < hour_start GROUP BY hour_start, acc)
SELECT hour_start, a.r::INTEGER AS rank, acc, total::BIGINT AS total, b.r::INTEGER AS rank_before
FROM at_end a LEFT JOIN at_start b USING (hour_start, acc) WHERE a.r <= 10"""
