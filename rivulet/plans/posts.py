"""Jobs over raw JSON posts (msg_offset, received_at, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import words as W
from rivulet.operators.relational import top_n
from rivulet.plans._shared import materialized
from rivulet.session import work_dir
from rivulet.sources.feeds import decode_posts
from rivulet.sources.tables import read_table
from rivulet.streaming.counts import running_counts_step, totals_step
from rivulet.streaming.incremental import IncrementalJob, feed_batches

TERM_CHUNK = 64  # posts per chunk when ordering one word's occurrences


def _posts(spark: SparkSession, root: str):
    return decode_posts(read_table(spark, root, "posts"))


def _post_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parsed, de-duplicated posts, parsed once per application."""
    return materialized(spark, root, "posts", lambda: _posts(spark, root).rows)


def english_posts(decoded: DataFrame) -> DataFrame:
    """Posts with a string text whose author language is exactly 'en'."""
    return decoded.where(F.col("text").isNotNull() & (F.col("user_lang") == "en"))


def parse_posts(spark: SparkSession, root: str) -> DataFrame:
    """The nested fields the word jobs need; unparsable messages go to a quarantine table."""
    d = _posts(spark, root)
    d.rejects.write.mode("append").parquet(work_dir(spark, "posts-quarantine"))
    return d.rows.select("msg_offset", "post_id", "text", "user_lang", "lang")


def post_language_mix(spark: SparkSession, root: str) -> DataFrame:
    """Posts per author language (null when the author or language is missing)."""
    posts = _post_rows(spark, root).where(F.col("has_text"))
    return posts.groupBy("user_lang").agg(F.count(F.lit(1)).alias("posts")).select(
        "user_lang", "posts", F.coalesce(F.col("user_lang") == "en", F.lit(False)).alias("english"))


def _terms(spark: SparkSession, root: str) -> DataFrame:
    en = english_posts(_post_rows(spark, root))
    return W.tokenize(en, ["msg_offset"], "text", "post", pos_col="term_pos", token_col="term")


def post_terms(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased whitespace terms of English posts, punctuation kept."""
    return _terms(spark, root)


def _stream_terms(messages: DataFrame) -> DataFrame:
    """The terms of English posts, from raw messages."""
    en = english_posts(decode_posts(messages.select("msg_offset", "value")).rows)
    return W.tokenize(en, ["msg_offset"], "text", "post", pos_col="token_pos", token_col="word")


def post_word_running_counts(spark: SparkSession, root: str, batches: int = 2) -> DataFrame:
    """Each term of the English post stream with its running count, appended batch by batch."""
    chunk = [F.floor(F.col("msg_offset") / TERM_CHUNK)]
    job = IncrementalJob(spark, "post-counts", running_counts_step(_stream_terms, ["msg_offset", "token_pos"], chunk, "msg_offset"))
    job.feed(feed_batches({"posts": read_table(spark, root, "posts")}, ["msg_offset"], batches))
    return job.output("msg_offset bigint, token_pos int, word string, running_count bigint")


POST_TERMS_CTE = r"""
posts_en AS (
  SELECT DISTINCT msg_offset, received_at, json_extract_string(value, '$.text') AS txt FROM posts
  WHERE CASE WHEN json_valid(value) THEN json_type(value, '$.text') = 'VARCHAR' AND json_type(value, '$.user.lang') = 'VARCHAR'
             AND json_extract_string(value, '$.user.lang') = 'en' ELSE false END),
post_parts AS (SELECT msg_offset, received_at, regexp_split_to_array(txt, '[ \t\n\r\f]+') AS parts FROM posts_en),
terms AS (
  SELECT msg_offset, received_at, lower(part) AS word, pos
  FROM (SELECT msg_offset, received_at, unnest(parts) AS part, generate_subscripts(parts, 1) AS pos FROM post_parts)
  WHERE part <> '')
"""

RUNNING_WORD_TOTALS_SQL = "WITH " + POST_TERMS_CTE + "SELECT word, count(*) AS total FROM terms GROUP BY word"


def running_word_totals(spark: SparkSession, root: str, batches: int = 2) -> DataFrame:
    """Totals of English post terms, brought up to date by every batch of the post stream."""
    job = IncrementalJob(spark, "word-totals", totals_step(_stream_terms, "msg_offset"))
    job.feed(feed_batches({"posts": read_table(spark, root, "posts")}, ["msg_offset"], batches))
    return job.table("totals")


def trending_post_words(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Per hour, the words that rose most in the number of English posts using them, against the hour before."""
    received = read_table(spark, root, "posts").groupBy("msg_offset").agg(F.min("received_at").alias("received_at"))
    hour = F.floor(F.unix_seconds("received_at") / 3600)
    words = _terms(spark, root).select("msg_offset", F.col("term").alias("word")).distinct()
    counts = words.join(received, "msg_offset").groupBy(hour.alias("hour"), "word").agg(F.count(F.lit(1)).alias("n"))
    # each count serves its own hour and, as the earlier one, the next
    paired = counts.select("word", F.inline(F.array(
        F.struct(F.col("hour").alias("hour"), F.col("n").alias("posts"), F.lit(0).cast("bigint").alias("posts_before")),
        F.struct((F.col("hour") + 1).alias("hour"), F.lit(0).cast("bigint").alias("posts"), F.col("n").alias("posts_before")))))
    change = paired.groupBy("hour", "word").agg(F.sum("posts").alias("posts"), F.sum("posts_before").alias("posts_before"))
    rising = change.withColumn("rise", F.col("posts") - F.col("posts_before")).where("rise > 0")
    best = top_n(rising, ["hour"], [F.col("rise").desc(), F.col("word")], top)
    return best.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "rank", "word", "posts", "posts_before", "rise")


TRENDING_POST_WORDS_SQL = "WITH " + POST_TERMS_CTE + """,
hourly AS (SELECT epoch(received_at)::BIGINT // 3600 AS h, word, count(DISTINCT msg_offset) AS n
           FROM (SELECT * REPLACE (date_trunc('second', received_at) AS received_at) FROM terms) GROUP BY ALL),
change AS (SELECT a.h, a.word, a.n AS posts, coalesce(b.n, 0) AS posts_before, a.n - coalesce(b.n, 0) AS rise
           FROM hourly a LEFT JOIN hourly b ON b.word = a.word AND b.h = a.h - 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY rise DESC, word) AS rank FROM change WHERE rise > 0)
SELECT make_timestamptz(h * 3600000000) AS hour_start, rank::INTEGER AS rank, word, posts, posts_before, rise FROM ranked WHERE rank <= 10"""
