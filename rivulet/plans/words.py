"""Word jobs over the text-line table (path, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.registry import register_split_pieces, register_string_hash
from rivulet.operators import words as W
from rivulet.plans._sql import WORD_TOKENS_CTE
from rivulet.session import work_dir
from rivulet.sources.files import read_text_lines, write_delimited, write_text
from rivulet.sources.tables import read_table
from rivulet.streaming.counts import count_windows_step, running_counts_step
from rivulet.streaming.incremental import IncrementalJob, feed_batches

LINE_KEYS = ["path", "line_no"]
LINES_PER_CHUNK = 256  # bounds the rows of one word that one task orders in a running count


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def _tokens(spark: SparkSession, root: str, mode: str) -> DataFrame:
    return W.tokenize(_lines(spark, root), LINE_KEYS, "value", mode)


def tokenize_cased(spark: SparkSession, root: str) -> DataFrame:
    """Case-kept tokens between runs of non-word characters."""
    return _tokens(spark, root, "cased")


def tokenize_lower(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of the lower-cased line."""
    return _tokens(spark, root, "lower")


def tokenize_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Tokens between single whitespace characters, case and punctuation kept."""
    return _tokens(spark, root, "whitespace")


TOKENIZE_CASED_SQL = "WITH lines AS (SELECT path, line_no, value AS txt FROM text_lines), " + \
    WORD_TOKENS_CTE.format(src="lines") + " SELECT path, line_no, token_pos, token FROM tokens"
TOKENIZE_LOWER_SQL = "WITH lines AS (SELECT path, line_no, lower(value) AS txt FROM text_lines), " + \
    WORD_TOKENS_CTE.format(src="lines") + " SELECT path, line_no, token_pos, token FROM tokens"
TOKENIZE_WHITESPACE_SQL = r"""
WITH parts AS (SELECT path, line_no, value, string_split_regex(value, '[ \t\n\x0B\f\r]') AS p FROM text_lines),
lists AS (
  SELECT path, line_no,
         CASE WHEN value = '' THEN [''] ELSE
           list_slice(p, 1, coalesce(list_max(list_transform(generate_series(1, len(p)),
                                                             lambda i: CASE WHEN p[i] <> '' THEN i ELSE 0 END)), 0)) END AS toks
  FROM parts)
SELECT path, line_no, CAST(generate_subscripts(toks, 1) AS INTEGER) AS token_pos, unnest(toks) AS token FROM lists
"""


def count_words(lines: DataFrame, text_col: str = "value", mode: str = "cased") -> DataFrame:
    """(word, n): occurrences of each distinct token over all lines."""
    return W.word_counts(W.tokenize(lines, [], text_col, mode))


def batch_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Case-sensitive word counts, written as 'word n' lines and read back from the files."""
    lines = _lines(spark, root)
    counts = count_words(lines, "value", "cased")
    out = work_dir(spark, "word-counts")
    write_text(counts.select(F.concat_ws(" ", "word", F.col("n").cast("string")).alias("value")), out)
    back = read_text_lines(spark, out)
    parts = F.split("value", " ", 2)
    return back.select(F.get(parts, 0).alias("word"), F.get(parts, 1).cast("bigint").alias("n"))


BATCH_WORD_COUNT_SQL = "WITH lines AS (SELECT path, line_no, value AS txt FROM text_lines), " + \
    WORD_TOKENS_CTE.format(src="lines") + " SELECT token AS word, count(*) AS n FROM tokens GROUP BY token"


def word_count_sql(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased tokens as a named view of (word, frequency) records, totalled in SQL."""
    tokens = _tokens(spark, root, "lower").select(F.col("token").alias("word"), F.lit(1).cast("bigint").alias("frequency"))
    tokens.createOrReplaceTempView("word_tokens")
    result = spark.sql("SELECT word, SUM(frequency) AS frequency FROM word_tokens GROUP BY word")
    return result.to(T.StructType([T.StructField("word", T.StringType()), T.StructField("frequency", T.LongType())]))


WORD_COUNT_SQL_SQL = "WITH lines AS (SELECT path, line_no, lower(value) AS txt FROM text_lines), " + \
    WORD_TOKENS_CTE.format(src="lines") + " SELECT token AS word, count(*) AS frequency FROM tokens GROUP BY token"


def word_count_having(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased words whose total frequency is exactly 2."""
    counts = W.word_counts(_tokens(spark, root, "lower"), count_col="frequency")
    return counts.where(F.col("frequency") == 2)


WORD_COUNT_HAVING_SQL = "WITH lines AS (SELECT path, line_no, lower(value) AS txt FROM text_lines), " + \
    WORD_TOKENS_CTE.format(src="lines") + \
    " SELECT token AS word, count(*) AS frequency FROM tokens GROUP BY token HAVING count(*) = 2"


def approx_top_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most frequent lower-cased words (empty tokens dropped), with their counts.

    Counts are exact: the per-word aggregate is combined map-side, and the
    top-k is taken per partition before the final merge.
    """
    tokens = _tokens(spark, root, "lower").where(F.col("token") != "")
    counts = W.word_counts(tokens, count_col="est_count")
    return counts.orderBy(F.col("est_count").desc(), F.col("word")).limit(k)


def _stream_tokens(lines: DataFrame) -> DataFrame:
    return W.tokenize(lines, LINE_KEYS, "value", "lower", token_col="word")


def stream_word_running_counts(spark: SparkSession, root: str, batches: int = 2) -> DataFrame:
    """Every lower-cased token of a stream of lines with its running count in (path, line_no, token_pos) order."""
    chunk = [F.col("path"), F.floor(F.col("line_no") / LINES_PER_CHUNK)]
    job = IncrementalJob(spark, "line-counts", running_counts_step(_stream_tokens, [*LINE_KEYS, "token_pos"], chunk))
    job.feed(feed_batches({"lines": _lines(spark, root)}, LINE_KEYS, batches))
    return job.output("path string, line_no bigint, token_pos int, word string, running_count bigint")


STREAM_WORD_RUNNING_COUNTS_SQL = "WITH lines AS (SELECT path, line_no, lower(value) AS txt FROM text_lines), " + \
    WORD_TOKENS_CTE.format(src="lines") + """
SELECT path, line_no, token_pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY path, line_no, token_pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM tokens"""


def word_count_windows(spark: SparkSession, root: str, size: int = 10, slide: int = 5, batches: int = 2) -> DataFrame:
    """Per word, a count window of ``size`` occurrences firing every ``slide``; a stream job keeps each word's last ones."""
    fields = "word string, window_no bigint, total bigint"
    ones = lambda lines: _stream_tokens(lines).withColumn("n", F.lit(1))
    line = F.to_json(F.struct("word", "window_no", F.col("window_sum").alias("total")))
    step = count_windows_step(ones, "word", [*LINE_KEYS, "token_pos"], "n", size, slide)
    job = IncrementalJob(spark, "word-windows", step, lambda rows, path: write_text(rows.select(line.alias("value")), path))
    job.feed(feed_batches({"lines": _lines(spark, root)}, LINE_KEYS, batches))
    return job.lines().select(F.from_json("value", fields).alias("row")).select("row.*")


WORD_COUNT_WINDOWS_SQL = "WITH lines AS (SELECT path, line_no, lower(value) AS txt FROM text_lines), " + \
    WORD_TOKENS_CTE.format(src="lines") + """,
occ AS (SELECT token AS word,
               row_number() OVER (PARTITION BY token ORDER BY path, line_no, token_pos) AS k,
               1 AS c FROM tokens),
sums AS (SELECT word, k, sum(c) OVER (PARTITION BY word ORDER BY k ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s FROM occ)
SELECT word, CAST(k / 5 AS BIGINT) AS window_no, CAST(s AS BIGINT) AS total FROM sums WHERE k % 5 = 0"""


def lateral_split_inner(spark: SparkSession, root: str) -> DataFrame:
    """Lines joined with the (word, length) rows of the named space-splitting function."""
    _lines(spark, root).createOrReplaceTempView("text_lines_view")
    fn = register_split_pieces(spark)
    return spark.sql(
        f"SELECT q.path, q.line_no, s.piece_pos, s.word, s.length "
        f"FROM (SELECT path, line_no, {fn}(value) AS pieces FROM text_lines_view) q, LATERAL inline(q.pieces) s"
    )


def lateral_split_outer(spark: SparkSession, root: str) -> DataFrame:
    """The left outer form: a line without pieces keeps one row of nulls."""
    _lines(spark, root).createOrReplaceTempView("text_lines_view")
    fn = register_split_pieces(spark)
    return spark.sql(
        f"SELECT q.path, q.line_no, s.piece_pos, s.word, s.length "
        f"FROM (SELECT path, line_no, {fn}(value) AS pieces FROM text_lines_view) q "
        f"LATERAL VIEW OUTER inline(q.pieces) s"
    )


_PIECES_SQL = r"""
WITH parts AS (SELECT path, line_no, value, string_split(value, ' ') AS p FROM text_lines),
lists AS (
  SELECT path, line_no,
         CASE WHEN value = '' THEN [''] ELSE
           list_slice(p, 1, coalesce(list_max(list_transform(generate_series(1, len(p)),
                                                             lambda i: CASE WHEN p[i] <> '' THEN i ELSE 0 END)), 0)) END AS toks
  FROM parts),
pieces AS (SELECT path, line_no, CAST(generate_subscripts(toks, 1) AS INTEGER) AS piece_pos, unnest(toks) AS word
           FROM lists)
"""
LATERAL_SPLIT_INNER_SQL = _PIECES_SQL + """
SELECT path, line_no, piece_pos, word,
       CAST(length(word) + length(regexp_replace(word, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER) AS length
FROM pieces"""
LATERAL_SPLIT_OUTER_SQL = _PIECES_SQL + """,
inner_rows AS (
  SELECT path, line_no, piece_pos, word,
         CAST(length(word) + length(regexp_replace(word, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER) AS length
  FROM pieces)
SELECT * FROM inner_rows
UNION ALL
SELECT t.path, t.line_no, NULL, NULL, NULL FROM text_lines t
WHERE NOT EXISTS (SELECT 1 FROM inner_rows i WHERE i.path = t.path AND i.line_no = t.line_no)"""


def string_hash_udf(spark: SparkSession, root: str, factor: int = 10) -> DataFrame:
    """Each line keyed by the named hash function (32-bit polynomial hash times ``factor``)."""
    _lines(spark, root).createOrReplaceTempView("text_lines_view")
    fn = register_string_hash(spark, "hash_code", factor)
    return spark.sql(f"SELECT path, line_no, {fn}(value) AS hash FROM text_lines_view")


def unique_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every line with a unique 64-bit id; the ids are fixed once and written as 'uid,value' CSV."""
    with_ids = _lines(spark, root).select(F.monotonically_increasing_id().alias("uid"), *LINE_KEYS, "value")
    table = work_dir(spark, "line-ids")
    with_ids.write.mode("overwrite").parquet(table)
    fixed = spark.read.parquet(table)
    write_delimited(fixed.select("uid", "value"), work_dir(spark, "line-ids-csv"), sep=",")
    return fixed


def text_sink_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write every line into an overwritten text folder and read the folder back."""
    out = work_dir(spark, "text-sink")
    write_text(_lines(spark, root), out, "value")
    return read_text_lines(spark, out)


TEXT_SINK_ROUNDTRIP_SQL = "SELECT value FROM text_lines"
