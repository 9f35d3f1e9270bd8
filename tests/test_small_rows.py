"""Operators on small rows built here, including odd ones (empty, null, ties, boundaries)."""

from pyspark.sql import functions as F

from rivulet.functions import text as tx
from rivulet.operators import relational as R
from rivulet.operators import windows as Wn
from rivulet.operators import words as W


def _tokens(spark, values, mode):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, value string")
    out = W.tokenize(df, ["id"], "value", mode).collect()
    got = {}
    for r in out:
        got.setdefault(r["id"], []).append((r["token_pos"], r["token"]))
    return [[t for _, t in sorted(got.get(i, []))] for i in range(len(values))]


def test_word_tokens_follow_split_rules(spark):
    values = ["", "...", ".a.b..", "café x", "Hello, World", "  two  spaces ", None]
    assert _tokens(spark, values, "cased") == [[""], [], ["", "a", "b"], ["caf", "x"], ["Hello", "World"],
                                               ["", "two", "spaces"], []]


def test_whitespace_tokens_keep_empty_inner_tokens(spark):
    values = ["a  b", "\tx", "y \t", " ", ""]
    assert _tokens(spark, values, "whitespace") == [["a", "", "b"], ["", "x"], ["y"], [], [""]]


def test_post_terms_drop_empties_and_lower(spark):
    assert _tokens(spark, ["  Hi,\tTHERE!\n", ""], "post") == [["hi,", "there!"], []]


def test_utf16_length_counts_surrogates(spark):
    df = spark.createDataFrame([("a",), ("é",), ("😀",), ("",)], "w string")
    assert [r[0] for r in df.select(tx.utf16_length(F.col("w"))).collect()] == [1, 1, 2, 0]


def test_between_symmetric_null_bound_keeps_nothing(spark):
    df = spark.createDataFrame([(11,), (13,), (15,), (16,), (None,)], "p int")
    kept = df.where(R.between_symmetric(F.col("p"), F.lit(15), F.lit(11))).collect()
    assert sorted(r[0] for r in kept) == [11, 13, 15]
    assert df.where(R.between_symmetric(F.col("p"), F.lit(None).cast("int"), F.lit(11))).count() == 0


def test_truncating_division(spark):
    df = spark.createDataFrame([(-7, 2), (7, -2), (7, 2), (5, 0)], "v long, w long")
    assert [r[0] for r in df.select(R.truncating_div("v", "w")).collect()] == [-3, -3, 3, None]


def test_sessions_join_at_exact_gap_and_split_chunks(spark):
    # ticks 3 ms apart share a session, 4 ms apart do not; the first session spans three 5 ms chunks
    rows = [("k", t, 1) for t in (0, 3, 6, 8, 10, 13, 17, 21, 21, 30)] + [("j", 4, 2), ("j", 5, 2)]
    df = spark.createDataFrame(rows, "key string, ts long, n int")
    for chunk in (5, 10, 1000):
        got = sorted(tuple(r) for r in Wn.sessions(df, ["key"], "ts", 3, "n", chunk_ms=chunk).collect())
        assert got == [("j", 4, 5, 4, 2), ("k", 0, 13, 6, 6), ("k", 17, 17, 1, 1), ("k", 21, 21, 2, 2),
                       ("k", 30, 30, 1, 1)]


def test_top_n_breaks_ties_by_order(spark):
    rows = [("a", i, p) for i, p in enumerate([5, 9, 9, 1])] + [("b", 10, 3)]
    df = spark.createDataFrame(rows, "acc string, id long, points long")
    got = R.top_n(df, ["acc"], [F.col("points").desc(), F.col("id")], 2, salt_buckets=3).collect()
    assert sorted((r["acc"], r["rank"], r["id"]) for r in got) == [("a", 1, 1), ("a", 2, 2), ("b", 1, 10)]


def test_range_chunks_split_a_hot_key_and_keep_scans_exact(spark):
    from rivulet.operators.scan import keyed_row_index, range_chunks
    # made-up ticks: one key holds most rows, all in the same millisecond range
    rows = [("hot", 1000 + (i % 7), i) for i in range(900)] + [(f"k{i % 5}", 1000 + i, 10_000 + i) for i in range(100)]
    df = spark.createDataFrame(rows, "key string, ts long, id long")
    chunked = range_chunks(df, ["key"], ["ts", "id"], partitions=8)
    assert chunked.where("key = 'hot'").select("range_chunk").distinct().count() > 1
    got = keyed_row_index(chunked, ["key"], ["ts", "id"], [F.col("range_chunk")]).collect()
    expect = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        expect.update({r[2]: i + 1 for i, r in enumerate(ordered)})
    assert {r["id"]: r["row_idx"] for r in got} == expect


def test_weighted_avg_partials_merge_and_retract(spark):
    from rivulet.operators.relational import empty_weighted_avg_state, merge_weighted_avg, weighted_avg_partial
    rows = [("a", 10, 2, 1), ("a", -3, 5, 1), ("b", 4, 1, 1), ("a", 10, 2, -1), ("b", 7, 0, 1)]
    df = spark.createDataFrame(rows, "acc string, v long, w int, sign int")

    def part(d):
        return weighted_avg_partial(d, ["acc"], F.col("v"), F.col("w"), F.col("sign"))

    whole = {r["acc"]: (r["weight_sum"], r["value_sum"]) for r in part(df).collect()}
    merged = merge_weighted_avg([part(df.where("v > 0")), part(df.where("v <= 0")), empty_weighted_avg_state(df, ["acc"])],
                                ["acc"])
    assert {r["acc"]: (r["weight_sum"], r["value_sum"]) for r in merged.collect()} == whole == {"a": (5, -15), "b": (1, 4)}


def test_split_table_function_in_sql(spark):
    from rivulet.functions.registry import register_split_table
    name = register_split_table(spark)
    # made-up lines: an emoji, doubled spaces and a line of spaces only
    spark.createDataFrame([(1, "a  😀"), (2, "   "), (3, "")], "id int, value string").createOrReplaceTempView("few_lines")
    got = spark.sql(f"SELECT l.id, s.* FROM few_lines l, LATERAL {name}(l.value) s").collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, "a", 1), (1, 2, "", 0), (1, 3, "😀", 2), (3, 1, "", 0)]


def test_registered_weighted_avg_in_a_grouped_query(spark):
    from rivulet.functions.registry import register_weighted_avg
    _, name = register_weighted_avg(spark)
    rows = [("a", 10, 2), ("a", -3, 5), ("b", 4, 0), ("c", -7, 2), ("c", None, 9)]
    spark.createDataFrame(rows, "acc string, v long, w int").createOrReplaceTempView("few_scores")
    got = spark.sql(f"SELECT acc, {name}(v, w) AS mean FROM few_scores GROUP BY acc").collect()
    assert {r["acc"]: r["mean"] for r in got} == {"a": 0, "b": None, "c": -7}
