"""Plan checks: native queries stay in the JVM and never funnel all rows into one task."""

import pytest

from rivulet.plans import feeds, scores, ticks, words

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDTF")

NATIVE = [
    words.tokenize_cased, words.tokenize_whitespace, words.word_count_sql, words.word_count_having,
    words.stream_word_running_counts, words.word_count_windows, words.lateral_split_inner, words.lateral_split_outer,
    words.string_hash_udf, feeds.asof_rate_join, feeds.order_amount_hourly_asof, feeds.order_rate_window_join,
    feeds.between_symmetric_filter, feeds.orders_with_rate_semi_join, feeds.order_price_quantiles,
    scores.aggregate_sum_and_min, scores.min_row_by_points, scores.top_two_per_group, scores.weighted_avg_retract,
    ticks.row_tumble_sums, ticks.sliding_row_sums, ticks.moving_four_row_sums, ticks.session_window_sums,
    ticks.sliding_event_time_sums,
]

# the running maximum behind lateness scans one small row per 65,536 offsets in a single partition
SMALL_SINGLE_PARTITION = {feeds.order_rate_window_join}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", NATIVE, ids=[q.__name__ for q in NATIVE])
def test_native_plan(spark, root, query):
    plan = _plan(query(spark, root))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan
    if query not in SMALL_SINGLE_PARTITION:
        assert "SinglePartition" not in plan, plan


def test_scans_read_only_needed_columns(spark, root):
    plan = _plan(scores.aggregate_sum_and_min(spark, root))
    assert "ReadSchema: struct<acc:string,points:bigint,level:int>" in plan, plan
