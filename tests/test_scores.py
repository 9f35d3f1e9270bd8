import pytest

from rivulet.plans import scores
from tests.oracle import assert_same, duck

CASES = [
    (scores.aggregate_sum_and_min, scores.AGGREGATE_SUM_AND_MIN_SQL),
    (scores.min_row_by_points, scores.MIN_ROW_BY_POINTS_SQL),
    (scores.group_reduce_key_sums, scores.GROUP_REDUCE_KEY_SUMS_SQL),
    (scores.weighted_avg_by_account, scores.WEIGHTED_AVG_BY_ACCOUNT_SQL),
    (scores.weighted_avg_retract, scores.WEIGHTED_AVG_RETRACT_SQL),
    (scores.current_score_entries, scores.CURRENT_SCORE_ENTRIES_SQL),
    (scores.top_two_per_group, scores.TOP_TWO_PER_GROUP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, query, sql):
    assert_same(query(spark, root), duck(root, sql))
