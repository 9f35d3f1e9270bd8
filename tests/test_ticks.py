import pytest

from rivulet.plans import ticks
from tests.oracle import assert_same, duck

CASES = [
    (ticks.increment_map, ticks.INCREMENT_MAP_SQL),
    (ticks.fan_out_five, ticks.FAN_OUT_FIVE_SQL),
    (ticks.tumbling_event_time_sums, ticks.TUMBLING_EVENT_TIME_SUMS_SQL),
    (ticks.sliding_event_time_sums, ticks.SLIDING_EVENT_TIME_SUMS_SQL),
    (ticks.row_tumble_sums, ticks.ROW_TUMBLE_SUMS_SQL),
    (ticks.sliding_row_sums, ticks.SLIDING_ROW_SUMS_SQL),
    (ticks.moving_four_row_sums, ticks.MOVING_FOUR_ROW_SUMS_SQL),
    (ticks.session_window_sums, ticks.SESSION_WINDOW_SUMS_SQL),
    (ticks.session_stats_by_key, ticks.SESSION_STATS_BY_KEY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, query, sql):
    assert_same(query(spark, root), duck(root, sql))
