import pytest

from rivulet.plans import feeds
from tests.oracle import assert_same, duck

CASES = [
    (feeds.ingest_order_feed, feeds.INGEST_ORDER_FEED_SQL),
    (feeds.ingest_rate_feed, feeds.INGEST_RATE_FEED_SQL),
    (feeds.dedupe_order_feed, feeds.DEDUPE_ORDER_FEED_SQL),
    (feeds.between_symmetric_filter, feeds.BETWEEN_SYMMETRIC_FILTER_SQL),
    (feeds.like_filter_union, feeds.LIKE_FILTER_UNION_SQL),
    (feeds.order_filter_union, feeds.ORDER_FILTER_UNION_SQL),
    (feeds.insert_into_csv_table, feeds.INSERT_INTO_CSV_TABLE_SQL),
    (feeds.orders_with_rate_semi_join, feeds.ORDERS_WITH_RATE_SEMI_JOIN_SQL),
    (feeds.render_rate_messages, feeds.RENDER_RATE_MESSAGES_SQL),
    (feeds.temporal_rate_snapshot, feeds.TEMPORAL_RATE_SNAPSHOT_SQL),
    (feeds.latest_rate_upsert, feeds.LATEST_RATE_UPSERT_SQL),
    (feeds.asof_rate_join, feeds.ASOF_RATE_JOIN_SQL),
    (feeds.order_amount_hourly_asof, feeds.ORDER_AMOUNT_HOURLY_ASOF_SQL),
    (feeds.order_rate_window_join, feeds.ORDER_RATE_WINDOW_JOIN_SQL),
    (feeds.category_window_revenue, feeds.CATEGORY_WINDOW_REVENUE_SQL),
    (feeds.late_order_rows, feeds.LATE_ORDER_ROWS_SQL),
    (feeds.price_orders_on_arrival, feeds.PRICE_ORDERS_ON_ARRIVAL_SQL),
    (feeds.recent_order_value, feeds.RECENT_ORDER_VALUE_SQL),
    (feeds.rate_validity_periods, feeds.RATE_VALIDITY_PERIODS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, query, sql):
    assert_same(query(spark, root), duck(root, sql))
