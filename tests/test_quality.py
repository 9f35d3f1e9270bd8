from rivulet.plans import quality
from tests.oracle import duck


def test_rejects_and_valid_rows_partition_each_feed(spark, any_root):
    root = any_root
    from rivulet.plans import cars, devices, feeds, posts
    got = {(r["feed"], r["reason"]): r["messages"] for r in quality.feed_quarantine_summary(spark, root).collect()}
    by_feed = {}
    for (feed, _), n in got.items():
        by_feed[feed] = by_feed.get(feed, 0) + n
    totals = {
        "order": (duck(root, "SELECT count(DISTINCT msg_offset) AS n FROM order_msgs").n[0], feeds.orders(spark, root)),
        "rate": (duck(root, "SELECT count(DISTINCT msg_offset) AS n FROM rate_msgs").n[0], feeds.rates(spark, root)),
        "device": (duck(root, "SELECT count(DISTINCT msg_offset) AS n FROM device_events").n[0],
                   devices.events(spark, root)),
        "telemetry": (duck(root, "SELECT count(*) AS n FROM (SELECT DISTINCT path, line_no FROM car_lines)").n[0],
                      cars.readings(spark, root)),
        "post": (duck(root, "SELECT count(DISTINCT msg_offset) AS n FROM posts").n[0], posts._post_rows(spark, root)),
    }
    for feed, (distinct_msgs, valid) in totals.items():
        assert by_feed.get(feed, 0) + valid.count() == distinct_msgs, feed
