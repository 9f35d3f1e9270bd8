"""Small fixtures with exact expected rows for the delta trigger, sessions and the window join."""

import pandas as pd
import pytest

from rivulet.operators.delta import delta_windows
from rivulet.operators import windows as Wn
from rivulet.plans import feeds
from rivulet.sources.feeds import decode_orders


def test_delta_trigger_fixture(spark):
    # anchor at 0; a delta of exactly 50 does not fire; 51 fires; at time 10000 time 0 is evicted
    rows = [(1, 1, 90, 0.0, 0), (1, 2, 60, 50.0, 1000), (1, 3, 60, 51.0, 2000), (1, 4, 40, 102.0, 10000)]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["car_id", "line_no", "speed", "distance", "ts_ms"]))
    got = delta_windows(df, "car_id", ["line_no"], "distance", "ts_ms", "speed", 50.0, 10_000,
                        ["car_id", "speed", "distance", "ts_ms"]).collect()
    assert sorted(tuple(r) for r in got) == [(1, 60, 50.0, 1000, 10000), (1, 90, 0.0, 0, 2000)]


def test_session_fixture(spark):
    rows = [("kiwi", 100), ("kiwi", 103), ("kiwi", 107), ("fig", 50), (" fig", 51), ("kiwi", 98)]
    df = spark.createDataFrame([(k, t, 1) for k, t in rows], "key string, ts long, n int")
    got = Wn.sessions(df, ["key"], "ts", 3, "n").select(
        "key", "session_start_ms", (Wn.F.col("last_ts_ms") + 3).alias("end"), "n_sum").collect()
    assert sorted(tuple(r) for r in got) == [(" fig", 51, 54, 1), ("fig", 50, 53, 1), ("kiwi", 98, 106, 3),
                                             ("kiwi", 107, 110, 1)]


def test_window_join_fixture(spark, tmp_path):
    # made-up feeds: the first order meets both USD rates of its 10 s window, the others meet none
    orders = [(0, 0, "1000,book,1,USD,10"), (1, 0, "10000,toy,2,USD,5"), (2, 0, "2000,pen,3,EUR,7")]
    rates = [(0, 0, "500,USD,2"), (1, 0, "9999,USD,3")]
    schema = "msg_offset long, topic_partition int, value string"
    o = spark.createDataFrame(orders, schema).withColumn("broker_ts", Wn.F.current_timestamp())
    r = spark.createDataFrame(rates, schema).withColumn("broker_ts", Wn.F.current_timestamp())
    root = str(tmp_path)
    o.write.parquet(f"{root}/order_msgs.parquet")
    r.write.parquet(f"{root}/rate_msgs.parquet")
    got = feeds.order_rate_window_join(spark, root).select("order_offset", "rate_offset", "amount").collect()
    assert sorted(tuple(x) for x in got) == [(0, 0, 20), (0, 1, 30)]


def test_orders_appended_within_a_session_are_seen(spark, tmp_path):
    schema = "msg_offset long, topic_partition int, value string"
    for k in range(2):  # made-up orders
        new = spark.createDataFrame([(k, 0, f"{1000 + k},book,1,USD,10")], schema)
        new.withColumn("broker_ts", Wn.F.current_timestamp()).write.mode("append").parquet(f"{tmp_path}/order_msgs.parquet")
        assert feeds.orders(spark, str(tmp_path)).count() == k + 1


def test_a_bad_message_fails_the_job_on_request(spark):
    msgs = spark.createDataFrame([(1, 0, "1000,book,1,USD,10"), (2, 0, "made-up rubbish")], "msg_offset long, topic_partition int, value string")
    with pytest.raises(Exception, match="undecodable order message: 2"):
        decode_orders(msgs, on_error="fail").rows.collect()
