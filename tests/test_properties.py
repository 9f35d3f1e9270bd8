"""Property tests on generated rows (all values made up by Hypothesis)."""

import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.operators import statemachine as SM
from rivulet.sources.feeds import decode_device_events, dotted_quad, encode_device_events

EVENTS = st.lists(st.tuples(st.integers(-2**31, 2**31 - 1), st.integers(0, 6)), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None)
@given(EVENTS)
def test_binary_round_trip(spark, events):
    raw = [(i, 0, None, bytearray(struct.pack("<ii", a, o))) for i, (a, o) in enumerate(events)]
    df = spark.createDataFrame(raw, "msg_offset long, topic_partition int, broker_ts timestamp, value binary")
    decoded = decode_device_events(df).rows
    back = decoded.select("msg_offset", "address", encode_device_events().alias("value"),
                          dotted_quad(F.col("address")).alias("text")).collect()
    by_offset = {r["msg_offset"]: r for r in back}
    assert len(by_offset) == len(events)
    for i, (a, o) in enumerate(events):
        r = by_offset[i]
        assert r["address"] == a
        assert bytes(r["value"]) == struct.pack("<ii", a, o)
        assert r["text"] == ".".join(str(b) for b in struct.pack(">I", a & 0xFFFFFFFF))


LEGAL_PATHS = [[1, 1, 4, 6], [2, 3, 6], [2, 1, 4, 6]]  # b b e g, c d g, c b e g as ordinals


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 2)), min_size=1, max_size=25),
       st.integers(1, 40))
def test_legal_paths_raise_no_alert(spark, picks, block):
    rows, order = [], 0
    for key, path in picks:
        for ev in LEGAL_PATHS[path]:
            order += 1
            rows.append((key, order, ev))
    # interleaved keys still walk complete legal paths per key
    df = spark.createDataFrame(rows, "address int, msg_offset long, ordinal int")
    assert SM.alerts(df, "address", "msg_offset", "ordinal", block_size=block, buckets=2).count() == 0


@settings(max_examples=5, deadline=None)
@given(st.integers(1, 9))
def test_word_counts_do_not_depend_on_partitions(spark, parts):
    from rivulet.plans.words import count_words
    lines = ["a b a", "", "...", "B a_1", "x" * 3]
    df = spark.createDataFrame([(v,) for v in lines], "value string").repartition(parts)
    got = sorted(tuple(r) for r in count_words(df).collect())
    assert got == [("", 1), ("B", 1), ("a", 2), ("a_1", 1), ("b", 1), ("xxx", 1)]
