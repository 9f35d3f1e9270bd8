"""Queries without a plain SQL statement, checked against brute force or their stated laws."""

import collections
import re

from rivulet.plans import devices, feeds, words
from tests.oracle import duck


def java_hash(s, factor=10):
    h = 0
    for unit in range(0, len(s.encode("utf-16-be")), 2):
        u = int.from_bytes(s.encode("utf-16-be")[unit:unit + 2], "big")
        h = (31 * h + u) % 2**32
    v = (h * factor) % 2**32
    return v - 2**32 if v >= 2**31 else v


def test_string_hash(spark, any_root):
    root = any_root
    lines = duck(root, "SELECT path, line_no, value FROM text_lines")
    expect = {(p, n): (None if v is None else java_hash(v)) for p, n, v in zip(lines.path, lines.line_no, lines.value)}
    got = {(r["path"], r["line_no"]): r["hash"] for r in words.string_hash_udf(spark, root).collect()}
    assert got == expect


def test_string_hash_known_values(spark):
    # hashes of short made-up strings, including an emoji (two UTF-16 units)
    df = spark.createDataFrame([("",), ("a",), ("hello",), ("é😀",), ("x" * 50,)], "value string")
    df.createOrReplaceTempView("text_lines_view")
    from rivulet.functions.registry import register_string_hash
    fn = register_string_hash(spark, "hash_code", 10)
    got = [r[0] for r in spark.sql(f"SELECT {fn}(value) FROM text_lines_view").collect()]
    assert got == [java_hash(s) for s in ["", "a", "hello", "é😀", "x" * 50]]


def test_unique_row_ids(spark, any_root):
    root = any_root
    got = words.unique_row_ids(spark, root)
    rows = got.collect()
    lines = duck(root, "SELECT path, line_no, value FROM text_lines")
    assert len(rows) == len(lines)
    assert len({r["uid"] for r in rows}) == len(rows)
    assert all(r["uid"] is not None for r in rows)
    assert sorted((r["path"], r["line_no"], r["value"]) for r in rows) == \
        sorted(zip(lines.path, lines.line_no, lines.value))


def test_approx_top_words(spark, any_root):
    root = any_root
    lines = duck(root, "SELECT value FROM text_lines").value
    counts = collections.Counter()
    for v in lines:
        counts.update(t for t in re.split(r"[^A-Za-z0-9_]+", v.lower()) if t)
    n = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    c100 = ranked[min(99, len(ranked) - 1)]
    got = {r["word"]: r["est_count"] for r in words.approx_top_words(spark, root).collect()}
    assert len(got) <= 100
    for w, c in got.items():
        assert abs(c - counts[w]) <= 0.001 * n
        assert counts[w] >= c100 - 0.002 * n
    for w, c in counts.items():
        if c >= c100 + 0.002 * n:
            assert w in got


def test_order_price_quantiles(spark, any_root):
    root = any_root
    from tests.oracle import duck as d
    from rivulet.plans._sql import ORDERS_CTE
    o = d(root, "WITH " + ORDERS_CTE + " SELECT category, price FROM orders_valid")
    by_cat = collections.defaultdict(list)
    for c, p in zip(o.category, o.price):
        by_cat[c].append(int(p))
    got = feeds.order_price_quantiles(spark, root).collect()
    assert {r["category"] for r in got} == set(by_cat)
    for r in got:
        prices = by_cat[r["category"]]
        n = len(prices)
        assert r["orders"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in prices
            assert sum(p <= v for p in prices) >= (q - 0.01) * n
            assert sum(p < v for p in prices) <= (q + 0.01) * n


def test_approx_distinct_devices_hourly(spark, any_root):
    root = any_root
    from rivulet.plans._sql import DEVICE_EVENTS_CTE
    exact = duck(root, "WITH " + DEVICE_EVENTS_CTE + """,
        t AS (SELECT v.address, r.broker_ts FROM dev_valid v JOIN (SELECT DISTINCT msg_offset, broker_ts FROM device_events) r
              USING (msg_offset))
        SELECT date_trunc('hour', broker_ts) AS h, count(DISTINCT address) AS n FROM t GROUP BY h""")
    expect = {h.tz_convert("UTC").tz_localize(None): n for h, n in zip(exact.h, exact.n)}
    got = devices.approx_distinct_devices_hourly(spark, root).toPandas()
    gmap = dict(zip(got.hour_start, got.distinct_devices))
    assert set(gmap) == set(expect)
    for h, n in expect.items():
        assert abs(gmap[h] - n) <= 0.05 * n
