"""The block-parallel state machine equals a plain sequential walk."""

import random


from rivulet.operators import statemachine as SM


def walk(rows):
    m = SM.Machine()
    state, alerts, totals = {}, [], {}
    for key, order, ev in sorted(rows, key=lambda r: (r[0], r[1])):
        s = state.get(key, 0)
        t = totals.setdefault(key, [0, 0, 0])
        t[0] += 1
        if m.alert[s, ev]:
            alerts.append((key, order, m.states[s], m.events[ev]))
            t[1] += 1
        if m.done[s, ev]:
            t[2] += 1
        state[key] = int(m.next[s, ev])
    return alerts, {k: (m.states[state[k]], *v) for k, v in totals.items()}


def make_rows(seed, n=3000):
    # made-up event sequences: one hot key, a few cold ones, mostly legal paths with noise
    rng = random.Random(seed)
    paths = [[1, 1, 4, 6], [2, 3, 6], [2, 1, 4, 6]]
    rows, order = [], 0
    while len(rows) < n:
        key = 7 if rng.random() < 0.4 else rng.randrange(-5, 40)
        for ev in rng.choice(paths)[: rng.randint(1, 4)]:
            if rng.random() < 0.05:
                ev = rng.randrange(7)
            order += rng.randint(1, 3)
            rows.append((key, order, ev))
    return rows


def test_blocks_match_sequential_walk(spark):
    rows = make_rows(1)
    df = spark.createDataFrame(rows, "address int, msg_offset long, ordinal int")
    expected_alerts, expected_totals = walk(rows)
    got = SM.alerts(df, "address", "msg_offset", "ordinal", block_size=97, buckets=3, compose_buckets=2)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected_alerts)
    summary = SM.key_totals(SM.run_summary(df, "address", "msg_offset", "ordinal", block_size=53, buckets=2,
                                           compose_buckets=3))
    got_totals = {r["key"]: (r["state"], r["events"], r["alerts"], r["completions"]) for r in summary.collect()}
    assert got_totals == expected_totals


def test_result_does_not_depend_on_block_size(spark):
    rows = make_rows(2, 1500)
    df = spark.createDataFrame(rows, "address int, msg_offset long, ordinal int")
    results = []
    for block in (7, 64, 1 << 20):
        a = SM.alerts(df, "address", "msg_offset", "ordinal", block_size=block, buckets=4)
        results.append(sorted(tuple(r) for r in a.collect()))
    assert results[0] == results[1] == results[2]


def test_segmented_compose_matches_loop():
    import numpy as np
    rng = np.random.default_rng(0)
    funcs = rng.integers(0, 5, size=(200, 5))
    seg = np.sort(rng.integers(0, 9, size=200))
    got = SM.segmented_compose(funcs, seg)
    for i in range(200):
        expect = np.arange(5)
        j = i
        while j >= 0 and seg[j] == seg[i]:
            j -= 1
        for k in range(j + 1, i + 1):
            expect = funcs[k][expect]
        assert (got[i] == expect).all()


def test_compose_carries_across_arrow_batches(spark):
    rows = make_rows(3, 1200)
    df = spark.createDataFrame(rows, "address int, msg_offset long, ordinal int")
    expected_alerts, expected_totals = walk(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = SM.alerts(df, "address", "msg_offset", "ordinal", block_size=11, buckets=2, compose_buckets=2)
        assert sorted(tuple(r) for r in got.collect()) == sorted(expected_alerts)
        summary = SM.key_totals(SM.run_summary(df, "address", "msg_offset", "ordinal", block_size=11, buckets=2,
                                               compose_buckets=1))
        got_totals = {r["key"]: (r["state"], r["events"], r["alerts"], r["completions"]) for r in summary.collect()}
        assert got_totals == expected_totals
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
