import numpy as np
import pandas as pd
import pytest

from rivulet.operators.delta import DeltaTrigger, delta_windows
from rivulet.plans import cars
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (cars.ingest_telemetry, cars.INGEST_TELEMETRY_SQL),
    (cars.car_top_speed_summary, cars.CAR_TOP_SPEED_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, query, sql):
    assert_same(query(spark, root), duck(root, sql))


def brute_force(rows, threshold=50.0, retention=10_000):
    """Plain per-reading simulation of the delta trigger with a time evictor."""
    out = []
    by_car = {}
    for r in sorted(rows, key=lambda r: (r["car_id"], r["path"], r["line_no"])):
        by_car.setdefault(r["car_id"], []).append(r)
    for car, seq in by_car.items():
        anchor, buf = None, []
        for r in seq:
            buf.append(r)
            if anchor is None:
                anchor = r["distance"]
                continue
            if r["distance"] - anchor > threshold:
                anchor = r["distance"]
                newest = max(b["ts_ms"] for b in buf)
                buf = [b for b in buf if b["ts_ms"] > newest - retention]
                best = buf[0]
                for b in buf[1:]:
                    if b["speed"] > best["speed"]:
                        best = b
                out.append((best["car_id"], best["speed"], best["distance"], best["ts_ms"], r["ts_ms"]))
    return sorted(out)


def test_top_speed_matches_simulation(spark, any_root):
    root = any_root
    rows = [r.asDict() for r in cars.readings(spark, root).collect()]
    got = sorted(tuple(r) for r in cars.top_speed_windows(spark, root).collect())
    assert got == brute_force(rows)


def test_top_speed_small_batches_and_disorder(spark):
    # made-up readings: non-monotone distance, equal times, two cars interleaved across files
    rows = []
    for car in (1, 2):
        d, t = 0.0, 1_000_000
        for i in range(400):
            d += [3.5, 0.0, 12.25, -1.0, 7.75][i % 5]
            t += [100, 0, 250, 4000, 50][i % 7 % 5]
            rows.append({"path": f"f{car}", "line_no": i + 1, "car_id": car, "speed": (i * 37) % 120,
                         "distance": d, "ts_ms": t})
    df = spark.createDataFrame(pd.DataFrame(rows))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    try:
        got = delta_windows(df, "car_id", ["path", "line_no"], "distance", "ts_ms", "speed", 50.0, 10_000,
                            ["car_id", "speed", "distance", "ts_ms"])
        assert sorted(tuple(r) for r in got.collect()) == brute_force(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("step", [0.05, 3.7, 60.0])
def test_one_car_with_most_readings_is_spread_over_chunks(spark, step):
    # made-up readings: car 1 has nine of ten, and moves by about `step` a reading, at times backwards
    rng = np.random.default_rng(5)
    n = 3000
    frame = pd.DataFrame({
        "path": "log", "line_no": np.arange(n), "car_id": np.where(np.arange(n) % 10 == 0, 2 + np.arange(n) % 7, 1).astype("int32"),
        "speed": rng.integers(0, 30, n).astype("int32"), "distance": np.round(np.cumsum(rng.normal(step, 2 * step, n)), 1),
        "ts_ms": np.cumsum(rng.integers(-200, 600, n))})
    want = brute_force(frame.to_dict("records"))
    trigger = DeltaTrigger("car_id", ("path", "line_no"), "distance", "ts_ms", "speed", 50.0, 10_000)
    columns = ["car_id", "speed", "distance", "ts_ms", "fire_ts_ms"]
    for cuts in ([0, n], [0, 700, 705, n]):
        carried, got = None, []
        for a, b in zip(cuts, cuts[1:]):
            rows = trigger.advance(spark.createDataFrame(frame.iloc[a:b]), carried).toPandas()
            fired = rows["fire_ts_ms"].notna()
            got += [tuple(r) for r in rows.loc[fired, columns].astype({"fire_ts_ms": "int64"}).itertuples(index=False)]
            carried = spark.createDataFrame(rows.loc[~fired].drop(columns="fire_ts_ms"))
        assert sorted(got) == want


@pytest.mark.parametrize("batches", [1, 7])
def test_top_speed_does_not_depend_on_the_batches(spark, batches):
    root = data_root("sf0.001")
    got = sorted(tuple(r) for r in cars.top_speed_windows(spark, root, batches=batches).collect())
    assert got == brute_force([r.asDict() for r in cars.readings(spark, root).collect()])


def test_lines_delivered_again_add_no_report(spark, monkeypatch):
    root, feed = data_root("sf0.001"), cars.feed_batches

    def again(*args):
        first, second = feed(*args)
        return [first, {"lines": second["lines"].unionByName(first["lines"])}]

    monkeypatch.setattr(cars, "feed_batches", again)
    got = sorted(tuple(r) for r in cars.top_speed_windows(spark, root).collect())
    assert got == brute_force([r.asDict() for r in cars.readings(spark, root).collect()])
