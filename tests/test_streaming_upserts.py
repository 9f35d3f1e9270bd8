"""Streaming upserts over several micro-batches with a restart equal their batch forms."""

import pytest
from pyspark.sql import functions as F

from rivulet.operators import statemachine as SM
from rivulet.plans import devices, feeds
from rivulet.sources.tables import read_table
from rivulet.streaming.upsert import KeyedTable, upsert_stream_to_table
from rivulet.session import work_dir
from rivulet.streaming.replay import replay_slices


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_device_state_over_many_batches(spark, root):
    ev = devices._ordinal_events(spark, root)
    got = upsert_stream_to_table(spark, ev, devices.merge_device_state, "dev-many", "msg_offset", ["address"], batches=5)
    expect = SM.key_totals(SM.run_summary(ev, "address", "msg_offset", "ordinal")).select(
        F.col("key").cast("int").alias("address"), "state", F.col("events").alias("valid_events"), "alerts",
        "completions", F.col("last_order").alias("last_offset"))
    cols = ["address", "state", "valid_events", "alerts", "completions", "last_offset"]
    assert _rows(got, cols) == _rows(expect, cols)


def test_a_redelivered_event_counts_once(spark):
    # made-up events (address, offset, type ordinal); the second batch delivers three of the first again
    first = [(7, 1, 1), (7, 2, 1), (8, 3, 0), (7, 4, 4)]
    second = [(7, 2, 1), (7, 4, 4), (8, 3, 0), (7, 5, 6), (9, 6, 2), (9, 6, 2)]
    schema = "address int, msg_offset long, ordinal int"
    a, b = spark.createDataFrame(first, schema), spark.createDataFrame(second, schema)
    once = devices.merge_device_state(None, a.union(b).distinct())
    got = devices.merge_device_state(devices.merge_device_state(None, a), b)
    cols = ["address", "state", "valid_events", "alerts", "completions", "last_offset"]
    assert _rows(got, cols) == _rows(once, cols)


def test_latest_rates_over_many_batches(spark, root):
    r = feeds.rates(spark, root)
    got = upsert_stream_to_table(spark, r, feeds.merge_latest, "rates-many", "msg_offset", ["currency"], batches=5)
    expect = feeds.temporal_rate_snapshot(spark, root, as_of_ms=2**62)
    cols = ["currency", "rate", "rate_ts_ms", "msg_offset"]
    assert _rows(got, cols) == _rows(expect, cols)


def test_a_slice_of_many_partitions_is_one_batch_of_many_files(spark):
    stage, ckpt, seen = work_dir(spark, "many-in"), work_dir(spark, "many-ckpt"), []

    def job(stream):
        return stream.writeStream.foreachBatch(
            lambda batch, _: seen.append(batch.count())).option("checkpointLocation", ckpt)

    replay_slices(spark.range(0, 1000, 1, 10), stage, "id", 2, job)
    assert len(seen) == 2 and sum(seen) == 1000
    assert len(spark.read.parquet(stage).inputFiles()) >= 10


def _summed(current, batch):
    both = batch if current is None else current.unionByName(batch)
    return both.groupBy("k").agg(F.sum("n").alias("n")).where("n <> 0")


def test_a_batch_rewrites_only_the_buckets_it_touches(spark):
    table = KeyedTable(spark, work_dir(spark, "keyed"), ["k"], buckets=16)
    assert table.rows() is None
    table.merge(spark.range(1000).selectExpr("id AS k", "1L AS n"), 0, _summed)
    first = set(table.rows().inputFiles())
    change = spark.createDataFrame([(5, 10), (None, 3)], "k long, n long")
    table.merge(change, 1, _summed)
    table.merge(change, 1, _summed)  # repeated after a failure
    second = set(table.rows().inputFiles())
    assert len(first) == 16 and 1 <= len(second - first) <= 2 and len(first - second) <= 2
    got = dict(map(tuple, table.rows().collect()))
    assert len(got) == 1001 and got[5] == 11 and got[None] == 3 and got[6] == 1


def test_old_buckets_go_and_emptied_ones_are_left_out(spark):
    folder = work_dir(spark, "keyed")
    table = KeyedTable(spark, folder, ["k"], buckets=4)
    for batch_id, n in enumerate([1, 1, 1, -3]):
        table.merge(spark.createDataFrame([(1, n)], "k long, n long"), batch_id, _summed)
    assert table.rows() is None
    table.merge(spark.createDataFrame([(2, 7)], "k long, n long").limit(0), 4, _summed)
    assert table.rows() is None
    kept = spark.read.option("recursiveFileLookup", True).format("binaryFile").load(f"{folder}/rows").where("path LIKE '%bucket=%'")
    assert kept.count() == 0
    with pytest.raises(ValueError, match="another number of buckets"):
        KeyedTable(spark, folder, ["k"], buckets=8).rows()
