"""Stream jobs on tables with one hot key: the cut into batches and messages delivered again change nothing."""

from functools import reduce

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.plans import devices, feeds, posts, ticks, words
from rivulet.streaming import ledger
from rivulet.streaming.incremental import IncrementalJob, in_batches
from tests.conftest import data_root
from tests.oracle import assert_same, duck

JOBS = [
    (feeds.order_rate_window_join, feeds.ORDER_RATE_WINDOW_JOIN_SQL),
    (feeds.price_orders_on_arrival, feeds.PRICE_ORDERS_ON_ARRIVAL_SQL),
    (feeds.recent_order_value, feeds.RECENT_ORDER_VALUE_SQL),
    (feeds.order_filter_union, feeds.ORDER_FILTER_UNION_SQL),
    (devices.state_machine_alerts, devices.STATE_MACHINE_ALERTS_SQL),
    (devices.stalled_devices, devices.STALLED_DEVICES_SQL),
    (posts.running_word_totals, posts.RUNNING_WORD_TOTALS_SQL),
    (ticks.session_window_sums, ticks.SESSION_WINDOW_SUMS_SQL),
    (ticks.tumbling_event_time_sums, ticks.TUMBLING_EVENT_TIME_SUMS_SQL),
    (words.stream_word_running_counts, words.STREAM_WORD_RUNNING_COUNTS_SQL),
    (words.word_count_windows, words.WORD_COUNT_WINDOWS_SQL),
]
#: Two thirds of the rows get one key.
HOT = {
    "order_msgs": "SELECT * REPLACE (CASE WHEN msg_offset % 3 > 0 THEN regexp_replace(value, '^([^,]*),[^,]*,([^,]*),[^,]*,', '\\1,hot,\\2,USD,') ELSE value END AS value)",
    "rate_msgs": "SELECT * REPLACE (CASE WHEN msg_offset % 3 > 0 THEN regexp_replace(value, '^([^,]*),[^,]*,', '\\1,USD,') ELSE value END AS value)",
    "device_events": "SELECT * REPLACE (CASE WHEN msg_offset % 3 > 0 THEN unhex('01000000' || substr(hex(value), 9)) ELSE value END AS value)",
    "keyed_ticks": "SELECT * REPLACE (CASE WHEN tick_id % 3 > 0 THEN 'hot' ELSE key END AS key)",
    "text_lines": "SELECT * REPLACE (value || ' hot hot' AS value)",
    "posts": "SELECT *",
}


@pytest.fixture(scope="module")
def hot_root(tmp_path_factory):
    """Given tables in which one made-up key holds most rows."""
    folder = tmp_path_factory.mktemp("hot")
    for table, query in HOT.items():
        source = f"{data_root('sf0.001')}/{table}.parquet"
        duckdb.sql(f"COPY ({query} FROM (SELECT * FROM '{source}' ORDER BY 1, 2 LIMIT 1500)) TO '{folder}/{table}.parquet'")
    return str(folder)


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Many small batches run faster over few partitions."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _deliver(self, batches, query=lambda rows: rows):
    """Give each batch to the job together with all messages of the batch before."""
    before = None
    for number, batch in enumerate(batches):
        rows = reduce(lambda a, b: a.unionByName(b), [part.withColumn("feed", F.lit(name)) for name, part in batch.items()])
        again = rows if before is None or "msg_offset" not in rows.columns else rows.unionByName(before)
        self.apply(query(again), number)
        self.apply(query(again), number)  # a batch that was done is left out
        before = rows


@pytest.mark.parametrize("batches", [1, 2, 7])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_batches_and_redelivery_change_nothing(spark, hot_root, monkeypatch, job, sql, batches):
    monkeypatch.setattr(IncrementalJob, "feed", _deliver)
    assert_same(job(spark, hot_root, batches=batches), duck(hot_root, sql))


def test_no_task_holds_a_whole_batch_while_a_table_is_cut(spark, monkeypatch):
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    frame, ranges = type(spark.range(0)), []
    deal = frame.repartitionByRange
    monkeypatch.setattr(frame, "repartitionByRange", lambda self, *by: ranges.append(deal(self, *by)) or ranges[-1])
    parts = [[r.n for r in part.collect()] for part in in_batches(spark.range(3000).toDF("n"), ["n"], 3)]
    assert sorted(sum(parts, [])) == list(range(3000)) and all(700 < len(part) < 1300 for part in parts)
    assert all(max(a) < min(b) for a, b in zip(parts, parts[1:]))
    (cut,) = ranges
    assert max(r["count"] for r in cut.groupBy(F.spark_partition_id()).count().collect()) < 500


def test_ledger_holds_ranges(spark):
    def offsets(*numbers: int) -> DataFrame:
        return spark.createDataFrame([("a", n) for n in numbers], "feed string, msg_offset long")

    held = ledger.extended(None, offsets(1, 2, 3, 7, 65_535, 65_536, 7), ["feed"])
    held = ledger.extended(held, offsets(4, 9, 2), ["feed"])
    rows = sorted((r["first"], r["last"]) for r in held.collect())
    assert rows == [(1, 4), (7, 7), (9, 9), (65_535, 65_535), (65_536, 65_536)]
    left = ledger.untaken(offsets(3, 5, 7, 8, 65_537), held, ["feed"])
    assert sorted(r.msg_offset for r in left.collect()) == [5, 8, 65_537]


def test_only_the_two_newest_versions_of_a_table_are_kept(spark):
    def step(tables, batch):
        old = tables.before("seen")
        return tables.save("seen", batch if old is None else old.unionByName(batch))

    job = IncrementalJob(spark, "versions", step)
    for batch_id in range(4):
        job.apply(spark.range(batch_id, batch_id + 1), batch_id)
    kept = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{job.folder}/seen").select(F.regexp_extract("path", "v=0*([0-9]+)", 1)).distinct()
    assert sorted(r[0] for r in kept.collect()) == ["2", "3"]
    assert sorted(r[0] for r in job.table("seen").collect()) == [0, 1, 2, 3]
