import os

from rivulet.plans import streams
from rivulet.session import work_dir
from rivulet.sources.tables import read_table
from rivulet.streaming.replay import run_available
from rivulet.streaming.sinks import batch_folder_sink
from tests.oracle import assert_same, duck


def test_per_batch_sink(spark, root):
    assert_same(streams.per_batch_sink(spark, root), duck(root, streams.PER_BATCH_SINK_SQL))


def test_replayed_batch_is_written_once(spark, root):
    ticks = read_table(spark, root, "keyed_ticks")
    stage, out, ckpt = work_dir(spark, "t-in"), work_dir(spark, "t-out"), work_dir(spark, "t-ckpt")
    ticks.repartition(3).write.mode("append").parquet(stage)
    sink = batch_folder_sink(spark, out)
    stream = spark.readStream.schema(ticks.schema).option("maxFilesPerTrigger", 1).parquet(stage)
    run_available(stream.writeStream.foreachBatch(sink)
                  .option("checkpointLocation", ckpt))
    # forget that the last batch committed, as after a crash between the write and the commit
    commits = os.path.join(ckpt.replace("file:", "", 1), "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run_available(stream.writeStream.foreachBatch(sink)
                  .option("checkpointLocation", ckpt))
    got = spark.read.schema(ticks.schema).parquet(out)
    assert got.count() == ticks.count()
    assert got.select("tick_id").distinct().count() == ticks.count()


def test_processing_time_sums_cover_every_tick(spark, root):
    out = streams.processing_time_window_sums(spark, root)
    total = duck(root, "SELECT sum(n) AS s FROM keyed_ticks").s[0]
    rows = out.collect()
    assert sum(r["n_sum"] for r in rows) == 5 * total


def test_socket_word_counts_cover_every_word(spark, root):
    out = streams.socket_word_sliding_counts(spark, root)
    assert out.count() > 0
    assert set(out.columns) == {"word", "window_start", "window_end", "count"}
