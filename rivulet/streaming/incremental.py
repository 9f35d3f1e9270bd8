"""Micro-batch jobs that keep their state in tables and can stop at any moment.

A job is a step ``(tables, batch) -> rows``.  It reads the state that the batch before
left, saves the new state and returns the batch's output.  State is saved in one
version per batch, and the output is written last: only then does the batch count as
done.  A batch that Spark repeats after a failure starts from the same state as the
first time, and one that was done is left out, so its effects occur exactly once.
The two newest versions of a table are kept; a job deletes older ones that it wrote itself.

Unlike streaming state, these tables have no size limit per key, don't need
watermarks to drop copies, and are joined and aggregated like any other table.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import work_dir
from rivulet.sources.tables import table_exists
from rivulet.streaming.replay import run_available
from rivulet.streaming.upsert import current_version, delete_folder, version_before, version_path, write_version

Step = Callable[["Tables", DataFrame], DataFrame]


class Tables:
    """The state tables of a job, as one batch sees them."""

    def __init__(self, spark: SparkSession, folder: str, batch_id: int):
        self.spark, self.folder, self.batch_id = spark, folder, batch_id
        self.saved: set[str] = set()
        self._held: list[DataFrame] = []

    def before(self, name: str) -> DataFrame | None:
        """The table as the last batch left it; None if no batch has saved it."""
        return version_before(self.spark, f"{self.folder}/{name}", self.batch_id)

    def hold(self, rows: DataFrame) -> DataFrame:
        """Keep rows that both a state table and the output need, until the batch is written."""
        self._held.append(rows.persist())
        return rows

    def release(self) -> None:
        while self._held:
            self._held.pop().unpersist()

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Write the table's version for this batch and read it back."""
        path = f"{self.folder}/{name}"
        write_version(rows, path, self.batch_id)
        self.saved.add(path)
        return self.spark.read.schema(rows.schema).parquet(version_path(path, self.batch_id))


def write_rows(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").parquet(path)


class IncrementalJob:
    """A step with the folder of its state and output below the session's checkpoint folder."""

    def __init__(self, spark: SparkSession, label: str, step: Step, write: Callable[[DataFrame, str], None] = write_rows):
        self.spark, self.step, self.write = spark, step, write
        self.folder = work_dir(spark, label)
        self._versions: dict[str, list[int]] = {}

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch unless it is done already; a ``foreachBatch`` function."""
        out = f"{self.folder}/out/batch={batch_id:010d}"
        if table_exists(self.spark, f"{out}/_SUCCESS"):
            return
        tables = Tables(self.spark, self.folder, batch_id)
        try:
            self.write(self.step(tables, batch), out)
        finally:
            tables.release()
        for table in tables.saved:
            versions = self._versions.setdefault(table, [])
            versions.append(batch_id)
            while len(versions) > 2:
                delete_folder(self.spark, version_path(table, versions.pop(0)))

    def feed(self, batches: Sequence[Mapping[str, DataFrame]], query: Callable[[DataFrame], DataFrame] = lambda stream: stream) -> None:
        """Stream ``batches``, each a table of new rows per feed, and stop after each.

        The step gets what ``query`` makes of the stream: by default the rows of all
        feeds together, with the feed's name in ``feed``.  The next batch resumes from
        the checkpoint.
        """
        for batch in batches:
            for name, rows in batch.items():
                rows.write.mode("append").parquet(f"{self.folder}/in/{name}")
            streams = [
                self.spark.readStream.schema(rows.schema).parquet(f"{self.folder}/in/{name}").withColumn("feed", F.lit(name))
                for name, rows in batch.items()
            ]
            together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
            run_available(query(together).writeStream.foreachBatch(self.apply).option("checkpointLocation", f"{self.folder}/checkpoint"))

    def finish(self, rest: Callable[[Tables], DataFrame]) -> None:
        """Write what the job still holds when its input has ended."""
        self.write(rest(Tables(self.spark, self.folder, sys.maxsize)), f"{self.folder}/out/end")

    def output(self, schema: str) -> DataFrame:
        """All rows written so far, as Parquet."""
        return self.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{self.folder}/out")

    def lines(self) -> DataFrame:
        """All text lines written so far, as ``value``."""
        return self.spark.read.option("recursiveFileLookup", True).text(f"{self.folder}/out")

    def table(self, name: str) -> DataFrame | None:
        """A state table as the last batch left it."""
        return current_version(self.spark, f"{self.folder}/{name}")


def in_batches(rows: DataFrame, order: Sequence[str], count: int) -> list[DataFrame]:
    """Cut a table into ``count`` consecutive parts of like size along ``order``.

    The ends are found over many short ranges, one or more per shuffle partition, so
    that no task has to hold a whole part.
    """
    if count <= 1:
        return [rows]
    place = F.struct(*order)
    each = -(-int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // count)  # ranges in a part
    ranges = rows.select(*order).repartitionByRange(count * each, *order)
    found = sorted(ranges.groupBy(F.spark_partition_id().alias("range")).agg(F.max(place).alias("end")).collect(), key=lambda r: r["range"])
    ends = [found[k * len(found) // count - 1]["end"] for k in range(1, count) if k * len(found) >= count]
    bounds = [F.struct(*[F.lit(x).alias(name) for x, name in zip(end, order)]) for end in dict.fromkeys(ends)]
    parts = [rows if not bounds else rows.where(place <= bounds[0])]
    parts += [rows.where((place > a) & (place <= b)) for a, b in zip(bounds, bounds[1:])]
    if bounds:
        parts.append(rows.where(place > bounds[-1]))
    return parts + [rows.limit(0)] * (count - len(parts))


def feed_batches(feeds: Mapping[str, DataFrame], order: Sequence[str], count: int) -> list[dict[str, DataFrame]]:
    """Cut every feed into ``count`` parts along ``order``, to be fed one after the other."""
    parts = {name: in_batches(rows, order, count) for name, rows in feeds.items()}
    return [{name: cut[k] for name, cut in parts.items()} for k in range(count)]
