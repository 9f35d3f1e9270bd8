"""Tables that a stream changes batch by batch with ``foreachBatch``.

A versioned table has one complete folder per batch; readers take the newest.  A
keyed table is upserted: each micro-batch is merged with the rows of the buckets it
touches, and the others stay as they are.  The caller's merge function decides what
"newer" means, so an older record never overwrites a newer one whatever the arrival
order.  Either way a restart that replays a batch does not apply it twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import work_dir
from rivulet.sources.tables import table_exists
from rivulet.streaming.replay import replay_slices


def _versions(spark: SparkSession, table: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller wrote itself in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def version_path(table: str, batch_id: int) -> str:
    return f"{table}/v={batch_id:010d}"


def current_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of a versioned table, or None when it has none."""
    vs = _versions(spark, table)
    return spark.read.parquet(version_path(table, vs[-1])) if vs else None


class KeyedTable:
    """A table with one row per key, of which a batch rewrites only the buckets it touches.

    Keys are dealt to ``buckets`` buckets by hash; choose their number so that one bucket suits
    one task.  A batch writes the new rows of its buckets into a folder of its own, then a
    manifest that names each bucket's newest folder.  Without its manifest a batch has not
    happened, so one that is repeated after a failure starts from the same rows.
    Folders that neither this nor the last manifest names are deleted if this object wrote them.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str], buckets: int = 32):
        self.spark, self.folder, self.keys, self.buckets = spark, folder, list(keys), buckets
        self._made: set[tuple[int, int]] = set()

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in self.keys]), F.lit(self.buckets)).cast("int")

    def _path(self, bucket: int, batch_id: int) -> str:
        return f"{self.folder}/rows/batch={batch_id}/bucket={bucket}"

    def _named(self, manifest: DataFrame | None) -> dict[int, int]:
        """The batch that wrote each bucket last; at most one row a bucket."""
        rows = [] if manifest is None else manifest.collect()
        if any(r["buckets"] != self.buckets for r in rows):
            raise ValueError(f"{self.folder} was written with another number of buckets")
        return {r["bucket"]: r["batch"] for r in rows if r["bucket"] is not None}

    def _read(self, named: dict[int, int]) -> DataFrame | None:
        return self.spark.read.parquet(*[self._path(*at) for at in sorted(named.items())]) if named else None

    def rows(self) -> DataFrame | None:
        """The table after the newest batch, or None if it holds no rows; to be read before two more batches are merged."""
        return self._read(self._named(current_version(self.spark, f"{self.folder}/manifest")))

    def merge(self, batch: DataFrame, batch_id: int, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Replace the touched buckets by ``merge(their rows or None, batch)`` unless that batch was merged before."""
        manifest = f"{self.folder}/manifest"
        if batch_id in _versions(self.spark, manifest):
            return
        before = self._named(version_before(self.spark, manifest, batch_id))
        touched = {r[0] for r in batch.select(self._bucket()).distinct().collect()}
        now = {bucket: at for bucket, at in before.items() if bucket not in touched}
        if touched:
            merged = merge(self._read({b: at for b, at in before.items() if b in touched}), batch)
            out = f"{self.folder}/rows/batch={batch_id}"
            merged.withColumn("bucket", self._bucket()).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(out)
            written = {b for b in touched if table_exists(self.spark, self._path(b, batch_id))}
            now |= dict.fromkeys(written, batch_id)
            self._made |= {(b, batch_id) for b in written}
        named = [(bucket, at, self.buckets) for bucket, at in now.items()] or [(None, None, self.buckets)]
        write_version(self.spark.createDataFrame(named, "bucket int, batch bigint, buckets int").coalesce(1), manifest, batch_id)
        self._delete(self._made - set(before.items()) - set(now.items()))

    def _delete(self, unnamed: set[tuple[int, int]]) -> None:
        for at in unnamed:
            delete_folder(self.spark, self._path(*at))
        self._made -= unnamed


def upsert_stream_to_table(spark: SparkSession, source: DataFrame,
                           merge: Callable[[DataFrame | None, DataFrame], DataFrame], label: str,
                           batch_col: str, keys: Sequence[str], batches: int = 4) -> DataFrame:
    """Replay ``source`` as ``batches`` ordered micro-batches and upsert each into a table keyed by ``keys``.

    The stream stops after each batch and restarts from its checkpoint for the
    next, as a resumed job would.
    Returns the final table.
    """
    stage, ckpt = work_dir(spark, f"{label}-in"), work_dir(spark, f"{label}-ckpt")
    table = KeyedTable(spark, work_dir(spark, f"{label}-table"), keys)
    replay_slices(source, stage, batch_col, batches, lambda stream: stream.writeStream.foreachBatch(
        lambda batch, batch_id: table.merge(batch, batch_id, merge)).option("checkpointLocation", ckpt))
    result = table.rows()
    return merge(None, source.limit(0)) if result is None else result


def version_before(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """The newest complete version written by a batch before ``batch_id``, or None."""
    older = [v for v in _versions(spark, table) if v < batch_id]
    return spark.read.parquet(version_path(table, older[-1])) if older else None


def write_version(df: DataFrame, table: str, batch_id: int) -> None:
    """Write (or rewrite, on a replayed batch) the version of ``table`` for ``batch_id``."""
    df.write.mode("overwrite").parquet(version_path(table, batch_id))
