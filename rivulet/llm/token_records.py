"""Token ids in length-delimited binary records, with a separate offset index.

A record is: payload length (8 bytes), masked checksum of the length (4), payload,
masked checksum of the payload (4), all little-endian.  Checksums are CRC-32,
rotated and shifted so that checksums of data that holds checksums stay sound.  The
payload is one byte with the width of an id (2 or 4), then the ids.  The index is a
Parquet table (doc_id, file, offset, length, start, n_tokens), so training jobs can
sample or shuffle rows and read only those records.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm._encode import shared_encoder, ship_tokenizer
from rivulet.session import ship_package

INDEX = "doc_id bigint, part int, file string, offset bigint, length bigint, start bigint, n_tokens bigint"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """A payload as a record."""
    head = struct.pack("<Q", len(payload))
    return b"".join((head, struct.pack("<I", masked_crc(head)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of a record; fails if it is damaged."""
    size, head_crc = struct.unpack_from("<QI", record)
    payload = record[12:-4]
    if head_crc != masked_crc(record[:8]) or size != len(payload) or struct.unpack("<I", record[-4:])[0] != masked_crc(payload):
        raise ValueError("damaged record")
    return payload


def pack_ids(ids: bytes) -> bytes:
    """Payload for ids given as unsigned 32-bit integers: 2 bytes each if all fit."""
    values = np.frombuffer(ids, "<u4")
    return b"\x02" + values.astype("<u2").tobytes() if not len(values) or values.max() < 1 << 16 else b"\x04" + ids


def unpack_ids(payload: bytes) -> bytes:
    return np.frombuffer(payload, f"<u{payload[0]}", offset=1).astype("<u4").tobytes()


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode all documents, in ascending doc_id order, into record files and an index below ``folder``.

    Each text (null: empty) is followed by ``end_id``.  Documents are dealt out by
    ranges of doc_id, so the files' order is the documents' order; null ids come
    first, and rows that repeat an id are ordered by text.  Every attempt of a task
    writes a file of its own, and the index names only those of finished tasks.
    ``folder`` is a URI that pyarrow and Spark can both write.
    """
    spark = docs.sparkSession
    ship_package(spark)
    name, end = ship_tokenizer(spark, tokenizer_file), struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, path = fs.FileSystem.from_uri(folder)
        file, out, encoder = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.rec", None, None
        offset = start = 0
        for batch in batches:
            if out is None:
                out, encoder = store.open_output_stream(f"{path}/{file}"), shared_encoder(name)
            for k in range(0, len(batch), 1000):
                part, rows = batch.slice(k, 1000), []
                for ids in encoder.batch([text or "" for text in part["text"].to_pylist()]):
                    record = frame(pack_ids(ids + end))
                    out.write(record)
                    rows.append((offset, len(record), start, len(ids) // 4 + 1))
                    offset, start = offset + len(record), start + rows[-1][3]
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                where = [pa.repeat(pa.scalar(task.partitionId(), pa.int32()), len(part)), pa.repeat(file, len(part))]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *where, *columns], names=[c.split()[0] for c in INDEX.split(", ")])
        if out is not None:
            out.close()

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index, with ``start`` counted from the first token of the whole set."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return index.join(files, "part").withColumn("start", F.col("start") + F.col("base")).drop("base")


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists, in any number and order: doc_id, start, n_tokens, ids.

    ``ids`` holds unsigned 32-bit little-endian integers.  Checksums are verified.
    """
    ship_package(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            for k in range(0, len(batch), 1000):
                part, ids = batch.slice(k, 1000), []
                for file, offset, length in zip(*(part[c].to_pylist() for c in ("file", "offset", "length"))):
                    if file != name:
                        if source is not None:
                            source.close()
                        name, source = file, store.open_input_file(f"{path}/{file}")
                    ids.append(unpack_ids(unframe(source.read_at(length, offset))))
                columns = [part["doc_id"], part["start"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])
        if source is not None:
            source.close()

    return index.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
