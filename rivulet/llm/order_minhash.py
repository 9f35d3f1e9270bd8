"""Order MinHash fingerprints, which follow edit distance, along the order of documents.

Each of several hash functions selects the few smallest of a text's k-mers, where a
repeated k-mer counts as a new one at each occurrence.  The selected k-mers are put
back into text order and hashed together.  Two texts share a component if they
share those k-mers in that order, so moving text about lowers the likeness, as it
raises the edit distance.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm._words import mix
from rivulet.session import checkpoint_root, ship_package

#: Characters of a k-mer, k-mers selected together, and components of a fingerprint.
KMER, CHOSEN, COMPONENTS = 8, 2, 32
_STEPS = np.multiply.accumulate(np.full(KMER, 0x9E3779B97F4A7C15, np.uint64))
_KEYS = mix(np.arange(1, COMPONENTS + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)


def fingerprint(text: str) -> np.ndarray:
    """32 numbers of 32 bits; texts shorter than a k-mer count as one, the empty text gives zeros."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    if not len(points):
        return np.zeros(COMPONENTS, np.uint32)
    width = min(KMER, len(points))
    count = len(points) - width + 1
    kmers = sum(points[k : k + count] * _STEPS[k] for k in range(width))
    kmers = mix(kmers)
    numbered = kmers
    ordered = np.sort(kmers)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(repeated):
        place = np.minimum(np.searchsorted(repeated, kmers), len(repeated) - 1)
        at = np.flatnonzero(repeated[place] == kmers)
        by_kmer = at[np.argsort(place[at], kind="stable")]
        starts = np.flatnonzero(np.append(True, np.diff(place[by_kmer]) != 0))
        occurrence = np.arange(len(by_kmer)) - np.repeat(starts, np.diff(np.append(starts, len(by_kmer))))
        again = occurrence > 0  # the first occurrence counts as it would in a text that holds it once
        numbered = kmers.copy()
        numbered[by_kmer[again]] = mix(kmers[by_kmer[again]] + occurrence[again].astype(np.uint64))
    chosen = np.zeros((COMPONENTS, min(CHOSEN, count)), np.int64)
    for row, key in enumerate(_KEYS):
        ranks = (numbered ^ key) * key
        for k in range(chosen.shape[1]):
            chosen[row, k] = least = ranks.argmin()
            ranks[least] = np.uint64(0xFFFFFFFFFFFFFFFF)
    chosen.sort(axis=1)
    total = _KEYS.copy()
    for column in chosen.T:
        total = mix(total * np.uint64(31) + kmers[column])
    return (total >> np.uint64(32)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal components."""
    return float((a == b).mean())


def spliced(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the beginning of ``following``."""
    size = len(text) // 4
    return text[: len(text) - size] + following[:size]


ROW = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
ENDS = "part int, first string, last string"


def _hex(sketch: np.ndarray) -> str:
    return sketch.astype(">u4").tobytes().hex()


def _row(doc_id: int | None, text: str, own: np.ndarray, following: str, after: np.ndarray) -> tuple:
    edited = spliced(text, following)
    other = fingerprint(edited)
    digest = hashlib.sha256(edited.encode()).hexdigest()
    return doc_id, len(text), digest, _hex(own), _hex(other), likeness(own, other), likeness(own, after)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64()}
    fields = [part.split() for part in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], names=[n for n, _ in fields])


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited copy that ends like the next document.

    The next document is the one with the next larger doc_id (after the last, the
    first); the edit replaces the text's last quarter by the next text's beginning.
    Null texts count as empty, null ids come first, and rows that repeat an id are
    ordered by text.  Documents are dealt out by ranges of doc_id and streamed in
    order; only each range's last document needs the first text of another range,
    and these few are completed in a second step.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, first = TaskContext.get().partitionId(), None, None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                own = fingerprint(text)
                if held is not None:
                    rows.append((*_row(*held, text, own), part, first, None))
                    first = None
                else:
                    first = text
                held = doc_id, text, own
            yield _batch(rows, f"{ROW}, {ENDS}")
        if held is not None:
            yield _batch([(held[0], *[None] * 6, part, first, held[1])], f"{ROW}, {ENDS}")

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("doc_id", "last", "first"))
            yield _batch([_row(i, a, fingerprint(a), b, fingerprint(b)) for i, a, b in zip(*columns)], ROW)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    found = ordered.mapInArrow(stream, f"{ROW}, {ENDS}").checkpoint()
    firsts, lasts = (found.filter(F.col(c).isNotNull()).select("doc_id", "part", c) for c in ("first", "last"))
    order = Window.orderBy("part")  # one narrow row per range
    parts = firsts.select("part").withColumn("after", F.coalesce(F.lead("part").over(order), F.min("part").over(Window.partitionBy())))
    ends = lasts.join(parts, "part").join(firsts.select(F.col("part").alias("after"), "first"), "after")
    return found.filter("last is null").drop("part", "first", "last").unionAll(
        ends.select("doc_id", "last", "first").mapInArrow(complete, ROW)
    )
