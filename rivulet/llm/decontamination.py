"""Benchmark decontamination by greedy string tiling.

A document and a benchmark item that share seeds of ``seed`` consecutive words are
tiled: the longest match of unused words is marked in both, then the next longest,
until none of at least ``seed`` words is left.  The share of the item's words under
tiles is its coverage, so passages count even when they were cut up and reordered.
Benchmarks are read in blocks of bounded size; each block's seed index goes to all
executors and the documents stream past it, so no document text is shuffled and a
passage that millions of documents share needs no special care.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm._words import hashed_words, mix
from rivulet.llm.linear import byte_slices
from rivulet.session import ship_package

_STEP = 0xD6E8FEB86659FD93
_INVERSE = pow(_STEP, -1, 1 << 64)
_FLAG_BITS = 22
#: Text bytes of a benchmark block.
BLOCK_BYTES = 32 << 20


class Windows:
    """Rolling hashes, after Karp and Rabin, of all runs of any given length of words."""

    def __init__(self, words: np.ndarray):
        steps = np.full((2, len(words) + 1), [[_STEP], [_INVERSE]], np.uint64)
        steps[:, 0] = 1
        self.up, down = np.multiply.accumulate(steps, axis=1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * down[:-1], dtype=np.uint64)])

    def hashes(self, length: int) -> np.ndarray:
        count = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:count]) * self.up[:count])


def _shared(doc: np.ndarray, item: np.ndarray, least: int) -> np.ndarray:
    """The words of ``doc`` in windows of ``least`` words that ``item`` holds too, with a mark after each run of them."""
    hit = np.flatnonzero(np.isin(Windows(doc).hashes(least), Windows(item).hashes(least)))
    edges = np.bincount(hit, minlength=len(doc) + 1) - np.bincount(hit + least, minlength=len(doc) + 1)
    inside = np.cumsum(edges)[:-1] > 0
    after = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    marked = doc.copy()
    marked[after] = mix(after.astype(np.uint64) + np.uint64(_STEP))
    inside[after] = True
    return marked[inside]


def tile(doc: np.ndarray, item: np.ndarray, least: int) -> np.ndarray:
    """Which words of ``item`` greedy string tiling covers with matches of at least ``least`` words.

    A match of unused words holds shorter ones, so the longest is found by halving.
    """
    doc = _shared(doc, item, least)
    unused, covered = np.ones(len(doc), bool), np.zeros(len(item), bool)
    doc_windows, item_windows = Windows(doc), Windows(item)

    def common(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the document's windows, its free ones, and the free windows of the item that equal one of these."""
        in_doc, in_item = doc_windows.hashes(length), item_windows.hashes(length)
        used, taken = (np.concatenate([[0], np.cumsum(x)]) for x in (~unused, covered))
        free = used[length:] == used[: len(in_doc)]
        open_ = taken[length:] == taken[: len(in_item)]
        return in_doc, free, np.flatnonzero(open_ & np.isin(in_item, in_doc[free]))

    longest = min(len(doc), len(item))
    while longest >= least:
        low, high = least - 1, longest
        while low < high:  # the whole item first: most pairs match in one piece or hardly at all
            length = high if high == len(item) else (low + high + 1) // 2
            if len(common(length)[2]):
                low = length
            else:
                high = length - 1
        if low < least:
            break
        in_doc, free, found = common(low)
        in_item = item_windows.hashes(low)
        for j in found:
            if covered[j : j + low].any():
                continue
            for i in np.flatnonzero(free & (in_doc == in_item[j])):
                if unused[i : i + low].all():
                    unused[i : i + low], covered[j : j + low] = False, True
                    break
        longest = low - 1
    return covered


@dataclass
class SeedIndex:
    """Benchmark items as word hashes, and the seeds by which documents find them."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    items: np.ndarray
    flags: np.ndarray


def index_items(ids: list, texts: pa.Array, seed: int, coverage: float) -> SeedIndex:
    """Index each item under its rarest seeds.

    An item covered to the threshold shares at least ``coverage * words / seed``
    seeds with the document, so that many less one of the commonest can be left
    out without missing a pair.
    """
    hashes, bounds = hashed_words(texts)
    words = [hashes[a:b, 0] for a, b in zip(bounds, bounds[1:])]
    grams = [np.unique(Windows(w).hashes(seed)) for w in words]
    every, counts = np.unique(np.concatenate([*grams, np.zeros(0, np.uint64)]), return_counts=True)
    seeds, items = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for k, (w, gram) in enumerate(zip(words, grams)):
        repeats = max(0, len(w) - seed + 1) - len(gram)
        spare = max(0, int(np.ceil(coverage * len(w) / seed)) - 1 - repeats)
        rare = gram[np.argsort(counts[np.searchsorted(every, gram)], kind="stable")][: max(1, len(gram) - spare)]
        seeds.append(rare)
        items.append(np.full(len(rare), k))
    seeds, items = np.concatenate(seeds), np.concatenate(items)
    order = np.argsort(seeds, kind="stable")
    flags = np.zeros(1 << _FLAG_BITS, bool)
    flags[seeds >> np.uint64(64 - _FLAG_BITS)] = True
    return SeedIndex(ids, words, seeds[order], items[order], flags)


def matches(index: SeedIndex, texts: pa.Array, seed: int, coverage: float) -> Iterator[tuple[int, int, float]]:
    """(text number, item number, coverage) of all pairs that reach ``coverage``."""
    hashes, bounds = hashed_words(texts)
    words = hashes[:, 0]
    grams = Windows(words).hashes(seed)
    at = np.flatnonzero(index.flags[grams >> np.uint64(64 - _FLAG_BITS)])
    first, last = (np.searchsorted(index.seeds, grams[at], side) for side in ("left", "right"))
    owner = np.searchsorted(bounds, at, "right") - 1
    real = (last > first) & (at + seed <= bounds[np.minimum(owner + 1, len(bounds) - 1)])
    at, first, last, owner = at[real], first[real], last[real], owner[real]
    pairs = set()
    for f, l, o in np.unique(np.stack([first, last, owner], axis=1), axis=0).tolist():
        pairs.update((o, item) for item in index.items[f:l].tolist())
    for text, item in sorted(pairs):
        share = float(tile(words[bounds[text] : bounds[text + 1]], index.words[item], seed).mean())
        if share >= coverage:
            yield text, item, share


def plain_words(text: Column) -> Column:
    """The lower-cased words of a text, joined by spaces.

    Words are runs of letters, digits and the marks on them; a character of a script
    that writes no spaces is a word of its own.
    """
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " ")
    return F.regexp_replace(words, r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]\p{M}*)", " $1 ")


def _indexes(benchmark: DataFrame, seed: int, coverage: float) -> Iterator[Broadcast]:
    """The seed index of each block of the benchmark, sent to the executors."""
    spark = benchmark.sparkSession
    ship_package(spark)
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("text")).filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        texts = part["text"].combine_chunks() if len(part) else pa.array([], pa.string())
        yield spark.sparkContext.broadcast(index_items(part["item_id"].to_pylist(), texts, seed, coverage))


def contaminated(docs: DataFrame, benchmark: DataFrame, seed: int = 5, coverage: float = 0.8) -> DataFrame:
    """Pairs (doc_id, item_id, coverage) in which at least ``coverage`` of the item's words stand in the document.

    Words are those of ``plain_words``, so signs and the kind of space between them don't matter.  Items of fewer than ``seed``
    words and null texts match nothing.  Each row of ``docs`` counts by itself, so
    a repeated row gives repeated pairs.
    """
    lowered = docs.select(F.col("doc_id").cast("bigint"), plain_words(F.col("text")).alias("text"))

    def pairs(index: Broadcast) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = 0
                for texts in byte_slices(batch["text"]):
                    rows = list(matches(index.value, texts, seed, coverage))
                    columns = [
                        batch["doc_id"].take(pa.array([at + r[0] for r in rows], pa.int64())),
                        pa.array([index.value.ids[r[1]] for r in rows], pa.int64()),
                        pa.array([r[2] for r in rows], pa.float64()),
                    ]
                    at += len(texts)
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "coverage"])

        return lowered.mapInArrow(search, "doc_id bigint, item_id bigint, coverage double")

    return reduce(DataFrame.unionAll, map(pairs, _indexes(benchmark, seed, coverage)))


def without_leaks(docs: DataFrame, benchmark: DataFrame, seed: int = 5, coverage: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item to ``coverage`` or more, with all their columns."""

    def leaks(index: Broadcast) -> Column:
        @F.arrow_udf("boolean")
        def leaking(texts: pa.Array) -> pa.Array:
            found, at = np.zeros(len(texts), bool), 0
            for part in byte_slices(texts):
                found[[at + r[0] for r in matches(index.value, part, seed, coverage)]] = True
                at += len(part)
            return pa.array(found)

        return leaking(plain_words(F.col("text")))

    for index in _indexes(benchmark, seed, coverage):
        docs = docs.filter(~leaks(index))
    return docs
