"""SentencePiece BPE encoding with seeded merge-dropout, and its lossless inverse.

Encoding works off an agenda of possible merges, best piece first.  Each candidate
is skipped with a given probability, decided by a hash keyed with the seed, so the
same seed gives the same segmentation on every machine and another seed (say, for
each epoch) another one.  Without dropout the ids are those of the sentencepiece
library.  Each word has many variants; a hash of the seed, the document and the word's
place chooses among them, so a word's pieces vary within a run and even within a document.
"""

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain
from re import compile as pattern

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rivulet.llm._encode import ship_tokenizer
from rivulet.llm._words import mix
from rivulet.llm.linear import byte_slices
from rivulet.session import ship_package

SPACE = "▁"  # how pieces write a space
#: Units kept by a cache, and their symbols, before it starts anew.
CACHE_ENTRIES, CACHE_SYMBOLS = 300_000, 8 << 20
#: Text bytes encoded together.
SLICE_BYTES = 1 << 20
#: Longer units are segmented one by one.
SHORT_CHARS = 64
_UNITS = pattern(r" *[^ ]+| +$")
_RUNS = pattern(r" *[^\W\d_²³¹¼½¾]+| *(?:[^\w ]|[\d_²³¹¼½¾])+| +")
_MASK = (1 << 64) - 1
_STEP = 0x9E3779B97F4A7C15
_NEVER = np.iinfo(np.int32).max
#: Units whose agendas advance together.
TOGETHER = 4096


def place(left: np.ndarray, middle: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A merge of the symbols from ``left`` and ``middle``, the second ending at ``stop``, as a number."""
    return (left << 40 | middle << 20 | stop).astype(np.uint64)


def skipped(keys: np.ndarray, places: np.ndarray, limit: int) -> np.ndarray:
    """Whether the keyed hash skips each merge."""
    return ((keys ^ places) * np.uint64(_STEP)) >> np.uint64(32) < limit


class Vocabulary:
    """Pieces of a BPE model with byte fallback: merge priorities, and the bytes of every id."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.rank: dict[str, tuple[float, int]] = {}
        raw = []
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                raw.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                raw.append(b"")
            else:
                raw.append(piece.replace(SPACE, " ").encode())
                self.rank[piece.replace(SPACE, " ")] = (-model.get_score(i), i)
        # whether letters and other characters never share a piece, so that a unit can be cut between them
        self.pure = all(len(_RUNS.findall(piece)) == 1 for piece in self.rank)
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.lengths = np.array([len(x) for x in raw], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.table = np.frombuffer(b"".join(raw), np.uint8)
        self.symbols = np.full(0x110000, -1, np.int64)  # ids of single characters
        for piece, (_, i) in self.rank.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        places = {score: k for k, score in enumerate(sorted({score for score, _ in self.rank.values()}))}
        self.places = np.full(size, _NEVER, np.int32)
        joins = []
        for piece, (score, i) in self.rank.items():
            self.places[i] = places[score]
            for k in range(1, len(piece)):
                left, right = self.rank.get(piece[:k]), self.rank.get(piece[k:])
                if left and right:
                    joins.append((left[1] * size + right[1], i))
        self.pairs, self.joined = np.array(sorted(joins) or [(-1, 0)], np.int64).T.copy()

    def advance(self, symbols: np.ndarray, sizes: np.ndarray, keys: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge the symbols of each row, best candidate first; -1 stands where a symbol was merged away.

        Returns the symbols, and row and place of each merge.
        """
        count, width = symbols.shape
        symbols = np.where(np.arange(width) < sizes[:, None], symbols, -1)
        end = np.tile(np.arange(1, width + 1), (count, 1))
        before = np.tile(np.arange(-1, width), (count, 1))
        agenda, joined = np.full((count, width), _NEVER, np.int32), np.zeros((count, width), np.int64)
        rows, places = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]

        def propose(row: np.ndarray, left: np.ndarray, middle: np.ndarray) -> None:
            pair = symbols[row, left] * len(self.places) + symbols[row, middle]
            found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            real = self.pairs[found] == pair
            if limit:
                real &= ~skipped(keys[row], place(left, middle, end[row, middle]), limit)
            joined[row, left] = self.joined[found]
            agenda[row, left] = np.where(real, self.places[self.joined[found]], _NEVER)

        row, left = np.nonzero(np.arange(1, width + 1) < sizes[:, None])
        propose(row, left, left + 1)
        row = np.arange(count)
        while len(row):
            left = agenda[row].argmin(axis=1)
            live = agenda[row, left] != _NEVER
            row, left = row[live], left[live]
            middle = end[row, left]
            stop = end[row, middle]
            rows.append(row)
            places.append(place(left, middle, stop))
            symbols[row, left], symbols[row, middle] = joined[row, left], -1
            end[row, left], before[row, stop] = stop, left
            agenda[row, left] = agenda[row, middle] = _NEVER
            more = stop < sizes[row]
            propose(row[more], left[more], stop[more])
            more = left > 0
            propose(row[more], before[row, left][more], left[more])
        return symbols, np.concatenate(rows), np.concatenate(places)

    def segment(self, unit: str, key: int, limit: int) -> bytes:
        """Ids (32 bits each) of a unit that no piece crosses; skips a merge if its hash is below ``limit``."""
        rank, size = self.rank, len(unit)
        end = list(range(1, size + 1))  # where the symbol that starts here ends; 0 once merged away
        before = list(range(-1, size))
        agenda: list[tuple[float, int, int, int]] = []

        def propose(left: int, middle: int) -> None:
            found = rank.get(unit[left : end[middle]])
            if found:
                heappush(agenda, (found[0], left, middle, end[middle]))

        for k in range(size - 1):
            propose(k, k + 1)
        while agenda:
            _, left, middle, stop = heappop(agenda)
            if end[left] != middle or end[middle] != stop:
                continue
            if limit and ((key ^ (left << 40 | middle << 20 | stop)) * _STEP & _MASK) >> 32 < limit:
                continue
            end[left], end[middle] = stop, 0
            if stop < size:
                before[stop] = left
                propose(left, stop)
            if left:
                propose(before[left], left)
        ids, at = [], 0
        while at < size:
            symbol = unit[at : end[at]]
            found = rank.get(symbol)
            ids.extend([found[1]] if found else [self.bytes[b] for b in symbol.encode()])
            at = end[at]
        return np.array(ids, "<i4").tobytes()


@lru_cache(maxsize=2)
def _vocabulary(name: str) -> Vocabulary:
    return Vocabulary(SparkFiles.get(name))


class Pool:
    """Number sequences laid end to end, of which more can be added."""

    def __init__(self, kind: type):
        self.values, self.starts, self.sizes = np.zeros(1 << 16, kind), np.zeros(1 << 12, np.int64), np.zeros(1 << 12, np.int64)
        self.used = self.count = 0

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        while self.used + len(values) > len(self.values):
            self.values = np.concatenate([self.values, np.zeros_like(self.values)])
        while self.count + len(sizes) > len(self.starts):
            self.starts, self.sizes = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.sizes))
        self.values[self.used : self.used + len(values)] = values
        self.starts[self.count : self.count + len(sizes)] = self.used + np.cumsum(sizes) - sizes
        self.sizes[self.count : self.count + len(sizes)] = sizes
        self.used, self.count = self.used + len(values), self.count + len(sizes)

    def take(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequences numbered ``at``, end to end, and their sizes."""
        sizes = self.sizes[at]
        return self.values[np.repeat(self.starts[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())], sizes


class DropoutEncoder:
    """Encodes texts of one seed and dropout probability.

    Every unit is segmented once without dropout.  A variant whose hashes skip none of
    the merges made there has the same segmentation; only the others are worked out.
    """

    def __init__(self, vocabulary: Vocabulary, seed: int, dropout: float, variants: int):
        self.vocabulary, self.limit, self.variants = vocabulary, int(dropout * (1 << 32)), variants
        self.seed = np.uint64(xxh64_intdigest(b"", seed & _MASK))
        self.cut = (_RUNS if vocabulary.pure else _UNITS).findall
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.units: list[str] = []
        self.hashes = np.zeros(0, np.uint64)
        self.symbols, self.ids, self.merges = Pool(np.int32), Pool(np.int32), Pool(np.uint64)

    def _choose(self, documents: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The variant of each unit, for texts of ``sizes`` units, by document and place."""
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        mixed = np.repeat(documents.astype(np.uint64), sizes) + at.astype(np.uint64) * np.uint64(_STEP)
        return (mix(mixed ^ self.seed) >> np.uint64(32)) % np.uint64(self.variants)

    def _learn(self, units: list[str]) -> None:
        """Number new units and keep their symbols, and the ids and merges of their plain segmentation."""
        self.numbers.update(zip(units, range(len(self.units), len(self.units) + len(units))))
        self.units += units
        self.hashes = np.append(self.hashes, np.array([xxh64_intdigest(unit) for unit in units], np.uint64))
        sizes = np.array([len(unit) for unit in units], np.int64)
        points = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), "<u4")
        symbols = self.vocabulary.symbols[points]
        owner = np.repeat(np.arange(len(units)), sizes)
        alone = sizes > SHORT_CHARS  # long units, and characters written as bytes
        alone[owner[symbols < 0]] = True
        self.symbols.add(symbols[~alone[owner]], np.where(alone, 0, sizes))
        at = np.arange(self.symbols.count - len(units), self.symbols.count)
        ids, counts, row, places = self._advance(at, np.zeros(len(units), np.uint64), 0)
        order = np.argsort(row, kind="stable")
        self.ids.add(ids, counts)
        self.merges.add(places[order], np.bincount(row, minlength=len(units)))

    def _advance(self, units: np.ndarray, keys: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of units under the given keys, end to end, their numbers, and each merge's unit and place; units of like size advance together."""
        sizes = self.symbols.sizes[units]
        order = np.argsort(sizes, kind="stable")
        counts, rows, places, found = np.zeros(len(units), np.int64), [], [], []
        for k in range(0, len(order), TOGETHER):
            some = order[k : k + TOGETHER]
            width = max(1, int(sizes[some[-1]]))
            inside = np.arange(width) < sizes[some][:, None]
            symbols = np.full(inside.shape, -1, np.int64)
            symbols[inside] = self.symbols.take(units[some])[0]
            merged, row, where = self.vocabulary.advance(symbols, sizes[some], keys[some], limit)
            counts[some] = (merged >= 0).sum(axis=1)
            found.append(merged[merged >= 0])
            rows.append(some[row])
            places.append(where)
        made = Pool(np.int32)
        made.add(np.concatenate([*found, np.zeros(0, np.int64)]), counts[order])
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        return made.take(back)[0], counts, np.concatenate([*rows, np.zeros(0, np.int64)]), np.concatenate([*places, np.zeros(0, np.uint64)])

    def batch(self, texts: list[str], documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, end to end, and where each text's begin; a text is led by a space, as the model expects.

        ``documents`` holds a 64-bit hash of each text's document.
        """
        if len(self.units) > CACHE_ENTRIES or self.symbols.used > CACHE_SYMBOLS:
            self._forget()
        split = [self.cut(f" {text}") if text else [] for text in texts]
        sizes = np.array([len(units) for units in split], np.int64)
        units = list(chain.from_iterable(split))
        numbers = list(map(self.numbers.get, units))
        if None in numbers:
            self._learn(list(dict.fromkeys(unit for unit, number in zip(units, numbers) if number is None)))
            numbers = list(map(self.numbers.__getitem__, units))
        at = np.array(numbers, np.int64)
        variants = self._choose(documents, sizes)
        keys = mix(self.hashes[at] + variants * np.uint64(_STEP) ^ self.seed)

        source = Pool(np.int32)  # ids of units that need their own segmentation
        own = np.zeros(len(at), np.int64)
        alone = np.flatnonzero(self.symbols.sizes[at] == 0)
        rare = [np.frombuffer(self.vocabulary.segment(units[k], int(keys[k]), self.limit), "<i4") for k in alone]
        if self.limit:
            places, merges = self.merges.take(at)
            hit = np.concatenate([[0], np.cumsum(skipped(np.repeat(keys, merges), places, self.limit))])
            ends = np.cumsum(merges)
            changed = np.flatnonzero(hit[ends] > hit[ends - merges])
            drawn = at[changed] * self.variants + variants[changed].astype(np.int64)
            _, first, same = np.unique(drawn, return_index=True, return_inverse=True)
            ids, counts, _, _ = self._advance(at[changed[first]], keys[changed[first]], self.limit)
            source.add(ids, counts)
            own[changed] = same + 1
        own[alone] = source.count + 1 + np.arange(len(alone))
        source.add(np.concatenate([*rare, np.zeros(0, np.int32)]), np.array([len(x) for x in rare], np.int64))

        counts = np.where(own > 0, source.sizes[own - 1], self.ids.sizes[at])
        out, mine = np.empty(counts.sum(), np.int32), np.repeat(own > 0, counts)
        out[mine], out[~mine] = source.take(own[own > 0] - 1)[0], self.ids.take(at[own == 0])[0]
        return out, np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(sizes)])]


@lru_cache(maxsize=2)
def _shared_encoder(name: str, seed: int, dropout: float, variants: int) -> DropoutEncoder:
    """One encoder per Python worker: later tasks of the worker find its cache filled."""
    return DropoutEncoder(_vocabulary(name), seed, dropout, variants)


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
    """Texts of several id sequences laid end to end."""
    lengths = vocabulary.lengths[ids]
    ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths)])
    source = np.repeat(vocabulary.starts[ids] - ends[:-1], lengths) + np.arange(ends[-1])
    data, cuts = vocabulary.table[source].tobytes(), ends[bounds]
    return [data[a + 1 : b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]  # without the leading space


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    seed: int,
    dropout: float = 0.1,
    variants: int = 64,
    key: str = "doc_id",
    text: str = "text",
    ids: str = "ids",
    restored: str = "restored",
) -> DataFrame:
    """Add ``ids``, an array of piece ids, and ``restored``, whether they decode to the same text.

    Decoding takes place where the ids were made, so a task needs one Python worker.

    ``variants`` is the number of segmentations drawn for each word under one seed;
    ``key`` and the word's place in the text choose among them.  Null and empty texts
    give an empty array, which restores them.  Columns named like an added one are replaced.
    """
    ship_package(docs.sparkSession)
    name = ship_tokenizer(docs.sparkSession, model_file)

    @F.arrow_udf("ids array<int>, restored boolean")
    def encoded(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = _shared_encoder(name, seed, dropout, variants)
        for texts, documents in parts:
            same, found, bounds = [], [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
            for part in byte_slices(texts, SLICE_BYTES):
                values = part.fill_null("").to_pylist()
                made, cuts = encoder.batch(values, documents.slice(len(same), len(part)).to_numpy())
                same += map(str.__eq__, values, decode_ids(encoder.vocabulary, made, cuts))
                found.append(made)
                bounds.append(bounds[-1][-1] + cuts[1:])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(bounds), pa.int32()), pa.array(np.concatenate(found)))
            yield pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], names=["ids", "restored"])

    made = docs.withColumn("__made", encoded(F.col(text), F.xxhash64(F.col(key))))
    return made.withColumns({ids: F.col("__made.ids"), restored: F.col("__made.restored")}).drop("__made")


def decode_pieces(ids: Column, docs: DataFrame, model_file: str) -> Column:
    """The text of an array of piece ids; exactly the text that was encoded."""
    ship_package(docs.sparkSession)
    name = ship_tokenizer(docs.sparkSession, model_file)

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        texts: list[str] = []
        for k in range(0, len(lists), 500):
            part = lists.slice(k, 500).fill_null([])
            bounds = np.cumsum([0, *part.value_lengths().to_pylist()])
            texts += decode_ids(_vocabulary(name), part.flatten().to_numpy(), bounds)
        return pa.array(texts, pa.string())

    return decoded(ids)
