"""Quality rules on repetition: how much of a text lies in n-grams and lines that occurred before.

Words are runs of anything but ASCII white space.  All texts of a batch are hashed
together with numpy: one running sum over the bytes gives the hash of any word or
line, and a rolling hash joins words to n-grams.  An n-gram can only be repeated
where the n-gram one word shorter is, so each length looks at fewer places than the
one before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm._words import mix
from rivulet.llm.linear import byte_slices
from rivulet.session import ship_package

#: Shortest n-grams counted, and the largest share of a text's characters that repeats of each longer n-gram may hold.
SHORTEST = 3
NGRAM_SHARES = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of characters in repeated lines.
LINE_SHARE = 0.20
#: Fewest words of a text, and the largest percentage of them in repeated three-word windows.
LEAST_WORDS, WINDOW_PERCENT = 50, 50
SYMBOLS = b"#*$%&|<>"

_SPACE, _SYMBOL = (np.isin(np.arange(256), np.frombuffer(some, np.uint8)) for some in (b" \t\n\v\f\r", SYMBOLS))
_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD1342543DE82EF95)


def _powers(base: int) -> np.ndarray:
    steps = np.full(_BLOCK, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE), _powers(_INVERSE)


def range_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit polynomial hashes of byte ranges that follow one another without overlap."""
    edges = np.stack([starts, stops], axis=1).ravel()
    sums, carry, scale = np.zeros(len(edges), np.uint64), np.zeros(1, np.uint64), 1
    ups, up = [], 1
    for lo in range(0, len(data), _BLOCK):
        block = data[lo : lo + _BLOCK]
        running = np.cumsum((block + np.uint64(1)) * _DOWN[: len(block)])
        a, b = np.searchsorted(edges, [lo + 1, lo + len(block) + 1])
        sums[a:b] = carry + running[edges[a:b] - lo - 1] * np.uint64(scale)
        carry = carry + running[-1:] * np.uint64(scale)
        ups.append(up)
        scale, up = scale * pow(_INVERSE, _BLOCK, 1 << 64) % (1 << 64), up * pow(_BASE, _BLOCK, 1 << 64) % (1 << 64)
    sums = sums.reshape(-1, 2)
    raised = np.array(ups or [1], np.uint64)[np.minimum(starts // _BLOCK, max(0, len(ups) - 1))] * _UP[starts % _BLOCK]
    return mix((sums[:, 1] - sums[:, 0]) * raised + (stops - starts).astype(np.uint64))


def repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries share their hash with another of the same text, and which with an earlier one."""
    keys = mix(hashes + owner.astype(np.uint64) * _STEP)
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    np.equal(keys[order[1:]], keys[order[:-1]], out=same[1:-1])
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order] = same[:-1]
    shared[order] = same[:-1] | same[1:]
    return shared, later


def _covered(starts: np.ndarray, length: int, words: int) -> np.ndarray:
    """Which words lie in a window of ``length`` words that begins at one of ``starts``."""
    edges = np.bincount(starts, minlength=words + 1)[: words + 1] - np.bincount(starts + length, minlength=words + 1)[: words + 1]
    return np.cumsum(edges[:-1]) > 0


@dataclass
class Measures:
    """Counts for each text; ``shares`` has a column for each length of ``NGRAM_SHARES``, then one for lines.

    A share is the words' characters in repeats over all characters of the text.
    """

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    shares: np.ndarray


def measure(texts: pa.Array) -> Measures:
    """Measure whole texts; nulls count as texts without words."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    def per_text(at: np.ndarray, amounts: np.ndarray | None = None) -> np.ndarray:
        """Sum of ``amounts`` (or number) of the entries at ascending places ``at`` for each text."""
        sums = np.arange(len(at) + 1) if amounts is None else np.concatenate([[0], np.cumsum(amounts, dtype=np.int64)])
        return np.diff(sums[np.searchsorted(at, offsets)])

    filled = np.zeros(len(data) + 2, bool)
    filled[1:-1] = ~_SPACE[data]
    edge = filled[1:] != filled[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    touching = np.unique(inner[filled[inner] & filled[inner + 1]])  # a word ends and the next text's begins
    starts, stops = np.flatnonzero(edge & filled[1:]), np.flatnonzero(edge & filled[:-1])
    starts, stops = np.sort(np.append(starts, touching)), np.sort(np.append(stops, touching))
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = characters[stops] - characters[starts]
    owner = np.searchsorted(offsets, starts, "right") - 1
    words = len(starts)

    hashes = range_hashes(data, starts, stops)
    at, rolling, repeated_words, shares = np.arange(words), hashes, np.zeros(words, bool), []
    for length in range(2, max(NGRAM_SHARES) + 1):
        fits = at + length <= words
        at, rolling = at[fits], rolling[fits]
        fits = owner[at + length - 1] == owner[at]
        at, rolling = at[fits], rolling[fits] * _STEP + hashes[at[fits] + length - 1]
        if length < SHORTEST:
            continue
        shared, later = repeats(rolling, owner[at])
        if length == SHORTEST:
            repeated_words = _covered(at[shared], length, words)
        if length in NGRAM_SHARES:
            shares.append(per_text(starts, chars * _covered(at[later], length, words)))
        at, rolling = at[shared], rolling[shared]

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_stops = np.append(line_starts[1:], len(data))
    line_stops = line_stops - np.isin(line_stops - 1, breaks)
    first, last = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_stops)
    real = last > first
    line_starts, line_stops, first, last = line_starts[real], line_stops[real], first[real], last[real]
    _, again = repeats(range_hashes(data, line_starts, line_stops), np.searchsorted(offsets, line_starts, "right") - 1)
    line_chars = np.concatenate([[0], np.cumsum(chars)])
    shares.append(per_text(line_starts, (line_chars[last] - line_chars[first]) * again))
    return Measures(
        per_text(starts),
        per_text(starts, chars),
        per_text(np.flatnonzero(_SYMBOL[data])),
        per_text(line_starts, again),
        per_text(starts, repeated_words),
        np.stack(shares, axis=1) / np.maximum(np.diff(characters[offsets]), 1)[:, None],
    )


COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeated_share", "base_failed", "kept"]


def judge_repetition(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of every whole text and whether the rules keep it.

    ``n_dup_lines`` counts lines that equal an earlier one, ``n_repeat_words`` words in
    three-word windows that occur twice or more.  A text fails the base rules
    (``base_failed``) with fewer than 50 words or more than half of them in such
    windows.  Of the others, ``kept`` are those in which repeats hold no more
    characters than ``NGRAM_SHARES`` and ``LINE_SHARE`` allow; the first copy isn't a
    repeat.  ``repeated_share`` is the largest of these shares.  Null and empty texts
    have no words and fail.  Columns named like an added one are replaced.
    """
    ship_package(docs.sparkSession)
    limits = np.array([*NGRAM_SHARES.values(), LINE_SHARE])
    kinds = ["bigint"] * 5 + ["double", "boolean", "boolean"]

    @F.arrow_udf(", ".join(f"{name} {kind}" for name, kind in zip(COLUMNS, kinds)))
    def judged(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            found = [pa.array([], pa.struct([(c, {"bigint": pa.int64(), "double": pa.float64()}.get(k, pa.bool_())) for c, k in zip(COLUMNS, kinds)]))]
            for some in byte_slices(texts):
                m = measure(some)
                failed = (m.n_words < LEAST_WORDS) | (100 * m.n_repeat_words > WINDOW_PERCENT * m.n_words)
                kept = ~failed & (m.shares <= limits).all(axis=1)
                columns = [m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, m.shares.max(axis=1), failed, kept]
                found.append(pa.StructArray.from_arrays([pa.array(c) for c in columns], names=COLUMNS))
            yield pa.concat_arrays(found)

    made = docs.withColumn("__judged", judged(F.col(text)))
    return made.withColumns({name: F.col(f"__judged.{name}") for name in COLUMNS}).drop("__judged")
