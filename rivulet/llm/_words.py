"""Hashes of all words of many texts at once, with numpy.

Inside a block of bytes, one running sum of ``byte * B^-position`` gives the
polynomial hash of any byte range by a subtraction and a multiplication, so the
cost is a few array operations per byte and none per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes hashed together.  A longer run without a separator is cut here.
BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15

SPACE, WORD, SYMBOL = 0, 1, 2
#: Letters, digits and all bytes of non-ASCII characters make words; other printable ASCII makes symbols.
KIND = np.array([WORD if b >= 128 or chr(b).isalnum() else SYMBOL if 32 < b < 127 else SPACE for b in range(256)], np.uint8)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    if not _powers:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(BLOCK + 1, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def _blocks(offsets: np.ndarray, data: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of at most BLOCK bytes that end between texts, or between words of a longer text."""
    out, at, end = [], int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = int(offsets[np.searchsorted(offsets, at + BLOCK, "right") - 1])
        if stop <= at:  # a text longer than a block
            stop = at + BLOCK
            gaps = np.flatnonzero(KIND[data[at:stop]] == SPACE)
            stop = at + int(gaps[-1]) + 1 if len(gaps) else stop
        out.append((at, stop))
        at = stop
    return out


def hashed_words(texts: pa.Array, symbols: bool = False, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased (A-Z) words of ``texts``, and where each text's words begin.

    ``texts`` holds strings or bytes; nulls have no words.  With ``symbols``, runs
    of punctuation count as words too.  ``prefixes`` adds a column for each length:
    the hash of the word's first so many bytes.  The result has shape (words, 1 +
    len(prefixes)), and ``bounds`` has one entry more than there are texts.
    """
    texts = pa.array(texts) if not isinstance(texts, pa.Array) else texts
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    up, down = _power_tables()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8) if len(texts) else np.zeros(0, np.uint8)
    hashes, places = [np.zeros((0, 1 + len(prefixes)), np.uint64)], [np.zeros(0, np.int64)]
    for lo, hi in _blocks(offsets, data):
        block = data[lo:hi]
        kind = KIND[block]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((LOWER[block] + np.uint64(1)) * down[: len(block)], out=sums[1:])
        edge = np.empty(len(block) + 1, bool)
        edge[0] = edge[-1] = True
        np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
        inner = offsets[np.searchsorted(offsets, lo) : np.searchsorted(offsets, hi, "right")]
        edge[inner - lo] = True
        edges = np.flatnonzero(edge)
        start, stop = edges[:-1], edges[1:]
        keep = kind[start] != SPACE if symbols else kind[start] == WORD
        start, stop = start[keep], stop[keep]
        columns = [stop] + [np.minimum(stop, start + n) for n in prefixes]
        hashes.append(np.stack([mix((sums[e] - sums[start]) * up[start] + np.uint64(k)) for k, e in enumerate(columns)], axis=1))
        places.append(start + lo)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)
