"""Exact, cached use of a public tokenizer file inside tasks.

The pre-tokenizers in use never join what follows a space to what stands before
it, so a text's tokens are the tokens of its space-separated pieces, one after
the other.  Natural text repeats its words, so each batch looks up every different
piece once in a cache, and only new ones go to the tokenizers library.  Where runs of
white space make the cut doubtful, the library gets the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

#: Entries kept by a cache before it starts anew.
CACHE_ENTRIES = 1_000_000
#: Letters and plain signs (no apostrophe, no marks of special tokens) change class only between tokens.
_PLAIN = re.compile(r"[\n!-&(-;=\-{}~A-Za-zÀ-ÖØ-öø-ÿ]*")
_RUNS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[^A-Za-zÀ-ÖØ-öø-ÿ]+")
#: How such white space is split depends on what follows it.
_WIDE = re.compile(r"\s\s")
#: Kinds of bytes in plain pieces: a token never spans two of them, but for a space before it.
_SPACE, _LETTER, _DIGIT, _SIGN, _LINE = range(5)
_KINDS = np.array([_LETTER if b >= 128 or chr(b).isalpha() else _DIGIT if chr(b).isdigit() else {" ": _SPACE, "\n": _LINE}.get(chr(b), _SIGN) for b in range(256)], np.uint8)


def ship_tokenizer(spark: SparkSession, file: str) -> str:
    """Send a tokenizer file to the executors; returns the name they find it by."""
    spark.sparkContext.addFile(file)
    return os.path.basename(file)


@lru_cache(maxsize=4)
def load_tokenizer(name: str):
    """The tokenizer of a file that ``addFile`` has sent to the executors."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PlainWords:
    """Encodes plain pieces of a byte-level tokenizer, whose tokens' ends are known beforehand.

    The library then gets the characters that stand for the bytes, already cut, and has
    only the merges to do.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.merges = Tokenizer(tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\0")
        self.signs = np.zeros(256, "<u4")  # the character that stands for a byte
        for char in filter(_PLAIN.fullmatch, map(chr, range(256))):
            self._note(char)
        self._note(" ")

    def _note(self, char: str) -> None:
        ((signs, _),) = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(char)
        self.signs[list(char.encode())] = list(map(ord, signs))

    @staticmethod
    def fit(tokenizer: Tokenizer) -> bool:
        cut = tokenizer.pre_tokenizer
        return tokenizer.normalizer is None and isinstance(cut, pre_tokenizers.ByteLevel) and cut.use_regex and not cut.add_prefix_space

    def ids(self, text: str) -> np.ndarray:
        """Token ids of plain pieces, each with a space before it."""
        data = np.frombuffer(text.encode(), np.uint8)
        kinds = _KINDS[data]
        cuts = np.flatnonzero((kinds[1:] != kinds[:-1]) & (kinds[:-1] != _SPACE)) + 1
        (found,) = self.merges.encode_batch_fast([np.insert(self.signs[data], cuts, 0).tobytes().decode("utf-32-le")], add_special_tokens=False)
        return np.array(found.ids, "<u4")


class Encoder:
    """Encodes texts as the library would, without begin, end or padding tokens."""

    def __init__(self, name: str):
        self.tokenizer = load_tokenizer(name)
        self.pieces: dict[str, bytes | None] = {}  # ids of a piece with the space before it
        self.runs: dict[str, bytes] = {}  # ids of a run of letters or of signs
        self.spaced = np.zeros(self.tokenizer.get_vocab_size(), bool)  # tokens that begin with a space
        self.spaced[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True
        self.plain = PlainWords(self.tokenizer) if PlainWords.fit(self.tokenizer) else None

    def whole(self, text: str) -> bytes:
        """Token ids by a single call of the library."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def batch(self, texts: list[str]) -> list[bytes]:
        """Token ids of each whole text as little-endian unsigned 32-bit integers."""
        if not texts:
            return []
        if len(self.pieces) > CACHE_ENTRIES:
            self.pieces.clear()
        if len(self.runs) > CACHE_ENTRIES:
            self.runs.clear()
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        firsts = split.offsets.to_numpy()
        words = split.flatten().dictionary_encode()
        pieces = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self.pieces.get, pieces))
        missing = [k for k, ids in enumerate(known) if ids is None]
        self._learn({pieces[k] for k in missing}.difference(self.pieces))
        for k in missing:
            known[k] = self.pieces[pieces[k]]
        places = words.indices.to_numpy().astype(np.int64)  # of each word's ids in ``known``
        heads = [self._cut("", pieces[k]) for k in places[firsts[:-1]]]
        self._learn_runs({run for head in heads if head for run in head})
        places[firsts[:-1]] = len(known) + np.arange(len(texts))
        missing += range(len(known), len(known) + len(texts))
        known += [b"".join(map(self.runs.__getitem__, head)) if head else None for head in heads]

        doubtful = np.zeros(len(known), bool)
        for k in missing:
            if known[k] is None:
                doubtful[k], known[k] = True, b""
        doubtful = np.logical_or.reduceat(doubtful[places], firsts[:-1])
        ends = np.cumsum(np.fromiter(map(len, known), np.int64, len(known)) // 4)
        sizes = np.diff(ends, prepend=0)[places]
        bounds = np.append(0, np.cumsum(sizes))
        ids = np.frombuffer(b"".join(known), "<u4")[np.arange(bounds[-1]) + np.repeat(ends[places] - bounds[1:], sizes)]
        bounds = bounds[firsts]
        return [self.whole(text) if unsure else ids[a:b].tobytes() for text, unsure, a, b in zip(texts, doubtful, bounds, bounds[1:])]

    def _learn(self, pieces: set[str]) -> None:
        """Cache the ids of all pieces; None where only the whole text can tell."""
        joined = self._learn_joined(pieces) if self.spaced.any() else {}
        cuts = {piece: self._cut(" ", piece) for piece in pieces if piece not in joined}
        self._learn_runs({run for cut in cuts.values() if cut for run in cut})
        run = self.runs.__getitem__
        self.pieces.update(joined)
        self.pieces.update((piece, b"".join(map(run, cut)) if cut else None) for piece, cut in cuts.items())

    def _learn_joined(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of pieces encoded as one text; a token that begins with a space begins a piece."""
        inner = [piece for piece in pieces if piece and piece.strip() == piece and "<|" not in piece]
        plain = [piece for piece in inner if _PLAIN.fullmatch(piece) and not _WIDE.search(piece)] if self.plain else []
        rest = list(set(inner).difference(plain)) if plain else inner
        found = self._divided(plain, self.plain.ids) if plain else {}
        return found | self._divided(rest, self._joined_ids) if rest else found

    def _joined_ids(self, text: str) -> np.ndarray:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, "<u4")

    def _divided(self, pieces: list[str], encode: Callable[[str], np.ndarray]) -> dict[str, bytes]:
        ids = encode(" " + " ".join(pieces))
        starts = (4 * np.flatnonzero(self.spaced[ids])).tolist()
        if len(starts) != len(pieces):
            return {}
        data = ids.tobytes()
        return {piece: data[a:b] for piece, a, b in zip(pieces, starts, [*starts[1:], len(data)])}

    def _learn_runs(self, runs: set[str]) -> None:
        """Cache the ids of all runs."""
        new = list(runs.difference(self.runs))
        if new:  # one call for all; the library says which ids belong to which run
            found = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            bounds = 4 * np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(new) + 1))
            self.runs.update((run, ids[a:b]) for run, a, b in zip(new, bounds, bounds[1:]))

    @staticmethod
    def _cut(lead: str, piece: str) -> list[str] | None:
        """Runs that make up ``lead + piece``; None if white space meets a space, or stands at an end."""
        if not piece or piece[0].isspace() or piece[-1].isspace():
            return None
        first, *rest = _RUNS.findall(piece) if _PLAIN.fullmatch(piece) and not _WIDE.search(piece) else [piece]
        return [lead + first, *rest]


@lru_cache(maxsize=2)
def shared_encoder(name: str) -> Encoder:
    """One encoder per Python worker: later tasks of the worker find its cache filled."""
    return Encoder(name)
