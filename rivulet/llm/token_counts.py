"""Token counts of whole documents, huge ones included.

A huge document is encoded in overlapping chunks with offsets.  A pre-token end
that two neighbouring chunks share is a proven cut: the tokenizer works from left
to right, so from there on both chunks see the same text in the same state.  The
first chunk's tokens are kept up to the cut and the second's from it.  If an
overlap holds no common cut, it is doubled and the chunk encoded again, up to the
end of the text if need be.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm._encode import shared_encoder, ship_tokenizer
from rivulet.session import ship_package

#: Characters that decide where a pre-token ends, special tokens included, stay this far from a chunk's end.
MARGIN = 32


def _encoded(tokenizer, text: str, start: int, stop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, start offsets, and pre-token ends of ``text[start:stop]``, in positions of the whole text."""
    found = tokenizer.encode(text[start:stop], add_special_tokens=False)
    offsets = np.array(found.offsets, np.int64).reshape(-1, 2) + start
    words = np.array([-1 if w is None else w for w in found.word_ids], np.int64)
    last = np.append(words[1:] != words[:-1], True)[: len(words)]
    return np.array(found.ids, np.int64), offsets[:, 0], offsets[last, 1]


def spliced_ids(tokenizer, text: str, chunk: int, overlap: int) -> np.ndarray:
    """Token ids of ``text``, encoded ``chunk`` characters at a time."""
    parts, start, cut, size = [], 0, 0, overlap
    ids, begins, ends = _encoded(tokenizer, text, start, start + chunk + size)
    while start + chunk + size < len(text):
        following = start + chunk
        after = _encoded(tokenizer, text, following, following + chunk + overlap)
        common = np.intersect1d(ends, after[2])
        common = common[(common > max(cut, following)) & (common <= start + chunk + size - MARGIN)]
        if not len(common):
            size *= 2
            ids, begins, ends = _encoded(tokenizer, text, start, start + chunk + size)
            continue
        parts.append(ids[(begins >= cut) & (begins < common[0])])
        start, cut, size, (ids, begins, ends) = following, int(common[0]), overlap, after
    return np.concatenate([*parts, ids[begins >= cut]])


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    huge: int = 32_768,
    overlap: int = 256,
    limit: int = 2048,
) -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) to each row.

    Counts are those of the library for the whole text, without begin, end or
    added special tokens; null texts count as empty.  Texts of more than ``huge``
    characters are encoded in overlapping chunks of that size.  Columns of these
    names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    name = ship_tokenizer(spark, tokenizer_file)

    @F.arrow_udf("bigint")
    def tokens(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared_encoder(name)
        for texts in parts:
            counts = np.zeros(len(texts), np.int64)
            short = []
            for i, value in enumerate(texts.to_pylist()):
                if value and len(value) > huge:
                    counts[i] = len(spliced_ids(encoder.tokenizer, value, huge, overlap))
                elif value:
                    short.append((i, value))
            for k in range(0, len(short), 1000):
                group = short[k : k + 1000]
                for (i, _), ids in zip(group, encoder.batch([value for _, value in group])):
                    counts[i] = len(ids) // 4
            yield pa.array(counts)

    return docs.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long"),
            "n_tokens": tokens(F.col(text)),
        }
    ).withColumn("over_limit", F.col("n_tokens") > limit)
