"""Word jobs over lines of text: tokens and counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions import text as tx

TOKENIZERS = {
    "cased": lambda c: tx.word_tokens(c, lower=False),
    "lower": lambda c: tx.word_tokens(c, lower=True),
    "whitespace": tx.whitespace_tokens,
    "post": tx.post_terms,
}


def tokenize(lines: DataFrame, keep: Sequence[str], text_col: str = "value", mode: str = "cased",
             pos_col: str = "token_pos", token_col: str = "token") -> DataFrame:
    """One row per token: the ``keep`` columns, the 1-based position and the token."""
    arr = TOKENIZERS[mode](F.col(text_col))
    exploded = lines.select(*keep, F.posexplode(arr).alias("_pos", token_col))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias(pos_col), token_col)


def word_counts(tokens: DataFrame, token_col: str = "token", count_col: str = "n") -> DataFrame:
    """Occurrences per distinct token; Spark combines counts map-side before the shuffle."""
    return tokens.groupBy(F.col(token_col).alias("word")).agg(F.count(F.lit(1)).alias(count_col))
