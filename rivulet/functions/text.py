"""Tokenisers and string functions as native column expressions.

The tokenisers follow the classic "split a string around regex matches"
rules: separators between tokens give empty tokens, trailing empty tokens
are dropped, a leading empty token is kept, the empty string gives one empty
token and a string made only of separators gives none.  Spark's ``split``
keeps trailing empties, so the trailing run is sliced away.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_WORD_RUN = "[^A-Za-z0-9_]+"          # ASCII \W+: non-ASCII letters are separators
WHITESPACE_CHAR = "[ \\t\\n\\x0B\\f\\r]"   # one of space, tab, LF, VT, FF, CR
POST_WHITESPACE_RUN = "[ \\t\\n\\r\\f]+"   # runs of space, tab, LF, CR, FF
SPACE = " "


def split_dropping_trailing(text: Column, pattern: str) -> Column:
    """Split ``text`` around ``pattern``, dropping trailing empty tokens."""
    parts = F.split(text, pattern, -1)
    last_filled = F.array_max(F.transform(parts, lambda x, i: F.when(x != "", i + 1).otherwise(0)))
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.slice(parts, 1, F.coalesce(last_filled, F.lit(0))))


def word_tokens(text: Column, lower: bool = False) -> Column:
    """Tokens between runs of non-word characters (ASCII letters, digits, '_' are word characters)."""
    if lower:
        text = F.lower(text)
    return split_dropping_trailing(text, NON_WORD_RUN)


def whitespace_tokens(text: Column) -> Column:
    """Tokens between single whitespace characters; adjacent separators give empty tokens."""
    return split_dropping_trailing(text, WHITESPACE_CHAR)


def space_pieces(text: Column) -> Column:
    """Pieces between single spaces, with the trailing-empty rule."""
    return split_dropping_trailing(text, SPACE)


def post_terms(text: Column) -> Column:
    """Lower-cased terms between whitespace runs, empty terms dropped, punctuation kept."""
    return F.filter(F.split(F.lower(text), POST_WHITESPACE_RUN, -1), lambda t: t != "")


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units (a character outside the BMP counts 2)."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")


def string_hash_sql(arg: str, factor: int) -> str:
    """SQL text of the 32-bit polynomial string hash (base 31 over UTF-16 units), times ``factor``.

    Arithmetic stays within BIGINT modulo 2^32, so it is exact and safe under
    ANSI mode; the final value is read back as a signed 32-bit integer.
    """
    return (
        "CAST(pmod(aggregate(regexp_extract_all(hex(encode({a}, 'UTF-16BE')), '.{{4}}', 0), 0L, "
        "(h, u) -> pmod(h * 31 + CAST(conv(u, 16, 10) AS BIGINT), 4294967296L)) * {f} + 2147483648L, "
        "4294967296L) - 2147483648L AS INT)"
    ).format(a=arg, f=int(factor))


def string_hash(text: Column, factor: int = 10) -> Column:
    """Column form of :func:`string_hash_sql`; null text gives null."""
    units = F.regexp_extract_all(F.hex(F.encode(text, "UTF-16BE")), F.lit(".{4}"), 0)
    h = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda acc, u: F.pmod(acc * 31 + F.conv(u, 16, 10).cast("bigint"), F.lit(4294967296)),
    )
    return (F.pmod(h * int(factor) + F.lit(2147483648), F.lit(4294967296)) - F.lit(2147483648)).cast("int")
