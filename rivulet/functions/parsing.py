"""Strict field checks used by the feed decoders.

All checks are native Spark expressions so that decoding stays inside
whole-stage code generation.  Patterns use ``\\A`` and ``\\z`` because Java's
``$`` also matches before a trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_INT = r"\A-?[0-9]+\z"
PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"


def field(parts: Column, i: int) -> Column:
    """The i-th (0-based) element of a split, null when the array is shorter."""
    return F.get(parts, i)


def plain_int(text: Column, spark_type: str) -> Column:
    """``text`` as ``spark_type`` when it is a plain integer that fits, else null."""
    return F.when(text.rlike(PLAIN_INT), text.try_cast(spark_type))


def plain_decimal(text: Column) -> Column:
    """``text`` as a double when it is a plain decimal number, else null."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))
