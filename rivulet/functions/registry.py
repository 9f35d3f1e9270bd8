"""Named functions for SQL users.

* ``hash_code(text)``         - scalar: 32-bit polynomial string hash times a factor
* ``split_pieces(text)``      - scalar returning the (piece_pos, word, length) rows of a
                                space split as an array, for ``LATERAL inline(...)``
* ``split_table(text)``       - the same rows as a table function, for ``LATERAL split_table(x)``
* ``weighted_avg_final(v, w)``- integer weighted average from native partial sums
* ``weighted_avg(v, w)``      - grouped aggregate form for small groups

The scalar ones are SQL functions: Spark inlines their bodies into the plan,
so they run as native expressions.  ``split_table`` and ``weighted_avg`` run
Python and are provided for compatibility with code that expects a table
function or an aggregate function object; plans in this library use the
native forms.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf

from rivulet.functions.text import SPACE, string_hash_sql
from rivulet.session import ship_package


def register_string_hash(spark: SparkSession, name: str = "hash_code", factor: int = 10) -> str:
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(v STRING) RETURNS INT RETURN {string_hash_sql('v', factor)}"
    )
    return name


SPLIT_PIECES_BODY = (
    "transform("
    "  CASE WHEN v = '' THEN array('') ELSE slice(split(v, '{sep}', -1), 1, coalesce(array_max("
    "    transform(split(v, '{sep}', -1), (x, i) -> IF(x <> '', i + 1, 0))), 0)) END,"
    "  (w, i) -> named_struct('piece_pos', i + 1, 'word', w,"
    "                         'length', CAST(octet_length(encode(w, 'UTF-16BE')) / 2 AS INT)))"
)


def register_split_pieces(spark: SparkSession, name: str = "split_pieces") -> str:
    body = SPLIT_PIECES_BODY.format(sep=SPACE)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(v STRING) "
        f"RETURNS ARRAY<STRUCT<piece_pos: INT, word: STRING, length: INT>> RETURN {body}"
    )
    return name


def register_split_table(spark: SparkSession, name: str = "split_table") -> str:
    from pyspark.sql.functions import udtf

    ship_package(spark)

    @udtf(returnType="piece_pos int, word string, length int")
    class SplitTable:
        def eval(self, text):
            if text is None:
                return
            pieces = text.split(" ")
            if text != "":
                while pieces and pieces[-1] == "":
                    pieces.pop()
            for i, w in enumerate(pieces):
                yield i + 1, w, len(w.encode("utf-16-le")) // 2

    spark.udtf.register(name, SplitTable)
    return name


def register_weighted_avg(spark: SparkSession, final_name: str = "weighted_avg_final",
                          agg_name: str = "weighted_avg") -> tuple[str, str]:
    """Register the weighted-average finaliser and the grouped aggregate.

    ``weighted_avg_final(sum(v * w), sum(w))`` keeps Spark's partial
    aggregation; ``weighted_avg(v, w)`` ships each group to one Python call.
    Division truncates toward zero; a zero weight sum gives null.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {final_name}(value_sum BIGINT, weight_sum BIGINT) RETURNS BIGINT "
        "RETURN CASE WHEN weight_sum = 0 THEN NULL ELSE value_sum DIV weight_sum END"
    )

    @pandas_udf("bigint")
    def weighted_avg(v: pd.Series, w: pd.Series) -> float:
        ok = v.notna() & w.notna()
        num = int((v[ok].astype("int64") * w[ok].astype("int64")).sum())
        den = int(w[ok].astype("int64").sum())
        if den == 0:
            return None
        q = abs(num) // abs(den)
        return q if (num >= 0) == (den > 0) else -q

    ship_package(spark)
    spark.udf.register(agg_name, weighted_avg)
    return final_name, agg_name
