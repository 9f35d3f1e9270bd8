"""Decoded feed tables shared by the queries of one application.

Decoding a raw feed (parsing, validation, removing redelivered copies) is
done once per application and state of the input table: the typed rows are written below
the checkpoint folder and every query reads them back.  Several branches of
one plan (an as-of join reads both feeds twice) then scan a narrow typed table
instead of repeating the decode and its de-duplication shuffle, and the
written table cuts the lineage, so a lost executor recomputes from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rivulet.session import work_dir
from rivulet.sources.tables import table_stamp

_TABLES: dict[tuple, str] = {}


def materialized(spark: SparkSession, root: str, table: str, build: Callable[[], DataFrame]) -> DataFrame:
    """``build()``, made from input ``table``, written once and read back until that table changes."""
    key = (spark.sparkContext.applicationId, root, table, table_stamp(spark, root, table))
    path = _TABLES.get(key)
    if path is None:
        path = work_dir(spark, f"decoded-{table}")
        df = build()
        df.write.mode("overwrite").parquet(path)
        _TABLES[key] = path
        return spark.read.schema(df.schema).parquet(path)
    return spark.read.parquet(path)
