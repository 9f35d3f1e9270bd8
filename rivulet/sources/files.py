"""File sources and sinks: text lines, delimited text and registered CSV tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every text file below ``path``; the column is ``value``."""
    return spark.read.text(path)


def write_text(df: DataFrame, path: str, column: str | Column = "value", single_file: bool = False) -> None:
    """Write one column as UTF-8 text lines, replacing whatever ``path`` held."""
    out = df.select(column)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").text(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", line_sep: str = "\n", mode: str = "overwrite",
                    single_file: bool = False) -> None:
    """Write rows as delimited text without a header.

    Nulls are written as empty fields; NaN and infinities as ``NaN``,
    ``Infinity`` and ``-Infinity``, which the reader accepts back.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode)
        .option("sep", sep)
        .option("lineSep", line_sep)
        .option("header", "false")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   line_sep: str | None = None, fail_fast: bool = True) -> DataFrame:
    """Read delimited text with a declared schema; malformed lines fail the read by default."""
    reader = (spark.read.schema(schema)
              .option("sep", sep)
              .option("header", "false")
              .option("nullValue", "")
              .option("nanValue", "NaN")
              .option("positiveInf", "Infinity")
              .option("negativeInf", "-Infinity")
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false")
              .option("mode", "FAILFAST" if fail_fast else "PERMISSIVE"))
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.csv(path)


def create_csv_table(spark: SparkSession, name: str, columns: str, path: str, sep: str = ",") -> str:
    """Declare a CSV table over ``path`` so that SQL can ``INSERT INTO`` it."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING csv "
        f"OPTIONS (path '{path}', sep '{sep}', header 'false', "
        "ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')"
    )
    return name
