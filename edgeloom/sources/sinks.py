"""Delimited-text sink and the pandas-style table interface."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from edgeloom.sources.tables import read_delimited


def write_delimited(df: DataFrame, path: str, sep: str = "|", mode: str = "errorifexists") -> None:
    """Text with a header line and separator ``sep``; NULL stays empty.

    An existing ``path`` is an error unless the caller asks for ``mode="overwrite"``.
    """
    df.write.mode(mode).option("header", True).option("sep", sep).csv(path)


def delimited_roundtrip(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    schema: T.StructType,
    sep: str = "|",
    mode: str = "errorifexists",
) -> DataFrame:
    """Write ``df`` as delimited text and read it back with declared types (matched by value)."""
    write_delimited(df, path, sep, mode)
    return read_delimited(spark, path, schema, sep=sep, header=True)


def pandas_api_roundtrip(df: DataFrame) -> DataFrame:
    """Through the distributed pandas-style frame and back, keeping NULL, NaN and microseconds.

    The frame is built without a default index (``distributed-sequence`` would rank every row on
    one partition at scale); the conversion back keeps the original Spark columns and types.
    """
    psdf = df.pandas_api(index_col=None)
    back = psdf.to_spark()
    return back.select(*[back[c].cast(f.dataType).alias(c) for c, f in zip(df.columns, df.schema.fields)])
