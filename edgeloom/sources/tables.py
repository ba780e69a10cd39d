"""Readers of the raw tables with their declared schemas (parquet or delimited text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from edgeloom.sources import schemas


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base`` (one parquet dataset per table)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet scan with a declared schema: column pruning and filters reach the scan."""
    return spark.read.schema(schema).parquet(path)


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = "|", header: bool = True
) -> DataFrame:
    """Delimited-text scan with declared types (no inference pass)."""
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One of the raw tables (ratings, genome_scores, genome_tags, movies, links, tags)."""
    return read_parquet(spark, table_path(base, name), schemas.RAW_TABLES[name])


def scan_ratings(spark: SparkSession, base: str) -> DataFrame:
    return read_raw(spark, base, "ratings")


def scan_genome_scores(spark: SparkSession, base: str) -> DataFrame:
    return read_raw(spark, base, "genome_scores")


def scan_genome_tags(spark: SparkSession, base: str) -> DataFrame:
    return read_raw(spark, base, "genome_tags")


def scan_movies(spark: SparkSession, base: str) -> DataFrame:
    return read_raw(spark, base, "movies")


def scan_links(spark: SparkSession, base: str) -> DataFrame:
    return read_raw(spark, base, "links")


def scan_user_tags(spark: SparkSession, base: str) -> DataFrame:
    return read_raw(spark, base, "tags")
