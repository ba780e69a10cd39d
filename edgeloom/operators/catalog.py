"""The raw tables against each other: keys that point nowhere, and free-text tags of the vocabulary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unknown_keys(rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """One row that counts rows, NULL keys, and keys of ``column`` that ``known`` lacks.

    Rows are counted by key before the join, so a frequent key is one row there.
    """
    keys = rows.groupBy(F.col(column).alias("key")).agg(F.count("*").alias("n"))
    found = known.select(F.col(column).alias("known")).distinct()
    missing = F.col("key").isNotNull() & F.col("known").isNull()
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)
    return keys.join(found, F.col("key") == F.col("known"), "left").agg(
        total(F.col("n"), "n_rows"),
        total(F.when(F.col("key").isNull(), F.col("n")), "n_null"),
        total(F.when(missing, F.col("n")), "n_unknown"),
        F.count(F.when(missing, 1)).alias("n_unknown_ids"),
    )


def plain_phrase(text: Column) -> Column:
    """Lower case, with one space for each inner run of white space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"\p{IsWhite_Space}+", " "))


def match_user_tags(user_tags: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``movieId, tagId, n_users``: how many users gave an item a tag of the vocabulary.

    Texts agree by :func:`plain_phrase`; NULL and blank ones match nothing.
    """
    typed = user_tags.select("movieId", "userId", plain_phrase(F.col("tag")).alias("phrase")).where("phrase != ''")
    known = vocabulary.select("tagId", plain_phrase(F.col("tag")).alias("phrase")).where("phrase != ''").distinct()
    return typed.distinct().join(known, "phrase").groupBy("movieId", "tagId").agg(F.countDistinct("userId").alias("n_users"))
