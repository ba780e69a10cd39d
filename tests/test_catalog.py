"""Keys that point nowhere and free-text tags of the vocabulary, on small hand-made rows."""

from __future__ import annotations

from edgeloom.operators.catalog import match_user_tags, unknown_keys


def test_user_tags_match_whatever_their_case_and_white_space(spark):
    typed = [
        (1, 10, "Space  Opera"), (1, 10, "space opera"), (2, 10, " SPACE opera\n"),
        (3, 10, "space-opera"), (4, 11, None), (5, 11, " \t"), (6, 12, "space opera"),
    ]
    tags = spark.createDataFrame(typed, "userId bigint, movieId bigint, tag string")
    known = spark.createDataFrame([(7, "space opera"), (8, "Space Opera "), (9, "")], "tagId bigint, tag string")
    found = {tuple(r) for r in match_user_tags(tags, known).collect()}
    assert found == {(10, 7, 2), (10, 8, 2), (12, 7, 1), (12, 8, 1)}


def test_unknown_keys_counts_rows_and_distinct_keys(spark):
    rows = spark.createDataFrame([(1,), (1,), (2,), (2,), (3,), (None,)], "key bigint")
    known = spark.createDataFrame([(1,), (1,), (None,)], "id bigint").withColumnRenamed("id", "key")
    assert tuple(unknown_keys(rows, "key", known).first()) == (6, 1, 3, 2)
    assert tuple(unknown_keys(rows.where("false"), "key", known).first()) == (0, 0, 0, 0)
    assert tuple(unknown_keys(rows, "key", known.where("false")).first()) == (6, 1, 5, 3)
