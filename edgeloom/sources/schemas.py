"""Declared schemas of the raw tables and of the stored graph tables.

Every reader in the library uses one of these; nothing is inferred, so a scan never costs an extra
pass and a type never drifts between runs.
"""

from pyspark.sql import types as T

RATINGS = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

GENOME_SCORES = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("tagId", T.LongType()),
        T.StructField("relevance", T.DoubleType()),
    ]
)

GENOME_TAGS = T.StructType(
    [
        T.StructField("tagId", T.LongType()),
        T.StructField("tag", T.StringType()),
    ]
)

MOVIES = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

LINKS = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("imdbId", T.LongType()),
        T.StructField("tmdbId", T.LongType()),
    ]
)

USER_TAGS = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

EDGES = T.StructType(
    [
        T.StructField("user_node_id", T.LongType()),
        T.StructField("movie_node_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
    ]
)

USER_MAP = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("user_node_id", T.LongType()),
    ]
)

ITEM_MAP = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("movie_node_id", T.LongType()),
    ]
)

ITEM_FEATURES = T.StructType(
    [
        T.StructField("movie_node_id", T.LongType()),
        T.StructField("tagId", T.LongType()),
        T.StructField("relevance", T.DoubleType()),
    ]
)

RAW_TABLES = {
    "ratings": RATINGS,
    "genome_scores": GENOME_SCORES,
    "genome_tags": GENOME_TAGS,
    "movies": MOVIES,
    "links": LINKS,
    "tags": USER_TAGS,
}
