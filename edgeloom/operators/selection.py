"""User selection: activity statistics, top users, the lowest-id rule and the row filter.

Statistics use distinct (user, item) pairs of the valid rating rows; the rating rows kept for the
graph keep their repeats. Every aggregate is a partial + final hash aggregation, so a hot user or
item is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.columns import valid_rating_row
from edgeloom.operators.ranking import maybe_broadcast, top_n
from edgeloom.session import cut_lineage

BY_ACTIVITY = "activity"
BY_ID = "id"


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows the ingest accepts: ids present, rating one of 0.5 .. 5.0 in half steps."""
    return ratings.filter(valid_rating_row(F.col("userId"), F.col("movieId"), F.col("rating")))


def distinct_pairs(ratings: DataFrame) -> DataFrame:
    """Distinct (userId, movieId) of valid rows, whatever the rating or timestamp."""
    return valid_ratings(ratings).select("userId", "movieId").distinct()


def item_popularity(pairs: DataFrame) -> DataFrame:
    """Per item, the number of distinct users that rated it (``watched``)."""
    return pairs.groupBy("movieId").agg(F.count(F.lit(1)).alias("watched"))


def user_activity_sums(pairs: DataFrame) -> DataFrame:
    """Per user: n = distinct items, popularity_sum = summed popularity of those items (exact).

    The item table is stored and its size checked: it is broadcast if small. Otherwise both sides
    of the join come straight from a shuffle, where adaptive execution splits a popular item.
    """
    pop = cut_lineage(item_popularity(pairs))
    return (
        pairs.join(maybe_broadcast(pop, pop.count(), bytes_per_row=16), "movieId")
        .groupBy("userId")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("watched").alias("popularity_sum"))
    )


def user_activity(pairs: DataFrame) -> DataFrame:
    """Per user: n distinct items rated and fame = mean popularity of those items."""
    sums = user_activity_sums(pairs)
    return sums.select("userId", "n", (F.col("popularity_sum") / F.col("n")).alias("fame"))


def top_users(ratings: DataFrame, n_users: int | None) -> DataFrame:
    """The ``n_users`` most active users with their 1-based rank; all users when None.

    Order: n descending, fame descending, userId ascending. Within one n, fame order equals the
    order of the exact integer popularity sum, so ties are decided without floating error.
    """
    sums = user_activity_sums(distinct_pairs(ratings))
    order = [F.col("n").desc(), F.col("popularity_sum").desc(), F.col("userId").asc()]
    ranked = top_n(sums, order, n_users)
    return ranked.select("userId", F.col("rank").cast("int").alias("rank"))


def low_id_users(ratings: DataFrame, n_users: int | None) -> DataFrame:
    """Compatibility rule: the ``n_users`` smallest user ids of valid rows, ranked from 1."""
    users = valid_ratings(ratings).select("userId").distinct()
    ranked = top_n(users, [F.col("userId").asc()], n_users)
    return ranked.select("userId", F.col("rank").cast("int").alias("rank"))


def chosen_users(ratings: DataFrame, n_users: int | None, by: str = BY_ACTIVITY) -> DataFrame:
    """Users kept by rule ``by`` ('activity' or 'id')."""
    if by == BY_ACTIVITY:
        return top_users(ratings, n_users)
    if by == BY_ID:
        return low_id_users(ratings, n_users)
    raise ValueError(f"unknown user selection rule {by!r}")


def keep_users(rows: DataFrame, users: DataFrame | None, n_users: int | None) -> DataFrame:
    """Rows whose userId is in ``users`` (a semi join); ``users`` None keeps every row.

    With a bounded ``n_users`` the chosen set is broadcast; otherwise the semi join shuffles on
    userId and adaptive execution splits the partition of a hot user.
    """
    if users is None:
        return rows
    side = maybe_broadcast(users.select("userId"), n_users, bytes_per_row=16)
    return rows.join(side, "userId", "left_semi")


def filter_active_users(
    ratings: DataFrame, n_users: int | None, by: str = BY_ACTIVITY
) -> DataFrame:
    """Valid rating rows of the chosen users, all four columns unchanged, repeats kept."""
    valid = valid_ratings(ratings)
    if n_users is None:
        return valid
    return keep_users(valid, chosen_users(ratings, n_users, by), n_users)


def duplicate_pairs_report(ratings: DataFrame) -> DataFrame:
    """(userId, movieId) pairs with two or more rows: row count, distinct ratings, time span."""
    rows = ratings.filter(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
    usable = F.when(F.col("rating").isNotNull() & ~F.isnan("rating"), F.col("rating"))
    return (
        rows.groupBy("userId", "movieId")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(usable).alias("n_ratings"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def selection_coverage(ratings: DataFrame, n_users: int | None) -> DataFrame:
    """Graph size kept by each user rule: users, items, rating rows and distinct pairs."""
    parts = []
    for rule in (BY_ACTIVITY, BY_ID):
        kept = filter_active_users(ratings, n_users, by=rule)
        # Collapse to pairs first (partial aggregation), so the distinct counts run on pairs.
        pairs = kept.groupBy("userId", "movieId").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            pairs.agg(
                F.count_distinct("userId").alias("n_users_kept"),
                F.count_distinct("movieId").alias("n_items"),
                F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("n_edges"),
                F.count(F.lit(1)).alias("n_pairs"),
            ).select(F.lit(rule).alias("rule"), "*")
        )
    return parts[0].unionByName(parts[1])
