"""Rating graph assembly: dense node ids, integer labels, typed edges and graph profiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.columns import scaled_label
from edgeloom.operators import selection
from edgeloom.operators.ranking import Ranked, global_rank, maybe_broadcast
from edgeloom.session import checkpoint_dir

DEFAULT_N_USERS = 50_000

RATES = "rates"
REV_RATES = "rev_rates"


@dataclass
class RatingGraph:
    """Keyed tables of one rating graph; edges join to the maps by node id, never by position."""

    kept: DataFrame  # valid rating rows of the chosen users (userId, movieId, rating, timestamp)
    user_map: DataFrame  # userId, user_node_id (0 .. n_users-1 by ascending userId)
    item_map: DataFrame  # movieId, movie_node_id (0 .. n_items-1 by ascending movieId)
    n_users: int
    n_items: int
    max_rating: float | None

    @property
    def labelled(self) -> DataFrame:
        """Kept rows with their integer label (userId, movieId, rating, label)."""
        return self.kept.select(
            "userId", "movieId", "rating", scaled_label(F.col("rating"), self.max_rating).alias("label")
        )

    @property
    def edges(self) -> DataFrame:
        """One edge per kept row: user_node_id, movie_node_id, label (repeats kept)."""
        users = maybe_broadcast(self.user_map, self.n_users, bytes_per_row=16)
        items = maybe_broadcast(self.item_map, self.n_items, bytes_per_row=16)
        return (
            self.labelled.join(users, "userId")
            .join(items, "movieId")
            .select("user_node_id", "movie_node_id", "label")
        )


def dense_ids(values: DataFrame, key: str, id_col: str) -> Ranked:
    """Dense 0-based ids of the distinct non-NULL values of ``key`` in ascending order."""
    distinct = values.select(key).filter(F.col(key).isNotNull()).distinct()
    ranked = global_rank(distinct, [F.col(key).asc()], rank_col=id_col, start=0)
    return Ranked(ranked.df.select(key, id_col), ranked.count)


def build_graph(
    ratings: DataFrame, n_users: int | None = DEFAULT_N_USERS, by: str = selection.BY_ACTIVITY
) -> RatingGraph:
    """Choose users, keep their valid rows and number the nodes of the graph.

    The chosen users are materialised once (a checkpoint) so the selection shuffles run once. Item ids and the largest rating come from one
    per-item aggregate, so the fact table is scanned once more in total, not once per statistic.
    Kept rows are a scan plus a semi join that every consumer may recompute cheaply.
    """
    valid = selection.valid_ratings(ratings)
    if n_users is None:
        kept = valid
        users = dense_ids(valid.select("userId"), "userId", "user_node_id")
    else:
        chosen = selection.chosen_users(ratings, n_users, by)
        checkpoint_dir(ratings.sparkSession)
        stored = chosen.checkpoint(eager=True)
        # Every chosen user has a valid row, so the user nodes are exactly the chosen users.
        users = dense_ids(stored.select("userId"), "userId", "user_node_id")
        kept = selection.keep_users(valid, stored, n_users)
    per_item = kept.groupBy("movieId").agg(F.max("rating").alias("_top"))
    ranked = global_rank(per_item, [F.col("movieId").asc()], rank_col="movie_node_id", start=0)
    max_rating = ranked.df.agg(F.max("_top")).first()[0]
    return RatingGraph(
        kept=kept,
        user_map=users.df.select("userId", "user_node_id"),
        item_map=ranked.df.select("movieId", "movie_node_id"),
        n_users=users.count,
        n_items=ranked.count,
        max_rating=None if max_rating is None else float(max_rating),
    )


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Each 'rates' edge plus its 'rev_rates' reverse (label NULL); repeats repeat in both."""
    forward = edges.select(
        F.lit(RATES).alias("etype"),
        F.col("user_node_id").alias("src"),
        F.col("movie_node_id").alias("dst"),
        "label",
    )
    reverse = edges.select(
        F.lit(REV_RATES).alias("etype"),
        F.col("movie_node_id").alias("src"),
        F.col("user_node_id").alias("dst"),
        F.lit(None).cast("int").alias("label"),
    )
    return forward.unionByName(reverse)


def homogeneous_nodes(graph: RatingGraph) -> DataFrame:
    """Items then users in one id space: users are offset by the number of item nodes."""
    items = graph.item_map.select(
        F.lit("movie").alias("node_type"),
        F.col("movie_node_id").alias("node_id"),
        F.col("movie_node_id").alias("global_id"),
    )
    users = graph.user_map.select(
        F.lit("user").alias("node_type"),
        F.col("user_node_id").alias("node_id"),
        (F.col("user_node_id") + F.lit(graph.n_items)).alias("global_id"),
    )
    return items.unionByName(users)


def homogeneous_edges(graph: RatingGraph) -> DataFrame:
    """Typed edges in the single id space of :func:`homogeneous_nodes` (users after the items).

    Each edge row yields its 'rates' row (user -> item, label) and its 'rev_rates' row
    (item -> user, label NULL) in one pass over the edges.
    """
    user = F.col("user_node_id") + F.lit(graph.n_items)
    item = F.col("movie_node_id")
    both = F.array(
        F.struct(F.lit(RATES).alias("etype"), user.alias("src"), item.alias("dst"), F.col("label")),
        F.struct(
            F.lit(REV_RATES).alias("etype"),
            item.alias("src"),
            user.alias("dst"),
            F.lit(None).cast("int").alias("label"),
        ),
    )
    return graph.edges.select(F.explode(both).alias("_e")).select(
        "_e.etype", "_e.src", "_e.dst", "_e.label"
    )


def user_identity(graph: RatingGraph) -> DataFrame:
    """Sparse one-hot identity feature of each user node: (size = user count, index = own id)."""
    return graph.user_map.select(
        "user_node_id",
        F.lit(graph.n_users).cast("long").alias("size"),
        F.col("user_node_id").alias("index"),
    )


def node_degrees(edges: DataFrame) -> DataFrame:
    """Degree (edge rows, repeats counted) of every node: node_type, node_id, degree."""
    users = edges.groupBy(F.col("user_node_id").alias("node_id")).agg(
        F.count(F.lit(1)).alias("degree")
    )
    items = edges.groupBy(F.col("movie_node_id").alias("node_id")).agg(
        F.count(F.lit(1)).alias("degree")
    )
    return users.select(F.lit("user").alias("node_type"), "node_id", "degree").unionByName(
        items.select(F.lit("movie").alias("node_type"), "node_id", "degree")
    )


def graph_summary(edges: DataFrame) -> DataFrame:
    """Per node type: nodes, edge rows, least, greatest and mean degree."""
    per_type = node_degrees(edges).groupBy("node_type").agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.sum("degree").alias("n_edges"),
        F.min("degree").alias("min_degree"),
        F.max("degree").alias("max_degree"),
    )
    return per_type.select(
        "node_type",
        "n_nodes",
        F.col("n_edges").cast("long").alias("n_edges"),
        "min_degree",
        "max_degree",
        (F.col("n_edges") / F.col("n_nodes")).alias("avg_degree"),
    )


def degree_histogram(edges: DataFrame) -> DataFrame:
    """How many nodes of each type have each degree that occurs."""
    return (
        node_degrees(edges)
        .groupBy("node_type", "degree")
        .agg(F.count(F.lit(1)).alias("n_nodes"))
    )
