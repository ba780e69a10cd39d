"""Seed batches and k-hop neighbourhoods of user batches, full or with fan-out limits.

All sampling is keyed by ``batch_id``: a hop joins the batch's frontier with the distinct graph
pairs, so the work is per batch and node, never per seed path. Fan-out draws choose seeded
positions in each node's list of neighbours and look only those up, so that a hub costs no more
than any other node.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.columns import hash_long
from edgeloom.operators.ranking import global_rank, maybe_broadcast
from edgeloom.session import cut_lineage

DEFAULT_BATCH_SIZE = 512
DEFAULT_SAMPLE_BATCH_SIZE = 100
# Fan-out per hop for each drawing node type: users draw items, items draw users.
DEFAULT_FANOUT = {"user": [1, 30], "movie": [30, 1]}

USER_KEY, ITEM_KEY = "user_node_id", "movie_node_id"


def graph_pairs(edges: DataFrame) -> DataFrame:
    """Distinct (user_node_id, movie_node_id) of the edges."""
    return edges.select(USER_KEY, ITEM_KEY).distinct()


def seed_batches(seeds: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """batch_id = floor(position / batch_size) of each seed in ascending user_node_id."""
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    ranked = global_rank(seeds.select(USER_KEY).distinct(), [F.col(USER_KEY).asc()], "_r", 0)
    return ranked.df.select(
        USER_KEY, F.floor(F.col("_r") / F.lit(batch_size)).cast("long").alias("batch_id")
    )


def khop_batch_edges(pairs: DataFrame, batches: DataFrame) -> DataFrame:
    """Every graph pair whose item is rated by one of the batch's seeds, per batch.

    (batch, item) of hop 1 are distinct and pairs are distinct, so the join output has no
    repeated rows and needs no final ``distinct``.
    """
    hop1 = pairs.join(batches, USER_KEY).select("batch_id", ITEM_KEY).distinct()
    return hop1.join(pairs, ITEM_KEY).select("batch_id", USER_KEY, ITEM_KEY)


def khop_batch_sizes(khop: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch: seeds, distinct pairs, distinct users and items of its two-hop neighbourhood."""
    seeds = batches.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_seeds"))
    sizes = khop.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.count_distinct(USER_KEY).alias("n_users"),
        F.count_distinct(ITEM_KEY).alias("n_items"),
    )
    return seeds.join(sizes, "batch_id", "left").select(
        "batch_id",
        "n_seeds",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_edges", "n_users", "n_items")],
    )


def draw_positions(n: Column, size: Column, draw: Callable[[Column], Column]) -> Column:
    """``n`` different positions from 0 to ``size`` - 1, every such set as likely; ``n`` is from 1 to ``size``.

    ``draw`` gives a pseudo-random whole number for each k. Position k, from ``size - n`` on, adds a
    random one up to k, or k itself where that one is chosen already.
    """

    def add(chosen: Column, k: Column) -> Column:
        position = F.pmod(draw(k), k + 1)
        return F.array_append(chosen, F.when(F.array_contains(chosen, position), k).otherwise(position))

    return F.aggregate(F.sequence(size - n, size - 1), F.array().cast("array<bigint>"), add)


def fanout_sample(
    pairs: DataFrame,
    batches: DataFrame,
    seed: int,
    fanout: dict[str, list[int]] | None = None,
) -> DataFrame:
    """Hop-by-hop sample without replacement: each frontier node draws min(limit, degree) pairs.

    The pairs are numbered in the order of the drawing node, so a node's neighbours are a range of
    numbers, and the drawn ones are found by a join on the number.
    Hop 1 starts from the seed users; the frontier of hop h+1 is the nodes first reached at hop
    h. Output: batch_id, hop, user_node_id, movie_node_id.
    """
    fan = fanout or DEFAULT_FANOUT
    hops = max(len(v) for v in fan.values())
    frontier = batches.select("batch_id", F.col(USER_KEY).alias("node"))
    frontier_type = "user"
    visited = {"user": frontier, "movie": None}
    numbered = {}
    out = None
    for hop in range(1, hops + 1):
        limits = fan.get(frontier_type, [])
        limit = limits[hop - 1] if hop - 1 < len(limits) else 0
        own, nbr = (USER_KEY, ITEM_KEY) if frontier_type == "user" else (ITEM_KEY, USER_KEY)
        if own not in numbered:
            numbered[own] = global_rank(pairs.select(own, nbr), [own, nbr], "_number").df
        lists = numbered[own].groupBy(F.col(own).alias("node")).agg(
            F.min("_number").alias("_first"), F.count(F.lit(1)).alias("_degree")
        )
        draw = lambda k: hash_long(seed, F.col("batch_id"), F.lit(hop), F.col("node"), k)
        positions = draw_positions(F.least(F.lit(limit), F.col("_degree")), F.col("_degree"), draw)
        drawn = frontier.filter(F.lit(limit > 0)).join(lists, "node").select(
            "batch_id", "_first", F.explode(positions).alias("_position")
        )
        picked = drawn.select("batch_id", (F.col("_first") + F.col("_position")).alias("_number")).join(
            numbered[own], "_number"
        ).select("batch_id", F.lit(hop).alias("hop"), own, nbr)
        rows = picked.select("batch_id", "hop", USER_KEY, ITEM_KEY)
        out = rows if out is None else out.unionByName(rows)
        reached_type = "movie" if frontier_type == "user" else "user"
        reached = picked.select("batch_id", F.col(nbr).alias("node")).distinct()
        if visited[reached_type] is not None:
            reached = reached.join(visited[reached_type], ["batch_id", "node"], "left_anti")
            visited[reached_type] = visited[reached_type].unionByName(reached)
        else:
            visited[reached_type] = reached
        frontier, frontier_type = reached, reached_type
    return out


def batch_remap(khop: DataFrame) -> DataFrame:
    """Batch-local 0-based ids per (batch, node type) in ascending node id.

    The distinct (batch, type, node) rows are ranked globally (balanced range partitions) and each
    (batch, type) group subtracts its first rank, so no window holds a whole batch.
    """
    nodes = khop.select("batch_id", F.lit("user").alias("node_type"), F.col(USER_KEY).alias("node_id")).unionByName(
        khop.select("batch_id", F.lit("movie").alias("node_type"), F.col(ITEM_KEY).alias("node_id"))
    ).distinct()
    ranked = global_rank(nodes, ["batch_id", "node_type", "node_id"], "_r", 0).df
    first = ranked.groupBy("batch_id", "node_type").agg(F.min("_r").alias("_first"))
    return ranked.join(first, ["batch_id", "node_type"]).select(
        "batch_id", "node_type", "node_id", (F.col("_r") - F.col("_first")).alias("local_id")
    )


def training_batches(train: DataFrame, batches: DataFrame) -> DataFrame:
    """Every batch's train rows with batch-local ids, as a model takes them.

    A batch holds the rows of ``train`` (repeats kept) whose item has a row by one of the batch's seeds.
    Returns ``batch_id``, both node ids, both local ids, ``label``, and ``is_seed``: whether the user is a
    seed of that batch.
    """
    items = graph_pairs(train).join(batches, USER_KEY).select("batch_id", ITEM_KEY).distinct()
    rows = cut_lineage(items.join(train.select(USER_KEY, ITEM_KEY, "label"), ITEM_KEY))
    ids = cut_lineage(batch_remap(rows))
    for node_type, key, name in (("user", USER_KEY, "user_local_id"), ("movie", ITEM_KEY, "movie_local_id")):
        local = ids.filter(F.col("node_type") == node_type)
        rows = rows.join(local.select("batch_id", F.col("node_id").alias(key), F.col("local_id").alias(name)), ["batch_id", key])
    seeds = batches.select(USER_KEY, "batch_id", F.lit(True).alias("is_seed"))
    return rows.join(seeds, [USER_KEY, "batch_id"], "left").select(
        "batch_id", USER_KEY, ITEM_KEY, "user_local_id", "movie_local_id", "label", F.coalesce("is_seed", F.lit(False)).alias("is_seed")
    )


def batch_inspect(pairs: DataFrame, batches: DataFrame, batch: int = 0) -> DataFrame:
    """Edges of one batch's full two-hop neighbourhood with is_seed for the batch's own seeds."""
    seeds = batches.filter(F.col("batch_id") == F.lit(batch)).select(USER_KEY)
    one = batches.filter(F.col("batch_id") == F.lit(batch))
    edges = khop_batch_edges(pairs, one)
    flagged = seeds.withColumn("is_seed", F.lit(True))
    return edges.join(maybe_broadcast(flagged, None, 16), USER_KEY, "left").select(
        USER_KEY, ITEM_KEY, F.coalesce("is_seed", F.lit(False)).alias("is_seed")
    )
