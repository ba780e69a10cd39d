"""Seeded train / validation / test splits of rating edges and the message graphs they allow.

Every edge row gets a seeded md5 draw. Repeated rows are told apart by their occurrence number
within their (user, item, label) group: the group is counted with a partial aggregation and
re-expanded with ``explode(sequence(0, count-1))``, so a hot group never has to sit in one window.

Exact sizes (``floor(0.1 E)`` for val and test) come from ranking the draws without sorting all
edges: the 52-bit draw is cut into 65,536 equal buckets, the bucket counts (a constant-size table)
give each bucket its first position, whole buckets on one side of a cut take that side's split,
and only the rows of the at most two buckets that straddle a cut are ranked by a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.functions.columns import hash_long, hash_unit
from edgeloom.operators.graph import RATES, REV_RATES

TRAIN, VAL, TEST = "train", "val", "test"
SPLITS = (TRAIN, VAL, TEST)
HELD_OUT_SHARE = 0.1
DEFAULT_SEED = 42

_BUCKET_BITS = 16
_DRAW_BITS = 52

EDGE_KEY = ["user_node_id", "movie_node_id", "label"]
PAIR_KEY = ["user_node_id", "movie_node_id"]


def _label_text(col: str) -> F.Column:
    return F.coalesce(F.col(col).cast("string"), F.lit("null"))


def edge_occurrences(edges: DataFrame) -> DataFrame:
    """One row per edge row with ``k`` = its occurrence number among equal edge rows."""
    counted = edges.groupBy(*EDGE_KEY).agg(F.count(F.lit(1)).alias("_c"))
    return counted.select(*EDGE_KEY, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_c") - 1)).alias("k"))


def _edge_draw(seed: int) -> F.Column:
    return hash_long(
        seed, F.col("user_node_id"), F.col("movie_node_id"), _label_text("label"), F.col("k")
    )


def _pair_draw(seed: int) -> F.Column:
    return hash_long(seed, F.col("user_node_id"), F.col("movie_node_id"))


def exact_three_way(units: DataFrame, draw: F.Column, tiebreak: list[str]) -> DataFrame:
    """Append ``split``: the last floor(0.1 N) units by draw are test, the floor(0.1 N) before val.

    ``tiebreak`` columns complete the order so that equal draws are ranked repeatably. The bucket
    table (first position and, when a bucket lies wholly on one side of both cuts, its split) is
    computed by windows over the bucket counts, a table of at most 2**16 rows whatever the data
    size, and broadcast to the rows; the plan stays lazy and nothing passes through the driver.
    """
    shift = _DRAW_BITS - _BUCKET_BITS
    drawn = units.withColumn("_h", draw).withColumn("_b", F.shiftright("_h", shift))
    counts = drawn.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole_table = Window.partitionBy()
    held = F.floor(F.col("_total").cast("double") * F.lit(HELD_OUT_SHARE)).cast("long")
    positioned = counts.select(
        "_b",
        "_n",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("long").alias("_start"),
        F.sum("_n").over(whole_table).cast("long").alias("_total"),
    ).select(
        "_b", "_n", "_start",
        (F.col("_total") - F.lit(2) * held).alias("_cut_train"),
        (F.col("_total") - held).alias("_cut_val"),
    )

    def side(pos: F.Column) -> F.Column:
        return (
            F.when(pos < F.col("_cut_train"), F.lit(TRAIN))
            .when(pos < F.col("_cut_val"), F.lit(VAL))
            .otherwise(F.lit(TEST))
        )

    first, last = side(F.col("_start")), side(F.col("_start") + F.col("_n") - F.lit(1))
    buckets = positioned.select(
        "_b", "_start", "_cut_train", "_cut_val", F.when(first == last, first).alias("_whole")
    )
    # At most 2**16 rows: bounded by the bucket count, whatever the data size.
    located = drawn.join(F.broadcast(buckets), "_b")

    whole = located.filter(F.col("_whole").isNotNull()).withColumn("split", F.col("_whole"))
    order = Window.partitionBy("_b").orderBy("_h", *tiebreak)
    pos = F.col("_start") + F.row_number().over(order) - F.lit(1)
    straddling = located.filter(F.col("_whole").isNull()).withColumn("split", side(pos))
    cols = [c for c in units.columns] + ["split"]
    return whole.select(*cols).unionByName(straddling.select(*cols))


def edge_split(edges: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exact 80/10/10 split by edge row: user_node_id, movie_node_id, label, split."""
    rows = edge_occurrences(edges)
    assigned = exact_three_way(rows, _edge_draw(seed), EDGE_KEY + ["k"])
    return assigned.select(*EDGE_KEY, "split")


def edge_split_by_pair(edges: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exact 80/10/10 split of distinct (user, item) pairs; every row follows its pair."""
    pairs = edges.select(*PAIR_KEY).distinct()
    pair_split = exact_three_way(pairs, _pair_draw(seed), PAIR_KEY)
    counted = edges.groupBy(*EDGE_KEY).agg(F.count(F.lit(1)).alias("_c"))
    joined = counted.join(pair_split, PAIR_KEY)
    return joined.select(
        *EDGE_KEY, "split", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_c"))).alias("_i")
    ).drop("_i")


def edge_split_approx(edges: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Independent seeded draw per edge row: val and test with probability 0.1 each, no ranking."""
    u = hash_unit(seed, F.col("user_node_id"), F.col("movie_node_id"), _label_text("label"), F.col("k"))
    split_of = (
        F.when(u < F.lit(HELD_OUT_SHARE), F.lit(VAL))
        .when(u < F.lit(2 * HELD_OUT_SHARE), F.lit(TEST))
        .otherwise(F.lit(TRAIN))
    )
    return edge_occurrences(edges).select(*EDGE_KEY, split_of.alias("split"))


def message_edges(split_edges: DataFrame) -> DataFrame:
    """Edges each split may pass messages over: train and val see train; test sees train + val.

    One pass over the split edges: a train row is emitted for all three splits and a val row for
    test by exploding the list of splits that may see it (no union of repeated scans).
    """
    sees = (
        F.when(F.col("split") == TRAIN, F.array(*[F.lit(s) for s in SPLITS]))
        .when(F.col("split") == VAL, F.array(F.lit(TEST)))
    )
    return split_edges.filter(F.col("split").isin(TRAIN, VAL)).select(
        F.explode(sees).alias("split"), *EDGE_KEY
    )


def undirected_message_edges(split_edges: DataFrame) -> DataFrame:
    """Per split, its message edges and their reverses (built from message rows only).

    Each message row becomes its 'rates' row and its 'rev_rates' row (label NULL) in the same
    pass, so reverses can only come from message edges.
    """
    msg = message_edges(split_edges)
    both = F.array(
        F.struct(
            F.lit(RATES).alias("etype"),
            F.col("user_node_id").alias("src"),
            F.col("movie_node_id").alias("dst"),
            F.col("label").alias("label"),
        ),
        F.struct(
            F.lit(REV_RATES).alias("etype"),
            F.col("movie_node_id").alias("src"),
            F.col("user_node_id").alias("dst"),
            F.lit(None).cast("int").alias("label"),
        ),
    )
    return msg.select("split", F.explode(both).alias("_e")).select(
        "split", "_e.etype", "_e.src", "_e.dst", "_e.label"
    )


def split_leak_pairs(split_edges: DataFrame) -> DataFrame:
    """Held-out pairs of val / test that also have a row among their own split's message edges."""
    held = (
        split_edges.filter(F.col("split").isin(VAL, TEST))
        .groupBy("split", *PAIR_KEY)
        .agg(F.count(F.lit(1)).alias("n_held"))
    )
    msg = (
        message_edges(split_edges)
        .filter(F.col("split").isin(VAL, TEST))
        .groupBy("split", *PAIR_KEY)
        .agg(F.count(F.lit(1)).alias("n_msg"))
    )
    return held.join(msg, ["split", *PAIR_KEY])


def split_cold_start_report(split_edges: DataFrame) -> DataFrame:
    """Per split: edge rows, distinct endpoints, and rows whose user / item has no train edge."""
    train = split_edges.filter(F.col("split") == TRAIN)
    train_users = train.select("user_node_id").distinct().withColumn("_warm_u", F.lit(True))
    train_items = train.select("movie_node_id").distinct().withColumn("_warm_m", F.lit(True))
    flagged = split_edges.join(train_users, "user_node_id", "left").join(
        train_items, "movie_node_id", "left"
    )
    per_split = flagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.count_distinct("user_node_id").alias("n_users"),
        F.count_distinct("movie_node_id").alias("n_items"),
        F.sum(F.when(F.col("_warm_u").isNull(), 1).otherwise(0)).cast("long").alias("cold_users"),
        F.sum(F.when(F.col("_warm_m").isNull(), 1).otherwise(0)).cast("long").alias("cold_items"),
    )
    names = split_edges.sparkSession.createDataFrame([(s,) for s in SPLITS], "split string")
    return names.join(per_split, "split", "left").select(
        "split",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
          ("n_edges", "n_users", "n_items", "cold_users", "cold_items")],
    )


def seed_nodes(split_edges: DataFrame, split: str = TRAIN) -> DataFrame:
    """Distinct users with at least one edge row in ``split``."""
    if split not in SPLITS:
        raise ValueError(f"unknown split {split!r}")
    return split_edges.filter(F.col("split") == split).select("user_node_id").distinct()
