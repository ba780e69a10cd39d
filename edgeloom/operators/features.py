"""Item features from the relevance grid: sparse cells, dense vectors, filled long form, pivot.

The canonical internal form is sparse: one row per scored (item node, tag). A dense vector per
item is assembled from its own sparse cells (one group per item, at most one entry per tag), and
the complete long grid is generated from the vectors by ``posexplode``, so the full item x tag
grid is never shuffled. Tags get a dense index 0..T-1 in ascending tagId order; the grid of an
item is ``sequence(0, T-1)``, mapped back to tag ids by an equi-join with the tag index.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.functions.columns import usable_relevance
from edgeloom.operators.graph import RatingGraph
from edgeloom.operators.ranking import Ranked, global_rank, maybe_broadcast

FILL_ZERO = "zero"
FILL_PREVIOUS = "previous"

# Item nodes per block of the forward fill (a block and one tag form one window partition).
FILL_BLOCK_ITEMS = 4096


@dataclass
class ItemFeatures:
    """Sparse scored cells of the graph's items plus the tag index they refer to."""

    graph: RatingGraph
    tags: DataFrame  # tagId, t_idx (0 .. n_tags-1 by ascending tagId)
    n_tags: int
    cells: DataFrame  # movie_node_id, tagId, t_idx, relevance (scored cells only)

    def tag_side(self) -> DataFrame:
        return maybe_broadcast(self.tags, self.n_tags, bytes_per_row=16)


def tag_index(scores: DataFrame) -> Ranked:
    """Dense index of the distinct non-NULL tag ids over all relevance rows."""
    distinct = scores.select("tagId").filter(F.col("tagId").isNotNull()).distinct()
    ranked = global_rank(distinct, [F.col("tagId").asc()], rank_col="t_idx", start=0)
    return Ranked(ranked.df.select("tagId", "t_idx"), ranked.count)


def item_features(graph: RatingGraph, scores: DataFrame) -> ItemFeatures:
    """Scored cells of graph items: greatest non-NULL, non-NaN relevance per (item, tag)."""
    tags = tag_index(scores)
    items = maybe_broadcast(graph.item_map, graph.n_items, bytes_per_row=16)
    tag_side = maybe_broadcast(tags.df, tags.count, bytes_per_row=16)
    cells = (
        scores.filter(usable_relevance(F.col("relevance")) & F.col("tagId").isNotNull())
        .join(items, "movieId")
        .groupBy("movie_node_id", "tagId")
        .agg(F.max("relevance").alias("relevance"))
        .join(tag_side, "tagId")
        .select("movie_node_id", "tagId", "t_idx", "relevance")
    )
    return ItemFeatures(graph=graph, tags=tags.df, n_tags=tags.count, cells=cells)


def sparse_item_features(feats: ItemFeatures) -> DataFrame:
    """Scored cells only; an absent cell means relevance 0."""
    return feats.cells.select("movie_node_id", "tagId", "relevance")


def item_cell_lists(feats: ItemFeatures) -> DataFrame:
    """Per item node: its scored cells as (t_idx, relevance) structs (NULL when unscored).

    One group per item holds at most one cell per tag, so a group is bounded by the tag count.
    """
    per_item = feats.cells.groupBy("movie_node_id").agg(
        F.collect_list(F.struct("t_idx", "relevance")).alias("cells")
    )
    return feats.graph.item_map.select("movie_node_id").join(per_item, "movie_node_id", "left")


def dense_from_cells(cells_col: str, n_tags: int, missing: float | None) -> F.Column:
    """Dense array of length ``n_tags`` from sparse (t_idx, relevance) cells; gaps get ``missing``.

    The absent positions are found with a hash-based ``array_except``, added as filler cells, and
    the complete cell list is sorted by position: O(T log T) per item, all JVM-side.
    """
    fill = F.lit(missing).cast("double")
    if n_tags <= 0:
        return F.array().cast("array<double>")
    positions = F.sequence(F.lit(0).cast("long"), F.lit(n_tags - 1).cast("long"))
    cells = F.col(cells_col)
    absent = F.array_except(positions, F.transform(cells, lambda c: c["t_idx"]))
    fillers = F.transform(absent, lambda i: F.struct(i.alias("t_idx"), fill.alias("relevance")))
    dense = F.transform(F.array_sort(F.concat(cells, fillers)), lambda c: c["relevance"])
    return F.when(cells.isNull(), F.array_repeat(fill, n_tags)).otherwise(dense)


def feature_vectors(feats: ItemFeatures) -> DataFrame:
    """One dense vector per item node: relevance per tag in ascending tagId order, 0 if absent."""
    return item_cell_lists(feats).select(
        "movie_node_id", dense_from_cells("cells", feats.n_tags, 0.0).alias("x")
    )


def _long_grid(feats: ItemFeatures, missing: float | None) -> DataFrame:
    dense = item_cell_lists(feats).select(
        "movie_node_id",
        F.posexplode(dense_from_cells("cells", feats.n_tags, missing)).alias("t_idx", "relevance"),
    )
    return dense.join(feats.tag_side(), "t_idx").select("movie_node_id", "tagId", "relevance")


def complete_grid(feats: ItemFeatures) -> DataFrame:
    """Every (item node, tag) cell: item nodes x distinct tags, no score needed."""
    positions = F.sequence(F.lit(0).cast("long"), F.lit(feats.n_tags - 1).cast("long"))
    items = feats.graph.item_map.select("movie_node_id")
    if feats.n_tags <= 0:
        return items.select("movie_node_id", F.lit(None).cast("long").alias("tagId")).limit(0)
    grid = items.select("movie_node_id", F.explode(positions).alias("t_idx"))
    return grid.join(feats.tag_side(), "t_idx").select("movie_node_id", "tagId")


def fill_zero(feats: ItemFeatures) -> DataFrame:
    """Complete long-form feature matrix, missing cells 0.0."""
    return _long_grid(feats, 0.0)


def fill_previous(feats: ItemFeatures, block_items: int = FILL_BLOCK_ITEMS) -> DataFrame:
    """Missing cell takes the score of the nearest lower item node of the same tag (else NULL).

    A parallel prefix scan: each (tag, block of item nodes) fills locally with a running
    ``last(ignorenulls)``; a small (tag, block) table carries the last score of earlier blocks.
    No window partition holds more than one block of one tag.
    """
    present = _long_grid(feats, None).withColumn(
        "block", F.floor(F.col("movie_node_id") / F.lit(block_items)).cast("long")
    )
    running = Window.partitionBy("tagId", "block").orderBy("movie_node_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = present.withColumn("local", F.last("relevance", ignorenulls=True).over(running))
    scored = F.when(F.col("relevance").isNotNull(), F.struct("movie_node_id", "relevance"))
    block_last = present.groupBy("tagId", "block").agg(F.max(scored).getField("relevance").alias("last"))
    earlier = Window.partitionBy("tagId").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_last.select(
        "tagId", "block", F.last("last", ignorenulls=True).over(earlier).alias("carry")
    )
    return local.join(carry, ["tagId", "block"]).select(
        "movie_node_id", "tagId", F.coalesce("local", "carry").alias("relevance")
    )


def fill(feats: ItemFeatures, how: str = FILL_ZERO) -> DataFrame:
    if how == FILL_ZERO:
        return fill_zero(feats)
    if how == FILL_PREVIOUS:
        return fill_previous(feats)
    raise ValueError(f"unknown fill {how!r}")


def pivot_scores(feats: ItemFeatures) -> DataFrame:
    """Wide matrix: one row per item node ordered by node, one column per tag named by its id.

    Column names must be known when the plan is built, so the tag ids (a bounded vocabulary,
    ``n_tags`` values) are read once; the values come from the dense vectors, without a pivot
    shuffle.
    """
    tag_ids = [int(r["tagId"]) for r in feats.tags.orderBy("t_idx").collect()]
    vectors = feature_vectors(feats)
    columns = [F.col("x")[i].alias(str(t)) for i, t in enumerate(tag_ids)]
    return vectors.select("movie_node_id", *columns).orderBy("movie_node_id")


def item_score_coverage(feats: ItemFeatures) -> DataFrame:
    """Per item node: scored cells and filled cells (tags minus scored)."""
    scored = feats.cells.groupBy("movie_node_id").agg(F.count(F.lit(1)).alias("n_scored"))
    return (
        feats.graph.item_map.join(scored, "movie_node_id", "left")
        .select(
            "movie_node_id",
            "movieId",
            F.coalesce("n_scored", F.lit(0)).cast("long").alias("n_scored"),
        )
        .withColumn("n_filled", F.lit(feats.n_tags).cast("long") - F.col("n_scored"))
    )


def full_outer_scores(graph: RatingGraph, scores: DataFrame) -> DataFrame:
    """Item nodes fully outer-matched with relevance rows on movieId, exposing both mismatches."""
    items = graph.item_map.withColumnRenamed("movieId", "item_movieId")
    matched = items.join(scores, items["item_movieId"] == scores["movieId"], "full_outer")
    return matched.select(
        F.coalesce("movieId", "item_movieId").alias("movieId"),
        "movie_node_id",
        "tagId",
        "relevance",
    )


def unmatched_scores(scores: DataFrame, graph_items: DataFrame) -> DataFrame:
    """Relevance rows (repeats kept) whose movieId is not a graph item; NULL ids count unmatched."""
    return scores.join(graph_items.select("movieId").distinct(), "movieId", "left_anti").select(
        "movieId", "tagId", "relevance"
    )
