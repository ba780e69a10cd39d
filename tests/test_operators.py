"""Operators on hand-made tables, with expected values worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

import toy
from edgeloom.operators import features, graph, selection


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_valid_rows_and_pairs(spark):
    r = toy.ratings(spark)
    assert selection.valid_ratings(r).count() == 8
    assert rows(selection.distinct_pairs(r), "userId", "movieId") == [
        (1, 10), (1, 20), (2, 10), (2, 30), (3, 20), (3, 40), (4, 20)
    ]


def test_popularity_and_activity(spark):
    pairs = selection.distinct_pairs(toy.ratings(spark))
    assert rows(selection.item_popularity(pairs), "movieId") == [(10, 2), (20, 3), (30, 1), (40, 1)]
    assert rows(selection.user_activity(pairs), "userId") == [
        (1, 2, 2.5), (2, 2, 1.5), (3, 2, 2.0), (4, 1, 3.0)
    ]


def test_top_users_ties_and_limits(spark):
    r = toy.ratings(spark)
    assert rows(selection.top_users(r, 2), "rank") == [(1, 1), (3, 2)]
    assert rows(selection.top_users(r, None), "rank") == [(1, 1), (3, 2), (2, 3), (4, 4)]
    assert rows(selection.top_users(r, 99), "rank") == [(1, 1), (3, 2), (2, 3), (4, 4)]
    assert selection.top_users(r, 0).count() == 0


def test_low_id_users_differs_from_activity(spark):
    r = toy.ratings(spark)
    assert rows(selection.low_id_users(r, 2), "rank") == [(1, 1), (2, 2)]
    assert selection.low_id_users(r, 0).count() == 0


def test_filter_keeps_repeats_and_drops_invalid(spark):
    kept = selection.filter_active_users(toy.ratings(spark), 2)
    assert kept.count() == 5
    assert kept.filter((F.col("userId") == 1) & (F.col("movieId") == 20)).count() == 2
    assert selection.filter_active_users(toy.ratings(spark), None).count() == 8


def test_graph_ids_labels_and_edges(spark):
    g = graph.build_graph(toy.ratings(spark), 2)
    assert rows(g.item_map, "movieId") == [(10, 0), (20, 1), (40, 2)]
    assert rows(g.user_map, "userId") == [(1, 0), (3, 1)]
    assert (g.n_users, g.n_items, g.max_rating) == (2, 3, 5.0)
    assert sorted(r.label for r in g.labelled.collect()) == [20, 40, 70, 70, 100]
    assert rows(g.edges, "user_node_id", "movie_node_id", "label") == [
        (0, 0, 100), (0, 1, 70), (0, 1, 70), (1, 1, 40), (1, 2, 20)
    ]


def test_label_truncates_in_stated_order(spark):
    # 0.29 / 1.0 * 100 is 28.999999999999996 in doubles, so the label is 28.
    df = spark.createDataFrame([(0.29,)], "rating double")
    from edgeloom.functions.columns import scaled_label

    assert df.select(scaled_label(F.col("rating"), 1.0)).first()[0] == 28
    assert df.select(scaled_label(F.col("rating"), 0.0)).first()[0] is None


def test_fill_zero_and_previous(spark):
    g = graph.build_graph(toy.ratings(spark), None)
    f = features.item_features(g, toy.scores(spark))
    assert f.n_tags == 2
    zero = rows(features.fill_zero(f), "movie_node_id", "tagId")
    assert zero == [
        (0, 1, 0.9), (0, 2, 0.1), (1, 1, 0.0), (1, 2, 0.0),
        (2, 1, 0.4), (2, 2, 0.0), (3, 1, 0.0), (3, 2, 0.0),
    ]
    prev = rows(features.fill_previous(f), "movie_node_id", "tagId")
    assert prev == [
        (0, 1, 0.9), (0, 2, 0.1), (1, 1, 0.9), (1, 2, 0.1),
        (2, 1, 0.4), (2, 2, 0.1), (3, 1, 0.4), (3, 2, 0.1),
    ]


def test_fill_previous_carries_across_blocks(spark):
    g = graph.build_graph(toy.ratings(spark), None)
    f = features.item_features(g, toy.scores(spark))
    small_blocks = rows(features.fill_previous(f, block_items=1), "movie_node_id", "tagId")
    assert small_blocks == rows(features.fill_previous(f), "movie_node_id", "tagId")


def test_leading_gap_stays_null(spark):
    g = graph.build_graph(toy.ratings(spark), None)
    f = features.item_features(g, toy.scores(spark, [(40, 1, 0.5)]))
    prev = {(r[0], r[1]): r[2] for r in features.fill_previous(f).collect()}
    assert prev[(0, 1)] is None and prev[(3, 1)] == 0.5


def test_grid_vectors_coverage_and_sparse(spark):
    g = graph.build_graph(toy.ratings(spark), None)
    f = features.item_features(g, toy.scores(spark))
    assert features.complete_grid(f).count() == 8
    assert rows(features.feature_vectors(f), "movie_node_id")[0] == (0, [0.9, 0.1])
    assert rows(features.item_score_coverage(f), "movie_node_id") == [
        (0, 10, 2, 0), (1, 20, 0, 2), (2, 30, 1, 1), (3, 40, 0, 2)
    ]
    assert rows(features.sparse_item_features(f), "movie_node_id", "tagId") == [
        (0, 1, 0.9), (0, 2, 0.1), (2, 1, 0.4)
    ]


def test_no_scores_at_all(spark):
    g = graph.build_graph(toy.ratings(spark), None)
    f = features.item_features(g, toy.scores(spark, []))
    assert f.n_tags == 0
    assert features.complete_grid(f).count() == 0


def test_undirected_and_homogeneous(spark):
    g = graph.build_graph(toy.ratings(spark), 2)
    und = graph.undirected_edges(g.edges)
    assert und.count() == 10
    back = und.filter(F.col("etype") == "rev_rates").select(
        F.col("dst").alias("user_node_id"), F.col("src").alias("movie_node_id")
    )
    assert rows(back, "user_node_id", "movie_node_id") == rows(
        g.edges.select("user_node_id", "movie_node_id"), "user_node_id", "movie_node_id"
    )
    homo = rows(graph.homogeneous_nodes(g), "global_id")
    assert [r[2] for r in homo] == list(range(5))


def test_graph_summary_and_histogram(spark):
    g = graph.build_graph(toy.ratings(spark), 2)
    summary = {r.node_type: r for r in graph.graph_summary(g.edges).collect()}
    assert summary["user"].n_nodes == 2 and summary["user"].n_edges == 5
    assert summary["movie"].min_degree == 1 and summary["movie"].max_degree == 3
    hist = graph.degree_histogram(g.edges)
    per_type = {r[0]: r[1] for r in hist.groupBy("node_type").agg(F.sum("n_nodes")).collect()}
    assert per_type == {"user": 2, "movie": 3}


@pytest.mark.parametrize("n_users", [None, 0, 1, 1000])
def test_selection_coverage_equal_when_all_users(spark, n_users):
    cov = {r.rule: r for r in selection.selection_coverage(toy.ratings(spark), n_users).collect()}
    if n_users in (None, 1000):
        assert cov["activity"] == cov["id"].__class__(*(["activity"] + list(cov["id"])[1:]))
    if n_users == 0:
        assert cov["activity"].n_edges == 0
