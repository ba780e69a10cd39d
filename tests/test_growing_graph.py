"""A stored graph that takes up new ratings, and stored runs of tables that change."""

from __future__ import annotations

from collections import Counter

import pytest

import toy
from edgeloom.operators import graph
from edgeloom.plans import jobs
from edgeloom.session import fresh_folder


def raw_edges(edges, user_map, item_map) -> Counter:
    """Edges by their raw ids."""
    named = edges.join(user_map, "user_node_id").join(item_map, "movie_node_id")
    return Counter(tuple(r) for r in named.select("userId", "movieId", "label").collect())


OLD = [r for r in toy.RATINGS if r[0] in (1, 3)]
NEW = [r for r in toy.RATINGS if r[0] not in (1, 3)] + [(0, 5, 2.0, toy.ts(30)), (3, 99, 1.5, toy.ts(31)), (1, 10, 5.0, toy.ts(32))]


def test_the_job_gives_the_same_again_and_notices_changed_tables(spark):
    base = fresh_folder(spark, "tables")
    toy.scores(spark).write.parquet(f"{base}/genome_scores.parquet")
    toy.ratings(spark, OLD).write.parquet(f"{base}/ratings.parquet")
    cutoff = "2020-01-03 00:00:00"
    rows = [sorted(map(tuple, jobs.update_rating_graph(spark, base, cutoff).collect())) for _ in range(2)]
    assert rows[0] == rows[1] and len(rows[0]) == len(OLD)
    toy.ratings(spark, NEW).write.mode("append").parquet(f"{base}/ratings.parquet")
    assert jobs.update_rating_graph(spark, base, cutoff).count() == graph.build_graph(toy.ratings(spark, OLD + NEW), None).edges.count()
