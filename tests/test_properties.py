"""Laws the jobs must keep on real tables: exact sizes, no leaks, bounded samples, dense ids."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from edgeloom.operators import graph, ranking, sampling, split
from edgeloom.plans import jobs
from edgeloom.sources import tables


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def edges(spark, base):
    return graph.build_graph(tables.scan_ratings(spark, base), None).edges.cache()


def _counts(df):
    return {r.split: r["count"] for r in df.groupBy("split").count().collect()}


def test_global_rank_equals_row_number(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("v"))
    ranked = ranking.global_rank(df, ["v"], "r", start=0, num_partitions=7)
    assert ranked.count == 5000
    got = ranked.df.withColumn("expect", F.row_number().over(Window.orderBy("v")) - 1)
    assert got.filter(F.col("r") != F.col("expect")).count() == 0


def test_exact_split_sizes_and_multiset(edges):
    s = split.edge_split(edges, 42)
    e = edges.count()
    c = _counts(s)
    assert c["val"] == c["test"] == int(0.1 * e)
    assert c["train"] == e - 2 * int(0.1 * e)
    assert s.drop("split").exceptAll(edges).count() == 0 and edges.exceptAll(s.drop("split")).count() == 0


def test_split_is_repeatable_and_seeded(edges):
    a = split.edge_split(edges, 42)
    b = split.edge_split(edges, 42)
    c = split.edge_split(edges, 7)
    assert a.exceptAll(b).count() == 0
    assert a.exceptAll(c).count() > 0


def test_small_edge_set_has_empty_held_out(spark):
    few = spark.createDataFrame([(0, i, 50) for i in range(9)], "user_node_id long, movie_node_id long, label int")
    assert _counts(split.edge_split(few, 1)) == {"train": 9}


def test_pair_split_has_no_leak(edges):
    s = split.edge_split_by_pair(edges, 42)
    p = edges.select("user_node_id", "movie_node_id").distinct().count()
    pair_split = s.select("user_node_id", "movie_node_id", "split").distinct()
    assert pair_split.count() == p
    c = _counts(pair_split)
    assert c["val"] == c["test"] == int(0.1 * p)
    assert split.split_leak_pairs(s).count() == 0
    assert s.drop("split").exceptAll(edges).count() == 0 and edges.exceptAll(s.drop("split")).count() == 0


def test_row_split_leak_report(edges):
    s = split.edge_split(edges, 42)
    leaks = split.split_leak_pairs(s)
    assert leaks.filter((F.col("n_held") < 1) | (F.col("n_msg") < 1)).count() == 0


def test_approx_split_within_bound(edges):
    s = split.edge_split_approx(edges, 42)
    e = edges.count()
    c = _counts(s)
    for name, q in (("val", 0.1), ("test", 0.1), ("train", 0.8)):
        assert abs(c.get(name, 0) - q * e) <= 4 * math.sqrt(e * q * (1 - q)) + 1
    assert s.drop("split").exceptAll(edges).count() == 0


def test_message_edges_and_cold_start(edges):
    s = split.edge_split(edges, 42)
    c = _counts(s)
    m = _counts(split.message_edges(s))
    assert m == {"train": c["train"], "val": c["train"], "test": c["train"] + c["val"]}
    report = {r.split: r for r in split.split_cold_start_report(s).collect()}
    assert report["train"].cold_users == 0 and report["train"].cold_items == 0
    assert sum(r.n_edges for r in report.values()) == edges.count()


def test_fanout_sample_counts(edges):
    pairs = sampling.graph_pairs(edges)
    batches = sampling.seed_batches(edges.select("user_node_id").distinct(), 10)
    fan = {"user": [2, 30], "movie": [30, 3]}
    sample = sampling.fanout_sample(pairs, batches, 42, fan).cache()
    # every drawn pair is a graph pair
    assert sample.select("user_node_id", "movie_node_id").join(pairs, ["user_node_id", "movie_node_id"], "left_anti").count() == 0
    # hop 1: each seed draws min(2, degree) items
    deg_u = pairs.groupBy("user_node_id").agg(F.count(F.lit(1)).alias("d"))
    hop1 = sample.filter(F.col("hop") == 1).groupBy("batch_id", "user_node_id").count()
    assert hop1.join(deg_u, "user_node_id").filter(F.col("count") != F.least(F.col("d"), F.lit(2))).count() == 0
    assert hop1.count() == batches.count()
    # hop 2: each item reached at hop 1 draws min(3, degree) users
    deg_i = pairs.groupBy("movie_node_id").agg(F.count(F.lit(1)).alias("d"))
    reached = sample.filter(F.col("hop") == 1).select("batch_id", "movie_node_id").distinct()
    hop2 = sample.filter(F.col("hop") == 2).groupBy("batch_id", "movie_node_id").count()
    assert hop2.count() == reached.count()
    assert hop2.join(deg_i, "movie_node_id").filter(F.col("count") != F.least(F.col("d"), F.lit(3))).count() == 0
    again = sampling.fanout_sample(pairs, batches, 42, fan)
    assert sample.exceptAll(again).count() == 0


def test_drawn_positions_are_different_and_even(spark):
    n, size = F.col("id") % 5 + 1, F.lit(5).cast("long")
    draw = lambda k: F.abs(F.xxhash64("id", k))
    drawn = [r.p for r in spark.range(20_000).select(sampling.draw_positions(n, size, draw).alias("p")).collect()]
    assert all(len(set(p)) == k % 5 + 1 and set(p) <= set(range(5)) for k, p in enumerate(drawn))
    for count in (1, 2, 3, 4):  # of 4,000 draws each position is in a share of count / 5
        hits = [sum(place in p for p in drawn if len(p) == count) for place in range(5)]
        assert all(abs(h - 800 * count) < 150 for h in hits)


def test_batches_and_remap(edges):
    seeds = edges.select("user_node_id").distinct()
    batches = sampling.seed_batches(seeds, 16)
    sizes = [r["count"] for r in batches.groupBy("batch_id").count().orderBy("batch_id").collect()]
    assert all(s == 16 for s in sizes[:-1]) and 0 < sizes[-1] <= 16
    khop = sampling.khop_batch_edges(sampling.graph_pairs(edges), batches)
    remap = sampling.batch_remap(khop)
    dense = remap.groupBy("batch_id", "node_type").agg(
        F.count(F.lit(1)).alias("n"), F.min("local_id").alias("lo"), F.max("local_id").alias("hi")
    )
    assert dense.filter((F.col("lo") != 0) | (F.col("hi") != F.col("n") - 1)).count() == 0


def test_batch_inspect_beyond_last_is_empty(spark, base):
    assert jobs.batch_inspect(spark, base, batch=10_000).count() == 0
    first = jobs.batch_inspect(spark, base)
    assert first.filter("is_seed").count() > 0


def test_label_weights_law(spark, base):
    w = jobs.label_weights(spark, base).collect()
    assert min(r.w for r in w) >= 1.0 and any(r.w == 1.0 for r in w)


def test_rmse_all_row_is_weighted_mean(spark, base):
    r = {x.split: x for x in jobs.rmse_by_split(spark, base).collect()}
    parts = sum(r[s].n * r[s].rmse ** 2 for s in ("train", "val", "test") if r[s].n)
    assert math.isclose(parts / r["all"].n, r["all"].rmse ** 2, rel_tol=1e-9)


@pytest.mark.parametrize("n", [0, 1, 10, 11, 25, 300])
def test_exact_three_way_equals_sorting_all_units(spark, n):
    # Draws come in equal pairs (ties broken by id) and fill buckets of 64 values, so some
    # buckets lie wholly on one side of a cut and others straddle it.
    ids = list(range(n))
    draws = {i: (((i * 7919) % max(n, 1)) // 2) << 30 for i in ids}
    units = spark.createDataFrame([(i, draws[i]) for i in ids], "id long, d long")
    got = {
        r["id"]: r["split"]
        for r in split.exact_three_way(units, F.col("d"), ["id"]).collect()
    }
    order = sorted(ids, key=lambda i: (draws[i], i))
    held = int(n * 0.1)
    want = {}
    for pos, i in enumerate(order):
        want[i] = "train" if pos < n - 2 * held else "val" if pos < n - held else "test"
    assert got == want
