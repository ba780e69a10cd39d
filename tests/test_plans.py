"""Physical plans of the main jobs: no pair-producing joins, Python only where intended, pruned scans."""

from __future__ import annotations

import os

import pytest

from edgeloom.plans import jobs

PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

# Jobs whose whole work is JVM-side; the encoder jobs run one Arrow-batched projection in Python.
JVM_ONLY = [
    "top_users", "filter_active_users", "edges", "undirected_edges", "fill_zero", "fill_previous",
    "feature_vectors", "edge_split", "edge_split_by_pair", "message_edges", "khop_batch_edges",
    "fanout_sample", "sage_mean_one_hop", "sage_mean_two_hop", "edge_features", "rmse_by_split",
]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_pair_joins_and_no_python(spark, data_root, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")), capsys)
    assert not [node for node in PAIR_JOINS if node in plan], plan
    assert not [node for node in PYTHON_NODES if node in plan], plan


def test_edge_scan_reads_three_columns_with_pushed_filters(spark, data_root, capsys):
    plan = _plan(jobs.edges(spark, os.path.join(data_root, "sf0.001")), capsys)
    assert "ReadSchema: struct<userId:bigint,movieId:bigint,rating:double>" in plan
    assert "PushedFilters: [IsNotNull(userId), IsNotNull(movieId), IsNotNull(rating)" in plan


def test_encoder_python_is_arrow_batched(spark, data_root, capsys):
    plan = _plan(jobs.sage_two_layer(spark, os.path.join(data_root, "sf0.001")), capsys)
    assert "BatchEvalPython" not in plan
    assert "MapInPandas" in plan or "MapInArrow" in plan
