"""Every job with reference SQL returns exactly what its SQL states, on clean and on dirty tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from edgeloom.plans import jobs, reference_sql

NAMES = sorted(reference_sql.BY_JOB)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_smallest(spark, data_root, name):
    base = os.path.join(data_root, "sf0.001")
    assert_same_rows(getattr(jobs, name)(spark, base), base, reference_sql.BY_JOB[name])


# Tables with NULLs, repeated rows and repeated keys in every column that may hold them.
ODD_NAMES = [
    "ingest_ratings", "ingest_genome_scores", "distinct_pairs", "user_activity", "top_users",
    "low_id_users", "duplicate_pairs_report", "edges", "fill_zero", "fill_previous",
    "full_outer_scores", "unmatched_scores", "edge_split", "edge_split_by_pair", "rmse_by_split",
    "khop_batch_sizes", "label_weights", "sage_mean_one_hop", "scan_ratings", "scan_scores",
    "filter_disabled", "homogeneous_edges", "message_edges", "undirected_message_edges",
    "source_key_report", "user_tag_matches",
]


@pytest.mark.parametrize("name", ODD_NAMES)
def test_job_matches_reference_sql_dirty(spark, data_root, name):
    base = os.path.join(data_root, "odd")
    if not os.path.isdir(base):
        pytest.skip("no dirty copy of the tables")
    assert_same_rows(getattr(jobs, name)(spark, base), base, reference_sql.BY_JOB[name])
