"""Feature matrices and decoder scores of the toy graph, worked out by hand."""

from __future__ import annotations

import numpy as np
import pytest

import toy
from edgeloom.operators import features, graph


@pytest.fixture(scope="module")
def feats(spark):
    return features.item_features(graph.build_graph(toy.ratings(spark), None), toy.scores(spark))


def test_wide_matrix(feats):
    wide = features.pivot_scores(feats)
    assert wide.columns == ["movie_node_id", "1", "2"]
    # Items 10, 20, 30 and 40; only 10 and 30 have scores.
    assert [tuple(r) for r in wide.collect()] == [(0, 0.9, 0.1), (1, 0.0, 0.0), (2, 0.4, 0.0), (3, 0.0, 0.0)]
