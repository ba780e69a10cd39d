"""Stored tables, streaming restart, round trips, and the quality laws of the fitted models."""

from __future__ import annotations

import math
import os
import subprocess
import sys
import tempfile
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import toy
from edgeloom.operators import graph, split
from edgeloom.plans import jobs
from edgeloom.sources import  schemas, sinks, tables


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="edgeloom-test-")


def test_delimited_roundtrip_keeps_nulls(spark, scratch):
    df = spark.createDataFrame([(1, 2, None), (1, 2, None), (3, 4, 50)], schemas.EDGES)
    back = sinks.delimited_roundtrip(spark, df, os.path.join(scratch, "edges"), schemas.EDGES)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    again = sinks.delimited_roundtrip(
        spark, df, os.path.join(scratch, "edges"), schemas.EDGES, mode="overwrite"
    )
    assert again.count() == 3


def test_pandas_roundtrip_keeps_nan_and_null(spark):
    back = sinks.pandas_api_roundtrip(toy.ratings(spark)).collect()
    ratings = [r.rating for r in back]
    assert sum(1 for x in ratings if x is None) == 1
    assert sum(1 for x in ratings if x is not None and math.isnan(x)) == 1
    assert sum(1 for r in back if r.timestamp is None) == 1


def test_predictions_match_test_rmse(spark, base):
    trained = {r.split: r for r in jobs.train_rating_model(spark, base).collect()}
    pred = jobs.rating_predictions(spark, base)
    assert pred.filter(F.col("prediction").isNull()).count() == 0
    labelled = pred.filter(F.col("label").isNotNull())
    rmse = labelled.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).first()[0]
    assert math.isclose(rmse, trained["test"].rmse, rel_tol=1e-9)
    assert labelled.count() == trained["test"].n


def test_als_beats_mean_on_train(spark, base):
    res = {r.split: r for r in jobs.als_rmse(spark, base).collect()}
    sp = jobs.edge_split(spark, base).filter((F.col("split") == "train") & F.col("label").isNotNull())
    std = sp.agg(F.stddev_pop("label")).first()[0]
    assert res["train"].rmse < std


def test_training_trace_learns(spark, base):
    trace = sorted(jobs.per_epoch_rmse(spark, base, epochs=4).collect())
    assert [r.epoch for r in trace] == [1, 2, 3, 4]
    assert all(later.loss < sooner.loss for sooner, later in zip(trace, trace[1:]))
    labels = jobs.edges(spark, base).agg(F.stddev_pop("label").alias("deviation"), F.avg(F.col("label") ** 2).alias("square")).first()
    assert trace[-1].train_rmse < 1.4 * labels.deviation < 0.6 * math.sqrt(labels.square)


def test_full_run_equals_training(spark, base):
    trained, full = (sorted(job(spark, base).collect()) for job in (jobs.train_rating_model, jobs.full_run_rmse))
    assert [(r.split, r.n) for r in trained] == [(r.split, r.n) for r in full]
    assert [r.rmse for r in trained] == pytest.approx([r.rmse for r in full], rel=1e-6)


def test_stream_job_goes_on_from_its_checkpoint(spark, base, scratch):
    first = jobs.ratings_stream_ingest(spark, base, output=scratch).count()
    assert jobs.ratings_stream_ingest(spark, base, output=scratch).count() == first > 0


def test_session_without_a_checkpoint_folder(base):
    code = (
        "import sys; from pyspark.sql import SparkSession; from edgeloom.plans import jobs; "
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate(); "
        "print('edges', jobs.edges(s, sys.argv[1]).count())"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": root + os.pathsep + os.environ.get("PYTHONPATH", "")}
    told = subprocess.run([sys.executable, "-c", code, base], env=env, capture_output=True, text=True, timeout=300)
    assert "edges" in told.stdout, told.stderr[-2000:]
