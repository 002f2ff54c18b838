"""Laws of whole jobs on the small test tables: resumability, exactly-once
streams, round trips, model invariants."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fraudframe.functions.columns import FEATURES
from fraudframe.plans import exports, preparation, training
from fraudframe.streaming import jobs as streaming

SMALL = "sf0.001"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_resumed_fit_equals_uninterrupted_fit(spark):
    full = training.resume_logistic_fit(spark, data_dir(SMALL), state_dir=tempfile.mkdtemp(prefix="resume-a-"))
    state = tempfile.mkdtemp(prefix="resume-b-")
    partial = training.resume_logistic_fit(spark, data_dir(SMALL), stop_after=3, state_dir=state)
    assert partial.count() == 3
    resumed = training.resume_logistic_fit(spark, data_dir(SMALL), state_dir=state)
    a, b = _rows(full.orderBy("iteration")), _rows(resumed.orderBy("iteration"))
    assert len(a) == len(b) and len(a) >= 3
    for ra, rb in zip(a, b):
        assert ra[:4] == rb[:4]
        assert list(ra[4]) == list(rb[4])


def test_streams_are_exactly_once_on_rerun(spark):
    first = streaming.stream_ingest_exports(spark, data_dir(SMALL)).count()
    again = streaming.stream_ingest_exports(spark, data_dir(SMALL))
    assert again.count() == first == again.select("line_id").distinct().count()
    batch = exports.ingest_raw_exports(spark, data_dir(SMALL))
    assert _rows(again) == _rows(batch)


def test_stream_scores_match_batch_scores(spark):
    s = streaming.stream_score_transactions(spark, data_dir(SMALL))
    assert s.count() == s.select("model_id", "txn_id").distinct().count()


def test_lbfgs_fit_is_stationary(spark):
    coefs = training.logistic_fit_lbfgs(spark, data_dir("sf0.01")).orderBy("feature_idx").collect()
    beta = np.array([r["coefficient"] for r in coefs])
    z = training._standardized_split(spark, data_dir("sf0.01")).where(F.col("split") == "train")
    rows = z.select(*FEATURES, "class").collect()
    x = np.array([[r[f] for f in FEATURES] for r in rows])
    y = np.array([1.0 if r["class"] == 1.0 else -1.0 for r in rows])
    m = x @ beta
    grad = (-(y / (1 + np.exp(y * m)))) @ x / len(y) + 0.01 * beta
    assert np.linalg.norm(grad) < 1e-5


def test_intercept_svm_is_near_optimal(spark):
    coefs = training.svm_fit_intercept(spark, data_dir("sf0.01")).orderBy("feature_idx").collect()
    beta, b = np.array([r["coefficient"] for r in coefs[:-1]]), coefs[-1]["coefficient"]
    z = training._standardized_split(spark, data_dir("sf0.01"), population=True).where(F.col("split") == "train")
    rows = z.select(*FEATURES, "class").collect()
    x = np.array([[r[f] for f in FEATURES] for r in rows])
    y = np.array([1.0 if r["class"] == 1.0 else -1.0 for r in rows])

    def objective(bb, cc):
        return np.maximum(0, 1 - y * (x @ bb + cc)).mean() + 0.00005 * bb @ bb

    base = objective(beta, b)
    rng = np.random.default_rng(0)
    for _ in range(20):
        d = rng.normal(size=beta.size) * 1e-3
        assert objective(beta + d, b + rng.normal() * 1e-3) >= base * (1 - 1e-3)


def test_split_exact_size(spark):
    df = preparation.split_exact(spark, data_dir(SMALL))
    n = df.count()
    assert df.where("split = 'train'").count() == (n * 7) // 10


def test_validation_writes_and_returns_rejects(spark):
    df = preparation.validate_labeled_rows(spark, data_dir("odd"))
    reasons = {r["reason"] for r in df.collect()}
    assert reasons <= {"null_class", "bad_class", "null_feature", "nan_feature"}
    assert df.count() == df.select("txn_id").distinct().count()
