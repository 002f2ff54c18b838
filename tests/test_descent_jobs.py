"""Gradient-descent jobs against a plain numpy version of the same loop."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fraudframe.functions.columns import FEATURES
from fraudframe.operators import descent
from fraudframe.plans import training


def numpy_descent(x, y, w, lam, max_iter, eps):
    def loss_grad(b):
        m = x @ b
        z = -y * m
        loss = np.sum(w * (np.maximum(z, 0) + np.log1p(np.exp(-np.abs(z))))) + lam * b @ b
        g = (-(w * y / (1 + np.exp(y * m)))) @ x + 2 * lam * b
        return loss, g

    b = np.zeros(x.shape[1])
    trace = []
    k = 0
    loss, g = loss_grad(b)
    while k < max_iter and np.linalg.norm(g) > eps:
        t = 1.0
        while loss_grad(b - t * g)[0] > loss - 0.2 * t * (g @ g):
            t *= 0.6
        trace.append((k, loss, np.linalg.norm(g), t))
        b = b - t * g
        k += 1
        loss, g = loss_grad(b)
    return b, trace, np.linalg.norm(g)


def test_logistic_fit_matches_numpy(spark):
    z = training._standardized_split(spark, data_dir("sf0.001")).where(F.col("split") == "train")
    rows = z.select(*FEATURES, "class").collect()
    x = np.array([[r[f] for f in FEATURES] for r in rows])
    y = np.array([1.0 if r["class"] == 1.0 else -1.0 for r in rows])
    beta, _, _ = numpy_descent(x, y, np.ones_like(y), 0.0, 40, 0.01)
    got = training.logistic_fit(spark, data_dir("sf0.001")).orderBy("feature_idx").collect()
    assert [r["feature"] for r in got] == FEATURES
    assert np.array([r["coefficient"] for r in got]) == pytest.approx(beta, rel=1e-6, abs=1e-9)


def test_svm_fit_matches_sequential_numpy(spark):
    import math

    z = training._standardized_split(spark, data_dir("sf0.01")).where(F.col("split") == "train")
    rows = z.select(*FEATURES, "class").collect()
    x = np.array([[r[f] for f in FEATURES] for r in rows])
    y = np.array([1.0 if r["class"] == 1.0 else -1.0 for r in rows])
    b = np.zeros(x.shape[1])
    for i in range(1, 101):
        eta = 1.0 / math.sqrt(i)
        sub = (np.where(y * (x @ b) < 1, -y, 0.0)[:, None] * x).mean(axis=0)
        nb = (1 - 0.01 * eta) * b - eta * sub
        stop = np.linalg.norm(nb - b) < 0.001 * max(np.linalg.norm(nb), 1.0)
        b = nb
        if stop:
            break
    got = training.svm_fit(spark, data_dir("sf0.01")).orderBy("feature_idx").collect()
    assert np.array([r["coefficient"] for r in got]) == pytest.approx(b, rel=1e-7, abs=1e-10)


def test_a_fit_keeps_its_rows_only_packed(spark, monkeypatch):
    seen, fit = [], descent.fit_logistic

    def watched(session, data, *rest):
        seen.append(data.is_cached)
        return fit(session, data, *rest)

    monkeypatch.setattr(descent, "fit_logistic", watched)
    rows = spark.createDataFrame([(0, 1.0, 2.0, 1.0, 1.0), (0, 2.0, -1.0, -1.0, 1.0), (0, -1.0, 0.5, 1.0, 1.0)], "_grp int, x0 double, x1 double, _y double, _w double")
    x, y = np.array([[1.0, 2.0], [2.0, -1.0], [-1.0, 0.5]]), np.array([1.0, -1.0, 1.0])
    beta, _, _ = numpy_descent(x, y, np.ones(3), 0.0, 5, 0.01)
    assert training._gd_single(spark, rows, 2, max_iter=5).beta == pytest.approx(beta)
    assert seen == [False]
