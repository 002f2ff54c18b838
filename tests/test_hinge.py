"""The linear SVM with intercept on rows whose best separator is known."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudframe.operators import hinge


def fit(spark, rows, reg):
    data = spark.createDataFrame(rows, "x double, label double")
    return hinge.fit_linear_svm(hinge.svm_frame(data, ["x"], F.col("label") == 1.0), 1, reg)


def test_separable_rows_meet_the_margin(spark):
    beta, b = fit(spark, [(5.0, 1.0), (1.0, 0.0), (9.0, 1.0), (-3.0, 0.0)], 0.01)
    assert beta[0] == pytest.approx(0.5, abs=1e-3) and b == pytest.approx(-1.5, abs=5e-3)


def test_overlapping_rows_reach_the_best_of_a_grid(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 200)
    x = rng.normal(size=200) + y
    beta, b = fit(spark, [(float(v), float(c)) for v, c in zip(x, y)], 0.01)

    def objective(slope, shift):
        return np.maximum(0, 1 - (2 * y - 1) * (x * slope + shift)).mean() + 0.005 * slope**2

    best = min(objective(s, c) for s in np.linspace(0, 3, 121) for c in np.linspace(-3, 3, 241))
    assert objective(beta[0], b) <= best * (1 + 2e-4)


def test_one_class_and_no_rows(spark):
    beta, b = fit(spark, [(2.0, 1.0), (3.0, 1.0)], 0.01)
    assert min(beta[0] * 2 + b, beta[0] * 3 + b) >= 1 - 1e-2 and abs(beta[0]) < 1e-2
    beta, b = fit(spark, [], 0.01)
    assert beta.tolist() == [0.0] and b == 0.0
