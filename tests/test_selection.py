"""Choosing among all classifier families, against plain numpy on the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import data_dir
from fraudframe.functions.columns import FEATURES
from fraudframe.operators import splits
from fraudframe.operators.classifiers import in_batches
from fraudframe.operators.examples import valid_examples
from fraudframe.plans import selection
from fraudframe.sources import tables
from test_descent_jobs import numpy_descent


def _rates(truth: np.ndarray, alert: np.ndarray) -> tuple[float, float, float]:
    tp, fp, fn = (truth & alert).sum(), (~truth & alert).sum(), (truth & ~alert).sum()
    return tuple(float(a / b) if b else 0.0 for a, b in ((tp, tp + fp), (tp, tp + fn), (2 * tp, 2 * tp + fp + fn)))


def _subgradient(x: np.ndarray, y: np.ndarray, reg: float, iterations: int) -> np.ndarray:
    b = np.zeros(x.shape[1])
    for i in range(1, iterations + 1):
        eta = i**-0.5
        moved = (1 - reg * eta) * b - eta * (np.where(y * (x @ b) < 1, -y, 0.0) @ x) / len(y)
        done = np.linalg.norm(moved - b) < 0.001 * max(np.linalg.norm(moved), 1.0)
        b = moved
        if done:
            break
    return b


def test_every_family_is_judged_and_the_best_is_kept(spark):
    found = selection.select_classifier(spark, data_dir("sf0.01")).collect()
    grid = {r["candidate_id"]: r for r in tables.tuning_grid(spark, data_dir("sf0.01")).collect()}
    assert {r["candidate_id"]: r["family"] for r in found} == {k: r["family"] for k, r in grid.items()}
    best = min(found, key=lambda r: (-r["f1"], r["candidate_id"]))
    assert [r for r in found if r["selected"]] == [best]
    assert all((r["test_f1"] is not None) == r["selected"] for r in found)

    rows = valid_examples(tables.transactions(spark, data_dir("sf0.01"))).withColumn("split", splits.train_validation_test()).toPandas()
    x, fraud, split = rows[FEATURES].to_numpy(), rows["class"].to_numpy() == 1, rows["split"].to_numpy()
    train, held = split == "train", split == "validation"
    z = (x - x[train].mean(axis=0)) / x[train].std(axis=0, ddof=1)
    y = np.where(fraud, 1.0, -1.0)
    for r in found:
        g = grid[r["candidate_id"]]
        if g["family"] == "logistic":
            beta, _, _ = numpy_descent(z[train], y[train], 1.0, g["lam"], g["max_iter"], g["eps"])
            want = _rates(fraud[held], z[held] @ beta >= 0)
        elif g["family"] == "svm":
            want = _rates(fraud[held], z[held] @ _subgradient(z[train], y[train], g["lam"], g["max_iter"]) > 0)
        elif g["family"] == "knn":
            apart = ((x[held][:, None] - x[train]) ** 2).sum(axis=2)
            near = np.argsort(apart, axis=1, kind="stable")[:, : g["k"]]
            want = _rates(fraud[held], fraud[train][near].sum(axis=1) * 2 > g["k"])
        else:
            continue
        assert (r["precision"], r["recall"], r["f1"]) == pytest.approx(want), g


def test_batches_keep_families_apart():
    found = in_batches([(1, "a", {}), (2, "b", {}), (3, "a", {}), (4, "a", {})], 2)
    assert found == [("a", {1: {}, 3: {}}), ("a", {4: {}}), ("b", {2: {}})]
