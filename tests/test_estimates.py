"""Approximate and cross-validated jobs against exact or brute-force versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck
from fraudframe.functions.columns import FEATURES
from fraudframe.operators import splits
from fraudframe.operators.examples import valid_examples
from fraudframe.plans import  preparation, training
from fraudframe.sources import tables
from test_descent_jobs import numpy_descent


def test_quantiles_are_within_rank_error(spark):
    got = preparation.approx_feature_quantiles(spark, data_dir("sf0.01")).collect()
    con = duck("sf0.01")
    from fraudframe.plans.sql_fragments import USABLE_CTE

    values = {f: np.sort(np.array([r[0] for r in con.execute(f"WITH {USABLE_CTE} SELECT {f} FROM usable").fetchall()])) for f in FEATURES}
    for r in got:
        v = values[r["feature"]]
        n = len(v)
        lo = np.searchsorted(v, r["value"], side="left")
        hi = np.searchsorted(v, r["value"], side="right")
        target = r["q"] * n
        # Some rank of the returned value lies within (q +- 0.001) n.
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def _usable_numpy(spark, scale):
    rows = valid_examples(tables.transactions(spark, data_dir(scale))).collect()
    ids = np.array([r["txn_id"] for r in rows])
    x = np.array([[r[f] for f in FEATURES] for r in rows])
    cls = np.array([r["class"] for r in rows])
    return ids, x, cls


def _zscore(x, fit_rows):
    mu = x[fit_rows].mean(axis=0)
    sd = x[fit_rows].std(axis=0, ddof=1)
    z = np.where(sd > 0, (x - mu) / np.where(sd > 0, sd, 1.0), 0.0)
    return z


def test_regularization_path_matches_numpy(spark):
    ids, x, cls = _usable_numpy(spark, "sf0.001")
    split = {r["txn_id"]: r["split"] for r in preparation.split_train_test(spark, data_dir("sf0.001")).collect()}
    train = np.array([split[i] == "train" for i in ids])
    z = _zscore(x, train)
    y = np.where(cls == 1.0, 1.0, -1.0)
    got = {r["candidate_id"]: r for r in training.regularization_path(spark, data_dir("sf0.001")).collect()}
    grid = tables.tuning_grid(spark, data_dir("sf0.001")).where(F.col("family") == "logistic").collect()
    for c in grid:
        beta, trace, _ = numpy_descent(z[train], y[train], np.ones(train.sum()), c["lam"], c["max_iter"], c["eps"])
        r = got[c["candidate_id"]]
        assert r["iterations"] == len(trace)
        pred = np.where(z[~train] @ beta >= 0, 1.0, -1.0)
        assert r["test_accuracy"] == pytest.approx(np.mean(pred == y[~train]))


def test_cross_validation_matches_numpy(spark):
    ids, x, cls = _usable_numpy(spark, "sf0.001")
    usable = valid_examples(tables.transactions(spark, data_dir("sf0.001")))
    folds = {r["txn_id"]: r["fold"] for r in splits.stratified_folds(usable, "txn_id", "class").collect()}
    fold = np.array([folds[i] for i in ids])
    y = np.where(cls == 1.0, 1.0, -1.0)
    got = {r["candidate_id"]: r["mean_accuracy"] for r in training.cross_validated_logistic(spark, data_dir("sf0.001")).collect()}
    grid = tables.tuning_grid(spark, data_dir("sf0.001")).where(F.col("family") == "logistic").collect()
    for c in grid:
        accs = []
        for f in range(5):
            tr = fold != f
            z = _zscore(x, tr)
            beta, _, _ = numpy_descent(z[tr], y[tr], np.ones(tr.sum()), c["lam"], c["max_iter"], c["eps"])
            accs.append(np.mean(np.where(z[~tr] @ beta >= 0, 1.0, -1.0) == y[~tr]))
        assert got[c["candidate_id"]] == pytest.approx(np.mean(accs))
