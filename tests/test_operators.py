"""Operators on small rows built here, with hand-derived expected values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudframe.functions.columns import softplus
from fraudframe.operators import descent, metrics, neighbors, splits


def test_softplus_is_finite_at_extreme_margins(spark):
    df = spark.createDataFrame([(800.0,), (-800.0,), (0.0,)], "z double")
    got = [r[0] for r in df.select(softplus(F.col("z"))).collect()]
    assert got[0] == pytest.approx(800.0)
    assert got[1] == pytest.approx(0.0, abs=1e-300)
    assert got[2] == pytest.approx(math.log(2.0))


def _small_design(spark, weights=None):
    # (x1, x2, label) rows with a hand-computed first descent step.
    rows = [(1.0, 2.0, 1.0), (2.0, -1.0, 0.0), (-1.0, -1.0, 0.0), (0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "a double, b double, label double")
    y = F.when(F.col("label") == 1.0, 1.0).otherwise(-1.0)
    w = None
    if weights:
        w = F.when(F.col("label") == 1.0, F.lit(weights[0])).otherwise(F.lit(weights[1]))
    return descent.design(df, ["a", "b"], y, w).cache()


@pytest.mark.parametrize(
    "lam,weights,step,beta,loss",
    [
        (0.0, None, 1.0, (0.0, 2.0), 0.965153),
        (1.0, None, 0.36, (0.0, 0.72), 2.217366),
        (0.0, (2.0, 2.0 / 3.0), 1.0, (0.666667, 2.666667), 0.646393),
    ],
)
def test_one_descent_step_matches_hand_values(spark, lam, weights, step, beta, loss):
    data = _small_design(spark, weights)
    states = descent.fit_logistic(spark, data, [descent.FitSpec(0, 0, lam, 1, 0.0)], 2)
    s = states[0]
    # At beta = 0 every case has total weight 4, so the loss is 4 ln 2.
    assert s.trace[0][1] == pytest.approx(4 * math.log(2.0))
    assert s.trace[0][3] == pytest.approx(step)
    assert s.beta == pytest.approx(np.array(beta), abs=1e-6)
    assert s.loss == pytest.approx(loss, abs=1e-6)
    assert s.k == 1


def test_descent_loss_never_rises_and_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 3))
    y = np.where(x @ np.array([1.5, -2.0, 0.5]) + rng.normal(size=200) > 0, 1.0, -1.0)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, c double, y double")
    data = descent.design(df, ["a", "b", "c"], F.col("y")).cache()
    s = descent.fit_logistic(spark, data, [descent.FitSpec(0, 0, 0.1, 15, 1e-6)], 3)[0]
    losses = [t[1] for t in s.trace]
    assert all(b <= a + 1e-9 for a, b in zip(losses, losses[1:]))

    # The same loop in numpy.
    def loss_grad(b):
        m = x @ b
        z = -y * m
        loss = np.sum(np.maximum(z, 0) + np.log1p(np.exp(-np.abs(z)))) + 0.1 * b @ b
        g = (-(y / (1 + np.exp(y * m)))) @ x + 0.2 * b
        return loss, g

    b = np.zeros(3)
    for _ in range(15):
        loss, g = loss_grad(b)
        if not np.linalg.norm(g) > 1e-6:
            break
        t = 1.0
        while loss_grad(b - t * g)[0] > loss - 0.2 * t * (g @ g):
            t *= 0.6
        b = b - t * g
    assert s.beta == pytest.approx(b, rel=1e-7, abs=1e-9)


def test_svm_fits_share_packed_rows(spark):
    rng = np.random.default_rng(4)
    x = np.vstack([rng.normal(size=(500, 2)), np.zeros((3, 2))])
    y = np.where(x[:, 0] + 0.3 * rng.normal(size=503) > 0, 1.0, -1.0)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, y double")
    data = descent.design(df, ["a", "b"], F.col("y"))
    packed = descent.design_blocks(data, 2)
    whole = descent.fit_svm_subgradient(spark, data, [(0, 0)], 2, iterations=40)[0]
    for near in (0, 50, 1000):  # however few rows are followed step by step
        assert descent.fit_svm_subgradient(spark, packed, [(0, 0)], 2, iterations=40, near=near)[0] == pytest.approx(whole, rel=1e-9)


def test_svm_subgradient_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(120, 2))
    y = np.where(x[:, 0] - x[:, 1] > 0.1, 1.0, -1.0)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, y double")
    data = descent.design(df, ["a", "b"], F.col("y")).cache()
    got = descent.fit_svm_subgradient(spark, data, [(0, 0)], 2, iterations=20)[0]
    b = np.zeros(2)
    for i in range(1, 21):
        eta = 1.0 / math.sqrt(i)
        active = y * (x @ b) < 1
        sub = (np.where(active, -y, 0.0)[:, None] * x).mean(axis=0)
        nb = (1 - 0.01 * eta) * b - eta * sub
        stop = np.linalg.norm(nb - b) < 0.001 * max(np.linalg.norm(nb), 1.0)
        b = nb
        if stop:
            break
    assert got == pytest.approx(b, rel=1e-9, abs=1e-12)


def test_exact_splits_have_exact_sizes_and_ignore_partitioning(spark):
    ids = spark.range(1, 1002).withColumnRenamed("id", "key")
    a = splits.exact_train_test(ids, "key", 1234, splits.floor_share(7, 10))
    b = splits.exact_train_test(ids.repartition(7), "key", 1234, splits.floor_share(7, 10))
    assert a.where("split = 'train'").count() == 700
    assert sorted(a.collect()) == sorted(b.collect())
    nested = splits.nested_holdout(ids, "key", 42)
    counts = {r["split"]: r["count"] for r in nested.groupBy("split").count().collect()}
    assert counts == {"train": 700, "validation": 270, "test": 31}


def test_rounding_of_sample_sizes():
    assert splits.floor_share(7, 10)(11) == 7
    assert splits.round_half_even_share(7, 10)(11) == 8
    assert splits.round_half_even_share(1, 2)(5) == 2
    assert splits.round_half_even_share(1, 2)(7) == 4
    assert splits.ceil_share(3, 10)(11) == 4


def test_folds_are_balanced_per_class(spark):
    rows = [(i, float(i % 3 == 0)) for i in range(1, 58)]
    df = spark.createDataFrame(rows, "key long, label double")
    folds = splits.stratified_folds(df, "key", "label")
    sizes = folds.groupBy("label", "fold").count().collect()
    by_label = {}
    for r in sizes:
        by_label.setdefault(r["label"], []).append(r["count"])
    for counts in by_label.values():
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_neighbour_ties_and_votes(spark):
    # Two training rows equally near the query: the lower key wins rank 1.
    train = spark.createDataFrame([(2, 1.0, 0.0, 1.0), (1, -1.0, 0.0, 0.0), (3, 5.0, 5.0, 1.0)], "txn_id long, a double, b double, class double")
    query = spark.createDataFrame([(10, 0.0, 0.0)], "txn_id long, a double, b double")
    nb = neighbors.exact_knn(train, query, ["a", "b"], 1)
    assert [(r["tid"], r["rank"]) for r in nb.collect()] == [(1, 1)]


def _votes(spark, pairs):
    rows = [(1, i + 1, 100 + i, float(d), float(lab)) for i, (d, lab) in enumerate(pairs)]
    return spark.createDataFrame(rows, "qid long, rank int, tid long, distance double, tlabel double")


def test_majority_and_weighted_votes(spark):
    tie = _votes(spark, [(1, 1), (2, 0), (3, 0), (4, 1)])
    assert neighbors.majority_vote(tie).first()["prediction"] == 1.0
    split = _votes(spark, [(1, 1), (3, 0), (4, 0)])
    assert neighbors.majority_vote(split).first()["prediction"] == 0.0
    assert neighbors.weighted_vote(split).first()["prediction"] == 1.0
    exact = _votes(spark, [(0, 1), (0.1, 0), (0.1, 0)])
    assert neighbors.weighted_vote(exact).first()["prediction"] == 1.0


def test_roc_of_hard_predictions(spark):
    rows = spark.createDataFrame([("s", 1.0, 1.0), ("s", 1.0, 0.0), ("s", 0.0, 0.0), ("s", 0.0, 0.0)], "g string, label double, score double")
    curve = sorted((r["fpr"], r["tpr"]) for r in metrics.roc_curve(rows, ["g"]).collect())
    assert curve == [(0.0, 0.0), (0.0, 0.5), (1.0, 1.0)]
    assert metrics.roc_auc(rows, ["g"]).first()["auc"] == pytest.approx(0.75)
    assert metrics.binned_roc_auc(rows, ["g"]).first()["auc"] == pytest.approx(0.75)


def test_rates_are_zero_without_denominators(spark):
    rows = spark.createDataFrame([("s", 1.0, 0.0), ("s", 0.0, 0.0)], "g string, label double, prediction double")
    r = metrics.rates(metrics.confusion_counts(rows, ["g"])).first()
    assert (r["precision"], r["recall"], r["f1"]) == (0.0, 0.0, 0.0)


def test_neighbours_survive_a_mass_of_identical_training_rows(spark):
    # A third of the training rows share one vector; only the lowest keys can be neighbours.
    same = [(i, 1.0, 1.0, 0.0) for i in range(1, 1201)]
    spread = [(5000 + i, float(i % 40), float(i // 40), 1.0) for i in range(2400)]
    train = spark.createDataFrame(same + spread, "txn_id long, a double, b double, class double")
    query = spark.createDataFrame([(1, 1.0, 1.0), (2, 30.5, 20.5)], "txn_id long, a double, b double")
    got = neighbors.exact_knn(train, query, ["a", "b"], 3).orderBy("qid", "rank").collect()
    first = [r["tid"] for r in got if r["qid"] == 1]
    assert first == [1, 2, 3]
    second = [(r["tid"], r["distance"]) for r in got if r["qid"] == 2]
    assert len(second) == 3 and all(dist == pytest.approx(math.sqrt(0.5)) for _, dist in second)
