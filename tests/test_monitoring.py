"""Scorer comparison, alert thresholds, drift and binned areas against plain numpy."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck
from fraudframe.functions.columns import FEATURES
from fraudframe.operators import metrics
from fraudframe.plans import monitoring, training


def test_scorer_pairs_match_a_plain_count(spark):
    con = duck("sf0.01")
    label = dict(con.execute("SELECT txn_id, class FROM card_txn WHERE class IS NOT NULL").fetchall())
    rows = con.execute("SELECT txn_id, scorer, decision FROM txn_score WHERE decision IS NOT NULL ORDER BY scored_at, score_id").fetchall()
    decision = {(t, s): d for t, s, d in rows}
    expected = Counter(
        (float(label[t] == 1), d == label[t], decision[t, "scorer_b"] == label[t])
        for (t, s), d in decision.items()
        if s == "scorer_a" and t in label and (t, "scorer_b") in decision
    )
    got = monitoring.compare_scorers(spark, data_dir("sf0.01")).collect()
    assert {r["label"] for r in got} == {k[0] for k in expected}
    for r in got:
        counts = [expected[r["label"], a, b] for a, b in ((True, True), (True, False), (False, True), (False, False))]
        assert [r["both_right"], r["only_1_right"], r["only_2_right"], r["both_wrong"]] == counts
        assert r["n"] == sum(counts)
        apart = counts[1] + counts[2]
        assert r["mcnemar"] == (pytest.approx((counts[1] - counts[2]) ** 2 / apart) if apart else None)


def test_thresholds_are_the_best_on_training_rows(spark):
    z = training._split_rows(spark, data_dir("sf0.01")).collect()
    x, fraud = np.array([[r[f] for f in FEATURES] for r in z]), np.array([r["class"] == 1.0 for r in z])
    train = np.array([r["split"] == "train" for r in z])
    models = duck("sf0.01").execute(
        "SELECT model_id, list(coefficient ORDER BY feature_idx), any_value(intercept) FROM model_coef GROUP BY model_id"
    ).fetchall()
    got = {r["model_id"]: r for r in monitoring.tune_decision_threshold(spark, data_dir("sf0.01")).collect()}
    assert got.keys() == {m[0] for m in models}
    for model_id, beta, intercept in models:
        m = x @ np.array(beta) + intercept
        f1 = {t: 2 * (fraud & train & (m >= t)).sum() / ((train & (m >= t)).sum() + (fraud & train).sum()) for t in m[train]}
        best = max(f1.values())
        r = got[model_id]
        assert r["train_f1"] == pytest.approx(best)
        assert r["threshold"] == pytest.approx(max(t for t, f in f1.items() if f == best))
        flagged = m >= r["threshold"] - 1e-9
        assert (r["tp"], r["fp"]) == ((flagged & fraud & ~train).sum(), (flagged & ~fraud & ~train).sum())
        assert r["tp"] + r["fp"] + r["tn"] + r["fn"] == (~train).sum()


def test_drift_matches_sorted_samples(spark):
    got = {r["feature"]: r for r in monitoring.feature_drift(spark, data_dir("sf0.01")).collect()}
    assert got.keys() == set(FEATURES[1:])
    con = duck("sf0.01")
    for feature in ("v1", "v28", "amount"):
        rows = con.execute(f"SELECT DISTINCT ON (txn_id) time_s < 86400, {feature} FROM card_txn").fetchall()
        first, value = np.array([r[0] for r in rows]), np.array([np.nan if r[1] is None else r[1] for r in rows], dtype=float)
        a, b = (np.sort(value[day & ~np.isnan(value)]) for day in (first, ~first))
        gaps = [abs(np.searchsorted(a, t, "right") / len(a) - np.searchsorted(b, t, "right") / len(b)) for t in np.append(a, b)]
        r = got[feature]
        assert (r["n_1"], r["n_2"]) == (len(a), len(b))
        assert (r["missing_1"], r["missing_2"]) == (first.sum() - len(a), (~first).sum() - len(b))
        assert r["ks"] == pytest.approx(max(gaps))


def test_binned_area_holds_on_skewed_scores(spark):
    # One far outlier and nearly all scores close to 0.
    rng = np.random.default_rng(3)
    label = (np.arange(20_000) % 10 == 0).astype(float)
    score = rng.random(20_000) ** 4 * np.where(label == 1, 3e-3, 1e-3)
    score[0] = 1e6
    rows = spark.createDataFrame([("s", float(y), float(s)) for y, s in zip(label, score)], "scorer string, label double, score double")
    exact = metrics.roc_auc(rows, ["scorer"]).first()["auc"]
    rank = np.argsort(np.argsort(score)) + 1
    n = (label == 1).sum()
    assert exact == pytest.approx((rank[label == 1].sum() - n * (n + 1) / 2) / (n * (len(label) - n)))
    assert metrics.binned_roc_auc(rows, ["scorer"]).first()["auc"] == pytest.approx(exact, abs=0.002)


def test_weighted_lbfgs_is_stationary_and_balanced(spark):
    coefs = training.weighted_logistic_lbfgs(spark, data_dir("sf0.01")).orderBy("feature_idx").collect()
    beta, b = np.array([r["coefficient"] for r in coefs[:-1]]), coefs[-1]["coefficient"]
    rows = training._standardized_split(spark, data_dir("sf0.01")).where(F.col("split") == "train").collect()
    x, fraud = np.array([[r[f] for f in FEATURES] for r in rows]), np.array([r["class"] == 1.0 for r in rows])
    w = np.where(fraud, 0.5 / fraud.sum(), 0.5 / (~fraud).sum())
    p = 1 / (1 + np.exp(-(x @ beta + b)))
    assert (w * p).sum() == pytest.approx(0.5, abs=1e-5)
    assert np.linalg.norm((w * (p - fraud)) @ x + 0.01 * beta) < 1e-5
