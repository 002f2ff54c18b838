"""One interface for all classifier families: fit candidates, predict a split, keep the model.

A family turns a batch of tuning candidates into fitted classifiers. Each one
predicts fraud on any split of the same rows and can be stored, so that jobs which
compare or choose classifiers need not know what kind they are.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudframe.functions.columns import FEATURES, dot, signed_label
from fraudframe.operators import descent, forest, neighbors, scaling
from fraudframe.session import materialize
from fraudframe.sources.model_store import publish_model

Settings = Mapping[str, object]
DEFAULT_NEIGHBOURS = 5


@dataclass(frozen=True)
class Classifier:
    """``predict(split)`` gives label and prediction of its rows; ``save(folder)`` stores the model."""

    predict: Callable[[str], DataFrame]
    save: Callable[[str], object]


class Examples:
    """Rows (txn_id, features, class, split) for fitting and judging, as they are and as z-scores of the train split."""

    def __init__(self, rows: DataFrame):
        self.spark: SparkSession = rows.sparkSession
        self.rows = materialize(rows.withColumn("label", F.col("class").cast("double")))
        self.stats = scaling.moments(self.of("train"))
        self.scaled = materialize(scaling.standardized(self.rows, self.stats, keep=("txn_id", "split", "label")))

    def of(self, split: str, scaled: bool = False) -> DataFrame:
        return (self.scaled if scaled else self.rows).filter(F.col("split") == split)


def _given(settings: Settings, **defaults: object) -> dict[str, object]:
    """The defaults, each replaced by its setting where there is one."""
    return {k: v if settings.get(k) is None else settings[k] for k, v in defaults.items()}


def _linear(data: Examples, kind: str, beta: np.ndarray, decide: Callable[[Column], Column]) -> Classifier:
    def predict(split: str) -> DataFrame:
        return data.of(split, scaled=True).select("label", decide(dot(FEATURES, beta)).cast("double").alias("prediction"))

    def save(folder: str) -> str:
        return publish_model(data.spark, folder, kind, FEATURES, *scaling.raw_scale(beta, data.stats))

    return Classifier(predict, save)


def logistic_classifiers(data: Examples, candidates: Mapping[int, Settings]) -> dict[int, Classifier]:
    """Gradient descent without intercept; all candidates train in the same scans."""
    given = {key: _given(s, lam=0.0, max_iter=40, eps=0.01) for key, s in candidates.items()}
    design = descent.design(data.of("train", scaled=True), FEATURES, signed_label("label"))
    fits = descent.fit_logistic(data.spark, design, [descent.FitSpec(key, 0, **s) for key, s in given.items()], len(FEATURES))
    return {key: _linear(data, "logistic", fit.beta, lambda m: m >= 0) for key, fit in fits.items()}


def svm_classifiers(data: Examples, candidates: Mapping[int, Settings]) -> dict[int, Classifier]:
    """Full-batch subgradient descent on the mean hinge loss, without intercept."""
    design = descent.design_blocks(descent.design(data.of("train", scaled=True), FEATURES, signed_label("label")), len(FEATURES)).persist()
    found = {}
    try:
        for key, settings in candidates.items():
            s = _given(settings, lam=0.01, max_iter=100, step=1.0)
            fit = descent.fit_svm_subgradient(data.spark, design, [(0, 0)], len(FEATURES), s["step"], s["lam"], s["max_iter"])
            found[key] = _linear(data, "svm", fit[0], lambda m: m > 0)
    finally:
        design.unpersist()
    return found


def forest_classifiers(data: Examples, candidates: Mapping[int, Settings]) -> dict[int, Classifier]:
    """Random forests over z-scores, deciding by the mean probability of their trees."""

    def fit(settings: Settings) -> Classifier:
        s = _given(settings, num_trees=forest.TREES, max_depth=forest.MAX_DEPTH, min_leaf=1)
        model = forest.preset(s["min_leaf"], s["num_trees"]).setMaxDepth(s["max_depth"]).fit(train)

        def predict(split: str) -> DataFrame:
            rows = forest.vectors(data.of(split, scaled=True), FEATURES)
            fraud = forest.fraud_probability(model, rows, ("label",))
            return fraud.select("label", (F.col("probability") > 0.5).cast("double").alias("prediction"))

        return Classifier(predict, lambda folder: model.write().save(folder))

    train = materialize(forest.vectors(data.of("train", scaled=True), FEATURES)).cache()
    try:
        return {key: fit(settings) for key, settings in candidates.items()}
    finally:
        train.unpersist()


def neighbour_classifiers(data: Examples, candidates: Mapping[int, Settings]) -> dict[int, Classifier]:
    """Majority votes of exact nearest neighbours; one search at the largest k serves all candidates."""
    votes = {key: int(_given(s, k=DEFAULT_NEIGHBOURS)["k"]) for key, s in candidates.items()}
    train = data.of("train")

    @cache
    def nearest(split: str) -> DataFrame:
        return materialize(neighbors.exact_knn(train, data.of(split), FEATURES, max(votes.values())))

    def classifier(k: int) -> Classifier:
        def predict(split: str) -> DataFrame:
            voted = neighbors.majority_vote(nearest(split), k).withColumnRenamed("qid", "txn_id")
            return data.of(split).select("txn_id", "label").join(voted, "txn_id", "left").select("label", "prediction")

        return Classifier(predict, lambda folder: train.withColumn("k", F.lit(k)).write.parquet(folder))

    return {key: classifier(k) for key, k in votes.items()}


FAMILIES: dict[str, Callable[[Examples, Mapping[int, Settings]], dict[int, Classifier]]] = {
    "knn": neighbour_classifiers,
    "logistic": logistic_classifiers,
    "svm": svm_classifiers,
    "forest": forest_classifiers,
}


def in_batches(candidates: Sequence[tuple[int, str, Settings]], size: int) -> list[tuple[str, dict[int, Settings]]]:
    """Candidates by family, at most ``size`` together."""
    out = []
    for family in dict.fromkeys(f for _, f, _ in candidates):
        own = [(key, s) for key, f, s in candidates if f == family]
        out += [(family, dict(own[i : i + size])) for i in range(0, len(own), size)]
    return out
