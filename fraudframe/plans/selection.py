"""Choosing one classifier among all tuning candidates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudframe.operators import metrics, splits
from fraudframe.operators.classifiers import FAMILIES, Classifier, Examples, in_batches
from fraudframe.operators.examples import valid_examples
from fraudframe.session import job_folder
from fraudframe.sources import tables

BATCH = 32  # candidates fitted and judged together
RATES = ["precision", "recall", "f1"]


def _judged(models: dict[int, Classifier], split: str) -> dict[int, tuple[float, float, float]]:
    """Precision, recall and f1 of each model on a split, in one job; zeros without rows."""
    rows = [m.predict(split).withColumn("candidate_id", F.lit(key)) for key, m in models.items()]
    counts = metrics.rates(metrics.confusion_counts(reduce(DataFrame.unionByName, rows), ["candidate_id"]))
    found = {r["candidate_id"]: tuple(r[c] for c in RATES) for r in counts.collect()}
    return {key: found.get(key, (0.0, 0.0, 0.0)) for key in models}


def select_classifier(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Fit every tuning candidate of every family, choose the best on validation rows and test it once.

    The candidate of highest f1 is chosen, of equals the one with the lowest id.
    Only that one sees the test rows, so its figures there are not flattered by the
    choice, and only its model is kept, in ``store`` or in a fresh run folder. Of all
    fitted models, no more than one batch and the best so far exist at a time.
    """
    grid = [r.asDict() for r in tables.tuning_grid(spark, data_dir).orderBy("candidate_id").collect()]
    data = Examples(valid_examples(tables.transactions(spark, data_dir)).withColumn("split", splits.train_validation_test()))
    validated, best, chosen = {}, None, None
    for family, batch in in_batches([(r["candidate_id"], r["family"], r) for r in grid], BATCH):
        models = FAMILIES[family](data, batch)
        validated |= _judged(models, "validation")
        leader = min(validated, key=lambda key: (-validated[key][2], key))
        if leader in models:
            best, chosen = leader, models[leader]
    tested = {}
    if chosen is not None:
        tested = _judged({best: chosen}, "test")
        chosen.save(store or f"{job_folder(spark, 'select_classifier')}/model")
    rows = [(r["candidate_id"], r["family"], *validated[r["candidate_id"]], r["candidate_id"] == best, *tested.get(r["candidate_id"], (None,) * 3)) for r in grid]
    return spark.createDataFrame(
        rows,
        "candidate_id bigint, family string, precision double, recall double, f1 double, selected boolean, "
        "test_precision double, test_recall double, test_f1 double",
    )
