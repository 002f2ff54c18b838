"""Train-and-evaluate jobs against plain numpy versions on the same rows."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from fraudframe.functions.columns import FEATURES
from fraudframe.operators.examples import valid_examples
from fraudframe.plans import  training
from fraudframe.sources import tables
from test_descent_jobs import numpy_descent

SCALE = "sf0.01"


def _draw(seed: int | str, key: int) -> int:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)


@pytest.fixture(scope="module")
def rows(spark) -> pd.DataFrame:
    found = valid_examples(tables.transactions(spark, data_dir(SCALE))).toPandas()
    return found.assign(fraud=found["class"] == 1, train=[_draw(1234, i) / 2**32 < 0.7 for i in found.txn_id])


def _z(x: np.ndarray, train: np.ndarray, ddof: int = 1) -> np.ndarray:
    spread = x[train].std(axis=0, ddof=ddof)
    return np.where(spread > 0, (x - x[train].mean(axis=0)) / np.where(spread > 0, spread, 1), 0.0)


def _counts(truth: np.ndarray, alert: np.ndarray) -> dict[str, int]:
    return {"tp": (truth & alert).sum(), "fp": (~truth & alert).sum(), "tn": (~truth & ~alert).sum(), "fn": (truth & ~alert).sum()}


def _rates(truth: np.ndarray, alert: np.ndarray) -> dict[str, float]:
    c = _counts(truth, alert)
    share = lambda a, b: float(a / b) if b else 0.0
    return {"precision": share(c["tp"], c["tp"] + c["fp"]), "recall": share(c["tp"], c["tp"] + c["fn"]), "f1": share(2 * c["tp"], 2 * c["tp"] + c["fp"] + c["fn"])}


def test_balanced_weights_and_intercept(spark, rows):
    got = training.weighted_logistic_fit(spark, data_dir(SCALE), max_iter=8).orderBy("feature_idx").collect()
    fraud, train = rows.fraud.to_numpy(), rows.train.to_numpy()
    x = np.column_stack([_z(rows[FEATURES].to_numpy(), train), np.ones(len(rows))])[train]
    y, share = np.where(fraud[train], 1.0, -1.0), fraud[train].mean()
    beta, _, _ = numpy_descent(x, y, np.where(y > 0, 0.5 / share, 0.5 / (1 - share)), 0.0, 8, 0.01)
    assert [r["feature"] for r in got] == [*FEATURES, "intercept"]
    assert [r["coefficient"] for r in got] == pytest.approx(beta.tolist(), rel=1e-5, abs=1e-9)


def _per_class(truth: np.ndarray, alert: np.ndarray) -> dict[float | None, tuple]:
    ones, zeros, hit = _rates(truth, alert), _rates(~truth, ~alert), float((truth == alert).mean())
    return {1.0: tuple(ones.values()), 0.0: tuple(zeros.values()), None: (hit,) * 3}
