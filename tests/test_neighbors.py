"""The neighbour search against brute force over all pairs, on rows made here."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from fraudframe.operators import neighbors
from fraudframe.operators.neighbors import exact_knn


def _frame(spark, vectors, folds, first_key=0):
    rows = [(first_key + i, *map(float, v), int(f), float(i % 2)) for i, (v, f) in enumerate(zip(vectors, folds, strict=True))]
    names = [f"x{j}" for j in range(vectors.shape[1])]
    return spark.createDataFrame(rows, f"txn_id long, {', '.join(n + ' double' for n in names)}, fold int, class double"), names


def _brute_force(train, queries, k, allowed):
    far = np.zeros((len(queries), len(train)))
    for j in range(train.shape[1]):
        far += (queries[:, j, None] - train[:, j]) ** 2
    far = np.where(allowed, np.sqrt(far), np.inf)
    order = np.argsort(far, axis=1, kind="stable")[:, :k]
    return {(q, r + 1): (t, far[q, t]) for q in range(len(queries)) for r, t in enumerate(order[q]) if far[q, t] < np.inf}


@pytest.mark.parametrize("width", [2, 12])
def test_neighbours_in_other_folds_match_brute_force(spark, width):
    rng = np.random.default_rng(width)
    vectors = np.round(rng.normal(size=(3000, width)) * rng.choice([1, 30], size=(3000, 1)), 1)
    vectors[500:1500] = vectors[500]  # a third of all rows are one vector
    vectors[1500:1800] = np.round(vectors[1500:1800])  # whole numbers tie often
    folds = rng.integers(0, 3, 3000)
    rows, names = _frame(spark, vectors, folds)
    found = exact_knn(rows.repartition(5), rows, names, 4, exclude="fold").collect()
    assert {(r["qid"], r["rank"]): (r["tid"], r["distance"]) for r in found} == _brute_force(vectors, vectors, 4, folds[:, None] != folds)
    assert all(r["tlabel"] == r["tid"] % 2 for r in found)


def test_queries_far_from_all_training_rows(spark):
    rng = np.random.default_rng(5)
    train = rng.normal(size=(400, 3))
    queries = np.vstack([rng.normal(size=(50, 3)) * 1e6, np.full((900, 3), 7.0)])
    known, names = _frame(spark, train, np.zeros(400))
    asked, _ = _frame(spark, queries, np.zeros(950))
    found = exact_knn(known, asked, names, 3).collect()
    assert {(r["qid"], r["rank"]): (r["tid"], r["distance"]) for r in found} == _brute_force(train, queries, 3, True)


def test_few_missing_and_no_rows(spark):
    schema = "txn_id long, a double, b double, class double"
    nan = float("nan")
    train = spark.createDataFrame([(1, 0.0, 0.0, 1.0), (2, 3.0, 4.0, None), (3, nan, 0.0, 1.0), (4, None, 0.0, 1.0), (None, 0.0, 0.0, 1.0)], schema)
    queries = spark.createDataFrame([(7, 0.0, 0.0, None), (8, nan, 1.0, None)], schema)
    found = exact_knn(train, queries, ["a", "b"], 5).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(7, 1, 1, 0.0, 1.0), (7, 2, 2, 5.0, None)]
    assert exact_knn(train.limit(0), queries, ["a", "b"], 5).count() == 0
    assert exact_knn(train, queries.limit(0), ["a", "b"], 5).count() == 0


def test_rows_are_placed_without_a_distance_to_every_pivot(monkeypatch):
    rng = np.random.default_rng(8)
    vectors, pivots = rng.normal(size=(3000, 6)) + 1e5, rng.normal(size=(500, 6)) + 1e5
    true = np.sqrt(sum((vectors[:, None, j] - pivots[:, j]) ** 2 for j in range(6)))
    measured, distance = [], neighbors._distance

    def counted(a, b):
        found = distance(a, b)
        measured.append(found.size)
        return found

    monkeypatch.setattr(neighbors, "_distance", counted)
    rows = pa.RecordBatch.from_pydict({"fold": np.zeros(3000, int), "vector": list(vectors)})
    placed = pa.Table.from_batches(neighbors._Cells(pivots, np.ones(500, int), 5).place([rows])).to_pandas()
    assert (placed["cell"] == true.argmin(axis=1)).all()
    assert (placed["radius"] == true.min(axis=1)).all()
    assert (placed["bound"] == np.sort(true, axis=1)[:, 4]).all()
    assert sum(measured) < 10 * len(vectors)


def test_only_queries_are_bounded_by_pivots(monkeypatch):
    rng = np.random.default_rng(9)
    vectors, pivots = rng.normal(size=(2000, 4)), rng.normal(size=(300, 4))
    asks, bounded, bound = np.arange(2000) % 5 == 0, [], neighbors._bound

    def counted(rows, *given):
        bounded.append(len(rows))
        return bound(rows, *given)

    monkeypatch.setattr(neighbors, "_bound", counted)
    rows = pa.RecordBatch.from_pydict({"fold": np.zeros(2000, int), "asks": asks, "vector": list(vectors)})
    placed = pa.Table.from_batches(neighbors._Cells(pivots, np.ones(300, int), 3).place([rows])).to_pandas()
    true = np.sort(np.sqrt(sum((vectors[:, None, j] - pivots[:, j]) ** 2 for j in range(4))), axis=1)
    assert sum(bounded) == asks.sum()
    assert (placed["bound"] == np.where(asks, true[:, 2], np.inf)).all()
