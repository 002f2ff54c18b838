"""Sums, losses and fits that do not depend on how rows are dealt to partitions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from fraudframe.operators import descent, scaling


def spread_numbers(n: int) -> np.ndarray:
    rng = np.random.default_rng(4)
    return rng.normal(size=n) * 10.0 ** rng.integers(-9, 9, size=n)


def test_fit_is_bit_equal_on_any_partitioning(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(3000, 4)) * [1.0, 1e-3, 50.0, 7.0]
    y = np.where(x @ [0.5, 100.0, -0.02, 0.1] + rng.normal(size=3000) > 0, 1.0, -1.0)
    rows = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, c double, e double, y double")
    fits = []
    for parts in (3, 8, 50):
        data = descent.design(rows.repartition(parts), ["a", "b", "c", "e"], F.col("y"), F.lit(1.7)).cache()
        state = descent.fit_logistic(spark, data, [descent.FitSpec(0, 0, 0.1, 12, 1e-9)], 4)[0]
        fits.append((state.k, state.loss, *state.beta))
        data.unpersist()
    assert fits[0] == fits[1] == fits[2] and fits[0][0] == 12


def test_quantile_sketches_merge_over_many_partitions(spark):
    n = 40_000
    df = spark.range(n).select(((F.col("id") * 7919) % n).cast("double").alias("a"), F.lit(None).cast("double").alias("b"))
    df = df.union(spark.createDataFrame([(math.nan, math.nan)] * 500, "a double, b double")).repartition(300)
    found = {(r["feature"], r["q"]): r["value"] for r in scaling.quantiles(df, [0.1, 0.5, 0.9], ["a", "b"]).collect()}
    assert found.keys() == {("a", 0.1), ("a", 0.5), ("a", 0.9)}  # a feature without values has no quantiles
    assert all(abs(value - q * n) <= 0.001 * n and value == int(value) for (_, q), value in found.items())
    assert scaling.quantiles(df.limit(0), [0.5], ["a"]).count() == 0


def test_packed_rows_give_the_losses_and_gradients_of_their_group(spark):
    rng = np.random.default_rng(3)
    x, y, w, group = rng.normal(size=(900, 3)), rng.choice([-1.0, 1.0], 900), rng.random(900), rng.integers(0, 3, 900)
    rows = [(*map(float, r), float(a), float(b), int(g)) for r, a, b, g in zip(x, y, w, group)]
    df = spark.createDataFrame([*rows, (None, 1.0, 1.0, 1.0, 1.0, 1)], "a double, b double, c double, y double, w double, g int")
    data = descent.design(df, ["a", "b", "c"], F.col("y"), F.col("w"), F.col("g"))
    blocks = descent.design_blocks(data, 3)
    beta = np.array([0.5, -1.0, 2.0])
    found = descent.logistic_objective(spark, blocks, [descent.ModelRow(10 + g, g, beta, 0.25) for g in range(4)], 3)
    assert descent.measure(spark, blocks, 3).rows == 901 and set(found) == {10, 11, 12}
    for g in range(3):
        at = group == g
        z = y[at] * (x[at] @ beta + 0.25)
        n, loss, gradient = found[10 + g]
        assert n == at.sum() + (g == 1)  # the row without a feature counts, and adds nothing
        assert loss == pytest.approx(w[at] @ np.log1p(np.exp(-z)))
        assert gradient == pytest.approx(-(w[at] * y[at] / (1 + np.exp(z))) @ x[at])


def test_rows_of_groups_without_a_model_are_not_read(spark):
    rows = spark.createDataFrame([(0, 1.0, 1.0), (0, 2.0, -1.0), (1, 3.0, 1.0)], "g int, a double, y double")
    blocks = descent.design_blocks(descent.design(rows.coalesce(1), ["a"], F.col("y"), group=F.col("g")), 1)
    extent = descent.measure(spark, blocks, 1)
    # Made up for this test: a block that cannot be read stands in for the other group.
    spoilt = blocks.withColumn("_block", F.when(F.col("_grp") == 1, F.lit(b"x")).otherwise(F.col("_block")))
    found = descent.logistic_objective(spark, spoilt, [descent.ModelRow(7, 0, np.zeros(1))], 1, extent)
    assert found[7][0] == 2 and found[7][1] == pytest.approx(2 * math.log(2)) and found[7][2] == pytest.approx([0.5])
