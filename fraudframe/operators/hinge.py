"""Linear SVM with intercept, to a proven distance from the optimum.

The hinge has a kink, at which quasi-Newton solvers stall. Here a parabola of
shrinking width rounds the kink, and Newton steps minimise the rounded loss. It
never exceeds the true one, so the difference between the two at the rounded
optimum bounds how far the true loss is from its own minimum.

Each scan sums a fixed number of values over all rows, whatever their count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# No step comes first, so that one that gains nothing is never taken.
STEPS = np.append(0.0, 2.0 ** np.arange(1, -30, -1))
NARROWEST = 1e-10


def svm_frame(df: DataFrame, features: Sequence[str], positive: F.Column) -> DataFrame:
    """``signed``: the features and a constant 1, times the row's label of 1 or -1."""
    sign = F.when(positive, 1.0).otherwise(-1.0)
    return df.select(F.array(*[F.col(f).cast("double") * sign for f in features], sign).alias("signed"))


def _sum_rows(data: DataFrame, width: int, size: int, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``values`` (``size`` numbers) over blocks of rows of ``width`` columns."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += values(batch.column("signed").flatten().to_numpy().reshape(-1, width))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["place", "part"])

    sums = np.zeros(size)
    for row in data.mapInArrow(partial, "place long, part double").groupBy("place").agg(F.sum("part").alias("part")).collect():
        sums[row["place"]] = row["part"]
    return sums


def _rounded(short: np.ndarray, width: float) -> np.ndarray:
    """Hinge loss of rows that fall ``short`` of margin 1, its kink rounded over ``width``."""
    bent = np.clip(short, 0.0, width)
    return bent * (short - bent / 2) / width * (short > 0)


def fit_linear_svm(data: DataFrame, d: int, reg: float, gap: float = 1e-4) -> tuple[np.ndarray, float]:
    """(beta, b) minimising mean hinge + reg/2 |beta|^2, b unpenalised.

    ``data`` comes from ``svm_frame`` with ``d`` features and should be cached.
    The objective is within about a share ``gap`` of its minimum. Without rows,
    all coefficients are 0.
    """
    size = d + 1
    ridge = np.append(np.full(d, reg), 0.0)
    point, width = np.zeros(size), 1.0
    while True:

        def at_point(x: np.ndarray) -> np.ndarray:
            short = 1.0 - x @ point
            near = x[(short > 0) & (short < width)]
            slope = -(np.clip(short, 0.0, width) / width) @ x
            losses = [len(x), np.maximum(short, 0.0).sum(), _rounded(short, width).sum()]
            return np.concatenate([losses, slope, (near.T @ near / width).ravel()])

        sums = _sum_rows(data, size, 3 + size + size * size, at_point)
        if not sums[0]:
            return point[:d], 0.0
        n, (hinge, smooth), slope, bend = sums[0], sums[1:3] / sums[0], sums[3 : 3 + size] / sums[0], sums[3 + size :] / sums[0]
        slope = slope + ridge * point
        # The intercept has no penalty; a little curvature keeps its step finite.
        move = -np.linalg.solve(bend.reshape(size, size) + np.diag(np.append(ridge[:d], 1e-3 * reg)), slope)
        loss = hinge + ridge @ point**2 / 2
        allowed = max(hinge - smooth, gap * loss) / 10
        if -slope @ move / 2 > allowed:

            def along_move(x: np.ndarray) -> np.ndarray:
                short = 1.0 - x @ point
                change = x @ move
                return np.array([_rounded(short - t * change, width).sum() for t in STEPS])

            ahead = _sum_rows(data, size, len(STEPS), along_move) / n
            ahead += [ridge @ (point + t * move) ** 2 / 2 for t in STEPS]
            step = STEPS[int(np.argmin(ahead))]
            if step:
                point = point + step * move
                continue
        if hinge - smooth <= gap * loss or width <= NARROWEST:
            return point[:d], float(point[d])
        width /= 10
