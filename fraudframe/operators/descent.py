"""Full-batch first-order trainers for linear models, batched over many models.

A *design* frame holds one row per training example: ``_grp`` (which data
group the row belongs to), features ``x0..x{d-1}``, signed label ``_y`` and
weight ``_w``. A *model* trains on one group; several models may share a
group (hyperparameter candidates) and several groups may share the frame
(cross-validation folds). Each pass joins the design with a tiny table of
the active models' coefficients on ``_grp`` (broadcast, at most one row per
model) and aggregates per model, so one scan serves every model and the
generated code is identical from one iteration to the next. Each pass is
one SQL statement over temporary views, analysed once.

Per iteration of logistic gradient descent one scan evaluates the loss of every
active model at a window of backtracking candidates t = b^j, using
(beta - t g).x = beta.x - t (g.x). The loss is convex, so once a candidate fails,
all longer steps do, and only the candidates around the expected one are looked
at. The same scan sums the gradient at the step accepted two iterations ago: steps
soon repeat or alternate, so that is nearly always the next one too, and only
otherwise does the gradient take a scan of its own.

Only coefficients, losses and gradients (a few numbers per model) travel to
the driver; the data never does. Losses and gradients are summed so that they do
not depend on the partitioning, and so neither does a fit on given examples.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudframe.functions.sums import rounding_constant, split_sum

ARMIJO = 0.2
SHRINK = 0.6
WINDOW = 8
BLOCK_ROWS = 4096  # design rows packed together
MODELS_AT_ONCE = 1000  # models of one scan, whose coefficients are broadcast


def feature_names(d: int) -> list[str]:
    return [f"x{i}" for i in range(d)]


def design(
    df: DataFrame,
    features: Sequence[str],
    y: Column,
    w: Column | None = None,
    group: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project examples to the design layout used by every pass."""
    cols = [F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)]
    return df.select(
        (group if group is not None else F.lit(0)).cast("int").alias("_grp"),
        *cols,
        y.cast("double").alias("_y"),
        (w if w is not None else F.lit(1.0)).cast("double").alias("_w"),
        *keep,
    )


@dataclass
class ModelRow:
    """Coefficients of one model for one pass."""

    key: int
    group: int
    beta: np.ndarray
    intercept: float = 0.0
    direction: np.ndarray | None = None
    steps: Sequence[float] = ()
    gradient_steps: Sequence[float] = ()


def _models_frame(spark: SparkSession, rows: Sequence[ModelRow], d: int, n_steps: int = 0) -> DataFrame:
    with_dir = any(r.direction is not None for r in rows)
    schema = ["_key long", "_grp int", "_c double"] + [f"b{i} double" for i in range(d)]
    if with_dir:
        schema += [f"g{i} double" for i in range(d)]
    schema += [f"t{j} double" for j in range(n_steps)]
    data = []
    for r in rows:
        rec = [int(r.key), int(r.group), float(r.intercept), *map(float, r.beta)]
        if with_dir:
            rec += list(map(float, r.direction if r.direction is not None else np.zeros(d)))
        steps = list(r.steps) + [0.0] * (n_steps - len(r.steps))
        rec += [float(t) for t in steps[:n_steps]]
        data.append(tuple(rec))
    return spark.createDataFrame(data, ", ".join(schema))


def _run_pass(spark: SparkSession, data: DataFrame, models: DataFrame, sql: str) -> list:
    """Run one pass written as a single SQL statement, and collect its small result.

    ``sql`` names the design ``{design}`` and the models ``{models}``. One
    statement is analysed once, where a chain of DataFrame calls would be
    re-analysed at every step; passes run many times, so this matters.
    """
    tag = uuid.uuid4().hex
    design_view, models_view = f"_design_{tag}", f"_models_{tag}"
    data.createOrReplaceTempView(design_view)
    models.createOrReplaceTempView(models_view)
    try:
        return spark.sql(sql.format(design=design_view, models=models_view)).collect()
    finally:
        spark.catalog.dropTempView(design_view)
        spark.catalog.dropTempView(models_view)


def _joined_sql(d: int, extra: str) -> str:
    """Design rows joined with the broadcast models on their group, plus ``extra`` columns."""
    xs = ", ".join(f"d.x{i}" for i in range(d))
    return (
        f"SELECT /*+ BROADCAST(m) */ m._key, d._y, d._w, {xs}, {extra} "
        "FROM {design} d JOIN {models} m ON d._grp = m._grp"
    )


def margin_sql(d: int, coef_prefix: str = "b", intercept: str | None = "_c", x_prefix: str = "x") -> str:
    """SQL text of sum_i x_i * coef_i (+ intercept), evaluated left to right."""
    m = " + ".join(f"{x_prefix}{i} * {coef_prefix}{i}" for i in range(d))
    return f"{m} + {intercept}" if intercept else m


SOFTPLUS_SQL = "(greatest({z}, 0D) + log1p(exp(-abs({z}))))"


@dataclass(frozen=True)
class Extent:
    """Number of design rows, and the largest absolute weight and features among them."""

    rows: int
    weight: float
    features: np.ndarray


def design_blocks(data: DataFrame, d: int) -> DataFrame:
    """Design rows packed by group: ``_block`` holds features, label and weight, one after the other.

    ``_n`` counts the rows of a block, and ``_top`` has the largest absolute weight and
    features. Rows with a missing value add nothing to a sum, and so are packed as zeros.
    """
    columns = [*feature_names(d), "_y", "_w"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column("_grp").to_numpy(zero_copy_only=False)
            values = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in columns])
            for c in columns:
                if batch.column(c).null_count:
                    values[:, batch.column(c).is_null().to_numpy(zero_copy_only=False)] = 0.0
            out = []
            for group in np.unique(groups):
                rows = values[:, groups == group]
                for start in range(0, rows.shape[1], BLOCK_ROWS):
                    block = rows[:, start : start + BLOCK_ROWS]
                    top = np.abs(block).max(axis=1)
                    out.append((int(group), block.shape[1], [top[-1], *top[:d]], block.tobytes()))
            types = [pa.int32(), pa.int64(), pa.list_(pa.float64()), pa.binary()]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=["_grp", "_n", "_top", "_block"])

    known = data.select("_grp", *columns).where("_grp is not null")
    return known.mapInArrow(pack, "_grp int, _n long, _top array<double>, _block binary")


def measure(spark: SparkSession, data: DataFrame, d: int) -> Extent:
    """The extent of a design or of its blocks, from which sums take their rounding constants."""
    columns = ["_w", *feature_names(d)]
    if "_block" in data.columns:
        rows, largest = F.sum("_n"), [F.max(F.get("_top", F.lit(i))).alias(c) for i, c in enumerate(columns)]
    else:
        rows, largest = F.count(F.lit(1)), [F.max(F.abs(F.col(c))).alias(c) for c in columns]
    row = data.agg(rows.alias("_n"), *largest).first()
    return Extent(row["_n"] or 0, row["_w"] or 0.0, np.array([row[c] or 0.0 for c in feature_names(d)], dtype=float))


def _margin(x: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Dot products of packed rows, added up feature by feature: the same for a row in any block."""
    total = x[0] * coefficients[0]
    for values, c in zip(x[1:], coefficients[1:], strict=True):
        total += values * c
    return total


def logistic_objective(
    spark: SparkSession, data: DataFrame, rows: Sequence[ModelRow], d: int, extent: Extent | None = None
) -> dict[int, tuple[int, float, np.ndarray]]:
    """Per model: (rows, sum of w*softplus(-y m), gradient of that sum) at its beta."""
    at_beta = [ModelRow(r.key, r.group, r.beta, r.intercept, np.zeros(d), [0.0], [0.0]) for r in rows]
    found = logistic_at_steps(spark, data, at_beta, d, extent)
    return {key: (n, losses[0], grads[0]) for key, (n, losses, grads) in found.items()}


def logistic_at_steps(
    spark: SparkSession, data: DataFrame, rows: Sequence[ModelRow], d: int, extent: Extent | None = None
) -> dict[int, tuple[int, list[float], list[np.ndarray]]]:
    """One scan: per model the rows, the loss at beta - t g for each of its steps t,
    and the gradient there for each of its gradient steps.

    The margin at a step is m - t (g.x), so each row computes two dot products,
    one softplus per step and one gradient per gradient step. ``extent`` is that of
    ``data``; without it, a scan of its own finds it.
    """
    blocks = data if "_block" in data.columns else design_blocks(data, d)
    extent = extent or measure(spark, data, d)
    pulls = np.array([rounding_constant(extent.weight * x, extent.rows) for x in extent.features])
    by_group: dict[int, list[tuple[ModelRow, list[float]]]] = {}
    for r in rows:
        widest = [abs(r.intercept) + float((np.abs(r.beta) + t * np.abs(r.direction)) @ extent.features) for t in r.steps]
        by_group.setdefault(r.group, []).append((r, [rounding_constant(extent.weight * (1.0 + m), extent.rows) for m in widest]))

    def sums(r: ModelRow, constants: list[float], block: np.ndarray) -> np.ndarray:
        x, y, w = block[:d], block[d], block[d + 1]
        margin, along = _margin(x, r.beta) + r.intercept, _margin(x, r.direction)
        parts = []
        for t, constant in zip(r.steps, constants, strict=True):
            z = -y * (margin - t * along)
            parts += split_sum(w * (np.maximum(z, 0.0) + np.log1p(np.exp(-np.abs(z)))), constant, extent.rows)
        for t in r.gradient_steps:
            pull = -w * y / (1.0 + np.exp(y * (margin - t * along)))
            # Feature by feature, the terms of a block stay in the processor's cache.
            parts += zip(*(split_sum(pull * values, constant, extent.rows) for values, constant in zip(x, pulls, strict=True)))
        return np.hstack(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[int, np.ndarray]] = {}
        with np.errstate(all="ignore"):
            for batch in batches:
                for group, packed in zip(batch.column("_grp").to_pylist(), batch.column("_block"), strict=True):
                    block = np.frombuffer(packed.as_buffer()).reshape(d + 2, -1)
                    for r, constants in by_group.get(group, ()):
                        n, total = found.get(r.key, (0, 0.0))
                        found[r.key] = n + block.shape[1], total + sums(r, constants, block)
        if found:
            totals = np.stack([total for _, total in found.values()], axis=1)
            columns = [pa.array(list(found), pa.int64()), pa.array([n for n, _ in found.values()], pa.int64()), *map(pa.array, totals)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    k, extra = len(rows[0].steps), len(rows[0].gradient_steps)
    names = ["_key", "_n", *(f"_s{i}" for i in range(2 * (k + extra * d)))]
    asked = blocks.where(F.col("_grp").isin(list(by_group)))  # other rows, such as those of a test split, need not reach Python
    partial = asked.select("_grp", "_block").mapInArrow(run, ", ".join(["_key long", "_n long", *(f"{c} double" for c in names[2:])]))
    found = {}
    for r in partial.groupBy("_key").agg(*[F.sum(c).alias(c) for c in names[1:]]).collect():
        losses, grads = np.array(r[2 : 2 + 2 * k]).reshape(k, 2), np.array(r[2 + 2 * k :]).reshape(extra, 2, d)
        found[r["_key"]] = (r["_n"], losses.sum(axis=1).tolist(), list(grads.sum(axis=1)))
    return found


@dataclass
class FitSpec:
    """One gradient-descent fit: which rows, penalty and stopping rule."""

    key: int
    group: int = 0
    lam: float = 0.0
    max_iter: int = 40
    eps: float = 0.01


@dataclass
class FitState:
    spec: FitSpec
    beta: np.ndarray
    k: int = 0
    done: bool = False
    loss: float | None = None
    grad: np.ndarray | None = None
    grad_norm: float | None = None
    n: int = 0
    tries: list[int] = field(default_factory=list)
    trace: list[tuple[int, float, float, float]] = field(default_factory=list)


@dataclass
class StepResult:
    step: float
    tries: int
    loss_after: float
    grad_after: np.ndarray | None


def search_steps(
    spark: SparkSession,
    data: DataFrame,
    items: Sequence[tuple[int, int, np.ndarray, np.ndarray, float, float]],
    d: int,
    recent: dict[int, list[int]] | None = None,
    extent: Extent | None = None,
) -> dict[int, StepResult]:
    """Backtracking step per model: first t in 1, b, b^2, ... with
    L(beta - t g) <= L(beta) - a t |g|^2, where L includes lam |beta|^2.

    ``items`` are (key, group, beta, g, L(beta), lam), and ``recent`` the numbers
    of tries that a model's last steps took. L is convex, so the steps that pass
    are all those below a bound: a window of candidates settles the search when
    it holds the last one that fails and the first that passes. The penalised
    gradient at the accepted point comes back with the step. A model without rows
    accepts the first step.
    """
    pending = {it[0]: it for it in items}
    lowest, first = {}, {}  # candidates before the lowest fail; the window begins at the first
    for key, (_, _, _, g, loss0, _) in pending.items():
        if not math.isfinite(loss0):
            raise FloatingPointError(f"non-finite loss for model {key}")
        # The loss is a sum of non-negative terms, so L(beta) - a t |g|^2 < 0 cannot be met.
        gg, j = float(g @ g), 0
        while SHRINK**j > 0 and loss0 - ARMIJO * SHRINK**j * gg < 0:
            j += 1
        lowest[key] = j
        hints = (recent or {}).get(key)
        first[key] = max(j, min(hints[-2:]) - WINDOW // 2) if hints else j
    extent = extent or measure(spark, data, d)
    found: dict[int, StepResult] = {}
    bare: list[ModelRow] = []
    while pending:
        rows = []
        for key, (_, grp, beta, g, _, _) in pending.items():
            hints = (recent or {}).get(key)
            likely = hints[-2:][0] - 1 if hints else first[key]
            rows.append(ModelRow(key, grp, beta, 0.0, g, [SHRINK ** (first[key] + i) for i in range(WINDOW)], [SHRINK**likely]))
        evals = logistic_at_steps(spark, data, rows, d, extent)
        for row in rows:
            key, (_, grp, beta, g, loss0, lam) = row.key, pending[row.key]
            gg = float(g @ g)
            _, losses, grads = evals.get(key, (0, [0.0] * WINDOW, [np.zeros(d)]))
            totals = [loss + lam * float((beta - t * g) @ (beta - t * g)) for t, loss in zip(row.steps, losses)]
            good = [i for i, (t, total) in enumerate(zip(row.steps, totals)) if math.isfinite(total) and total <= loss0 - ARMIJO * t * gg]
            if not good:
                lowest[key] = first[key] = first[key] + WINDOW
                if SHRINK ** first[key] == 0:
                    raise FloatingPointError(f"no acceptable step for model {key}")
            elif good[0] == 0 and first[key] > lowest[key]:
                first[key] = max(lowest[key], first[key] - WINDOW + 1)
            else:
                t, tries = row.steps[good[0]], first[key] + good[0] + 1
                found[key] = StepResult(t, tries, totals[good[0]], None)
                if t == row.gradient_steps[0]:
                    found[key].grad_after = grads[0] + 2.0 * lam * (beta - t * g)
                else:
                    bare.append(ModelRow(key, grp, beta - t * g))
                del pending[key]
    if bare:
        lams = {it[0]: it[5] for it in items}
        sums = logistic_objective(spark, data, bare, d, extent)
        for r in bare:
            _, _, grad = sums.get(r.key, (0, 0.0, np.zeros(d)))
            found[r.key].grad_after = grad + 2.0 * lams[r.key] * r.beta
    return found


def fit_logistic(
    spark: SparkSession,
    data: DataFrame,
    specs: Sequence[FitSpec],
    d: int,
    start: dict[int, FitState] | None = None,
    on_iteration: Callable[[FitState], None] | None = None,
) -> dict[int, FitState]:
    """Gradient descent with backtracking for every spec at once.

    Loop per model: while k < max_iter and |g| > eps at the current beta,
    take the first acceptable backtracking step, in about one scan per
    iteration. ``state.loss`` and ``state.grad_norm`` end at the final beta.
    ``start`` resumes models from saved states; ``on_iteration`` is called
    after every completed update (to persist progress). Beyond
    ``MODELS_AT_ONCE``, specs are fitted in successive batches.
    """
    if len(specs) > MODELS_AT_ONCE:
        batches = (specs[i : i + MODELS_AT_ONCE] for i in range(0, len(specs), MODELS_AT_ONCE))
        return {k: s for batch in batches for k, s in fit_logistic(spark, data, batch, d, None, on_iteration).items()}
    states = dict(start or {})
    for s in specs:
        states.setdefault(s.key, FitState(s, np.zeros(d)))
    blocks = design_blocks(data, d).persist()
    try:
        return _descend(spark, blocks, states, d, on_iteration)
    finally:
        blocks.unpersist()


def _descend(
    spark: SparkSession, data: DataFrame, states: dict[int, FitState], d: int, on_iteration: Callable[[FitState], None] | None
) -> dict[int, FitState]:
    extent = measure(spark, data, d)
    fresh = [s for s in states.values() if s.grad is None]
    if fresh:
        obj = logistic_objective(spark, data, [ModelRow(s.spec.key, s.spec.group, s.beta) for s in fresh], d, extent)
        for s in fresh:
            n, loss, grad = obj.get(s.spec.key, (0, 0.0, np.zeros(d)))
            s.n = n
            s.loss = loss + s.spec.lam * float(s.beta @ s.beta)
            s.grad = grad + 2.0 * s.spec.lam * s.beta
    while True:
        stepping = []
        for s in states.values():
            if s.done:
                continue
            s.grad_norm = float(np.sqrt(s.grad @ s.grad))
            if s.k < s.spec.max_iter and s.grad_norm > s.spec.eps:
                stepping.append(s)
            else:
                s.done = True
        if not stepping:
            break
        items = [(s.spec.key, s.spec.group, s.beta, s.grad, s.loss, s.spec.lam) for s in stepping]
        steps = search_steps(spark, data, items, d, {s.spec.key: s.tries for s in stepping}, extent)
        for s in stepping:
            res = steps[s.spec.key]
            s.trace.append((s.k, s.loss, s.grad_norm, res.step))
            s.beta = s.beta - res.step * s.grad
            s.loss = res.loss_after
            s.grad = res.grad_after
            s.k += 1
            s.tries = [*s.tries, res.tries][-2:]
            if on_iteration is not None:
                on_iteration(s)
    return states


NEAR_ROWS = 32_768
# Rows are told apart by how far a model must move before they change sides, in steps of a quarter octave.
REACH_STEPS = 4
MAX_REACH = 400


def _reach(block: np.ndarray, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each packed row: -y x, 1 - y m (above 0 for margin violators) and its range of reach."""
    x, y = block[: len(beta)], block[len(beta)]
    gap, norm = 1.0 - y * _margin(x, beta), np.sqrt(_margin(x, x))
    with np.errstate(all="ignore"):
        ranges = np.floor(REACH_STEPS * np.log2(np.abs(gap) / norm))
    return -y * x, gap, np.fmax(np.fmin(ranges, MAX_REACH), -MAX_REACH).astype(int)


def _screen(
    data: DataFrame, group: int, beta: np.ndarray, near: int
) -> tuple[int, float, np.ndarray, np.ndarray]:
    """Rows in all, how far the model may move, the far rows' subgradient sum, and the near rows as -y x.

    ``data`` holds packed rows. A row changes sides only if the model moves by
    |1 - y m| / |x|. Up to ``near`` rows for which that is least are near; the others
    keep their part in the sum for as long as the model stays within the distance returned.
    """
    d, ranges = len(beta), np.arange(-MAX_REACH, MAX_REACH + 1)
    names = [f"_s{i}" for i in range(d)]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for block in batch.column("_block"):
                yield np.frombuffer(block.as_buffer()).reshape(d + 2, -1)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(len(ranges), int), np.zeros((d, len(ranges)))
        for block in packed(batches):
            pull, gap, reach = _reach(block, beta)
            n += np.bincount(reach + MAX_REACH, minlength=len(ranges))
            for i, values in enumerate(pull):
                sums[i] += np.bincount(reach + MAX_REACH, np.where(gap > 0, values, 0.0), len(ranges))
        met = n > 0
        yield pa.RecordBatch.from_arrays([pa.array(c[met]) for c in (ranges, n, *sums)], names=["_b", "_n", *names])

    rows = data.where(F.col("_grp") == group).select("_block")
    sums = rows.mapInArrow(total, ", ".join(["_b long, _n long", *(f"{c} double" for c in names)]))
    found = sorted(sums.groupBy("_b").agg(*(F.sum(c).alias(c) for c in ["_n", *names])).collect())
    ends = np.cumsum([r["_n"] for r in found])
    first_far = int(np.searchsorted(ends, near, side="right"))
    far = sum((np.array(r[2:]) for r in found[first_far:]), np.zeros(d))
    if first_far == len(found):
        cut, distance = MAX_REACH + 1, math.inf
    else:
        cut = found[first_far]["_b"]
        distance = 0.0 if cut == -MAX_REACH else 2.0 ** (cut / REACH_STEPS) * (1 - 1e-9)
    if not first_far:
        return int(ends[-1]) if len(ends) else 0, distance, far, np.empty((0, d))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in packed(batches):
            pull, _, reach = _reach(block, beta)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in pull[:, reach < cut]], names=names)

    picked = rows.mapInArrow(pick, ", ".join(f"{c} double" for c in names)).toArrow()
    return int(ends[-1]), distance, far, np.column_stack([c.to_numpy() for c in picked.columns])


def fit_svm_subgradient(
    spark: SparkSession,
    data: DataFrame,
    keys: Sequence[tuple[int, int]],
    d: int,
    step: float = 1.0,
    reg: float = 0.01,
    iterations: int = 100,
    tol: float = 0.001,
    near: int = NEAR_ROWS,
) -> dict[int, np.ndarray]:
    """Deterministic full-batch subgradient descent on mean hinge + reg/2 |beta|^2.

    For i = 1..iterations with eta = step / sqrt(i):
    beta' = (1 - reg eta) beta - eta * mean subgradient; a model stops after
    the first step with |beta' - beta| < tol * max(|beta'|, 1).
    ``keys`` are (model key, data group). ``data`` is a design or its ``design_blocks``.

    The subgradient depends on beta only through the set of rows with y m < 1.
    After a pass over all rows, only those near that boundary can enter or leave
    the set while the model moves a little, so steps need no further pass until it
    has moved too far. At most ``near`` rows are held outside Spark.
    """
    if "_block" not in data.columns:
        blocks = design_blocks(data, d).persist()
        try:
            return fit_svm_subgradient(spark, blocks, keys, d, step, reg, iterations, tol, near)
        finally:
            blocks.unpersist()
    out = {}
    for key, group in keys:
        beta, done, moving = np.zeros(d), 0, True
        while moving and done < iterations:
            start = beta
            n, distance, far, rows = _screen(data, group, start, near)
            while True:
                total = far + rows[rows @ beta > -1.0].sum(axis=0)  # rows are -y x, so this is y m < 1
                done += 1
                eta = step / math.sqrt(done)
                moved = (1.0 - reg * eta) * beta - eta * (total / n if n else total)
                moving = float(np.linalg.norm(moved - beta)) >= tol * max(float(np.linalg.norm(moved)), 1.0)
                beta = moved
                if not moving or done >= iterations or float(np.linalg.norm(beta - start)) >= distance:
                    break
        out[key] = beta
    return out


def evaluate_linear(
    spark: SparkSession,
    data: DataFrame,
    rows: Sequence[ModelRow],
    d: int,
    inclusive: bool = True,
) -> list:
    """Per model key: tp, fp, tn, fn of sign(beta.x + c) against y = +1, the
    weighted logistic loss and the row count."""
    inner = _joined_sql(d, f"{margin_sql(d, 'm.b', 'm._c', 'd.x')} AS _m")
    pred = "_m >= 0" if inclusive else "_m > 0"
    sql = (
        "SELECT _key, "
        f"count_if(({pred}) AND _y = 1D) AS tp, count_if(({pred}) AND _y <> 1D) AS fp, "
        f"count_if(NOT ({pred}) AND _y <> 1D) AS tn, count_if(NOT ({pred}) AND _y = 1D) AS fn, "
        f"sum(_w * {SOFTPLUS_SQL.format(z='(-_y * _m)')}) AS loss, count(1) AS n "
        f"FROM ({inner}) GROUP BY _key"
    )
    return _run_pass(spark, data, _models_frame(spark, rows, d), sql)
