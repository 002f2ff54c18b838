"""Training jobs for linear models: gradient descent, L-BFGS and SVMs.

Every fit follows the same shape: build the modelling rows with Spark
(usable, one per transaction, keyed split), compute scaling statistics in
one aggregation, project to the design layout, then iterate with the
batched passes of :mod:`fraudframe.operators.descent`. Logistic fits keep
only packed rows; other fits checkpoint and cache the design. Traces and coefficients are written as
small tables in a fresh run folder under the shared checkpoint folder.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudframe.functions.columns import (
    FEATURES,
    FIXED_NEGATIVE_WEIGHT,
    FIXED_POSITIVE_WEIGHT,
    dot,
    keyed_uniform,
    signed_label,
)
from fraudframe.operators import descent, hinge, metrics, models, scaling, splits
from fraudframe.operators.examples import valid_examples
from fraudframe.session import fingerprint, job_folder, materialize
from fraudframe.sources import exports, tables
from fraudframe.sources.model_store import publish_model

D = len(FEATURES)
TRACE_SCHEMA = "iteration int, loss double, grad_norm double, step double"
COEF_SCHEMA = "feature_idx int, feature string, coefficient double"


@contextmanager
def cached(df: DataFrame):
    """Checkpointed and cached for the duration of an iterative fit."""
    frame = materialize(df).cache()
    try:
        yield frame
    finally:
        frame.unpersist()


def _split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable transactions with their keyed train/test split."""
    usable = valid_examples(tables.labelled_transactions(spark, data_dir))
    return materialize(usable.withColumn("split", splits.train_test()))


def _scaled_split(spark: SparkSession, data_dir: str, population: bool = False) -> tuple[DataFrame, scaling.FeatureStats]:
    """Z-scored rows with their split, and the statistics of the training rows behind them."""
    rows = _split_rows(spark, data_dir)
    stats = scaling.moments(rows.where(F.col("split") == "train"), population=population)
    return scaling.standardized(rows, stats, keep=("txn_id", "split", "class")), stats


def _standardized_split(spark: SparkSession, data_dir: str, population: bool = False) -> DataFrame:
    return _scaled_split(spark, data_dir, population)[0]


def _coefficient_frame(spark: SparkSession, beta: np.ndarray, names: Sequence[str]) -> DataFrame:
    rows = [(i, n, float(b)) for i, (n, b) in enumerate(zip(names, beta, strict=True))]
    return spark.createDataFrame(rows, COEF_SCHEMA)


def _trace_frame(spark: SparkSession, trace) -> DataFrame:
    return spark.createDataFrame([(int(k), float(l), float(g), float(t)) for k, l, g, t in trace], TRACE_SCHEMA)


def _keep_fit(
    spark: SparkSession,
    job: str,
    beta: np.ndarray,
    stats: scaling.FeatureStats | None = None,
    intercept: float = 0.0,
    kind: str = "logistic",
    trace=None,
    store: str | None = None,
) -> None:
    """Publish a model for unscaled features, from one for z-scores if ``stats`` are given, and write its trace.

    Scoring jobs read it back from ``store``, by default a fresh one in the job's run folder.
    """
    out = job_folder(spark, job)
    if stats is not None:
        beta, shift = scaling.raw_scale(beta, stats)
        intercept += shift
    publish_model(spark, store or f"{out}/models", kind, FEATURES, beta, intercept)
    if trace is not None:
        _trace_frame(spark, trace).coalesce(1).write.parquet(f"{out}/trace")


def _balanced_weight(train: DataFrame) -> F.Column:
    """n_train / (2 n_class) by the row's class, from one small aggregation."""
    counts = train.groupBy("class").count().collect()
    n = sum(r["count"] for r in counts)
    expr = None
    for r in counts:
        w = n / (2.0 * r["count"])
        cond = F.col("class").eqNullSafe(F.lit(r["class"]))
        expr = F.when(cond, F.lit(w)) if expr is None else expr.when(cond, F.lit(w))
    return expr if expr is not None else F.lit(1.0)


def _gd_single(spark, design_df, d, max_iter=40, eps=0.01, lam=0.0):
    return descent.fit_logistic(spark, design_df, [descent.FitSpec(0, 0, lam, max_iter, eps)], d)[0]


def logistic_fit(
    spark: SparkSession, data_dir: str, lam: float = 0.0, max_iter: int = 40, eps: float = 0.01, store: str | None = None
) -> DataFrame:
    """Gradient-descent logistic regression without intercept on z-scored training rows.

    ``lam`` penalises the squared coefficients; the fit ends after ``max_iter``
    steps or once the gradient's norm is at most ``eps``. The model is published in ``store``.
    """
    z, stats = _scaled_split(spark, data_dir)
    train = z.where(F.col("split") == "train")
    state = _gd_single(spark, descent.design(train, FEATURES, signed_label("class")), D, max_iter, eps, lam)
    _keep_fit(spark, "logistic_fit", state.beta, stats, trace=state.trace, store=store)
    return _coefficient_frame(spark, state.beta, FEATURES)


def weighted_logistic_fit(
    spark: SparkSession, data_dir: str, lam: float = 0.0, max_iter: int = 40, eps: float = 0.01, store: str | None = None
) -> DataFrame:
    """Class-balanced gradient descent with an appended constant (intercept) feature; settings as in ``logistic_fit``."""
    z, stats = _scaled_split(spark, data_dir)
    z = z.withColumn("intercept", F.lit(1.0))
    train = materialize(z.where(F.col("split") == "train"))
    names = [*FEATURES, "intercept"]
    dz = descent.design(train, names, signed_label("class"), _balanced_weight(train))
    state = _gd_single(spark, dz, len(names), max_iter, eps, lam)
    _keep_fit(spark, "weighted_logistic_fit", state.beta[:-1], stats, float(state.beta[-1]), trace=state.trace, store=store)
    return _coefficient_frame(spark, state.beta, names)


def logistic_fit_lbfgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-regularised logistic regression (mean loss + 0.005 |beta|^2) solved to convergence."""
    z = _standardized_split(spark, data_dir).withColumn("_label01", (F.col("class") == 1.0).cast("double"))
    train = models.ml_frame(z.where(F.col("split") == "train"), FEATURES)
    with cached(train) as data:
        beta = models.fit_l2_logistic(data, reg=0.01)
    return _coefficient_frame(spark, beta, FEATURES)


def weighted_logistic_lbfgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced logistic regression with an intercept, solved to convergence.

    Minimises the weighted mean loss + 0.005 |beta|^2 on z-scored training
    rows. No rows if the training rows lack a class.
    """
    z = _standardized_split(spark, data_dir).withColumn("_label01", (F.col("class") == 1.0).cast("double"))
    train = z.where(F.col("split") == "train")
    names = [*FEATURES, "intercept"]
    if train.select("_label01").distinct().count() < 2:
        return spark.createDataFrame([], COEF_SCHEMA)
    weighted = train.withColumn("weight", _balanced_weight(train))
    with cached(models.ml_frame(weighted, FEATURES, keep=["weight"])) as data:
        beta, b = models.fit_weighted_logistic(data, reg=0.01)
    return _coefficient_frame(spark, np.append(beta, b), names)


def _logistic_candidates(spark: SparkSession, data_dir: str) -> list:
    grid = tables.tuning_grid(spark, data_dir).where(F.col("family") == "logistic")
    return grid.select("candidate_id", "lam", "max_iter", "eps").collect()


def regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """One gradient-descent fit per logistic candidate, compared on the test split.

    All candidates train in the same scans: each pass joins the training
    rows with the candidates' coefficients and aggregates per candidate.
    """
    cands = _logistic_candidates(spark, data_dir)
    z = _standardized_split(spark, data_dir)
    dz = descent.design(z, FEATURES, signed_label("class"), group=(F.col("split") == "test").cast("int"))
    specs = [
        descent.FitSpec(c["candidate_id"], 0, float(c["lam"] or 0.0), int(c["max_iter"] or 0), float(c["eps"] or 0.0))
        for c in cands
    ]
    states = descent.fit_logistic(spark, dz, specs, D)
    rows = [descent.ModelRow(s.spec.key, 1, s.beta) for s in states.values()]
    ev = {r["_key"]: r for r in descent.evaluate_linear(spark, dz, rows, D)} if rows else {}
    out = []
    for s in states.values():
        r = ev.get(s.spec.key)
        acc = (r["tp"] + r["tn"]) / r["n"] if r is not None and r["n"] else None
        out.append((s.spec.key, s.k, s.loss, acc))
    return spark.createDataFrame(out, "candidate_id bigint, iterations int, train_loss double, test_accuracy double")


def cross_validated_logistic(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five-fold stratified cross-validation of the gradient-descent fit per candidate.

    Each row trains the models of the k - 1 folds it does not belong to, so
    the design holds each row once per such fold, standardized by that
    fold's training statistics (computed in one grouped aggregation). All
    candidate x fold models then train together in the same passes.
    """
    cands = _logistic_candidates(spark, data_dir)
    usable = materialize(valid_examples(tables.transactions(spark, data_dir)))
    folded = materialize(splits.stratified_folds(usable, "txn_id", "class", seed=5, k=k))
    others = F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda f: f != F.col("fold"))
    outside = folded.withColumn("_train_of", F.explode(others))
    aggs = []
    for i, f in enumerate(FEATURES):
        aggs += [F.avg(f).alias(f"m{i}"), F.stddev_samp(f).alias(f"s{i}")]
    stats = {r["_train_of"]: r for r in outside.groupBy("_train_of").agg(*aggs).collect()}

    def zcols(fold_col: str):
        cols = []
        for i, f in enumerate(FEATURES):
            expr = F.lit(0.0)
            for fold, r in stats.items():
                expr = F.when(F.col(fold_col) == fold, scaling.zscore(f, r[f"m{i}"], r[f"s{i}"])).otherwise(expr)
            cols.append(expr.alias(f))
        return cols

    y = signed_label("class")
    train_design = descent.design(outside.select("_train_of", "class", *zcols("_train_of")), FEATURES, y, group=F.col("_train_of"))
    held_design = descent.design(folded.select("fold", "class", *zcols("fold")), FEATURES, y, group=F.col("fold"))
    specs = []
    for c in cands:
        for f in range(k):
            specs.append(
                descent.FitSpec(c["candidate_id"] * k + f, f, float(c["lam"] or 0.0), int(c["max_iter"] or 0), float(c["eps"] or 0.0))
            )
    states = descent.fit_logistic(spark, train_design, specs, D)
    rows = [descent.ModelRow(s.spec.key, s.spec.group, s.beta) for s in states.values()]
    ev = {r["_key"]: r for r in descent.evaluate_linear(spark, held_design, rows, D)} if rows else {}
    out = []
    for c in cands:
        accs = []
        for f in range(k):
            r = ev.get(c["candidate_id"] * k + f)
            if r is not None and r["n"]:
                accs.append((r["tp"] + r["tn"]) / r["n"])
        out.append((c["candidate_id"], float(np.mean(accs)) if accs else None))
    return spark.createDataFrame(out, "candidate_id bigint, mean_accuracy double")


def _share(a: float, b: float) -> float:
    """a / b, 0 when b is 0."""
    return a / b if b else 0.0


def _train_eval(
    spark: SparkSession, data_dir: str, weighted: bool, job: str, lam: float, max_iter: int, eps: float, store: str | None
) -> DataFrame:
    rows = _split_rows(spark, data_dir)
    y = signed_label("class")
    w = F.when(y > 0, F.lit(FIXED_POSITIVE_WEIGHT)).otherwise(F.lit(FIXED_NEGATIVE_WEIGHT)) if weighted else None
    dz = descent.design(rows, FEATURES, y, w, group=(F.col("split") == "test").cast("int"))
    s = descent.fit_logistic(spark, dz, [descent.FitSpec(0, 0, lam, max_iter, eps)], D)[0]
    ev = descent.evaluate_linear(spark, dz, [descent.ModelRow(0, 1, s.beta)], D)
    _keep_fit(spark, job, s.beta, trace=s.trace, store=store)
    r = ev[0] if ev else None
    tp, fp, tn, fn, n = (r["tp"], r["fp"], r["tn"], r["fn"], r["n"]) if r else (0, 0, 0, 0, 0)
    rml = float(np.sqrt(r["loss"] / n)) if n else None
    # A fit that ends by its iteration limit reports the norm it last checked.
    grad_norm = s.trace[-1][2] if s.k == s.spec.max_iter else s.grad_norm
    row = (s.k, grad_norm, tp, fp, tn, fn, _share(tp + tn, n), _share(tp, tp + fp), _share(tp, tp + fn), rml)
    return spark.createDataFrame(
        [row],
        "iterations int, grad_norm double, tp bigint, fp bigint, tn bigint, fn bigint, "
        "accuracy double, precision double, recall double, root_mean_loss double",
    )


def gd_logistic_train_eval(
    spark: SparkSession, data_dir: str, lam: float = 0.0, max_iter: int = 40, eps: float = 0.01, store: str | None = None
) -> DataFrame:
    """Unscaled gradient-descent logistic regression with holdout counts and rates."""
    return _train_eval(spark, data_dir, False, "gd_logistic_train_eval", lam, max_iter, eps, store)


def weighted_gd_logistic_train_eval(
    spark: SparkSession, data_dir: str, lam: float = 0.0, max_iter: int = 40, eps: float = 0.01, store: str | None = None
) -> DataFrame:
    """As the unweighted trainer, with fixed class weights favouring fraud."""
    return _train_eval(spark, data_dir, True, "weighted_gd_logistic_train_eval", lam, max_iter, eps, store)


def signed_file_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient descent on the signed-label export files; returns the trace."""
    lines = exports.with_prefixes(tables.export_lines(spark, data_dir), (exports.SIGNED_PREFIX,))
    parsed = materialize(exports.parse_lines(lines))
    out = job_folder(spark, "signed_file_logistic_fit")
    parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason").write.parquet(
        f"{out}/quarantine"
    )
    typed = exports.typed_rows(parsed)
    dz = descent.design(typed, FEATURES, signed_label("label"))
    state = _gd_single(spark, dz, D, max_iter=10, eps=0.1)
    _coefficient_frame(spark, state.beta, FEATURES).coalesce(1).write.parquet(f"{out}/coefficients")
    return _trace_frame(spark, state.trace)


RESUME_SCHEMA = (
    "iteration int, loss double, grad_norm double, step double, beta array<double>, "
    "loss_after double, grad_after array<double>, n long"
)


def resume_logistic_fit(
    spark: SparkSession, data_dir: str, stop_after: int | None = None, state_dir: str | None = None
) -> DataFrame:
    """Gradient-descent fit that persists beta and the trace after every iteration.

    State lives in a folder keyed by the input path and a digest of the
    training rows' whole content, one committed Parquet folder per completed iteration. A
    rerun (after a crash, or after ``stop_after`` iterations on purpose)
    reads the last completed iteration and continues from its beta, so the
    rows returned never depend on whether or where the run was interrupted.
    ``state_dir`` overrides the state folder.
    """
    rows = _split_rows(spark, data_dir).where(F.col("split") == "train")
    digest = rows.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*rows.columns)).alias("h")).first()
    key = fingerprint(data_dir, digest["n"], digest["h"], "max_iter=40", "eps=0.01")
    state_dir = state_dir or job_folder(spark, "resume_logistic_fit", key)

    done = _read_iterations(spark, state_dir)
    spec = descent.FitSpec(0, 0, 0.0, 40, 0.01)
    start = None
    if done:
        last = done[-1]
        st = descent.FitState(spec, np.array(last["beta"], dtype=float), k=last["iteration"] + 1)
        st.trace = [(r["iteration"], r["loss"], r["grad_norm"], r["step"]) for r in done]
        # Restore the loss and gradient computed with the step, so the run
        # continues bit for bit as if it had never stopped.
        st.loss = last["loss_after"]
        st.grad = np.array(last["grad_after"], dtype=float)
        st.n = last["n"]
        # Earlier steps tell where the next search looks first and sums its gradient.
        st.tries = [round(math.log(r["step"], descent.SHRINK)) + 1 for r in done[-2:]]
        start = {0: st}

    def persist(s: descent.FitState) -> None:
        k, loss, gnorm, step = s.trace[-1]
        rec = [
            (
                int(k), float(loss), float(gnorm), float(step), [float(b) for b in s.beta],
                float(s.loss), [float(g) for g in s.grad], int(s.n),
            )
        ]
        path = f"{state_dir}/iteration={k:05d}/attempt={uuid.uuid4().hex}"
        spark.createDataFrame(rec, RESUME_SCHEMA).drop("iteration").coalesce(1).write.parquet(path)
        if stop_after is not None and s.k >= stop_after:
            raise _Stopped()

    dz = descent.design(rows, FEATURES, signed_label("class"))
    try:
        descent.fit_logistic(spark, dz, [spec], D, start=start, on_iteration=persist)
    except _Stopped:
        pass
    return spark.read.parquet(state_dir).dropDuplicates(["iteration"]).select(
        F.col("iteration").cast("int"), "loss", "grad_norm", "step", "beta"
    )


class _Stopped(Exception):
    """Raised to stop a resumable fit on purpose after a given iteration."""


def _read_iterations(spark: SparkSession, state_dir: str) -> list:
    try:
        df = spark.read.parquet(state_dir)
    except Exception:
        return []
    rows = df.dropDuplicates(["iteration"]).orderBy("iteration").collect()
    # Keep the unbroken prefix 0..k of completed iterations.
    out = []
    for r in rows:
        if r["iteration"] != len(out):
            break
        out.append(r)
    return out


def svm_fit(spark: SparkSession, data_dir: str, reg: float = 0.01, iterations: int = 100, store: str | None = None) -> DataFrame:
    """Linear SVM without intercept by deterministic full-batch subgradient descent; published in ``store``."""
    z, stats = _scaled_split(spark, data_dir)
    dz = descent.design(z.where(F.col("split") == "train"), FEATURES, signed_label("class"))
    with cached(dz) as data:
        beta = descent.fit_svm_subgradient(spark, data, [(0, 0)], D, reg=reg, iterations=iterations)[0]
    _keep_fit(spark, "svm_fit", beta, stats, kind="svm", store=store)
    return _coefficient_frame(spark, beta, FEATURES)


def svm_fit_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM with unpenalised intercept on population-standardised training rows."""
    z = _standardized_split(spark, data_dir, population=True)
    with cached(hinge.svm_frame(z.where(F.col("split") == "train"), FEATURES, F.col("class") == 1.0)) as data:
        beta, b = hinge.fit_linear_svm(data, D, reg=1e-4)
    return _coefficient_frame(spark, np.append(beta, b), [*FEATURES, "intercept"])


def _export_split_design(typed: DataFrame, train_col: str = "_train") -> tuple[DataFrame, scaling.FeatureStats]:
    rows = materialize(typed)
    stats = scaling.moments(rows.where(F.col(train_col)))
    z = scaling.standardized(rows, stats, keep=("line_id", train_col, "label"))
    return z, stats


def _balanced_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.export_lines(spark, data_dir)
    typed = exports.scan_drop_repeated_headers(lines, (exports.OVERSAMPLED_PREFIX,))
    return typed.withColumn("_train", keyed_uniform(1234, "line_id") < F.lit(0.7))


def _per_class_on_test(z: DataFrame, beta: np.ndarray, intercept: float = 0.0) -> DataFrame:
    m = descent_margin_literal(beta, intercept)
    test = z.where(~F.col("_train")).select(F.col("label"), (m > 0).cast("double").alias("prediction"))
    return metrics.per_class_metrics(test, [], classes=[0.0, 1.0])


def descent_margin_literal(beta: np.ndarray, intercept: float = 0.0) -> F.Column:
    """beta.x + b over the unrolled features, with literal coefficients."""
    return dot(FEATURES, beta) + F.lit(float(intercept))


def lbfgs_logistic_train_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversampled exports: split, z-score on train, L-BFGS logistic fit, per-class test metrics."""
    z, _ = _export_split_design(_balanced_exports(spark, data_dir))
    z = materialize(z.withColumn("_label01", (F.col("label") == 1.0).cast("double")))
    with cached(models.ml_frame(z.where(F.col("_train")), FEATURES)) as data:
        beta = models.fit_l2_logistic(data, reg=0.01)
    return _per_class_on_test(z, beta)


def sgd_svm_train_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversampled exports: split, z-score on train, subgradient SVM, per-class test metrics."""
    z, _ = _export_split_design(_balanced_exports(spark, data_dir))
    z = materialize(z)
    dz = descent.design(z.where(F.col("_train")), FEATURES, signed_label("label"))
    with cached(dz) as data:
        beta = descent.fit_svm_subgradient(spark, data, [(0, 0)], D)[0]
    return _per_class_on_test(z, beta)


def intercept_svm_train_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bare-header exports: exact-size sample and complement, SVM with intercept, class-1 rates."""
    lines = tables.export_lines(spark, data_dir)
    typed = materialize(exports.scan_drop_repeated_headers(lines, (exports.BARE_EXPORT_PREFIX,)))
    split = splits.exact_train_test(typed, "line_id", 1234, splits.round_half_even_share(7, 10))
    split = materialize(split.withColumn("_train", F.col("split") == "train"))
    stats = scaling.moments(split.where(F.col("_train")), population=True)
    z = materialize(scaling.standardized(split, stats, keep=("line_id", "_train", "label")))
    with cached(hinge.svm_frame(z.where(F.col("_train")), FEATURES, F.col("label") == 1.0)) as data:
        beta, b = hinge.fit_linear_svm(data, D, reg=1e-4)
    m = descent_margin_literal(beta, b)
    test = z.where(~F.col("_train")).select("label", (m > 0).cast("double").alias("prediction"))
    counts = metrics.rates(metrics.confusion_counts(test, []))
    n_train = z.where(F.col("_train")).count()
    return counts.select(
        F.lit(n_train).cast("bigint").alias("n_train"),
        (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).cast("bigint").alias("n_test"),
        "precision",
        "recall",
        "f1",
    )
