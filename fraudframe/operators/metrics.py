"""Evaluation aggregates: confusion counts, rates, ROC curves and areas.

All metrics start from *evaluated rows* ``(group..., label, prediction
[, score])``. Counts are conditional aggregations with map-side partial
aggregation, so a hot group (one merchant holding a third of all rows) adds
no skew: each task sends one partial row per group to the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudframe.session import broadcast_if_small, materialize

# Distinct class values allowed in a confusion matrix grid.
MAX_CLASSES = 1_000
# Groups (e.g. scorers) whose per-group statistics are broadcast.
MAX_GROUPS = 100_000


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def ratio_or_null(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num.cast("double") / den.cast("double"))


def confusion_aggs(label: str = "label", prediction: str = "prediction") -> list[Column]:
    pos = F.col(label) == 1.0
    pred_pos = F.col(prediction) == 1.0
    pred_neg = F.col(prediction) == 0.0
    return [
        F.count_if(pred_pos & pos).alias("tp"),
        F.count_if(pred_pos & ~pos).alias("fp"),
        F.count_if(pred_neg & ~pos).alias("tn"),
        F.count_if(pred_neg & pos).alias("fn"),
    ]


def confusion_counts(rows: DataFrame, by: Sequence[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tp, fp, tn, fn per group; class 1 is positive, every other label negative."""
    return rows.groupBy(*by).agg(*confusion_aggs(label, prediction))


def rates(counts: DataFrame) -> DataFrame:
    """Adds accuracy, precision, recall and f1 (0 for zero denominators)."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    p = ratio(tp, tp + fp)
    r = ratio(tp, tp + fn)
    return (
        counts.withColumn("accuracy", ratio(tp + tn, tp + fp + tn + fn))
        .withColumn("precision", p)
        .withColumn("recall", r)
        .withColumn("f1", ratio(F.lit(2.0) * p * r, p + r))
    )


def accuracy(rows: DataFrame, by: Sequence[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n and the share of rows with prediction = label (null when n = 0).

    A missing prediction counts as a miss.
    """
    hit = F.coalesce((F.col(prediction) == F.col(label)).cast("double"), F.lit(0.0))
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def class_counts(rows: DataFrame, by: Sequence[str], label: str, prediction: str) -> DataFrame:
    """Rows ``n`` per group, label and prediction: a small table from which all class metrics follow."""
    return materialize(rows.groupBy(*by, label, prediction).agg(F.count(F.lit(1)).alias("n")))


def class_values(rows: DataFrame, label: str, prediction: str) -> list[float]:
    """Distinct label and prediction values (bounded; they are classes)."""
    vals = (
        rows.select(F.col(label).alias("c"))
        .union(rows.select(F.col(prediction).alias("c")))
        .where(F.col("c").isNotNull())
        .distinct()
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(vals) > MAX_CLASSES:
        raise ValueError("too many distinct classes for a confusion matrix")
    return sorted(r["c"] for r in vals)


def confusion_matrix(rows: DataFrame, by: Sequence[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts per group, actual and predicted class, with zero cells present.

    The grid is each group's row expanded by an explode over the (few)
    class pairs, then left-joined to the counts.
    """
    cells = class_counts(rows, by, label, prediction)
    classes = class_values(cells, label, prediction)
    pairs = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted")) for a in classes for p in classes])
    groups = cells.select(*by).distinct()
    grid = groups.select(*by, F.explode(pairs).alias("cell")).select(*by, "cell.actual", "cell.predicted")
    counts = cells.select(*by, F.col(label).alias("actual"), F.col(prediction).alias("predicted"), "n")
    return grid.join(counts, [*by, "actual", "predicted"], "left").select(
        *by, "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def per_class_metrics(
    rows: DataFrame,
    by: Sequence[str],
    label: str = "label",
    prediction: str = "prediction",
    classes: Sequence[float] | None = None,
) -> DataFrame:
    """Per-class precision, recall, f1 plus a micro row (null class) equal to accuracy.

    Classes default to the distinct labels and predictions found.
    """
    cells = class_counts(rows, by, label, prediction)
    if classes is None:
        classes = class_values(cells, label, prediction)

    def total(which: Column) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(F.lit(0)))

    aggs = [F.sum("n").alias("_n"), total(F.col(label) == F.col(prediction)).alias("_hit")]
    for i, c in enumerate(classes):
        aggs += [
            total((F.col(label) == c) & (F.col(prediction) == c)).alias(f"_ok{i}"),
            total(F.col(prediction) == c).alias(f"_pred{i}"),
            total(F.col(label) == c).alias(f"_act{i}"),
        ]
    agg = cells.groupBy(*by).agg(*aggs)
    entries = []
    for i, c in enumerate(classes):
        p = ratio(F.col(f"_ok{i}"), F.col(f"_pred{i}"))
        r = ratio(F.col(f"_ok{i}"), F.col(f"_act{i}"))
        entries.append(
            F.struct(
                F.lit(c).cast("double").alias("class_label"),
                p.alias("precision"),
                r.alias("recall"),
                ratio(F.lit(2.0) * p * r, p + r).alias("f1"),
            )
        )
    acc = ratio(F.col("_hit"), F.col("_n"))
    entries.append(
        F.struct(
            F.lit(None).cast("double").alias("class_label"),
            acc.alias("precision"),
            acc.alias("recall"),
            acc.alias("f1"),
        )
    )
    return agg.select(*by, F.explode(F.array(*entries)).alias("m")).select(
        *by, "m.class_label", "m.precision", "m.recall", "m.f1"
    )


def score_points(rows: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """One row per group and distinct score with its positive and other counts."""
    pos = F.col(label) == 1.0
    return rows.groupBy(*by, score).agg(
        F.count_if(pos).alias("pos"), F.count_if(~pos).alias("neg")
    )


def running_totals_desc(points: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Adds cum_pos / cum_neg: totals over scores >= this one, within the group.

    A window over all distinct scores of a group would run in one task, so
    Spark first deals the points to ranges of about equal row count, however
    the scores are spread. Range totals (a small table) give each range its
    starting offset, and a window runs only within a range.
    """
    ranged = points.repartitionByRange(*by, F.col(score).desc()).withColumn("_range", F.spark_partition_id())
    ranged = materialize(ranged)
    totals = ranged.groupBy(*by, "_range").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "_range",
        F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
    )
    offsets = broadcast_if_small(offsets, 1_000_000)
    inside = Window.partitionBy(*by, "_range").orderBy(F.col(score).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        ranged.join(offsets, [*by, "_range"], "inner")
        .withColumn("cum_pos", F.col("_op") + F.sum("pos").over(inside))
        .withColumn("cum_neg", F.col("_on") + F.sum("neg").over(inside))
        .drop("_range", "_op", "_on")
    )


def roc_curve(rows: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """(by..., threshold, fpr, tpr): one point per distinct score plus the origin."""
    points = materialize(score_points(rows, by, score, label))
    totals = points.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    cum = running_totals_desc(points, by, score).join(broadcast_if_small(totals, MAX_GROUPS), list(by), "inner")
    curve = cum.select(
        *by,
        F.col(score).alias("threshold"),
        ratio_or_null(F.col("cum_neg"), F.col("N")).alias("fpr"),
        ratio_or_null(F.col("cum_pos"), F.col("P")).alias("tpr"),
    )
    origin = totals.select(
        *by,
        F.lit(None).cast("double").alias("threshold"),
        F.when((F.col("P") == 0) | (F.col("N") == 0), F.lit(None)).otherwise(F.lit(0.0)).cast("double").alias("fpr"),
        F.when((F.col("P") == 0) | (F.col("N") == 0), F.lit(None)).otherwise(F.lit(0.0)).cast("double").alias("tpr"),
    )
    return curve.unionByName(origin)


def roc_auc(rows: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Exact trapezoid area: P(positive outscores negative), ties counting half."""
    cum = running_totals_desc(score_points(rows, by, score, label), by, score)
    # Each distinct score adds neg_s * (positives strictly above + pos_s / 2).
    contrib = F.col("neg") * (F.col("cum_pos") - F.col("pos") + F.col("pos") / F.lit(2.0))
    agg = cum.groupBy(*by).agg(
        F.sum(contrib).alias("_area"), F.sum("pos").alias("P"), F.sum("neg").alias("N")
    )
    return agg.select(*by, ratio_or_null(F.col("_area"), F.col("P") * F.col("N")).alias("auc"))


def binned_roc_auc(rows: DataFrame, by: Sequence[str], score: str = "score", label: str = "label", bins: int = 1000) -> DataFrame:
    """ROC area from ``bins`` equal-count score bins of each class.

    A quantile sketch per group and class gives the middle score of each bin,
    and the area is exact over those. Whatever the scores' distribution, each
    class's share of scores up to any point is off by at most 1 / bins, so
    the area is off by at most 2 / bins.
    """
    middles = [(i + 0.5) / bins for i in range(bins)]
    positive = F.coalesce(F.col(label) == 1.0, F.lit(False)).cast("double")
    drawn = rows.select(*by, score, positive.alias(label)).groupBy(*by, label)
    drawn = drawn.agg(F.percentile_approx(score, middles, 2 * bins).alias("_middles"))
    return roc_auc(drawn.select(*by, label, F.explode("_middles").alias(score)), by, score, label)
