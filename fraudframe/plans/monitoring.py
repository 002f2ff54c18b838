"""Jobs that watch deployed models: scorer comparison, alert thresholds, feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudframe.functions.columns import FEATURES
from fraudframe.operators import linear, metrics, splits
from fraudframe.operators.examples import dedupe, valid_examples
from fraudframe.plans.evaluation import labels
from fraudframe.session import materialize
from fraudframe.sources import tables

DAY_SECONDS = 86_400


def compare_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each pair of scorers is right on the transactions that both decided.

    ``mcnemar`` is McNemar's statistic: values above 3.84 occur by chance in
    fewer than 5 in 100 comparisons of equally good scorers. A scorer's latest
    decision on a transaction counts.
    """
    decided = tables.scores(spark, data_dir).where(F.col("decision").isNotNull())
    latest = decided.groupBy("txn_id", "scorer").agg(F.max_by("decision", F.struct("scored_at", "score_id")).alias("decision"))
    judged = latest.join(labels(spark, data_dir).select("txn_id", "label"), "txn_id")
    judged = judged.select(
        "txn_id", "scorer", (F.col("label") == 1.0).cast("double").alias("label"), (F.col("decision") == F.col("label")).alias("right")
    )
    judged = materialize(judged)
    pairs = judged.alias("a").join(judged.alias("b"), F.expr("a.txn_id = b.txn_id and a.scorer < b.scorer"))
    counts = pairs.groupBy(
        F.col("a.scorer").alias("scorer_1"), F.col("b.scorer").alias("scorer_2"), F.col("a.label").alias("label")
    ).agg(
        F.count("*").alias("n"),
        F.expr("count_if(a.right and b.right)").alias("both_right"),
        F.expr("count_if(a.right and not b.right)").alias("only_1_right"),
        F.expr("count_if(not a.right and b.right)").alias("only_2_right"),
        F.expr("count_if(not a.right and not b.right)").alias("both_wrong"),
    )
    apart = F.col("only_1_right") - F.col("only_2_right")
    return counts.withColumn("mcnemar", metrics.ratio_or_null(apart * apart, F.col("only_1_right") + F.col("only_2_right")))


def tune_decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The margin from which each stored model should raise alerts, and what that achieves.

    Of all margins of training rows, the one of highest F1 is taken, the
    highest one on ties; the counts and rates are those on test rows.
    """
    examples = valid_examples(tables.labelled_transactions(spark, data_dir)).withColumn("split", splits.train_test())
    stored = linear.load_models(tables.stored_models(spark, data_dir))
    scored = materialize(linear.score(examples, stored, keep=("split", "class")))
    train = scored.where(F.col("split") == "train")
    points = metrics.score_points(train, ["model_id"], "margin", "class")
    frauds = train.groupBy("model_id").agg(F.count_if(F.col("class") == 1.0).alias("frauds"))
    totals = metrics.running_totals_desc(points, ["model_id"], "margin").join(frauds, "model_id")
    f1 = metrics.ratio(2 * F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg") + F.col("frauds"))
    best = totals.groupBy("model_id").agg(F.max(F.struct(f1.alias("f1"), "margin")).alias("best"))
    best = materialize(best.select("model_id", F.col("best.margin").alias("threshold"), F.col("best.f1").alias("train_f1")))

    test = scored.where(F.col("split") == "test").join(best, "model_id")
    test = test.select("model_id", F.col("class").alias("label"), (F.col("margin") >= F.col("threshold")).cast("double").alias("prediction"))
    counts = best.join(metrics.confusion_counts(test, ["model_id"]), "model_id", "left").fillna(0, ["tp", "fp", "tn", "fn"])
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "model_id", "threshold", "train_f1", "tp", "fp", "tn", "fn",
        metrics.ratio(tp, tp + fp).alias("precision"), metrics.ratio(tp, tp + fn).alias("recall"),
        metrics.ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest gap between each feature's distributions on the first and second day.

    ``ks`` is the two-sample Kolmogorov-Smirnov statistic: 0 for equal
    distributions, 1 for ranges that do not overlap.
    """
    features = FEATURES[1:]
    txns = dedupe(tables.labelled_transactions(spark, data_dir).select("txn_id", *FEATURES))
    entries = F.array(*(F.struct(F.lit(f).alias("feature"), F.nanvl(f, F.lit(None)).alias("value")) for f in features))
    values = txns.select((F.col("time_s") < DAY_SECONDS).cast("double").alias("first"), F.inline(entries))
    points = materialize(metrics.score_points(values, ["feature"], "value", "first"))
    present = F.col("value").isNotNull()
    sizes = points.groupBy("feature").agg(
        F.sum(F.when(present, F.col("pos")).otherwise(0)).alias("n_1"),
        F.sum(F.when(present, F.col("neg")).otherwise(0)).alias("n_2"),
        F.sum(F.when(present, 0).otherwise(F.col("pos"))).alias("missing_1"),
        F.sum(F.when(present, 0).otherwise(F.col("neg"))).alias("missing_2"),
    )
    totals = metrics.running_totals_desc(points.where(present), ["feature"], "value").join(F.broadcast(sizes), "feature")
    gap = F.abs(metrics.ratio_or_null(F.col("cum_pos"), F.col("n_1")) - metrics.ratio_or_null(F.col("cum_neg"), F.col("n_2")))
    return sizes.join(totals.groupBy("feature").agg(F.max(gap).alias("ks")), "feature", "left")
