"""Labelled examples: deduplication, validation, feature packing, labels, weights.

Transaction exports repeat some rows verbatim (same ``txn_id``), so every
job that counts or sums rows first keeps one row per ``txn_id``. The repeat
removal is a hash aggregation keyed on ``txn_id`` with map-side partial
aggregation; ``txn_id`` has at most a handful of copies, so it never skews.
Validity filters run before that shuffle so dropped rows are never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudframe.functions.columns import (
    FEATURES,
    FIXED_NEGATIVE_WEIGHT,
    FIXED_POSITIVE_WEIGHT,
    POSITIONAL_FEATURE_NAMES,
    POSITIONAL_LABEL_NAME,
    signed_label,
)


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def any_null_feature(features: list[str] = FEATURES) -> Column:
    return _any([F.col(f).isNull() for f in features])


def any_nan_feature(features: list[str] = FEATURES) -> Column:
    return _any([F.isnan(F.col(f)) for f in features])


def usable(features: list[str] = FEATURES) -> Column:
    """Label present and every feature present and not NaN."""
    return F.col("class").isNotNull() & _all(
        [F.col(f).isNotNull() & ~F.isnan(F.col(f)) for f in features]
    )


def dedupe(txns: DataFrame) -> DataFrame:
    """One row per ``txn_id``; repeats are exact copies, so any copy will do."""
    return txns.dropDuplicates(["txn_id"])


def valid_examples(txns: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Usable transactions, one per ``txn_id``: txn_id, the 30 features, class."""
    cols = ["txn_id", *FEATURES, "class", *extra]
    return dedupe(txns.select(*cols).where(usable()))


def rejection_reason() -> Column:
    """First failing check of a transaction, or null if it is usable."""
    return (
        F.when(F.col("class").isNull(), F.lit("null_class"))
        .when(~F.col("class").isin(0.0, 1.0), F.lit("bad_class"))
        .when(any_null_feature(), F.lit("null_feature"))
        .when(any_nan_feature(), F.lit("nan_feature"))
    )


def check_transactions(txns: DataFrame) -> DataFrame:
    """Every distinct transaction with ``reason`` (null when it passes)."""
    return dedupe(txns).withColumn("reason", rejection_reason())


def assemble(examples: DataFrame) -> DataFrame:
    """(txn_id, features array<double> in model order, label)."""
    return examples.select(
        "txn_id",
        F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("features"),
        F.col("class").alias("label"),
    )


def positional_names(txns: DataFrame) -> DataFrame:
    """The export under its positional column names: Time, V1..V28, Amount, Class."""
    cols = [F.col(f).alias(n) for f, n in zip(FEATURES, POSITIONAL_FEATURE_NAMES, strict=True)]
    return txns.select(*cols, F.col("class").alias(POSITIONAL_LABEL_NAME))


def signed_labels(txns: DataFrame) -> DataFrame:
    """(txn_id, y): +1 for fraud, -1 for any other non-null class."""
    labelled = txns.select("txn_id", "class").where(F.col("class").isNotNull())
    return dedupe(labelled).select("txn_id", signed_label("class").alias("y"))


def class_weight_table(examples: DataFrame) -> DataFrame:
    """Rows per class with the fixed class weight and the balanced weight.

    Balanced weight = N / (C * n_class). The aggregation leaves one row per
    class, so the totals over it are a window over a few rows.
    """
    counts = examples.groupBy(F.col("class").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    fixed = F.when(F.col("label") == 1.0, F.lit(FIXED_POSITIVE_WEIGHT)).otherwise(
        F.lit(FIXED_NEGATIVE_WEIGHT)
    )
    balanced = F.sum("n").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("n"))
    return counts.select(
        "label", "n", fixed.alias("fixed_weight"), balanced.cast("double").alias("balanced_weight")
    )
