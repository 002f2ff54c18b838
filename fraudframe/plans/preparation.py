"""Jobs that prepare labelled transactions: cleaning, splitting and scaling.

The modelling set is "usable transactions, one per ``txn_id``": rows with a
label and thirty present, non-NaN features. Splits hang off keyed uniforms
of ``txn_id``, so every job below agrees on which rows are train or test
without sharing state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudframe.functions.columns import FEATURES, FIXED_NEGATIVE_WEIGHT, FIXED_POSITIVE_WEIGHT
from fraudframe.operators import examples, scaling, splits
from fraudframe.plans.sql_fragments import FEATURE_LIST, SPLIT_CTE, USABLE_CTE, keyed_uniform_sql, not_nan_sql
from fraudframe.session import job_folder, materialize
from fraudframe.sources import tables


def usable_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples.valid_examples(tables.transactions(spark, data_dir))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export under its positional names, every row kept as it is."""
    return examples.positional_names(tables.transactions(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(txn_id, features, label) for every usable transaction."""
    return examples.assemble(usable_transactions(spark, data_dir))


def signed_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """(txn_id, y) with y = +1 for fraud and -1 otherwise."""
    return examples.signed_labels(tables.transactions(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class with fixed and balanced weights."""
    return examples.class_weight_table(usable_transactions(spark, data_dir))


def validate_labeled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected transactions with their first failing reason.

    Writes the clean rows and the quarantine as Parquet tables in a fresh
    run folder; returns the quarantine as read back from its table.
    """
    checked = materialize(examples.check_transactions(tables.transactions(spark, data_dir)))
    out = job_folder(spark, "validate_labeled_rows")
    checked.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{out}/clean")
    checked.where(F.col("reason").isNotNull()).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("txn_id", "reason")


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction, written as a table and read back."""
    txns = tables.transactions(spark, data_dir)
    out = f"{job_folder(spark, 'dedupe_transactions')}/transactions"
    examples.dedupe(txns).write.parquet(out)
    return spark.read.parquet(out).select(*txns.columns)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed 70/30 train/test assignment of every distinct transaction."""
    ids = tables.transactions(spark, data_dir).select("txn_id").distinct()
    return ids.select("txn_id", splits.train_test().alias("split"))


def split_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed 70/15/15 train/validation/test assignment."""
    ids = tables.transactions(spark, data_dir).select("txn_id").distinct()
    return ids.select("txn_id", splits.train_validation_test().alias("split"))


def _usable_ids(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return materialize(usable_transactions(spark, data_dir).select("txn_id", *extra))


def split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly floor(0.7 n) training rows, chosen by keyed order."""
    ids = _usable_ids(spark, data_dir)
    return splits.exact_train_test(ids, "txn_id", 1234, splits.floor_share(7, 10)).select("txn_id", "split")


def sample_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of exactly round(0.7 n) rows and its complement by identity."""
    ids = _usable_ids(spark, data_dir)
    return splits.exact_train_test(ids, "txn_id", 1234, splits.round_half_even_share(7, 10)).select(
        "txn_id", "split"
    )


def split_nested_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / validation / test of about 70 / 27 / 3 percent with exact sizes."""
    ids = _usable_ids(spark, data_dir)
    return splits.nested_holdout(ids, "txn_id", 42).select("txn_id", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds with per-class sizes differing by at most one."""
    ids = _usable_ids(spark, data_dir, ("class",))
    folds = splits.stratified_folds(ids, "txn_id", "class")
    return folds.select("txn_id", F.col("class").alias("label"), F.col("fold").cast("int"))


def _with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_transactions(spark, data_dir).withColumn("split", splits.train_test())


def _feature_rows(spark: SparkSession, stats: scaling.FeatureStats, a: str, b: str) -> DataFrame:
    rows = [
        (i, f, stats.center[i], stats.spread[i]) for i, f in enumerate(stats.features)
    ]
    return spark.createDataFrame(rows, f"feature_idx int, feature string, {a} double, {b} double")


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of each feature over the training rows."""
    train = _with_split(spark, data_dir).where(F.col("split") == "train")
    return _feature_rows(spark, scaling.moments(train), "mean", "stddev")


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of each feature over all usable rows (zero unsigned)."""
    usable = usable_transactions(spark, data_dir)
    aggs = []
    for i, f in enumerate(FEATURES):
        aggs += [F.min(f).alias(f"lo{i}"), F.max(f).alias(f"hi{i}")]
    row = usable.agg(*aggs).first()
    rows = [(i, f, row[f"lo{i}"], row[f"hi{i}"]) for i, f in enumerate(FEATURES)]
    df = spark.createDataFrame(rows, "feature_idx int, feature string, min double, max double")
    # Adding 0.0 turns a negative zero into zero.
    return df.select("feature_idx", "feature", (F.col("min") + F.lit(0.0)).alias("min"), (F.col("max") + F.lit(0.0)).alias("max"))


def _scaled(spark: SparkSession, data_dir: str, population: bool) -> DataFrame:
    rows = materialize(_with_split(spark, data_dir))
    stats = scaling.moments(rows.where(F.col("split") == "train"), population=population)
    return scaling.standardized(rows, stats, keep=("txn_id", "split"))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores from the training split's mean and sample deviation."""
    return _scaled(spark, data_dir, population=False)


def standardize_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores from the training split's mean and population deviation."""
    return _scaled(spark, data_dir, population=True)


def standardize_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each split scaled by its own mean and population deviation."""
    rows = materialize(_with_split(spark, data_dir))
    return scaling.standardized_per_group(rows, "split", keep=("txn_id", "split"))


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features rescaled to the training split's range, unclipped."""
    rows = materialize(_with_split(spark, data_dir))
    stats = scaling.ranges(rows.where(F.col("split") == "train"))
    return scaling.min_max_scaled(rows, stats, keep=("txn_id", "split"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated deciles of every feature over usable rows, with ranks well within 0.001 n."""
    probs = [i / 10 for i in range(1, 10)]
    return scaling.quantiles(usable_transactions(spark, data_dir), probs, FEATURES)


# DuckDB SQL stating the expected result of each job above (the tests compare against it).

_U1234 = keyed_uniform_sql(1234, "txn_id")

RENAME_COLUMNS_SQL = (
    "SELECT time_s AS Time, "
    + ", ".join(f"v{i} AS V{i}" for i in range(1, 29))
    + ", amount AS Amount, class AS Class FROM card_txn"
)

ASSEMBLE_FEATURES_SQL = f"WITH {USABLE_CTE} SELECT txn_id, [{FEATURE_LIST}] AS features, class AS label FROM usable"

SIGNED_LABEL_SQL = """
SELECT txn_id, CASE WHEN any_value(class) = 1 THEN 1e0 ELSE -1e0 END AS y
FROM card_txn WHERE class IS NOT NULL GROUP BY txn_id
"""

CLASS_WEIGHTS_SQL = f"""
WITH {USABLE_CTE}, c AS (SELECT class AS label, count(*) AS n FROM usable GROUP BY class)
SELECT label, n::BIGINT AS n,
       CASE WHEN label = 1 THEN {FIXED_POSITIVE_WEIGHT}e0 ELSE {FIXED_NEGATIVE_WEIGHT}e0 END AS fixed_weight,
       (SELECT sum(n) FROM c) / ((SELECT count(*) FROM c) * n) AS balanced_weight
FROM c
"""

_ANY_NULL = " OR ".join(f"{f} IS NULL" for f in FEATURES)
_ANY_NAN = " OR ".join(f"NOT {not_nan_sql(f)}" for f in FEATURES)

VALIDATE_LABELED_ROWS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (txn_id) * FROM card_txn),
r AS (SELECT txn_id,
             CASE WHEN class IS NULL THEN 'null_class'
                  WHEN class NOT IN (0, 1) THEN 'bad_class'
                  WHEN {_ANY_NULL} THEN 'null_feature'
                  WHEN {_ANY_NAN} THEN 'nan_feature' END AS reason
      FROM d)
SELECT txn_id, reason FROM r WHERE reason IS NOT NULL
"""

DEDUPE_TRANSACTIONS_SQL = "SELECT DISTINCT ON (txn_id) * FROM card_txn"

SPLIT_TRAIN_TEST_SQL = f"""
SELECT txn_id, CASE WHEN {_U1234} < 0.7e0 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT txn_id FROM card_txn)
"""

SPLIT_THREE_WAY_SQL = f"""
SELECT txn_id, CASE WHEN {_U1234} < 0.7e0 THEN 'train'
                    WHEN {_U1234} < 0.85e0 THEN 'validation' ELSE 'test' END AS split
FROM (SELECT DISTINCT txn_id FROM card_txn)
"""

SPLIT_EXACT_SQL = f"""
WITH {USABLE_CTE},
o AS (SELECT txn_id, row_number() OVER (ORDER BY {_U1234}, txn_id) - 1 AS p, count(*) OVER () AS n FROM usable)
SELECT txn_id, CASE WHEN p < floor(n * 7 / 10) THEN 'train' ELSE 'test' END AS split FROM o
"""

SAMPLE_COMPLEMENT_SQL = f"""
WITH {USABLE_CTE},
o AS (SELECT txn_id, row_number() OVER (ORDER BY {_U1234}, txn_id) - 1 AS p, count(*) OVER () AS n FROM usable)
SELECT txn_id, CASE WHEN p < round_even(n * 0.7, 0) THEN 'train' ELSE 'test' END AS split FROM o
"""

SPLIT_NESTED_HOLDOUT_SQL = f"""
WITH {USABLE_CTE},
o AS (SELECT txn_id, row_number() OVER (ORDER BY {keyed_uniform_sql(42, 'txn_id')}, txn_id) - 1 AS p,
             count(*) OVER () AS n FROM usable),
h AS (SELECT *, ceil(n * 3 / 10) AS hh FROM o),
s AS (SELECT *, ceil(hh / 10) AS ss FROM h)
SELECT txn_id, CASE WHEN p < ss THEN 'test' WHEN p < hh THEN 'validation' ELSE 'train' END AS split FROM s
"""

STRATIFIED_FOLDS_SQL = f"""
WITH {USABLE_CTE},
o AS (SELECT txn_id, class,
             row_number() OVER (PARTITION BY class ORDER BY {keyed_uniform_sql(5, 'txn_id')}, txn_id) - 1 AS p,
             count(*) OVER (PARTITION BY class) AS n
      FROM usable)
SELECT txn_id, class AS label, CAST(floor(5 * p / n) AS INTEGER) AS fold FROM o
"""


def _per_feature_sql(select: str, source: str) -> str:
    parts = [
        f"SELECT {i} AS feature_idx, '{f}' AS feature, " + select.format(f=f) + f" FROM {source}"
        for i, f in enumerate(FEATURES)
    ]
    return " UNION ALL ".join(parts)


FEATURE_MOMENTS_SQL = f"""
WITH {SPLIT_CTE}, t AS (SELECT * FROM split_rows WHERE split = 'train')
{_per_feature_sql("avg({f}) AS mean, stddev_samp({f}) AS stddev", "t")}
"""

FEATURE_RANGES_SQL = f"""
WITH {USABLE_CTE}
{_per_feature_sql("min({f}) + 0e0 AS min, max({f}) + 0e0 AS max", "usable")}
"""


def _scaled_sql(center: str, spread: str, zero: str, per_split: bool = False) -> str:
    stats = ", ".join(f"{center.format(f=f)} AS c_{f}, {spread.format(f=f)} AS s_{f}" for f in FEATURES)
    cols = ", ".join(
        f"CASE WHEN st.s_{f} IS NULL OR st.s_{f} = 0 THEN {zero} ELSE (r.{f} - st.c_{f}) / st.s_{f} END AS {f}"
        for f in FEATURES
    )
    if per_split:
        return (
            f"WITH {SPLIT_CTE}, st AS (SELECT split, {stats} FROM split_rows GROUP BY split) "
            f"SELECT r.txn_id, r.split, {cols} FROM split_rows r JOIN st USING (split)"
        )
    return (
        f"WITH {SPLIT_CTE}, st AS (SELECT {stats} FROM split_rows WHERE split = 'train') "
        f"SELECT r.txn_id, r.split, {cols} FROM split_rows r, st"
    )


STANDARDIZE_SQL = _scaled_sql("avg({f})", "stddev_samp({f})", "0e0")
STANDARDIZE_POPULATION_SQL = _scaled_sql("avg({f})", "stddev_pop({f})", "0e0")
STANDARDIZE_PER_GROUP_SQL = _scaled_sql("avg({f})", "stddev_pop({f})", "0e0", per_split=True)
MIN_MAX_SCALE_SQL = _scaled_sql("min({f})", "max({f}) - min({f})", "0.5e0")
