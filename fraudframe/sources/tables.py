"""Readers for the Parquet tables the jobs work on.

Each reader selects only the columns a job needs, so Parquet column pruning
and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudframe.functions.columns import FEATURES

TRANSACTIONS = "card_txn"
SCORES = "txn_score"
EXPORT_LINES = "raw_lines"
STORED_MODELS = "model_coef"
TUNING_GRID = "tuning_grid"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled transaction export, one row per export row (repeats included)."""
    return read_table(spark, data_dir, TRANSACTIONS)


def labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """txn_id, features and class of the export, read with a fixed schema."""
    schema = ", ".join(["txn_id bigint", *(f"{f} double" for f in FEATURES), "class double"])
    return spark.read.schema(schema).parquet(table_path(data_dir, TRANSACTIONS))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions of the deployed scorers, at most one per (txn_id, scorer)."""
    return read_table(spark, data_dir, SCORES)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV export files, one row per physical line."""
    return read_table(spark, data_dir, EXPORT_LINES)


def stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored linear models in long form (model_id, kind, feature_idx, coefficient, intercept)."""
    return read_table(spark, data_dir, STORED_MODELS)


def tuning_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hyperparameter candidates per model family."""
    return read_table(spark, data_dir, TUNING_GRID)
