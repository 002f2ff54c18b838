"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudframe.session import materialize

BUCKETS = 4096


def numbered(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``df`` with column ``name`` counting from 0 within each value of ``group``.

    Rows are spread over hash buckets of ``order``; bucket counts give every
    bucket its first number and only rows of one bucket are sorted together, so
    a group that holds most rows is still numbered by many tasks. ``order``
    should tell different rows apart: then a recomputed task repeats its numbers.
    """
    return _by_bucket(df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(BUCKETS)).cast("int")), group, order, name)


def numbered_in_order(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Like ``numbered``, but the numbers follow ``order``: buckets are ranges of it instead of hashes."""
    ranges = df.repartitionByRange(group, *order).withColumn("_bucket", F.spark_partition_id())
    return _by_bucket(materialize(ranges), group, order, name)


def _by_bucket(spread: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    counts = spread.groupBy(group, "_bucket").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(group).orderBy("_bucket")) - F.col("_rows")
    starts = counts.select(F.col(group).alias("_group"), F.col("_bucket").alias("_of"), before.alias("_start"))
    rank = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    joined = spread.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_of")))
    return joined.withColumn(name, F.col("_start") + rank - 1).drop("_bucket", "_group", "_of", "_start")
