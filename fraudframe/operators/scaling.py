"""Feature statistics and scaling.

Statistics come from one aggregation over all features at once (partial
aggregates per task, one tiny final merge); only the 2 x 30 resulting
numbers reach the driver. Scaling is then a projection with those numbers as
literals, so it stays in generated code and needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudframe.functions.columns import FEATURES

SKETCH_SIZE = 16_384
SKETCH_GROUPS = 256  # sketches of one feature that the last merge receives

@dataclass(frozen=True)
class FeatureStats:
    """Per-feature location and spread, in feature order."""

    features: tuple[str, ...]
    center: tuple[float | None, ...]
    spread: tuple[float | None, ...]


def moments(df: DataFrame, features: Sequence[str] = FEATURES, population: bool = False) -> FeatureStats:
    """Mean and standard deviation (sample by default, population if asked)."""
    sd = F.stddev_pop if population else F.stddev_samp
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.avg(f).alias(f"m{i}"), sd(f).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    n = len(features)
    return FeatureStats(
        tuple(features),
        tuple(row[f"m{i}"] for i in range(n)),
        tuple(row[f"s{i}"] for i in range(n)),
    )


def ranges(df: DataFrame, features: Sequence[str] = FEATURES) -> FeatureStats:
    """Minimum (as center) and max - min (as spread) per feature."""
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.min(f).alias(f"lo{i}"), F.max(f).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    n = len(features)
    lo = tuple(row[f"lo{i}"] for i in range(n))
    hi = tuple(row[f"hi{i}"] for i in range(n))
    spread = tuple(None if a is None else b - a for a, b in zip(lo, hi, strict=True))
    return FeatureStats(tuple(features), lo, spread)


def zscore(col: str, center: float | None, spread: float | None) -> Column:
    """(x - center) / spread, or 0 where the spread is 0 or undefined."""
    if center is None or spread is None or spread == 0.0:
        return F.lit(0.0)
    return (F.col(col) - F.lit(center)) / F.lit(spread)


def raw_scale(beta: np.ndarray, stats: FeatureStats) -> tuple[np.ndarray, float]:
    """Coefficients and intercept for unscaled features, from coefficients for z-scores."""
    spread = np.array([s or 0.0 for s in stats.spread])
    center = np.array([c or 0.0 for c in stats.center])
    raw = np.divide(beta, spread, out=np.zeros_like(beta), where=spread != 0)
    return raw, -float(raw @ center)


def minmax(col: str, low: float | None, width: float | None) -> Column:
    """(x - min) / (max - min), or 0.5 where max = min; values outside stay unclipped."""
    if low is None or width is None:
        return F.lit(None).cast("double")
    if width == 0.0:
        return F.lit(0.5)
    return (F.col(col) - F.lit(low)) / F.lit(width)


def standardized(df: DataFrame, stats: FeatureStats, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus every feature replaced by its z-score."""
    cols = [zscore(f, c, s).alias(f) for f, c, s in zip(stats.features, stats.center, stats.spread, strict=True)]
    return df.select(*keep, *cols)


def min_max_scaled(df: DataFrame, stats: FeatureStats, keep: Sequence[str] = ()) -> DataFrame:
    cols = [minmax(f, c, s).alias(f) for f, c, s in zip(stats.features, stats.center, stats.spread, strict=True)]
    return df.select(*keep, *cols)


def standardized_per_group(
    df: DataFrame, group: str, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Each group scaled by its own mean and population deviation.

    The statistics aggregate to one row per group (a handful of splits), so
    they are applied as literal CASE expressions rather than a join.
    """
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.avg(f).alias(f"m{i}"), F.stddev_pop(f).alias(f"s{i}")]
    rows = df.groupBy(group).agg(*aggs).collect()
    cols = []
    for i, f in enumerate(features):
        expr = None
        for r in rows:
            z = zscore(f, r[f"m{i}"], r[f"s{i}"])
            cond = F.col(group).eqNullSafe(F.lit(r[group]))
            expr = F.when(cond, z) if expr is None else expr.when(cond, z)
        cols.append((expr if expr is not None else F.lit(0.0)).alias(f))
    return df.select(*keep, *cols)


def quantiles(df: DataFrame, probs: Sequence[float], features: Sequence[str] = FEATURES, size: int = SKETCH_SIZE) -> DataFrame:
    """(feature, q, value) with values that occur in ``df``, from sketches merged in two levels.

    Each partition sketches all features. Sketches of one in ``SKETCH_GROUPS``
    partitions are merged first, and what that leaves of a feature goes to a task of
    its own, so that no task receives the sketch of every partition. With the default
    size, ranks are off by less than 0.0004 n in 99 of 100 estimates. Null and NaN
    values do not count.
    """
    group = F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("_group")
    values = [F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")).alias(f"_x{i}") for i, f in enumerate(features)]
    sketched = [F.kll_sketch_agg_double(f"_x{i}", size).alias(f"_x{i}") for i in range(len(features))]
    each = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"_x{i}").alias("sketch")) for i, f in enumerate(features)])
    parts = df.select(group, *values).groupBy("_group").agg(*sketched).select(F.inline(each))
    merged = parts.groupBy("feature").agg(F.kll_merge_agg_double("sketch", size).alias("sketch"))
    merged = merged.where(F.kll_sketch_get_n_double("sketch") > 0)
    wanted = F.array(*[F.lit(float(p)) for p in probs])
    found = F.arrays_zip(wanted.alias("q"), F.kll_sketch_get_quantile_double("sketch", wanted).alias("value"))
    return merged.select("feature", F.inline(found))
