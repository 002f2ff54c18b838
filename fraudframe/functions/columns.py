"""Column-level building blocks: feature order, keyed uniforms, losses.

Everything here returns a ``pyspark.sql.Column`` so that callers stay inside
whole-stage code generation; nothing runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model features of a transaction, in model order: the capture-window second,
# the 28 anonymised components, then the amount.
FEATURES: list[str] = ["time_s"] + [f"v{i}" for i in range(1, 29)] + ["amount"]

# The same features under the positional names of the original CSV exports,
# followed by the label column name.
POSITIONAL_FEATURE_NAMES: list[str] = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount"]
POSITIONAL_LABEL_NAME = "Class"

# Fixed class weights of the weighted logistic trainer: fraud rows, then all others.
FIXED_POSITIVE_WEIGHT = 289.43800813
FIXED_NEGATIVE_WEIGHT = 0.50086524

TWO_POW_32 = 4294967296.0


def keyed_hash(seed: int | str | Column, key: Column | str) -> Column:
    """First eight hex digits of md5('seed:key') as a bigint in [0, 2^32).

    The value depends only on the seed and the key, never on partitioning,
    so splits built on it are reproducible on any cluster and in SQL.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    prefix = F.concat(seed, F.lit(":")) if isinstance(seed, Column) else F.lit(f"{seed}:")
    text = F.concat(prefix, key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_uniform(seed: int | str | Column, key: Column | str) -> Column:
    """Reproducible per-key uniform in [0, 1): ``keyed_hash / 2^32``."""
    return keyed_hash(seed, key) / F.lit(TWO_POW_32)


def softplus(z: Column) -> Column:
    """ln(1 + e^z) computed as max(z, 0) + ln(1 + e^-|z|): finite for any z."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def logistic_factor(y: Column, margin: Column) -> Column:
    """1 / (1 + e^(y*m)), the weight of -y*x in the logistic-loss gradient."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(y * margin))


def signed_label(label: Column | str) -> Column:
    """+1 where the label equals 1, -1 for every other value."""
    col = F.col(label) if isinstance(label, str) else label
    return F.when(col == 1.0, F.lit(1.0)).otherwise(F.lit(-1.0))


def dot(columns: Sequence[str | Column], coefficients: Sequence[float | Column]) -> Column:
    """Unrolled sum of products; literals keep it inside generated code."""
    terms = []
    for col, coef in zip(columns, coefficients, strict=True):
        c = F.col(col) if isinstance(col, str) else col
        k = coef if isinstance(coef, Column) else F.lit(float(coef))
        terms.append(c * k)
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total
