"""Column expressions shared by the operators."""

from fraudframe.functions.columns import (
    FEATURES,
    FIXED_NEGATIVE_WEIGHT,
    FIXED_POSITIVE_WEIGHT,
    POSITIONAL_FEATURE_NAMES,
    dot,
    keyed_hash,
    keyed_uniform,
    logistic_factor,
    signed_label,
    softplus,
)

__all__ = [
    "FEATURES",
    "FIXED_NEGATIVE_WEIGHT",
    "FIXED_POSITIVE_WEIGHT",
    "POSITIONAL_FEATURE_NAMES",
    "dot",
    "keyed_hash",
    "keyed_uniform",
    "logistic_factor",
    "signed_label",
    "softplus",
]
