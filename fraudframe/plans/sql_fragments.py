"""Shared pieces of the DuckDB SQL that states expected job results for the tests.

The tables are registered as views under their own names (``card_txn``,
``txn_score``, ``raw_lines``, ``model_coef``, ``tuning_grid``).
"""

from __future__ import annotations

from fraudframe.functions.columns import FEATURES

FEATURE_LIST = ", ".join(FEATURES)


def keyed_uniform_sql(seed: int | str, key: str) -> str:
    """u(seed, key): first eight hex digits of md5('seed:key') over 2^32."""
    return f"(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT / 4294967296e0)"


def softplus_sql(z: str) -> str:
    return f"(greatest({z}, 0e0) + ln(1e0 + exp(-abs({z}))))"


def not_nan_sql(col: str) -> str:
    """True unless the value is NaN (DuckDB's isnan misses some NaN payloads)."""
    return f"(isfinite({col}) OR abs({col}) = 'Infinity'::DOUBLE)"


_USABLE_FILTER = " AND ".join(f"{f} IS NOT NULL AND {not_nan_sql(f)}" for f in FEATURES)

# Usable transactions: labelled, every feature present and not NaN, one per txn_id.
USABLE_CTE = (
    f"usable AS (SELECT DISTINCT ON (txn_id) txn_id, {FEATURE_LIST}, class FROM card_txn "
    f"WHERE class IS NOT NULL AND {_USABLE_FILTER})"
)

# Usable transactions with the keyed 70/30 split.
SPLIT_CTE = (
    USABLE_CTE
    + f", split_rows AS (SELECT *, CASE WHEN {keyed_uniform_sql(1234, 'txn_id')} < 0.7e0 "
    "THEN 'train' ELSE 'test' END AS split FROM usable)"
)

# Evaluated scorer rows: scored rows joined to one label per transaction.
EVALUATED_CTE = (
    "labels AS (SELECT DISTINCT ON (txn_id) txn_id, class AS label, merchant_id FROM card_txn "
    "WHERE class IS NOT NULL), "
    "ev AS (SELECT s.scorer, s.txn_id, s.score, s.decision AS prediction, l.label, l.merchant_id "
    "FROM txn_score s JOIN labels l USING (txn_id) WHERE s.score IS NOT NULL)"
)

# Stored models in wide form: one row per model with c0..c29 and the intercept.
_COEF_COLS = ", ".join(
    f"max(CASE WHEN feature_idx = {i} THEN coefficient END) AS c{i}" for i in range(len(FEATURES))
)
MODELS_CTE = (
    "models AS (SELECT model_id, any_value(kind) AS kind, any_value(intercept) AS intercept, "
    f"{_COEF_COLS} FROM (SELECT DISTINCT * FROM model_coef) GROUP BY model_id)"
)


def margin_sql(intercept: bool = True) -> str:
    """sum_i c_i * x_i (+ intercept), left to right as the jobs compute it."""
    terms = " + ".join(f"coalesce(m.c{i}, 0e0) * u.{f}" for i, f in enumerate(FEATURES))
    return f"({terms} + m.intercept)" if intercept else f"({terms})"
