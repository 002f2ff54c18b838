"""Order-insensitive comparison of result rows with a floating-point tolerance."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, _norm(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, tol: float = 1e-9) -> None:
    """Same multiset of rows; numbers equal within ``tol`` (relative or absolute)."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted((tuple(r) for r in actual), key=_key)
    e = sorted((tuple(r) for r in expected), key=_key)
    for ra, re in zip(a, e):
        assert len(ra) == len(re), f"width {ra} vs {re}"
        assert all(_close(x, y, tol) for x, y in zip(ra, re)), f"{ra} != {re}"
