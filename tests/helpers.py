"""Comparing DataFrames with expected rows as multisets."""

from __future__ import annotations

import collections
import math


def norm(v, digits: int | None = None):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if digits is not None else v
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def bag(rows, cols, digits: int | None = None) -> collections.Counter:
    out = collections.Counter()
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else r
        out[tuple(norm(d[c], digits) for c in cols)] += 1
    return out


def assert_same(actual_rows, expected_rows, cols, digits: int | None = None):
    a, b = bag(actual_rows, cols, digits), bag(expected_rows, cols, digits)
    only_a, only_b = a - b, b - a
    assert not only_a and not only_b, (
        f"{sum(only_a.values())} unexpected rows, e.g. {list(only_a)[:3]}; "
        f"{sum(only_b.values())} missing rows, e.g. {list(only_b)[:3]}"
    )
