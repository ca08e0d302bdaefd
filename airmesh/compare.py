"""Comparing job results as multisets of rows, for checks against reference SQL or brute force.

Values are normalised so that equal results compare equal whatever engine produced them:
floats to a relative precision, timestamps to UTC, lists and structs to tuples.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable


def normalise(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if value == 0 or math.isinf(value):
            return value
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(normalise(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    return value


def as_multiset(rows: Iterable, digits: int = 9) -> Counter:
    return Counter(tuple(normalise(v, digits) for v in row) for row in rows)


def diff(left: Iterable, right: Iterable, digits: int = 9, limit: int = 5) -> str:
    """Empty when the two row collections are equal as multisets, else a short report."""
    a, b = as_multiset(left, digits), as_multiset(right, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"{sum(a.values())} rows vs {sum(b.values())} rows\n"
            f"  only in first: {only_a}\n  only in second: {only_b}")
