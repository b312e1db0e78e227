"""Comparison helpers: rows as order-insensitive multisets with float tolerance."""

from __future__ import annotations

import collections
import datetime
import math


def norm(value):
    """A comparable form of a value: UTC-naive times, tuples for rows and lists, bytes."""
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def _coarse(value):
    if isinstance(value, float):
        return round(value, 2)
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), _coarse(v) if v is not None else 0) for v in row)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, float) or isinstance(b, float):
        return isinstance(a, (int, float)) and isinstance(b, (int, float)) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(left, right) -> bool:
    """Equal as multisets, floats compared with a relative tolerance of 1e-9."""
    a = sorted((norm(tuple(r)) for r in left), key=_key)
    b = sorted((norm(tuple(r)) for r in right), key=_key)
    return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))


def diff(left, right, limit: int = 3) -> str:
    a = collections.Counter(norm(tuple(r)) for r in left)
    b = collections.Counter(norm(tuple(r)) for r in right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"left-only {only_a} right-only {only_b} sizes {sum(a.values())}/{sum(b.values())}"
