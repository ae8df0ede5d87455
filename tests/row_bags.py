"""Order-free comparison of result rows."""

from __future__ import annotations

import datetime


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def bag(rows) -> list:
    """Rows as a sorted list of normalised tuples, for order-free comparison."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
