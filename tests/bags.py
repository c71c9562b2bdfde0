"""Order-insensitive comparison of row bags."""

from collections import Counter


def norm(v):
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_bag(actual_rows, expected_rows):
    a, e = bag(actual_rows), bag(expected_rows)
    missing, extra = e - a, a - e
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
