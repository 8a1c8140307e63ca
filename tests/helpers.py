import collections
import datetime
import decimal


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    """Rows as a multiset of normalised tuples (order-free, repeats kept)."""
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(got, expected):
    g, e = bag(got), bag(expected)
    assert g == e, (f"{sum(g.values())} rows vs {sum(e.values())}; "
                    f"only got: {list((g - e).items())[:3]}; only expected: {list((e - g).items())[:3]}")
