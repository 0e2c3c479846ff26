"""Row comparison helpers for the tests."""

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(actual, expected, ordered=False, label=""):
    """Compare two lists of row tuples, as multisets unless ``ordered``."""
    a = normalise(actual)
    e = normalise(expected)
    assert len(a) == len(e), f"{label}: {len(a)} rows vs {len(e)} expected"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"{label}: row {i} differs\n  got      {x}\n  expected {y}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]
