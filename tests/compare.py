"""Row-set comparison of a Spark result with a DuckDB result, doubles to a tolerance."""

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(spark_rows, spark_cols, duck_df: pd.DataFrame, keys, tol=1e-6):
    assert list(spark_cols) == list(duck_df.columns), (list(spark_cols), list(duck_df.columns))
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_df.itertuples(index=False, name=None)]
    assert len(left) == len(right), (len(left), len(right))
    idx = [list(spark_cols).index(k) for k in keys]

    def key(row):
        return tuple((row[i] is None, row[i]) for i in idx)

    left.sort(key=key)
    right.sort(key=key)
    for a, b in zip(left, right):
        assert _close(a, b, tol), f"\nspark: {a}\nduck:  {b}"
