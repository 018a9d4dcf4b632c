"""Helpers shared by the tests: a DuckDB view over a table folder and a
multiset comparison of Spark and DuckDB results with float tolerance."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per ``<name>.parquet`` table of ``root``."""
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')"
            )
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return ("f", round(float(v), digits))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, list | tuple | np.ndarray):
        if len(v) and isinstance(v[0], tuple) and len(v[0]) == 2 and not isinstance(v, np.ndarray):
            return tuple(_norm(x, digits) for x in v)
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def rows_of(pdf: pd.DataFrame, digits: int) -> Counter:
    cols = list(pdf.columns)
    out = Counter()
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(_norm(v, digits) for v in rec)] += 1
    assert cols, "no columns"
    return out


def _to_pandas_from_spark(df) -> pd.DataFrame:
    rows = df.collect()
    cols = df.columns
    recs = []
    for r in rows:
        rec = []
        for c in cols:
            v = r[c]
            if isinstance(v, dict):
                v = dict(v)
            rec.append(v)
        recs.append(rec)
    return pd.DataFrame(recs, columns=cols)


def _to_pandas_from_duck(rel) -> pd.DataFrame:
    cols = [d[0] for d in rel.description]
    recs = []
    for r in rel.fetchall():
        rec = []
        for v in r:
            if isinstance(v, dict) and set(v.keys()) == {"key", "value"}:
                v = dict(zip(v["key"], v["value"]))
            rec.append(v)
        recs.append(rec)
    return pd.DataFrame(recs, columns=cols)


def assert_same(spark_df, con, sql: str, digits: int = 6) -> None:
    """Spark result equals the DuckDB result as a multiset of rows, floats rounded.

    Rounding can split two values that differ in the last bit across a rounding
    boundary; such rows are then matched within ``10**-digits``.
    """
    left = _to_pandas_from_spark(spark_df)
    right = _to_pandas_from_duck(con.execute(sql))
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    a, b = rows_of(left, digits), rows_of(right, digits)
    if a == b:
        return
    only_a = sorted((a - b).elements(), key=repr)
    only_b = sorted((b - a).elements(), key=repr)
    assert len(only_a) == len(only_b), (only_a[:5], only_b[:5])
    tol = 1.5 * 10 ** (-digits)
    for x, y in zip(only_a, only_b):
        assert _close(x, y, tol), (x, y)


def _close(x, y, tol) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        if len(x) == 2 and x and x[0] == "f" and y[0] == "f":
            return abs(x[1] - y[1]) <= tol * max(1.0, abs(x[1]))
        return len(x) == len(y) and all(_close(p, q, tol) for p, q in zip(x, y))
    return x == y


def stream_lr_reference(spark, root, labels, eta=0.5, mu=0.1):
    """Batch form of the streaming trainer: one averaged step per ``file_no``."""
    from pyspark.sql import functions as F

    from tessera.operators import logistic as lr
    from tessera.operators.text import hashed_features
    from tessera.plans.documents import documents

    train = documents(spark, root).where(F.col("source") == "train").persist()
    k = len(labels)
    weights = lr.empty_weights(spark, k)
    for (f,) in sorted(train.select("file_no").distinct().collect()):
        part = train.where(F.col("file_no") == f)
        ex = lr.prepare(hashed_features(part), lr.targets(part, labels), store=False)
        if ex.count:
            weights = lr.gradient_step(ex, weights, k, eta, mu).checkpoint(eager=True)
    return lr.long_weights(weights, labels)
