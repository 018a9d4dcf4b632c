"""Relational helpers for what differs from Spark's defaults.

Spark's own ``select``, ``where``, ``join``, ``groupBy`` and ``distinct`` cover most
dataflow work directly.  These functions add the few semantics that Spark does
not spell out in one call: null-safe and k-way equi-joins, a deduplicating union,
attaching a small side table to every row, folds and combiners for user
accumulators, and maps merged key by key.  Column expressions come first so
Catalyst can see them; Python callables are the fallback, run through
Arrow-batched pandas UDFs.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def portable(fn: Callable) -> Callable:
    """Make ``fn`` travel to Python workers by value when it is defined in this
    library, so executors need no installed copy of the package."""
    module = sys.modules.get(getattr(fn, "__module__", "") or "")
    if module is not None and module.__name__.split(".")[0] == __name__.split(".")[0]:
        cloudpickle.register_pickle_by_value(module)
    return fn


def flat_map_rows(df: DataFrame, array_expr: Column, name: str, *keep: str) -> DataFrame:
    """Replace each row by zero or more rows, one per element of ``array_expr``.

    Struct elements are spread into columns; other elements become column ``name``.
    """
    exploded = df.select(*keep, F.explode(array_expr).alias(name))
    field = exploded.schema[name].dataType
    if field.typeName() == "struct":
        return exploded.select(*keep, f"{name}.*")
    return exploded


def join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | str,
    how: str = "inner",
    null_safe: bool = True,
    right_on: Sequence[str] | str | None = None,
) -> DataFrame:
    """Two-way equi-join.  Null keys match each other unless ``null_safe=False``
    (SQL equality).  Key columns of the right side are dropped when named alike."""
    lk = [on] if isinstance(on, str) else list(on)
    rk = lk if right_on is None else ([right_on] if isinstance(right_on, str) else list(right_on))
    r = right
    renamed = {}
    for k in rk:
        if k in left.columns:
            renamed[k] = f"__r_{k}"
            r = r.withColumnRenamed(k, renamed[k])
    conds = [
        (left[a].eqNullSafe(r[renamed.get(b, b)]) if null_safe else left[a] == r[renamed.get(b, b)])
        for a, b in zip(lk, rk)
    ]
    out = left.join(r, reduce(lambda x, y: x & y, conds), how)
    if how in ("inner", "left"):
        return out.drop(*renamed.values())
    if how == "right":
        for a, b in zip(lk, rk):
            if b in renamed:
                out = out.withColumn(a, F.col(renamed[b]))
        return out.drop(*renamed.values())
    for a, b in zip(lk, rk):
        if b in renamed:
            out = out.withColumn(a, F.coalesce(F.col(a), F.col(renamed[b])))
    return out.drop(*renamed.values())


def join_multiway(inputs: Sequence[DataFrame], on: Sequence[str] | str, null_safe: bool = True) -> DataFrame:
    """Inner join of any number of inputs on one shared key: a true inner join, so
    every combination of matching rows is kept."""
    return reduce(lambda a, b: join(a, b, on, "inner", null_safe), inputs)


def augment_rows(df: DataFrame, side: DataFrame, name: str) -> DataFrame:
    """Attach the whole small relation ``side`` to every row as an array of structs
    ``name`` (an empty array when ``side`` is empty)."""
    one_row = side.agg(F.collect_list(F.struct(*side.columns)).alias(name))
    return df.crossJoin(F.broadcast(one_row))


def augment_scalar(df: DataFrame, *sides: DataFrame) -> DataFrame:
    """Attach one-row relations to every row.  An empty side gives nulls and a side
    with two or more rows is an error, raised when the plan runs."""
    out = df
    for side in sides:
        cols = side.columns
        checked = side.agg(
            F.count(F.lit(1)).alias("__n"), *[F.first(c, ignorenulls=False).alias(c) for c in cols]
        ).where(
            F.when(F.col("__n") <= 1, F.lit(True)).otherwise(
                F.raise_error(F.lit("side table has more than one row"))
            )
        )
        out = out.crossJoin(F.broadcast(checked.drop("__n")))
    return out


def group_fold(
    df: DataFrame, by: Sequence[str] | str, value: str, init: Column, step: Callable[[Column, Column], Column], name: str = "acc"
) -> DataFrame:
    """Fold ``step(acc, v)`` from ``init`` over each group's values in ascending order.

    For the built-in cases (count, sum, min, max) use those aggregates instead:
    they combine partially before the shuffle.
    """
    return df.groupBy(by).agg(F.aggregate(F.array_sort(F.collect_list(value)), init, step).alias(name))


def group_combine(
    df: DataFrame,
    by: Sequence[str],
    fold: Callable[[pd.DataFrame], pd.DataFrame],
    merge: Callable[[pd.DataFrame], pd.DataFrame],
    partial_schema: str,
    schema: str,
    salt_buckets: int = 64,
    salt_of: Column | None = None,
) -> DataFrame:
    """Two-level user aggregate for a hot key: ``fold`` makes partials per
    (key, salt) bucket, then ``merge`` combines a key's partials.  The salt is a hash
    of the row unless ``salt_of`` is given; pass a row id where many rows are equal."""
    keys = list(by)
    salt = salt_of if salt_of is not None else F.xxhash64(*df.columns)
    salted = df.withColumn("__salt", F.pmod(salt, F.lit(salt_buckets)))
    partial = salted.groupBy(*keys, "__salt").applyInPandas(portable(fold), partial_schema)
    return partial.groupBy(*keys).applyInPandas(portable(merge), schema)


def group_to_map(df: DataFrame, by: Sequence[str] | str, key: str, value: str, name: str = "m") -> DataFrame:
    """One map from ``key`` to ``value`` per group; keys must be unique per group."""
    return df.groupBy(by).agg(F.map_from_entries(F.collect_list(F.struct(key, value))).alias(name))


def merge_maps(df: DataFrame, by: str, map_col: str) -> DataFrame:
    """Add maps key by key within each group of ``by``: explode, sum, regroup."""
    longs = df.select(by, F.explode(map_col).alias("__k", "__v"))
    summed = longs.groupBy(by, "__k").agg(F.sum("__v").alias("__v"))
    return group_to_map(summed, by, "__k", "__v", map_col)


def union_distinct(*inputs: DataFrame) -> DataFrame:
    """Union of any number of inputs by column name, with duplicates removed."""
    return reduce(lambda a, b: a.unionByName(b), inputs).distinct()


def udf_scalar(fn: Callable[[pd.Series], pd.Series], return_type: DataType | str) -> Callable[..., Column]:
    """Wrap a vectorised function of pandas Series as a pandas UDF (Arrow batches)."""
    return F.pandas_udf(portable(fn), return_type)


def label_report(labels: DataFrame, carried: DataFrame, given: dict[str, DataFrame]) -> DataFrame:
    """Confusion counts of several models for each label, and the rates that follow from them.

    ``carried`` and each model's rows are ``(line_id, label)``: the true labels of each line, and those that
    the model gives it.  Labels outside ``labels`` are left out.  A rate without a denominator is null.
    """
    marks = [carried.select(F.lit(model).alias("model"), "line_id", "label", F.lit(1).alias("true"), F.lit(0).alias("said")) for model in given]
    marks += [rows.select(F.lit(model).alias("model"), "line_id", "label", F.lit(0).alias("true"), F.lit(1).alias("said")) for model, rows in given.items()]
    none = labels.select(F.explode(F.array(*map(F.lit, given))).alias("model"), F.lit(None).cast("bigint").alias("line_id"), "label", F.lit(0).alias("true"), F.lit(0).alias("said"))
    lines = reduce(DataFrame.unionByName, [*marks, none]).groupBy("model", "label", "line_id").agg(F.max("true").alias("true"), F.max("said").alias("said"))
    tp, fp, fn = (F.sum(x.cast("bigint")).alias(n) for x, n in (
        (F.col("true") * F.col("said"), "tp"), ((1 - F.col("true")) * F.col("said"), "fp"), (F.col("true") * (1 - F.col("said")), "fn")))
    counts = lines.groupBy("model", "label").agg(tp, fp, fn).join(labels, "label", "left_semi")
    rates = {"precision": F.try_divide("tp", F.expr("tp + fp")), "recall": F.try_divide("tp", F.expr("tp + fn")), "f1": F.try_divide(F.expr("2 * tp"), F.expr("2 * tp + fp + fn"))}
    return counts.select("model", "label", "tp", "fp", "fn", *[rate.alias(name) for name, rate in rates.items()])
