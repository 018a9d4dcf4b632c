import pytest
from pyspark.sql import functions as F

from tessera.operators import relational as rel


def test_joins(spark):
    a = spark.createDataFrame([(1, "a1"), (1, "a2"), (9, "a9"), (None, "an")], "k int, a string")
    b = spark.createDataFrame([(1, "b1"), (1, "b2"), (None, "bn")], "k int, b string")
    c = spark.createDataFrame([(1, "c1"), (1, "c2")], "k int, c string")
    assert rel.join_multiway([a, b, c], "k").count() == 8
    assert rel.join(a, b, "k", "left").where(F.col("k") == 9).count() == 1
    assert rel.join(a, b, "k").where(F.col("k").isNull()).count() == 1
    assert rel.join(a, b, "k", null_safe=False).where(F.col("k").isNull()).count() == 0
    full = rel.join(a, b, "k", "full", null_safe=False)
    assert full.count() == 4 + 2 + 1
    right = rel.join(a.where(F.col("k") == 9), b, "k", "right")
    assert sorted(r.k for r in right.collect() if r.k is not None) == [1, 1]


def test_union_distinct_and_side_tables(spark):
    x = spark.createDataFrame([(1,), (1,), (2,)], "v int")
    y = spark.createDataFrame([(2,), (3,)], "v int")
    assert sorted(r.v for r in rel.union_distinct(x, y).collect()) == [1, 2, 3]
    empty = spark.createDataFrame([], "s int")
    assert rel.augment_rows(x, empty, "side").first().side == []
    assert rel.augment_scalar(x, empty).first().s is None
    one = spark.createDataFrame([(7,)], "s int")
    assert {r.s for r in rel.augment_scalar(x, one).collect()} == {7}
    two = spark.createDataFrame([(7,), (8,)], "s int")
    with pytest.raises(Exception):
        rel.augment_scalar(x, two).collect()


def test_folds_maps_and_user_functions(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "k string, v int")
    folded = {r.k: r.acc for r in rel.group_fold(df, "k", "v", F.lit(0), lambda acc, v: acc * 10 + v).collect()}
    assert folded == {"a": 12, "b": 5}
    maps = spark.createDataFrame([("w", {"A": 1, "B": 2}), ("w", {"A": 3})], "word string, m map<string,bigint>")
    assert dict(rel.merge_maps(maps, "word", "m").first().m) == {"A": 4, "B": 2}
    double = rel.udf_scalar(lambda s: s * 2, "int")
    assert sorted(r[0] for r in df.select(double("v")).collect()) == [2, 4, 10]

    def total(pdf):
        return pdf.groupby("k", as_index=False)["v"].sum()

    out = rel.group_combine(df, ["k"], total, total, "k string, v long", "k string, v long", salt_buckets=4)
    assert {r.k: r.v for r in out.collect()} == {"a": 3, "b": 5}


def test_large_stop_lists_and_label_sets_are_used_whole(spark):
    from tessera.operators.logistic import label_names
    from tessera.operators.phrases import drop_stop_unigrams

    stop = spark.range(100_001).selectExpr("cast(id as string) as word")
    words = spark.createDataFrame([("100000",), ("other",)], "word string")
    assert [r.word for r in drop_stop_unigrams(words, stop).collect()] == ["other"]
    labels = spark.range(1_001).selectExpr("cast(id as string) as label", "cast(id as int) as position")
    assert len(label_names(labels)) == 1_001


def test_label_report_counts_each_outcome(spark):
    from tessera.operators.relational import label_report

    labels = spark.createDataFrame([("X",), ("Y",), ("Z",)], "label string")
    rows = "line_id long, label string"
    carried = spark.createDataFrame([(1, "X"), (2, "X"), (2, "Y"), (3, "other")], rows)
    given = {"one": spark.createDataFrame([(1, "X"), (2, "Y"), (3, "Y")], rows), "many": spark.createDataFrame([(1, "Y"), (1, "X"), (2, "X"), (3, "other")], rows)}
    found = {(r.model, r.label): tuple(r)[2:] for r in label_report(labels, carried, given).collect()}
    assert found == {
        ("one", "X"): (1, 0, 1, 1.0, 0.5, 2 / 3), ("one", "Y"): (1, 1, 0, 0.5, 1.0, 2 / 3), ("one", "Z"): (0, 0, 0, None, None, None),
        ("many", "X"): (2, 0, 0, 1.0, 1.0, 1.0), ("many", "Y"): (0, 1, 1, 0.0, 0.0, 0.0), ("many", "Z"): (0, 0, 0, None, None, None),
    }
