from pyspark.sql import functions as F

from tessera.operators import label_phrases
from tessera.operators.label_phrases import top_phrases_per_label
from tests.support import assert_same, data_root, duck_over


def test_absent_pairs_fill_the_list_of_a_small_label(spark):
    # made-up documents; label B has one pair of its own
    docs = spark.createDataFrame([(["A"], "x y x y z w".split()), (["A", "C"], "x y q r".split()), (["B"], "m n the m".split()), (["D"], []), ([], ["x", "y"])], "labels array<string>, tokens array<string>")
    stop = spark.createDataFrame([("the",)], "word string")
    found = {}
    for r in top_phrases_per_label(docs, stop, 4).collect():
        found.setdefault(r.label, []).append((r.rank, r.w1, r.w2, r.fg))
    assert {label: [row[0] for row in sorted(rows)] for label, rows in found.items()} == {label: [1, 2, 3, 4] for label in "ABCD"}
    assert min(found["B"]) == (1, "m", "n", 1)
    assert [row[3] for row in sorted(found["B"])] == [1, 0, 0, 0]
    assert top_phrases_per_label(docs.limit(0), stop).count() == 0


def test_few_pairs_are_scored_for_labels_that_do_not_hold_them(spark, monkeypatch):
    from tessera.plans import phrases

    seen, plain = [], label_phrases.rare_enough
    monkeypatch.setattr(label_phrases, "rare_enough", lambda *a: seen.append(plain(*a)) or seen[-1])
    root = data_root("sf0.001")
    assert_same(phrases.phrases_by_label_job(spark, root), duck_over(root), phrases.PHRASES_BY_LABEL_JOB_SQL)
    assert seen[0].where(F.col("most") >= 1).count() <= seen[0].count() / 2


def test_only_pairs_that_can_be_among_the_best_are_joined_to_their_words(spark):
    # one pair stands out; the others are as rare in the label as elsewhere
    rows = [("a", f"w{i}", "x", 1000, 10) for i in range(50)] + [("a", "new", "york", 500, 500)]
    totals = spark.createDataFrame([("a", 51, 60, 1000, 49500, 2000)], "label string, b long, u long, fg_tot long, bg_tot long, ufg long")
    pairs = spark.createDataFrame(rows, "label string, w1 string, w2 string, total long, fg long")
    assert [(r.w1, r.w2) for r in label_phrases.likely_best(pairs, totals, 1, 100.0, 1.0).collect()] == [("new", "york")]
    assert label_phrases.likely_best(pairs, totals, 52, 100.0, 1.0).count() == 51
