import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import naive_bayes as nb
from tessera.operators.text import with_tokens
from tessera.plans.documents import nb_cross_validation, nb_label_review_job

TRAIN = [(1, ["A"], "x x y"), (2, ["B"], "y z"), (3, ["A", "B"], "x z")]
TEST = [(11, ["A"], "x x"), (12, ["B"], "z y unseen"), (13, ["A"], "unseen")]


def _docs(spark, rows):
    return with_tokens(spark.createDataFrame(rows, "line_id long, labels array<string>, text string"))


@pytest.fixture(scope="module")
def model(spark):
    return nb.train(_docs(spark, TRAIN))


def test_counts_and_priors(spark, model):
    counts = {(r.word, r.label): r.n for r in model.counts.collect()}
    assert counts == {("x", "A"): 3, ("y", "A"): 1, ("z", "A"): 1, ("x", "B"): 1, ("y", "B"): 1, ("z", "B"): 2}
    stats = {r.label: r for r in model.labels.collect()}
    assert (stats["A"].n_tokens, stats["B"].n_tokens) == (5, 4)
    assert model.vocab_size.first().v == 3
    assert all(abs(r.log_prior - (-0.693147)) < 1e-6 for r in stats.values())
    assert abs(sum(math.exp(r.log_prior) for r in stats.values()) - 1) < 1e-12


def test_scores_predictions_and_accuracy(spark, model):
    test = _docs(spark, TEST)
    scores = {(r.line_id, r.label): r.score for r in nb.scores(model, test).collect()}
    assert abs(scores[(11, "A")] - -2.079442) < 1e-6 and abs(scores[(11, "B")] - -3.198673) < 1e-6
    assert abs(scores[(12, "A")] - -3.465736) < 1e-6 and abs(scores[(12, "B")] - -2.793208) < 1e-6
    assert not any(k[0] == 13 for k in scores)
    best = {r.line_id: r.label for r in nb.best_label(nb.scores(model, test)).collect()}
    assert best == {11: "A", 12: "B"}
    acc = nb.accuracy(test, nb.best_label(nb.scores(model, test))).first()
    assert (acc.n_test, acc.n_correct) == (3, 2)


def test_scores_are_the_same_however_many_words_are_copied_to_the_tasks(spark, model, monkeypatch):
    test, found = _docs(spark, TEST), []
    words = nb.word_rows(model)
    assert [nb.common_from(words, room) for room in (2, 3, 9)] == [2**63 - 1, 4, 2]
    for room in (0, 3, 9):
        monkeypatch.setattr(nb, "COMMON_COUNTS", room)
        found.append(sorted((r.line_id, r.label, round(r.score, 9)) for r in nb.scores(model, test).collect()))
    assert len(found[0]) == 4 and found[0] == found[1] == found[2]


def test_best_label_ties_go_to_smallest_label(spark):
    scored = spark.createDataFrame([(1, "b", -1.0), (1, "a", -1.0), (1, "c", -2.0)], "line_id long, label string, score double")
    assert nb.best_label(scored).first().label == "a"


def test_event_counts_both_settings(spark):
    docs = _docs(spark, TRAIN)
    ev = {(r.kind, r.label, r.word): r.n for r in nb.event_counts(docs).collect()}
    assert ev[("Y=y", "A", None)] == 2 and ev[("Y=y", "B", None)] == 2
    assert ev[("Y=*", None, None)] == 4
    assert ev[("Y=y,W=*", "A", None)] == 5 and ev[("Y=y,W=*", "B", None)] == 4
    first = {(r.kind, r.label, r.word): r.n for r in nb.event_counts(docs, first_label_only=True).collect()}
    assert [first.get(("Y=y,W=w", "B", w), 0) for w in "xyz"] == [0, 1, 1]
    assert first[("Y=y,W=*", "B", None)] == 4
    per_label = {}
    for (kind, label, _), n in ev.items():
        if kind == "Y=y,W=w":
            per_label[label] = per_label.get(label, 0) + n
    assert per_label == {"A": 5, "B": 4}


def test_merged_maps_equal_whole_map(spark):
    docs = _docs(spark, TRAIN)
    whole = {r.word: dict(r.counts) for r in nb.word_label_map(nb.word_label_counts(docs)).collect()}
    a = nb.word_label_map(nb.word_label_counts(docs.where(F.col("line_id") <= 1)))
    b = nb.word_label_map(nb.word_label_counts(docs.where(F.col("line_id") > 1)))
    merged = {r.word: dict(r.counts) for r in nb.merge_label_maps(a, b).collect()}
    assert merged == whole


def test_text_folders_give_the_same_predictions_however_they_are_split(spark):
    from tessera.plans.documents import nb_text_files_job
    from tessera.session import scratch_path

    # made-up lines, among them rejected ones
    train = ["a\tX\tred red blue", "b\tX,Y\tblue green\r", "", "no fields", "\tX\tno id", "c\tÉ\tgrün green"]
    test = ["t1\tX\tred", "t1\tX\tred", "é\t\tblue unseen", "t3\tX\tunseen", "t4\tX"]
    found = []
    for files in (1, 3):
        base = scratch_path(spark, "text-test")
        for folder, lines in (("train", train), ("test", test)):
            spark.createDataFrame([(x,) for x in lines], "line string").repartition(files).write.text(f"{base}/{folder}")
        found.append(sorted((r.doc_id, r.label, round(r.score, 9)) for r in nb_text_files_job(spark, f"{base}/train", f"{base}/test", f"{base}/out").collect()))
        rejected = spark.read.parquet(f"{base}/out/lines").where("status != 'valid'")
        assert sorted((r.line, r.status) for r in rejected.collect()) == [("\tX\tno id", "no_id"), ("no fields", "fields"), ("t4\tX", "fields")]
        assert spark.read.text(f"{base}/out/text").count() == 3
    assert found[0] == found[1]
    assert [r[0] for r in found[0]] == ["t1", "t1", "é"]


def test_doubtful_labels_name_a_better_one(spark):
    docs = _docs(spark, [(1, ["B", "A"], "x"), (2, ["B"], "x"), (3, ["Z"], "x"), (4, [], "x"), (5, ["B"], "new")]).withColumn("doc_id", F.lit("d"))
    scored = spark.createDataFrame(
        [(k, label, score) for k in (1, 2, 3, 4) for label, score in (("A", -1.0), ("B", -3.0), ("C", -1.0000001))],
        "line_id long, label string, score double",
    )
    found = {r.line_id: (r.labels, r.suggested, r.margin) for r in nb.doubtful_labels(docs, scored, 6).collect()}
    assert found == {2: (["B"], "A", 2.0), 3: (["Z"], "A", None)}


def test_every_doubtful_line_is_a_miss_of_the_cross_validation(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    doubtful = nb_label_review_job(spark, folder)
    assert doubtful.where("array_contains(labels, suggested) or margin < -1e-6 or size(labels) = 0").isEmpty()
    missed = nb_cross_validation(spark, folder).selectExpr("sum(n_docs - n_correct) n").first().n
    assert 0 < doubtful.count() == doubtful.select("line_id").distinct().count() <= missed


def test_tokens_are_shuffled_only_to_their_words(spark, model):
    terms = nb.known_terms(_docs(spark, TEST), nb.word_rows(model))
    assert "Aggregate" not in terms._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.line_id, r.word) for r in terms.collect()) == [(11, "x"), (11, "x"), (12, "y"), (12, "z")]
