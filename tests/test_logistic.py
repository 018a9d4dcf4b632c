import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import logistic as lr

# One label, three examples in this order: "x y" positive, "y z" negative, "x" positive.
FEATS = {"x": 1, "y": 2, "z": 3}
EXAMPLES = [(1, [1, 2], 1.0), (2, [2, 3], 0.0), (3, [1], 1.0)]


def _frames(spark):
    feats = spark.createDataFrame([(i, f) for i, f, _ in EXAMPLES], "line_id long, features array<int>")
    tgt = spark.createDataFrame([(i, t) for i, _, t in EXAMPLES], "line_id long, t0 double")
    return feats, tgt


def _weights(df):
    return {r.feature: r.w0 for r in df.collect()}


def test_sharded_single_shard_follows_the_per_example_rule(spark):
    feats, tgt = _frames(spark)
    in_turn = {"shards": 1, "order": lambda epoch: F.col("line_id").cast("string")}
    w = _weights(lr.train_sharded(feats, tgt, 1, epochs=1, eta=0.5, mu=0.1, **in_turn))
    assert w[1] == pytest.approx(0.421412, abs=1e-6)
    assert w[2] == pytest.approx(-0.050479, abs=1e-6)
    assert w[3] == pytest.approx(-0.252979, abs=1e-6)
    w = _weights(lr.train_sharded(feats, tgt, 1, epochs=1, eta=0.5, mu=1.0, **in_turn))
    assert (w[1], w[2], w[3]) == pytest.approx((0.218912, 0.0, 0.0), abs=1e-6)


def test_full_batch_and_one_example_steps(spark):
    feats, tgt = _frames(spark)
    ex = lr.prepare(feats, tgt)
    w, _ = lr.train(ex, 1, epochs=1, eta=0.5, mu=0.1)
    assert tuple(_weights(w)[f] for f in (1, 2, 3)) == pytest.approx((0.166667, 0.0, -0.083333), abs=1e-6)
    weights = lr.empty_weights(spark, 1)
    for i, _, _ in EXAMPLES:
        one = lr.prepare(feats.where(F.col("line_id") == i), tgt.where(F.col("line_id") == i), store=False)
        weights = lr.gradient_step(one, weights, 1, 0.5, 0.1).checkpoint(eager=True)
    w = _weights(weights)
    assert (w[1], w[2], w[3]) == pytest.approx((0.424493, -0.050479, -0.252979), abs=1e-6)


def test_negative_decay_factor_is_rejected(spark):
    feats, tgt = _frames(spark)
    with pytest.raises(ValueError):
        lr.gradient_step(lr.prepare(feats, tgt, store=False), lr.empty_weights(spark, 1), 1, 1.0, 1.0)


def test_scores_clamp_and_default_half(spark):
    weights = spark.createDataFrame([(1, 100.0), (2, -100.0)], "feature int, w0 double")
    feats = spark.createDataFrame([(1, [1]), (2, [2]), (3, [])], "line_id long, features array<int>")
    got = {r.line_id: r.p for r in lr.score(feats, weights, ["L"]).collect()}
    assert got[3] == 0.5
    assert got[1] == pytest.approx(1 / (1 + 2.718281828459045 ** -20))
    assert got[2] == pytest.approx(1 / (1 + 2.718281828459045 ** 20))


def test_epoch_order_is_a_reproducible_permutation(spark):
    docs = spark.range(1, 301).withColumnRenamed("id", "line_id")
    a = lr.epoch_order(docs, epochs=3, seed=5, rows_per_bucket=50)
    rows = a.collect()
    for e in (1, 2, 3):
        ranks = sorted(r["rank"] for r in rows if r.epoch == e)
        assert ranks == list(range(1, 301))
    orders = [tuple(r.line_id for r in sorted((r for r in rows if r.epoch == e), key=lambda r: r["rank"])) for e in (1, 2, 3)]
    assert len(set(orders)) == 3
    again = lr.epoch_order(docs.repartition(7), epochs=3, seed=5, rows_per_bucket=50).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_sharded_training_matches_a_plain_loop(spark):
    pick, k, shards, eta, mu = random.Random(1), 2, 4, 0.5, 1.0
    examples = [(i, sorted(pick.sample(range(12), pick.randrange(5))), [float(pick.random() < 0.5) for _ in range(k)]) for i in range(60) if i % shards != 2]
    common = np.zeros((12, k))
    for t in (1, 2, 3):
        rate, after = eta / t**2, []
        for shard in range(shards):
            w, last, step, f = common.copy(), np.zeros(12, int), 0, 1 - 2 * rate * mu
            for _, features, target in sorted((e for e in examples if e[0] % shards == shard), key=lambda e: hashlib.md5(f"{t}:{e[0]}".encode()).hexdigest()):
                step += 1
                p = 1 / (1 + np.exp(-sum((w[j] for j in features), np.zeros(k))))
                for j in features:
                    w[j] = w[j] * f ** (step - last[j]) + rate * (np.array(target) - p)
                    last[j] = step
            after.append(w * np.array([f ** (step - n) for n in last])[:, None])
        common = sum(after) / shards
    feats = spark.createDataFrame([(i, f) for i, f, _ in examples], "line_id long, features array<int>")
    tgt = spark.createDataFrame([(i, *t) for i, _, t in examples], "line_id long, t0 double, t1 double")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    found = {r.feature: (r.w0, r.w1) for r in lr.train_sharded(feats, tgt, k, 3, eta, mu, shards).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found.keys() == {j for _, f, _ in examples for j in f}
    assert all(np.abs(common[j] - w).max() < 1e-13 for j, w in found.items())


def test_settings_trained_together_equal_separate_runs(spark):
    feats, tgt = _frames(spark)
    settings = [(0.5, 1.0), (5.0, 0.01)]
    both = lr.train_settings(lr.prepare(feats, tgt), 1, 3, settings)
    rows = {r.feature: (r.w0, r.w1) for r in both.collect()}
    given = {r.setting: (r.tp, r.fp, r.fn) for r in lr.setting_outcomes(feats, tgt, both, 1, 2).collect()}
    for s, (eta, mu) in enumerate(settings):
        weights, _ = lr.train(lr.prepare(feats, tgt), 1, 3, eta, mu)
        alone = _weights(weights)
        assert {f: w[s] for f, w in rows.items()} == pytest.approx(alone, abs=1e-12)
        said = {r.line_id for r in lr.score(feats, weights, ["L"]).where("p > 0.5").collect()}
        assert given[s] == (len(said & {1, 3}), len(said - {1, 3}), len({1, 3} - said))


def test_an_epoch_shuffles_gradients_and_no_examples(spark):
    feats, tgt = _frames(spark)
    plans = []

    def keep(step):
        plans.append(step._jdf.queryExecution().optimizedPlan().toString())
        return step.localCheckpoint()

    ex = lr.prepare(feats, tgt)
    lr.gradient_step(ex, lr.gradient_step(ex, lr.empty_weights(spark, 1), 1, 0.5, 0.1, keep), 1, 0.5, 0.1, keep)
    assert len(plans) == 2 and not any("Join" in plan.split("InMemoryRelation")[0] or "Generate" in plan for plan in plans)


def test_buckets_of_texts_equal_those_of_their_tokens(spark):
    from tessera.functions.text import ascii_tokens, hash_bucket
    from tessera.operators.text import hashed_features

    texts = ["don't café", "", " \x0b", None, "é", "a_1  a_1\tZz9", "x" * 40, "ñ b c\x1fd", "end "]
    docs = spark.createDataFrame(list(enumerate(texts)), "line_id long, text string").coalesce(1)
    plain = F.array_sort(F.array_distinct(F.transform(ascii_tokens("text"), lambda t: hash_bucket(t, 1000))))
    expected = {r.line_id: r.f for r in docs.select("line_id", plain.alias("f")).collect()}
    assert {r.line_id: r.features for r in hashed_features(docs, 1000).collect()} == expected


def test_likelihoods_come_out_of_the_training_steps(spark, monkeypatch):
    rows = [(1, [0, 2], 1.0), (2, [1], 0.0), (3, [0, 1], 1.0), (4, [], 0.0)]
    ex = lr.prepare(spark.createDataFrame(rows, "line_id long, features array<int>, t0 double"))
    want, weights = [], lr.empty_weights(spark, 1)
    for t in (1, 2, 3):
        weights = lr.gradient_step(ex, weights, 1, 2.0 / t**2, 0.1)
        want.append(lr.log_likelihood(ex, weights, 1))
    passes, plain = [], lr.log_likelihood
    monkeypatch.setattr(lr, "log_likelihood", lambda *a: passes.append(a) or plain(*a))
    trained, lcl = lr.train(ex, 1, 3, 2.0, 0.1, with_likelihood=True)
    assert [round(r.lcl, 12) for r in lcl.orderBy("epoch").collect()] == [round(x, 12) for x in want]
    assert len(passes) == 1 and trained.where("feature < 0").count() == 0


def test_examples_are_ordered_by_the_bytes_of_a_digest(spark):
    rows = spark.range(100).withColumnRenamed("id", "line_id").orderBy(lr.by_digest(3)).collect()
    assert [r.line_id for r in rows] == sorted(range(100), key=lambda i: hashlib.md5(f"3:{i}".encode()).hexdigest())
    assert len(spark.range(1).select(F.lit(7).alias("line_id")).select(lr.by_digest(1)).first()[0]) == 16
