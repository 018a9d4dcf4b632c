"""Joins on keys that very many rows share: adaptive execution must be able to split them."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from tessera.operators import naive_bayes, phrases

SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@contextmanager
def settings(spark, values):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _splits(df) -> bool:
    df.write.format("noop").mode("overwrite").save()
    rows = df.count()
    assert rows > 0
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def numbers(spark):
    """Rows whose key is 'hot' every other time, from eight tasks."""
    hot = F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string"))
    return spark.range(0, 60_000, 1, 8).select("id", hot.alias("key"))


def test_pairs_of_a_frequent_word_are_split(spark, numbers):
    pairs = numbers.select(F.col("key").alias("w1"), F.col("id").cast("string").alias("w2"), F.lit(1960).alias("period"), F.lit(1).alias("n"))
    words = numbers.select(F.col("key").alias("word"), F.lit(1960).alias("period"), F.lit(1).alias("n"))
    with settings(spark, SMALL_PARTITIONS):
        counts = phrases.bigram_fg_bg_counts(pairs), phrases.unigram_fg_counts(words)
        assert _splits(phrases.bigram_with_unigrams(*counts))


def test_lines_of_a_frequent_word_are_split(spark, numbers):
    docs = numbers.select(
        F.col("id").alias("line_id"), F.array(F.lit("A")).alias("labels"), F.array("key", F.lit("other")).alias("tokens")
    )
    with settings(spark, SMALL_PARTITIONS):
        words = naive_bayes.word_rows(naive_bayes.train(docs))
        assert _splits(naive_bayes.known_terms(docs, words))
